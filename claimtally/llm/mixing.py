"""Mix a corpus to target weights by allocating a token budget down a hierarchy such as domain, language and source.

Each node splits its budget among its children by weight. A child that cannot fill its allocation is capped at its
capacity, and the shortfall is redistributed to its siblings. Only a shortfall that the siblings cannot cover passes to
the parent's siblings, and so on up the tree. Each leaf then fills its budget with full epochs of its documents, plus a
partial epoch in seeded hash order.

Only token counts are shuffled. The texts are joined to their leaf's cutoff, with a broadcast join if there are few
leaves.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimtally.operators.skew import join_summary
from claimtally.sources.scratch import materialize

# Each leaf's hash range is split into 256 buckets. Only the bucket with the cutoff is split again, or finally sorted.
_STRETCH_BITS = 8


@dataclass(frozen=True)
class MixLevel:
    """One level of the hierarchy: the ``column`` that names its nodes, and their weights relative to their siblings.

    Each key of ``weights`` is a node name or a tuple with the full path to one node; paths take precedence. Unlisted
    nodes, including those with a null name, use ``default``. A weight of 0 excludes a node and its subtree.
    """

    column: str
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < float("inf")
            for weight in (self.default, *self.weights.values())
        ):
            raise ValueError(
                f"the weights of {self.column} must be finite and not negative"
            )

    def weight(self, path: Column) -> Column:
        keys = sorted(self.weights, key=lambda key: isinstance(key, str))
        matches = (
            (
                F.element_at(path, -1) == key
                if isinstance(key, str)
                else path == F.lit(list(key))
            )
            for key in keys
        )
        overrides = (
            F.when(match, float(self.weights[key]))
            for key, match in zip(keys, matches, strict=True)
        )
        return F.coalesce(*overrides, F.lit(float(self.default)))


@dataclass(frozen=True)
class MixRecipe:
    """Configuration for a mix of ``tokens`` tokens or, if that is unset, ``share`` times the corpus size. Each
    document is used at most ``max_epochs`` times."""

    levels: Sequence[MixLevel]
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        if not self.levels:
            raise ValueError("a recipe needs at least one level")


def allocate_leaf_budgets(leaf_totals: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Add a token ``budget`` to each ``leaf`` (an array of node names), given its ``available`` token count.

    Budgets are integers that sum to the recipe's total, or to the total usable capacity if that is smaller.
    """
    paths = [F.slice("leaf", 1, depth + 1) for depth in range(len(recipe.levels))]
    weights = [
        level.weight(path) for level, path in zip(recipe.levels, paths, strict=True)
    ]
    eligible_leaves = leaf_totals.filter(F.array_min(F.array(*weights)) > 0)
    total_budget = recipe.tokens
    if total_budget is None:
        total_budget = round(
            recipe.share * (leaf_totals.agg(F.sum("available")).first()[0] or 0)
        )

    budgets = None
    for depth, (path, weight) in enumerate(zip(paths, weights, strict=True)):
        nodes = eligible_leaves.groupBy(
            F.slice("leaf", 1, depth).alias("parent"), path.alias("node")
        ).agg(
            F.max(weight).alias("weight"),
            (F.sum("available") * recipe.max_epochs).alias("capacity"),
        )
        if budgets is None:
            budgets = _allocate_sibling_budgets(
                nodes.withColumn("inherited", F.lit(total_budget))
            )
        else:
            budgets = _allocate_sibling_budgets(
                nodes.join(budgets.toDF("parent", "inherited"), "parent")
            )
    return leaf_totals.join(budgets.toDF("leaf", "budget"), "leaf", "left").fillna(
        {"budget": 0}
    )


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Compute each ``node``'s ``budget``: its weight times a rate common to all siblings, capped at its capacity.

    Siblings reach capacity in order of capacity per unit weight. Assuming that all preceding nodes are at capacity
    gives a lower bound on the rate at each node, and the rate is the maximum of these bounds.
    """
    sibling_window = Window.partitionBy("parent").orderBy(
        F.col("capacity") / F.col("weight"), "node"
    )
    preceding_window = sibling_window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_window = sibling_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(column: str) -> Column:
        return F.coalesce(F.sum(column).over(preceding_window), F.lit(0))

    rate_bound = F.try_divide(
        F.col("inherited") - sum_preceding("capacity"),
        F.sum("weight").over(full_window) - sum_preceding("weight"),
    )
    return (
        nodes.withColumn("bound", rate_bound)
        .withColumn(
            "share",
            F.least("capacity", F.max("bound").over(full_window) * F.col("weight")),
        )
        .withColumn(
            "reached", F.round(F.sum("share").over(cumulative_window)).cast("long")
        )
        .select(
            "node",
            F.least(
                "capacity",
                F.col("reached") - F.lag("reached", 1, 0).over(sibling_window),
            ).alias("budget"),
        )
    )


def mix_sources(
    docs: DataFrame, recipe: MixRecipe, tokens: Column | None = None
) -> DataFrame:
    """Return one row per document and epoch in the mix: all input columns, ``n_tokens`` and a zero-based ``epoch``.

    ``tokens`` is the token count expression, by default the word count of the full text. Documents are never truncated,
    so a leaf ends with the document that reaches its budget. Documents with no tokens, such as null and empty texts,
    are excluded. A null name is treated as a regular node. Within a leaf, rows with the same or a null ``doc_id`` tie
    in the seeded order and are included or excluded together. Empty input gives an empty result.
    """
    counted_df = docs.select(
        "doc_id",
        F.array(*(F.col(level.column).cast("string") for level in recipe.levels)).alias(
            "leaf"
        ),
        (F.regexp_count("text", F.lit(r"\S+")) if tokens is None else tokens)
        .cast("long")
        .alias("tokens"),
        F.struct("*").alias("row"),
    )
    token_counts = materialize(counted_df.drop("row")).filter("tokens > 0")
    leaf_totals = materialize(
        token_counts.groupBy("leaf").agg(
            F.sum("tokens").alias("available"), F.count("*").alias("documents")
        )
    )
    budget_exprs = [
        "leaf",
        "CAST(budget DIV available AS int) AS whole_epochs",
        "budget % available AS rest",
    ]
    leaf_budgets = materialize(
        allocate_leaf_budgets(leaf_totals, recipe)
        .filter("budget > 0")
        .selectExpr(*budget_exprs)
    )

    sort_key = F.xxhash64(F.lit(recipe.seed), "whole_epochs", "doc_id")
    positions = join_summary(leaf_budgets, token_counts, ["leaf"], ["doc_id"]).select(
        "leaf", "tokens", "rest", sort_key.alias("place")
    )
    cutoffs = _find_cutoff_positions(
        positions, leaf_totals.agg(F.max("documents")).first()[0] or 0
    )

    num_epochs = F.col("whole_epochs") + F.when(
        sort_key <= F.col("last_place"), 1
    ).otherwise(0)
    joined_df = join_summary(
        leaf_budgets.join(cutoffs, "leaf", "left"), counted_df, ["leaf"], ["doc_id"]
    )
    epochs = F.when(
        (num_epochs > 0) & (F.col("tokens") > 0), F.sequence(F.lit(0), num_epochs - 1)
    )
    output_row = (
        F.col("row")
        .withField("n_tokens", F.col("tokens"))
        .withField("epoch", F.col("epoch"))
    )
    return (
        joined_df.select("row", "tokens", F.explode(epochs).alias("epoch"))
        .select(output_row.alias("row"))
        .select("row.*")
    )


def _find_cutoff_positions(positions: DataFrame, max_docs_per_leaf: int) -> DataFrame:
    """Find each leaf's cutoff, ``last_place``, narrowing the search to about 256 documents in even the largest leaf."""
    for bits in range(_STRETCH_BITS, max_docs_per_leaf.bit_length(), _STRETCH_BITS):
        positions = positions.withColumn("stretch", F.shiftright("place", 64 - bits))
        positions = join_summary(
            _find_budget_cutoff(positions, "stretch"),
            positions.drop("rest"),
            ["leaf", "stretch"],
            ["place"],
        )
        positions = materialize(positions)
    return _find_budget_cutoff(positions, "place").select(
        "leaf", F.col("place").alias("last_place")
    )


def _find_budget_cutoff(positions: DataFrame, order_col: str) -> DataFrame:
    """Find the ``order_col`` value that exhausts each leaf's remaining budget, ``rest``, and what remains before it."""
    totals = positions.groupBy("leaf", "rest", order_col).agg(
        F.sum("tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("leaf").orderBy(order_col)
    ) - F.col("tokens")
    return (
        totals.withColumn("rest", F.col("rest") - preceding_tokens)
        .filter("rest BETWEEN 1 AND tokens")
        .drop("tokens")
    )
