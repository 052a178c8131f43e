import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from claimtally.llm import mixing
from claimtally.llm.mixing import (
    MixLevel,
    MixRecipe,
    allocate_leaf_budgets,
    mix_sources,
)
from claimtally.llm.queries import source_mix
from claimtally.operators import skew
from tests.llm.corpus import with_extra_columns
from tests.support import rows


def _compute_budgets(spark, tokens_by_leaf, recipe):
    leaves_df = spark.createDataFrame(
        [(list(leaf), n) for leaf, n in tokens_by_leaf.items()],
        "leaf array<string>, available long",
    )
    return {
        tuple(row.leaf): row.budget
        for row in allocate_leaf_budgets(leaves_df, recipe).collect()
    }


def _reference_budgets(tokens_by_leaf, recipe, path, budget):
    """Recursively allocate the budget by weight, capping each child at its capacity and redistributing the excess."""
    if len(path) == len(recipe.levels):
        return {path: budget}
    capacity = Counter()
    for leaf, tokens in tokens_by_leaf.items():
        if leaf[: len(path)] == path:
            capacity[leaf[len(path)]] += tokens * recipe.max_epochs
    weights = {name: recipe.levels[len(path)].weights.get(name, 1) for name in capacity}
    allocated = {}
    while weights:
        rate = Fraction(budget - sum(allocated.values()), sum(weights.values()))
        for name in [
            name for name in weights if capacity[name] < rate * weights[name]
        ] or list(weights):
            allocated[name] = min(capacity[name], rate * weights.pop(name))
    return {
        leaf: n
        for name in allocated
        for leaf, n in _reference_budgets(
            tokens_by_leaf, recipe, (*path, name), allocated[name]
        ).items()
    }


def test_redistributes_shortfall_to_siblings_before_other_subtrees(spark):
    levels = [MixLevel("domain"), MixLevel("source")]
    tokens_by_leaf = {
        ("a", "short"): 10,
        ("a", "ample"): 100,
        ("b", "one"): 1000,
        ("b", "two"): 1000,
    }
    assert [
        _compute_budgets(spark, tokens_by_leaf, MixRecipe(levels, tokens))
        for tokens in (200, 400)
    ] == [
        dict(zip(tokens_by_leaf, budgets, strict=True))
        for budgets in ([10, 90, 50, 50], [10, 100, 145, 145])
    ]


def test_path_weights_override_name_weights_and_zero_weight_excludes_subtree(spark):
    levels = [MixLevel("domain", {"c": 0}), MixLevel("lang", {"en": 3, ("b", "en"): 1})]
    tokens_by_leaf = dict.fromkeys(
        [("a", "en"), ("a", None), ("b", "en"), ("b", None), ("c", "en")], 100
    )
    assert _compute_budgets(spark, tokens_by_leaf, MixRecipe(levels, 80)) == dict(
        zip(tokens_by_leaf, [30, 10, 20, 20, 0], strict=True)
    )
    with pytest.raises(ValueError, match="negative"):
        MixLevel("lang", {"en": -1})


@pytest.mark.parametrize("tokens", [1_001, 30_000, 10**9])
def test_budgets_match_reference_implementation(spark, tokens):
    rng = random.Random(tokens)
    tokens_by_leaf = {
        tuple(rng.choices("abcd", k=3)): int(2 ** rng.uniform(0, 12)) for _ in range(50)
    }
    levels = [
        MixLevel(column, {name: rng.randint(1, 9) for name in "abc"})
        for column in "xyz"
    ]
    recipe = MixRecipe(levels, tokens, max_epochs=2)
    budgets = _compute_budgets(spark, tokens_by_leaf, recipe)
    expected = _reference_budgets(tokens_by_leaf, recipe, (), tokens)
    assert sum(budgets.values()) == min(tokens, 2 * sum(tokens_by_leaf.values()))
    assert all(
        abs(budgets[leaf] - expected[leaf]) < len(levels) for leaf in tokens_by_leaf
    )


def test_allocates_exact_parent_budget_across_many_siblings(spark):
    leaves_df = spark.range(60_000).selectExpr(
        "array('web', string(id)) AS leaf", "if(id % 3 = 0, 5, 99 + id) available"
    )
    budgets_df = allocate_leaf_budgets(
        leaves_df,
        MixRecipe(
            [MixLevel("domain"), MixLevel("source")], 20_000 * 5 + 40_000 * 70 + 12_345
        ),
    )
    assert rows(budgets_df.groupBy("budget").count()) == [
        (5, 20_000),
        (70, 40_000 - 12_345),
        (71, 12_345),
    ]


@pytest.mark.parametrize(
    "broadcast_bytes, bits", [(skew.MAX_BROADCAST_BYTES, 8), (0, 8), (2**20, 4)]
)
def test_samples_full_epochs_then_seeded_partial_epoch_per_leaf(
    spark, monkeypatch, broadcast_bytes, bits
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(mixing, "_STRETCH_BITS", bits)
    source_expr = "if(id < 1000, 'small', 'hot') AS source"
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", source_expr, "id % 9 + 1 AS size"
    )
    recipe = MixRecipe([MixLevel("source")], tokens=24_000, max_epochs=3, seed=7)
    doc_epochs_df = docs_df.withColumn("epoch", F.explode(F.lit([0, 1, 2])))
    expected, tokens_by_source = [], defaultdict(int)
    for row in doc_epochs_df.orderBy(
        "epoch", F.xxhash64(F.lit(7), "epoch", "doc_id")
    ).collect():
        if tokens_by_source[row.source] < 12_000:
            expected.append((row.doc_id, row.epoch))
            tokens_by_source[row.source] += row.size
    assert rows(
        mix_sources(docs_df, recipe, F.col("size")), "doc_id", "epoch"
    ) == sorted(expected)


def test_handles_edge_case_rows(spark):
    data = [(1, None, "a"), (2, " ", "a"), (3, "w " * 200_000, None)]
    data += [(4, "x y", "a"), (4, "x y", "a"), (None, "z", "a")]
    docs_df = spark.createDataFrame(data, "doc_id long, text string, source string")
    docs_df = with_extra_columns(docs_df, "epoch", "leaf", "row", "tokens")
    mixed_df = mix_sources(docs_df, MixRecipe([MixLevel("source")]))
    assert mixed_df.columns == [*docs_df.columns, "n_tokens"]
    expected = [(None, 1), (3, 200_000), (4, 2), (4, 2)]
    assert rows(mixed_df, "doc_id", "n_tokens", "epoch", "leaf") == [
        (*row, 0, "extra") for row in expected
    ]
    assert rows(mix_sources(docs_df.limit(0), MixRecipe([MixLevel("source")]))) == []


def test_sample_mix_approximates_target_weights_without_python_udfs(spark, samples):
    mixed_df = source_mix(spark, str(samples / "sf0.1"))
    tokens_by_domain = dict(mixed_df.groupBy("domain").sum("n_tokens").collect())
    shares = {
        domain: count / sum(tokens_by_domain.values())
        for domain, count in tokens_by_domain.items()
    }
    assert shares == pytest.approx(
        {"web": 0.45, "knowledge": 0.25, "books": 0.2, "forums": 0.1}, abs=0.01
    )
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()
