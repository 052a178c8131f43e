"""Estimate each payer's payment yield, adjusted for procedure mix."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimtally.operators.skew import join_summary
from claimtally.sources.scratch import materialize_sized

_FACTOR_KEY_COLUMNS = {"payer": "payer_id", "procedure": "procedure_code"}

# Materialize periodically to truncate the query plan and limit recomputation after an executor is lost.
_ITERATIONS_PER_JOB = 5

# Up to this total size, any single payer or procedure window partition fits in one task.
MAX_WINDOWED_BYTES = 32 * 2**20


def fit_yield_factors(balances: DataFrame, num_iterations: int = 20) -> DataFrame:
    """Fit ``cash = billed * payer factor * procedure factor`` to the settled claims by iterative proportional fitting.

    Each iteration rescales the payer factors, then the procedure factors, so that expected cash equals actual cash.
    Claims are scanned once and aggregated to one cell per payer and procedure. The result is usually small enough for
    window functions, which avoid a job per iteration; otherwise the factors are aggregated and joined back.
    """
    settled = balances.filter("balance_state = 'settled'").dropna(
        subset=list(_FACTOR_KEY_COLUMNS.values())
    )
    cash = F.least(F.greatest("paid_total", F.lit(0)), "billed_amount")
    cells = settled.groupBy(*_FACTOR_KEY_COLUMNS.values()).agg(
        F.count("*").alias("claims"),
        F.sum("billed_amount").cast("double").alias("billed"),
        F.sum(cash).cast("double").alias("cash"),
        *(F.lit(1.0).alias(kind) for kind in _FACTOR_KEY_COLUMNS),
    )
    for iteration in range(num_iterations):
        if iteration % _ITERATIONS_PER_JOB == 0:
            cells, size_bytes = materialize_sized(cells)
            refit = (
                _refit_in_windows
                if size_bytes <= MAX_WINDOWED_BYTES
                else _refit_by_join
            )
        cells = refit(
            refit(cells, "payer", given="procedure"), "procedure", given="payer"
        )

    factor_structs = (
        F.struct(
            F.lit(kind).alias("factor_kind"),
            F.col(key).alias("factor_code"),
            F.col(kind).alias("factor"),
        )
        for kind, key in _FACTOR_KEY_COLUMNS.items()
    )
    factors = cells.select("claims", F.inline(F.array(*factor_structs))).groupBy(
        "factor_kind", "factor_code"
    )
    return factors.agg(
        F.sum("claims").alias("claim_count"), F.max("factor").alias("factor")
    )


def _compute_factor(actual: Column, expected: Column) -> Column:
    return F.coalesce(F.try_divide(actual, expected), F.lit(0.0))


def _refit_in_windows(cells: DataFrame, kind: str, given: str) -> DataFrame:
    key_window = Window.partitionBy(_FACTOR_KEY_COLUMNS[kind])
    expected = F.sum(F.col("billed") * F.col(given))
    return cells.withColumn(
        kind, _compute_factor(F.sum("cash").over(key_window), expected.over(key_window))
    )


def _refit_by_join(cells: DataFrame, kind: str, given: str) -> DataFrame:
    expected = F.sum(F.col("billed") * F.col(given))
    factors = cells.groupBy(_FACTOR_KEY_COLUMNS[kind]).agg(
        _compute_factor(F.sum("cash"), expected).alias(kind)
    )
    return join_summary(
        factors,
        cells.drop(kind),
        [_FACTOR_KEY_COLUMNS[kind]],
        list(_FACTOR_KEY_COLUMNS.values()),
    )
