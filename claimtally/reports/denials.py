"""Denial reports: reasons by payer, overturn rates, monthly spikes and frequent patterns."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimtally.functions.dates import month_number, utc_date
from claimtally.functions.money import share, total
from claimtally.operators.ordered import (
    SlicedWindow,
    count_before,
    nulls_last,
    sum_before,
    sum_overall,
)
from claimtally.sources.scratch import materialize

PATTERN_ATTRIBUTES = (
    "payer_id",
    "provider_npi",
    "procedure_code",
    "claim_type",
    "place_of_service",
)

_IS_DENIED = "adjudication_status = 'denied'"


def _rate_excess(
    count: Column,
    total: Column,
    base_count: Column,
    base_total: Column,
    factor: Fraction,
) -> Column:
    """Return a value with the sign of ``count / total - factor * base_count / base_total``, without rounding error."""
    wide_type = "decimal(38,0)"
    return (
        count.cast(wide_type) * base_total * factor.denominator
        - base_count.cast(wide_type) * total * factor.numerator
    )


def reason_pareto(exceptions: DataFrame) -> DataFrame:
    """Rank each payer's denial reasons by denied amount, with their cumulative share of the payer's total."""
    by_reason = exceptions.filter("denied_amount > 0").groupBy(
        "payer_name", "denial_reason_code"
    )
    totals = materialize(by_reason.agg(total("denied_amount").alias("denied_total")))
    amount = F.col("denied_total")
    window = SlicedWindow(
        totals, ["payer_name"], [-amount, *nulls_last("denial_reason_code")]
    )
    ranked = window.annotate(
        totals,
        better=count_before(),
        before=sum_before(amount),
        overall=sum_overall(amount),
    )
    return ranked.select(
        *totals.columns,
        (F.col("better") + 1).cast("int").alias("reason_rank"),
        share(F.col("before") + amount, F.col("overall")).alias("cumulative_share"),
    )


def overturns(eob_versions: DataFrame) -> DataFrame:
    """Count denied claims that were later paid, and the average days to overturn, by first denial reason.

    Requires all remittance versions, because the payment often overwrites the denial in the current table.
    """
    first_denial = F.min(
        F.struct("_source_ts", *nulls_last("denial_reason_code"))
    ).alias("denial")
    denials = eob_versions.filter(_IS_DENIED).groupBy("claim_id").agg(first_denial)
    # The last payment of each day is enough to find the first day with a payment after the denial.
    payments = eob_versions.filter("adjudication_status = 'paid' AND paid_amount > 0")
    payment_days = payments.groupBy(
        "claim_id", utc_date("_source_ts").alias("day")
    ).agg(F.max("_source_ts").alias("last"))

    lag_days = F.when(
        F.col("last") > F.col("denial._source_ts"),
        F.datediff("day", utc_date("denial._source_ts")),
    )
    by_claim = denials.join(payment_days, "claim_id", "left").groupBy(
        "claim_id", "denial.denial_reason_code"
    )
    return (
        by_claim.agg(F.min(lag_days).alias("days"))
        .groupBy("denial_reason_code")
        .agg(
            F.count("*").alias("denied_claims"),
            F.count("days").alias("overturned_claims"),
            share(F.count("days"), F.count("*")).alias("overturn_share"),
            F.avg("days").alias("avg_days_to_overturn"),
        )
    )


def flag_denial_spikes(
    eobs: DataFrame,
    baseline_months: int = 6,
    factor: Fraction = Fraction(3, 2),
    min_denials: int = 5,
) -> DataFrame:
    """Compute each payer's monthly denial rate and flag months above ``factor`` times the trailing baseline."""
    dated_eobs = eobs.filter("payment_date IS NOT NULL")
    monthly_counts = dated_eobs.groupBy(
        "payer_id", F.trunc("payment_date", "month").alias("month_start")
    ).agg(
        F.count("*").alias("eob_count"),
        F.count_if(F.expr(_IS_DENIED)).alias("denied_count"),
    )
    denied = F.col("denied_count")
    total = F.col("eob_count")
    window = (
        Window.partitionBy("payer_id")
        .orderBy(month_number("month_start"))
        .rangeBetween(-baseline_months, -1)
    )
    baseline_denied = F.sum(denied).over(window)
    baseline_total = F.sum(total).over(window)
    is_spike = (denied >= min_denials) & (
        _rate_excess(denied, total, baseline_denied, baseline_total, factor) > 0
    )
    return monthly_counts.withColumns(
        {
            "denied_share": share(denied, total),
            "baseline_share": share(baseline_denied, baseline_total),
            "is_spike": is_spike.eqNullSafe(True),
        }
    )


def frequent_denials(
    claims: DataFrame, eobs: DataFrame, min_share: Fraction = Fraction(1, 500)
) -> DataFrame:
    """Return the payer, procedure and reason combinations that account for at least ``min_share`` of all denials.

    Callers may treat ``approx_count`` as an estimate, but it is exact: counts are partially aggregated before the
    shuffle, so a frequent-items sketch would save nothing.
    """
    reason_counts = (
        eobs.filter(_IS_DENIED).groupBy("claim_id", "denial_reason_code").count()
    )
    denial_groups = reason_counts.join(claims, "claim_id").groupBy(
        "payer_id", "procedure_code", "denial_reason_code"
    )
    counts = materialize(denial_groups.agg(F.sum("count").alias("approx_count")))
    is_frequent = (
        F.col("approx_count") * min_share.denominator
        >= F.col("total_denials") * min_share.numerator
    )
    return counts.withColumn(
        "total_denials", counts.agg(F.sum("approx_count")).scalar()
    ).filter(is_frequent)


def mine_denial_patterns(
    outcomes: DataFrame,
    attributes: Sequence[str] = PATTERN_ATTRIBUTES,
    max_length: int = 3,
    min_denials: int = 5,
    min_support: Fraction = Fraction(1, 1000),
    min_lift: Fraction = Fraction(2),
) -> DataFrame:
    """Mine association rules from up to ``max_length`` claim attributes to denial, given claims with ``was_denied``.

    A null attribute in the result is a wildcard. A pattern needs at least ``min_denials`` denied claims,
    ``min_support`` of all denied claims, and a denial rate of ``min_lift`` times that of all claims with a remittance.
    """
    grouped = outcomes.filter("was_denied IS NOT NULL").groupBy(*attributes)
    counts = materialize(
        grouped.agg(
            F.count("*").alias("claim_count"),
            F.count_if("was_denied").alias("denied_count"),
        )
    )
    claim_count = F.col("claim_count")
    denied_count = F.col("denied_count")
    count_aggs = (
        F.sum(claim_count).alias("claim_count"),
        F.sum(denied_count).alias("denied_count"),
    )
    total_claims, total_denied = (
        count or 0 for count in counts.agg(*count_aggs).first()
    )
    is_frequent = denied_count >= max(min_denials, ceil(total_denied * min_support), 1)

    # Apriori pruning: an infrequent value cannot be in a frequent pattern, so null it before expanding grouping sets.
    # Each attribute has at most 1 / min_support frequent values.
    items = (
        counts.unpivot(denied_count, list(attributes), "attribute", "value")
        .dropna()
        .groupBy("attribute", "value")
    )
    frequent_rows = items.agg(count_aggs[1]).filter(is_frequent).collect()
    frequent = {
        name: [row.value for row in frequent_rows if row.attribute == name]
        for name in attributes
    }
    pruned = counts.groupBy(
        *(
            F.when(F.col(name).isin(frequent[name]), F.col(name)).alias(name)
            for name in attributes
        )
    )

    grouping_sets = [
        list(subset)
        for length in range(max_length)
        for subset in combinations(attributes, length + 1)
    ]
    wildcard_count = F.bit_count(F.grouping_id()).alias("left_out")
    # Repartition explicitly: AQE would size tasks for the small input, not for the rows that grouping sets expand it to.
    repartitioned = pruned.agg(*count_aggs).repartition(
        outcomes.sparkSession.sparkContext.defaultParallelism
    )
    patterns = repartitioned.groupingSets(grouping_sets, *attributes).agg(
        *count_aggs, wildcard_count
    )
    # A null in a grouped column is a missing or pruned value rather than a wildcard, so drop those patterns.
    valid_patterns = patterns.filter(
        sum(F.col(name).isNull().cast("int") for name in attributes)
        == F.col("left_out")
    )

    meets_min_lift = (
        _rate_excess(
            denied_count,
            claim_count,
            F.lit(total_denied),
            F.lit(total_claims),
            min_lift,
        )
        >= 0
    )
    confidence = share(denied_count, claim_count)
    lift = F.try_divide(confidence, share(F.lit(total_denied), F.lit(total_claims)))
    rules = valid_patterns.filter(is_frequent & meets_min_lift)
    return rules.select(
        *attributes,
        claim_count,
        denied_count,
        confidence.alias("confidence"),
        lift.alias("lift"),
    )
