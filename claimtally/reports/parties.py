"""Payer performance metrics and provider entity resolution."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimtally.functions.dates import days_outstanding
from claimtally.functions.money import share, total
from claimtally.operators.components import connected_components
from claimtally.operators.skew import join_summary
from claimtally.sources.scratch import materialize


def build_payer_scorecard(outcomes: DataFrame) -> DataFrame:
    """Compute claim counts, denial and first-pass rates, and exact days-to-pay percentiles per billed payer.

    ``outcomes`` are claims from :func:`~claimtally.reports.balances.with_outcome`. They are pre-aggregated by payer
    and days to pay, so each partition of the percentile window has one row per distinct number of days.
    """
    histogram = outcomes.groupBy("payer_id", "days_to_pay").agg(
        F.count("*").alias("claims"),
        F.count("was_denied").alias("answered"),
        F.count_if("was_denied").alias("denied"),
        F.count_if("first_pass").alias("first_pass"),
        F.count("days_to_pay").alias("paid"),
    )
    window = Window.partitionBy("payer_id")
    cumulative_counts = histogram.withColumns(
        {
            "paid_by_then": F.sum("paid").over(window.orderBy("days_to_pay")),
            "paid_ever": F.sum("paid").over(window),
        }
    )

    def percentile(level: int) -> Column:
        return F.min(
            F.when(
                F.col("paid_by_then") * 100 >= F.col("paid_ever") * level,
                F.col("days_to_pay"),
            )
        )

    return cumulative_counts.groupBy("payer_id").agg(
        F.sum("claims").alias("claim_count"),
        F.sum("answered").alias("answered_count"),
        share(F.sum("denied"), F.sum("answered")).alias("denied_share"),
        share(F.sum("first_pass"), F.sum("answered")).alias("first_pass_share"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
    )


def payment_survival_curves(outcomes: DataFrame, as_of: date | None) -> DataFrame:
    """Estimate, per billed payer, the share of claims still unpaid at each observed number of days to payment.

    Percentiles over paid claims alone are biased towards payers that leave many unpaid. This uses the Kaplan-Meier
    estimator, treating claims that are still unpaid on ``as_of`` as right-censored.
    """
    days_observed = days_outstanding("submission_date", as_of)
    days_to_pay = F.datediff("first_paid", "submission_date")
    durations = outcomes.groupBy(
        "payer_id", F.least(days_observed, days_to_pay).alias("days_waited")
    ).agg(
        F.count("*").alias("claims"),
        F.count_if(days_to_pay <= days_observed).alias("paid_count"),
    )
    window = Window.partitionBy("payer_id")
    at_risk_count = F.sum("claims").over(window.orderBy(F.desc("days_waited")))
    event_table = (
        durations.filter("days_waited >= 0")
        .withColumn("waiting_count", at_risk_count)
        .filter("paid_count > 0")
    )
    survival = F.product(1 - F.col("paid_count") / F.col("waiting_count")).over(
        window.orderBy("days_waited")
    )
    return event_table.select(
        "payer_id",
        "days_waited",
        "waiting_count",
        "paid_count",
        survival.alias("unpaid_share"),
    )


def provider_groups(reconciled_claims: DataFrame) -> DataFrame:
    """Group provider NPIs into connected components linked by shared organisation names.

    Each NPI is returned with its group's minimum NPI, size and net receivables. The input comes from
    :func:`~claimtally.plans.gold.reconcile_claims`, which includes every claim and flags the exceptions.
    """
    by_npi_and_org = reconciled_claims.filter("provider_npi != ''").groupBy(
        "provider_npi", "provider_organization"
    )
    outstanding = F.when(F.col("is_exception"), F.col("variance_amount"))
    npi_org_totals = materialize(by_npi_and_org.agg(F.sum(outstanding).alias("net_ar")))

    # Linking each NPI to its organisation's minimum NPI connects them all without generating every pair.
    with_org_name = npi_org_totals.filter("provider_organization != ''")
    min_npis = with_org_name.groupBy("provider_organization").agg(
        F.min("provider_npi").alias("anchor")
    )
    edges = join_summary(
        min_npis,
        with_org_name,
        ["provider_organization"],
        ["provider_npi", "provider_organization"],
    )
    components = connected_components(edges, "provider_npi", "anchor").toDF(
        "provider_npi", "group_npi"
    )

    npi_totals = npi_org_totals.groupBy("provider_npi").agg(
        F.sum("net_ar").alias("net_ar")
    )
    members = npi_totals.join(components, "provider_npi", "left").withColumn(
        "group_npi", F.coalesce("group_npi", "provider_npi")
    )
    group_totals = members.groupBy("group_npi").agg(
        F.count("*").alias("group_size"), total("net_ar").alias("group_net_ar")
    )
    members_with_totals = join_summary(
        group_totals, members, ["group_npi"], ["provider_npi"]
    )
    return members_with_totals.select(
        "provider_npi", "group_npi", "group_size", "group_net_ar"
    )
