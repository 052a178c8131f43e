"""Provider billing reports: filing lag, claim corrections, care episodes and price-volume-mix analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimtally.functions.dates import aging_bucket, fiscal_year
from claimtally.functions.money import cast_to_total, percent, rounded_quotient, total
from claimtally.operators.latest import latest_per_key
from claimtally.operators.ordered import SlicedWindow, lag_value
from claimtally.reports.balances import claim_balances


def filing_lags(claims: DataFrame, eobs: DataFrame) -> DataFrame:
    """Summarize claims and denials per payer and filing lag bucket (days from service to submission).

    The bucket is ``unknown`` if the submission date is null or precedes the service date.
    """
    lag_days = F.datediff("submission_date", "service_date")
    is_denied = F.col("adjudication_status") == "denied"
    lag_bucket = (
        F.when(lag_days >= 0, aging_bucket(lag_days))
        .otherwise("unknown")
        .alias("filing_lag")
    )
    balances = claim_balances(claims, eobs, F.bool_or(is_denied).alias("has_denial"))
    bucket_totals = balances.groupBy("payer_id", lag_bucket).agg(
        F.count("*").alias("claim_count"),
        F.count_if("has_denial").alias("denied_claim_count"),
        total("billed_amount").alias("billed_total"),
        total("denied_total").alias("denied_total"),
    )
    return bucket_totals.withColumn(
        "denial_rate", percent(F.col("denied_claim_count"), F.col("claim_count"))
    )


def summarize_corrections(
    claim_versions: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Count corrections and sum their charge changes per provider organization and field.

    Each version is compared with the previous valid one and counted under its own organization, once per changed
    field. Resent records are not corrections, and versions with the same timestamp are deduplicated first.
    """
    version_key = ["claim_id", "_source_ts"]
    versions = latest_per_key(
        claim_versions, version_key, "_source_ts", [*version_key, *fields]
    )
    lagged = SlicedWindow(versions, ["claim_id"], ["_source_ts"]).annotate(
        versions, before=lag_value(F.struct(*fields))
    )
    previous = F.col("before")
    changed_fields = F.array_compact(
        F.array(
            *(F.when(~F.col(name).eqNullSafe(previous[name]), name) for name in fields)
        )
    )
    changes = lagged.filter(previous.isNotNull()).withColumn(
        "field_name", F.explode(changed_fields)
    )
    return changes.groupBy("provider_organization", "field_name").agg(
        F.count("*").alias("correction_count"),
        total(F.col("billed_amount") - previous["billed_amount"]).alias(
            "charge_change"
        ),
    )


def build_care_episodes(claims: DataFrame, eobs: DataFrame, gap_days: int) -> DataFrame:
    """Sessionize each patient's claims into chronologically numbered episodes, with billed, paid and balance totals.

    An episode ends when the next service date is more than ``gap_days`` later. Claims without a patient are excluded.
    Claims are pre-aggregated by day, so each window partition has at most one row per date, even for skewed patients.
    """
    balances = claim_balances(claims.filter("patient_id IS NOT NULL"), eobs)
    daily_totals = balances.groupBy("patient_id", "service_date").agg(
        F.count("*").alias("claims"),
        F.sum("billed_amount").alias("billed_total"),
        *(F.sum(name).alias(name) for name in ("paid_total", "balance")),
    )
    patient_window = Window.partitionBy("patient_id").orderBy("service_date")
    exceeds_gap = (
        F.datediff("service_date", F.lag("service_date").over(patient_window))
        > gap_days
    )
    episode_number = (F.count_if("after_gap").over(patient_window) + 1).cast("int")
    episode_days = daily_totals.withColumn("after_gap", exceeds_gap).withColumn(
        "spell_no", episode_number
    )
    return episode_days.groupBy("patient_id", "spell_no").agg(
        F.min("service_date").alias("first_service_date"),
        F.max("service_date").alias("last_service_date"),
        F.sum("claims").alias("claim_count"),
        *(
            total(name).alias(name)
            for name in ("billed_total", "paid_total", "balance")
        ),
    )


def charge_bridge(claims: DataFrame) -> DataFrame:
    """Decompose each payer's year-over-year change in charges into volume, price and mix effects.

    Only consecutive fiscal years that both have claims are compared. ``volume_effect`` is the change in claim count
    at the prior year's mean charge. ``price_effect`` is the amount billed above prior-year mean charges for procedures
    present in both years. ``mix_effect`` is the residual: the shift between procedures, including new and dropped
    ones. The three effects sum to the total change, to the cent.
    """
    procedure_totals = claims.groupBy(
        "payer_id", "procedure_code", fiscal_year("service_date").alias("year")
    ).agg(F.count("*").alias("claims"), F.sum("billed_amount").alias("billed"))
    exploded = procedure_totals.withColumn(
        "fiscal_year", F.explode(F.array("year", F.col("year") + 1))
    )
    is_current_year = F.col("fiscal_year") == F.col("year")
    year_over_year = exploded.groupBy("payer_id", "fiscal_year", "procedure_code").agg(
        *(
            F.sum(F.when(is_current_year, F.col(name))).alias(name)
            for name in ("claims", "billed")
        ),
        *(
            F.sum(F.when(~is_current_year, F.col(name))).alias(f"prior_{name}")
            for name in ("claims", "billed")
        ),
    )
    billed_at_prior_prices = rounded_quotient(
        F.col("claims") * F.col("prior_billed"), F.col("prior_claims"), 2
    )
    yearly_totals = year_over_year.groupBy("payer_id", "fiscal_year").agg(
        F.sum("prior_claims").alias("prior_claim_count"),
        F.sum("claims").alias("claim_count"),
        total("prior_billed").alias("prior_billed_total"),
        total("billed").alias("billed_total"),
        total(F.col("billed") - billed_at_prior_prices).alias("price_effect"),
    )
    prior_count = F.col("prior_claim_count")
    prior_total = F.col("prior_billed_total")
    volume_effect = cast_to_total(
        rounded_quotient(
            (F.col("claim_count") - prior_count) * prior_total, prior_count, 2
        )
    )
    mix_effect = cast_to_total(
        F.col("billed_total") - prior_total - F.col("price_effect") - volume_effect
    )
    return yearly_totals.filter(
        "prior_claim_count > 0 AND claim_count > 0"
    ).withColumns({"volume_effect": volume_effect, "mix_effect": mix_effect})
