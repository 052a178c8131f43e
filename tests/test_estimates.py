"""Test sketch estimates and the audit sample against exact results computed in Python."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from claimtally.plans.books import YEAR_END, Books
from claimtally.reports import queries
from claimtally.reports.worklists import audit_sample
from tests.support import assert_same_rows


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, samples, awkward_dir):
    return str(samples / "sf0.1") if request.param == "sample" else awkward_dir


@pytest.fixture(scope="module")
def exceptions(spark, data_dir):
    return Books(spark, data_dir).exceptions(YEAR_END).collect()


def _group_rows(rows, *key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in key_columns)].append(row)
    return groups


def test_distinct_counts_from_stored_sketches_are_within_five_percent(
    spark, data_dir, exceptions
):
    groups = _group_rows(exceptions, "payer_name", "fiscal_year")
    estimates = queries.approx_distinct_rollup(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for estimate in estimates:
        group = groups[estimate.payer_name, estimate.fiscal_year]
        assert estimate.exception_rows == len(group)
        for approx_count, column in (
            (estimate.approx_claims, "claim_id"),
            (estimate.approx_patients, "patient_id"),
        ):
            assert approx_count == pytest.approx(
                len({row[column] for row in group} - {None}), rel=0.05
            )


def test_approx_quantiles_are_input_values_within_rank_tolerance(
    spark, data_dir, exceptions
):
    rows_by_payer = _group_rows(exceptions, "payer_name")
    estimates = queries.approx_outstanding_quantiles(spark, data_dir).collect()
    assert len(estimates) == 3 * len(rows_by_payer)
    for estimate in estimates:
        for column in ("variance_amount", "days_outstanding"):
            values = sorted(row[column] for row in rows_by_payer[estimate.payer_name,])
            min_rank = bisect_left(values, estimate[column]) + 1
            max_rank = bisect_right(values, estimate[column])
            target_rank = estimate.percent_level * len(values) / 100
            tolerance = 0.005 * len(values) + 1
            assert estimate.exception_rows == len(values)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= target_rank <= max_rank + tolerance
            )


def test_audit_sample_draws_up_to_ten_per_stratum_and_weights_sum_to_population(
    spark, data_dir, exceptions
):
    strata = _group_rows(exceptions, "payer_id", "ar_aging_bucket")
    sampled_strata = _group_rows(
        queries.exception_audit_sample(spark, data_dir).collect(),
        "payer_id",
        "ar_aging_bucket",
    )
    assert sampled_strata.keys() == strata.keys()
    for stratum, sample in sampled_strata.items():
        claims = _group_rows(strata[stratum], "claim_id")
        assert sorted(row.draw_no for row in sample) == list(
            range(1, min(10, len(claims)) + 1)
        )
        assert len({row.claim_id for row in sample}) == len(sample)
        assert sum(row.sample_weight for row in sample) == pytest.approx(len(claims))
        assert all(
            row.outstanding
            == sum(record.variance_amount for record in claims[row.claim_id,])
            for row in sample
        )


def test_audit_sample_is_deterministic_per_seed_and_unbiased(spark):
    # Claim n has 2n + 1 exception rows.
    exceptions = spark.range(40 * 40).selectExpr(
        "string(int(sqrt(id))) AS claim_id",
        "'P' AS payer_id",
        "'0-30' AS ar_aging_bucket",
        "id AS variance_amount",
    )
    assert_same_rows(
        audit_sample(exceptions, seed=1),
        audit_sample(exceptions.repartition(5), seed=1),
    )
    sampled_rows = reduce(
        DataFrame.union, (audit_sample(exceptions, seed) for seed in range(12))
    ).collect()
    sample_counts = Counter(int(row.claim_id) for row in sampled_rows)
    assert len(sample_counts) >= 35
    assert sum(sample_counts[claim_id] for claim_id in range(20)) == pytest.approx(
        60, abs=15
    )
