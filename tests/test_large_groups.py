"""Test reports that use sliced windows on data skewed enough to trigger slicing."""

from random import Random

import pytest

from claimtally.reports import queries
from tests.support import (
    assert_matches_sql,
    claim,
    day,
    deliver,
    eob,
    rows,
    settings,
    task_metrics,
)

_GROUP_SIZE = 6_000


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write one payer/procedure pair with thousands of rates and denial reasons, and one claim with thousands of versions."""
    rng, claims, eobs = Random(5), [], []
    for i in range(_GROUP_SIZE):
        paid = str(rng.randrange(10_000) / 100)
        denied = str(rng.randrange(50))
        claims.append(claim(f"C{i}", procedure_code="X1"))
        eobs.append(
            eob(
                f"C{i}",
                paid_amount=paid,
                denied_amount=denied,
                denial_reason_code=f"R{i}",
            )
        )

        sent_day = rng.randrange(20_000) / 100
        claims.append(
            claim(
                "restless",
                sent_day,
                billed_amount=rng.choice("123"),
                _ingest_ts=day(sent_day + i % 3),
            )
        )
        eobs.append(
            eob(
                "restless",
                f"E{i}",
                rng.randrange(200),
                paid_amount=rng.choice(["5", "-5"]),
            )
        )
    return deliver(
        tmp_path_factory.mktemp("large_groups"), raw_claims=claims, raw_eobs=eobs
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.underpayments_against_norm,
        queries.denial_reason_pareto,
        queries.claims_version_history,
        queries.out_of_order_arrivals,
        queries.eob_variance_as_billed,
        queries.payment_reversal_matching,
        queries.exception_episodes,
    ],
)
def test_result_matches_reference_sql(spark, data_dir, query):
    result = query(spark, data_dir)
    assert not result.isEmpty()
    assert_matches_sql(result, query, data_dir)


def test_claim_with_many_versions_and_few_remittances_is_distributed_across_tasks(
    spark, tmp_path
):
    version_count, actual = 200_000, []
    claims = [
        claim("A", i / 1000, billed_amount=str(i + 1)) for i in range(version_count)
    ]
    data_dir = deliver(
        tmp_path,
        raw_claims=claims,
        raw_eobs=[eob("A", f"E{sent_day}", sent_day) for sent_day in (-1, 100, 300)],
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        variances = queries.eob_variance_as_billed(spark, data_dir)
        tasks = task_metrics(
            spark,
            lambda: actual.extend(rows(variances, "billed_then", "restated_amount")),
        )
    assert actual == [(None, None), (100_001, 99_999), (200_000, 0)]
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < version_count / 4
    )
