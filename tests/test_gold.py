"""Test reconciliation exception rules and the fiscal calendar."""

from datetime import UTC, date, datetime
from decimal import Decimal

from claimtally.plans import gold
from claimtally.plans.books import Books
from claimtally.reports.queries import claim_balances
from tests.support import claim, deliver, eob, rows

# Remittances as (status, paid amount, denied amount). Each claim is billed at 100.00.
REMITTANCES_BY_CLAIM = {
    "unanswered": [],
    "paid": [("paid", "100", None)],
    "cent short": [("paid", "99.99", "0")],
    "cent over": [("paid", "100.01", None)],
    "two cents short": [("paid", "99.98", "0")],
    "two cents over": [("paid", "100.02", None)],
    "denied in full": [("denied", "0", "100")],
    "denied in capitals": [("DENIED", None, "100")],
    "pending": [("pending", None, None)],
    "no status": [(None, "100", None)],
    "no status and short": [(None, "50", None)],
    "instalments": [("paid", "60", None), ("paid", "40", None)],
}


def _data_dir(tmp_path):
    eobs = [
        eob(
            claim_id,
            f"E{i}",
            adjudication_status=status,
            paid_amount=paid,
            denied_amount=denied,
        )
        for claim_id, remittances in REMITTANCES_BY_CLAIM.items()
        for i, (status, paid, denied) in enumerate(remittances)
    ]
    return deliver(
        tmp_path,
        raw_claims=list(map(claim, REMITTANCES_BY_CLAIM)),
        raw_eobs=[*eobs, eob("unknown", paid_amount="1")],
    )


def test_exception_boundary_cases(spark, tmp_path):
    exceptions = Books(spark, _data_dir(tmp_path)).exceptions(date(2025, 2, 1))
    assert rows(exceptions, "claim_id", "adjudication_status", "variance_amount") == [
        ("denied in full", "denied", 0),
        ("instalments", "paid", 40),
        ("instalments", "paid", 60),
        ("no status and short", "unsubmitted", 50),
        ("pending", "pending", 100),
        ("two cents over", "paid", Decimal("-0.02")),
        ("two cents short", "paid", Decimal("0.02")),
        ("unanswered", "unsubmitted", 100),
    ]
    assert set(rows(exceptions, "days_outstanding", "ar_aging_bucket")) == {
        (31, "31-60")
    }


def test_partial_payments_settle_claim_although_each_is_an_exception(spark, tmp_path):
    states = dict(
        rows(claim_balances(spark, _data_dir(tmp_path)), "claim_id", "balance_state")
    )
    expected = {
        "instalments": "settled",
        "cent over": "settled",
        "two cents over": "overpaid",
        "pending": "open",
    }
    assert states.items() >= expected.items()


def test_aging_as_of_date_defaults_to_today(spark, tmp_path):
    start_date = datetime.now(UTC).date()
    age_days = (
        Books(spark, _data_dir(tmp_path)).exceptions(None).first().days_outstanding
    )
    assert (
        (start_date - date(2025, 1, 1)).days
        <= age_days
        <= (datetime.now(UTC).date() - date(2025, 1, 1)).days
    )


def test_calendar_covers_ten_fiscal_years(spark):
    days = rows(gold.build_fiscal_calendar(spark))
    assert (len(days), sum(day[-1] for day in days)) == (3_652, 1_044)
    assert days[0] == (
        date(2020, 7, 1),
        2020,
        7,
        2021,
        1,
        "P01",
        1,
        "July 2020",
        4,
        False,
    )
    assert days[-1] == (
        date(2030, 6, 30),
        2030,
        6,
        2030,
        12,
        "P12",
        4,
        "June 2030",
        1,
        True,
    )
