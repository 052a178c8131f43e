"""Tests for reports against hand-calculated results on small datasets, including boundary cases."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimtally.plans.queries import feed_field_profile
from claimtally.reports import queries
from tests.support import claim, day, deliver, eob, rows


@pytest.fixture
def report(spark, tmp_path):
    def run_report(query, claims=(), eobs=(), **options):
        return query(
            spark,
            deliver(tmp_path, raw_claims=list(claims), raw_eobs=list(eobs)),
            **options,
        )

    return run_report


def _denial(claim_id, eob_id="E1", sent=0, **values):
    return eob(
        claim_id, eob_id, sent, paid_amount="0", adjudication_status="denied", **values
    )


def test_charge_calendar_splits_charges_at_fiscal_year_end(report):
    service_dates = {
        "A": "2024-06-30",
        "B": "2024-06-30",
        "C": "2024-07-01",
        "too early": "2020-06-30",
    }
    df = report(
        queries.daily_charge_calendar,
        [claim(key, service_date=dt) for key, dt in service_dates.items()],
    )
    assert rows(df.agg(F.count("*"), F.sum("claim_count"))) == [(3652, 3)]
    assert rows(df.filter("calendar_date BETWEEN '2024-06-30' AND '2024-07-02'")) == [
        (date(2024, 6, 30), 2024, 6, 2024, 12, "P12", 4, "June 2024", 1, True, 2, 200),
        (date(2024, 7, 1), 2024, 7, 2025, 1, "P01", 1, "July 2024", 2, False, 1, 100),
        (date(2024, 7, 2), 2024, 7, 2025, 1, "P01", 1, "July 2024", 3, False, 0, 0),
    ]


def test_field_profile_distinguishes_null_empty_padded_and_unparseable_values(report):
    claims = [
        claim("A", 30.99, billed_amount=amount)
        for amount in (None, "", " 5", "N/A", "5")
    ] + [claim("A", 31)]
    assert rows(
        report(feed_field_profile, claims)
        .filter("field_name = 'billed_amount'")
        .drop("field_name")
    ) == [
        ("claims", date(2025, 1, 1), 5, 1, 1, 1, 2),
        ("claims", date(2025, 2, 1), 1, 0, 0, 0, 0),
    ]


def test_days_in_receivables_uses_three_month_lookback(report):
    claims = [claim("A", billed_amount="310")]
    eobs = [eob("A", paid_amount="150", adjusted_amount="10")]
    ar_days_df = report(
        queries.days_in_receivables,
        claims,
        eobs,
        first_month=date(2025, 1, 1),
        months=4,
    )
    assert rows(ar_days_df.drop("payer_id")) == [
        (date(2025, 1, 1), 310, 31, 0),
        (date(2025, 2, 1), 150, Decimal("28.55"), 50),
        (date(2025, 3, 1), 150, Decimal("43.55"), 50),
        (date(2025, 4, 1), 150, None, -1500),
    ]


def test_credit_balance_ages_from_start_of_current_credit_period(report):
    payments = [
        ("a cent", "2025-01-01", "100.01"),
        ("due", "2025-05-01", "100.02"),
        ("later", "2025-07-01", "500"),
        ("twice", "2025-01-01", "150"),
        ("twice", "2025-02-01", "-50"),
        ("twice", "2025-04-30", "20"),
        ("twice", "2025-06-30", "5"),
    ]
    eobs = [
        eob(key, dt, payment_date=dt, paid_amount=amount)
        for key, dt, amount in payments
    ]
    assert rows(
        report(
            queries.credit_balance_aging, [claim(key) for key, _, _ in payments], eobs
        )
    ) == [
        ("due", "P1", Decimal("0.02"), date(2025, 5, 1), 60, False),
        ("twice", "P1", 25, date(2025, 4, 30), 61, True),
    ]


def test_unpaid_curve_censors_open_claims_at_end_of_observation(report):
    submission_dates = {
        "A": "2025-06-01",
        "B": "2025-06-01",
        "paid later": "2025-06-01",
        "recent": "2025-06-15",
    }
    payment_dates = {"A": "2025-06-11", "B": "2025-06-21", "paid later": "2025-07-01"}
    claims = [claim(key, submission_date=dt) for key, dt in submission_dates.items()]
    df = report(
        queries.payer_unpaid_curves,
        claims,
        [eob(key, payment_date=dt) for key, dt in payment_dates.items()],
    )
    assert rows(df) == [("P1", 10, 4, 1, 0.75), ("P1", 20, 2, 1, 0.375)]


def test_only_later_positive_payment_overturns_first_denial(report):
    eobs = [_denial("A", denial_reason_code=code) for code in (None, "R2", "R1")]
    eobs += [eob("A", "E2", 3.5), eob("A", "E3", 9)]
    eobs += [
        _denial("B", denial_reason_code="R1"),
        eob("B", "E2"),
        eob("B", "E3", 1, paid_amount="0"),
    ]
    eobs += [
        _denial("C", sent=0.9),
        _denial("C", sent=1, denial_reason_code="R1"),
        eob("C", sent=1.1),
    ]
    assert rows(report(queries.denial_overturns, eobs=eobs)) == [
        (None, 1, 1, 1.0, 1.0),
        ("R1", 2, 1, 0.5, 3.0),
    ]


def test_denial_spike_requires_five_denials_and_rate_above_150_percent_of_baseline(
    report,
):
    monthly_denials = [
        ("at", 1, 4),
        ("at", 7, 6),
        ("over", 1, 4),
        ("over", 7, 7),
        ("few", 1, 0),
        ("few", 2, 4),
    ]
    monthly_denials += [("long ago", 1, 0), ("long ago", 8, 9)]
    eobs = [
        (_denial if i < denials else eob)(
            f"{payer}{month}-{i}", payer_id=payer, payment_date=f"2024-{month}-15"
        )
        for payer, month, denials in monthly_denials
        for i in range(10)
    ]
    later_months_df = report(queries.denial_spike_months, eobs=eobs).filter(
        "month(month_start) > 1"
    )
    assert rows(
        later_months_df, "payer_id", "denied_share", "baseline_share", "is_spike"
    ) == [
        ("at", 0.6, 0.4, False),
        ("few", 0.4, 0.0, False),
        ("long ago", 0.9, None, False),
        ("over", 0.7, 0.4, True),
    ]


def test_denial_pattern_requires_five_denials_and_lift_of_two(report):
    groups = [
        ("P1", "X", 5, 5),
        ("P1", "Y", 5, 0),
        ("P2", "Z", 4, 4),
        ("P3", "X", 6, 0),
        ("P3", None, 16, 0),
    ]
    visits = [
        (payer, code, i < denials)
        for payer, code, size, denials in groups
        for i in range(size)
    ]
    claims = [
        claim(str(i), payer_id=payer, procedure_code=code)
        for i, (payer, code, _) in enumerate(visits)
    ]
    eobs = [
        (_denial if is_denied else eob)(str(i))
        for i, (_, _, is_denied) in enumerate(visits)
    ]
    assert rows(report(queries.denial_pattern_rules, claims, eobs)) == [
        ("P1", None, None, None, None, 10, 5, 0.5, 2.0),
        ("P1", None, "X", None, None, 5, 5, 1.0, 4.0),
    ]


def test_payer_scorecard_counts_each_claim_once(report):
    claims = [claim(key, submission_date="2025-01-02") for key in "ABCDE"] + [
        claim("F", payer_id=None)
    ]
    eobs = [
        eob("A"),
        _denial("B"),
        eob("B", "E2", payment_date="2025-01-12"),
        eob("C", payment_date="2025-01-01"),
    ]
    eobs += [eob("D", paid_amount="0", adjudication_status="DENIED")]
    assert rows(report(queries.payer_scorecard, claims, eobs)) == [
        (None, 1, 0, None, None, None, None),
        ("P1", 5, 4, 0.25, 0.5, 10, 30),
    ]


def test_fiscal_year_comparison_uses_year_to_date_totals(report):
    billed_by_date = {
        "2023-07-01": "300",
        "2023-10-01": "900",
        "2024-08-31": "100",
        "2024-10-31": "1100.06",
    }
    claims = [
        claim(dt, service_date=dt, billed_amount=amount)
        for dt, amount in billed_by_date.items()
    ]
    assert rows(report(queries.fiscal_year_comparison, claims)) == [
        (None, 2024, 1, 300, 300, 0, None),
        (None, 2024, 4, 900, 1200, 0, None),
        (None, 2025, 2, 100, 100, 300, Decimal("-66.67")),
        (None, 2025, 4, Decimal("1100.06"), Decimal("1200.06"), 1200, Decimal("0.01")),
    ]


def test_collection_lag_uses_calendar_months_and_is_clamped_at_zero(report):
    paid_by_date = {
        "2024-12-31": "10",
        "2025-01-31": "40",
        "2025-02-01": "70",
        "2025-04-30": "-20",
        None: "5",
    }
    eobs = [
        eob("A", str(dt), payment_date=dt, paid_amount=amount)
        for dt, amount in paid_by_date.items()
    ]
    claims = [claim("A", service_date="2025-01-31"), claim("unanswered")]
    triangle_df = report(
        queries.collection_lag_triangle, claims, [*eobs, eob("orphan")]
    ).drop("service_month")
    assert rows(triangle_df) == [
        (0, 50, 50, 200, 0.25),
        (1, 70, 120, 200, 0.6),
        (3, -20, 100, 200, 0.5),
    ]


def test_orphan_eob_rematch_requires_unique_candidate(report):
    claims = map(claim, ["CL-1", "CL-2", "cl2", "--"])
    eobs = [eob(key, paid_amount="60") for key in (" cl.1é", "C L 2", "?", "CL-1")]
    assert rows(
        report(queries.orphan_eob_rematch, claims, eobs).drop("eob_id", "paid_amount")
    ) == [
        (" cl.1é", 1, "CL-1", 40),
        ("?", 0, None, None),
        ("C L 2", 2, None, None),
    ]


def test_exception_episodes_open_resolve_and_reopen(report):
    claims = [
        claim("A"),
        claim("A", 5, billed_amount="120"),
        claim("A", 7, billed_amount="90"),
        claim("B", 2),
    ]
    claims += [claim("A", 3, billed_amount="0"), claim("A", 8, billed_amount="70")]
    eobs = [
        eob("A", sent=1, adjudication_status="pending"),
        eob("A", sent=2.5, paid_amount="99.99"),
        eob("B"),
    ]
    eobs += [
        eob("A", sent=7, paid_amount="90"),
        eob("A", sent=8, paid_amount="70"),
        eob("A", "E2", 9, paid_amount="1"),
    ]
    episodes_df = report(queries.exception_episodes, claims, eobs)
    assert rows(
        episodes_df,
        "claim_id",
        "episode_no",
        F.unix_seconds("opened_ts"),
        "days_to_resolve",
    ) == [
        ("A", 1, day(0).timestamp(), 2),
        ("A", 2, day(5).timestamp(), 2),
        ("A", 3, day(9).timestamp(), None),
    ]


def test_date_correction_restates_both_months_and_stale_version_is_ignored(report):
    claims = [
        claim("A", 30.99),
        claim("A", 31, service_date="2025-02-01"),
        claim("A", 1, _ingest_ts=day(70)),
    ]
    january = date(2025, 1, 1)
    february = date(2025, 2, 1)
    assert rows(
        report(
            queries.closed_month_restatements,
            claims,
            [eob("orphan", payment_date=None)],
        )
    ) == [
        ("claims", january, january, 0, 100, 100, False),
        ("claims", january, february, 100, 0, -100, True),
        ("claims", february, february, 0, 100, 100, False),
        ("eob", None, january, 0, 100, 100, False),
    ]


def test_allowance_includes_payments_within_one_year_of_month_end(report):
    service_dates = {
        "half": "2023-06-10",
        "over": "2023-06-10",
        "new": "2025-06-10",
        "old": "2025-01-01",
    }
    payments = [
        ("half", "2024-06-29", "50"),
        ("half", "2024-06-30", "50"),
        ("over", "2023-07-01", "900"),
    ]
    claims = [claim(key, service_date=dt) for key, dt in service_dates.items()]
    eobs = [
        eob(key, dt, payment_date=dt, paid_amount=amount)
        for key, dt, amount in payments
    ]
    assert rows(
        report(
            queries.receivables_allowance,
            claims,
            eobs,
            first_month=date(2023, 6, 1),
            months=1,
        )
    ) == [
        ("P1", "0-30", 1, 100, 200, 150, 0.25, 25.0),
        ("P1", "120+", 1, 100, 0, 0, None, None),
    ]


def test_deposit_is_net_of_recoupments_and_reports_unapplied_amount(report):
    claims = [
        claim("A"),
        claim("A", 1),
        claim("B"),
        claim("dropped", billed_amount="0"),
    ]
    eobs = [
        eob("A", paid_amount="1"),
        eob("A", sent=1),
        eob("B", paid_amount="-30", payment_date="2025-02-03"),
    ]
    eobs += [
        eob("dropped", paid_amount="7"),
        eob("unknown", paid_amount=None),
        eob("A", "E2", payer_id="P2"),
    ]
    assert rows(report(queries.remittance_deposits, claims, eobs)) == [
        ("P1", "E1", date(2025, 2, 3), 4, 2, 30, 77, 7),
        ("P2", "E2", date(2025, 2, 1), 1, 0, 0, 100, 0),
    ]


def test_filing_lag_changes_bucket_after_30_days_and_counts_denied_claims_once(report):
    submission_dates = {
        "A": "2025-01-01",
        "B": "2025-01-31",
        "C": "2025-02-01",
        "D": "2024-12-31",
        "E": None,
    }
    claims = [claim(key, submission_date=dt) for key, dt in submission_dates.items()]
    eobs = [
        _denial("B", denied_amount="60"),
        _denial("B", "E2", denied_amount="40"),
        eob("C"),
    ]
    assert rows(report(queries.filing_lag_denials, claims, eobs).drop("payer_id")) == [
        ("0-30", 2, 1, 200, 100, 50),
        ("31-60", 1, 0, 100, 0, 0),
        ("unknown", 2, 0, 200, 0, 0),
    ]


def test_corrections_ignore_duplicates_invalid_versions_and_tiebreak_losers(report):
    claims = [
        claim("A"),
        claim("A", 1),
        claim("A", 2, billed_amount="0"),
        claim("A", 3, billed_amount="110"),
    ]
    claims += [
        claim("A", 3, billed_amount="120"),
        claim("A", 4, billed_amount="115", procedure_code="X"),
        claim("B"),
    ]
    assert rows(
        report(queries.claim_corrections, claims).drop("provider_organization")
    ) == [
        ("billed_amount", 2, 15),
        ("procedure_code", 1, -5),
    ]


def test_care_spells_split_when_gap_exceeds_30_days(report):
    service_dates = {
        "A": "2025-01-01",
        "B": "2025-01-01",
        "C": "2025-01-31",
        "D": "2025-03-03",
    }
    claims = [
        claim(key, patient_id="X", service_date=dt) for key, dt in service_dates.items()
    ] + [claim("nobody")]
    assert rows(
        report(
            queries.patient_care_spells,
            claims,
            [eob("A", paid_amount="70", adjusted_amount="20")],
        )
    ) == [
        ("X", 1, date(2025, 1, 1), date(2025, 1, 31), 3, 300, 70, 210),
        ("X", 2, date(2025, 3, 3), date(2025, 3, 3), 1, 100, 0, 100),
    ]


def test_charge_bridge_separates_price_volume_and_mix_effects(report):
    prior_year = [("2024-06-30", "visit", "100"), ("2024-06-30", "scan", "300")]
    current_year = [
        ("2024-07-01", "visit", "110"),
        ("2024-07-01", "visit", "120"),
        ("2024-07-01", "test", "50"),
    ]
    claims = [
        claim(str(i), service_date=dt, procedure_code=code, billed_amount=amount)
        for i, (dt, code, amount) in enumerate(prior_year + current_year)
    ]
    assert rows(report(queries.charge_bridge, claims)) == [
        ("P1", 2025, 2, 3, 400, 280, 30, 200, -350)
    ]
