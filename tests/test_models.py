"""Test that models beat naive baselines on held-out claims and handle unusual or missing training data."""

from datetime import date, timedelta
from statistics import mean

import numpy as np
import pytest

from claimtally.crosscheck import statement
from claimtally.models import queries, yields
from tests.support import assert_matches_sql, deliver, connect_duckdb, eob, rows

_TRAINING_FILTER = f"service_date < DATE '{queries.SCORING_START_DATE}'"


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def data_dir(request, samples):
    return str(samples / request.param)


def _query_duckdb(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(statement(sql)).fetchall()


def test_segments_have_low_within_cluster_variance(spark, data_dir):
    providers = queries.provider_segments(spark, data_dir).toPandas()
    features = providers[["denied_share", "open_share", "paid_share"]]
    centroids = features.groupby(providers.segment).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (
        np.choose(providers.segment, sq_distances.T).sum()
        <= ((features - features.mean()) ** 2).to_numpy().sum() / 2
    )
    assert (sq_distances.argmin(axis=1) == providers.segment).mean() >= 0.9


def test_segment_features_cover_all_providers_with_at_least_ten_claims(
    spark, awkward_dir
):
    expected = _query_duckdb(
        awkward_dir,
        """SELECT provider_npi, count(*), avg((denied_total > 0)::INT),
                  avg((balance_state IN ('open', 'unsubmitted'))::INT),
                  avg(least(greatest(paid_total / billed_amount, 0), 1))
           FROM balances WHERE provider_npi IS NOT NULL GROUP BY 1 HAVING count(*) >= 10""",
    )
    actual = rows(queries.provider_segments(spark, awkward_dir).drop("segment"))
    assert actual == [pytest.approx(row) for row in sorted(expected)]


def test_cash_forecast_beats_eight_week_lag_baseline(spark, samples):
    data_dir = str(samples / "sf0.1")
    weekly_sql = "SELECT payer_id, date_trunc('week', payment_date)::DATE, @total(paid_amount) FROM eobs GROUP BY 1, 2"
    actuals = {
        (payer, week): paid for payer, week, paid in _query_duckdb(data_dir, weekly_sql)
    }
    forecasts = rows(queries.cash_forecast(spark, data_dir))
    assert all(
        paid == actuals.get((payer, week), 0)
        for payer, week, paid, _forecast in forecasts
    )
    model_error = sum(
        abs(float(paid) - forecast) for _payer, _week, paid, forecast in forecasts
    )
    baseline_error = sum(
        abs(paid - actuals.get((payer, week - timedelta(weeks=8)), 0))
        for payer, week, paid, _forecast in forecasts
    )
    assert model_error <= 0.9 * float(baseline_error)


def test_cash_forecast_trains_only_on_historical_data(spark, tmp_path):
    payments = [
        eob("A", payer_id="steady", payment_date="2025-03-30"),
        eob("B", payer_id="steady", payment_date="2025-03-31", paid_amount="9000"),
        eob("C", payer_id="gone", payment_date="2022-07-04", paid_amount=None),
        eob("D", payer_id="new", payment_date="2025-04-01"),
        eob("E", payer_id=None),
    ]
    forecast = queries.cash_forecast(spark, deliver(tmp_path, raw_eobs=payments))
    assert (
        rows(forecast, "payer_id", "forecast_paid")
        == [("gone", 0.0)] * 8 + [("steady", 100.0)] * 8
    )


def test_cash_forecast_uses_full_training_window_and_weights_recent_weeks_higher(
    spark, tmp_path
):
    payment_dates = {
        "oldest": "2022-07-04",
        "recent": "2025-03-30",
        "too old": "2022-07-03",
    }
    payments = [
        eob(payer, payer_id=payer, payment_date=payment_date)
        for payer, payment_date in payment_dates.items()
    ]
    payments += [
        eob(payer, "E0", payer_id=payer, payment_date="2022-07-04", paid_amount="0")
        for payer in payment_dates
    ]
    forecast = queries.cash_forecast(
        spark, deliver(tmp_path, raw_eobs=payments), weeks=1
    )
    [(_, oldest), (_, recent), (_, too_old)] = rows(
        forecast, "payer_id", "forecast_paid"
    )
    assert too_old == 0 < oldest < recent


def test_yield_factors_match_reference_sql_above_window_size_limit(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(yields, "MAX_WINDOWED_BYTES", 0)
    assert_matches_sql(
        queries.payer_yield_factors(spark, awkward_dir),
        queries.payer_yield_factors,
        awkward_dir,
    )
