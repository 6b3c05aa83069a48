"""Test models against held-out data and simple baselines, and estimates against exact values."""

import math
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeansSummary
from pyspark.sql import DataFrame

from linewatch.functions.instants import DAY, HOUR, to_instant
from linewatch.models.behaviour import service_behaviour_clusters, unusual_service_days
from linewatch.models.repair_time import outage_duration_model, repair_time_weibull_fit
from linewatch.models.risk import outage_risk_model
from linewatch.plans import customer_impact, network_health, predictions
from linewatch.plans.defaults import FORECAST_START, TRAINING_END
from linewatch.plans.sql import with_shared_views
from linewatch.schemas import BUSINESS, DOWN, UP
from tests.comparison import assert_rows, collect_sorted_rows, run_sql
from tests.samples import at, make_feeds, format_iso, write_tables

TRAINING_END_TIME = to_instant(TRAINING_END).replace(tzinfo=None)
FORECAST_START_TIME = to_instant(FORECAST_START).replace(tzinfo=None)


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return pd.DataFrame(collect_sorted_rows(df), columns=df.columns)


def view(name: str, data_dir: str) -> pd.DataFrame:
    columns, rows = run_sql(with_shared_views(f"SELECT * FROM {name}"), data_dir)
    return pd.DataFrame(rows, columns=columns)


@pytest.fixture(scope="module")
def outages(medium_dir) -> pd.DataFrame:
    return view("outages_now", medium_dir)


def perturb_future_reports(data_dir: str, start: datetime, output_dir) -> str:
    """Write a copy of the reports, dropping every tenth one at or after `start`."""
    reports = view("reports", data_dir)
    filtered = reports[(reports.time < start) | (reports.index % 10 > 0)]
    rows = [
        (format_iso(time.to_pydatetime()), *rest)
        for time, *rest in filtered.itertuples(index=False)
    ]
    return write_tables(output_dir, monitoring_events=rows)


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_risk_model_meets_baseline_auc_without_leakage(
    spark, medium_dir, outages, tmp_path
):
    result = to_pandas(predictions.outage_risk_model(spark, medium_dir)).set_index(
        "service_id"
    )
    signals = view("signals", medium_dir)
    assert set(result.index) == set(
        signals[signals.time <= TRAINING_END_TIME].service_id
    )
    past_counts = outages[outages.since <= TRAINING_END_TIME].service_id.value_counts()
    assert result.past_outages.equals(past_counts.reindex(result.index, fill_value=0))
    holdout_failures = outages[outages.since > TRAINING_END_TIME].service_id
    assert (result.had_outage == result.index.isin(holdout_failures)).all()
    assert result.risk.between(0, 1).all()
    baseline_auc = compute_roc_auc(result.past_outages, result.had_outage)
    assert compute_roc_auc(result.risk, result.had_outage) >= baseline_auc - 0.01
    assert result.risk.mean() == pytest.approx(result.had_outage.mean(), abs=0.1)

    perturbed_dir = perturb_future_reports(
        medium_dir, TRAINING_END_TIME + timedelta(seconds=1), tmp_path
    )
    perturbed_df = predictions.outage_risk_model(spark, perturbed_dir)
    assert_rows(perturbed_df.select("service_id", "risk"), result.risk.items())


def test_risk_falls_back_to_outage_rate_with_insufficient_history(spark):
    feeds = make_feeds(spark, [(0, "calm", UP), (0, "shaky", DOWN)], as_of=DAY)
    risk = dict(
        collect_sorted_rows(
            outage_risk_model(feeds, format_iso(at(HOUR))).select("service_id", "risk")
        )
    )
    assert 0 < risk["calm"] < risk["shaky"] < 1


def compute_relative_rmse(result: pd.DataFrame, outages: pd.DataFrame) -> float:
    closed = outages[~outages.is_open].assign(
        log=lambda df: np.log1p(df.duration_seconds)
    )
    training = closed[closed.until <= TRAINING_END_TIME]
    holdout = closed[closed.since > TRAINING_END_TIME]
    columns = ["service_id", "since", "duration_seconds"]
    assert result.iloc[:, :3].values.tolist() == sorted(
        holdout[columns].values.tolist()
    )

    service_mean = holdout.service_id.map(training.groupby("service_id").log.mean())
    baseline_mse = (
        (service_mean.fillna(training.log.mean()) - holdout.log) ** 2
    ).mean()
    mse = (
        (np.log1p(result.predicted_seconds) - np.log1p(result.duration_seconds)) ** 2
    ).mean()
    return math.sqrt(mse / baseline_mse)


def test_duration_model_beats_service_mean_without_leakage(
    spark, medium_dir, outages, tmp_path
):
    result = to_pandas(predictions.outage_duration_model(spark, medium_dir))
    assert compute_relative_rmse(result, outages) < 1

    perturbed_dir = perturb_future_reports(
        medium_dir, TRAINING_END_TIME + timedelta(seconds=1), tmp_path
    )
    perturbed_result = to_pandas(
        predictions.outage_duration_model(spark, perturbed_dir)
    )
    merged = result.merge(perturbed_result, on="service_id")
    assert np.allclose(merged.predicted_seconds_x, merged.predicted_seconds_y)


def test_models_are_robust_to_mass_outage(spark, medium_dir, tmp_path):
    reports = view("reports", medium_dir).itertuples(index=False)
    rows = [(format_iso(time.to_pydatetime()), *rest) for time, *rest in reports]
    # Simulate a mass outage across many services that otherwise never fail.
    transitions = {
        DOWN: TRAINING_END_TIME - timedelta(days=4),
        UP: TRAINING_END_TIME - timedelta(days=4, minutes=-30),
    }
    rows += [
        (format_iso(t), f"hit-{n}", status, t)
        for n in range(20_000)
        for status, t in transitions.items()
    ]
    mass_outage_dir = write_tables(tmp_path, monitoring_events=rows)

    risks = to_pandas(predictions.outage_risk_model(spark, mass_outage_dir))
    baseline_auc = compute_roc_auc(risks.past_outages, risks.had_outage)
    assert compute_roc_auc(risks.risk, risks.had_outage) >= baseline_auc - 0.01
    durations = to_pandas(predictions.outage_duration_model(spark, mass_outage_dir))
    assert compute_relative_rmse(durations, view("outages_now", mass_outage_dir)) < 1.04


def test_duration_model_predicts_zero_without_training_outages(spark):
    feeds = make_feeds(spark, [(10, "s", DOWN), (25, "s", UP)], as_of=100)
    assert_rows(
        outage_duration_model(feeds, format_iso(at(5))), [("s", at(10), 15, 0.0)]
    )


def test_forecast_beats_hourly_mean_without_leakage(spark, medium_dir, tmp_path):
    result = to_pandas(predictions.outage_volume_forecast(spark, medium_dir)).set_index(
        "hour_start"
    )
    all_outages = view("outages", medium_dir)
    by_hour = all_outages.groupby(all_outages.since.dt.floor("h"))
    volumes = by_hour.service_id.nunique().asfreq("h", fill_value=0)
    history = volumes[volumes.index < FORECAST_START_TIME]
    actual = volumes[volumes.index >= FORECAST_START_TIME][:72]
    assert result.actual_services.to_dict() == actual.to_dict()
    hourly_mean = (
        history.groupby(history.index.hour).mean()[actual.index.hour].to_numpy()
    )
    assert (result.forecast_services - actual).abs().mean() < (
        hourly_mean - actual
    ).abs().mean()

    perturbed_dir = perturb_future_reports(medium_dir, FORECAST_START_TIME, tmp_path)
    perturbed_df = predictions.outage_volume_forecast(spark, perturbed_dir)
    assert_rows(perturbed_df.drop("actual_services"), result.forecast_services.items())


def fit_weibull_by_bisection(
    seconds: np.ndarray, is_closed: np.ndarray
) -> tuple[float, float]:
    logs = np.log(seconds / seconds.max())
    low, high = 1e-4, 1e12
    for _ in range(200):
        shape = math.sqrt(low * high)
        score = (
            np.average(logs, weights=np.exp(shape * logs))
            - logs[is_closed].mean()
            - 1 / shape
        )
        low, high = (shape, high) if score < 0 else (low, shape)
    return shape, seconds.max() * (np.exp(shape * logs).sum() / is_closed.sum()) ** (
        1 / shape
    )


def test_weibull_fit_matches_maximum_likelihood_estimate(spark, medium_dir, outages):
    valid_outages = outages[
        outages.customer_id.notna() & (outages.duration_seconds > 0)
    ]
    expected = []
    for segment, group in valid_outages.fillna({"segment": ""}).groupby("segment"):
        seconds = group.duration_seconds.to_numpy()
        is_closed = ~group.is_open.to_numpy()
        if len(set(seconds[is_closed])) >= 2:
            counts = len(group), int(group.is_open.sum())
            expected.append(
                (
                    segment or None,
                    *counts,
                    *fit_weibull_by_bisection(seconds, is_closed),
                )
            )
    assert_rows(predictions.repair_time_weibull_fit(spark, medium_dir), expected)


@pytest.mark.parametrize(
    "ended, still_open", [([9000, 9001], []), ([1, 2], [10**6] * 5)]
)
def test_weibull_fit_in_extreme_cases(spark, ended, still_open):
    now = 2 * 10**6
    reports = [
        (now - duration, f"s{i}", DOWN) for i, duration in enumerate(ended + still_open)
    ]
    assignments = [(0, service, "c", BUSINESS) for _, service, _ in reports]
    reports += [(now, f"s{i}", UP) for i in range(len(ended))]
    (fit,) = collect_sorted_rows(
        repair_time_weibull_fit(make_feeds(spark, reports, assignments, now))
    )
    seconds = np.array(ended + still_open)
    is_closed = np.arange(len(seconds)) < len(ended)
    assert fit[3:] == pytest.approx(fit_weibull_by_bisection(seconds, is_closed))


def test_clusters_are_compact_and_ordered(spark, medium_dir, outages):
    clusters_df = predictions.service_behaviour_clusters(spark, medium_dir)
    result = to_pandas(clusters_df).set_index("service_id")
    features = outages.groupby("service_id").agg(
        outages=("since", "size"),
        down_seconds=("duration_seconds", "sum"),
        outage_days=("since", lambda starts: starts.dt.date.nunique()),
    )
    assert result[features.columns].equals(features)

    log_features = np.log1p(features)
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(result.cluster_id).mean()
    assert list(centroids.sum(axis=1).sort_values().index) == [0, 1, 2, 3, 4]
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == result.cluster_id).mean() > 0.99
    assert distances.min(axis=1).sum() < 0.3 * (points**2).to_numpy().sum()


@pytest.mark.parametrize("kinds", [1, 3, 5, 6])
def test_clusters_are_non_empty_with_few_distinct_points(spark, kinds):
    reports = [(100 - 2 ** (i % kinds), f"s{i}", DOWN) for i in range(2 * kinds)]
    result = to_pandas(
        service_behaviour_clusters(make_feeds(spark, reports, as_of=100))
    )
    assert set(result.cluster_id) == set(range(min(kinds, 5)))
    assert (result.groupby("down_seconds").cluster_id.nunique() == 1).all()


def test_empty_cluster_raises_error(spark, monkeypatch):
    monkeypatch.setattr(KMeansSummary, "clusterSizes", [2, 0])
    with pytest.raises(RuntimeError, match="empty"):
        service_behaviour_clusters(
            make_feeds(spark, [(0, "a", DOWN), (50, "b", DOWN)], as_of=100)
        )


def test_anomaly_detection_uses_per_service_baseline(spark):
    def make_daily_outages(service: str, day: int, count: int) -> list[tuple]:
        starts = [day * DAY + HOUR * n for n in range(count)]
        return [
            row for t in starts for row in ((t, service, DOWN), (t + 60, service, UP))
        ]

    reports = make_daily_outages("calm", 9, 14) + make_daily_outages("new", 13, 14)
    for day in range(14):
        reports += make_daily_outages("always flapping", day, 13 + day % 3)
        reports += [(day * DAY + 1800 + HOUR * n, "calm", UP) for n in range(24)]
        reports += [(day * DAY + HOUR * n, "polled", UP) for n in range(24) if day != 4]
    anomalies_df = unusual_service_days(make_feeds(spark, reports, as_of=14.5 * DAY))
    assert_rows(
        anomalies_df.select(
            "service_id", "report_date", "measure", "observed", "usual"
        ),
        [
            ("calm", at(9 * DAY).date(), "outages", 14, 0.0),
            ("new", at(13 * DAY).date(), "outages", 14, 0.0),
            ("polled", at(4 * DAY).date(), "reports", 0, 24.0),
        ],
    )


def test_early_outlier_report_does_not_shift_baseline(spark):
    outliers = {
        "40 days early": (-40, UP),
        "unset clock": (-20_179, UP),
        "alarmed": (-400, DOWN),
    }
    reports = [
        (day * DAY, service, status) for service, (day, status) in outliers.items()
    ]
    reports += [
        (hour * HOUR, service, UP) for service in outliers for hour in range(30 * 24)
    ]
    anomalies_df = unusual_service_days(make_feeds(spark, reports, as_of=30 * DAY))
    expected = [
        (service, at(day * DAY).date()) for service, (day, _) in outliers.items()
    ]
    assert_rows(anomalies_df.select("service_id", "report_date"), expected)


def test_long_reporting_gap_is_flagged_daily_without_shifting_baseline(spark):
    reports = [
        (hour * HOUR, "s", UP) for hour in (*range(8 * 24), *range(30 * 24, 32 * 24))
    ]
    anomalies_df = unusual_service_days(make_feeds(spark, reports, as_of=45 * DAY))
    expected = [
        (at(day * DAY).date(), 0, 24.0) for day in (*range(8, 30), *range(32, 45))
    ]
    assert_rows(anomalies_df.select("report_date", "observed", "usual"), expected)


def test_anomaly_rate_is_low_on_recorded_data(spark, medium_dir, outages):
    anomaly_count = predictions.unusual_service_days(spark, medium_dir).count()
    assert 0 < anomaly_count < 0.02 * 38 * outages.service_id.nunique()


def test_approx_customer_counts_are_within_tolerance(spark, medium_dir, outages):
    assigned = outages[outages.customer_id.notna()].assign(
        day=lambda df: df.since.dt.date
    )
    result = collect_sorted_rows(
        customer_impact.approx_affected_customers(spark, medium_dir)
    )
    assert {row[0]: row[1] for row in result} == assigned.day.value_counts().to_dict()
    for day, _, *estimates in result:
        for lookback_days, estimate in zip((0, 6), estimates):
            exact = assigned[
                assigned.day.between(day - timedelta(lookback_days), day)
            ].customer_id.nunique()
            assert estimate == pytest.approx(exact, rel=0.03, abs=1)


def test_approx_quantiles_are_within_tolerance(spark, medium_dir, outages):
    by_day = outages.groupby(outages.since.dt.date).duration_seconds.apply(sorted)
    result = collect_sorted_rows(
        network_health.approx_duration_quantiles(spark, medium_dir)
    )
    assert [row[0] for row in result] == list(by_day.index)
    for day, count, *quantiles, max_duration in result:
        assert (count, max_duration) == (len(by_day[day]), by_day[day][-1])
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles):
            ranks = [
                rank
                for rank, value in enumerate(by_day[day], start=1)
                if value == estimate
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 1 + count / 1000
            )
