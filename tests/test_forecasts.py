import math
from datetime import timedelta

import numpy as np
import pytest

from roadflow import schemas
from roadflow.jobs import models as jobs
from roadflow.operators import evaluation, events, forecasting, regression, training
from roadflow.plans import forecasts as plans
from roadflow.plans.defaults import BACKTEST_ORIGINS, FORECAST_START, HOLDOUT_START
from roadflow.plans.exploration_sql import HOURLY_MEDIAN
from roadflow.sources.dataset import Dataset
from roadflow.sources.scratch import materialize
from roadflow.sources.table import Table
from tests.support import (
    assert_rows_equal,
    at,
    collect_sorted_column,
    create_df,
    readings,
    collect_sorted_rows,
    run_sql,
)

pytestmark = pytest.mark.usefixtures("spark")

HOUR = timedelta(hours=1)
MONDAY = at("2021-11-01")


def event_hours(*start_times):
    return events.event_hours(
        create_df("start timestamp_ntz", [(at(start),) for start in start_times])
    )


def make_flat_model(train_end, changepoints=()):
    return create_df(
        schemas.MODEL_SCHEMA,
        [(1, MONDAY, at(train_end), 30.0, 0.0, changepoints, [], 2.0, -5.0, 1.0)],
    )


def load_hourly_series(dataset):
    """Return the observed median speeds, keyed by link ID and then by hour."""
    series_by_link = {}
    for link_id, ds, _, y in sorted(run_sql(dataset, HOURLY_MEDIAN).fetchall()):
        series_by_link.setdefault(link_id, {})[ds] = y
    return series_by_link


def filter_before_cutoff(series, cutoff):
    return {ds: y for ds, y in series.items() if ds < cutoff}


def compute_rmse(errors):
    return math.sqrt(np.mean(np.square(errors)))


@pytest.fixture(scope="module")
def planted(spark):
    """Return a synthetic 12-week series (changepoint at hour 1000, noise, a few outliers) and its fitted model."""
    rng = np.random.default_rng(3)
    hours = np.arange(12 * 168)
    is_weekend = hours % 168 >= 120
    is_event = hours % 97 == 0
    speeds = (
        40
        - 0.01 * np.maximum(hours - 1000, 0)
        + 6 * np.cos((hours - 3) / 24 * math.tau)
    )
    speeds += (
        4 * is_weekend
        - 9 * is_event
        + rng.normal(0, 1, len(hours))
        + 60 * (hours % 301 == 7)
    )
    columns = (
        [MONDAY + HOUR * int(hour) for hour in hours],
        speeds,
        is_weekend.astype(int),
        is_event.astype(int),
    )
    rows = [(1, *row) for row in zip(*columns, strict=True)]
    series_df = create_df(
        "link_id bigint, ds timestamp_ntz, y double, weekend int, event int", rows
    )
    return series_df, materialize(training.fit_models(series_df))


def test_event_flags_start_hour_and_previous_hour_except_for_quarter_hour_starts():
    series_df = create_df(
        "ds timestamp_ntz", [(at("2022-02-18") + HOUR * hour,) for hour in range(72)]
    )
    event_hours_df = event_hours(
        "2022-02-18 19:00", "2022-02-18 19:30", "2022-02-19 00:30", "2022-02-20 19:15"
    )
    flagged_df = events.with_flags(series_df, event_hours_df)
    assert flagged_df.count() == 72
    flags = [
        (ds.hour, weekend)
        for ds, weekend, _ in collect_sorted_rows(flagged_df.filter("event = 1"))
    ]
    assert flags == [(18, 0), (19, 0), (23, 0), (0, 1)]


@pytest.mark.parametrize(
    ("as_of", "train_end", "count"),
    [
        ("2022-02-17 00:00", "2022-02-16 23:00", 25),
        ("2022-02-17 00:30", "2022-02-16 23:00", 24),
        ("2022-02-17 00:00", "2022-02-02 00:00", 1),
        ("2022-02-17 00:00", "2022-02-01 23:00", 0),
    ],
)
def test_forecast_window_is_inclusive_and_capped_at_model_horizon(
    as_of, train_end, count
):
    recent_df = readings((1, 9.0, "2022-02-15"))
    report_df = forecasting.build_forecast_report(
        recent_df, make_flat_model(train_end), event_hours(), at(as_of)
    )
    assert report_df.filter("series = 'Forecast'").count() == count


def test_forecast_skips_links_without_recent_readings():
    stale_df = readings((1, 9.0, "2022-02-14 00:00"))
    assert forecasting.build_forecast_report(
        stale_df, make_flat_model("2022-02-16"), event_hours(), FORECAST_START
    ).isEmpty()


def test_prediction_interval_widens_only_with_changepoints():
    def compute_interval_widths(changepoints):
        forecast_df = forecasting.predict_with_trend_uncertainty(
            make_flat_model("2021-12-01", changepoints), event_hours()
        )
        return np.array(
            [
                upper - lower
                for _, lower, upper in collect_sorted_rows(
                    forecast_df, "ds", "yhat_lower", "yhat_upper"
                )
            ]
        )

    assert compute_interval_widths([]) == pytest.approx(2 * 1.2816)
    assert (np.diff(compute_interval_widths([(100.0, 0.01), (300.0, -0.03)])) > 0).all()


def test_trend_uncertainty_matches_simulated_future_changepoints():
    model_df = make_flat_model("2021-12-01", [(100.0, 0.01), (300.0, -0.03)])
    forecast_df = forecasting.predict_with_trend_uncertainty(model_df, event_hours())
    rng, shape = np.random.default_rng(4), (20_000, 8)
    changepoint_mask = np.arange(shape[1]) < rng.poisson(2 / 720 * 360, (shape[0], 1))
    drift = (
        changepoint_mask * rng.laplace(0, 0.02, shape) * rng.uniform(0, 360, shape)
    ).sum(axis=1)
    assert max(collect_sorted_column(forecast_df, "trend_sigma")) == pytest.approx(
        drift.std(), rel=0.05
    )


def test_rmse_and_mean_directional_accuracy():
    values = zip(
        [10.0, 12.0, 12.0, 9.0, 11.0], [11.0, 13.0, 13.0, 14.0, 12.0], strict=True
    )
    rows = [
        (1, MONDAY, MONDAY + HOUR * hour**2, y, yhat)
        for hour, (y, yhat) in enumerate(values)
    ]
    schema = "link_id bigint, issued_at timestamp_ntz, ds timestamp_ntz, y double, yhat double"
    predictions_df = create_df(schema, [*rows, (2, MONDAY, MONDAY, 5.0, 8.0)])
    assert_rows_equal(
        evaluation.compute_forecast_rmse(predictions_df),
        [(1, MONDAY, 5, 2.408319), (2, MONDAY, 1, 3.0)],
        tolerance=1e-6,
    )
    assert collect_sorted_rows(evaluation.compute_forecast_mda(predictions_df)) == [
        (1, MONDAY, 4, 0.5),
        (2, MONDAY, 0, None),
    ]


def test_training_recovers_synthetic_signal_parameters(planted):
    model = planted[1].first()
    daily_wave = next(wave for wave in model.waves if wave.period_hours == 24)
    assert (daily_wave.amplitude, daily_wave.peak_hour) == pytest.approx(
        (6, 3), abs=0.15
    )
    assert (model.intercept, model.weekend_effect, model.event_effect) == pytest.approx(
        (40, 4, -9), abs=0.8
    )


def test_detects_synthetic_changepoint(planted):
    changepoints = (
        training.extract_trend_changepoints(planted[1]).orderBy("ds").collect()
    )
    largest_changepoint = max(changepoints, key=lambda cp: abs(cp.slope_change))
    assert abs(largest_changepoint.ds - (MONDAY + 1000 * HOUR)) <= 72 * HOUR
    assert largest_changepoint.trend_speed == pytest.approx(40, abs=1)
    assert (
        changepoints[0].slope_before,
        changepoints[-1].slope_after,
    ) == pytest.approx((0, -0.24), abs=0.02)


def test_detects_changepoint_in_last_fifth_of_series():
    hours = np.arange(0, 10_000, 5)
    speeds = (
        40
        - 0.012 * np.maximum(hours - 8900, 0)
        + np.random.default_rng(6).normal(0, 2, len(hours))
    )
    changepoints = regression.fit(
        hours, speeds, np.zeros_like(hours), np.zeros_like(hours)
    )["changepoints"]
    assert max(changepoints, key=lambda cp: abs(cp["slope_change"]))[
        "start_hour"
    ] == pytest.approx(8900, abs=250)
    assert sum(cp["slope_change"] for cp in changepoints) == pytest.approx(
        -0.012, rel=0.2
    )


def test_detects_changepoints_for_most_roadwork_links(spark, medium_dataset):
    n_links = (
        Dataset(spark, medium_dataset)
        .roadwork_history.select("link_id")
        .distinct()
        .count()
    )
    assert (
        len(
            set(
                collect_sorted_column(
                    plans.roadwork_changepoints(spark, medium_dataset), "link_id"
                )
            )
        )
        > n_links / 2
    )


def test_changepoint_false_positive_rate_is_low_for_noisy_linear_trend():
    rng = np.random.default_rng(5)
    hours = np.arange(0, 7000, 7)
    no_flags = np.zeros_like(hours)
    series = (30 + hours / 2000 + rng.normal(0, 3, len(hours)) for _ in range(50))
    assert (
        np.mean(
            [
                bool(regression.fit(hours, y, no_flags, no_flags)["changepoints"])
                for y in series
            ]
        )
        < 0.2
    )


def test_scoring_stored_model_reproduces_training_rmse_and_prediction_interval(planted):
    series_df, model_df = planted
    input_df = series_df.select("link_id", "ds", "y").join(model_df, "link_id")
    predictions_df = forecasting.predict(input_df, series_df.filter("event = 1"), "y")
    y, yhat, lower, upper = np.array(
        collect_sorted_rows(predictions_df, "y", "yhat", "yhat_lower", "yhat_upper")
    ).T
    assert compute_rmse(y - yhat) == pytest.approx(model_df.first().sigma, rel=1e-9)
    assert upper - lower == pytest.approx(2 * model_df.first().half_band)
    assert 0.8 < np.mean((lower <= y) & (y <= upper)) < 0.82


@pytest.mark.parametrize(
    "speeds", [[7.0], [7.0, 9.0], [7.0] * 500, [7.0] * 499 + [900.0], [1e-3, 1e9] * 250]
)
def test_fit_on_edge_case_series_is_finite_and_no_worse_than_mean_baseline(speeds):
    hours = np.arange(len(speeds)) * 24
    model = regression.fit(
        hours, np.array(speeds), np.zeros_like(hours), np.ones_like(hours)
    )
    assert math.isfinite(
        model["intercept"]
        + model["slope"]
        + sum(wave["amplitude"] for wave in model["waves"])
    )
    assert model["sigma"] <= np.std(speeds) + 1e-9


def test_fits_one_model_per_link_on_its_hourly_series(spark, dataset):
    series_by_link = load_hourly_series(dataset)
    train_by_link = {
        link_id: train
        for link_id, series in series_by_link.items()
        if (train := filter_before_cutoff(series, FORECAST_START))
    }
    models_df = plans.fit_link_models(spark, dataset)
    expected = [
        (link_id, min(train), max(train), len(train), np.std([*train.values()]))
        for link_id, train in train_by_link.items()
    ]
    assert_rows_equal(models_df.drop("coefficients", "sigma"), expected, tolerance=1e-6)

    models = models_df.collect()
    assert all(
        np.isfinite(model.coefficients).all() and model.sigma <= model.y_std + 1e-6
        for model in models
    )
    assert (
        np.median(
            [
                model.sigma / model.y_std
                for model in models
                if model.n_hours >= 200 and model.y_std
            ]
        )
        <= 0.9
    )


def test_holdout_forecasts_beat_mean_baseline_with_expected_interval_coverage(
    spark, medium_dataset
):
    series_by_link = load_hourly_series(medium_dataset)
    train_by_link = {
        link_id: filter_before_cutoff(series, HOLDOUT_START)
        for link_id, series in series_by_link.items()
    }
    train_means = {
        link_id: np.mean([*train.values()])
        for link_id, train in train_by_link.items()
        if len(train) >= 200 and max(train) >= HOLDOUT_START - 72 * HOUR
    }
    rows = collect_sorted_rows(plans.forecast_holdout(spark, medium_dataset))
    forecast_hours = [HOLDOUT_START + HOUR * hour for hour in range(73)]
    assert [row[:2] for row in rows] == [
        (link_id, ds) for link_id in sorted(train_means) for ds in forecast_hours
    ]
    assert [row[2] for row in rows] == pytest.approx(
        [series_by_link[link_id].get(ds) for link_id, ds, *_ in rows]
    )

    mean, y, yhat, lower, upper = np.array(
        [(train_means[link_id], *rest) for link_id, _, *rest in rows if rest[0]]
    ).T
    assert np.abs(y - yhat).mean() < 0.7 * np.abs(y - mean).mean()
    assert 0.75 < np.mean((lower <= y) & (y <= upper)) < 0.95


def test_backtest_metrics_match_reference_and_mostly_beat_mean_baseline(
    spark, medium_dataset
):
    metrics = {
        (row.link_id, row.origin): row
        for row in plans.forecast_backtest(spark, medium_dataset).collect()
    }
    assert np.mean([row.rmse <= row.mean_rmse for row in metrics.values()]) > 0.8
    for link_id, series in load_hourly_series(medium_dataset).items():
        for origin in BACKTEST_ORIGINS:
            y_train = [*filter_before_cutoff(series, origin).values()]
            y_test = np.array(
                [y for ds, y in series.items() if origin <= ds <= origin + 24 * HOUR]
            )
            if len(y_train) >= 200 and len(y_test):
                row = metrics.pop((link_id, origin))
                expected = (
                    len(y_train),
                    len(y_test),
                    compute_rmse(y_test - row.yhats),
                    compute_rmse(y_test - np.mean(y_train)),
                )
                assert (
                    row.n_train,
                    row.n_test,
                    row.rmse,
                    row.mean_rmse,
                ) == pytest.approx(expected, abs=1e-6)
    assert not metrics


def test_holdout_readings_do_not_leak_into_training(spark, small_dataset, tmp_path):
    history_df = Dataset(spark, small_dataset).speed_history
    table = Table(spark, str(tmp_path), jobs.MODELS_LAYOUT)
    with_holdout_df = history_df.union(readings((1, 500.0, HOLDOUT_START.isoformat())))
    expected = collect_sorted_rows(
        jobs.train_models(history_df, event_hours(), HOLDOUT_START, table)
    )
    assert (
        collect_sorted_rows(
            jobs.train_models(with_holdout_df, event_hours(), HOLDOUT_START, table)
        )
        == expected
    )


def test_retrained_model_rmse_is_bounded_by_speed_stddev(spark, medium_dataset):
    series_by_link = load_hourly_series(medium_dataset)
    retrained = collect_sorted_rows(
        plans.retrain_stale_models(spark, medium_dataset).filter("action <> 'kept'"),
        "link_id",
        "sigma",
    )
    assert retrained
    assert all(
        sigma
        <= 1.05
        * np.std(
            [*filter_before_cutoff(series_by_link[link_id], FORECAST_START).values()]
        )
        + 0.001
        for link_id, sigma in retrained
    )


def test_retraining_upserts_only_missing_and_stale_models_and_is_idempotent(
    spark, dataset, tmp_path
):
    data = Dataset(spark, dataset)
    table = Table(spark, str(tmp_path), jobs.MODELS_LAYOUT)
    existing_models = collect_sorted_rows(
        data.link_models, "link_id", "train_start", "train_end"
    )
    expected = {
        link_id: (link_id, "kept", *period) for link_id, *period in existing_models
    }
    for link_id, series in load_hourly_series(dataset).items():
        train = filter_before_cutoff(series, FORECAST_START)
        if len(train) >= 200 and (
            link_id not in expected
            or expected[link_id][3] < min(at("2022-02-05"), max(train))
        ):
            expected[link_id] = (
                link_id,
                "retrained" if link_id in expected else "added",
                min(train),
                max(train),
            )

    jobs.import_models(data.link_models, table)
    merged_df = jobs.retrain_stale_models(
        data.speed_history, event_hours(), FORECAST_START, table
    )
    assert_rows_equal(
        merged_df.select("link_id", "action", "train_start", "train_end"),
        expected.values(),
    )
    assert (
        merged_df.filter("action = 'kept'")
        .select(data.link_models.columns)
        .exceptAll(data.link_models)
        .isEmpty()
    )

    version = table.version
    rerun_df = jobs.retrain_stale_models(
        data.speed_history, event_hours(), FORECAST_START, table
    )
    assert (set(collect_sorted_column(rerun_df, "action")), table.version) == (
        {"kept"},
        version,
    )
