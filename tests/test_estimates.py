"""Test sketches against exact results, fits against dense solvers, and predictions on held-out data."""

import numpy as np
import pandas as pd
import pytest

from reachline.catalog import build_sql_query
from reachline.estimates import jobs
from reachline.estimates.baseline import fit_unreduced_baseline
from reachline.estimates.effects import fit_two_way_fixed_effects
from reachline.functions.clock import DAY, HOUR, MICROS_PER_HOUR, MINUTE, WEEK
from reachline.schemas import AREA_ID, DEFAULT_RADIUS
from tests.compare import to_sorted_rows, run_sql
from tests.tables import at, make_df, make_periods, write_tables

AREA_HOURS_SCHEMA = (
    f"{AREA_ID} string, hour long, reduced_micros long, cents long, purchase_count long"
)
MONDAY = at("2024-01-01")


def load_sales(data_dir):
    sales = (
        run_sql(data_dir, build_sql_query("sales")).to_pandas().dropna(subset="area")
    )
    return sales.assign(minutes=(sales.delivered - sales.received) / MINUTE)


def assert_rank_within(values, estimate, quantile, error):
    assert (values < estimate - 1e-9).sum() <= (quantile + error) * len(values) + 1
    assert (values <= estimate + 1e-9).sum() >= (quantile - error) * len(values) - 1


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distance_quantiles_are_within_rank_error(spark, data_dir):
    distances = dict(
        list(load_sales(data_dir).query("distance >= 0").groupby("area").distance)
    )
    rows = jobs.approx_distance_quantiles(spark, data_dir).collect()
    assert len(rows) == 5 * len(distances)
    for area, percentile, count, meters in rows:
        assert count == len(distances[area]) and meters in distances[area].values
        assert_rank_within(distances[area], meters, percentile / 100, error=0.005)


def test_rolling_delivery_times_are_within_rank_error(spark, data_dir):
    sales = load_sales(data_dir).query("minutes >= 0")
    daily_minutes = (
        sales.groupby(["area", sales.received.dt.date]).minutes.agg(list).to_dict()
    )
    rows = jobs.approx_rolling_delivery_times(spark, data_dir).collect()
    assert len(rows) == len(daily_minutes)
    for area, day, count, median, p95 in rows:
        minutes = np.concatenate(
            [daily_minutes.get((area, day - n * DAY), []) for n in range(7)]
        )
        assert count == len(minutes)
        assert_rank_within(minutes, median, 0.5, error=0.02)
        assert_rank_within(minutes, p95, 0.95, error=0.02)


def test_rolling_distinct_counts_are_within_tolerance(spark, data_dir):
    raw = run_sql(
        data_dir, "FROM purchases WHERE time_received IS NOT NULL"
    ).to_pandas()
    days = raw.time_received.dt.floor("D")
    rows = jobs.approx_rolling_distinct_counts(spark, data_dir).collect()
    assert len(rows) == 3 * days.nunique()
    for day, window_days, count, distinct_purchases, distinct_areas in rows:
        window = raw[
            days.between(pd.Timestamp(day) - (window_days - 1) * DAY, pd.Timestamp(day))
        ]
        assert (count, distinct_areas) == (len(window), window[AREA_ID].nunique())
        assert distinct_purchases == pytest.approx(
            window.purchase_id.nunique(), rel=0.02
        )


def test_two_way_fixed_effects_match_least_squares_with_dummies(spark):
    rng = np.random.default_rng(0)
    hours = [
        week * 168 + hour_of_week
        for week in (0, 1, 2, 4, 5, 6, 7)
        for hour_of_week in (0, 1, 100)
    ]
    coverage = [(0, 21), (0, 9), (2, 13), (7, 21), (10, 19), (5, 6), (0, 17)]
    rows = [
        (str(area), hour, *map(int, rng.integers(0, [MICROS_PER_HOUR, 90_000, 30])))
        for area, (start, end) in enumerate(coverage)
        for hour in hours[start:end]
    ]
    panel = pd.DataFrame(rows, columns=["area", "hour", "micros", "cents", "sold"])
    fixed_effects = [panel.area + "/" + (panel.hour % 168).astype(str), panel.hour]
    design = np.column_stack(
        [panel.micros / MICROS_PER_HOUR, *map(pd.get_dummies, fixed_effects)]
    )
    revenue_effect, purchase_effect = np.linalg.lstsq(
        design, np.column_stack([panel.cents / 100, panel.sold])
    )[0][0]

    assert [
        tuple(row)
        for row in fit_two_way_fixed_effects(
            make_df(spark, AREA_HOURS_SCHEMA, rows)
        ).collect()
    ] == [
        ("revenue", pytest.approx(revenue_effect, rel=1e-9), len(rows)),
        ("purchase_count", pytest.approx(purchase_effect, rel=1e-9), len(rows)),
    ]


def test_network_wide_reductions_have_no_identifiable_effect(spark):
    rows = [
        (a, w * 168, w * 777_777_777, ord(a) * w, w) for a in "abc" for w in range(4)
    ]
    effects = fit_two_way_fixed_effects(
        make_df(spark, AREA_HOURS_SCHEMA, rows)
    ).collect()
    assert [row.effect_per_reduced_hour for row in effects] == [None, None]


def test_baseline_matches_area_and_hour_marginals(spark, data_dir):
    cells = jobs.unreduced_demand_baseline(spark, data_dir).toPandas()
    unreduced = (
        run_sql(data_dir, build_sql_query("corrected_area_hours"))
        .to_pandas()
        .query("micros == 0")
    )
    unreduced["slot"] = (
        unreduced.period_start.dt.weekday * 24 + unreduced.period_start.dt.hour
    )
    fitted = cells.hour_count * cells.expected_per_hour
    assert cells.hour_count.sum() == len(unreduced)
    for fitted_key, observed_key in ((AREA_ID, "area"), ("hour_of_week", "slot")):
        observed = unreduced.groupby(observed_key).sold.sum().to_dict()
        assert fitted.groupby(cells[fitted_key]).sum().to_dict() == pytest.approx(
            observed, rel=1e-9
        )
    rate_matrix = cells.pivot(
        index=AREA_ID, columns="hour_of_week", values="expected_per_hour"
    ).dropna()
    assert np.linalg.matrix_rank(rate_matrix) == 1


def test_baseline_converges_to_boundary_solution(spark):
    # Area b accounts for all purchases in hour 0, so area a's fitted rate for that hour
    # reaches zero only in the limit.
    purchase_counts = {
        ("a", 0): 0,
        ("a", 1): 4,
        ("b", 0): 3,
        ("c", 5): 2,
        ("c", 6): 0,
        ("d", 1): 0,
    }
    rows = [
        (area, hour, 0, 0, count) for (area, hour), count in purchase_counts.items()
    ]
    fitted = fit_unreduced_baseline(make_df(spark, AREA_HOURS_SCHEMA, rows)).collect()
    assert {row[:2]: row.expected_per_hour for row in fitted} == pytest.approx(
        purchase_counts, abs=1e-9
    )


def squared_error(actual, predicted):
    return ((np.asarray(actual) - np.asarray(predicted)) ** 2).sum()


def test_expected_demand_generalizes_to_held_out_days(spark, medium_dir):
    hours = run_sql(medium_dir, build_sql_query("corrected_area_hours")).to_pandas()
    training = hours[(hours.micros == 0) & (hours.period_start.dt.day % 5 != 0)]
    result = jobs.lost_purchase_estimate(spark, medium_dir).toPandas()
    held_out = result.query("row_role == 'holdout'")
    area_means = held_out[AREA_ID].map(training.groupby("area").sold.mean()).fillna(0)
    assert len(result) == len(hours) - len(training)
    assert held_out.expected_count.sum() == pytest.approx(
        held_out.purchase_count.sum(), rel=0.15
    )
    actual = held_out.purchase_count
    assert squared_error(actual, held_out.expected_count) <= 0.9 * squared_error(
        actual, area_means
    )


def test_forecast_beats_seasonal_naive_and_mean_baselines(spark, medium_dir):
    sales = load_sales(medium_dir)
    forecast_start = at("2024-03-25")
    hourly_counts = (
        sales.groupby(["area", sales.received.dt.floor("h")]).size().to_dict()
    )
    training_counts = sales[sales.received < forecast_start].groupby("area").size()
    forecast = jobs.hourly_demand_forecast(spark, medium_dir).toPandas()
    area_hours = list(zip(forecast[AREA_ID], forecast.period_start))
    actual = [hourly_counts.get(area_hour, 0) for area_hour in area_hours]
    last_week = [hourly_counts.get((area, hour - WEEK), 0) for area, hour in area_hours]

    assert (
        len(forecast) == 168 * len(training_counts)
        and list(forecast.actual_count) == actual
    )
    for baseline in (last_week, forecast[AREA_ID].map(training_counts) / (84 * 24)):
        assert squared_error(actual, forecast.predicted_count) <= 0.9 * squared_error(
            actual, baseline
        )


def test_cut_risk_meets_auc_threshold_and_is_calibrated(spark, medium_dir):
    risk = jobs.radius_cut_risk(spark, medium_dir).toPandas()
    events = run_sql(medium_dir, build_sql_query("area_events")).to_pandas()
    cuts = events.query("radius < previous_radius")
    cut_hours = set(zip(cuts.area, cuts.started.dt.floor("h")))
    assert list(risk.was_cut) == [
        area_hour in cut_hours for area_hour in zip(risk[AREA_ID], risk.period_start)
    ]

    mean_rank = risk.cut_probability.rank()[risk.was_cut].mean()
    num_positives = risk.was_cut.sum()
    assert (mean_rank - (num_positives + 1) / 2) / (len(risk) - num_positives) >= 0.68
    assert 0.5 <= risk.cut_probability.mean() / risk.was_cut.mean() <= 2


def test_delivery_time_model_beats_median_baseline(spark, medium_dir):
    valid_sales = load_sales(medium_dir).query(
        "0 <= distance <= 20000 and 0 <= minutes <= 180"
    )
    is_training = valid_sales.received < at("2024-03-18")
    result = jobs.delivery_time_model(spark, medium_dir).toPandas()
    assert sorted(result.purchase_id) == sorted(valid_sales[~is_training].purchase_id)
    baseline_mae = (
        (result.actual_minutes - valid_sales[is_training].minutes.median()).abs().mean()
    )
    assert (
        result.actual_minutes - result.predicted_minutes
    ).abs().mean() <= 0.8 * baseline_mae


@pytest.mark.parametrize(
    ("job", "table", "time"),
    [
        (jobs.hourly_demand_forecast, "purchases", "time_received"),
        (jobs.radius_cut_risk, "radius_log", "event_started_timestamp"),
    ],
)
def test_forecasts_have_no_future_data_leakage(
    spark, awkward_dir, tmp_path, job, table, time
):
    relation = (
        f"({build_sql_query('stream_purchase_upsert')})"
        if table == "purchases"
        else table
    )
    history = run_sql(
        awkward_dir, f"FROM {relation} WHERE {time} < '2024-03-25'"
    ).to_pylist()
    history_dir = write_tables(
        tmp_path, **{table: [tuple(row.values()) for row in history]}
    )
    full_data_forecast, history_only_forecast = (
        {row[:2]: row[-1] for row in job(spark, input_dir).collect()}
        for input_dir in (awkward_dir, history_dir)
    )
    assert (
        full_data_forecast == pytest.approx(history_only_forecast)
        and min(full_data_forecast.values()) >= 0
    )


@pytest.mark.parametrize(
    ("job", "key_length"),
    [
        (jobs.lost_purchase_estimate, 2),
        (jobs.delivery_time_model, 1),
        (jobs.area_demand_segments, 1),
        (jobs.adjusted_reduction_effect, 1),
        (jobs.episode_causal_loss, 2),
        (jobs.radius_recommendation, 2),
    ],
)
def test_models_return_finite_values_and_unique_keys_on_edge_cases(
    spark, awkward_dir, job, key_length
):
    # Open episodes have no end and new areas have no default radius; tests below cover both.
    result = job(spark, awkward_dir).drop("episode_end", "current_default").toPandas()
    assert len(result) and result.notna().all(axis=None)
    assert np.isfinite(result.select_dtypes("number")).all(axis=None)
    assert not result.duplicated(list(result.columns[:key_length])).any()


def test_demand_segment_clustering_converges(spark, medium_dir):
    sales = load_sales(medium_dir)
    counts = pd.crosstab(sales.area, sales.received.dt.hour)
    profiles = counts.div(counts.sum(axis=1), axis=0)[counts.sum(axis=1) >= 50]
    result = (
        jobs.area_demand_segments(spark, medium_dir)
        .toPandas()
        .set_index(AREA_ID)
        .sort_index()
    )
    centroids = profiles.groupby(result.segment).mean()
    distances = np.linalg.norm(profiles.values[:, None] - centroids.values, axis=2)

    assert list(result.index) == list(profiles.index) and list(centroids.index) == [
        0,
        1,
        2,
        3,
    ]
    assert list(result.centre_distance) == pytest.approx(list(distances.min(axis=1)))
    assert (result.centre_distance**2).sum() <= 0.6 * squared_error(
        profiles, profiles.mean()
    )


def test_distinct_profiles_get_own_segments_when_fewer_than_k(spark, tmp_path):
    rows = [
        (f"{area}{n}", MONDAY + hour * HOUR, None, 1.0, 1, area, MONDAY)
        for area, hour in {"a": 12, "b": 12, "c": 19}.items()
        for n in range(50)
    ]
    result = jobs.area_demand_segments(spark, write_tables(tmp_path, purchases=rows))
    assert to_sorted_rows(result) == [("a", 50, 0, 0), ("b", 50, 0, 0), ("c", 50, 1, 0)]


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    """Write synthetic area data with a known ground truth and return its directory.

    Orders are worth 20 euros, lie within 6 km and take 10 minutes plus 5 per km, and 15 more in
    the evening. All areas share the same hourly demand. Each area's radius is reduced twice a day,
    for 120 and for 10 minutes, without aligning to hour boundaries. A reduction halves the order
    rate in the treated areas ('hit...') and has no effect in the placebo areas ('placebo...').
    """
    rng = np.random.default_rng(0)
    hours = [MONDAY + n * HOUR for n in range(28 * 24)]
    minutes = [MONDAY + n * MINUTE for n in range(60 * len(hours))]
    demand = rng.uniform(2, 14, len(hours))
    radius_log, purchases = [], []
    for area in [f"{kind}{n}" for kind in ("hit", "placebo") for n in range(6)]:
        rate = np.repeat(demand / 60, 60)
        radius_log.append((area, 6000, MONDAY - 2 * DAY, MONDAY))
        for offset in np.arange(28) * 1440 + rng.integers(0, 1100, 28):
            for start, end in ((offset, offset + 120), (offset + 200, offset + 210)):
                radius_log += [
                    (area, 3000, minutes[start], MONDAY),
                    (area, 6000, minutes[end], MONDAY),
                ]
                rate[start:end] /= 2 if area.startswith("hit") else 1
        for received in np.repeat(minutes, rng.poisson(rate)):
            meters = int(rng.integers(1, 6000))
            delivered = (
                received + (10 + meters / 200 + 15 * (received.hour >= 18)) * MINUTE
            )
            purchases.append(
                (str(len(purchases)), received, delivered, 20.0, meters, area, MONDAY)
            )
    input_dir = tmp_path_factory.mktemp("planted")
    return write_tables(
        input_dir,
        radius_log=radius_log,
        purchases=purchases,
        hourly_periods=make_periods(hours),
    )


def test_causal_losses_recover_known_treatment_effect(spark, planted_dir):
    losses = jobs.episode_causal_loss(spark, planted_dir).toPandas()
    assert len(losses) == 2 * 12 * 28
    # A 10-minute episode has about one order, so the mean has a relative standard error of 13%.
    # Allow three standard errors.
    for minutes, tolerance in ((120, 0.1), (10, 0.4)):
        episodes = losses[losses.episode_end - losses.episode_start == minutes * MINUTE]
        is_treated = episodes[AREA_ID].str.startswith("hit")
        treated = episodes[is_treated]
        placebo = episodes[~is_treated]
        assert treated.revenue_loss.mean() == pytest.approx(
            minutes / 60 * 8 / 2 * 20, rel=tolerance
        )
        assert (
            abs(placebo.revenue_loss.mean()) < tolerance * treated.revenue_loss.mean()
        )
        assert (
            0.9 <= ((placebo.loss_low <= 0) & (placebo.loss_high >= 0)).mean() <= 0.99
        )


def test_each_episode_has_one_row_with_revenue_for_its_exact_interval(spark, data_dir):
    join_keys = [AREA_ID, "episode_start"]
    losses = jobs.episode_causal_loss(spark, data_dir).toPandas()
    episodes = run_sql(data_dir, build_sql_query("reduction_episodes")).to_pandas()
    closed_episodes = losses.merge(
        run_sql(data_dir, build_sql_query("episode_revenue_impact")).to_pandas(),
        on=join_keys,
    )
    assert (
        len(losses)
        == len(losses.merge(episodes, on=[*join_keys, "episode_end"]))
        == len(episodes)
    )
    assert len(closed_episodes) == (~losses.is_open).sum() < len(losses)
    assert list(closed_episodes.actual_revenue) == list(closed_episodes.revenue)
    assert losses.covered_share.between(0, 1 + 1e-9).all()
    assert (losses.revenue_loss[losses.covered_share == 0] == 0).all()
    assert (losses.episode_end.isna() == losses.is_open).all()


def test_recommended_radius_is_break_even_distance(spark, planted_dir):
    recommendations = jobs.radius_recommendation(
        spark, planted_dir, euros_per_minute=20 / 35
    ).toPandas()
    is_evening = recommendations.hour_of_week % 24 >= 18
    assert len(recommendations) == 12 * 168
    assert set(recommendations[~is_evening].recommended_radius) == {5000}
    assert set(recommendations[is_evening].recommended_radius) == {2000}
    assert (recommendations.revenue_given_up > 0).all() and (
        recommendations.minutes_saved > 0
    ).all()


def test_recommendations_account_for_slow_distant_and_undelivered_orders(
    spark, tmp_path
):
    # Synthetic areas, each with nearby orders plus one other order type: (metres, minutes).
    order_types = {
        "fast": (4000, 20),
        "slow": (4000, 300),
        "far": (25_000, 20),
        "open": (4000, None),
    }
    hours = [MONDAY + n * HOUR for n in range(168)]
    purchases = [
        (
            f"{area}{meters}{hour}",
            hour,
            minutes and hour + minutes * MINUTE,
            20.0,
            meters,
            area,
            hour,
        )
        for area, order_type in order_types.items()
        for meters, minutes in ((1000, 20), order_type)
        for hour in hours
    ]
    radius_log = [(area, 24_000, MONDAY, MONDAY) for area in [*order_types, "idle"]]
    input_dir = write_tables(
        tmp_path,
        radius_log=radius_log,
        purchases=purchases,
        hourly_periods=make_periods(hours),
    )
    recommendations = jobs.radius_recommendation(spark, input_dir)
    assert to_sorted_rows(
        recommendations.groupBy(AREA_ID, "recommended_radius", "has_orders").count()
    ) == [
        ("far", 24_000, True, 168),
        ("fast", 4000, True, 168),
        ("idle", 24_000, False, 168),
        ("open", 4000, True, 168),
        ("slow", 1000, True, 168),
    ]


def test_recommendations_cover_every_logged_area_within_its_max_radius(spark, data_dir):
    recommendations = jobs.radius_recommendation(spark, data_dir).toArrow()
    states = run_sql(data_dir, build_sql_query("current_area_state")).select(
        [AREA_ID, DEFAULT_RADIUS]
    )
    assert set(
        to_sorted_rows(recommendations.select([AREA_ID, "current_default"]))
    ) == set(to_sorted_rows(states))
    recommendations = recommendations.to_pandas().groupby(AREA_ID).recommended_radius
    log_by_area = (
        run_sql(data_dir, "FROM radius_log").to_pandas().dropna().groupby(AREA_ID)
    )
    assert recommendations.count().to_dict() == dict.fromkeys(log_by_area.groups, 168)
    assert (recommendations.max() <= log_by_area.delivery_radius_meters.max()).all()
