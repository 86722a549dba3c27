"""Test that partition sizes and shuffle volume stay small as tables grow. All data is synthetic."""

import re
from datetime import date

import numpy as np
import pyarrow as pa
import pytest

from fairsky.forecasting import automatic, autoregression, profiles, series_fits
from fairsky.operators import areas, history
from fairsky.operators.interpolation import ForecastInterpolator
from fairsky.operators.panel import (
    POINT_KEY,
    fill_gaps,
    compute_hourly_means,
    build_training_panel,
    select_valid_readings,
)
from fairsky.operators.partitioning import (
    HOT_KEY_ROWS_SETTING,
    REPARTITION_BYTES_SETTING,
    get_parallelism,
)
from fairsky.parameters import VALUE_COLUMNS
from fairsky.plans import ingest
from fairsky.sources.warehouse import PLAIN_JSON_BYTES_SETTING
from fairsky.streaming.runner import start_stream
from tests.building import (
    INF,
    NAN,
    START,
    timestamp_at_hour,
    forecast,
    make_reading,
    make_request,
    rows,
    table,
)
from tests.comparing import assert_same_rows

POINTS, HOURS = 10, 600
FIRST_HOUR = int(START.timestamp()) // 3600
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def weather(spark, warehouse):
    readings_df = spark.range(POINTS * HOURS).selectExpr(
        f"timestamp_seconds(({FIRST_HOUR} + id % {HOURS}) * 3600) AS ts",
        f"double(id div {HOURS}) AS lat",
        "0D AS lon",
        "'Station' AS location_name",
        *(
            f"pmod(xxhash64(id, '{column}'), 100000) / 1000D AS {column}"
            for column in VALUE_COLUMNS
        ),
    )
    return warehouse.write("readings", readings_df)


def test_series_cleaning_adds_no_shuffle(weather, work):
    run = work(
        lambda: automatic.forecast(
            automatic.search_models(build_training_panel(weather))
        )
    )
    assert run.shuffled_rows < 3 * POINTS * HOURS


def make_dense_cluster(spark, n_points, n_targets, n_hours):
    """Build forecast and target DataFrames whose points are all within the search radius of each other."""
    records = [
        forecast(h, (7 + n / 97, 125.0), "wind", n + h / 7)
        for n in range(n_points)
        for h in range(n_hours)
    ]
    hour_exprs = (
        f"{FIRST_HOUR}L AS first_hour",
        f"{FIRST_HOUR + n_hours - 1}L AS last_hour",
    )
    targets_df = spark.range(n_targets).selectExpr(
        "id", "7 + id / 1000D AS lat", "125.1D AS lon", *hour_exprs
    )
    return table(spark, "issued_forecasts", records), targets_df


def test_forecasts_are_not_shuffled_once_per_target_and_hour(spark, settings, work):
    forecasts_df, targets_df = make_dense_cluster(spark, 3, 200, 96)

    def compute_max_wind():
        return (
            ForecastInterpolator(forecasts_df)
            .interpolate(targets_df, ["id"])
            .groupBy("id")
            .max("wind")
        )

    expected = compute_max_wind().toArrow()
    settings(NO_BROADCAST_CONF)
    run = work(compute_max_wind)
    assert_same_rows(run.result, expected)
    assert run.shuffled_rows < 3 * 200 * 96


def test_only_record_high_candidates_are_ranked(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    values = [
        (0, 9.0),
        *((hour, hour % 7 * 1.0) for hour in range(1, 200)),
        (200, 9.0),
        (200, 9.0),
    ]
    weather_df = table(
        spark,
        "weather_data",
        (make_reading(hour, wind=value) for hour, value in values),
    ).coalesce(1)
    assert [
        row["wind"]
        for row in rows(
            history.filter_record_high_candidates(select_valid_readings(weather_df))
        )
    ] == [9.0] * 3
    (record_high,) = rows(history.find_record_highs(weather_df))
    assert (
        record_high["first_ts"],
        record_high["last_ts"],
        record_high["times_reached"],
    ) == (timestamp_at_hour(0), timestamp_at_hour(200), 2)


def test_large_json_output_is_compressed_and_round_trips(
    spark, weather, warehouse, settings
):
    warehouse.write_json("plain", weather)
    settings({PLAIN_JSON_BYTES_SETTING: "1000"})
    warehouse.write_json("packed", weather)
    plain_bytes, compressed_bytes = (
        warehouse.storage_facts(name).first().size_bytes for name in ("plain", "packed")
    )
    assert compressed_bytes < plain_bytes / 3
    assert_same_rows(
        *(
            spark.read.json(warehouse.path(name)).toArrow()
            for name in ("packed", "plain")
        )
    )


def test_profile_forecast_does_not_shuffle_by_phase_or_parameter(weather):
    plan = (
        profiles.profile_forecast(build_training_panel(weather))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    shuffles = [line for line in plan.splitlines() if "Exchange" in line]
    assert not any("phase" in line or "parameter" in line for line in shuffles)


def test_interpolator_partitions_scale_with_input_size(spark, warehouse, settings):
    forecasts_df = warehouse.write(
        "forecasts", make_dense_cluster(spark, 40, 1, 160)[0]
    )
    settings({REPARTITION_BYTES_SETTING: "8000"})
    assert ForecastInterpolator(
        forecasts_df
    ).panel.rdd.getNumPartitions() > get_parallelism(spark)


def test_rolling_panel_is_built_in_one_shuffle(weather, warehouse, work):
    run = work(lambda: ingest.start_rolling_panel(weather, warehouse).rows)
    assert run.shuffled_rows == run.result.num_rows == POINTS * HOURS


def test_neighbour_search_is_shared_across_hours_and_finds_sparse_values(
    spark, settings, work
):
    forecasts_df, targets_df = make_dense_cluster(spark, 40, 300, 160)
    forecasts_df = forecasts_df.union(
        table(spark, "issued_forecasts", [forecast(5, (30.0, 125.0), "humidity", 61.0)])
    )
    settings(NO_BROADCAST_CONF)
    interpolator = ForecastInterpolator(forecasts_df)
    run = work(
        lambda: interpolator.interpolate(targets_df, ["id"], INF)
        .groupBy("id")
        .max("humidity")
    )
    assert run.result["max(humidity)"].to_pylist() == [61.0] * 300
    assert run.shuffled_rows < 40 * 300 * 160 / 8 / 2


def test_training_panel_partitions_scale_with_input_size(spark, weather, settings):
    settings({REPARTITION_BYTES_SETTING: "40000"})
    assert build_training_panel(weather).rdd.getNumPartitions() > 2 * get_parallelism(
        spark
    )


def test_gap_filling_shuffles_once_and_partitions_scale_with_input_size(
    spark, weather, settings, work
):
    settings({REPARTITION_BYTES_SETTING: "40000"})
    filled_df = fill_gaps(build_training_panel(weather, by_point=True))
    assert (
        filled_df._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1
    )
    assert work(lambda: filled_df).shuffled_rows == POINTS * HOURS
    assert filled_df.rdd.getNumPartitions() > 2 * get_parallelism(spark)


def test_only_hot_keys_are_preaggregated_before_partitioning_by_point(
    spark, weather, settings, work
):
    settings({HOT_KEY_ROWS_SETTING: str(2 * HOURS)})
    duplicates_df = weather.filter("lat = 0").crossJoin(spark.range(9)).drop("id")
    filled_df = fill_gaps(
        build_training_panel(weather.union(duplicates_df), by_point=True)
    )
    run = work(lambda: filled_df)
    assert run.shuffled_rows == (POINTS + 9) * HOURS + HOURS
    assert_same_rows(run.result, fill_gaps(build_training_panel(weather)).toArrow())


@pytest.mark.parametrize("hot_key_rows", ["0", "2", "100"])
def test_panel_by_point_matches_default_panel_on_edge_cases(
    spark, settings, hot_key_rows
):
    settings({HOT_KEY_ROWS_SETTING: hot_key_rows})
    readings = [
        *(
            make_reading(hour, (0.0, 1.0), wind=wind)
            for hour, wind in ((0, 1.0), (0, 1.0), (0.5, 4.0), (1, NAN), (9, 5.0))
        ),
        *(
            make_reading(hour, point, wind=3.0)
            for hour in (0, 4)
            for point in ((-0.0, 1.0), (None, 2.0), (2.0, None))
        ),
        {**make_reading(0, wind=1.0), "ts": None},
        make_reading(3),
    ]
    weather_df = table(spark, "weather_data", readings)
    default_df = build_training_panel(weather_df)
    by_point_df = build_training_panel(weather_df, by_point=True)
    for expected_df, actual_df in (
        (default_df, by_point_df.drop(*POINT_KEY)),
        (fill_gaps(default_df), fill_gaps(by_point_df)),
    ):
        assert sorted(map(repr, rows(actual_df))) == sorted(
            map(repr, rows(expected_df))
        )
    assert fill_gaps(build_training_panel(weather_df.limit(0), by_point=True)).isEmpty()


def test_micro_batch_rollup_partitions_scale_with_input_size(
    spark, weather, warehouse, settings
):
    settings({REPARTITION_BYTES_SETTING: "40000"})
    stream_df = spark.readStream.schema(weather.schema).parquet(
        warehouse.path("readings")
    )
    partition_counts = []

    def record_partition_count(batch_df, _):
        partition_counts.append(compute_hourly_means(batch_df).rdd.getNumPartitions())

    start_stream(
        stream_df, warehouse, "counted", record_partition_count
    ).awaitTermination()
    assert (
        len(partition_counts) == 1
        and 2 * get_parallelism(spark) < partition_counts[0] < 200
    )


def test_day_blocks_are_aggregated_without_a_shuffle_per_block_size(
    spark, many_partitions, work
):
    date_expr = "date_from_unix_date(int(id * 64)) AS obs_date"
    grid_df = spark.range(1000).selectExpr(
        date_expr,
        "1D AS lat",
        "1D AS lon",
        "2D AS prectotcorr",
        "3D AS t2m",
        "4D AS ws10m",
    )
    boundary = [
        {"lat": lat, "lon": lon} for lat, lon in ((0.0, 0.0), (0.0, 5.0), (5.0, 0.0))
    ]
    area = {
        "area_id": 1,
        "boundary": boundary,
        "start_date": date(1970, 1, 1),
        "end_date": date(2100, 1, 1),
    }
    run = work(
        lambda: areas.compute_polygon_means(table(spark, "areas", [area]), grid_df)
    )
    assert list(run.result.to_pylist()[0].values()) == [1, 1, 2.0, 3.0, 4.0]
    assert run.shuffled_rows < 2500


@pytest.fixture
def asked(spark):
    """Return activity requests and the forecasts that cover them."""
    requests_df = table(
        spark,
        "activity_requests",
        (make_request(n, (7 + n / 1000, 125.1), 0, 47) for n in range(100)),
    )
    return requests_df, make_dense_cluster(spark, 3, 1, 48)[0]


def test_reused_interpolator_shuffles_only_requested_forecasts(spark, settings, work):
    settings(NO_BROADCAST_CONF)
    interpolator = ForecastInterpolator(make_dense_cluster(spark, 10, 1, 800)[0])
    targets_df = make_dense_cluster(spark, 1, 1, 8)[1]
    expected = interpolator.interpolate(targets_df, ["id"]).toArrow()
    run = work(lambda: interpolator.interpolate(targets_df, ["id"]))
    assert_same_rows(run.result, expected)
    assert run.result.num_rows == 8 and run.shuffled_rows < 10 * 800 / 8 / 2


def test_ar_model_selection_partitions_scale_with_input_size(spark, weather, settings):
    settings({REPARTITION_BYTES_SETTING: "40000"})
    result_df = autoregression.select_ar_models(build_training_panel(weather))
    assert result_df.rdd.getNumPartitions() > 2 * get_parallelism(spark)


def test_ar_forecast_shuffle_partitions_scale_with_input_size(spark, weather, settings):
    settings({REPARTITION_BYTES_SETTING: "40000"})
    plan = (
        autoregression.autoregressive_forecast(build_training_panel(weather))
        ._jdf.queryExecution()
        .executedPlan()
    )
    partition_counts = re.findall(r"hashpartitioning\(.*, (\d+)\)", plan.toString())
    assert min(map(int, partition_counts)) > 2 * get_parallelism(spark)


def test_decomposition_partitions_scale_with_input_size(spark, weather, settings):
    settings({REPARTITION_BYTES_SETTING: "40000"})
    result_df = series_fits.fit_hourly_effects(build_training_panel(weather))
    assert result_df.rdd.getNumPartitions() > 2 * get_parallelism(spark)
