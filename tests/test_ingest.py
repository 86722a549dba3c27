"""Tests for ingesting API responses into warehouse tables. All responses, valid or malformed, are synthetic."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fairsky.plans import ingest
from fairsky.plans.reporting import JobError
from fairsky.sources import payloads
from fairsky.sources.dimensions import default_locations
from fairsky.sources.warehouse import Warehouse
from tests.building import (
    INF,
    NAN,
    timestamp_at_hour,
    make_payload,
    make_reading,
    rows,
    table,
)

RAIN_SERIES = {"PRECTOTCORR": {"2025100100": 1.0}}


def parse_responses(spark, *responses):
    return payloads.parse_payloads(
        table(spark, "api_payloads", responses), default_locations(spark)
    )


def test_each_response_gets_first_matching_outcome(spark):
    duplicate_keys_body = '{"properties":{"parameter":{"PRECTOTCORR":{"2025100100":1,"2025100100":2,"2025100124":3}}}}'
    cases = [
        (
            make_payload(0, RAIN_SERIES, resolution="Hourly", location_id=99),
            ("unknown_resolution", 0, 0),
        ),
        (
            make_payload(1, RAIN_SERIES, location_id=99, http_status=500),
            ("unknown_location", 0, 0),
        ),
        (make_payload(2, RAIN_SERIES, http_status=None), ("http_error", 0, 0)),
        (make_payload(3, body=None), ("malformed", 0, 0)),
        (
            make_payload(4, body=make_payload(0, RAIN_SERIES)["body"] + " trailing"),
            ("malformed", 0, 0),
        ),
        (make_payload(5, body="[]"), ("malformed", 0, 0)),
        (make_payload(6, body='{"properties": 5}'), ("no_data", 0, 0)),
        (make_payload(7, {"prectotcorr": {"2025100100": 1}}), ("no_data", 0, 0)),
        (make_payload(8, {"PRECTOTCORR": '{"2025100100": 1}'}), ("no_data", 0, 0)),
        (make_payload(9, {"PRECTOTCORR": {}, "T2M": [1]}), ("accepted", 0, 0)),
        (make_payload(10, body=duplicate_keys_body), ("accepted", 1, 1)),
        (
            make_payload(
                11,
                {"PRECTOTCORR": {"20240229": 1, "20250229": 1, "2025100100": 1}},
                resolution="daily",
            ),
            ("accepted", 1, 2),
        ),
    ]
    responses = [response for response, _ in cases]
    outcomes = rows(
        payloads.summarize_payload_outcomes(
            parse_responses(spark, *responses, *responses)
        ),
        "payload_id",
    )
    actual = [(row["outcome"], row["n_records"], row["n_bad_keys"]) for row in outcomes]
    assert actual == [expected for _, expected in cases]


def test_panel_uses_precipitation_timestamps_and_nulls_non_numeric_values(spark):
    hour_keys = [f"202510010{hour}" for hour in range(7)]
    series = {
        "PRECTOTCORR": dict(zip(hour_keys, [None, 1, 1, 1, 1, 1])),
        "T2M": dict(zip(hour_keys, [21.5, "21.5", True, -999.0, {"v": 1}, 2e1, 30.0])),
        "RH2M": "absent",
    }
    panel = rows(
        payloads.build_hourly_panel(parse_responses(spark, make_payload(1, series))),
        "ts",
    )
    assert [row["ts"] for row in panel] == [
        timestamp_at_hour(hour) for hour in range(6)
    ]
    assert [row["temperature_2m_c"] for row in panel] == [
        21.5,
        None,
        None,
        None,
        None,
        20.0,
    ]
    assert {row["humidity_2m_pct"] for row in panel} == {None}


def test_deduplication_keeps_entire_row_from_latest_response(spark):
    rain_and_temp = {**RAIN_SERIES, "T2M": {"2025100100": 20.0}}
    rain_only = {"PRECTOTCORR": {"2025100100": 2}}
    responses = (
        make_payload(9, rain_and_temp, fetched=1),
        make_payload(3, rain_only, fetched=2),
        make_payload(2, rain_and_temp, fetched=2),
    )
    (row,) = rows(payloads.build_hourly_panel(parse_responses(spark, *responses)))
    assert (row["payload_id"], row["precipitation_mm"], row["temperature_2m_c"]) == (
        3,
        2.0,
        None,
    )


def test_long_format_readings_map_known_and_unknown_codes_to_column_names(spark):
    series = {
        **RAIN_SERIES,
        "PS": {"2025100105": 99.0},
        "Odd.Code": {"2025100105": -999, "soon": 1},
        "T2M": 4,
    }
    readings = rows(
        payloads.extract_hourly_readings(
            parse_responses(spark, make_payload(1, series))
        )
    )
    values_by_column = {row["column_name"]: row["value"] for row in readings}
    assert values_by_column == {
        "precipitation_mm": 1.0,
        "surface_pressure_kpa": 99.0,
        "Odd.Code_value": None,
    }


def test_ingest_writes_sorted_snappy_files_and_keeps_them_if_a_rerun_fails(
    spark, warehouse
):
    def run_ingest(*responses):
        return ingest.ingest_hourly(
            table(spark, "api_payloads", responses), default_locations(spark), warehouse
        )

    run_ingest(make_payload(1, RAIN_SERIES, location_id=3))
    two_hour_series = {"PRECTOTCORR": {"2025100101": 1, "2025100100": 2}}
    result = run_ingest(
        make_payload(1, two_hour_series),
        make_payload(2, RAIN_SERIES, location_id=5),
        make_payload(3, body="{"),
        make_payload(3, body="{"),
    )
    assert (result.report["row_count"], result.report["num_locations"]) == (3, 2)
    assert result.report["last_ts"] == "2025-10-01T01:00:00+00:00"
    (rejected,) = rows(warehouse.read(ingest.HOURLY_QUARANTINE))
    assert (rejected["reason"], rejected["body"]) == ("malformed", "{")

    with pytest.raises(JobError, match="no hourly payload"):
        run_ingest(make_payload(1, RAIN_SERIES, http_status=503))
    files = [
        pq.ParquetFile(path)
        for path in sorted(Path(warehouse.path(ingest.PANEL_DATASET)).glob("part-*"))
    ]
    stored_rows = [
        (row["location_name"], row["ts"])
        for file in files
        for row in file.read().to_pylist()
    ]
    assert stored_rows == [
        ("Beijing, China", timestamp_at_hour(0)),
        ("Davao City, Philippines", timestamp_at_hour(0)),
        ("Davao City, Philippines", timestamp_at_hour(1)),
    ]
    assert files[0].metadata.row_group(0).column(0).compression == "SNAPPY"


def test_load_overwrites_entire_weather_table(spark, warehouse):
    ingest.load_weather_table(
        table(spark, "weather_data", [make_reading(-2000, wind=1.0)]), warehouse
    )
    readings = [
        make_reading(0, temperature=NAN, wind=3.0),
        make_reading(0, temperature=INF),
        make_reading(800, precipitation=-999.0),
    ]
    result = ingest.load_weather_table(
        table(spark, "weather_data", readings), warehouse
    )
    assert [
        (row["row_count"], row["null_values"]) for row in rows(result.rows, "obs_date")
    ] == [(2, 11), (1, 6)]
    assert (
        spark.table(warehouse.table_name(ingest.WEATHER_TABLE)).count()
        == result.report["row_count"]
        == 3
    )
    assert result.report["size_bytes"] > 0
    assert [row["ts"] for row in result.report["preview"]] == [
        timestamp_at_hour(hour).isoformat() for hour in (0, 0, 800)
    ]


def test_rolling_panel_is_written_in_order_without_sort_after_aggregation(
    spark, warehouse, monkeypatch
):
    plans = []

    def capture_plan_and_write(
        self, name, df, partition_by, original_write=Warehouse.write
    ):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(self, name, df, partition_by)

    monkeypatch.setattr(Warehouse, "write", capture_plan_and_write)
    readings = [
        make_reading(hour, (float(lat), 0.0), wind=1.0)
        for hour in range(40, 0, -1)
        for lat in range(5)
    ]
    ingest.start_rolling_panel(table(spark, "weather_data", readings), warehouse)
    parquet_paths = Path(warehouse.path(ingest.ROLLING_TABLE)).rglob("*.parquet")
    timestamps_per_file = [
        pq.ParquetFile(path).read()["ts"].to_pylist() for path in parquet_paths
    ]
    assert sum(map(len, timestamps_per_file)) == 200 and all(
        timestamps == sorted(timestamps) for timestamps in timestamps_per_file
    )
    assert "Sort [" not in plans[0].partition("Aggregate")[0]


def test_rolling_panel_initial_load_handles_duplicates_null_keys_and_empty_input(
    spark, warehouse
):
    def initialize_panel(*readings):
        panel_df = ingest.start_rolling_panel(
            table(spark, "weather_data", readings), warehouse
        ).rows
        return [
            (row["ts"], row["lat"], row["windspeed_10m_ms"])
            for row in rows(panel_df, "windspeed_10m_ms")
        ]

    duplicate_readings = [
        make_reading(0, wind=1.0),
        make_reading(0, wind=1.0),
        make_reading(0.5, name=None, wind=4.0),
    ]
    null_key_readings = [
        make_reading(1, (None, 0.0), wind=5.0),
        {**make_reading(0, wind=6.0), "ts": None},
    ]
    assert initialize_panel(*duplicate_readings, *null_key_readings) == [
        (timestamp_at_hour(0), 7.0, 2.0),
        (timestamp_at_hour(1), None, 5.0),
        (None, 7.0, 6.0),
    ]
    assert initialize_panel() == []


def test_refresh_recovers_from_partial_write_and_is_idempotent(
    spark, warehouse, monkeypatch
):
    davao, expired_hour = (7.07, 125.61), -4 * 8760
    stored = [
        make_reading(hour, davao, temperature=20.0)
        for hour in (expired_hour, -1000, 0, 2, 2.5)
    ]
    ingest.start_rolling_panel(table(spark, "weather_data", stored), warehouse)
    responses_df = table(
        spark,
        "api_payloads",
        [
            make_payload(
                1, {"PRECTOTCORR": {"2025100100": 1, "2025100101": 2, "2025110100": 3}}
            )
        ],
    )

    def refresh_panel():
        panel_df = ingest.refresh_rolling_panel(
            responses_df, default_locations(spark), warehouse, date(2025, 11, 1)
        ).rows
        return [
            (row["ts"], row["precipitation_mm"], row["temperature_2m_c"], row["origin"])
            for row in rows(panel_df, "ts")
        ]

    def fail_after_partial_write(
        self, name, df, partition_by, original_write=Warehouse.write_partitions
    ):
        original_write(self, name, df.limit(1), partition_by)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Warehouse, "write_partitions", fail_after_partial_write)
        refresh_panel()
    expected = [
        (timestamp_at_hour(-1000), None, 20, "kept"),
        (timestamp_at_hour(0), 1, None, "replaced"),
        (timestamp_at_hour(1), 2, None, "added"),
        (timestamp_at_hour(2), None, 20, "kept"),
    ]
    assert refresh_panel() == expected
    assert refresh_panel() == expected
    for stored in (
        warehouse.read(ingest.ROLLING_TABLE),
        spark.table(warehouse.table_name(ingest.ROLLING_TABLE)),
    ):
        assert [row["ts"] for row in rows(stored, "ts")] == [ts for ts, *_ in expected]
