"""Test that streams match batch results regardless of order, batching or restarts. The corrupt payload is synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fairsky.sources.dimensions import default_locations
from fairsky.sources.merge import PERIOD_DAYS_SETTING, POINT_BUCKETS_SETTING
from fairsky.sources.tables import stream_table
from fairsky.sources.warehouse import Warehouse
from fairsky.streaming import panel, requests
from tests.building import (
    FAIR_WEATHER,
    NAN,
    make_arrow_table,
    timestamp_at_hour,
    forecast,
    make_payload,
    make_reading,
    make_request,
    rows,
    table,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that adds a file to an input table and streams that table one file per micro-batch."""

    def add_file(table_name, *records):
        table_dir = tmp_path / f"{table_name}.parquet"
        table_dir.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, records),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
        return stream_table(spark, str(tmp_path), table_name, files_per_batch=1)

    return add_file


def run_stream_with_failure(monkeypatch, method_name, name_suffix, start_query):
    """Run a stream and inject a failure after a warehouse call succeeds but before its micro-batch is committed."""
    original = getattr(Warehouse, method_name)

    def fail_after_call(self, name, *args):
        result = original(self, name, *args)
        if name.endswith(name_suffix):
            raise OSError("stopped")
        return result

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Warehouse, method_name, fail_after_call)
        start_query().awaitTermination()


def test_late_older_payload_inserts_missing_hours_without_overwriting(
    spark, deliver, warehouse
):
    newer = make_payload(2, {"PRECTOTCORR": {"2025100100": None}}, fetched=5)
    older = make_payload(
        3,
        {"PRECTOTCORR": {"2025093023": 7, "2025100100": 8, "2025100101": 9}},
        fetched=4,
    )
    corrupt = make_payload(4, body="{")
    for payload in (newer, older):
        stream_df = deliver("api_payloads", payload, corrupt)
        panel.upsert_payloads(
            stream_df, default_locations(spark), warehouse
        ).awaitTermination()
    actual = [
        (row["ts"], row["precipitation_mm"], row["payload_id"])
        for row in rows(panel.read_live_panel(warehouse), "ts")
    ]
    assert actual == [
        (timestamp_at_hour(-1), 7, 3),
        (timestamp_at_hour(0), None, 2),
        (timestamp_at_hour(1), 9, 3),
    ]
    assert [
        row["payload_id"] for row in rows(warehouse.read(panel.LIVE_QUARANTINE))
    ] == [4]


@pytest.mark.parametrize(
    ("method", "name_ending"),
    [("write", "/rows"), ("write_partitions", ""), ("write_note", "/published")],
)
def test_rollup_counts_rows_exactly_once_after_failure(
    deliver, warehouse, monkeypatch, method, name_ending
):
    stream_df = deliver(
        "weather_data",
        make_reading(0, wind=1.0),
        make_reading(0.5, wind=2.0),
        make_reading(-9000, wind=NAN),
    )
    panel.roll_up_readings(stream_df, warehouse).awaitTermination()
    deliver(
        "weather_data",
        make_reading(0.9, wind=6.0, temperature=20.0),
        make_reading(1, wind=4.0),
    )
    run_stream_with_failure(
        monkeypatch,
        method,
        name_ending,
        lambda: panel.roll_up_readings(stream_df, warehouse),
    )
    panel.roll_up_readings(stream_df, warehouse).awaitTermination()
    hourly_rows = rows(panel.read_hourly_rollup(warehouse), "hour_start")
    assert [
        (
            row["hour_start"],
            row["n_rows"],
            row["windspeed_10m_ms"],
            row["temperature_2m_c"],
        )
        for row in hourly_rows
    ] == [
        (timestamp_at_hour(-9000), 1, None, None),
        (timestamp_at_hour(0), 3, 3.0, 20.0),
        (timestamp_at_hour(1), 1, 4.0, None),
    ]


@pytest.mark.parametrize(
    ("job", "name", "counted"),
    [
        (panel.roll_up_readings, panel.HOURLY_ROLLUP_TABLE, "n_rows"),
        (panel.monitor_quality, panel.POINT_STATUS_TABLE, "row_count"),
    ],
)
def test_late_row_rewrites_only_one_partition(
    deliver, warehouse, settings, job, name, counted
):
    def ingest_and_list_files(*readings):
        job(deliver("weather_data", *readings), warehouse).awaitTermination()
        return set(Path(warehouse.path(name)).rglob("*.parquet"))

    settings({PERIOD_DAYS_SETTING: "1", POINT_BUCKETS_SETTING: "4"})
    before = ingest_and_list_files(
        *(
            make_reading(hour, (float(lat), 0.0), wind=1.0)
            for hour in range(72)
            for lat in range(20)
        )
    )
    settings({PERIOD_DAYS_SETTING: "31", POINT_BUCKETS_SETTING: "1"})
    after = ingest_and_list_files(make_reading(30, (5.0, 0.0), wind=3.0))
    assert len(before) >= 4 and len(before - after) == len(after - before) == 1
    assert sum(row[counted] for row in rows(warehouse.read(name))) == 72 * 20 + 1


def test_quality_monitor_accumulates_counts_across_restarts(deliver, warehouse):
    def ingest_and_get_status(*readings):
        panel.monitor_quality(
            deliver("weather_data", *readings), warehouse
        ).awaitTermination()
        (status,) = rows(panel.read_point_status(warehouse))
        return [
            status[column]
            for column in (
                "row_count",
                "last_ts",
                "missing_count",
                "negative_count",
                "passed",
            )
        ]

    assert ingest_and_get_status(
        make_reading(5, precipitation=-999.0), make_reading(4, precipitation=600.0)
    ) == [2, timestamp_at_hour(5), 1, 0, True]
    assert ingest_and_get_status(make_reading(-9000, precipitation=-0.1)) == [
        3,
        timestamp_at_hour(5),
        1,
        1,
        False,
    ]


def test_each_request_gets_exactly_one_response(spark, deliver, warehouse, monkeypatch):
    station = (7.0, 125.0)
    forecasts_df = table(
        spark,
        "issued_forecasts",
        [forecast(0, station, name, value) for name, value in FAIR_WEATHER.items()],
    )
    valid_request = make_request(1, station)
    invalid_request = make_request(2, (91.0, 0.0))
    stream_df = deliver(
        "activity_requests", valid_request, valid_request, invalid_request
    )

    def start_query():
        return requests.assess_arriving_requests(stream_df, forecasts_df, warehouse)

    run_stream_with_failure(
        monkeypatch, "write", f"{requests.LIVE_RESPONSES_TABLE}/batch=0", start_query
    )
    deliver(
        "activity_requests",
        invalid_request,
        valid_request,
        make_request(3, station, 50, 60),
    )
    start_query().awaitTermination()
    responses = rows(requests.read_live_responses(warehouse), "request_id")
    assert [(row["status"], row["risk_level"]) for row in responses] == [
        ("ok", "low"),
        ("invalid", None),
        ("no_data", None),
    ]
    assert [
        row["reason"] for row in rows(warehouse.read(requests.LIVE_QUARANTINE))
    ] == ["bad_coordinates"]
