"""Queries that run each streaming job until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from fairsky.session import allow_duplicate_json_keys
from fairsky.sources.tables import read_table, stream_table
from fairsky.sources.warehouse import Warehouse
from fairsky.streaming import panel, requests


def stream_payload_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live panel after all payloads have been upserted."""
    warehouse = Warehouse.for_one_run(allow_duplicate_json_keys(spark))
    payloads = stream_table(spark, data_dir, "api_payloads")
    locations = read_table(spark, data_dir, "locations")
    panel.upsert_payloads(payloads, locations, warehouse).awaitTermination()
    return panel.read_live_panel(warehouse)


def stream_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly means after all readings have been processed."""
    warehouse = Warehouse.for_one_run(spark)
    panel.roll_up_readings(
        stream_table(spark, data_dir, "weather_data"), warehouse
    ).awaitTermination()
    return panel.read_hourly_rollup(warehouse)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's data quality status after all readings have been processed."""
    warehouse = Warehouse.for_one_run(spark)
    panel.monitor_quality(
        stream_table(spark, data_dir, "weather_data"), warehouse
    ).awaitTermination()
    return panel.read_point_status(warehouse)


def stream_request_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses after all requests have been assessed."""
    warehouse = Warehouse.for_one_run(spark)
    request_stream = stream_table(spark, data_dir, "activity_requests")
    forecasts = read_table(spark, data_dir, "issued_forecasts")
    requests.assess_arriving_requests(
        request_stream, forecasts, warehouse
    ).awaitTermination()
    return requests.read_live_responses(warehouse)
