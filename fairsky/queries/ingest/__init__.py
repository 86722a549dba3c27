"""Queries that ingest API payloads into the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from fairsky.plans import ingest
from fairsky.queries import settings
from fairsky.session import allow_duplicate_json_keys
from fairsky.sources import payloads
from fairsky.sources.tables import read_table, read_tables
from fairsky.sources.warehouse import Warehouse


def hourly_payload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed weather panel from all hourly payloads, using the latest payload for each hour."""
    tables = _read_payloads_and_locations(spark, data_dir)
    return ingest.ingest_hourly(*tables, Warehouse.for_one_run(spark)).rows


def daily_payload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each location's daily precipitation from the daily payloads."""
    tables = _read_payloads_and_locations(spark, data_dir)
    return ingest.ingest_daily(*tables, Warehouse.for_one_run(spark)).rows


def payload_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome of each fetched payload so that failed fetches are visible."""
    raw_payloads, locations = _read_payloads_and_locations(spark, data_dir)
    return payloads.summarize_payload_outcomes(
        payloads.parse_payloads(raw_payloads, locations)
    )


def payload_readings_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hourly payload readings in long format, including parameter codes with no panel column."""
    raw_payloads, locations = _read_payloads_and_locations(spark, data_dir)
    return payloads.extract_hourly_readings(
        payloads.parse_payloads(raw_payloads, locations, drop_repeats=True)
    )


def weather_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the weather history into a catalog table and return the loaded row count per date."""
    return ingest.load_weather_table(
        read_table(spark, data_dir, "weather_data"), Warehouse.for_one_run(spark)
    ).rows


def monthly_refresh_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling three-year panel after a monthly refresh, with each row's merge action."""
    raw_payloads, locations = _read_payloads_and_locations(spark, data_dir)
    warehouse = Warehouse.for_one_run(spark)
    ingest.start_rolling_panel(read_table(spark, data_dir, "weather_data"), warehouse)
    return ingest.refresh_rolling_panel(
        raw_payloads, locations, warehouse, settings.REFRESH_DATE
    ).rows


def _read_payloads_and_locations(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ...]:
    return read_tables(
        allow_duplicate_json_keys(spark), data_dir, "api_payloads", "locations"
    )
