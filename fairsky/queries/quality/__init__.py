"""Data quality queries for the history and forecast tables."""

from pyspark.sql import DataFrame, SparkSession

from fairsky.operators import panel, quality
from fairsky.plans import inventory, publishing
from fairsky.queries import settings
from fairsky.sources.schemas import TABLE_SCHEMAS
from fairsky.sources.tables import read_table, read_tables
from fairsky.sources.warehouse import Warehouse


def data_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six table-level checks that a pipeline run must pass."""
    return publishing.run_quality_gate(
        *read_tables(spark, data_dir, "weather_data", "issued_forecasts")
    ).rows


def stage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and time range of the raw and forecast tables."""
    tables = read_tables(spark, data_dir, "weather_data", "issued_forecasts")
    return publishing.report_stages(*tables, settings.AS_OF).rows


def table_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of both tables, reporting its data type and a breakdown of missing values."""
    weather, forecasts = read_tables(
        spark, data_dir, "weather_data", "issued_forecasts"
    )
    return quality.profile_columns(weather, "weather_data").union(
        quality.profile_columns(forecasts, "issued_forecasts")
    )


def missing_dates_by_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates with no rows for each point."""
    return quality.find_missing_dates(read_table(spark, data_dir, "weather_data"))


def hourly_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing hours to backfill for each series."""
    return panel.find_gaps(read_table(spark, data_dir, "weather_data"))


def value_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each series' readings against physically plausible ranges."""
    return quality.check_value_ranges(read_table(spark, data_dir, "weather_data"))


def history_sufficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each location has two years of history."""
    return quality.check_history_sufficiency(
        *read_tables(spark, data_dir, "locations", "weather_data")
    )


def forecast_validity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag forecast series that are missing, incomplete or malformed."""
    return quality.check_forecast_validity(
        *read_tables(spark, data_dir, "issued_forecasts", "locations")
    )


def forecast_plausibility_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag forecasts that are flat or far outside their point's historical range, indicating a need to retrain."""
    return quality.check_forecast_plausibility(
        *read_tables(spark, data_dir, "issued_forecasts", "weather_data")
    )


def table_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each input table's stored schema, row count, size, and creation and modification times."""
    return inventory.describe_tables(
        Warehouse(spark, data_dir, "inputs"), TABLE_SCHEMAS
    ).drop("error")
