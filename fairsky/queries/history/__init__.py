"""Queries for cleaned time series and summary statistics of historical observations."""

from pyspark.sql import DataFrame, SparkSession

from fairsky.operators import history, panel
from fairsky.queries import settings
from fairsky.sources.tables import read_table


def training_series_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly series used for model training."""
    return panel.unpivot_hourly_means(
        panel.build_training_panel(read_table(spark, data_dir, "weather_data"))
    )


def series_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap-filled training series for tools that need a value at every hour."""
    return panel.fill_gaps(
        panel.build_training_panel(
            read_table(spark, data_dir, "weather_data"), by_point=True
        )
    )


def recent_week_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's mean temperature over the past week."""
    averages = history.compute_recent_average(
        read_table(spark, data_dir, "weather_data"), "temperature", settings.AS_OF
    )
    return averages.withColumnRenamed("avg_value", "avg_temp")


def record_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' all-time high and its timestamp."""
    return history.find_record_highs(read_table(spark, data_dir, "weather_data"))


def approx_reading_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each series' readings."""
    return history.estimate_reading_percentiles(
        read_table(spark, data_dir, "weather_data")
    )


def approx_panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct point and point-hour counts, per month and overall."""
    return history.estimate_panel_coverage(read_table(spark, data_dir, "weather_data"))
