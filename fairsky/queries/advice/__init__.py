"""Queries that assess whether, when and where an outdoor activity is safe."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsky.forecasting.profiles import profile_forecast
from fairsky.functions.safety import activity_class
from fairsky.operators import advisor, good_weather
from fairsky.operators.interpolation import ForecastInterpolator
from fairsky.operators.panel import build_training_panel
from fairsky.operators.requests import validate_requests
from fairsky.queries import settings
from fairsky.session import allow_duplicate_json_keys, checkpointed
from fairsky.sources.tables import read_table, read_tables
from fairsky.sources.warehouse import Warehouse

_ASSESSMENT_COLUMNS = (
    "request_id",
    "status",
    "activity_class",
    "hours_assessed",
    "risk_level",
    "suitable",
    "confidence",
    "primary_concerns",
)


def activity_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's activity class, which determines its safety thresholds."""
    requests = read_table(spark, data_dir, "activity_requests")
    return requests.select(
        "request_id", activity_class("activity_type").alias("activity_class")
    ).distinct()


def safe_window_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous windows of safe weather per point and activity class."""
    return good_weather.find_safe_windows(
        read_table(spark, data_dir, "issued_forecasts")
    )


def best_days_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three days of the coming week per point and activity class."""
    return good_weather.rank_best_days(
        read_table(spark, data_dir, "issued_forecasts"), settings.AS_OF
    )


def best_weekend_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the best points for each activity class for next weekend."""
    return good_weather.rank_best_points(
        read_table(spark, data_dir, "issued_forecasts"), settings.WEEKEND_START
    )
