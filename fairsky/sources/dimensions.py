"""Static dimension tables as DataFrames, for SQL queries and for seeding the list of locations."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from fairsky.functions.safety import RULES
from fairsky.parameters import PARAMETERS
from fairsky.sources.schemas import TABLE_SCHEMAS

# Default cities as (name, lat, lon), used when no locations are configured.
DEFAULT_LOCATIONS = (
    ("Davao City, Philippines", 7.07, 125.61),
    ("Cebu City, Philippines", 10.32, 123.90),
    ("Manila, Philippines", 14.60, 120.98),
    ("New York City, USA", 40.71, -74.01),
    ("Beijing, China", 39.90, 116.40),
)


def parameter_registry(spark: SparkSession) -> DataFrame:
    """Return one row per weather parameter with its API code, panel column, unit and stored model name."""
    schema = "parameter string, code string, column_name string, unit string, model_name string"
    return spark.createDataFrame(
        [astuple(parameter) for parameter in PARAMETERS], schema
    )


def default_locations(spark: SparkSession) -> DataFrame:
    """Return the default cities using the `locations` table schema."""
    rows = [
        (location_id, *location)
        for location_id, location in enumerate(DEFAULT_LOCATIONS, start=1)
    ]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["locations"])


def safety_rules(spark: SparkSession) -> DataFrame:
    """Return one row per safety threshold for each activity class."""
    rows = [
        (
            activity_class,
            rule.parameter,
            rule.comparison,
            float(threshold),
            severity,
            rule.only_above_temperature,
            rule.hazard,
        )
        for activity_class, rules in RULES.items()
        for rule in rules
        for severity, threshold in enumerate((rule.caution, rule.unsafe), start=1)
        if threshold is not None
    ]
    schema = (
        "activity_class string, parameter string, comparison string, threshold double, severity int, "
        "only_above_temperature int, hazard string"
    )
    return spark.createDataFrame(rows, schema)


def build_dimension_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """Return all dimension tables, keyed by name."""
    return {
        builder.__name__: builder(spark)
        for builder in (parameter_registry, default_locations, safety_rules)
    }
