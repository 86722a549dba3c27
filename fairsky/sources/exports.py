"""CSV exports that downstream tools can read without depending on this library."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairsky.functions.values import null_if_nan
from fairsky.functions.wide import map_lookup
from fairsky.parameters import UNITS
from fairsky.sources.warehouse import Warehouse

CSV_SCHEMA = (
    "forecast_timestamp timestamp, lat double, lon double, parameter string, forecast_value double, "
    "prediction_interval_lower double, prediction_interval_upper double, unit string"
)
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssXXX",
}


def write_forecast_csv(
    forecasts: DataFrame,
    warehouse: Warehouse,
    name: str,
    source_table: str,
    query_parameters: Mapping[str, object],
) -> None:
    """Export forecasts with their units; see `write_csv`."""
    bounds = [
        null_if_nan(bound).alias(bound)
        for bound in ("prediction_interval_lower", "prediction_interval_upper")
    ]
    unit = map_lookup("parameter", UNITS).alias("unit")
    export_df = forecasts.select(
        "forecast_timestamp", "lat", "lon", "parameter", "forecast_value", *bounds, unit
    )
    write_csv(export_df, warehouse, name, UNITS, source_table, query_parameters)


def write_csv(
    df: DataFrame,
    warehouse: Warehouse,
    name: str,
    units: Mapping[str, str],
    source_table: str,
    query_parameters: Mapping[str, object],
) -> None:
    """Overwrite the CSV dataset `name` and its JSON metadata sidecar."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(warehouse.path(name))
    metadata_df = warehouse.spark.range(1, numPartitions=1).select(
        _to_string_struct(units).alias("units"),
        F.lit(source_table).alias("source_table"),
        _to_string_struct(query_parameters).alias("query_parameters"),
        F.lit(datetime.now(timezone.utc)).alias("exported_at"),
    )
    warehouse.write_json(f"{name}_metadata", metadata_df)


def read_forecast_csv(warehouse: Warehouse, name: str) -> DataFrame:
    """Read exported forecasts using `CSV_SCHEMA`, failing on any malformed row."""
    return (
        warehouse.spark.read.schema(CSV_SCHEMA)
        .options(mode="FAILFAST", **_CSV_OPTIONS)
        .csv(warehouse.path(name))
    )


def _to_string_struct(values: Mapping[str, object]) -> Column:
    return F.struct(*(F.lit(str(value)).alias(key) for key, value in values.items()))
