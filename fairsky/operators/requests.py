"""Activity requests: validation, interpolation targets and hotspot detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairsky.functions.geo import is_valid_coordinate
from fairsky.functions.safety import activity_class
from fairsky.functions.times import epoch_hour, ceil_epoch_hour, parse_iso_time

REQUEST_KEY = ("request_id",)
CALL_FIELDS = ("location_name", "latitude", "longitude", "start_time", "end_time")
REQUIRED_FIELDS = (*CALL_FIELDS, "activity_type")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and add parsed timestamps, `activity_class`, a `valid` flag and a rejection `reason`."""
    return _apply_validation(
        requests,
        _rejection_reason(REQUIRED_FIELDS).when(
            F.expr("end_ts <= start_ts"), "end_not_after_start"
        ),
    )


def validate_forecast_calls(calls: DataFrame) -> DataFrame:
    """Validate forecast-only calls like `validate_requests`, without requiring an activity or end after start."""
    return _apply_validation(
        calls.withColumn("activity_type", F.lit(None).cast("string")),
        _rejection_reason(CALL_FIELDS),
    )


def _rejection_reason(required_fields: Sequence[str]) -> Column:
    return (
        F.when(
            F.expr(" OR ".join(f"{field} IS NULL" for field in required_fields)),
            "missing_field",
        )
        .when(~is_valid_coordinate("latitude", "longitude"), "bad_coordinates")
        .when(F.expr("start_ts IS NULL OR end_ts IS NULL"), "bad_time")
    )


def _apply_validation(requests: DataFrame, reason: Column) -> DataFrame:
    parsed_times = F.struct(
        parse_iso_time("start_time").alias("start_ts"),
        parse_iso_time("end_time").alias("end_ts"),
    )
    return (
        requests.distinct()
        # Using a generator stops the optimizer from duplicating the parsing in every downstream filter.
        .select("*", F.inline(F.array(parsed_times)))
        .withColumns(
            {"reason": reason, "activity_class": activity_class("activity_type")}
        )
        .selectExpr(
            "*",
            "reason IS NULL AS valid",
            "if(reason IS NULL, (unix_micros(end_ts) - unix_micros(start_ts)) div 3600000000, NULL) AS duration_hours",
        )
    )


def build_request_targets(
    validated_requests: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Convert valid requests to interpolation targets covering the whole hours from start to end inclusive."""
    return validated_requests.filter("valid").select(
        "request_id",
        F.expr("latitude AS lat"),
        F.expr("longitude AS lon"),
        ceil_epoch_hour("start_ts").alias("first_hour"),
        epoch_hour("end_ts").alias("last_hour"),
        *passthrough_columns,
    )


def find_request_hotspots(requests: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the one-degree grid cells containing at least `min_share` of the requests with valid coordinates.

    There are only 65,341 such cells, so exact counts are as cheap as a sketch.
    """
    cell_counts = (
        requests.filter(is_valid_coordinate("latitude", "longitude"))
        .selectExpr(
            "request_id",
            "int(floor(latitude)) AS lat_degree",
            "int(floor(longitude)) AS lon_degree",
        )
        .groupBy("lat_degree", "lon_degree")
        .agg(F.count_distinct("request_id").alias("n_requests"))
    )
    return cell_counts.filter(
        F.col("n_requests") >= cell_counts.agg(F.sum("n_requests") * min_share).scalar()
    )
