"""Explicit schemas for the input tables. Schema inference is not used, and every column is nullable."""

from pyspark.sql.types import StructType

from fairsky.parameters import VALUE_COLUMNS

VALUE_FIELDS_DDL = ", ".join(f"{column} double" for column in VALUE_COLUMNS)

WEATHER_DATA_SCHEMA = (
    f"ts timestamp, lat double, lon double, location_name string, {VALUE_FIELDS_DDL}"
)

TABLE_SCHEMAS = {
    "locations": "location_id bigint, name string, lat double, lon double",
    "api_payloads": (
        "payload_id bigint, location_id bigint, resolution string, fetched_at timestamp, http_status int, body string"
    ),
    "weather_data": WEATHER_DATA_SCHEMA,
    "issued_forecasts": (
        "forecast_timestamp timestamp, lat double, lon double, parameter string, forecast_value double, "
        "prediction_interval_lower double, prediction_interval_upper double, confidence_level double, "
        "standard_error double"
    ),
    "grid_daily": "obs_date date, lat double, lon double, prectotcorr double, t2m double, ws10m double",
    "store_objects": "object_key string, size_bytes bigint, modified_at timestamp",
    "areas": (
        "area_id bigint, name string, lat_min double, lat_max double, lon_min double, lon_max double, "
        "start_date date, end_date date, boundary array<struct<lat: double, lon: double>>"
    ),
    "activity_requests": (
        "request_id bigint, received_at timestamp, location_name string, latitude double, longitude double, "
        "start_time string, end_time string, activity_type string"
    ),
    "advisor_replies": "reply_id bigint, request_id bigint, replied_at timestamp, reply_text string",
    "places": "place_id bigint, name string, lat double, lon double, place_type string",
    "place_searches": "search_id bigint, searched_at timestamp, query_text string, max_results int",
}


def column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema, in order."""
    return StructType.fromDDL(schema).names
