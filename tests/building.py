"""Helpers for building small test input tables. All data is synthetic."""

import json
import math
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fairsky.parameters import PARAMETERS
from fairsky.sources.schemas import TABLE_SCHEMAS

NAN, INF = math.nan, math.inf
START = datetime(2025, 10, 1, tzinfo=timezone.utc)
FAIR_WEATHER = {"temperature": 24.0, "precipitation": 0.0, "wind": 2.0}


def timestamp_at_hour(hours):
    return START + timedelta(hours=hours)


def make_arrow_table(schema, records):
    """Build an Arrow table from dicts. `schema` is a table name or DDL string; missing fields are null."""
    return pa.Table.from_pylist(
        list(records),
        to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))),
    )


def table(spark, schema, records):
    return spark.createDataFrame(make_arrow_table(schema, records))


def rows(df, *sort_columns):
    """Collect a DataFrame as dicts with timezone-aware timestamps, sorted by the given columns."""
    return sorted(
        df.toArrow().to_pylist(),
        key=lambda row: [row[column] for column in sort_columns],
    )


def collect_by_key(df, *keys):
    return {
        row[keys[0]] if len(keys) == 1 else tuple(row[column] for column in keys): row
        for row in rows(df)
    }


def read_output_lines(output_dir):
    """Read all lines from a directory's part files, in filename order."""
    part_files = sorted(Path(output_dir).glob("part-*"))
    return [
        line
        for part_file in part_files
        for line in part_file.read_text(encoding="utf-8").splitlines()
    ]


def read_json_documents(output_dir, key):
    return {
        document[key]: document
        for document in map(json.loads, read_output_lines(output_dir))
    }


def make_reading(hour, point=(7.0, 125.0), name="Station", **values):
    readings = {
        parameter.column: values.get(parameter.name) for parameter in PARAMETERS
    }
    return {
        "ts": timestamp_at_hour(hour),
        "lat": point[0],
        "lon": point[1],
        "location_name": name,
        **readings,
    }


def make_history(values, point=(7.0, 125.0), parameter="temperature", first_hour=0):
    """Build hourly readings for one time series, skipping hours whose value is None."""
    return [
        make_reading(hour, point, **{parameter: v})
        for hour, v in enumerate(values, first_hour)
        if v is not None
    ]


def forecast(hour, point, parameter, value, **overrides):
    defaults = {
        "prediction_interval_lower": 0.0,
        "prediction_interval_upper": 50.0,
        "standard_error": 1.0,
    }
    key_fields = {
        "forecast_timestamp": timestamp_at_hour(hour),
        "lat": point[0],
        "lon": point[1],
        "parameter": parameter,
    }
    return {
        **key_fields,
        "forecast_value": value,
        "confidence_level": 0.9,
        **defaults,
        **overrides,
    }


def make_request(request_id, point, start=0, end=1, activity="hiking", **overrides):
    time_fields = {
        "start_time": timestamp_at_hour(start).isoformat(),
        "end_time": timestamp_at_hour(end).isoformat(),
        "received_at": START,
    }
    location_fields = {
        "location_name": "Somewhere",
        "latitude": point[0],
        "longitude": point[1],
    }
    return {
        "request_id": request_id,
        **location_fields,
        **time_fields,
        "activity_type": activity,
        **overrides,
    }


def make_payload(payload_id, series=None, location_id=1, fetched=0, **overrides):
    body = json.dumps({"properties": {"parameter": series}})
    fetch_metadata = {
        "resolution": "hourly",
        "fetched_at": timestamp_at_hour(fetched),
        "http_status": 200,
    }
    return {
        "payload_id": payload_id,
        "location_id": location_id,
        **fetch_metadata,
        "body": body,
        **overrides,
    }


def distance_km(a, b):
    lat1, lon1, lat2, lon2 = map(math.radians, (*a, *b))
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6371 * math.asin(min(1, math.sqrt(haversine)))
