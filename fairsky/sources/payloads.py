"""Parse and validate raw weather API payloads and extract their readings.

Each payload body is JSON in which `properties.parameter` maps each parameter code to {time key: number}.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairsky.functions.json_text import json_number, parse_json_object
from fairsky.functions.times import parse_hour_key, utc_date
from fairsky.functions.values import null_if_invalid
from fairsky.functions.wide import map_lookup
from fairsky.operators.partitioning import lookup_join, repartition_small_scan
from fairsky.parameters import EXTRA_CODE_COLUMNS, PARAMETERS, VALUE_COLUMNS
from fairsky.session import checkpointed

ACCEPTED = "accepted"
PANEL_KEY = ("ts", "lat", "lon")
VERSION_COLUMNS = ("fetched_at", "payload_id")

# This parameter's time keys determine which rows a payload produces.
PRIMARY_PARAMETER_CODE = PARAMETERS[0].code

# Keep values as variants so that a string such as "12.5" is not coerced to a number.
_SERIES_PATH = "$.properties.parameter"
_SERIES_SCHEMA = "map<string, map<string, variant>>"


def parse_payloads(
    payloads: DataFrame, locations: DataFrame, drop_repeats: bool = False
) -> DataFrame:
    """Enrich each payload with its location, its `series` by code and its `outcome` (accepted or a rejection reason).

    Deduplicating with `drop_repeats` shuffles the payload bodies. Only `extract_hourly_readings` needs it; the
    other consumers deduplicate after reducing the data.
    """
    locations_df = locations.selectExpr(
        "location_id", "lat", "lon", "name AS location_name"
    )
    raw_df = repartition_small_scan(payloads, "payload_id")
    raw_df = raw_df.distinct() if drop_repeats else raw_df
    joined_df = lookup_join(
        raw_df, locations_df, ["location_id"], ["payload_id"], "left"
    )
    # Exploding a single-element array blocks predicate pushdown, which would otherwise repeat the JSON parsing.
    documents_df = joined_df.withColumn(
        "document", F.explode(F.array(parse_json_object("body")))
    )
    series = F.explode(
        F.array(F.try_variant_get("document", _SERIES_PATH, _SERIES_SCHEMA))
    )
    outcome = F.expr(f"""
        CASE WHEN resolution IS NULL OR resolution NOT IN ('hourly', 'daily') THEN 'unknown_resolution'
             WHEN lat IS NULL THEN 'unknown_location'
             WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
             WHEN document IS NULL THEN 'malformed'
             WHEN series['{PRIMARY_PARAMETER_CODE}'] IS NULL THEN 'no_data'
             ELSE '{ACCEPTED}' END
    """)
    numeric_series = F.transform_values(
        "series",
        lambda _, entries: F.transform_values(entries, lambda _, v: json_number(v)),
    )
    parsed_columns = {
        "outcome": outcome,
        "time_keys": F.map_keys(F.col("series")[PRIMARY_PARAMETER_CODE]),
        "series": numeric_series,
    }
    return (
        documents_df.withColumn("series", series)
        .withColumns(parsed_columns)
        .drop("document")
    )


def parse_and_materialize(payloads: DataFrame, locations: DataFrame) -> DataFrame:
    """Run `parse_payloads` and checkpoint the result for reuse. Only rejected payloads retain their body."""
    parsed_df = parse_payloads(payloads, locations).drop("time_keys")
    return checkpointed(
        parsed_df.withColumn(
            "body", F.when(F.col("outcome") != ACCEPTED, F.col("body"))
        )
    )


def filter_accepted_payloads(parsed_df: DataFrame, resolution: str) -> DataFrame:
    """Return the accepted payloads with the given resolution."""
    return parsed_df.filter(
        (F.col("resolution") == resolution) & (F.col("outcome") == ACCEPTED)
    )


def get_rejected_payloads(parsed_df: DataFrame) -> DataFrame:
    """Return the distinct rejected payloads, with the rejection reason and raw body for inspection."""
    rejected_df = parsed_df.filter(F.col("outcome") != ACCEPTED).withColumnRenamed(
        "outcome", "reason"
    )
    columns = [
        "payload_id",
        "location_id",
        "resolution",
        "fetched_at",
        "http_status",
        "reason",
        "body",
    ]
    return rejected_df.select(*columns).distinct()


def summarize_payload_outcomes(parsed_df: DataFrame) -> DataFrame:
    """Return the outcome and the counts of valid and invalid time keys for each distinct payload."""
    time_keys = F.when(F.col("outcome") == ACCEPTED, F.col("time_keys")).otherwise(
        F.array()
    )
    valid_count = F.size(
        F.filter(time_keys, lambda key: _parse_time_key(key).isNotNull())
    ).cast("bigint")
    counts_df = parsed_df.withColumn("n_records", valid_count).withColumn(
        "n_bad_keys", F.size(time_keys) - F.col("n_records")
    )
    return counts_df.select(
        "payload_id", "location_id", "outcome", "n_records", "n_bad_keys"
    ).distinct()


def build_hourly_panel(parsed_df: DataFrame) -> DataFrame:
    """Build the wide panel from the latest payload's full row per point and hour, with `VERSION_COLUMNS` appended."""
    values_by_hour = F.transform_values(
        F.col("series")[PRIMARY_PARAMETER_CODE], lambda _, value: F.array(value)
    )
    for parameter in PARAMETERS[1:]:
        entries = F.expr(
            f"coalesce(series['{parameter.code}'], cast(map() AS map<string, double>))"
        )
        # Hours missing from the primary parameter have no array to append to and stay null.
        values_by_hour = F.map_zip_with(
            values_by_hour, entries, lambda _, acc, value: F.array_append(acc, value)
        )
    hourly_df = (
        filter_accepted_payloads(parsed_df, "hourly")
        .select(
            "lat",
            "lon",
            "location_name",
            *VERSION_COLUMNS,
            F.explode(values_by_hour).alias("key", "entries"),
        )
        .withColumn("ts", parse_hour_key(F.col("key")))
        .filter("entries IS NOT NULL AND ts IS NOT NULL")
        .withColumns(
            {
                column: null_if_invalid(f"entries[{index}]")
                for index, column in enumerate(VALUE_COLUMNS)
            }
        )
    )
    return get_latest_records(
        hourly_df.select(*PANEL_KEY, "location_name", *VALUE_COLUMNS, *VERSION_COLUMNS),
        PANEL_KEY,
    )


def extract_daily_precipitation(parsed_df: DataFrame) -> DataFrame:
    """Return precipitation from the latest daily payload per location and date, even if that value is null."""
    daily_df = (
        filter_accepted_payloads(parsed_df, "daily")
        .select(
            "location_id",
            "lat",
            "lon",
            "resolution",
            *VERSION_COLUMNS,
            F.explode(F.col("series")[PRIMARY_PARAMETER_CODE]),
        )
        .withColumn("ts", _parse_time_key(F.col("key")))
        .filter("ts IS NOT NULL")
        .withColumns(
            {"obs_date": utc_date("ts"), "precipitation_mm": null_if_invalid("value")}
        )
        .select(
            "location_id",
            "obs_date",
            "lat",
            "lon",
            "precipitation_mm",
            *VERSION_COLUMNS,
        )
    )
    return get_latest_records(daily_df, ["location_id", "obs_date"]).drop("fetched_at")


def extract_hourly_readings(parsed_df: DataFrame) -> DataFrame:
    """Return one row per accepted hourly payload, parameter code and hour, including unrecognized codes."""
    code_to_column = {
        parameter.code: parameter.column for parameter in PARAMETERS
    } | EXTRA_CODE_COLUMNS
    column_name = F.coalesce(
        map_lookup("code", code_to_column), F.expr("code || '_value'")
    )
    return (
        filter_accepted_payloads(parsed_df, "hourly")
        .select(
            "payload_id", "location_id", F.explode("series").alias("code", "entries")
        )
        .withColumn("column_name", column_name)
        .select(
            "payload_id", "location_id", "code", "column_name", F.explode("entries")
        )
        .withColumn("ts", parse_hour_key(F.col("key")))
        .filter("ts IS NOT NULL")
        .select(
            "payload_id",
            "code",
            "ts",
            "location_id",
            "column_name",
            null_if_invalid("value").alias("value"),
        )
    )


def get_latest_records(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the latest record for each key, as determined by `VERSION_COLUMNS`."""
    non_key_columns = [column for column in df.columns if column not in key_columns]
    latest_record = F.max_by(
        F.struct(*non_key_columns), F.struct(*VERSION_COLUMNS)
    ).alias("newest")
    return df.groupBy(*key_columns).agg(latest_record).select(*key_columns, "newest.*")


def _parse_time_key(key: Column) -> Column:
    return parse_hour_key(F.concat(key, F.expr("if(resolution = 'daily', '00', '')")))
