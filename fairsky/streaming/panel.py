"""Streaming updates to the weather tables.

Arbitrarily late data is accepted, so a watermark could never evict state keyed by point and hour. The tables
serve as the state instead: each micro-batch is merged into the partitions it affects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fairsky.functions.times import hour_start
from fairsky.functions.wide import per_parameter_exprs
from fairsky.operators.panel import compute_hourly_means
from fairsky.operators.quality import compute_point_status
from fairsky.parameters import PARAMETERS, POINT_COLUMNS, VALUE_COLUMNS
from fairsky.sources import payloads as answers
from fairsky.sources.merge import MergedTable
from fairsky.sources.schemas import VALUE_FIELDS_DDL, WEATHER_DATA_SCHEMA
from fairsky.sources.warehouse import Warehouse
from fairsky.streaming.runner import drop_already_written, start_stream

LIVE_PANEL_TABLE = "live_panel"
LIVE_QUARANTINE = "live_rejected_payloads"
HOURLY_ROLLUP_TABLE = "hourly_rollup"
POINT_STATUS_TABLE = "point_status"


def upsert_payloads(
    payloads: DataFrame,
    locations: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert hourly payloads into the live panel, keeping the latest per point and hour regardless of arrival order."""

    def merge_latest(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return answers.get_latest_records(
            existing_df.unionByName(changes_df), answers.PANEL_KEY
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = answers.parse_and_materialize(batch_df, locations)
        rejected_df = answers.get_rejected_payloads(parsed_df)
        rejected_df = drop_already_written(
            rejected_df, "payload_id", warehouse, LIVE_QUARANTINE, batch_id
        )
        warehouse.write(f"{LIVE_QUARANTINE}/batch={batch_id}", rejected_df)
        MergedTable(warehouse, LIVE_PANEL_TABLE, "ts").merge(
            answers.build_hourly_panel(parsed_df), merge_latest, batch_id
        )

    return start_stream(
        payloads.filter("resolution = 'hourly'"),
        warehouse,
        LIVE_PANEL_TABLE,
        write_batch,
        interval,
    )


def read_live_panel(warehouse: Warehouse) -> DataFrame:
    """Read the live panel, including each row's source `payload_id`."""
    return MergedTable(warehouse, LIVE_PANEL_TABLE, "ts").read(
        f"{WEATHER_DATA_SCHEMA}, payload_id bigint"
    )


def roll_up_readings(
    weather: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain hourly means of streaming readings. Each mean is stored with its count so late data can update it."""

    def merge_hourly_means(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        templates = (
            "try_divide(sum({p} * {p}_readings), sum({p}_readings)) AS {p}",
            "sum({p}_readings) AS {p}_readings",
        )
        return (
            existing_df.unionByName(changes_df)
            .groupBy(*POINT_COLUMNS, "hour_start")
            .agg(
                F.sum("n_rows").alias("n_rows"),
                *per_parameter_exprs(*templates, names=VALUE_COLUMNS),
            )
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        rename_map = {
            f"{p.name}{suffix}": f"{p.column}{suffix}"
            for p in PARAMETERS
            for suffix in ("", "_readings")
        }
        hourly_df = (
            compute_hourly_means(batch_df)
            .withColumnsRenamed(rename_map)
            .withColumn("hour_start", hour_start("hour"))
        )
        MergedTable(warehouse, HOURLY_ROLLUP_TABLE, "hour_start").merge(
            hourly_df.drop("hour"), merge_hourly_means, batch_id
        )

    return start_stream(
        weather.drop("location_name"),
        warehouse,
        HOURLY_ROLLUP_TABLE,
        write_batch,
        interval,
    )


def read_hourly_rollup(warehouse: Warehouse) -> DataFrame:
    """Read the hourly means and their source row counts."""
    schema = f"lat double, lon double, hour_start timestamp, n_rows bigint, {VALUE_FIELDS_DDL}"
    return MergedTable(warehouse, HOURLY_ROLLUP_TABLE, "hour_start").read(schema)


def monitor_quality(
    weather: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert the data quality status of the points updated in each micro-batch.

    The running counts require only one small state row per point.
    """

    def upsert_status(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return existing_df.join(changes_df, list(POINT_COLUMNS), "anti").unionByName(
            changes_df
        )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        MergedTable(warehouse, POINT_STATUS_TABLE).merge(batch_df, upsert_status)

    return start_stream(
        compute_point_status(weather),
        warehouse,
        POINT_STATUS_TABLE,
        write_batch,
        interval,
        "update",
    )


def read_point_status(warehouse: Warehouse) -> DataFrame:
    """Read the latest data quality status for each point."""
    metrics_ddl = "row_count bigint, last_ts timestamp, missing_count bigint, negative_count bigint, extreme_count bigint"
    return MergedTable(warehouse, POINT_STATUS_TABLE).read(
        f"lat double, lon double, {metrics_ddl}, passed boolean"
    )
