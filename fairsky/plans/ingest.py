"""Jobs that ingest API payloads into the stored weather panel."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairsky.functions.times import rolling_window, utc_date, utc_month
from fairsky.operators.panel import nullify_invalid_readings, resample_hourly
from fairsky.operators.partitioning import (
    DECOMPRESSION_FACTOR,
    cluster_for_write,
    spread,
)
from fairsky.operators.quality import profile_panel
from fairsky.parameters import POINT_COLUMNS, VALUE_COLUMNS
from fairsky.plans.reporting import JobError, JobResult, finish_job, collect_records
from fairsky.sources import payloads as answers
from fairsky.sources.merge import MergedTable
from fairsky.sources.schemas import WEATHER_DATA_SCHEMA, column_names
from fairsky.sources.warehouse import Warehouse

PANEL_DATASET = "weather_hourly"
WEATHER_TABLE = "weather_data"
ROLLING_TABLE = "weather_rolling"
HOURLY_QUARANTINE = "rejected_hourly_payloads"
DAILY_QUARANTINE = "rejected_daily_payloads"

WEATHER_TABLE_SCHEMA = f"{WEATHER_DATA_SCHEMA}, month date"
_PREVIEW_ROWS = 5
_ROLLING_SCHEMA = f"{WEATHER_DATA_SCHEMA}, origin string, refreshed_on date"


def ingest_hourly(
    payloads: DataFrame, locations: DataFrame, warehouse: Warehouse
) -> JobResult:
    """Write the panel from hourly payloads, sorted by location name and time. Invalid payloads are quarantined.

    If no payload is accepted, the job fails and leaves any existing panel unchanged.
    """
    panel = write_hourly_panel(payloads, locations, warehouse)
    return finish_job(
        "hourly ingest", panel, **collect_records(profile_panel(panel))[0]
    )


def write_hourly_panel(
    payloads: DataFrame, locations: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write and return the panel as in `ingest_hourly`, without the job report."""
    parsed = _parse_and_quarantine(
        payloads, locations, warehouse, "hourly", HOURLY_QUARANTINE
    )
    if answers.filter_accepted_payloads(parsed, "hourly").isEmpty():
        raise JobError(
            f"no hourly payload was accepted; see {warehouse.path(HOURLY_QUARANTINE)}"
        )
    panel = answers.build_hourly_panel(parsed).drop(*answers.VERSION_COLUMNS)
    return warehouse.write(PANEL_DATASET, panel.orderBy("location_name", "ts"))


def ingest_daily(
    payloads: DataFrame, locations: DataFrame, warehouse: Warehouse
) -> JobResult:
    """Extract the precipitation series from daily payloads. Invalid payloads are quarantined."""
    parsed = _parse_and_quarantine(
        payloads, locations, warehouse, "daily", DAILY_QUARANTINE
    )
    return finish_job(
        "daily ingest",
        answers.extract_daily_precipitation(parsed),
        quarantine=warehouse.path(DAILY_QUARANTINE),
    )


def load_weather_table(weather: DataFrame, warehouse: Warehouse) -> JobResult:
    """Overwrite the weather table and return a per-date summary of its contents.

    The table is partitioned by month and its files are sorted by time, so date range queries can skip other data.
    """
    table = replace_weather_table(weather, warehouse)
    null_count_sql = " + ".join(
        f"count_if({column} IS NULL)" for column in VALUE_COLUMNS
    )
    daily_summary = table.groupBy(utc_date("ts").alias("obs_date")).agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(DISTINCT lat, lon) AS num_points"),
        F.expr("min(ts) AS first_ts"),
        F.expr("max(ts) AS last_ts"),
        F.expr(f"{null_count_sql} AS null_values"),
    )
    earliest_months = sorted(_list_month_partitions(warehouse, WEATHER_TABLE))[
        :_PREVIEW_ROWS
    ]
    preview = (
        table.filter(F.col("month").isin(earliest_months))
        .drop("month")
        .orderBy("ts", *POINT_COLUMNS)
        .limit(_PREVIEW_ROWS)
    )
    table_metadata = asdict(warehouse.describe(WEATHER_TABLE, WEATHER_TABLE_SCHEMA))
    return finish_job(
        "weather table load",
        daily_summary,
        **table_metadata,
        preview=collect_records(preview),
    )


def replace_weather_table(weather: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite and return the weather table as in `load_weather_table`, without the summary or job report."""
    readings = nullify_invalid_readings(
        weather.select(*column_names(WEATHER_DATA_SCHEMA))
    ).withColumn("month", utc_month("ts"))
    return warehouse.replace_table(
        WEATHER_TABLE, cluster_for_write(readings, ["month"], ["ts"]), ["month"]
    )


def start_rolling_panel(weather: DataFrame, warehouse: Warehouse) -> JobResult:
    """Overwrite the rolling panel with history resampled to one row per point and hour."""

    def resample_with_audit_columns(
        readings: DataFrame, passthrough_columns: Sequence[str]
    ) -> DataFrame:
        return resample_hourly(readings, passthrough_columns).withColumns(
            _audit_columns("kept", None)
        )

    readings = weather.select(*column_names(WEATHER_DATA_SCHEMA))
    panel = MergedTable(warehouse, ROLLING_TABLE, "ts").replace(
        readings, resample_with_audit_columns
    )
    return finish_job("rolling panel start", panel, path=warehouse.path(ROLLING_TABLE))


def refresh_rolling_panel(
    payloads: DataFrame, locations: DataFrame, warehouse: Warehouse, run_date: date
) -> JobResult:
    """Upsert new hourly readings into the rolling panel and drop the months outside its retention window.

    Only partitions with updates are rewritten. `origin` records whether this refresh added, replaced or kept each row.
    """
    first_date, last_date = rolling_window(run_date)
    parsed = _parse_and_quarantine(
        payloads, locations, warehouse, "hourly", HOURLY_QUARANTINE
    )
    updates = (
        answers.build_hourly_panel(parsed)
        .drop(*answers.VERSION_COLUMNS)
        .withColumns(_audit_columns("added", run_date))
    )
    table = MergedTable(warehouse, ROLLING_TABLE, "ts")
    table.merge(updates.filter(utc_date("ts").between(first_date, last_date)), _upsert)
    expired_months = table.keep_months(first_date, last_date, _ROLLING_SCHEMA)

    origin = (
        F.when(F.col("refreshed_on") == run_date, F.col("origin"))
        .otherwise("kept")
        .alias("origin")
    )
    panel = table.read(_ROLLING_SCHEMA).select(
        *column_names(WEATHER_DATA_SCHEMA), origin
    )
    return finish_job(
        "monthly refresh",
        panel,
        first_date=first_date,
        last_date=last_date,
        expired_months=expired_months,
    )


def _parse_and_quarantine(
    payloads: DataFrame,
    locations: DataFrame,
    warehouse: Warehouse,
    resolution: str,
    quarantine_dataset: str,
) -> DataFrame:
    parsed = answers.parse_and_materialize(
        payloads.filter(F.col("resolution") == resolution), locations
    )
    warehouse.write(quarantine_dataset, answers.get_rejected_payloads(parsed))
    return parsed


def _audit_columns(origin: str, run_date: date | None) -> dict[str, Column]:
    return {"origin": F.lit(origin), "refreshed_on": F.lit(run_date).cast("date")}


def _upsert(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates`, replacing matching rows in full. Rows added by a refresh stay 'added' when it is rerun."""
    combined = stored.withColumn("is_new", F.lit(False)).unionByName(
        updates.withColumn("is_new", F.lit(True))
    )
    key_window = Window.partitionBy("point_day", *answers.PANEL_KEY)
    merge_columns = {
        "old": F.expr(
            "first(if(is_new, NULL, struct(origin, refreshed_on)), true)"
        ).over(key_window),
        "updated": F.bool_or("is_new").over(key_window),
    }
    origin = F.expr("""
        CASE WHEN NOT is_new OR old.refreshed_on = refreshed_on THEN old.origin
             WHEN old IS NULL THEN 'added' ELSE 'replaced' END
    """)
    # An integer key preserves its partitioning in the window; Spark would reshuffle floating-point keys.
    partitioned = spread(
        combined.withColumn("point_day", F.hash(*POINT_COLUMNS, utc_date("ts"))),
        "point_day",
        growth=DECOMPRESSION_FACTOR,
    )
    merged = (
        partitioned.withColumns(merge_columns)
        .filter("is_new OR NOT updated")
        .withColumn("origin", origin)
    )
    return merged.select(*updates.columns)


def _list_month_partitions(warehouse: Warehouse, table: str) -> list[date]:
    partitions = warehouse.spark.sql(
        f"SHOW PARTITIONS {warehouse.table_name(table)}"
    ).collect()
    return [
        date.fromisoformat(row.partition.removeprefix("month=")) for row in partitions
    ]
