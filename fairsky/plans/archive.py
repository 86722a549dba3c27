"""Gridded archive jobs: transfer manifest, time series extraction and climatology."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairsky.functions.times import rolling_window
from fairsky.operators.areas import BoundingBox, area_series, box_series
from fairsky.operators.climate import (
    TRIP_HAZARD_CONDITIONS,
    compute_daily_climatology,
    compute_trip_hazard_probabilities,
)
from fairsky.operators.ranking import with_cumulative_offset
from fairsky.plans.reporting import JobError, JobResult, finish_job, collect_records
from fairsky.session import checkpointed
from fairsky.sources.exports import write_csv
from fairsky.sources.warehouse import Warehouse

MANIFEST_NAME = "transfer_manifest"
BOX_SERIES_TABLE = "box_series"
AREA_SERIES_TABLE = "area_series"
CLIMATOLOGY_TABLE = "day_of_year_climatology"
TRIP_ODDS_CSV = "trip_odds_csv"
TRIP_CONDITIONS = "trip_conditions"

# The header line that transfer services expect in a URL list.
MANIFEST_HEADER = "TsvHttpData-1.0"


def write_manifest(
    objects: DataFrame, warehouse: Warehouse, folder: str, base_url: str
) -> JobResult:
    """Write a header and the sorted URLs of a folder's objects. Read the part files in name order for the full list."""
    prefix = folder.removesuffix("/") + "/"
    url = F.concat(F.lit(base_url), "object_key").alias("line")
    urls = objects.filter(F.col("object_key").startswith(prefix)).select(url)
    object_count = urls.count()
    if not object_count:
        raise JobError(f"no object lies in {prefix}")
    numbered_urls = with_cumulative_offset(urls, F.asc("line"), F.lit(1)).selectExpr(
        "rows_before + 2 AS line_no", "line"
    )
    header = warehouse.spark.sql("SELECT 1L AS line_no, ? AS line", [MANIFEST_HEADER])
    lines = header.unionByName(numbered_urls)
    lines.orderBy("line_no").select("line").write.mode("overwrite").text(
        warehouse.path(MANIFEST_NAME)
    )
    return finish_job("transfer manifest", lines, object_count=object_count)


def extract_box_series(
    grid: DataFrame,
    warehouse: Warehouse,
    variable: str,
    box: BoundingBox,
    run_date: date,
) -> JobResult:
    """Write the daily mean of one variable within a bounding box over the run date's rolling window."""
    daily_means = box_series(grid, variable, box, *rolling_window(run_date))
    series = warehouse.write(BOX_SERIES_TABLE, daily_means.sortWithinPartitions("ts"))
    summary = series.selectExpr(
        "count(*) AS row_count", "min(ts) AS first_ts", "max(ts) AS last_ts"
    )
    return finish_job("box series", series, **collect_records(summary)[0])


def extract_area_series(
    areas: DataFrame, grid: DataFrame, warehouse: Warehouse
) -> JobResult:
    """Write the daily precipitation series of all areas to one dataset."""
    series = warehouse.write(AREA_SERIES_TABLE, area_series(areas, grid))
    return finish_job("area series", series, path=warehouse.path(AREA_SERIES_TABLE))


def store_climatology(grid: DataFrame, warehouse: Warehouse) -> JobResult:
    """Overwrite the climatology table of typical conditions per cell and calendar day."""
    table = warehouse.replace_table(CLIMATOLOGY_TABLE, compute_daily_climatology(grid))
    return finish_job(
        "climatology", table, table=warehouse.table_name(CLIMATOLOGY_TABLE)
    )


def export_trip_odds(
    areas: DataFrame, grid: DataFrame, warehouse: Warehouse
) -> JobResult:
    """Export each area's daily hazard probabilities as CSV and write a report of its averages over those days."""
    probabilities = checkpointed(compute_trip_hazard_probabilities(areas, grid))
    units = {f"p_{name}": "share from 0 to 1" for name in TRIP_HAZARD_CONDITIONS}
    units |= {"avg_temperature": "°C", "avg_precipitation": "mm/day"}
    thresholds = {
        f"{name}_threshold": condition
        for name, condition in TRIP_HAZARD_CONDITIONS.items()
    }
    write_csv(probabilities, warehouse, TRIP_ODDS_CSV, units, "grid_daily", thresholds)
    mean_aggs = (F.avg(measure).alias(measure) for measure in units)
    warehouse.write(
        TRIP_CONDITIONS,
        probabilities.groupBy("area_id").agg(F.count("*").alias("n_days"), *mean_aggs),
    )
    return finish_job(
        "trip odds",
        probabilities,
        path=warehouse.path(TRIP_ODDS_CSV),
        conditions=warehouse.path(TRIP_CONDITIONS),
    )
