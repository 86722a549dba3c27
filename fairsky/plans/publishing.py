"""Jobs that publish and export forecasts and validate a run's output."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairsky.operators import quality
from fairsky.operators.forecast_table import (
    preview_point_forecasts,
    format_for_publishing,
    filter_valid_forecasts,
    with_lead_hours,
)
from fairsky.operators.partitioning import cluster_for_write
from fairsky.parameters import HORIZON_HOURS, PARAMETERS, POINT_COLUMNS
from fairsky.plans.reporting import JobResult, finish_job, collect_records
from fairsky.session import checkpointed
from fairsky.sources.exports import read_forecast_csv, write_forecast_csv
from fairsky.sources.warehouse import Warehouse

PUBLISHED_TABLE = "published_forecasts"
CSV_EXPORT = "forecast_csv"


def publish_forecasts(
    forecasts: DataFrame, warehouse: Warehouse, horizon: int = HORIZON_HOURS
) -> JobResult:
    """Overwrite the published table, partitioned by parameter and date and sorted by point within each file."""
    partition_cols = ["parameter", "forecast_date"]
    df = cluster_for_write(
        format_for_publishing(forecasts),
        partition_cols,
        [*POINT_COLUMNS, "forecast_timestamp"],
    )
    table = warehouse.replace_table(PUBLISHED_TABLE, df, partition_cols)
    stats = warehouse.describe(PUBLISHED_TABLE, df.schema)
    expected = (
        forecasts.select(*POINT_COLUMNS).distinct().count() * len(PARAMETERS) * horizon
    )
    return finish_job(
        "forecast publishing",
        table,
        size_bytes=stats.size_bytes,
        row_count=stats.row_count,
        expected_rows=expected,
    )


def export_forecasts(
    forecasts: DataFrame, warehouse: Warehouse, source_table: str, lead_hours: int = 168
) -> JobResult:
    """Export the valid rows in each series' first `lead_hours` to CSV and return the rows read back from the export."""
    df = filter_valid_forecasts(with_lead_hours(forecasts)).filter(
        F.col("lead_hours") < lead_hours
    )
    write_forecast_csv(
        df,
        warehouse,
        CSV_EXPORT,
        source_table,
        {"lead_hours": lead_hours, "valid_values_only": True},
    )
    return finish_job(
        "forecast export",
        read_forecast_csv(warehouse, CSV_EXPORT),
        path=warehouse.path(CSV_EXPORT),
    )


def run_quality_gate(weather: DataFrame, forecasts: DataFrame) -> JobResult:
    """Run the table-level quality checks and report an overall `passed` flag and the `failed_checks` by name."""
    checks = checkpointed(quality.run_quality_checks(weather, forecasts))
    failed_checks = sorted(
        check["check_name"] for check in collect_records(checks) if not check["passed"]
    )
    return finish_job(
        "quality gate", checks, passed=not failed_checks, failed_checks=failed_checks
    )


def report_stages(
    weather: DataFrame,
    forecasts: DataFrame,
    since: datetime,
    point: tuple[float, float] | None = None,
) -> JobResult:
    """Report both tables' size and time range, with sample forecasts for `point` (default: the southernmost)."""
    point = point or forecasts.select(*POINT_COLUMNS).orderBy(*POINT_COLUMNS).first()
    sample = (
        collect_records(preview_point_forecasts(forecasts, *point, since))
        if point
        else []
    )
    return finish_job(
        "stage report",
        quality.build_stage_report(weather, forecasts),
        point=point,
        sample=sample,
    )
