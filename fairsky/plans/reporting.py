"""Job results, consisting of the output rows and a summary report that is also logged."""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from fairsky.functions.times import format_iso_time

log = logging.getLogger("fairsky")


class JobError(RuntimeError):
    """Raised when a job cannot continue or its output fails validation."""


@dataclass(frozen=True)
class JobResult:
    """A job's output DataFrame and run metrics."""

    rows: DataFrame
    report: dict[str, Any]


def finish_job(job: str, rows: DataFrame, **report: Any) -> JobResult:
    """Log a job's report and return it with the output rows as a `JobResult`."""
    log.info("%s: %s", job, json.dumps(report, default=str, ensure_ascii=False))
    return JobResult(rows, report)


def with_iso_timestamps(df: DataFrame) -> DataFrame:
    """Format every timestamp column as an ISO string in UTC."""
    timestamp_cols = [name for name, dtype in df.dtypes if dtype == "timestamp"]
    return df.withColumns(
        {
            name: format_iso_time(f"`{name.replace('`', '``')}`")
            for name in timestamp_cols
        }
    )


def collect_records(summary: DataFrame) -> list[dict[str, Any]]:
    """Collect a small summary DataFrame to the driver as a list of dicts for reporting."""
    return [
        row.asDict(recursive=True) for row in with_iso_timestamps(summary).collect()
    ]


def assert_row_count(table: str, actual: int, expected: int) -> None:
    """Raise `JobError` if a table's row count differs from the expected count."""
    if actual != expected:
        raise JobError(f"{table} has {actual} rows, but should have {expected}")
