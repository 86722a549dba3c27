"""Incremental merges into a Parquet table, with cost that scales with the changes rather than the table size.

The table is partitioned by `period`, a range of days within one month, and by `bucket`, a hash of the point's
coordinates. A merge reads and rewrites only the affected partitions.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fairsky.functions.times import epoch_hour, utc_date
from fairsky.operators.partitioning import (
    DECOMPRESSION_FACTOR,
    cluster_for_write,
    estimate_num_partitions,
)
from fairsky.parameters import POINT_COLUMNS
from fairsky.session import checkpointed
from fairsky.sources.warehouse import Warehouse

# These session configs apply only to new tables; existing tables keep their partition layout. For the largest tables,
# use one-day periods and thousands of buckets. The default is one bucket per two cores.
PERIOD_DAYS_SETTING = "fairsky.merge.periodDays"
POINT_BUCKETS_SETTING = "fairsky.merge.pointBuckets"
DEFAULT_PERIOD_DAYS = 16


@dataclass(frozen=True)
class MergedTable:
    """A warehouse dataset keyed by point and, optionally, by the timestamp column named in `time`."""

    warehouse: Warehouse
    name: str
    time: str | None = None

    @property
    def partition_columns(self) -> list[str]:
        return ["period", "bucket"] if self.time else ["bucket"]

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the table, dropping its partition columns."""
        return self.warehouse.read(self.name, schema).drop(*self.partition_columns)

    def replace(
        self,
        df: DataFrame,
        hourly_agg_fn: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None,
    ) -> DataFrame:
        """Overwrite the entire table, discarding any interrupted merge.

        If given, `hourly_agg_fn(df, columns)` first aggregates the rows per point and hour. If it also groups by
        and retains `columns`, the aggregation reuses the shuffle and sort needed for the write.
        """
        if hourly_agg_fn:
            range_columns = [*self.partition_columns, "hour"]
            bucketed_df = self._placed(df).withColumn("hour", epoch_hour(self.time))
            hourly_df = hourly_agg_fn(
                bucketed_df.repartitionByRange(
                    estimate_num_partitions(df, DECOMPRESSION_FACTOR), *range_columns
                ),
                range_columns,
            )
            clustered_df = hourly_df.sortWithinPartitions(*range_columns).drop("hour")
        else:
            clustered_df = self._in_order(self._placed(df))
        self.warehouse.write_note(self._file("staged"), "")
        self.warehouse.write(self.name, clustered_df, self.partition_columns)
        return self.read(clustered_df.drop(*self.partition_columns).schema)

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        change_id: int | None = None,
    ) -> None:
        """Overwrite the affected partitions with `merge_fn(existing_df, changes_df)`.

        Both inputs and the result of `merge_fn` must have the same columns.

        Partition overwrites are not atomic, so the merged rows are staged first. The next call completes any
        interrupted publish from staging before doing anything else, and skips `change_id` if it was the last one
        applied. This prevents data loss and double counting, even when `merge_fn` is additive.
        """
        warehouse = self.warehouse
        current_id = uuid.uuid4().hex if change_id is None else str(change_id)

        def publish_staged(staged_id: str) -> None:
            staged_df = self._placed(
                warehouse.read(self._file("rows"), changes_df.schema)
            )
            warehouse.write_partitions(
                self.name, self._in_order(staged_df), self.partition_columns
            )
            warehouse.write_note(self._file("published"), staged_id)

        last_staged_id = warehouse.read_note(self._file("staged"))
        if last_staged_id and last_staged_id != warehouse.read_note(
            self._file("published")
        ):
            publish_staged(last_staged_id)
        if last_staged_id == current_id:
            return

        merged_df = changes_df
        if warehouse.exists(self.name):
            changes_df = checkpointed(changes_df)
            merged_df = merge_fn(self._touched_by(changes_df), changes_df)
        warehouse.write(self._file("rows"), merged_df)
        warehouse.write_note(self._file("staged"), current_id)
        publish_staged(current_id)

    def keep_months(self, start_date: date, end_date: date, schema: str) -> list[date]:
        """Drop months outside the date range from the dataset and its catalog table, and return the dropped months.

        As in a table format, this is a metadata-only delete. File cleanup is left to the storage retention policy.
        """
        self.warehouse.restrict(
            self.name, f"period BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
        )
        all_partitions = self.warehouse.partitions(self.name, self.partition_columns)
        live_partitions = [
            spec
            for spec in all_partitions
            if str(start_date) <= spec["period"] <= str(end_date)
        ]
        full_schema = f"{schema}, period date, bucket int"
        self.warehouse.attach_table(
            self.name, full_schema, self.partition_columns, partitions=live_partitions
        )
        months = {
            date.fromisoformat(spec["period"]).replace(day=1) for spec in all_partitions
        }
        return sorted(month for month in months if not start_date <= month <= end_date)

    def _touched_by(self, changes_df: DataFrame) -> DataFrame:
        """Read the existing rows in the partitions affected by `changes_df`.

        The number of partition keys collected to the driver is bounded by the table layout and the date range.
        """
        affected_partitions = (
            self._placed(changes_df)
            .select(*self.partition_columns)
            .distinct()
            .collect()
        )
        partition_dirs = (
            "/".join(
                [self.name, *(f"{key}={value}" for key, value in row.asDict().items())]
            )
            for row in affected_partitions
        )
        paths = [
            self.warehouse.path(directory)
            for directory in partition_dirs
            if self.warehouse.exists(directory)
        ]
        return (
            self.warehouse.spark.read.schema(changes_df.schema).parquet(*paths)
            if paths
            else changes_df.limit(0)
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        period_days, num_buckets = self._layout()
        df = df.withColumn(
            "bucket", F.pmod(F.xxhash64(*POINT_COLUMNS), F.lit(num_buckets)).cast("int")
        )
        if not self.time:
            return df
        event_date = utc_date(self.time)
        return df.withColumn(
            "period", F.date_sub(event_date, (F.day(event_date) - 1) % period_days)
        )

    def _in_order(self, bucketed_df: DataFrame) -> DataFrame:
        return cluster_for_write(
            bucketed_df,
            self.partition_columns,
            [self.time] if self.time else POINT_COLUMNS,
        )

    def _layout(self) -> list[int]:
        spark = self.warehouse.spark
        layout_file = self._file("layout")
        if not self.warehouse.read_note(layout_file):
            period_days = spark.conf.get(PERIOD_DAYS_SETTING, str(DEFAULT_PERIOD_DAYS))
            num_buckets = spark.conf.get(
                POINT_BUCKETS_SETTING,
                str(-(-spark.sparkContext.defaultParallelism // 2)),
            )
            self.warehouse.write_note(
                layout_file, json.dumps([int(period_days), int(num_buckets)])
            )
        return json.loads(self.warehouse.read_note(layout_file))

    def _file(self, name: str) -> str:
        return f"{self.name}_merge/{name}"
