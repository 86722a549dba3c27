"""Job output storage: named Parquet datasets under a root directory, optionally registered as catalog tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from datetime import datetime
from itertools import count

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fairsky.operators.partitioning import get_input_bytes
from fairsky.session import get_shared_dir

# JSON output is written as `.json.gz` when its input size in bytes exceeds this session config.
PLAIN_JSON_BYTES_SETTING = "fairsky.json.plainBytes"
DEFAULT_PLAIN_JSON_BYTES = 128 * 2**20

# Spark creates this marker file after a full dataset write.
_SUCCESS_MARKER = "_SUCCESS"
_LIVE_PARTITIONS_MARKER = "_live_partitions"


@dataclass(frozen=True)
class TableInfo:
    """Metadata and statistics for a stored dataset."""

    name: str
    row_count: int
    size_bytes: int
    schema: str
    created_at: datetime | None
    modified_at: datetime | None


@dataclass(frozen=True)
class Warehouse:
    """A root directory on storage shared by all executors, and the catalog database for its tables."""

    spark: SparkSession
    root: str
    database: str = "weather"

    @classmethod
    def for_one_run(cls, spark: SparkSession) -> Warehouse:
        """Return a new, empty warehouse in the session's shared directory."""
        name = f"fairsky_{uuid.uuid4().hex}"
        return cls(spark, f"{get_shared_dir(spark)}/{name}", name)

    def section(self, name: str) -> Warehouse:
        """Return a nested warehouse with its own subdirectory and database."""
        return Warehouse(self.spark, self.path(name), f"{self.database}_{name}")

    def path(self, name: str) -> str:
        """Return the directory path of a dataset."""
        return f"{self.root.rstrip('/')}/{name}"

    def table_name(self, name: str) -> str:
        """Return the quoted, database-qualified table name for use in SQL."""
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        """Return whether a file or directory with this name exists in the warehouse."""
        file_system, path = self._locate(name)
        return file_system.exists(path)

    def write_note(self, name: str, text: str) -> None:
        """Overwrite a small metadata text file, such as a job progress marker."""
        file_system, path = self._locate(name)
        with closing(file_system.create(path)) as file:
            file.write(text.encode())

    def read_note(self, name: str) -> str:
        """Read a metadata text file, returning an empty string if it does not exist."""
        file_system, path = self._locate(name)
        if not file_system.exists(path):
            return ""
        with closing(file_system.open(path)) as file:
            return file.readAllBytes().decode()

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a dataset. `schema` is required for partitioned datasets that may be empty."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        df = reader.parquet(self.path(name))
        partition_filter = self.read_note(f"{name}/{_LIVE_PARTITIONS_MARKER}")
        return (
            df.filter(partition_filter) if partition_filter and df.inputFiles() else df
        )

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a dataset and return a DataFrame backed by the written files."""
        _build_overwrite_writer(df, partition_by, "static").parquet(self.path(name))
        written_df = self.read(name, df.schema)
        return written_df.select(*df.columns) if partition_by else written_df

    def write_partitions(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        _build_overwrite_writer(df, partition_by, "dynamic").parquet(self.path(name))
        if not self.exists(f"{name}/{_SUCCESS_MARKER}"):
            self.write_note(f"{name}/{_SUCCESS_MARKER}", "")

    def write_json(self, name: str, df: DataFrame) -> None:
        """Overwrite a JSON Lines dataset, using gzip compression for large inputs."""
        writer = df.write.mode("overwrite").options(
            timeZone="UTC", ignoreNullFields=False
        )
        if get_input_bytes(df) > int(
            self.spark.conf.get(PLAIN_JSON_BYTES_SETTING, str(DEFAULT_PLAIN_JSON_BYTES))
        ):
            writer = writer.option("compression", "gzip").option(
                "zlib.compress.level", "BEST_SPEED"
            )
        writer.json(self.path(name))

    def replace_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Create or replace a catalog table, creating its database if needed."""
        self._create_database()
        _build_overwrite_writer(df, partition_by, "static").saveAsTable(
            self.table_name(name), path=self._uri(name)
        )
        return self.spark.table(self.table_name(name)).select(*df.columns)

    def attach_table(
        self,
        name: str,
        schema: str,
        partition_by: Sequence[str] = (),
        directory: str | None = None,
        partitions: Sequence[Mapping[str, str]] = (),
    ) -> None:
        """Register existing files as an external table and sync its catalog partitions to exactly `partitions`."""
        self._create_database()
        table = self.table_name(name)
        location = _quote_sql_string(self._uri(directory or name))
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({schema}) USING parquet {partition_clause} LOCATION {location}"
        )
        if partition_by:
            partition_rows = self.spark.sql(f"SHOW PARTITIONS {table}").collect()
            existing_specs = {
                _partition_spec_sql(_parse_partition_values(row.partition.split("/")))
                for row in partition_rows
            }
            target_specs = set(map(_partition_spec_sql, partitions))
            if existing_specs - target_specs:
                self.spark.sql(
                    f"ALTER TABLE {table} DROP {', '.join(existing_specs - target_specs)}"
                )
            if target_specs - existing_specs:
                self.spark.sql(
                    f"ALTER TABLE {table} ADD {' '.join(target_specs - existing_specs)}"
                )
        self.spark.catalog.refreshTable(table)

    def partitions(
        self, name: str, partition_by: Sequence[str]
    ) -> list[dict[str, str]]:
        """List a dataset's partition values, parsed from its directory names."""
        file_system, pattern = self._locate(
            "/".join([name, *(f"{column}=*" for column in partition_by)])
        )
        partition_dirs = (
            status.getPath().toString() for status in file_system.globStatus(pattern)
        )
        return [
            _parse_partition_values(directory.split("/")[-len(partition_by) :])
            for directory in partition_dirs
        ]

    def restrict(self, name: str, partition_filter: str) -> None:
        """Persist a SQL partition filter that `read` applies until the dataset is overwritten."""
        self.write_note(f"{name}/{_LIVE_PARTITIONS_MARKER}", partition_filter)

    def storage_facts(self, name: str) -> DataFrame:
        """Return one row with the total `size_bytes`, `created_at` and `modified_at` of a dataset's data files.

        File systems do not record creation time, so `created_at` is null unless the dataset has a `_SUCCESS` marker.
        """
        file_system, marker_path = self._locate(f"{name}/{_SUCCESS_MARKER}")
        marker_mtime_ms = (
            file_system.getFileStatus(marker_path).getModificationTime()
            if file_system.exists(marker_path)
            else None
        )
        marker_ts = F.timestamp_millis(F.lit(marker_mtime_ms).cast("bigint"))
        files_df = self.spark.read.format("binaryFile").load(
            self.path(name), recursiveFileLookup=True
        )
        return files_df.agg(
            F.coalesce(F.sum("length"), F.lit(0)).alias("size_bytes"),
            F.when(
                marker_ts.isNotNull(), F.least(marker_ts, F.min("modificationTime"))
            ).alias("created_at"),
            F.coalesce(F.max("modificationTime"), marker_ts).alias("modified_at"),
        )

    def describe(self, name: str, schema: StructType | str | None = None) -> TableInfo:
        """Return a dataset's row count, schema, size and timestamps."""
        df, (storage_stats,) = (
            self.read(name, schema),
            self.storage_facts(name).toArrow().to_pylist(),
        )
        return TableInfo(
            name=name,
            row_count=df.count(),
            schema=df.schema.simpleString(),
            **storage_stats,
        )

    def _create_database(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {_quote_sql_string(self._uri(''))}"
        )

    def _locate(self, name: str):
        sc = self.spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(self.path(name))
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path

    def _uri(self, name: str) -> str:
        """Return a dataset's fully qualified URI; the catalog resolves relative paths against a different base."""
        file_system, path = self._locate(name)
        return file_system.makeQualified(path).toString()


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes DataFrames in a shared temporary directory, which is deleted on exit.

    Iterative algorithms store their state in these tables. A checkpoint would propagate the plan's size estimate,
    which is squared by every join.
    """
    warehouse = Warehouse.for_one_run(spark)
    names = map(str, count())
    file_system, scratch_dir = warehouse._locate("")
    try:
        yield lambda df: warehouse.write(next(names), df)
    finally:
        file_system.delete(scratch_dir, True)


def _build_overwrite_writer(
    df: DataFrame, partition_by: Sequence[str], overwrite_mode: str
) -> DataFrameWriter:
    writer = df.write.format("parquet").mode("overwrite").partitionBy(*partition_by)
    return writer.options(compression="snappy", partitionOverwriteMode=overwrite_mode)


def _parse_partition_values(path_segments: Sequence[str]) -> dict[str, str]:
    return dict(segment.split("=", 1) for segment in path_segments)


def _partition_spec_sql(values: Mapping[str, str]) -> str:
    return (
        "PARTITION ("
        + ", ".join(
            f"{column} = {_quote_sql_string(value)}" for column, value in values.items()
        )
        + ")"
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
