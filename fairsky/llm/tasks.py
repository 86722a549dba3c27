"""Helpers for running numpy inside Spark tasks: shipping the package to executors and bounding Arrow batch sizes."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fairsky.session import get_shared_dir

_contexts_with_package = weakref.WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors as a zip in the shared directory, so they do not need it installed."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(__file__).resolve().parents[1]
    zip_buffer = io.BytesIO()
    if package_dir.is_dir():
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for source in package_dir.rglob("*.py"):
                archive.write(source, source.relative_to(package_dir.parent))
        zip_path = f"{get_shared_dir(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
        file_system, hadoop_path = _locate(spark, zip_path)
        with closing(file_system.create(hadoop_path)) as file:
            file.write(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(resolve_uri(spark, zip_path))
    _contexts_with_package.add(spark.sparkContext)


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI as Spark resolves it, so tasks do not treat a path without a scheme as local."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema_ddl: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields dicts of columns, converting them to the `schema_ddl` schema."""
    distribute_package(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def to_record_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(to_record_batches, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[tuple]], schema_ddl: str
) -> DataFrame:
    """Map each partition's rows to result tuples via `map_batches`. Intended for expensive per-row processing."""
    column_names = StructType.fromDDL(schema_ddl).names

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        chunks = (
            batch.slice(start, 256)
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        results = iter(func(row for chunk in chunks for row in chunk.to_pylist()))
        while rows := [row for _, row in zip(range(1024), results)]:
            yield dict(zip(column_names, map(list, zip(*rows))))

    return map_batches(df, process_partition, schema_ddl)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `max_bytes` of `text` each. A longer text is kept whole."""
    for batch in batches:
        for start, stop in split_row_ranges(batch["text"], max_bytes):
            yield batch.slice(start, stop - start)


def split_row_ranges(texts: pa.Array, max_bytes: int) -> list[tuple[int, int]]:
    """Return consecutive, non-empty row ranges of about `max_bytes` of text each."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
    )
    return list(pairwise([*starts.tolist(), len(texts)]))


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )
