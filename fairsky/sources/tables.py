"""Readers for the input tables, each stored as a `<name>.parquet` file or directory under the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fairsky.sources.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> tuple[DataFrame, ...]:
    """Read multiple input tables and return them in the given order."""
    return tuple(read_table(spark, data_dir, name) for name in names)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a file stream using its declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file stream source requires a literal path to be a directory; a glob pattern can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")
