"""On-demand metadata for stored tables, covering both inputs and job outputs."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from fairsky.sources.warehouse import Warehouse

DESCRIPTION_FIELDS = {
    "row_count": "bigint",
    "fields": "array<struct<name: string, data_type: string, mode: string>>",
    "size_bytes": "bigint",
    "size_mb": "double",
    "created_at": "timestamp",
    "modified_at": "timestamp",
}


def describe_tables(warehouse: Warehouse, names: Iterable[str]) -> DataFrame:
    """Return one row per table with `table_name`, the `DESCRIPTION_FIELDS` and `error`.

    Each name resolves to `<name>` or `<name>.parquet` in the warehouse directory. `error` is set if that is not a
    readable Parquet table. Timestamps come from storage metadata.
    """
    return reduce(
        DataFrame.unionByName, (_describe_table(warehouse, name) for name in names)
    )


def _describe_table(warehouse: Warehouse, name: str) -> DataFrame:
    try:
        storage_name = name if warehouse.exists(name) else f"{name}.parquet"
        if not warehouse.exists(storage_name):
            return _build_error_row(warehouse, name, f"there is no table {name}")
        # Prefer the catalog, which has the schema even for a partitioned table with no data files.
        in_catalog = warehouse.spark.catalog.tableExists(warehouse.table_name(name))
        df = (
            warehouse.spark.table(warehouse.table_name(name))
            if in_catalog
            else warehouse.read(storage_name)
        )
    except (PySparkException, Py4JJavaError) as error:
        return _build_error_row(warehouse, name, str(error).strip().split("\n\t")[0])
    return warehouse.storage_facts(storage_name).select(
        F.lit(name).alias("table_name"),
        df.agg(F.count("*")).scalar().alias("row_count"),
        F.array(*map(_describe_field, df.schema)).alias("fields"),
        "size_bytes",
        F.round(F.col("size_bytes") / 2**20, 2).alias("size_mb"),
        "created_at",
        "modified_at",
        F.lit(None).cast("string").alias("error"),
    )


def _describe_field(field: StructField) -> Column:
    dtype = field.dataType.simpleString().partition("<")[0].removesuffix("_ntz")
    metadata = {
        "name": field.name,
        "data_type": dtype,
        "mode": "REPEATED" if dtype == "array" else "NULLABLE",
    }
    return F.struct(*(F.lit(value).alias(key) for key, value in metadata.items()))


def _build_error_row(warehouse: Warehouse, name: str, error: str) -> DataFrame:
    null_columns = (
        F.lit(None).cast(dtype).alias(field)
        for field, dtype in DESCRIPTION_FIELDS.items()
    )
    single_row_df = warehouse.spark.range(1, numPartitions=1)
    return single_row_df.select(
        F.lit(name).alias("table_name"), *null_columns, F.lit(error).alias("error")
    )
