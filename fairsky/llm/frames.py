"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairsky.session import checkpointed

MAX_ID = 2**63 - 1

# Columns produced by `document_key`. They also serve as the document sort key: by id, nulls last.
DOCUMENT_KEY = ["doc_order", "text_hash"]


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def digest(value: Column) -> Column:
    """Return a 128-bit hash of a string column. A 64-bit hash would collide across billions of values."""
    return F.unhex(F.md5(value))


def document_key() -> list[Column]:
    """Return a composite key that identifies documents even with null or reused ids. Duplicate rows share a key."""
    doc_order = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID))
    return [
        doc_order.alias("doc_order"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def with_document_key(docs: DataFrame) -> DataFrame:
    """Select the document key and nest all input columns in a `row` struct to avoid column name collisions."""
    return docs.select(*document_key(), F.struct("*").alias("row"))


def with_row_number(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a zero-based row number within each group, sorted by `order_by`. Tied rows get distinct numbers.

    Intended for a small number of arbitrarily large groups. Rows are range-partitioned so that a large group spans
    many tasks, and each partition's numbering is offset by the group's row count in preceding partitions. The
    broadcast offsets table has at most one row per partition plus one per group.
    """
    sorted_df = df.repartitionByRange(*group_by, *order_by).sortWithinPartitions(
        *group_by, *order_by
    )
    sorted_df = checkpointed(
        sorted_df.withColumns(
            {"part": F.spark_partition_id(), "seq": F.monotonically_increasing_id()}
        )
    )
    preceding_window = (
        Window.partitionBy(*group_by)
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sorted_df.groupBy("part", *group_by)
        .agg(F.count("*").alias("n"), F.min("seq").alias("first"))
        .select(
            "part",
            *group_by,
            (
                F.coalesce(F.sum("n").over(preceding_window), F.lit(0)) - F.col("first")
            ).alias("shift"),
        )
    )
    return (
        sorted_df.join(F.broadcast(offsets), ["part", *group_by])
        .withColumn(output_col, F.col("seq") + F.col("shift"))
        .select(*df.columns, output_col)
    )
