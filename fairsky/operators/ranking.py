"""Ranking and top-N selection that avoid sorting a whole table in a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairsky.operators.partitioning import lookup_join
from fairsky.session import checkpointed


def get_top_n(
    df: DataFrame, order_by: Sequence[Column | str], limit: int, rank_column: str
) -> DataFrame:
    """Return the first `limit` rows by `order_by`, numbered from 1. Each task emits only its local top rows."""
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_column), "*"
    )


def get_top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return each group's top `limit` rows, numbered from 1. Spark applies the limit before shuffling."""
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= limit)


def with_cumulative_offset(
    df: DataFrame, order_by: Column, weight: Column
) -> DataFrame:
    """Add `rows_before`, the cumulative weight of all preceding rows. `order_by` must have no ties.

    Rows are range-partitioned and each partition's running sum is offset by the total of the preceding partitions.
    The checkpoint pins the partition bounds, which Spark would otherwise resample on each evaluation.
    """
    partitioned = checkpointed(
        df.repartitionByRange(order_by).withColumn("range_no", F.spark_partition_id())
    )
    offset_window = Window.orderBy("range_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy("range_no")
        .agg(F.sum(weight).alias("total"))
        .select(
            "range_no",
            F.coalesce(F.sum("total").over(offset_window), F.lit(0)).alias("offset"),
        )
    )
    running_sum_window = (
        Window.partitionBy("range_no")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # `offsets` is safe to broadcast: it has one row per partition regardless of table size.
    return (
        partitioned.join(F.broadcast(offsets), "range_no")
        .withColumn(
            "rows_before",
            F.col("offset") + F.sum(weight).over(running_sum_window) - weight,
        )
        .drop("range_no", "offset")
    )


def with_descending_rank(
    df: DataFrame, score: Column, row_key: Sequence[str], rank_column: str
) -> DataFrame:
    """Rank rows by non-null score, descending. Ties share a rank, so only distinct scores are sorted."""
    scored = checkpointed(df.withColumn("score", score))
    ranks = with_cumulative_offset(
        scored.groupBy("score").count(), F.desc("score"), F.col("count")
    )
    ranks = checkpointed(
        ranks.select("score", (F.col("rows_before") + 1).alias(rank_column))
    )
    return lookup_join(scored, ranks, ["score"], row_key).drop("score")
