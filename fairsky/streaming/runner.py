"""Helpers for streaming queries that write micro-batches to a warehouse table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fairsky.operators.partitioning import lookup_join
from fairsky.session import checkpointed
from fairsky.sources.warehouse import Warehouse


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that processes available data and stops, or triggers every `interval` (e.g. '5 minutes') if set.

    The checkpoint is stored next to the table, so a restarted query resumes from it. The last micro-batch may be
    replayed with the same batch ID after a restart, so `write_batch` must be idempotent.
    """
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", warehouse.path(f"{table}_progress")
    ).start()


def drop_already_written(
    df: DataFrame, key: str, warehouse: Warehouse, table: str, batch_id: int
) -> DataFrame:
    """Drop rows whose integer `key` was already written to `<table>/batch=<id>` by an earlier micro-batch.

    Deduplicating against the table avoids streaming state that could never be evicted. Only its key column is read,
    only from files that overlap the batch's key range, and it is not shuffled unless the batch is large.
    """
    if not warehouse.exists(table):
        return df
    df = checkpointed(df)
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    existing_df = warehouse.read(table, f"{key} bigint, batch bigint")
    candidates_df = existing_df.filter(
        (F.col("batch") < batch_id) & F.col(key).between(min_key, max_key)
    )
    return df.join(
        lookup_join(candidates_df, df.select(key).distinct(), [key], [key]), key, "anti"
    )
