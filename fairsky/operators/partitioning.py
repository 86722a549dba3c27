"""Partitioning utilities: size-checked broadcast joins, salted joins and balanced output files."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from fairsky.session import checkpointed

# Session setting for the maximum rows per task for one join key. Keys above it are salted.
HOT_KEY_ROWS_SETTING = "fairsky.join.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Size of the top-k sketch that detects hot keys. Exact counts are only needed if hot keys fill the sketch.
_HOT_KEY_SKETCH_SIZE = 256

# Target input bytes per partition for `spread`. Kept small because the following step multiplies the rows.
REPARTITION_BYTES_SETTING = "fairsky.spread.inputBytes"
DEFAULT_REPARTITION_BYTES = 16 * 2**20

# The `growth` factor for steps that load all of their compressed input into a hash table or matrix.
DECOMPRESSION_FACTOR = 4

# The size Spark reports for a source without statistics.
_UNKNOWN_SIZE = 2**63 - 1
_SPLIT_BYTES = 128 * 2**20


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and the configured number of shuffle partitions."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
    )


def estimate_num_partitions(
    frame: DataFrame, growth: int = 1, own_bytes: int = 0
) -> int:
    """Estimate a partition count from the size of the input files and checkpoints, at least `get_parallelism`.

    `growth` shrinks partitions by that factor, for steps that hold decompressed rows in memory. Pass the
    DataFrame's size as `own_bytes` if it may be much larger than its inputs.
    """
    spark = frame.sparkSession
    bytes_per_partition = int(
        spark.conf.get(REPARTITION_BYTES_SETTING, str(DEFAULT_REPARTITION_BYTES))
    )
    return max(
        get_parallelism(spark),
        math.ceil(
            growth * max(get_input_bytes(frame), own_bytes) / bytes_per_partition
        ),
    )


def spread(
    frame: DataFrame, *keys: Column | str, growth: int = 1, own_bytes: int = 0
) -> DataFrame:
    """Repartition to `estimate_num_partitions`, by `keys` if given, before a compute-heavy step on small input.

    Adaptive query execution sizes partitions by bytes, so it would otherwise run such a step in too few tasks.
    """
    return frame.repartition(estimate_num_partitions(frame, growth, own_bytes), *keys)


def repartition_by_hash(
    frame: DataFrame, *keys: Column | str, growth: int = 1
) -> DataFrame:
    """Repartition by a new `key_hash` column, which is recomputed after the shuffle rather than shuffled.

    An integer key preserves its partitioning in joins and windows; Spark would reshuffle floating-point keys.
    """
    key_hash = F.xxhash64(*keys)
    return spread(frame, key_hash, growth=growth).withColumn("key_hash", key_hash)


def repartition_small_scan(scan: DataFrame, *keys: str) -> DataFrame:
    """Repartition a file scan only if it has too few splits to use all cores."""
    has_too_few_splits = (
        scan.rdd.getNumPartitions() < scan.sparkSession.sparkContext.defaultParallelism
    )
    return spread(scan, *keys) if has_too_few_splits else scan


def cluster_for_write(
    frame: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Rebalance and sort rows so that a write produces few files per partition and splits large partitions."""
    return frame.hint("rebalance", *partition_by).sortWithinPartitions(
        *partition_by, *order_by
    )


def fits_broadcast(frame: DataFrame) -> bool:
    """Return whether the measured size of `frame` is within the session's broadcast threshold."""
    threshold = _get_broadcast_threshold(frame.sparkSession)
    return (
        threshold > 0
        and frame.selectExpr(_total_bytes_sql(frame)).first()[0] <= threshold
    )


def build_hot_key_predicate(frame: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching keys with too many rows for one task, detected with a top-k sketch.

    The result is the same for all rows of a key. If hot keys fill the sketch, every key is treated as hot.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    max_rows_per_task = int(
        frame.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    (top_keys,) = frame.selectExpr(
        f"approx_top_k({key_hash}, {_HOT_KEY_SKETCH_SIZE})"
    ).first()
    hot_keys = [key for key, row_count in top_keys if row_count > max_rows_per_task]
    return (
        F.expr(key_hash).isin(hot_keys)
        if 0 < len(hot_keys) < _HOT_KEY_SKETCH_SIZE
        else F.lit(bool(hot_keys))
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner or left join a possibly skewed fact table to a lookup table with few rows per key.

    Broadcasts the lookup if its measured size allows; otherwise uses `skew_aware_lookup_join`. Either side may
    be read twice, so checkpoint inputs that are expensive to compute.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(on), how)
    return skew_aware_lookup_join(facts, lookup, on, salt_by, how)


def skew_aware_lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join possibly skewed facts without broadcasting the lookup. The result equals that of a plain join.

    A single pass measures the facts and sketches their most frequent keys. For inner joins, a small fact table is
    broadcast to avoid shuffling the lookup. Otherwise each hot key is salted with a hash of the facts' `salt_by`
    columns, and only the lookup rows for those keys are replicated.
    """
    spark, keys = facts.sparkSession, list(on)
    key_hash = f"xxhash64({', '.join(keys)})"
    fact_bytes, top_keys = facts.selectExpr(
        _total_bytes_sql(facts), f"approx_top_k({key_hash}, {_HOT_KEY_SKETCH_SIZE})"
    ).first()
    if how == "inner" and fact_bytes <= _get_broadcast_threshold(spark):
        return F.broadcast(facts).join(lookup, keys)

    max_rows_per_task = int(
        spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    hot_key_entries = [
        f"{key}L, {math.ceil(row_count / max_rows_per_task)}"
        for key, row_count in top_keys
        if row_count > max_rows_per_task
    ]
    if not hot_key_entries:
        return facts.join(lookup.hint("merge"), keys, how)
    hashed_sides = [
        side.withColumn("key_hash", F.expr(key_hash)) for side in (facts, lookup)
    ]
    if len(hot_key_entries) < _HOT_KEY_SKETCH_SIZE:
        splits_for_key = F.expr(
            f"try_element_at(map({', '.join(hot_key_entries)}), key_hash)"
        )
        facts, lookup = (
            side.withColumn("splits", splits_for_key) for side in hashed_sides
        )
    else:
        split_counts = (
            hashed_sides[0]
            .groupBy("key_hash")
            .agg(F.ceil(F.count("*") / max_rows_per_task).alias("splits"))
        )
        split_counts = checkpointed(split_counts.filter("splits > 1"))
        split_counts = (
            F.broadcast(split_counts) if fits_broadcast(split_counts) else split_counts
        )
        facts, lookup = (
            side.join(split_counts, "key_hash", "left") for side in hashed_sides
        )
    num_salts = F.expr(f"int(least(coalesce(splits, 1), {get_parallelism(spark)}))")
    facts = facts.withColumn("salt", F.pmod(F.hash(*salt_by), num_salts)).drop(
        "key_hash", "splits"
    )
    lookup = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop("key_hash", "splits")
    return facts.join(lookup.hint("merge"), [*keys, "salt"], how).drop("salt")


def batched_lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    region: Column,
    salt_by: Sequence[str],
) -> DataFrame:
    """Left join narrow facts to a lookup with one wide row per key, partitioning by a new `batch` column.

    `region` should have low cardinality and group facts that share most join keys. Each region forms one batch,
    or several by a hash of `salt_by` if it is large, and each batch receives its lookup rows once. Aggregations
    whose keys include `batch` need no further shuffle, so the wide rows are never shuffled once per fact. The facts
    are read three times. A lookup with the `key_hash` from `repartition_by_hash` on these keys is not repartitioned.
    """
    max_rows_per_task = int(
        facts.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    facts_with_region = facts.withColumn("region", region)
    split_counts = checkpointed(
        facts_with_region.groupBy("region").agg(
            F.ceil(F.count("*") / max_rows_per_task).alias("splits")
        )
    )
    batch = F.xxhash64("region", F.pmod(F.hash(*salt_by), "splits")).alias("batch")
    batched_facts = facts_with_region.join(F.broadcast(split_counts), "region").select(
        *facts.columns, batch
    )
    # A hash collision is harmless: it only replicates an unneeded lookup row.
    batch_keys = (
        batched_facts.select("batch", F.xxhash64(*on).alias("key_hash"))
        .distinct()
        .hint("shuffle_hash")
    )
    hashed_lookup = (
        lookup if "key_hash" in lookup.columns else repartition_by_hash(lookup, *on)
    )
    replicated_lookup = hashed_lookup.join(batch_keys, "key_hash").drop("key_hash")
    combined = batched_facts.withColumn("is_fact", F.lit(True)).unionByName(
        replicated_lookup, allowMissingColumns=True
    )
    key_window = Window.partitionBy("batch", *on)
    lookup_columns = {
        name: F.first(name, ignorenulls=True).over(key_window)
        for name in hashed_lookup.drop("key_hash", *on).columns
    }
    return (
        spread(combined, "batch")
        .withColumns(lookup_columns)
        .filter("is_fact")
        .drop("is_fact")
    )


def get_input_bytes(frame: DataFrame) -> int:
    """Return the stored size of a DataFrame's inputs. Unlike optimizer estimates, it is not multiplied by joins."""
    sc = frame.sparkSession.sparkContext
    total_bytes = 0
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves().iterator()
    while leaves.hasNext():
        leaf = leaves.next()
        if leaf.nodeName() in ("LogicalRelation", "Range"):
            total_bytes += int(str(leaf.computeStats().sizeInBytes())) % _UNKNOWN_SIZE
        elif (
            leaf.nodeName() == "LogicalRDD"
            and leaf.rdd().getCheckpointFile().isDefined()
        ):
            path = sc._jvm.org.apache.hadoop.fs.Path(
                leaf.rdd().getCheckpointFile().get()
            )
            total_bytes += (
                path.getFileSystem(sc._jsc.hadoopConfiguration())
                .getContentSummary(path)
                .getLength()
            )
        elif leaf.nodeName() == "LogicalRDD" and (
            estimated_bytes := int(str(leaf.computeStats().sizeInBytes()))
            % _UNKNOWN_SIZE
        ):
            # A streaming micro-batch only has its upstream plan's estimate, which a join may have inflated.
            total_bytes += min(
                estimated_bytes, leaf.rdd().getNumPartitions() * _SPLIT_BYTES
            )
    return total_bytes


def _total_bytes_sql(frame: DataFrame) -> str:
    """Build a SQL aggregate that estimates the total size of the rows without reading fixed-width columns."""

    def field_bytes_sql(field: StructField) -> str:
        if isinstance(field.dataType, (StringType, BinaryType)):
            return f"8L + coalesce(octet_length(`{field.name}`), 0)"
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            return f"8L + coalesce(octet_length(to_json(`{field.name}`)), 0)"
        return "8L"

    return f"coalesce(sum({' + '.join(map(field_bytes_sql, frame.schema))}), 0)"


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)
