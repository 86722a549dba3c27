"""Test that join and ranking results do not depend on partitioning."""

import random

import pytest
from pyspark.sql import functions as F

from fairsky.operators.partitioning import (
    REPARTITION_BYTES_SETTING,
    fits_broadcast,
    lookup_join,
    spread,
    get_parallelism,
)
from fairsky.operators.ranking import with_descending_rank, with_cumulative_offset
from fairsky.session import checkpointed
from tests.building import rows, table


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_on_hot_key_matches_plain_join(spark, as_if_large, how):
    facts_df = spark.range(300).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id != 1 THEN id END AS key"
    )
    lookup_df = spark.range(200).selectExpr("id div 2 AS key", "id AS detail")
    joined_df = lookup_join(facts_df, lookup_df, ["key"], ["id"], how)
    assert "salt" in joined_df._jdf.queryExecution().optimizedPlan().toString()
    assert rows(joined_df, "id", "detail") == rows(
        facts_df.join(lookup_df, "key", how), "id", "detail"
    )


def test_hundreds_of_hot_keys_are_split_across_partitions(
    spark, as_if_large, many_partitions
):
    facts_df = spark.range(30_000).selectExpr("id", "id % 300 AS key")
    lookup_df = spark.range(300).toDF("key")
    joined_df = checkpointed(
        lookup_join(facts_df, lookup_df, ["key"], ["id"]).withColumn(
            "task", F.spark_partition_id()
        )
    )
    key_stats = rows(
        joined_df.groupBy("key").agg(
            F.count("*").alias("n_rows"), F.count_distinct("task").alias("n_tasks")
        )
    )
    assert len(key_stats) == 300 and all(
        row["n_rows"] == 100 and row["n_tasks"] > 1 for row in key_stats
    )


def test_partition_count_scales_with_input_size(spark, warehouse, settings):
    settings({REPARTITION_BYTES_SETTING: "20000"})
    small_df, large_df = (
        spark.range(count).selectExpr("xxhash64(id) AS noise")
        for count in (10, 100_000)
    )
    assert spread(checkpointed(small_df)).rdd.getNumPartitions() == get_parallelism(
        spark
    )
    for materialized_df in (checkpointed(large_df), warehouse.write("many", large_df)):
        assert spread(materialized_df).rdd.getNumPartitions() >= 40


def test_small_fact_table_joins_large_lookup_without_shuffle(spark):
    joined_df = lookup_join(
        spark.range(3),
        spark.range(5_000_000).selectExpr("id", "-id AS detail"),
        ["id"],
        ["id"],
    )
    assert (
        "Exchange hashpartitioning"
        not in joined_df._jdf.queryExecution().executedPlan().toString()
    )
    assert [row["detail"] for row in rows(joined_df, "id")] == [0, -1, -2]


def test_broadcast_size_check_accounts_for_long_strings(spark):
    assert fits_broadcast(spark.range(40).selectExpr("repeat('x', 10) AS text"))
    assert not fits_broadcast(
        spark.range(40).selectExpr("array(repeat('x', 1000000 + int(id))) AS texts")
    )


def test_cumulative_offset_continues_across_partitions(spark, many_partitions):
    actual = rows(
        with_cumulative_offset(spark.range(1000), F.desc("id"), F.lit(1)), "rows_before"
    )
    assert actual == [
        {"id": 999 - offset, "rows_before": offset} for offset in range(1000)
    ]


def test_ties_share_a_rank_with_skewed_scores(spark, as_if_large):
    rng = random.Random(1)
    scores = [0 if i % 3 == 0 else rng.randint(-20, 20) for i in range(150)]
    df = table(
        spark,
        "id int, points int",
        ({"id": i, "points": score} for i, score in enumerate(scores)),
    )
    ranked = rows(with_descending_rank(df, F.col("points"), ["id"], "rank"), "id")
    assert [row["rank"] for row in ranked] == [
        1 + sum(other > score for other in scores) for score in scores
    ]
