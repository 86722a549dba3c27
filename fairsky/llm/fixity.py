"""Fixity audit of WARC replicas using Merkle trees.

Each replica has one tree whose leaves are its records. Each node hashes its sorted children. From the bottom up, the
levels are 64 KiB, 4 MiB and 256 MiB offset ranges, the file, the shelf (a hash bucket of files), and the root.
Fan-out stays within a few thousand children per node for archives of up to millions of files.

The audit stops early if the root hashes match. Otherwise, each level is compared only under mismatched parents.
Trees can be persisted, so each replica can be hashed where it is stored and later compared with its own snapshots.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fairsky.llm.warc import read_warc
from fairsky.operators.partitioning import lookup_join
from fairsky.session import checkpointed

# Path columns from root to leaf. A node at depth d is keyed by the first d columns.
_TREE_LEVELS = {
    "shelf": "pmod(xxhash64(file), 1024)",
    "file": "file",
    "wide_range": "shiftright(offset, 28)",
    "middle_range": "shiftright(offset, 22)",
    "narrow_range": "shiftright(offset, 16)",
    "offset": "offset",
}
_PATH_COLUMNS = list(_TREE_LEVELS)


def build_merkle_trees(
    spark: SparkSession, replicas: Mapping[str, str]
) -> list[DataFrame]:
    """Build a Merkle tree for each replica, given a mapping of replica name to directory.

    Returns one DataFrame per depth, root first, with `replica`, the path columns for that depth, and `digest`.
    """
    records = _union_replicas(
        {
            name: read_warc(spark, path, with_content=False)
            for name, path in replicas.items()
        }
    )
    leaves = records.drop("headers", "content").withColumns(
        {name: F.expr(expr) for name, expr in _TREE_LEVELS.items()}
    )
    levels = [checkpointed(leaves)]
    for depth in reversed(range(len(_PATH_COLUMNS))):
        children = F.to_json(
            F.sort_array(F.collect_list(F.struct(_PATH_COLUMNS[depth], "digest")))
        )
        parents = (
            levels[0]
            .groupBy("replica", *_PATH_COLUMNS[:depth])
            .agg(F.sha2(children, 256).alias("digest"))
        )
        levels.insert(0, checkpointed(parents))
    return levels


def audit_replicas(spark: SparkSession, replicas: Mapping[str, str]) -> DataFrame:
    """Compare replicas and return their mismatched records.

    Columns: file, offset, length, replica, status, record_id, url, repair_from.

    At each offset, the valid record held by the most replicas is the reference, with ties going to the replica
    listed first. The status is `damaged` (unreadable bytes), `altered` (a different valid record), `missing`,
    `unexpected` (most replicas have no record there) or `moved` (present in all replicas, but at a different offset
    than in the first). Identical replicas produce no rows, even if all are empty or identically corrupted; use
    `read_warc` to detect such corruption.
    """
    if len(replicas) < 2:
        raise ValueError("an audit needs at least two replicas")
    levels = build_merkle_trees(spark, replicas)
    return _classify_mismatches(
        find_differing_leaves(levels, len(replicas)), list(replicas)
    )


def write_merkle_tree(
    spark: SparkSession, archive_dir: str, output_dir: str
) -> str | None:
    """Write an archive's Merkle tree to a new `output_dir` and return the root digest, or None if it has no records.

    Each level is sorted by path so that scans filtered by shelf can skip unrelated data.
    """
    levels = build_merkle_trees(spark, {"": archive_dir})
    # Write the root last so that its presence marks the tree as complete.
    for depth in reversed(range(len(levels))):
        levels[depth].drop("replica").orderBy(
            *_PATH_COLUMNS[:depth], "digest"
        ).write.parquet(f"{output_dir}/depth_{depth}")
    return levels[0].agg(F.max("digest")).first()[0]


def audit_trees(spark: SparkSession, trees: Mapping[str, str]) -> DataFrame:
    """Run the `audit_replicas` comparison on trees saved by `write_merkle_tree`, without reading any archive.

    `trees` maps names to directories. List an earlier snapshot of an archive first to see what has changed since.
    This also detects corruption that has propagated to every replica.
    """
    if len(trees) < 2:
        raise ValueError("an audit needs at least two trees")
    levels = [
        _union_replicas(
            {
                name: spark.read.parquet(f"{path}/depth_{depth}")
                for name, path in trees.items()
            }
        )
        for depth in range(len(_PATH_COLUMNS) + 1)
    ]
    return _classify_mismatches(find_differing_leaves(levels, len(trees)), list(trees))


def find_differing_leaves(levels: Sequence[DataFrame], n_replicas: int) -> DataFrame:
    """Find differing leaves top-down, following nodes that are missing or have a different digest in some replica.

    The mismatched shelves (at most 1,024) are collected into a filter that is pushed down to scans of stored trees.
    """
    differs = (
        (F.count("*") < n_replicas) | (F.min("digest") != F.max("digest"))
    ).alias("differs")
    if not levels[0].agg(differs).first()[0]:
        return levels[-1].limit(0)
    shelf_ids = [
        row.shelf
        for row in levels[1].groupBy("shelf").agg(differs).filter("differs").collect()
    ]
    nodes, *lower_levels = (
        level.filter(F.col("shelf").isin(shelf_ids)) for level in levels[2:]
    )
    for depth, children in enumerate([*lower_levels, lower_levels[-1]], start=2):
        mismatched_keys = checkpointed(
            nodes.groupBy(*_PATH_COLUMNS[:depth])
            .agg(differs)
            .filter("differs")
            .drop("differs")
        )
        nodes = lookup_join(
            children, mismatched_keys, _PATH_COLUMNS[:depth], ["digest"]
        )
    return checkpointed(nodes)


def _union_replicas(replica_dfs: Mapping[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union,
        (df.withColumn("replica", F.lit(name)) for name, df in replica_dfs.items()),
    )


def _classify_mismatches(leaves: DataFrame, replica_names: list[str]) -> DataFrame:
    """Assign a status to the differing leaves. Each window partition or group holds at most one file's records."""
    record_window = Window.partitionBy("file", "digest")
    reference_offset = F.min(
        F.when(F.col("replica") == replica_names[0], F.col("offset"))
    ).over(record_window)
    in_all_replicas = F.size(F.collect_set("replica").over(record_window)) == len(
        replica_names
    )
    leaves = leaves.withColumns(
        {"moved": F.col("sound") & in_all_replicas, "home": reference_offset}
    )
    moved = leaves.filter(F.col("moved") & (F.col("offset") != F.col("home")))
    moved = moved.withColumns(
        {"status": F.lit("moved"), "repair_from": F.lit(replica_names[0])}
    )

    votes = F.count("*").over(Window.partitionBy("file", "digest", "offset"))
    priority = -F.array_position(F.lit(replica_names), F.col("replica"))
    leaf = F.struct(
        votes.alias("votes"),
        priority.alias("trust"),
        *"replica length digest sound record_id url".split(),
    )
    return (
        leaves.filter("NOT moved")
        .select("file", "offset", leaf.alias("leaf"))
        .groupBy("file", "offset")
        .agg(F.expr("map_from_entries(collect_list((leaf.replica, leaf))) AS held"))
        .withColumn(
            "best", F.expr("array_max(filter(map_values(held), leaf -> leaf.sound))")
        )
        .withColumn(
            "best",
            F.expr(f"if(best.votes >= {len(replica_names)} - size(held), best, NULL)"),
        )
        .withColumn("replica", F.explode(F.lit(replica_names)))
        .withColumn("own", F.expr("try_element_at(held, replica)"))
        .filter("NOT own.digest <=> best.digest")
        .selectExpr(
            "file",
            "offset",
            "coalesce(own.length, best.length) AS length",
            "replica",
            """CASE WHEN own IS NULL THEN 'missing' WHEN NOT own.sound THEN 'damaged'
                    WHEN best IS NULL THEN 'unexpected' ELSE 'altered' END AS status""",
            "coalesce(best.record_id, own.record_id) AS record_id",
            "coalesce(best.url, own.url) AS url",
            "best.replica AS repair_from",
        )
        .union(
            moved.select(
                "file",
                "offset",
                "length",
                "replica",
                "status",
                "record_id",
                "url",
                "repair_from",
            )
        )
    )
