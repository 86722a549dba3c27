"""A distributed suffix array over many symbol sequences, built using only the DataFrame API.

The input has one row per symbol: `place` (its global position; consecutive within a sequence, with a gap between
sequences), `remaining` (the length of the suffix starting there) and `rank` (the non-negative symbol value).

Frequent prefixes are only ever aggregated, or joined to a materialised table with one row per key. Adaptive query
execution splits such skewed joins, so no task has to hold all suffixes with the same prefix.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairsky.session import checkpointed

# Number of bits of the interval depths resolved by each split.
_LEVELS_PER_SPLIT = 4


def compute_prefix_ranks(
    symbols: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> list[DataFrame]:
    """Rank suffixes by prefix doubling (Manber and Myers, 1993): table k ranks them by their first 2^k symbols.

    Ranks preserve sort order but are not consecutive. The last table, sorted by `rank`, is the suffix array; only
    identical suffixes tie in it. `materialize` persists each table.
    """
    levels = [symbols.select("place", "remaining", "rank")]
    has_unresolved_ties = True
    while has_unresolved_ties:
        width = 2 ** (len(levels) - 1)
        pairs = levels[-1].select(
            "place",
            "remaining",
            F.col("rank").alias("head"),
            _lead_rank(width).alias("tail"),
        )
        is_unresolved = ((F.count("*") > 1) & (F.max("remaining") > 2 * width)).alias(
            "undecided"
        )
        pair_ranks = (
            pairs.groupBy("head", "tail").agg(is_unresolved).orderBy("head", "tail")
        )
        pair_ranks = checkpointed(
            pair_ranks.withColumn("rank", F.monotonically_increasing_id())
        )
        ranked = pairs.join(pair_ranks.hint("merge"), ["head", "tail"])
        levels.append(materialize(ranked.select("place", "remaining", "rank")))
        has_unresolved_ties = not pair_ranks.filter("undecided").isEmpty()
    return levels


def find_longest_previous_matches(
    levels: list[DataFrame], materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the length (`depth`) of the longest prefix shared with an earlier suffix, for each `place` with a match.

    This is the depth of the deepest longest-common-prefix (LCP) interval of the suffix array in which the suffix is
    not the earliest. Tied suffixes form the innermost intervals. The rest are found top-down, by splitting intervals
    on progressively shorter blocks of the following symbols (Apostolico et al., 1988).
    """
    suffixes = levels[-1]
    first_occurrences = checkpointed(
        suffixes.groupBy("rank").agg(F.min("place").alias("first"))
    )
    duplicates = suffixes.join(first_occurrences.hint("merge"), "rank").filter(
        "place > first"
    )
    members = first_occurrences.selectExpr(
        "first AS place", "-1L AS earliest", "0 AS depth"
    )
    for level in reversed(range(0, len(levels) - 1, _LEVELS_PER_SPLIT)):
        members = materialize(_split_intervals(members, levels[level], 2**level))
    return (
        members.filter("depth > 0")
        .select("place", "depth")
        .union(duplicates.select("place", "remaining"))
    )


def _lead_rank(offset: int) -> Column:
    """Return the rank `offset` symbols ahead in the same sequence, or -1 (which sorts first) past its end."""
    return F.lead("rank", offset, -1).over(
        Window.partitionBy(F.col("place") + F.col("remaining")).orderBy("place")
    )


def _split_intervals(members: DataFrame, ranks: DataFrame, width: int) -> DataFrame:
    """Extend each suffix's match by the `width`-symbol blocks it shares with an earlier suffix in its LCP interval.

    An interval is keyed by its `depth` and its `earliest` suffix. That suffix is itself a member of a shallower
    interval, so it is added to this one as a representative to match against.
    """
    block_ranks = F.array(
        *(_lead_rank(block * width) for block in range(2**_LEVELS_PER_SPLIT - 1))
    )
    full_blocks = F.slice(block_ranks, 1, F.expr(f"int(remaining div {width})")).alias(
        "blocks"
    )
    blocks = ranks.select(F.col("place").alias("ahead"), full_blocks).filter(
        "size(blocks) > 0"
    )
    representatives = (
        members.filter("depth > 0")
        .selectExpr("earliest AS place", "earliest", "depth")
        .distinct()
    )
    prefixes = checkpointed(
        members.union(representatives)
        .withColumn("ahead", F.col("place") + F.col("depth"))
        .join(blocks.hint("merge"), "ahead")
        .selectExpr(
            *members.columns,
            "explode(transform(blocks, (_, last) -> slice(blocks, 1, last + 1))) AS way",
        )
    )
    join_keys = ["earliest", "depth", "way"]
    children = (
        prefixes.groupBy(*join_keys)
        .agg(F.min("place").alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    matches = prefixes.join(checkpointed(children).hint("merge"), join_keys).filter(
        "place > first"
    )
    candidates = members.union(
        matches.selectExpr("place", "first", f"depth + size(way) * {width}")
    ).groupBy("place")
    return candidates.agg(
        F.max_by("earliest", "depth").alias("earliest"), F.max("depth").alias("depth")
    )
