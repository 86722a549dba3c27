"""Place search: a substring join between search queries and the gazetteer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairsky.operators.partitioning import lookup_join
from fairsky.operators.ranking import get_top_n_per_group
from fairsky.session import checkpointed

DEFAULT_RESULT_LIMIT = 5
MAX_RESULT_LIMIT = 20

# Place names are indexed by n-grams of up to this many characters.
_NGRAM_LENGTH = 8
_PLACE_COLUMNS = ("place_id", "name", "lat", "lon", "place_type")


def validate_searches(searches: DataFrame) -> DataFrame:
    """Deduplicate searches, fill in the default result limit and add a rejection `reason` to invalid ones."""
    reason = F.expr(f"""
        CASE WHEN query_text IS NULL THEN 'missing_text'
             WHEN max_results NOT BETWEEN 1 AND {MAX_RESULT_LIMIT} THEN 'limit_out_of_range' END
    """)
    return (
        searches.distinct()
        .fillna(DEFAULT_RESULT_LIMIT, ["max_results"])
        .withColumn("reason", reason)
    )


def suggest_places(validated_searches: DataFrame, places: DataFrame) -> DataFrame:
    """Return each valid search's count of case-insensitive substring matches and its first matches by place id."""
    return _find_matching_places(validated_searches, places).selectExpr(
        "search_id",
        "coalesce(match_count, 0) AS match_count",
        "coalesce(found.place_id, array()) AS place_ids",
        "coalesce(found.name, array()) AS names",
    )


def suggest_points(validated_searches: DataFrame, places: DataFrame) -> DataFrame:
    """Return the `suggest_places` matches as ranked rows, with the coordinates needed for a forecast request."""
    ranked = _find_matching_places(validated_searches, places).selectExpr(
        "search_id", "match_count", "posexplode(found) AS (earlier, place)"
    )
    return ranked.selectExpr(
        "search_id", "earlier + 1 AS suggestion_rank", "place.*", "match_count"
    )


def _find_matching_places(
    validated_searches: DataFrame, places: DataFrame
) -> DataFrame:
    """Return each valid search with its `match_count` and `found` places, both null if nothing matches.

    Each distinct query is looked up once. Its prefix is joined to an n-gram index of place names, and
    the candidates are then filtered on the full query text.
    """
    searches = validated_searches.filter("reason IS NULL").selectExpr(
        "search_id", "lower(query_text) AS text", "max_results"
    )
    ngrams_sql = (
        f"flatten(transform(sequence(1, length(lowered) + 1), start -> "
        f"transform(sequence(0, {_NGRAM_LENGTH}), size -> substring(lowered, start, size))))"
    )
    ngram_index = places.selectExpr(
        *_PLACE_COLUMNS, "lower(name) AS lowered"
    ).selectExpr("*", f"explode(array_distinct({ngrams_sql})) AS fragment")
    queries = (
        searches.select("text")
        .distinct()
        .withColumn("fragment", F.substring("text", 1, _NGRAM_LENGTH))
    )
    candidates = lookup_join(queries, checkpointed(ngram_index), ["fragment"], ["text"])
    matches = candidates.filter("contains(lowered, text)").select(
        "text", *_PLACE_COLUMNS
    )

    top_matches = (
        get_top_n_per_group(matches, ["text"], ["place_id"], MAX_RESULT_LIMIT, "place")
        .groupBy("text")
        .agg(F.sort_array(F.collect_list(F.struct(*_PLACE_COLUMNS))).alias("found"))
    )
    query_results = (
        matches.groupBy("text")
        .agg(F.count("*").alias("match_count"))
        .join(top_matches, "text")
    )
    search_results = lookup_join(
        searches, checkpointed(query_results), ["text"], ["search_id"], "left"
    )
    return search_results.withColumn("found", F.slice("found", 1, "max_results"))
