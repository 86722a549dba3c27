"""Deduplicate runs of lines with a suffix array, using only DataFrame functions.

Lines are trimmed before comparison, and blank lines are skipped. A run of lines is a duplicate if the same run
starts earlier in the corpus, either in the same document or in one with a smaller id. Null ids sort last, and
different texts with the same id are ordered by hash. Duplicate rows count as one document and get the same result.

A unique line cannot be part of a duplicate run, so documents are split into spans of repeated lines. The suffix
array is built over distinct spans, regardless of how often each occurs. Texts are shuffled only for the rewrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fairsky.llm.frames import DOCUMENT_KEY, digest, document_key, with_document_key
from fairsky.llm.suffix_array import find_longest_previous_matches, compute_prefix_ranks
from fairsky.operators.partitioning import skew_aware_lookup_join
from fairsky.session import checkpointed
from fairsky.sources.warehouse import scratch_tables

# Shorter runs, such as a lone "}" or "Yes.", are kept because they repeat by chance.
MIN_RUN_CHARS = 50

_WHITESPACE_CHARS = " \t\r"


def dedup_lines(
    docs: DataFrame, min_chars: int = MIN_RUN_CHARS, min_lines: int = 1
) -> DataFrame:
    """Remove duplicate runs of at least `min_lines` lines and `min_chars` characters, keeping the first occurrence.

    Returns one row per input row: doc_id, text, n_lines (before removal), n_removed, and `runs`, the maximal removed
    runs as zero-based (first_line, last_line) pairs. Runs may overlap, and blank lines inside a run are removed with
    it. Null and empty texts pass through unchanged. Other input columns are ignored.
    """
    deduped = _remove_duplicate_runs(docs, min_chars, min_lines)
    return deduped.select("row.doc_id", "text", "n_lines", "n_removed", "runs")


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_RUN_CHARS, min_lines: int = 1
) -> DataFrame:
    """Deduplicate lines as in `dedup_lines`, preserving all columns and dropping documents left blank as a result.

    If an `n_chars` column is present, it is recomputed for rows whose text changed.
    """
    deduped = _remove_duplicate_runs(docs, min_chars, min_lines).filter("NOT emptied")
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            F.when(F.col("n_removed") > 0, length).otherwise(F.col("row.n_chars")),
        )
    return deduped.select(row.alias("row")).select("row.*")


def _remove_duplicate_runs(
    docs: DataFrame, min_chars: int, min_lines: int
) -> DataFrame:
    runs = _find_duplicate_runs(_find_repeated_spans(docs)).filter(
        (F.col("chars") >= min_chars) & (F.col("depth") >= min_lines)
    )
    line_ranges = F.sort_array(F.collect_list(F.struct("first_line", "last_line")))
    runs = checkpointed(runs.groupBy(*DOCUMENT_KEY).agg(line_ranges.alias("runs")))
    # Maximal runs sorted by start are also sorted by end, so the lines to retain lie between consecutive runs.
    retained_lines_sql = """flatten(zip_with(
        concat(array(-1), runs.last_line), concat(runs.first_line, array(size(lines))),
        (ended, begins) -> slice(lines, ended + 2, greatest(begins - ended - 1, 0))))"""
    return (
        with_document_key(docs)
        .join(runs.hint("shuffle_hash"), DOCUMENT_KEY, "left")
        .select(
            "row",
            F.coalesce("runs", F.array()).alias("runs"),
            F.split("row.text", "\n").alias("lines"),
        )
        .withColumn("kept", F.expr(f"if(size(runs) = 0, lines, {retained_lines_sql})"))
        .withColumns(
            {
                "text": F.array_join("kept", "\n"),
                "n_lines": F.coalesce(F.array_size("lines"), F.lit(0)),
                "n_removed": F.coalesce(
                    F.array_size("lines") - F.array_size("kept"), F.lit(0)
                ),
            }
        )
        .withColumn(
            "emptied",
            (F.size("runs") > 0)
            & (F.btrim("text", F.lit(_WHITESPACE_CHARS + "\n")) == ""),
        )
    )


def _find_repeated_spans(docs: DataFrame) -> DataFrame:
    """Return each contiguous span of lines that occur more than once, with its `symbols`, `line_nos` and `sizes`."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("line_no")
    trimmed = F.transform(
        F.split("text", "\n"),
        lambda line, line_no: F.struct(
            line_no, F.btrim(line, F.lit(_WHITESPACE_CHARS))
        ),
    )
    non_blank = F.filter(
        trimmed.cast("array<struct<line_no: int, content: string>>"),
        lambda line: line.content != "",
    )
    lines = checkpointed(
        docs.select(*document_key(), "text")
        .select(*DOCUMENT_KEY, F.posexplode(non_blank).alias("at", "entry"))
        .withColumns(
            {"size": F.length("entry.content"), "line": digest(F.col("entry.content"))}
        )
        .select(*DOCUMENT_KEY, "at", "entry.line_no", "size", "line")
        .distinct()
    )
    repeated = lines.groupBy("line").count().filter("count > 1")
    line_ids = checkpointed(
        repeated.select("line", F.monotonically_increasing_id().alias("symbol"))
    )
    return checkpointed(
        skew_aware_lookup_join(lines, line_ids, ["line"], DOCUMENT_KEY)
        .withColumn("stretch", F.col("at") - F.row_number().over(doc_window))
        .groupBy(*DOCUMENT_KEY, "stretch")
        .agg(
            F.sort_array(F.collect_list(F.struct("line_no", "symbol", "size"))).alias(
                "lines"
            )
        )
        .selectExpr(
            *DOCUMENT_KEY,
            "lines.symbol AS symbols",
            "lines.line_no AS line_nos",
            "lines.size AS sizes",
        )
        .withColumn("sequence", digest(F.col("symbols").cast("string")))
        .withColumn(
            "origin", F.struct(*DOCUMENT_KEY, F.col("line_nos")[0].alias("line_no"))
        )
    )


def _find_duplicate_runs(spans: DataFrame) -> DataFrame:
    """Find maximal runs that have an earlier occurrence.

    Columns: the document key, first_line, last_line, depth (line count) and chars.
    """
    first_occurrences = checkpointed(
        spans.groupBy("sequence").agg(F.min("origin").alias("first"))
    )
    spans = checkpointed(spans.join(first_occurrences.hint("merge"), "sequence"))
    duplicate_spans = spans.filter("origin != first").selectExpr(
        *DOCUMENT_KEY,
        "line_nos[0] AS first_line",
        "element_at(line_nos, -1) AS last_line",
        "size(line_nos) AS depth",
        "aggregate(sizes, 0L, (total, size) -> total + size) AS chars",
    )

    lines = _to_symbol_sequence(spans.filter("origin = first"))
    span_window = Window.partitionBy(F.col("place") + F.col("remaining")).orderBy(
        "place"
    )
    with scratch_tables(lines.sparkSession) as store:
        matches = find_longest_previous_matches(
            compute_prefix_ranks(lines, store), store
        )
        lines = checkpointed(
            lines.join(matches.hint("merge"), "place", "left")
            .withColumn(
                "maximal",
                F.col("depth")
                >= F.coalesce(F.lag("depth").over(span_window), F.lit(0)),
            )
            .withColumn("chars_so_far", F.sum("size").over(span_window))
        )
    run_ends = lines.selectExpr(
        "place AS end", "line_no AS last_line", "chars_so_far AS chars_at_end"
    )
    run_starts = lines.filter("maximal").withColumn("end", F.expr("place + depth - 1"))
    matched_runs = run_starts.join(run_ends.hint("merge"), "end").selectExpr(
        *DOCUMENT_KEY,
        "line_no AS first_line",
        "last_line",
        "depth",
        "chars_at_end - chars_so_far + size AS chars",
    )
    return matched_runs.union(duplicate_spans)


def _to_symbol_sequence(spans: DataFrame) -> DataFrame:
    """Explode spans into one row per line as input to the suffix array.

    An unused position after each span prevents matches from crossing span boundaries.
    """
    return checkpointed(
        spans.orderBy("origin")
        .withColumn("at", F.explode(F.expr("sequence(0, size(symbols))")))
        .withColumn("place", F.monotonically_increasing_id())
        .filter("at < size(symbols)")
        .selectExpr(
            *DOCUMENT_KEY,
            "place",
            "size(symbols) - at AS remaining",
            "symbols[at] AS rank",
            "line_nos[at] AS line_no",
            "sizes[at] AS size",
        )
    )
