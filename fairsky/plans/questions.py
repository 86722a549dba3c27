"""Execution of ad hoc SQL queries from analysts or the advisor."""

from __future__ import annotations

import re
import time
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, chain, count
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsky.functions.geo import haversine_sql
from fairsky.plans.reporting import log, with_iso_timestamps
from fairsky.plans.sql_guard import RefusedQuestion, validate_query_safety
from fairsky.session import checkpointed

PAGE_ROWS = 100

_QUOTED_OR_SEMICOLON = re.compile(
    r"""('(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|--[^\n]*|/\*.*?\*/)|;""", re.DOTALL
)


@dataclass(frozen=True)
class Answer:
    """A query result: rows numbered by `row_no` and the total row count, or error details on failure."""

    elapsed_ms: int
    rows: DataFrame | None = None
    total_rows: int | None = None
    error_type: str | None = None
    error: str | None = None

    @property
    def success(self) -> bool:
        return self.error is None


def register_functions(spark: SparkSession) -> None:
    """Register `distance_km(lat1, lon1, lat2, lon2)` as a temporary SQL function, inlined rather than run as a UDF."""
    arguments = ("lat1", "lon1", "lat2", "lon2")
    signature = ", ".join(f"{name} double" for name in arguments)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION distance_km({signature}) RETURN {haversine_sql(*arguments)}"
    )


def run_query(
    sql: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, Any] | None = None,
    row_cap: int | None = None,
) -> Answer:
    """Run a query with `:named` parameters, restricted to the given tables (see `sql_guard`).

    All rows are returned unless limited by `row_cap`. Timestamps are formatted as ISO strings, and duplicate column
    names get a numeric suffix, as in `ts_2`. The tables are exposed as CTEs in a WITH clause wrapping the query,
    so the session's views are not modified.
    """
    spark = next(iter(tables.values())).sparkSession
    body = _QUOTED_OR_SEMICOLON.sub(lambda match: match[1] or " ", sql)
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    template = f"WITH {ctes} (\n{body.replace('{', '{{').replace('}', '}}')}\n)"
    start_time = time.monotonic()
    try:
        validate_query_safety(
            spark, template.format(**{name: name for name in tables}), tables
        )
        register_functions(spark)
        result_df = spark.sql(template, dict(parameters or {}), **tables)
        formatted_df = with_iso_timestamps(
            result_df.toDF(*_deduplicate_column_names(result_df.columns))
        )
        rows, row_count = _number_and_count_rows(
            formatted_df if row_cap is None else formatted_df.limit(row_cap)
        )
        outcome = {
            "rows": rows,
            "total_rows": result_df.count() if row_count == row_cap else row_count,
        }
    except (PySparkException, Py4JJavaError, RefusedQuestion) as error:
        outcome = {
            "error_type": type(error).__name__,
            "error": str(error).strip().split("\n\t")[0],
        }
    answer = Answer(round((time.monotonic() - start_time) * 1000), **outcome)
    log.info(
        "question answered in %d ms: %s",
        answer.elapsed_ms,
        answer.error or f"{answer.total_rows} rows",
    )
    return answer


def run_queries(
    queries: Mapping[str, str],
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run the named queries and union their results, serializing each result row as JSON in the `row` column.

    A query that fails or returns no rows produces a single record with a null `row_no`.
    """
    single_row_df = next(iter(tables.values())).sparkSession.range(1, numPartitions=1)

    def build_result_df(name: str, answer: Answer) -> DataFrame:
        rows = single_row_df.selectExpr("bigint(NULL) AS row_no", "string(NULL) AS row")
        if answer.total_rows:
            rows = answer.rows.selectExpr(
                "row_no", "to_json(struct(* EXCEPT (row_no))) AS row"
            )
        return rows.select(
            F.lit(name).alias("question"),
            F.lit(answer.success).alias("success"),
            F.lit(answer.total_rows).cast("bigint").alias("total_rows"),
            "row_no",
            "row",
            F.lit(answer.error_type).cast("string").alias("error_type"),
            F.lit(answer.error).cast("string").alias("error"),
        )

    result_dfs = [
        build_result_df(name, run_query(sql, tables, parameters))
        for name, sql in queries.items()
    ]
    return reduce(DataFrame.unionByName, result_dfs)


def _deduplicate_column_names(columns: list[str]) -> list[str]:
    names = ["row_no"]
    for column in columns:
        candidates = chain([column], (f"{column}_{suffix}" for suffix in count(2)))
        names.append(
            next(
                candidate
                for candidate in candidates
                if candidate.lower() not in map(str.lower, names)
            )
        )
    return names[1:]


def _number_and_count_rows(df: DataFrame) -> tuple[DataFrame, int]:
    """Number rows in their current order and count them. Only per-partition counts are collected to the driver."""
    # The generated ID holds the partition ID in its upper bits and the offset within the partition in the lower 33.
    indexed_df = checkpointed(
        df.select(
            F.monotonically_increasing_id().alias("id"), F.struct("*").alias("row")
        )
    )
    partition_id = F.shiftright("id", 33).cast("int")
    row_index = F.col("id") % 2**33
    counts = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (counts.get(i, 0) for i in range(max(counts, default=0) + 1)), initial=0
        )
    )
    return (
        indexed_df.select(
            (F.lit(offsets)[partition_id] + row_index + 1).alias("row_no"), "row.*"
        ),
        offsets[-1],
    )
