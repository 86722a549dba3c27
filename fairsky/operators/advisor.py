"""Extract JSON from LLM advisor replies and audit their verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairsky.functions.json_text import json_members, parse_json_object, json_scalar
from fairsky.operators.partitioning import repartition_small_scan

UNPARSED = "none"

# Regex patterns for the text before the JSON's first brace and after its last brace, in priority order.
JSON_DELIMITERS = {
    "json_fence": (r"```json\s*", r"\s*```"),
    "fence": (r"```\s*", r"\s*```"),
    "braces": ("", ""),
}


def parse_replies(replies: DataFrame) -> DataFrame:
    """Add columns for each reply's JSON `document`, the `source` it was extracted from, and its main fields.

    A reply without parseable JSON gets the source 'none' and its full text as the summary.
    """
    # The atomic group prevents backtracking past the first opening delimiter, keeping the search linear in text length.
    candidates = {
        source: F.regexp_extract(
            "reply_text", rf"(?s)\A(?>.*?{prefix}(?=\{{))(\{{.*\}}){suffix}", 1
        )
        for source, (prefix, suffix) in JSON_DELIMITERS.items()
    }
    attempts = [
        F.array(
            F.struct(
                F.lit(source).alias("source"),
                parse_json_object(source).alias("document"),
            )
        )
        for source in candidates
    ]
    # `coalesce` short-circuits at the first successful parse, and the `inline` generator prevents re-evaluation.
    first_valid = F.coalesce(
        *(
            F.get(F.filter(attempt, lambda x: x.document.isNotNull()), 0)
            for attempt in attempts
        )
    )
    parsed = replies.withColumns(candidates).select(
        *replies.columns, F.inline(F.array(first_valid))
    )

    document = F.col("document")
    sections = json_members(document)
    has_summary, has_data = (
        F.map_contains_key(sections, key)
        for key in ("forecast_summary", "forecast_data")
    )
    forecast = json_members(
        F.when(has_summary, sections["forecast_summary"]).otherwise(
            sections["forecast_data"]
        )
    )
    return parsed.withColumns(
        {
            "source": F.coalesce("source", F.lit(UNPARSED)),
            "suitable": json_scalar(document, "$.assessment.suitable", "boolean"),
            "risk_level": F.lower(
                json_scalar(document, "$.assessment.risk_level", "string")
            ),
            "summary": F.nvl2(
                document, json_scalar(document, "$.summary", "string"), "reply_text"
            ),
            "n_parameters": F.array_size(F.map_keys(forecast)),
            "complete": F.coalesce(
                F.map_contains_key(sections, "assessment") & (has_summary | has_data),
                F.lit(False),
            ),
        }
    )


def audit_verdicts(replies: DataFrame, assessments: DataFrame) -> DataFrame:
    """Compare the advisor's latest verdicts with the rule-based assessments, aggregated by activity class.

    Replies are reduced to their verdict before they are grouped by request.
    """
    latest_verdicts = (
        parse_replies(repartition_small_scan(replies))
        .groupBy("request_id")
        .agg(F.expr("max(struct(replied_at, reply_id, suitable)).suitable AS stated"))
    )
    return (
        assessments.filter("status = 'ok'")
        .join(latest_verdicts, "request_id")
        .groupBy("activity_class")
        .agg(
            F.expr("count(*) AS n_requests"),
            F.expr("count_if(stated IS NULL) AS n_no_verdict"),
            F.expr("count_if(stated = suitable) AS n_agree"),
            F.expr("count_if(stated AND NOT suitable) AS n_unsafe_approved"),
            F.expr("count_if(NOT stated AND suitable) AS n_safe_refused"),
        )
    )
