"""Tests for advisor replies, place searches and ad hoc SQL queries. All replies and malformed inputs are synthetic."""

import json
import re
from collections import Counter

import pytest

from fairsky.operators import advisor
from fairsky.plans import questions
from fairsky.queries import reports
from fairsky.sources.dimensions import build_dimension_tables
from tests.building import START, collect_by_key, rows, table

VALID_REPLY = json.dumps(
    {
        "assessment": {"suitable": True, "risk_level": "LOW"},
        "forecast_summary": {"wind": {}},
        "summary": "Go {now}.",
    }
)
REPLY_TEXTS = [
    VALID_REPLY,
    f"Sure {{really}}:\n```json\n{VALID_REPLY}\n```\nBye }}",
    f"```\n{VALID_REPLY}```",
    f"```JSON {VALID_REPLY} ```",
    f"```json {VALID_REPLY}``` or ```json {VALID_REPLY}```",
    f"{VALID_REPLY} {VALID_REPLY}",
    VALID_REPLY[:-1],
    '{"assessment": {"suitable": "true", "risk_level": 3}, "forecast_summary": null, "forecast_data": {"a": 1}}',
    '{"assessment": null, "forecast_data": {"a": 1, "a": 2, "b": 3}, "summary": ["no text"]}',
    '{"assessment": {"suitable": true}, "assessment": {"suitable": false}, "Summary": "wrong case"}',
    '{"summary": "one", }',
    "{}",
    "```json {" * 20000,
    "No JSON here.",
    None,
]


def parse_reply_brute_force(text):
    patterns = {
        "json_fence": r"```json\s*(\{.*\})\s*```",
        "fence": r"```\s*(\{.*\})\s*```",
        "braces": r"(\{.*\})",
    }

    def get_typed_field(obj, key, expected_type):
        return (
            obj[key]
            if isinstance(obj, dict) and isinstance(obj.get(key), expected_type)
            else None
        )

    for source, pattern in patterns.items() if text and "}" in text else ():
        try:
            document = json.loads(re.search(pattern, text, re.DOTALL)[1])
        except (TypeError, ValueError):
            continue
        assessment = document.get("assessment")
        forecast_key = (
            "forecast_summary" if "forecast_summary" in document else "forecast_data"
        )
        risk_level = get_typed_field(assessment, "risk_level", str)
        parameters = get_typed_field(document, forecast_key, dict)
        return [
            *(
                source,
                get_typed_field(assessment, "suitable", bool),
                risk_level and risk_level.lower(),
                get_typed_field(document, "summary", str),
            ),
            *(
                None if parameters is None else len(parameters),
                "assessment" in document and forecast_key in document,
            ),
        ]
    return ["none", None, None, text, None, False]


def collect_sections(parsed_df):
    columns = [
        "source",
        "suitable",
        "risk_level",
        "summary",
        "n_parameters",
        "complete",
    ]
    return {
        reply_id: [row[column] for column in columns]
        for reply_id, row in collect_by_key(
            parsed_df.drop("document"), "reply_id"
        ).items()
    }


def test_audit_uses_latest_reply_even_without_verdict(spark):
    records = [
        {"reply_id": reply_id, "request_id": 1, "replied_at": START, "reply_text": text}
        for reply_id, text in enumerate([VALID_REPLY, "Hm."])
    ]
    assessments_df = spark.sql(
        "SELECT 1L AS request_id, 'ok' AS status, 'beach' AS activity_class, false AS suitable"
    )
    (audit,) = rows(
        advisor.audit_verdicts(table(spark, "advisor_replies", records), assessments_df)
    )
    assert (audit["n_requests"], audit["n_no_verdict"], audit["n_unsafe_approved"]) == (
        1,
        1,
        0,
    )


def test_capped_query_preserves_order_and_reports_total_rows(spark):
    query = """
        WITH odd AS (SELECT * FROM numbers WHERE id % 2 = :rest)
        SELECT id, '{x}' AS text FROM odd ORDER BY id DESC;
    """
    result = questions.run_query(
        query, {"numbers": spark.range(1000)}, {"rest": 1}, row_cap=100
    )
    assert (result.success, result.total_rows) == (True, 500)
    assert rows(result.rows, "row_no") == [
        {"row_no": n + 1, "id": 999 - 2 * n, "text": "{x}"} for n in range(100)
    ]


@pytest.mark.parametrize(
    "question",
    [
        "SELEC 1",
        "SELECT nothing FROM numbers",
        "SELECT 1 / id FROM numbers",
        "SELECT :unset",
        "DROP TABLE IF EXISTS numbers",
    ],
)
def test_invalid_sql_and_commands_return_error_record(spark, question):
    (record,) = rows(
        questions.run_queries({"faulty": question}, {"numbers": spark.range(3)})
    )
    assert (
        not record["success"]
        and record["error"]
        and record["error_type"]
        and record["row"] is None
    )


def test_run_queries_returns_all_rows_in_order(spark):
    queries = {
        "all": "SELECT id FROM numbers WHERE id NOT BETWEEN 200 AND 699",
        "none": "SELECT 1 WHERE false",
    }
    *result_rows, empty_result = rows(
        questions.run_queries(queries, {"numbers": spark.range(0, 1500, 1, 8)}),
        "question",
        "row_no",
    )
    expected_ids = [*range(200), *range(700, 1500)]
    assert [
        (row["row_no"], json.loads(row["row"])["id"]) for row in result_rows
    ] == list(enumerate(expected_ids, start=1))
    assert (
        result_rows[0]["total_rows"],
        empty_result["total_rows"],
        empty_result["success"],
    ) == (1000, 0, True)


@pytest.mark.parametrize(
    "question",
    [
        "SELECT * FROM text.`/some/file`",
        "SELECT (SELECT count(*) FROM private_view)",
        "SELECT * FROM (WITH private_view AS (SELECT 1) SELECT 1), private_view",
        "SELECT * FROM IDENTIFIER('private' || '_view')",
        "SELECT * FROM IDENTIFIER('private_view')",
        "SELECT TRANSFORM(id) USING 'cat' AS copy FROM numbers",
        "SELECT 1) UNION (SELECT REFLECT('java.lang.Math', 'abs', 1)",
        "SELECT * FROM VALUES (try_reflect('java.lang.Math', 'abs', 1))",
        "SELECT rank() OVER w FROM numbers WINDOW w AS (ORDER BY java_method('java.lang.Math', 'abs', 1))",
        "SELECT IDENTIFIER('ref' || 'lect')('java.lang.Math', 'abs', 1)",
    ],
)
def test_run_query_rejects_unlisted_tables_and_code_execution(spark, question):
    spark.range(1).createOrReplaceTempView("private_view")
    assert (
        questions.run_query(question, {"numbers": spark.range(3)}).error_type
        == "RefusedQuestion"
    )


def test_run_query_handles_duplicate_column_names_semicolons_and_comments(spark):
    timestamp_exprs = "timestamp_seconds(0) AS ts, timestamp_seconds(60) AS ts"
    query = f"SELECT 'reflect(a); -- b' AS row_no, {timestamp_exprs} FROM numbers /* it's; fine */; -- the end; really"
    (row,) = rows(questions.run_query(query, {"numbers": spark.range(1)}).rows)
    assert list(row) == ["row_no", "row_no_2", "ts", "ts_2"]
    assert list(row.values()) == [
        1,
        "reflect(a); -- b",
        "1970-01-01T00:00:00+00:00",
        "1970-01-01T00:01:00+00:00",
    ]


def test_queries_can_use_distance_function_and_dimension_tables(spark):
    queries = {
        "near": "SELECT name FROM default_locations WHERE distance_km(lat, lon, 6.987, 125.273) <= 300",
        "model": "SELECT parameter FROM parameter_registry WHERE model_name = 'solar_arima'",
        "rule": "SELECT threshold FROM safety_rules WHERE activity_class = 'event' AND severity = 2",
    }
    result_rows = rows(questions.run_queries(queries, build_dimension_tables(spark)))
    actual = {
        name: [row["row"] for row in result_rows if row["question"] == name]
        for name in queries
    }
    assert actual == {
        "near": ['{"name":"Davao City, Philippines"}'],
        "model": ['{"parameter":"solar_radiation"}'],
        "rule": ['{"threshold":2.0}'],
    }


def test_all_saved_queries_return_rows(spark, tiny_data):
    result_rows = rows(reports.adhoc_sql_answers(spark, tiny_data))
    assert {row["question"] for row in result_rows} == reports.SAVED_QUERIES.keys()
    row_counts = Counter(row["question"] for row in result_rows)
    assert all(
        row["row"] and row["total_rows"] == row_counts[row["question"]]
        for row in result_rows
    )
    assert max(row_counts.values()) > 100
