"""Boundary-value tests for column expressions."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from fairsky.functions import geo, json_text, safety, times, values
from fairsky.parameters import resolve_parameters
from tests.building import INF, NAN, rows, table


def evaluate_expression(spark, expression, data_type, inputs):
    """Evaluate the expression with the inputs as column `x` and return the results in input order."""
    df = table(
        spark,
        f"id int, x {data_type}",
        ({"id": i, "x": x} for i, x in enumerate(inputs)),
    )
    return [
        row["result"] for row in rows(df.select("id", expression.alias("result")), "id")
    ]


def assert_expression_results(spark, expression, data_type, expected):
    assert (
        dict(zip(expected, evaluate_expression(spark, expression, data_type, expected)))
        == expected
    )


def utc(*fields):
    return datetime(*fields, tzinfo=timezone.utc)


def test_only_finite_values_above_the_fill_cutoff_are_valid(spark):
    expected = {
        0.0: 0.0,
        -899.9: -899.9,
        -900.0: None,
        -999.0: None,
        NAN: None,
        INF: None,
        -INF: None,
        None: None,
    }
    assert_expression_results(spark, values.null_if_invalid("x"), "double", expected)


def test_iso_timestamps_are_parsed_strictly(spark):
    valid_cases = {
        "2024-02-29": utc(2024, 2, 29),
        "2025-10-05T02:15:00": utc(2025, 10, 5, 2, 15),
        "2025-10-05 08:00:00.25Z": utc(2025, 10, 5, 8, 0, 0, 250000),
        "2025-10-05T08:00:00+18:00": utc(2025, 10, 4, 14),
        "2025-10-05T23:59:59.999999-05:30": utc(2025, 10, 6, 5, 29, 59, 999999),
    }
    invalid_inputs = [
        *(
            None,
            "",
            "2025",
            "2025-02-29",
            "0000-01-01",
            "2025-1-5",
            " 2025-10-05",
            "2025-10-05\n",
            "2025-10-05Z",
        ),
        *(
            "2025-10-05T08:00",
            "2025-10-05T24:00:00",
            "2025-10-05T08:00:60",
            "2025-10-05t08:00:00",
        ),
        *(
            "2025-10-05T08:00:00.1234567",
            "2025-10-05T08:00:00+18:01",
            "2025-10-05T08:00:00+0800",
        ),
    ]
    assert_expression_results(
        spark,
        times.parse_iso_time("x"),
        "string",
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_calendar_columns_use_utc_before_and_after_epoch(spark):
    calendar = F.struct(
        *(column.alias(name) for name, column in times.forecast_calendar("x").items())
    )
    timestamps = [utc(2024, 1, 6, 23, 59), utc(1969, 12, 31, 23, 30)]
    assert [
        tuple(row.values())
        for row in evaluate_expression(spark, calendar, "timestamp", timestamps)
    ] == [
        (date(2024, 1, 6), 23, 7, "Saturday"),
        (date(1969, 12, 31), 23, 4, "Wednesday"),
    ]
    assert evaluate_expression(
        spark, times.format_iso_time("x"), "timestamp", timestamps
    ) == [ts.isoformat() for ts in timestamps]


def test_ceil_epoch_hour_rounds_up_with_microsecond_precision(spark):
    expected = {
        utc(1970, 1, 1, 5): 5,
        utc(1970, 1, 1, 5, 0, 0, 1): 6,
        utc(1969, 12, 31, 22, 30): -1,
    }
    assert_expression_results(spark, times.ceil_epoch_hour("x"), "timestamp", expected)


@pytest.mark.parametrize(
    ("run_date", "first", "last"),
    [
        (date(2026, 12, 4), date(2023, 11, 1), date(2026, 11, 30)),
        (date(2024, 3, 1), date(2021, 2, 1), date(2024, 2, 29)),
        (date(2025, 1, 31), date(2021, 12, 1), date(2024, 12, 31)),
    ],
)
def test_rolling_window_covers_whole_months(run_date, first, last):
    assert times.rolling_window(run_date) == (first, last)


def test_haversine_handles_date_line_pole_and_antipode(spark):
    pairs = [
        [6.987, 125.273, 7.07, 125.61],
        [0, 179.5, 0, -179.5],
        [89.5, 0, 89.5, 180],
        [10, 20, -10, -160],
    ]
    distances = evaluate_expression(
        spark,
        geo.haversine_km("x[0]", "x[1]", "x[2]", "x[3]"),
        "array<double>",
        [*pairs, None],
    )
    assert distances == pytest.approx(
        [38.319123, 111.194927, 111.194927, 20015.086796, None]
    )


def test_parse_json_object_requires_exactly_one_valid_object(spark):
    # The invalid inputs are synthetic test data.
    invalid_inputs = [
        None,
        "",
        "[1]",
        '"{}"',
        '{"a":1} x',
        "{}{}",
        "{},{}",
        "{}]",
        "{},1]",
        '{"a":1,}',
        "{'a':1}",
        '{"a":NaN}',
    ]
    expected = {
        ' {"a": 1}\n': '{"a":1}',
        '{"a":1,"a":2}': '{"a":2}',
        **dict.fromkeys(invalid_inputs),
    }
    assert_expression_results(
        spark, F.to_json(json_text.parse_json_object("x")), "string", expected
    )


def test_activities_are_classified_by_word_prefix(spark):
    expected = {
        "picnic after a hike": "hiking",
        "  Beach  VOLLEYBALL ": "beach",
        "open-air concert": "event",
        "10k_run": "endurance",
        "éRUN": "endurance",
        "tre\N{KELVIN SIGN}king": "hiking",
        "H\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}KE": "general",
        **dict.fromkeys(["brunch", "recycling", "登山", "", None], "general"),
    }
    assert_expression_results(spark, safety.activity_class("x"), "string", expected)


def test_resolve_parameters_accepts_names_or_codes():
    assert (
        resolve_parameters("T2M")
        == resolve_parameters("temperature")
        == ("temperature",)
    )
    assert len(resolve_parameters()) == 6
    with pytest.raises(ValueError, match="unknown parameter"):
        resolve_parameters("snow")
