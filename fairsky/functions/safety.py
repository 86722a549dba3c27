"""Activity classification and weather safety rules for each activity class.

Severity 1 means caution and severity 2 means unsafe. The rules compile to CASE expressions over a wide
hourly row, so evaluating them needs no join and a rule can reference two parameters of the same hour.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairsky.functions.values import to_millionths
from fairsky.parameters import PARAMETER_NAMES

CAUTION = 1
UNSAFE = 2
RISK_LEVELS = ("low", "medium", "high")
DEFAULT_CLASS = "general"

# An hour can be marked clear only if all of these are non-null.
REQUIRED_PARAMETERS = ("temperature", "precipitation", "wind")

# Stems are matched as word prefixes. The first matching class takes precedence.
ACTIVITY_STEMS = {
    "hiking": ("hik", "trek", "mountain"),
    "beach": ("beach", "water", "surf", "swim"),
    "event": ("event", "picnic", "gathering", "concert"),
    "endurance": ("cycl", "run", "endurance"),
}


@dataclass(frozen=True)
class SafetyRule:
    """Thresholds for one parameter: values beyond `caution` have severity 1, and beyond `unsafe` severity 2."""

    parameter: str
    comparison: str
    caution: float
    unsafe: float | None
    hazard: str
    only_above_temperature: int | None = None

    @property
    def direction(self) -> str:
        return "below" if self.comparison == "<" else "above"

    def bound(self, severity: int) -> float | None:
        return self.unsafe if severity == UNSAFE else self.caution


# The safety thresholds per activity class, in °C, mm/hour, m/s, % and W/m².
RULES = {
    "hiking": (
        SafetyRule("temperature", ">", 32, 35, "heat exhaustion"),
        SafetyRule("temperature", "<", 15, 10, "getting chilled"),
        SafetyRule("precipitation", ">", 2, 10, "slippery or flooded trails"),
        SafetyRule("wind", ">", 15, 20, "losing your footing on exposed ground"),
        SafetyRule("humidity", ">", 75, None, "heat stress", only_above_temperature=32),
        SafetyRule("solar_radiation", ">", 800, 1000, "strong UV exposure"),
    ),
    "beach": (
        SafetyRule("temperature", ">", 35, None, "overheating"),
        SafetyRule("temperature", "<", 20, None, "getting chilled"),
        SafetyRule("precipitation", ">", 1, 5, "storms over the water"),
        SafetyRule("wind", ">", 10, 15, "rough water"),
        SafetyRule("solar_radiation", ">", 700, None, "sunburn"),
    ),
    "event": (
        SafetyRule("temperature", ">", 33, None, "guests overheating"),
        SafetyRule("temperature", "<", 18, None, "guests getting cold"),
        SafetyRule("precipitation", ">", 0.5, 2, "being rained out"),
        SafetyRule("wind", ">", 12, None, "tents and equipment coming loose"),
    ),
    "endurance": (
        SafetyRule("temperature", ">", 30, None, "heat stress"),
        SafetyRule("temperature", "<", 10, None, "cold muscles"),
        SafetyRule("precipitation", ">", 1, None, "poor grip and visibility"),
        SafetyRule("wind", ">", 10, None, "strong headwinds"),
        SafetyRule("humidity", ">", 70, None, "cooling off poorly"),
        SafetyRule("solar_radiation", ">", 600, None, "too much sun on a long effort"),
    ),
    DEFAULT_CLASS: (
        SafetyRule("temperature", ">", 28, None, "uncomfortable heat"),
        SafetyRule("temperature", "<", 20, None, "feeling cold"),
        SafetyRule("precipitation", ">=", 0.5, None, "getting wet"),
        SafetyRule("wind", ">=", 10, None, "strong gusts"),
    ),
}

# Ideal ranges per activity class. Values outside them are reported but do not count as a risk.
IDEAL_RANGES = {
    "hiking": {"humidity": (40, 70), "cloud_cover": (30, 70)},
    "beach": {
        "temperature": (25, 32),
        "humidity": (0, 85),
        "solar_radiation": (0, 500),
        "cloud_cover": (30, 100),
    },
    "event": {"temperature": (20, 30), "humidity": (40, 70), "cloud_cover": (30, 70)},
    "endurance": {"temperature": (15, 25)},
}

ACTIVITY_CLASSES = tuple(RULES)


def activity_class(text: str) -> Column:
    """Map a free-text activity to its class. Unrecognised and null values default to 'general'."""
    # The dotted I and the Kelvin sign are the only non-ASCII characters that lowercase to an ASCII letter.
    folded = F.translate(F.expr(text), "\N{KELVIN SIGN}", "k")
    folded = F.replace(
        folded,
        F.lit("\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"),
        F.lit("i\N{COMBINING DOT ABOVE}"),
    )
    matches = [
        F.when(folded.rlike(f"(?i)(?<![a-z])({'|'.join(stems)})"), name)
        for name, stems in ACTIVITY_STEMS.items()
    ]
    return F.coalesce(*matches, F.lit(DEFAULT_CLASS))


def apply_safety_rules(hourly_df: DataFrame) -> DataFrame:
    """Apply the safety rules to wide hourly rows that have an `activity_class`.

    Adds `<parameter>_severity`, the hour's maximum `severity`, `n_concerns`, and the flags `complete`
    (all required parameters are non-null) and `clear` (complete with no rule violations).
    """
    severities = {
        f"{name}_severity": describe_worst_violation(
            name, lambda _, severity: severity, otherwise=0
        )
        for name in PARAMETER_NAMES
    }
    max_severity = f"greatest({', '.join(severities)})"
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_PARAMETERS)
    return (
        hourly_df.withColumns(
            {f"{name}_millionths": to_millionths(name) for name in PARAMETER_NAMES}
        )
        .withColumns(severities)
        .selectExpr(
            "*",
            f"{max_severity} AS severity",
            " + ".join(f"least({severity}, 1)" for severity in severities)
            + " AS n_concerns",
            f"{is_complete} AS complete",
            f"{is_complete} AND {max_severity} = 0 AS clear",
        )
    )


def describe_worst_violation(
    parameter: str,
    describe: Callable[[SafetyRule, int], object],
    otherwise: object = "NULL",
) -> Column:
    """Return the SQL literal `describe(rule, severity)` for a parameter's most severe rule violation.

    Requires `activity_class` and the `<parameter>_millionths` columns added by `apply_safety_rules`.
    """
    class_cases = []
    for name, rules in RULES.items():
        when_clauses = [
            f"WHEN {_violation_sql(rule, severity)} THEN {describe(rule, severity)}"
            for severity in (UNSAFE, CAUTION)
            for rule in rules
            if rule.parameter == parameter and rule.bound(severity) is not None
        ]
        if when_clauses:
            class_cases.append(
                f"WHEN '{name}' THEN CASE {' '.join(when_clauses)} ELSE {otherwise} END"
            )
    return F.expr(
        f"CASE activity_class {' '.join(class_cases)} ELSE {otherwise} END"
        if class_cases
        else str(otherwise)
    )


def _violation_sql(rule: SafetyRule, severity: int) -> str:
    """Build the SQL predicate for a rule violation at the given severity.

    Values are compared at six decimals so that floating-point error cannot push a weighted mean across a threshold.
    """
    predicate = f"{rule.parameter}_millionths {rule.comparison} {round(rule.bound(severity) * 1e6)}"
    if rule.only_above_temperature is None:
        return predicate
    return f"{predicate} AND temperature_millionths > {round(rule.only_above_temperature * 1e6)}"
