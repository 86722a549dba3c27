"""Expressions for wide-format DataFrames, which have one column or group of columns per parameter.

Jobs shuffle and sort before unpivoting, because the wide format has a sixth as many rows as the long format.
In SQL templates, `{p}` is the placeholder for the parameter name.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairsky.parameters import PARAMETER_NAMES


def get_parameter_columns(df: DataFrame) -> tuple[str, ...]:
    """Return the names of the parameter columns present in a wide DataFrame."""
    return tuple(name for name in PARAMETER_NAMES if name in df.columns)


def per_parameter_exprs(
    *templates: str, names: Sequence[str] = PARAMETER_NAMES
) -> list[Column]:
    """Expand each SQL template once per parameter, e.g. `per_parameter_exprs("avg({p}) AS {p}")`."""
    return [F.expr(template.format(p=name)) for template in templates for name in names]


def unpivot_parameters(
    names: Sequence[str] = PARAMETER_NAMES, /, **templates: str
) -> Column:
    """Unpivot a wide row into one row per parameter, with a `parameter` column and one column per SQL template."""
    rows = [
        ", ".join([f"'{name}'", *(sql.format(p=name) for sql in templates.values())])
        for name in names
    ]
    return F.expr(
        f"stack({len(rows)}, {', '.join(rows)}) AS (parameter, {', '.join(templates)})"
    )


def map_lookup(key: str, mapping: Mapping[str, object]) -> Column:
    """Look up a column's value in a small literal map. Returns null for missing keys."""
    entries = [F.lit(item) for entry in mapping.items() for item in entry]
    return F.try_element_at(F.create_map(*entries), F.expr(key))
