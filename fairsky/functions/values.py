"""Numeric validation and rounding expressions.

Spark orders NaN above infinity, so a single comparison against infinity excludes both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The weather service encodes missing readings as about -999. Anything at or below this cutoff is a fill value.
FILL_CUTOFF = -900.0

# Differences this small come from floating-point summation, not from the data.
FLOAT_TOLERANCE = 1e-9


def is_valid(value: str, cutoff: float = FILL_CUTOFF) -> Column:
    """Check that a value is finite and not a fill value. Returns null for null input."""
    return F.expr(f"({value}) > {cutoff}D AND ({value}) < double('inf')")


def null_if_invalid(value: str, cutoff: float = FILL_CUTOFF) -> Column:
    """Replace fill values and non-finite values with null."""
    return F.when(is_valid(value, cutoff), F.expr(value))


def null_if_non_finite(value: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(f"if(abs({value}) < double('inf'), {value}, NULL)")


def null_if_nan(value: str) -> Column:
    """Replace NaN with null so that it never satisfies a comparison."""
    return F.expr(f"nanvl({value}, double(NULL))")


def round_half_up(value: Column, digits: int = 2) -> Column:
    """Round half up, adding an epsilon so that ties round the same way regardless of summation order."""
    return F.round(value + FLOAT_TOLERANCE, digits)


def to_millionths(value: str) -> Column:
    """Convert a value to integer millionths for cheap comparison at six decimal places."""
    return F.expr(f"floor(({value}) * 1e6 + 0.5D)")


def snap_to_zero(value: Column, tolerance: float = FLOAT_TOLERANCE) -> Column:
    """Replace values whose magnitude is below `tolerance` with zero."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)
