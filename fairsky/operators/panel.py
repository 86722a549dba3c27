"""Resample raw readings into hourly time series.

An *hourly panel* has the columns `lat`, `lon`, `hour` (since the Unix epoch) and one per parameter. Most jobs
build it first because it removes the skew caused by high-frequency points: regardless of the input, a point has
at most 8,784 rows per year. Window functions and per-series processing rely on that bound.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fairsky.functions.times import epoch_hour, hour_start
from fairsky.functions.values import null_if_invalid
from fairsky.functions.wide import (
    per_parameter_exprs,
    unpivot_parameters,
    get_parameter_columns,
)
from fairsky.operators.partitioning import (
    DECOMPRESSION_FACTOR,
    build_hot_key_predicate,
    spread,
    estimate_num_partitions,
)
from fairsky.parameters import (
    PARAMETER_NAMES,
    PARAMETERS,
    POINT_COLUMNS,
    SERIES_KEY,
    VALUE_COLUMNS,
)

TRAINING_START = datetime(2022, 1, 1, tzinfo=timezone.utc)

# A 64-bit hash of a single double is collision-free and, unlike the double, preserves partitioning across windows.
POINT_KEY = ("lat_key", "lon_key")

_HOURS_PER_MASK = 48


def nullify_invalid_readings(weather: DataFrame) -> DataFrame:
    """Replace NaN, infinite and fill values with null, keeping all rows and columns."""
    return weather.withColumns(
        {column: null_if_invalid(column) for column in VALUE_COLUMNS}
    )


def select_valid_readings(
    weather: DataFrame, parameter_names: Sequence[str] = PARAMETER_NAMES
) -> DataFrame:
    """Select the timestamp, coordinates and readings aliased by parameter name, with invalid values set to null."""
    reading_columns = [
        null_if_invalid(parameter.column).alias(parameter.name)
        for parameter in PARAMETERS
        if parameter.name in parameter_names
    ]
    return weather.select("ts", *POINT_COLUMNS, *reading_columns)


def compute_hourly_means(
    weather: DataFrame,
    parameter_names: Sequence[str] = PARAMETER_NAMES,
    by_point: bool = False,
) -> DataFrame:
    """Average valid readings into an hourly panel, with counts in `<parameter>_readings` and `n_rows`.

    Most hours have one reading, so map-side aggregation would save little and hold a whole input split in memory.
    With `by_point`, the panel includes `POINT_KEY`; windows over it ordered by hour need no extra shuffle or sort.
    """
    readings = select_valid_readings(weather, parameter_names).select(
        *POINT_COLUMNS, epoch_hour("ts").alias("hour"), *parameter_names
    )
    return (
        _compute_means_by_point(readings, parameter_names)
        if by_point
        else _compute_means_by_hour(readings, parameter_names)
    )


def build_training_panel(
    weather: DataFrame,
    parameter_names: Sequence[str] = PARAMETER_NAMES,
    since: datetime = TRAINING_START,
    before: datetime | None = None,
    by_point: bool = False,
) -> DataFrame:
    """Build the hourly panel for model training. `since` and `before` should fall on hour boundaries."""
    time_filtered = weather.filter(F.col("ts") >= since)
    return compute_hourly_means(
        time_filtered if before is None else time_filtered.filter(F.col("ts") < before),
        parameter_names,
        by_point,
    )


def unpivot_panel(panel: DataFrame, **extra_columns: str) -> DataFrame:
    """Unpivot to one row per series and hour with a non-null `value`.

    `extra_columns` maps additional column names to `unpivot_parameters` templates.
    """
    unpivot_expr = unpivot_parameters(
        get_parameter_columns(panel), value="{p}", **extra_columns
    )
    return panel.select(*POINT_COLUMNS, "hour", unpivot_expr).filter(
        "value IS NOT NULL"
    )


def unpivot_hourly_means(panel: DataFrame) -> DataFrame:
    """Convert the output of `compute_hourly_means` to long format, with timestamps and reading counts."""
    series = unpivot_panel(panel, n_readings="{p}_readings")
    return series.select(
        *SERIES_KEY, hour_start("hour").alias("ts"), "value", "n_readings"
    )


def resample_hourly(
    weather: DataFrame, extra_group_columns: Sequence[str] = ()
) -> DataFrame:
    """Resample readings to hourly means, keeping the weather table's columns and any `extra_group_columns`."""
    mean_aggs = [
        F.avg(null_if_invalid(column)).alias(column) for column in VALUE_COLUMNS
    ]
    return (
        weather.groupBy(
            *extra_group_columns, *POINT_COLUMNS, epoch_hour("ts").alias("whole_hour")
        )
        .agg(F.max("location_name").alias("location_name"), *mean_aggs)
        .select(
            hour_start("whole_hour").alias("ts"),
            *POINT_COLUMNS,
            "location_name",
            *VALUE_COLUMNS,
            *extra_group_columns,
        )
    )


def find_gaps(weather: DataFrame) -> DataFrame:
    """Find each run of consecutive missing hours between two valid readings of a series.

    Only presence matters, so readings are aggregated into one bitmask per point, parameter and 48 hours before
    the shuffle. The masks are decoded into islands of consecutive hours with data, and the gaps lie between them.
    """
    hour_bit_sql = f"shiftleft(1L, int(pmod(hour, {_HOURS_PER_MASK})))"

    def build_boundaries_sql(shift_function: str) -> str:
        return f"filter(sequence(0, {_HOURS_PER_MASK - 1}), place -> bit_get(mask & ~{shift_function}(mask, 1), place) = 1)"

    islands_sql = (
        f"if(bit_count(mask) = {_HOURS_PER_MASK}, array(struct(0 AS first, {_HOURS_PER_MASK - 1} AS last)), "
        f"zip_with({build_boundaries_sql('shiftleft')}, {build_boundaries_sql('shiftright')}, (first, last) -> struct(first, last)))"
    )
    previous_island_end = F.lag("last").over(
        Window.partitionBy(*SERIES_KEY).orderBy("first")
    )
    presence_masks = (
        select_valid_readings(weather)
        .withColumn("hour", epoch_hour("ts"))
        .groupBy(
            *POINT_COLUMNS, F.expr(f"hour - pmod(hour, {_HOURS_PER_MASK}) AS base")
        )
        .agg(
            *per_parameter_exprs(f"bit_or(nvl2({{p}}, {hour_bit_sql}, NULL)) AS {{p}}")
        )
    )
    return (
        spread(presence_masks)
        .select(*POINT_COLUMNS, "base", unpivot_parameters(mask="{p}"))
        .selectExpr(*SERIES_KEY, "base", f"inline({islands_sql})")
        .selectExpr(*SERIES_KEY, "base + first AS first", "base + last AS last")
        .withColumn("previous", previous_island_end)
        .filter("first - previous > 1")
        .select(
            *SERIES_KEY,
            hour_start("previous + 1").alias("gap_start"),
            hour_start("first - 1").alias("gap_end"),
            F.expr("first - previous - 1 AS missing_hours"),
        )
    )


def fill_gaps(panel: DataFrame) -> DataFrame:
    """Return every hour from a series' first value to its last, filling gaps by linear interpolation.

    Each value is exploded into the hours since the previous non-null value, which a single sort of the wide rows
    finds for all parameters. A panel built with `by_point` needs no extra shuffle.
    """
    parameter_names = get_parameter_columns(panel)
    partition_columns = (
        POINT_KEY if set(POINT_KEY) <= set(panel.columns) else POINT_COLUMNS
    )
    preceding_window = (
        Window.partitionBy(*partition_columns)
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lag_columns = {
        f"{name}_before": F.expr(f"last({name}, true)").over(preceding_window)
        for name in parameter_names
    }
    lag_columns |= {
        f"{name}_seen": F.expr(f"last(nvl2({name}, hour, NULL), true)").over(
            preceding_window
        )
        for name in parameter_names
    }
    interpolation_sql = "previous_value + (value - previous_value) * (grid_hour - previous_hour) / (hour - previous_hour)"
    return (
        unpivot_panel(
            panel.withColumns(lag_columns),
            previous_hour="{p}_seen",
            previous_value="{p}_before",
        )
        .withColumn(
            "grid_hour",
            F.expr("explode(sequence(coalesce(previous_hour + 1, hour), hour))"),
        )
        .select(
            *SERIES_KEY,
            hour_start("grid_hour").alias("ts"),
            F.expr(f"if(grid_hour = hour, value, {interpolation_sql}) AS value"),
            F.expr("grid_hour != hour AS filled"),
        )
    )


def _compute_means_by_hour(
    readings: DataFrame, parameter_names: Sequence[str]
) -> DataFrame:
    hourly_aggs = per_parameter_exprs(
        "try_divide(sum({p}), count({p})) AS {p}",
        "count({p}) AS {p}_readings",
        names=parameter_names,
    )
    grouped = spread(
        readings, *POINT_COLUMNS, "hour", growth=DECOMPRESSION_FACTOR
    ).groupBy(*POINT_COLUMNS, "hour")
    return grouped.agg(F.expr("count(*) AS n_rows"), *hourly_aggs)


def _compute_means_by_point(
    readings: DataFrame, parameter_names: Sequence[str]
) -> DataFrame:
    """Compute hourly means partitioned by point, pre-aggregating only the hot keys to limit skew.

    Uses a window because downstream windows can reuse its sort; `groupBy` would also hold hash tables in memory.
    """
    is_hot_key = build_hot_key_predicate(readings, POINT_COLUMNS)
    initial_counts = F.expr("1L AS n_rows"), *per_parameter_exprs(
        "nvl2({p}, 1L, 0L) AS {p}_readings", names=parameter_names
    )
    # Adding zero normalises -0.0 to 0.0, as `groupBy` does.
    non_hot_readings = (
        readings.filter(~is_hot_key)
        .select("*", *initial_counts)
        .withColumns({column: F.col(column) + 0.0 for column in POINT_COLUMNS})
    )
    combined = _compute_means_by_hour(
        readings.filter(is_hot_key), parameter_names
    ).unionByName(non_hot_readings)

    partition_keys = {
        key: F.xxhash64(column) for key, column in zip(POINT_KEY, POINT_COLUMNS)
    }
    point_window = Window.partitionBy(*POINT_KEY).orderBy("hour")
    hour_window = point_window.rangeBetween(Window.currentRow, Window.currentRow)
    hourly_aggs = {name: F.avg(name).over(hour_window) for name in parameter_names}
    hourly_aggs |= {
        column: F.sum(column).over(hour_window)
        for column in ("n_rows", *(f"{name}_readings" for name in parameter_names))
    }
    return (
        combined.repartition(
            estimate_num_partitions(readings, DECOMPRESSION_FACTOR),
            *partition_keys.values(),
        )
        .withColumns(partition_keys)
        .withColumns(
            {
                **hourly_aggs,
                "first_of_hour": F.row_number().over(point_window)
                == F.rank().over(point_window),
            }
        )
        .filter("first_of_hour")
        .drop("first_of_hour")
    )
