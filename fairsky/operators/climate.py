"""Climatology and weather probabilities by calendar day, computed from the gridded archive.

The archive has at most one row per cell and date, so the row count per cell is bounded by the number of dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairsky.functions.times import SATURDAY
from fairsky.functions.values import is_valid, snap_to_zero, null_if_invalid
from fairsky.functions.wide import per_parameter_exprs, unpivot_parameters
from fairsky.operators.areas import (
    find_cells_in_polygons,
    get_valid_polygons,
    get_grid_cells,
)
from fairsky.operators.interpolation import SEARCH_RADIUS_KM
from fairsky.operators.neighbours import find_nearest_points
from fairsky.operators.partitioning import lookup_join, spread
from fairsky.operators.requests import REQUEST_KEY
from fairsky.operators.tiles import cover_with_tiles, assign_rows_to_tiles
from fairsky.parameters import POINT_COLUMNS
from fairsky.session import checkpointed

VARIABLES = ("prectotcorr", "t2m", "ws10m")

# A day has a hazard if the variable exceeds the threshold: 80 °F, half an inch of rain, 15 mph.
HAZARD_THRESHOLDS = {
    "hot": ("t2m", 26.67),
    "wet": ("prectotcorr", 12.7),
    "windy": ("ws10m", 6.7056),
}

# Trip hazards: over 95 °F, under 40 °F, over an inch of rain.
TRIP_HAZARD_CONDITIONS = {
    "hot": "t2m > 35",
    "cold": "t2m < 4.44",
    "wet": "prectotcorr > 25.4",
}

# Good market weather: at most a quarter inch of rain, and 60 to 85 °F.
GOOD_MARKET_DAY_CONDITION = "prectotcorr <= 6.35D AND t2m BETWEEN 15.56D AND 29.44D"

_CALENDAR_DAYS = 366
_LEAP_YEAR = 2000

# Any range of this many days contains every calendar day, since leap days are at most eight years apart.
_FULL_CALENDAR_SPAN_DAYS = 8 * _CALENDAR_DAYS


def compute_daily_climatology(grid: DataFrame) -> DataFrame:
    """Compute the mean, range, median and 90th percentile across years per cell, calendar day and variable."""

    def quantile_sql(q: float) -> str:
        position = f"{q}D * (size(sorted) - 1)"
        lower = f"sorted[int(floor({position}))]"
        upper = f"sorted[int(ceil({position}))]"
        return f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"

    return (
        grid.groupBy(
            *POINT_COLUMNS,
            F.month("obs_date").alias("month"),
            F.day("obs_date").alias("day_of_month"),
        )
        .agg(
            *(
                F.sort_array(F.collect_list(null_if_invalid(variable))).alias(variable)
                for variable in VARIABLES
            )
        )
        .select(
            *POINT_COLUMNS,
            "month",
            "day_of_month",
            unpivot_parameters(VARIABLES, sorted="{p}"),
        )
        .filter("size(sorted) > 0")
        .selectExpr(
            *POINT_COLUMNS,
            "month",
            "day_of_month",
            "parameter AS variable",
            "bigint(size(sorted)) AS n_years",
            "aggregate(sorted, 0D, (total, value) -> total + value) / size(sorted) AS mean_value",
            "sorted[0] AS min_value",
            "element_at(sorted, -1) AS max_value",
            f"{quantile_sql(0.5)} AS median_value",
            f"{quantile_sql(0.9)} AS p90_value",
        )
    )


def compute_exceedance_probability(
    grid: DataFrame, half_window_days: int = 7
) -> DataFrame:
    """Compute each cell's fraction of hot, wet and windy days within `half_window_days` of each calendar day."""
    window_days = F.expr(
        f"explode(sequence(calendar_day - {half_window_days}, calendar_day + {half_window_days}))"
    )
    calendar_date_sql = f"date_add(DATE '{_LEAP_YEAR}-01-01', calendar_day)"
    return (
        spread(_count_hazards_by_calendar_day(grid), *POINT_COLUMNS)
        .withColumn("nearby", window_days)
        .groupBy(
            *POINT_COLUMNS, F.expr(f"pmod(nearby, {_CALENDAR_DAYS}) AS calendar_day")
        )
        .agg(*_odds())
        .selectExpr(
            *POINT_COLUMNS,
            f"month({calendar_date_sql}) AS month",
            f"day({calendar_date_sql}) AS day_of_month",
            "n_days",
            *(f"p_{hazard}" for hazard in HAZARD_THRESHOLDS),
        )
    )


def compute_exceedance_trend(grid: DataFrame, min_days: int = 20) -> DataFrame:
    """Compute the mean fraction of hazard days and its linear trend per decade for each cell, month and hazard."""
    unpivot_expr = unpivot_parameters(
        tuple(HAZARD_THRESHOLDS),
        known="{p}_known",
        share="try_divide({p}_days, {p}_known)",
    )
    slope = F.expr("10 * regr_slope(share, year)")
    return (
        grid.groupBy(*POINT_COLUMNS, F.trunc("obs_date", "month").alias("month_start"))
        .agg(*_hazard_count_aggs())
        .select(
            *POINT_COLUMNS,
            F.year("month_start").alias("year"),
            F.month("month_start").alias("month"),
            unpivot_expr,
        )
        .filter(F.col("known") >= min_days)
        .groupBy(*POINT_COLUMNS, "month", F.col("parameter").alias("hazard"))
        .agg(
            F.count("*").alias("n_years"),
            F.avg("share").alias("mean_share"),
            snap_to_zero(slope).alias("change_per_decade"),
        )
    )


def rank_summer_saturdays(grid: DataFrame) -> DataFrame:
    """Rank each cell's Saturdays from June to August by how often they had good market weather."""
    saturdays = grid.filter(
        f"dayofweek(obs_date) = {SATURDAY} AND month(obs_date) BETWEEN 6 AND 8"
    )
    saturday_number = F.expr(
        "int(datediff(obs_date, make_date(year(obs_date), 6, 1)) div 7 + 1) AS saturday_no"
    )
    rank_window = Window.partitionBy(*POINT_COLUMNS).orderBy(
        F.desc("good_share"), "saturday_no"
    )
    return (
        saturdays.filter(is_valid("prectotcorr") & is_valid("t2m"))
        .groupBy(*POINT_COLUMNS, saturday_number)
        .agg(
            F.expr("count(*) AS n_years"),
            F.expr(f"count_if({GOOD_MARKET_DAY_CONDITION}) / count(*) AS good_share"),
        )
        .withColumns(
            {
                "saturday_rank": F.row_number().over(rank_window),
                "is_best": F.lag("saturday_no").over(rank_window).isNull(),
                "is_worst": F.lead("saturday_no").over(rank_window).isNull(),
            }
        )
    )


def compute_extreme_heat_stats(grid: DataFrame, percentile: int = 90) -> DataFrame:
    """Per cell and year, count days above the cell's monthly temperature percentile and find the longest streak."""
    month_window = Window.partitionBy(*POINT_COLUMNS, F.month("obs_date")).orderBy(
        "t2m"
    )
    day_count = F.count("*").over(
        month_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    # A day exceeds the k-th smallest value if and only if at least k days were cooler.
    is_extreme = (F.rank().over(month_window) - 1) * 100 >= day_count * percentile
    flagged_days = grid.filter(is_valid("t2m")).select(
        *POINT_COLUMNS, "obs_date", is_extreme.alias("extreme")
    )

    # Gaps and islands: within a run of consecutive dates, the date minus its index in the sorted array is constant.
    run_ids_sql = "transform(sort_array(collect_list(if(extreme, unix_date(obs_date), NULL))), (day, place) -> day - place)"
    run_lengths_sql = (
        "transform(run_ids, (run, place) -> place + 2 - array_position(run_ids, run))"
    )
    return (
        flagged_days.groupBy(*POINT_COLUMNS, F.year("obs_date").alias("year"))
        .agg(
            F.expr("count(*) AS n_days"),
            F.expr("count_if(extreme) AS extreme_days"),
            F.expr(f"{run_ids_sql} AS run_ids"),
        )
        .selectExpr(
            "*",
            "extreme_days / n_days AS extreme_share",
            f"coalesce(array_max({run_lengths_sql}), 0) AS longest_run",
        )
        .drop("run_ids")
    )


def compute_request_hazard_probabilities(
    validated_requests: DataFrame, grid: DataFrame, radius_km: float = SEARCH_RADIUS_KM
) -> DataFrame:
    """Compute hot, wet and windy probabilities for each valid request's calendar days at the nearest cell."""
    hazard_counts = checkpointed(_count_hazards_by_calendar_day(grid))
    targets = validated_requests.filter("valid").selectExpr(
        "request_id",
        "latitude AS lat",
        "longitude AS lon",
        "int(floor(unix_seconds(start_ts) / 86400)) AS first_day",
        "int(floor(unix_seconds(end_ts) / 86400)) AS last_day",
    )
    nearest_cells = find_nearest_points(
        targets,
        hazard_counts.select(*POINT_COLUMNS).distinct(),
        REQUEST_KEY,
        1,
        radius_km,
    )
    calendar_days = _calendar_days_sql("first_day", "last_day")
    request_days = checkpointed(nearest_cells).selectExpr(
        "request_id",
        "site_lat AS lat",
        "site_lon AS lon",
        "distance_km",
        f"explode({calendar_days}) AS calendar_day",
    )
    return (
        lookup_join(
            request_days,
            hazard_counts,
            [*POINT_COLUMNS, "calendar_day"],
            REQUEST_KEY,
            "left",
        )
        .groupBy(
            "request_id",
            F.expr("lat AS cell_lat"),
            F.expr("lon AS cell_lon"),
            "distance_km",
        )
        .agg(*_odds())
    )


def compute_trip_hazard_probabilities(areas: DataFrame, grid: DataFrame) -> DataFrame:
    """Compute `TRIP_HAZARD_CONDITIONS` probabilities and means over all years, per polygon and calendar day in its date range."""
    all_cells = get_grid_cells(grid)
    polygons = get_valid_polygons(areas).filter("start_date <= end_date")
    area_tiles = cover_with_tiles(
        find_cells_in_polygons(polygons, all_cells), all_cells
    )
    metrics = {
        f"p_{name}": F.expr(f"int({condition})")
        for name, condition in TRIP_HAZARD_CONDITIONS.items()
    }
    metrics |= {
        "avg_temperature": F.col("t2m"),
        "avg_precipitation": F.col("prectotcorr"),
    }
    tile_totals = (
        assign_rows_to_tiles(
            grid.withColumns(
                {variable: null_if_invalid(variable) for variable in VARIABLES}
            ),
            area_tiles,
            all_cells,
        )
        .withColumns(metrics)
        .groupBy("tile", F.expr(f"{_calendar_day_sql('obs_date')} AS calendar_day"))
        .agg(
            F.count("*").alias("n_rows"),
            F.collect_set(F.year("obs_date")).alias("years"),
            *per_parameter_exprs(
                "sum({p}) AS {p}_total", "count({p}) AS {p}_count", names=list(metrics)
            ),
        )
    )
    calendar_days = _calendar_days_sql("unix_date(start_date)", "unix_date(end_date)")
    area_days = spread(area_tiles, "area_id").selectExpr(
        "area_id", "tile", f"explode({calendar_days}) AS calendar_day"
    )
    calendar_date = F.expr(f"date_add(DATE '{_LEAP_YEAR}-01-01', calendar_day)")
    return (
        lookup_join(
            area_days, checkpointed(tile_totals), ["tile", "calendar_day"], ["area_id"]
        )
        .groupBy(
            "area_id",
            F.month(calendar_date).alias("month"),
            F.day(calendar_date).alias("day_of_month"),
        )
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.expr(
                "bigint(size(array_distinct(flatten(collect_set(years))))) AS n_years"
            ),
            *per_parameter_exprs(
                "try_divide(sum({p}_total), sum({p}_count)) AS {p}", names=list(metrics)
            ),
        )
    )


def _calendar_days_sql(first_day: str, last_day: str) -> str:
    """Return SQL for the distinct calendar days in an inclusive range of epoch days."""
    epoch_days = f"sequence({first_day}, least({last_day}, {first_day} + {_FULL_CALENDAR_SPAN_DAYS}))"
    return f"array_distinct(transform({epoch_days}, day -> {_calendar_day_sql('date_from_unix_date(day)')}))"


def _calendar_day_sql(date_sql: str) -> str:
    """Return SQL for a date's zero-based day of year in a leap-year calendar."""
    return f"dayofyear(make_date({_LEAP_YEAR}, month({date_sql}), day({date_sql}))) - 1"


def _hazard_count_aggs() -> list[Column]:
    """Return aggregate expressions that count all days and, per hazard, exceedance days and days with valid data."""
    counts = [F.count("*").alias("n_days")]
    for hazard, (variable, threshold) in HAZARD_THRESHOLDS.items():
        counts.append(
            F.count_if(null_if_invalid(variable) > threshold).alias(f"{hazard}_days")
        )
        counts.append(F.count(null_if_invalid(variable)).alias(f"{hazard}_known"))
    return counts


def _count_hazards_by_calendar_day(grid: DataFrame) -> DataFrame:
    return grid.groupBy(
        *POINT_COLUMNS, F.expr(f"{_calendar_day_sql('obs_date')} AS calendar_day")
    ).agg(*_hazard_count_aggs())


def _odds() -> list[Column]:
    """Return aggregate expressions that roll up hazard counts into total days and per-hazard probabilities."""
    probabilities = per_parameter_exprs(
        "try_divide(sum({p}_days), sum({p}_known)) AS p_{p}",
        names=tuple(HAZARD_THRESHOLDS),
    )
    return [F.expr("coalesce(sum(n_days), 0) AS n_days"), *probabilities]
