"""Data quality checks for the completeness and plausibility of the history and forecast tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairsky.functions.times import epoch_hour, utc_date
from fairsky.functions.values import FILL_CUTOFF, null_if_invalid, null_if_nan
from fairsky.functions.wide import per_parameter_exprs, unpivot_parameters
from fairsky.operators.panel import build_training_panel, select_valid_readings
from fairsky.operators.partitioning import lookup_join
from fairsky.parameters import HORIZON_HOURS, PARAMETER_NAMES, POINT_COLUMNS, SERIES_KEY
from fairsky.session import checkpointed

# Minimum and maximum physically plausible readings; None means unbounded.
PLAUSIBLE_RANGES = {
    "precipitation": (0, 500),
    "temperature": (None, None),
    "wind": (0, None),
    "humidity": (0, 100),
    "solar_radiation": (0, None),
    "cloud_cover": (0, 100),
}

# A range check fails if any reading is below the range, or if at least this many are above it.
EXTREME_COUNT_THRESHOLD = 10
MIN_HISTORY_DAYS = 730

# Minimum number of historical values required to check a forecast's plausibility.
MIN_HISTORY_HOURS = 48
_VALUE_TOLERANCE = 1e-6


def run_quality_checks(
    weather: DataFrame,
    forecasts: DataFrame,
    precipitation_column: str = "precipitation_mm",
    horizon: int = HORIZON_HOURS,
) -> DataFrame:
    """Run the six table-level checks, returning each one's `observed` violation count and `passed` flag."""
    lower_bound, upper_bound = PLAUSIBLE_RANGES["precipitation"]
    precipitation = null_if_nan(precipitation_column)
    history_metrics = (
        weather.groupBy(utc_date("ts").alias("day"))
        .agg(
            F.count_if(precipitation < lower_bound).alias("negative"),
            F.count_if(precipitation > upper_bound).alias("extreme"),
        )
        .selectExpr(
            "datediff(max(day), min(day)) + 1 - count(*) AS missing_dates",
            "sum(negative) AS negative_precipitation",
            "sum(extreme) AS extreme_precipitation",
        )
    )
    forecast_metrics = _count_forecast_defects(forecasts).selectExpr(
        f"count_if(forecast_count != {horizon}) AS wrong_length_series",
        "sum(null_count) AS null_forecasts",
        "sum(inverted_count) AS inverted_intervals",
    )
    violation_counts = history_metrics.unpivot(
        [], None, "check_name", "observed"
    ).union(forecast_metrics.unpivot([], None, "check_name", "observed"))
    passed = F.expr(
        f"observed < if(check_name = 'extreme_precipitation', {EXTREME_COUNT_THRESHOLD}, 1)"
    )
    return violation_counts.fillna(0).withColumn("passed", passed)


def find_missing_dates(weather: DataFrame) -> DataFrame:
    """Return the dates with no data between each point's first and last date."""
    days = weather.select(*POINT_COLUMNS, utc_date("ts").alias("day")).distinct()
    return (
        days.withColumn(
            "next_day",
            F.lead("day").over(Window.partitionBy(*POINT_COLUMNS).orderBy("day")),
        )
        .filter("datediff(next_day, day) > 1")
        .selectExpr(
            *POINT_COLUMNS,
            "explode(sequence(unix_date(day) + 1, unix_date(next_day) - 1)) AS missing",
        )
        .selectExpr(*POINT_COLUMNS, "date_from_unix_date(missing) AS missing_date")
    )


def check_value_ranges(weather: DataFrame) -> DataFrame:
    """Summarize each series' valid readings and count those outside `PLAUSIBLE_RANGES`."""
    summary_aggs = per_parameter_exprs(
        "count({p}) AS {p}_valid",
        "min({p}) AS {p}_min",
        "max({p}) AS {p}_max",
        "avg({p}) AS {p}_avg",
    )
    violation_aggs = [
        agg for name in PARAMETER_NAMES for agg in _range_violation_aggs(name)
    ]
    unpivot_expr = unpivot_parameters(
        n_valid="{p}_valid",
        n_missing="row_count - {p}_valid",
        min_value="{p}_min",
        max_value="{p}_max",
        avg_value="{p}_avg",
        below_count="{p}_below",
        above_count="{p}_above",
    )
    point_stats = (
        select_valid_readings(weather)
        .groupBy(*POINT_COLUMNS)
        .agg(F.count("*").alias("row_count"), *summary_aggs, *violation_aggs)
    )
    return point_stats.select(*POINT_COLUMNS, unpivot_expr).withColumn(
        "passed", _passes_range_check("below_count", "above_count")
    )


def compute_point_status(weather: DataFrame) -> DataFrame:
    """Compute each point's row count, freshness and precipitation range check. Supports streaming input."""
    return (
        select_valid_readings(weather, ["precipitation"])
        .groupBy(*POINT_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            F.max("ts").alias("last_ts"),
            F.expr("count_if(precipitation IS NULL) AS missing_count"),
            *_range_violation_aggs("precipitation"),
        )
        .withColumnsRenamed(
            {
                "precipitation_below": "negative_count",
                "precipitation_above": "extreme_count",
            }
        )
        .withColumn("passed", _passes_range_check("negative_count", "extreme_count"))
    )


def check_history_sufficiency(
    locations: DataFrame, weather: DataFrame, min_days: int = MIN_HISTORY_DAYS
) -> DataFrame:
    """Return the date range of each location's history and whether it is long enough for training."""
    history = (
        weather.select(*POINT_COLUMNS, utc_date("ts").alias("day"))
        .distinct()
        .groupBy(*POINT_COLUMNS)
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.count("*").alias("days"),
        )
    )
    return (
        locations.join(history, list(POINT_COLUMNS), "left")
        .selectExpr(
            "location_id",
            "first_date",
            "last_date",
            "coalesce(datediff(last_date, first_date) + 1L, 0) AS span_days",
            "coalesce(days, 0) AS days_present",
        )
        .withColumn("sufficient", F.col("span_days") >= min_days)
    )


def check_forecast_validity(
    forecasts: DataFrame, locations: DataFrame, horizon: int = HORIZON_HOURS
) -> DataFrame:
    """Return defect counts and a `passed` flag for every series that exists or is expected for a location."""
    expected_series = (
        locations.select(*POINT_COLUMNS)
        .distinct()
        .withColumn("parameter", F.explode(F.lit(list(PARAMETER_NAMES))))
    )
    return (
        _count_forecast_defects(forecasts)
        .join(expected_series, list(SERIES_KEY), "full")
        .fillna(0)
        .withColumn(
            "passed",
            F.expr(
                f"forecast_count = {horizon} AND null_count = 0 AND inverted_count = 0"
            ),
        )
    )


def check_forecast_plausibility(forecasts: DataFrame, weather: DataFrame) -> DataFrame:
    """Flag forecast series that are flat or far outside the range observed at their point before the forecast start."""
    value = null_if_invalid("forecast_value")
    # A series has at most one value per horizon hour, so the collected list stays small.
    series = forecasts.groupBy(*SERIES_KEY).agg(
        F.min(epoch_hour("forecast_timestamp")).alias("start"),
        F.collect_list(value).alias("forecasts"),
    )
    series = checkpointed(series.filter("size(forecasts) > 0"))
    start_hours = series.groupBy(*POINT_COLUMNS).agg(
        *per_parameter_exprs("min(if(parameter = '{p}', start, NULL)) AS {p}_start")
    )
    history_agg_templates = (
        f"{agg_name}(if(hour < {{p}}_start, {{p}}, NULL)) AS {{p}}_{agg_name}"
        for agg_name in ("count", "min", "max")
    )
    history_stats = (
        lookup_join(
            build_training_panel(weather),
            checkpointed(start_hours),
            POINT_COLUMNS,
            ["hour"],
        )
        .groupBy(*POINT_COLUMNS)
        .agg(*per_parameter_exprs(*history_agg_templates))
        .select(
            *POINT_COLUMNS,
            unpivot_parameters(
                n_history="{p}_count", history_min="{p}_min", history_max="{p}_max"
            ),
        )
    )
    has_enough_history = f"n_history >= {MIN_HISTORY_HOURS}"
    history_range = "(history_max - history_min)"
    is_outlier = f"greatest(history_min - {history_range} - value, value - (history_max + {history_range})) > {_VALUE_TOLERANCE}"
    is_flat = f"size(forecasts) > 1 AND array_min(forecasts) = array_max(forecasts) AND {history_range} > {_VALUE_TOLERANCE}"
    verdict = f"""CASE WHEN NOT {has_enough_history} THEN 'short_history' WHEN n_outliers > 0 THEN 'unrealistic'
                       WHEN is_flat THEN 'flat' ELSE 'plausible' END"""
    return (
        series.join(history_stats, list(SERIES_KEY), "left")
        .selectExpr(
            *SERIES_KEY,
            "bigint(size(forecasts)) AS n_forecasts",
            "coalesce(n_history, 0) AS n_history",
            "history_min",
            "history_max",
            f"if({has_enough_history}, bigint(size(filter(forecasts, value -> {is_outlier}))), NULL) AS n_outliers",
            f"if({has_enough_history}, {is_flat}, NULL) AS is_flat",
        )
        .withColumn("verdict", F.expr(verdict))
    )


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row per column with its position, data type and counts of null, NaN and fill values."""

    def build_column_profile(position: int, name: str, data_type: str) -> Column:
        numeric_value = f"`{name}`" if data_type == "double" else "double(NULL)"
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.lit(data_type).alias("data_type"),
            F.expr("count(*) AS row_count"),
            F.expr(f"count_if(`{name}` IS NULL) AS null_count"),
            F.expr(f"count_if(isnan({numeric_value})) AS nan_count"),
            F.expr(f"count_if({numeric_value} <= {FILL_CUTOFF}D) AS fill_count"),
        )

    column_profiles = [
        build_column_profile(position, *column)
        for position, column in enumerate(df.dtypes, start=1)
    ]
    profile = df.agg(F.array(*column_profiles).alias("columns"))
    return profile.select(F.lit(table_name).alias("table_name"), F.inline("columns"))


def profile_panel(weather: DataFrame) -> DataFrame:
    """Summarize a weather table in one row: its row, named location and point counts, and its time range."""
    return _aggregate_by_point_and_label(weather, "ts", "location_name").selectExpr(
        "coalesce(sum(row_count), 0) AS row_count",
        "count(DISTINCT location_name) AS num_locations",
        "count(DISTINCT lat, lon) AS num_points",
        "min(first_ts) AS first_ts",
        "max(last_ts) AS last_ts",
    )


def build_stage_report(weather: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Report raw and forecast table sizes and time ranges. Forecasts lack location names, so latitude is a proxy."""
    forecast_summary = _aggregate_by_point_and_label(
        forecasts, "forecast_timestamp", "parameter"
    ).selectExpr(
        "'Forecast' AS stage",
        "coalesce(sum(row_count), 0) AS row_count",
        "count(DISTINCT lat) AS num_locations",
        "count(DISTINCT lat, lon) AS num_points",
        "count(DISTINCT parameter) AS num_parameters",
        "min(first_ts) AS first_ts",
        "max(last_ts) AS last_ts",
    )
    raw_summary = profile_panel(weather).withColumn("stage", F.lit("Raw Data"))
    return raw_summary.unionByName(forecast_summary, allowMissingColumns=True).select(
        *forecast_summary.columns
    )


def _aggregate_by_point_and_label(
    df: DataFrame, ts_column: str, label_column: str
) -> DataFrame:
    """Pre-aggregate to one row per point and label to make subsequent distinct counts cheap."""
    return df.groupBy(*POINT_COLUMNS, label_column).agg(
        F.count("*").alias("row_count"),
        F.min(ts_column).alias("first_ts"),
        F.max(ts_column).alias("last_ts"),
    )


def _count_forecast_defects(forecasts: DataFrame) -> DataFrame:
    value = null_if_nan("forecast_value")
    lower = null_if_nan("prediction_interval_lower")
    upper = null_if_nan("prediction_interval_upper")
    return forecasts.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("forecast_count"),
        F.count_if(value.isNull()).alias("null_count"),
        F.count_if(value <= FILL_CUTOFF).alias("fill_count"),
        F.count_if(lower > upper).alias("inverted_count"),
        F.count_if(F.expr("parameter = 'precipitation'") & (lower < 0)).alias(
            "negative_lower_count"
        ),
    )


def _range_violation_aggs(parameter: str) -> list[Column]:
    lower_bound, upper_bound = (
        "NULL" if bound is None else bound for bound in PLAUSIBLE_RANGES[parameter]
    )
    return per_parameter_exprs(
        f"count_if({{p}} < {lower_bound}) AS {{p}}_below",
        f"count_if({{p}} > {upper_bound}) AS {{p}}_above",
        names=[parameter],
    )


def _passes_range_check(below_count_column: str, above_count_column: str) -> Column:
    return F.expr(
        f"{below_count_column} = 0 AND {above_count_column} < {EXTREME_COUNT_THRESHOLD}"
    )
