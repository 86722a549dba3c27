"""Reports on historical weather observations."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import reduce
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fairsky.functions.times import epoch_hour, utc_month
from fairsky.functions.wide import (
    per_parameter_exprs,
    unpivot_parameters,
    get_parameter_columns,
)
from fairsky.operators.panel import select_valid_readings
from fairsky.operators.partitioning import repartition_small_scan
from fairsky.parameters import POINT_COLUMNS, SERIES_KEY

# 2^14 registers give a standard error of 0.8% in 8 KB per sketch.
_HLL_LG_CONFIG_K = 14

_BATCHES_PER_CHUNK = 16


def compute_recent_average(
    weather: DataFrame, parameter: str, as_of: datetime, days: int = 7
) -> DataFrame:
    """Compute the count and mean of a parameter's valid readings per point, starting `days` days before `as_of`."""
    recent_readings = select_valid_readings(
        weather.filter(F.col("ts") >= as_of - timedelta(days=days)), [parameter]
    )
    return recent_readings.groupBy(*POINT_COLUMNS).agg(
        F.count(parameter).alias("n_readings"), F.avg(parameter).alias("avg_value")
    )


def find_record_highs(weather: DataFrame) -> DataFrame:
    """Find the highest valid reading per series, with its first and last occurrence and distinct timestamp count.

    Only the rows returned by `filter_record_high_candidates` are sorted and ranked.
    """
    candidates = filter_record_high_candidates(
        repartition_small_scan(select_valid_readings(weather))
    )
    readings = candidates.select(
        *POINT_COLUMNS, "ts", unpivot_parameters(record_value="{p}")
    )
    return (
        readings.filter("record_value IS NOT NULL")
        .withColumn(
            "place",
            F.rank().over(
                Window.partitionBy(*SERIES_KEY).orderBy(F.desc("record_value"))
            ),
        )
        .filter("place = 1")
        .distinct()
        .groupBy(*SERIES_KEY, "record_value")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("times_reached"),
        )
    )


def filter_record_high_candidates(readings: DataFrame) -> DataFrame:
    """Null out wide-format readings below their point's running maximum in the partition, and drop rows with none left.

    Each task streams its rows and keeps only the per-point maxima as state, avoiding the full sort that ranking requires.
    """
    parameters = get_parameter_columns(readings)
    point_columns = list(POINT_COLUMNS)

    def prune_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_maxima = []
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            chunk_table = pa.Table.from_batches(chunk)
            combined = pa.concat_tables(
                [*previous_maxima, chunk_table.select([*point_columns, *parameters])]
            )
            maxima = combined.group_by(point_columns, use_threads=False).aggregate(
                [(name, "max") for name in parameters]
            )
            previous_maxima = [
                maxima.select(
                    [*point_columns, *(f"{name}_max" for name in parameters)]
                ).rename_columns(combined.column_names)
            ]
            joined = chunk_table.join(maxima, point_columns, use_threads=False)
            is_below_max = {
                name: pc.less(joined[name], joined[f"{name}_max"]).fill_null(False)
                for name in parameters
            }
            masked_columns = {
                name: pc.if_else(is_below_max[name], None, joined[name])
                for name in parameters
            }
            pruned = pa.table(
                {
                    column: masked_columns.get(column, joined[column])
                    for column in chunk_table.column_names
                }
            )
            yield from pruned.filter(
                reduce(pc.or_, map(pc.is_valid, masked_columns.values()))
            ).to_batches()

    return readings.mapInArrow(prune_partition, readings.schema)


def estimate_reading_percentiles(
    weather: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of valid readings per series using mergeable sketches."""
    percentile_template = f"percentile_approx({{p}}, array(0.1, 0.5, 0.9), {round(1 / rank_error)}) AS {{p}}"
    return (
        select_valid_readings(weather)
        .groupBy(*POINT_COLUMNS)
        .agg(*per_parameter_exprs("count({p}) AS {p}_readings", percentile_template))
        .select(
            *POINT_COLUMNS,
            unpivot_parameters(
                n_readings="{p}_readings", p10="{p}[0]", p50="{p}[1]", p90="{p}[2]"
            ),
        )
        .filter("n_readings > 0")
    )


def estimate_panel_coverage(weather: DataFrame) -> DataFrame:
    """Count rows and estimate distinct points and point-hours, per month and overall (period 'all').

    The overall total merges the monthly HyperLogLog sketches, so the table is scanned only once.
    """
    monthly_sketches = weather.groupBy(utc_month("ts").alias("month")).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64(*POINT_COLUMNS), _HLL_LG_CONFIG_K).alias("points"),
        F.hll_sketch_agg(
            F.xxhash64(*POINT_COLUMNS, epoch_hour("ts")), _HLL_LG_CONFIG_K
        ).alias("point_hours"),
    )
    overall = monthly_sketches.selectExpr(
        "'all' AS period",
        "coalesce(sum(row_count), 0) AS row_count",
        "hll_union_agg(points, true) AS points",
        "hll_union_agg(point_hours, true) AS point_hours",
    )
    by_month = monthly_sketches.selectExpr(
        "date_format(month, 'yyyy-MM') AS period", "row_count", "points", "point_hours"
    )
    return by_month.unionByName(overall).selectExpr(
        "period",
        "row_count",
        "hll_sketch_estimate(points) AS approx_points",
        "hll_sketch_estimate(point_hours) AS approx_point_hours",
    )
