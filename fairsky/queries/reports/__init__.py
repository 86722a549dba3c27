"""Queries that publish the issued forecasts and run reports and ad hoc SQL against them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsky.functions.times import SATURDAY
from fairsky.operators import areas, outlooks
from fairsky.plans import publishing, questions
from fairsky.plans.reporting import JobError
from fairsky.queries import settings
from fairsky.sources.tables import read_table, read_tables
from fairsky.sources.warehouse import Warehouse

_VALID_FORECAST_FILTER = "forecast_value > -900 AND forecast_value < double('inf')"
_NEXT_WEEK_FILTER = (
    "forecast_timestamp >= :as_of AND forecast_timestamp < :as_of + INTERVAL 168 HOURS"
)

WEEKLY_FORECAST_SQL = f"""
    SELECT forecast_timestamp AS forecast_time, lat, lon, forecast_value,
           nanvl(prediction_interval_lower, NULL) AS prediction_interval_lower,
           nanvl(prediction_interval_upper, NULL) AS prediction_interval_upper
    FROM issued_forecasts
    WHERE parameter = :parameter AND {_VALID_FORECAST_FILTER} AND {_NEXT_WEEK_FILTER}
    ORDER BY forecast_time, lat, lon
"""

# The queries analysts use most often after a pipeline run.
SAVED_QUERIES = {
    "period_covered": """
        SELECT parameter, min(forecast_timestamp) AS first_ts, max(forecast_timestamp) AS last_ts, count(*) AS n_rows
        FROM issued_forecasts GROUP BY parameter ORDER BY parameter
    """,
    "week_with_intervals": WEEKLY_FORECAST_SQL,
    "daily_solar_peaks": f"""
        SELECT lat, lon, max(struct(forecast_value, forecast_timestamp)).forecast_timestamp AS peak_ts,
               max(forecast_value) AS peak_wm2
        FROM issued_forecasts
        WHERE parameter = 'solar_radiation' AND {_VALID_FORECAST_FILTER} AND {_NEXT_WEEK_FILTER}
        GROUP BY lat, lon, unix_seconds(forecast_timestamp) div 86400 ORDER BY peak_wm2 DESC, lat, lon, peak_ts
    """,
    "warming_since_last_week": f"""
        WITH past AS (
            SELECT lat, lon, avg(temperature_2m_c) AS observed FROM weather_data
            WHERE ts >= :as_of - INTERVAL 168 HOURS AND temperature_2m_c > -900 AND temperature_2m_c < double('inf')
            GROUP BY lat, lon
        ), coming AS (
            SELECT lat, lon, avg(forecast_value) AS expected FROM issued_forecasts
            WHERE parameter = 'temperature' AND {_VALID_FORECAST_FILTER} AND {_NEXT_WEEK_FILTER}
            GROUP BY lat, lon
        )
        SELECT lat, lon, round(expected - observed + 1e-9, 2) AS warming_c
        FROM past JOIN coming USING (lat, lon) ORDER BY warming_c DESC, lat, lon
    """,
}
_QUERY_PARAMETERS = {"as_of": settings.AS_OF, "parameter": "precipitation"}


def forecast_table_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the forecasts with calendar and uncertainty columns and return the published table."""
    return publishing.publish_forecasts(
        _read_forecasts(spark, data_dir), Warehouse.for_one_run(spark)
    ).rows


def forecast_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each series' first week to CSV and return the rows read back from the export."""
    warehouse = Warehouse.for_one_run(spark)
    return publishing.export_forecasts(
        _read_forecasts(spark, data_dir), warehouse, "issued_forecasts"
    ).rows


def capped_query_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of next week's precipitation forecast with the total row count."""
    tables = {"issued_forecasts": _read_forecasts(spark, data_dir)}
    answer = questions.run_query(
        WEEKLY_FORECAST_SQL, tables, _QUERY_PARAMETERS, questions.PAGE_ROWS
    )
    if not answer.success:
        raise JobError(answer.error)
    return answer.rows.withColumns(
        {"row_no": F.expr("int(row_no)"), "total_rows": F.expr(f"{answer.total_rows}L")}
    )


def adhoc_sql_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all result rows of the saved SQL queries. Use `plans.questions.run_queries` for custom queries."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("weather_data", "issued_forecasts")
    }
    return questions.run_queries(SAVED_QUERIES, tables, _QUERY_PARAMETERS)


def heavy_rain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 hourly precipitation forecasts above 5 mm across all points."""
    return outlooks.get_heavy_rain_alerts(_read_forecasts(spark, data_dir))


def weekly_rain_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's daily rainfall for the next seven days."""
    return outlooks.aggregate_daily_rain(
        _read_forecasts(spark, data_dir), settings.AS_OF
    )


def area_rain_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank user-defined areas by forecast rainfall for the coming week."""
    return areas.rank_areas_by_rainfall(
        *read_tables(spark, data_dir, "areas", "issued_forecasts"), settings.AS_OF
    )


def location_forecast_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all forecast parameters at each configured location for the morning lookup window."""
    return outlooks.get_location_forecasts(
        *read_tables(spark, data_dir, "locations", "issued_forecasts"),
        *settings.LOOKUP_WINDOW,
    )


def saturday_run_rain_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess the rain risk at each point for next Saturday's morning run."""
    return outlooks.rain_risk(
        _read_forecasts(spark, data_dir), *settings.SATURDAY_RUN_WINDOW
    )


def event_planning_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return human-readable forecast labels at each point for upcoming Saturdays at 08:00."""
    return outlooks.label_event_forecasts(
        _read_forecasts(spark, data_dir), settings.AS_OF, SATURDAY, hour=8
    )


def heat_index_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess the risk of heat stroke at each point from 14:00 to 17:00."""
    return outlooks.heat_risk(_read_forecasts(spark, data_dir))


def cycling_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly cycling recommendations for each point's first 24 forecast hours."""
    return outlooks.build_cycling_outlook(_read_forecasts(spark, data_dir))


def _read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "issued_forecasts")
