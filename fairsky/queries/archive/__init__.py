"""Queries over the gridded archive: mirroring, spatial subsetting and climate statistics."""

from pyspark.sql import DataFrame, SparkSession

from fairsky.operators import areas, climate
from fairsky.operators.requests import validate_requests
from fairsky.plans import archive
from fairsky.queries.settings import ARCHIVE_FOLDER, ARCHIVE_URL, AS_OF, HOME_BOX
from fairsky.sources.tables import read_table, read_tables
from fairsky.sources.warehouse import Warehouse


def transfer_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the URL manifest used to mirror the archive and return its numbered lines."""
    objects = read_table(spark, data_dir, "store_objects")
    return archive.write_manifest(
        objects, Warehouse.for_one_run(spark), ARCHIVE_FOLDER, ARCHIVE_URL
    ).rows


def grid_box_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three years of daily precipitation averaged over the home bounding box."""
    grid = read_table(spark, data_dir, "grid_daily")
    return archive.extract_box_series(
        grid, Warehouse.for_one_run(spark), "prectotcorr", HOME_BOX, AS_OF.date()
    ).rows


def area_box_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily precipitation averaged over each area's bounding box for that area's date range."""
    tables = read_tables(spark, data_dir, "areas", "grid_daily")
    return archive.extract_area_series(*tables, Warehouse.for_one_run(spark)).rows


def area_polygon_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean precipitation, temperature and wind within each user-defined polygon."""
    return areas.compute_polygon_means(
        *read_tables(spark, data_dir, "areas", "grid_daily")
    )


def area_trip_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the historical probability of heat, cold and heavy rain per polygon and trip day."""
    tables = read_tables(spark, data_dir, "areas", "grid_daily")
    return archive.export_trip_odds(*tables, Warehouse.for_one_run(spark)).rows


def day_of_year_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the climatology per grid cell and day of year."""
    return archive.store_climatology(
        read_table(spark, data_dir, "grid_daily"), Warehouse.for_one_run(spark)
    ).rows


def exceedance_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute heat, rain and wind exceedance probabilities per grid cell within a week of each day of year."""
    return climate.compute_exceedance_probability(
        read_table(spark, data_dir, "grid_daily")
    )


def exceedance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute heat, rain and wind exceedance trends per grid cell and month."""
    return climate.compute_exceedance_trend(read_table(spark, data_dir, "grid_daily"))


def summer_saturday_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each grid cell's summer Saturdays by historical suitability for an outdoor market."""
    return climate.rank_summer_saturdays(read_table(spark, data_dir, "grid_daily"))


def extreme_heat_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count extreme heat days and find the longest heat wave per grid cell and year."""
    return climate.compute_extreme_heat_stats(read_table(spark, data_dir, "grid_daily"))


def request_climate_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute historical hazard probabilities for each request, including those beyond the forecast horizon."""
    requests, grid = read_tables(spark, data_dir, "activity_requests", "grid_daily")
    return climate.compute_request_hazard_probabilities(
        validate_requests(requests), grid
    )
