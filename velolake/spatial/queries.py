"""Spatial queries over the silver history of a data directory."""

from pyspark.sql import DataFrame, SparkSession

from velolake.plans.gold import station_dimension
from velolake.plans.hourly import History, latest_located_stations
from velolake.session import new_scratch_path
from velolake.sources import files
from velolake.spatial import commutes, diversions, heatmaps, neighbourhoods, outbreaks


def spatial_turnover_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turnover and utilization by map cell and hour of day."""
    history = History(spark, data_dir)
    return heatmaps.turnover_by_cell(history.hours, station_dimension(history.readings))


def heatmap_tile_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write turnover and occupancy for the web map tiles of zoom levels 10 to 16."""
    history = History(spark, data_dir)
    tiles = heatmaps.build_tile_pyramid(history.hours, history.positions)
    return files.replace_parquet(tiles, new_scratch_path(spark, "tile_pyramid"))


def smoothed_turnover_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density surface of turnover on a fine grid."""
    history = History(spark, data_dir)
    return heatmaps.compute_turnover_surface(history.hours, history.positions)


def station_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each station."""
    return neighbourhoods.find_nearest_stations(History(spark, data_dir).positions)


def nearest_fallback_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest usable alternative within one kilometre of each empty or full station."""
    history = History(spark, data_dir)
    return diversions.find_fallback_stations(history.hours, history.positions)


def starvation_spillover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the extra departures at each station while a nearby station is empty."""
    history = History(spark, data_dir)
    return diversions.compute_spillover(history.hours, history.positions)


def starvation_hotspot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hotspot z-score of the empty rates in each station's neighbourhood."""
    history = History(spark, data_dir)
    return neighbourhoods.compute_starvation_scores(history.hours, history.positions)


def walkable_station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations connected by walks of up to 300 metres and report each group's capacity."""
    return neighbourhoods.find_walkable_groups(
        latest_located_stations(History(spark, data_dir).readings)
    )


def stress_outbreaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spatiotemporal clusters of empty or full stations."""
    history = History(spark, data_dir)
    return outbreaks.find_outbreaks(history.hours, history.positions)


def commute_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekday morning trips from each map cell to nearby cells."""
    history = History(spark, data_dir)
    return commutes.estimate_flow_matrix(
        commutes.compute_morning_totals(history.hours, history.positions)
    )
