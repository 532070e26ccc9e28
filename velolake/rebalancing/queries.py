"""Rebalancing queries over the silver history in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from velolake.plans.hourly import History, latest_located_stations
from velolake.rebalancing import depots, pairing, routes, targets, transfers


def truck_visit_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely past truck visits and the hours until the station was next empty or full."""
    return targets.detect_truck_visits(History(spark, data_dir).hours)


def morning_stock_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bikes and free docks each station needs at the start of the day."""
    return targets.compute_morning_targets(History(spark, data_dir).hours)


def rebalancing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match full stations to empty ones within two kilometres, for each hour."""
    history = History(spark, data_dir)
    return pairing.closest_pairs(history.hours, history.positions)


def rebalancing_transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan low-cost transfers that rebalance the latest known stock of all stations."""
    return transfers.plan_transfers(
        latest_located_stations(History(spark, data_dir).readings)
    )


def truck_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan nightly routes through the stations that ended the day empty or full."""
    history = History(spark, data_dir)
    return routes.plan_routes(history.hours, history.positions)


def station_home_depots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest depot for each station."""
    history = History(spark, data_dir)
    return depots.assign_home_depots(history.positions, history.depots())


def truck_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each night's routes as round trips from a depot, with the bikes to load there."""
    return depots.build_round_trips(
        truck_routes(spark, data_dir), History(spark, data_dir).depots()
    )
