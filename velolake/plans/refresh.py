"""End-to-end pipeline from raw API responses to the published star schema."""

from datetime import datetime

from pyspark.sql import DataFrame

from velolake.plans.gold import rebuild_gold
from velolake.plans.landing import land_feeds
from velolake.plans.silver import rebuild_silver
from velolake.session import validate_required_args
from velolake.sources.feeds import BIKE, WEATHER
from velolake.sources.warehouse import Warehouse


def refresh_lake(
    bike_polls: DataFrame,
    weather_polls: DataFrame,
    lake_root: str,
    namespace: str,
    clock: datetime,
) -> Warehouse:
    """Land both feeds, fully rebuild silver from bronze, and publish the star schema.

    A failed stage raises before the next starts, so gold is never built from a partial silver
    layer. Every stage is idempotent: to recover from a failure, rerun the whole job.
    """
    validate_required_args(
        bike_polls=bike_polls,
        weather_polls=weather_polls,
        lake_root=lake_root,
        namespace=namespace,
        clock=clock,
    )
    spark = bike_polls.sparkSession
    land_feeds({BIKE: bike_polls, WEATHER: weather_polls}, lake_root)
    rebuild_silver(spark, lake_root, clock)
    return rebuild_gold(spark, lake_root, namespace, clock)
