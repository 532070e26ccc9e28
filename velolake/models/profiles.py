"""Daily occupancy profiles, with station similarity search and clustering."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    hour,
    lit,
    rint,
    size,
    sort_array,
    struct,
    transform,
)

from velolake.functions.times import HOURS_OF_DAY
from velolake.operators.clustering import ClusteringResult, k_means
from velolake.operators.vectors import find_nearest_vectors

# Multiples of 2**-38 sum without rounding error, so a profile does not depend on row order.
_QUANTIZATION_SCALE = 2.0**38


def build_occupancy_profiles(hours: DataFrame) -> DataFrame:
    """Compute mean occupancy by UTC hour of day for each station with data for all 24 hours."""
    occupancy = (
        rint(col("nb_bikes") / col("nb_docks") * _QUANTIZATION_SCALE)
        / _QUANTIZATION_SCALE
    )
    profile = sort_array(collect_list(struct("hour_of_day", "occupancy")))["occupancy"]
    return (
        hours.filter("nb_docks > 0")
        .groupBy("station_id", hour("join_hour").alias("hour_of_day"))
        .agg(avg(occupancy).alias("occupancy"))
        .groupBy("station_id")
        .agg(profile.alias("profile"))
        .filter(size("profile") == HOURS_OF_DAY)
    )


def find_similar_stations(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Find each station's ``k`` nearest neighbours by profile across the whole network."""
    neighbours = find_nearest_vectors(profiles, "station_id", "profile", k)
    return neighbours.withColumnRenamed("near_station_id", "peer_id")


def cluster_usage_profiles(profiles: DataFrame, k: int = 4) -> ClusteringResult:
    """Cluster stations by their mean-centred occupancy profiles."""
    mean = aggregate("profile", lit(0.0), lambda acc, value: acc + value) / HOURS_OF_DAY
    # Round off floating-point error so profiles that differ only by an offset compare equal.
    centred = transform(
        "profile", lambda value: rint((value - col("level")) * 1e10) / 1e10
    )
    centred_profiles = profiles.withColumn("level", mean).select(
        "station_id", centred.alias("shape")
    )
    return k_means(centred_profiles, "station_id", "shape", k)
