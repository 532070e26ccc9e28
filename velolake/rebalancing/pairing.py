"""Single-stop truck jobs: greedy hourly matching of full stations to empty ones, closest first."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    spark_partition_id,
)

from velolake.functions.geo import partition_tile
from velolake.functions.stock import EMPTY, FULL
from velolake.operators.joins import prefix_columns
from velolake.operators.matching import greedy_matching
from velolake.operators.proximity import (
    NEAR_SITE,
    SITE,
    grid_cell_id,
    join_within_distance,
)
from velolake.operators.sequences import with_running_total
from velolake.session import materialize, get_shuffle_partitions

# Ratio between the radii of consecutive distance bands.
_BAND_GROWTH = 3
# Size the first band so that no grid cell of that width exceeds this many sites per hour and state.
_SITES_IN_FIRST_BAND = 16
_MIN_BAND_RADIUS_M = 8


def closest_pairs(
    hours: DataFrame,
    positions: DataFrame,
    reach_m: int = 2_000,
    tile_degrees: float = 0.25,
) -> DataFrame:
    """Greedily match full and empty stations within ``reach_m``, by distance and then by id.

    A job moves bikes equal to half the smaller station's capacity. Matching runs on the unmatched
    stations in bands of increasing distance, which gives the same result without enumerating every
    pair in range. ``tile_degrees`` only affects partitioning.
    """
    stressed = hours.filter("state IS NOT NULL AND nb_docks >= 2")
    unmatched, matches = (
        _with_queue_positions(stressed.join(_with_id_ranges(positions), "station_id")),
        [],
    )
    tile = partition_tile(*map(col, SITE), tile_degrees)
    endpoint_cols = ("from_station_id", "to_station_id")
    for band_m in _band_radii(unmatched, reach_m):
        if matches:
            matched = matches[-1].select(
                "join_hour", explode(array(*endpoint_cols)).alias("station_id")
            )
            unmatched = _with_queue_positions(
                unmatched.join(matched, ["join_hour", "station_id"], "left_anti")
            )
        full, empty = (
            unmatched.filter(col("state") == state).drop("state")
            for state in (FULL, EMPTY)
        )
        candidates = (
            _candidates(full, empty, band_m)
            .withColumns(tile)
            .select(
                "join_hour",
                col("station_id").alias("from_station_id"),
                col("near_station_id").alias("to_station_id"),
                "distance_m",
                floor(least("nb_docks", "near_nb_docks") / 2)
                .cast("int")
                .alias("bikes"),
                *tile,
            )
        )
        matches.append(
            greedy_matching(
                candidates, "join_hour", *endpoint_cols, "distance_m", list(tile)
            )
        )
    return reduce(DataFrame.unionByName, matches)


def _with_id_ranges(positions: DataFrame) -> DataFrame:
    """Add ``id_range``, the partition id after range partitioning by ``station_id``."""
    partitioned = positions.repartitionByRange(
        get_shuffle_partitions(positions.sparkSession), "station_id"
    )
    return materialize(partitioned.withColumn("id_range", spark_partition_id()))


def _with_queue_positions(stations: DataFrame) -> DataFrame:
    """Add each station's rank (``turn``) and the group size (``queued``) per hour, site and state.

    Ranks are computed per ``id_range`` to avoid skew when many stations share a site.
    """
    queue_keys = ["join_hour", *SITE, "state"]
    columns = [*queue_keys, "station_id", "id_range", "nb_docks"]
    queue_entries = materialize(stations.select(columns)).withColumn("one", lit(1))
    ranked = with_running_total(
        queue_entries, queue_keys, col("id_range"), ["station_id"], "one"
    )
    return materialize(
        ranked.selectExpr(*columns, "total_before + 1 AS turn", "key_total AS queued")
    )


def _band_radii(ranked_stations: DataFrame, reach_m: int) -> list[int]:
    """Return the outer radius of each distance band, up to ``reach_m``."""
    radii = [reach_m]
    sites = ranked_stations.filter("turn = 1")
    while radii[0] >= _BAND_GROWTH * _MIN_BAND_RADIUS_M:
        cell_counts = sites.groupBy(
            "join_hour", "state", grid_cell_id(radii[0])
        ).count()
        if cell_counts.filter(col("count") > _SITES_IN_FIRST_BAND).isEmpty():
            break
        radii.insert(0, radii[0] // _BAND_GROWTH)
    return radii


def _candidates(full: DataFrame, empty: DataFrame, reach_m: int) -> DataFrame:
    """Return every pair the matching could select, without cross joining co-located stations.

    Stations at one site are matched in id order, so the ranks at two sites advance together, except
    for matches with competing stations at the same or a shorter distance. Two stations can only
    match if their ranks differ by at most the number of those competitors.
    """
    sites = full.filter("turn = 1"), empty.filter("turn = 1")
    site_pairs = materialize(join_within_distance(*sites, reach_m, ["join_hour"]))
    has_colocated = greatest("queued", "near_queued") > 1

    def count_competitors(site_cols: tuple[str, str], other_count_col: str) -> Column:
        distance_window = Window.partitionBy("join_hour", *site_cols).orderBy(
            "distance_m"
        )
        return F.sum(other_count_col).over(distance_window) - col(other_count_col)

    rank = col("turn")
    lead = col("lead")
    lag = col("lag")
    ranks = sequence(lit(1), least("queued", col("near_queued") + lead))
    near_ranks = sequence(
        greatest(lit(1), rank - lead), least("near_queued", rank + lag)
    )
    expanded_pairs = (
        site_pairs.filter(has_colocated)
        .withColumns(
            {
                "lead": count_competitors(SITE, "near_queued"),
                "lag": count_competitors(NEAR_SITE, "queued"),
            }
        )
        .withColumn("turn", explode(ranks))
        .withColumn("near_turn", explode(near_ranks))
        .select("join_hour", *SITE, "turn", *NEAR_SITE, "near_turn", "distance_m")
        .join(full, ["join_hour", *SITE, "turn"])
        .join(
            prefix_columns(empty, "near_", ["join_hour"]),
            ["join_hour", *NEAR_SITE, "near_turn"],
        )
    )
    return site_pairs.filter(~has_colocated).unionByName(expanded_pairs)
