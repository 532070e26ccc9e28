"""Spatiotemporal clustering of empty and full stations.

Stations in a grid cube whose diagonal fits within the radius form a clique and need no pairwise
comparison. Each run of consecutive hours (``spell``) in which any of them is stressed is a single
graph node. Probing a few sites per node finds nearly all edges. The remaining sites are compared
only where a node with unprobed sites is near a node in another component, which keeps the cost
linear in dense areas.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    date_add,
    explode,
    lit,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
    year,
)

from velolake.functions import masks
from velolake.functions.geo import distance_m, partition_tile
from velolake.functions.times import HOURS_OF_DAY, date_of
from velolake.operators.components import with_components, with_node_ids
from velolake.operators.joins import lookup_join, prefix_columns, salted_join
from velolake.operators.latest import top_per_key
from velolake.operators.proximity import (
    NEAR_SITE,
    POINTS_PER_SHARD,
    PROBES_PER_CLIQUE,
    SITE,
    TILE_DEGREES,
    clique_id,
    join_within_distance,
)
from velolake.session import materialize

_CLIQUE_DAY_KEY = ("clique", "state", "date")


def find_outbreaks(
    hours: DataFrame,
    positions: DataFrame,
    radius_m: int = 500,
    scouts: int = PROBES_PER_CLIQUE,
) -> DataFrame:
    """Find clusters of empty or full station-hours that span at least two stations.

    Two station-hours in the same state are linked when at most an hour and ``radius_m`` apart.
    ``scouts`` is the number of sites probed per node in the first pass.
    """
    hour = col("join_hour")
    date = col("date")
    run_mask = col("spell")
    station_days = materialize(
        hours.filter("state IS NOT NULL")
        .groupBy("station_id", "state", date_of(hour).alias("date"))
        .agg(masks.hour_mask(hour).alias("stressed"))
        .join(positions.withColumn("clique", clique_id(radius_m)), "station_id")
    )
    nodes = with_node_ids(
        station_days.groupBy(*_CLIQUE_DAY_KEY)
        .agg(bit_or("stressed").alias("stressed"), F.min(struct(*SITE)).alias("site"))
        .withColumn("spell", explode(masks.consecutive_runs(col("stressed"))))
        .select(*_CLIQUE_DAY_KEY, "site.*", "spell")
    )
    members = materialize(
        lookup_join(station_days, nodes.drop(*SITE), _CLIQUE_DAY_KEY)
        .withColumn("spell", run_mask.bitwiseAND(col("stressed")))
        .filter(run_mask != 0)
    )
    components = _find_connected_components(nodes, members, radius_m, scouts).select(
        "node", "component"
    )
    return (
        lookup_join(members, components, "node")
        .groupBy("component", "state", "station_id")
        .agg(
            F.min(masks.first_hour(date, run_mask)).alias("first"),
            F.max(masks.last_hour(date, run_mask)).alias("last"),
            F.sum(bit_count(run_mask)).alias("hours"),
        )
        .groupBy("component", "state")
        .agg(
            F.min("first").alias("first_hour"),
            F.min(struct("first", "station_id"))["station_id"].alias(
                "first_station_id"
            ),
            F.max("last").alias("last_hour"),
            count("*").alias("stations"),
            F.sum("hours").alias("station_hours"),
        )
        .filter("stations >= 2")
        .select(
            "first_hour",
            "first_station_id",
            "state",
            "last_hour",
            "stations",
            "station_hours",
        )
    )


def _find_connected_components(
    nodes: DataFrame, members: DataFrame, radius_m: int, scouts: int
) -> DataFrame:
    tile = {
        **partition_tile(*map(col, SITE), TILE_DEGREES),
        "tile_year": F.abs(year("date")),
    }
    sites = members.groupBy("node", *SITE, "state", "date").agg(
        bit_or("spell").alias("spell")
    )
    longest_first = [bit_count("spell").desc(), xxhash64(*SITE)]
    ranked_sites = materialize(
        top_per_key(sites, ["node"], longest_first, scouts + 1, "turn")
    )
    probes = ranked_sites.filter(col("turn") <= scouts)
    components = with_components(
        nodes, _touching(probes, radius_m).withColumns(tile), list(tile)
    )
    dense_nodes = ranked_sites.filter(col("turn") > scouts).select(
        "node", lit(True).alias("is_crowded")
    )
    if dense_nodes.isEmpty():
        return components

    components = materialize(components.join(dense_nodes, "node", "left"))
    candidate_edges = (
        _touching(components, 3 * radius_m)
        .filter("component != near_component AND (is_crowded OR near_is_crowded)")
        .select("node", "near_node", "component", "near_component", "days_ahead")
    )
    source_sites = lookup_join(sites, candidate_edges, "node")
    target_sites = prefix_columns(sites, "near_")
    missed_edges = (
        salted_join(source_sites, target_sites, ["near_node"], POINTS_PER_SHARD)
        .filter(_reach().bitwiseAND(col("near_spell")) != 0)
        .filter(distance_m(*map(col, SITE + NEAR_SITE)) <= radius_m)
        .withColumns(tile)
        .selectExpr("component AS node", "near_component AS near_node", *tile)
    )
    component_nodes = components.selectExpr("node AS spell_node", "component AS node")
    merged_components = with_components(
        component_nodes, missed_edges.distinct(), list(tile)
    )
    return merged_components.selectExpr("spell_node AS node", "component")


def _reach() -> Column:
    """Return the bitmask of hours in or adjacent to ``spell``, for its date plus ``days_ahead``."""
    run_mask = col("spell")
    widened = run_mask.bitwiseOR(shiftleft(run_mask, 1)).bitwiseOR(
        shiftright(run_mask, 1)
    )
    return when(col("days_ahead") == 0, widened).otherwise(
        shiftright(widened, HOURS_OF_DAY)
    )


def _touching(runs: DataFrame, radius_m: int) -> DataFrame:
    """Pair nearby runs in the same state that overlap or are adjacent, including across midnight."""
    widened_runs = (
        runs.withColumn("days_ahead", explode(lit([0, 1])))
        .withColumns({"reach": _reach(), "date": date_add("date", "days_ahead")})
        .filter("reach != 0")
    )
    return join_within_distance(
        widened_runs, runs, radius_m, on=["state", "date"]
    ).filter("(reach & near_spell) != 0 AND (days_ahead = 1 OR node < near_node)")
