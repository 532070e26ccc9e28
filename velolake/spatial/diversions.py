"""Fallback stations and demand spillover for stations that are empty or full."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_get,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftleft,
    shiftright,
    struct,
    try_divide,
    when,
)

from velolake.functions import masks
from velolake.functions.aggregates import sum_where
from velolake.functions.stock import EMPTY, FULL
from velolake.functions.times import HOURS_OF_DAY, date_of, next_hour, add_hours
from velolake.operators.joins import lookup_join, prefix_columns
from velolake.operators.latest import top_per_key
from velolake.operators.proximity import SITE, join_within_distance
from velolake.plans.hourly import SLOT_KEYS, with_flow, with_slot
from velolake.session import materialize

_DATE_STATE_KEY = ("date", "state")

# A station's rank uses 33 bits for its row index within a range partition and 12 for the partition
# ID. The remaining 18 bits of a long hold the distance, so a single min() over the packed value
# finds the nearest station and breaks ties.
_MAX_RANGES = 2**12
_RANK_BITS = 45
_MAX_DISTANCE_M = 2**18 - 1


def find_fallback_stations(
    hourly_df: DataFrame, positions_df: DataFrame, radius_m: int = 1_000
) -> DataFrame:
    """Find nearby stations with a bike or a free dock for each empty or full station-hour.

    Neighbours are joined at daily grain. The pairs are exploded to hourly rows just before a
    map-side aggregation, so they are never shuffled.
    """
    if radius_m > _MAX_DISTANCE_M:
        raise ValueError(f"The radius may be {_MAX_DISTANCE_M} metres at most")
    stations_df = _rank_by_id(positions_df)
    shared_sites_df = stations_df.groupBy(*SITE).count().filter("count > 1")
    daily_df = materialize(
        _daily_needs_and_offers(hourly_df)
        .join(stations_df, "station_id")
        .drop("station_id")
    )
    offers_df = materialize(_aggregate_site_offers(daily_df, shared_sites_df))

    hour_of_day = col("hour_of_day")
    best_candidate = col("best")
    is_available = masks.has_hour("near_offers", hour_of_day)
    packed_candidate = shiftleft("distance_m", _RANK_BITS) + col("near_rank")
    # Inconsistent counters can show a full station with free docks, so exclude self-matches.
    self_offer = bit_get("offers", hour_of_day)
    is_other_station = col("near_rank") != col("rank")
    fallbacks_df = (
        join_within_distance(
            daily_df.filter("needs != 0"), offers_df, radius_m, on=_DATE_STATE_KEY
        )
        .withColumn("hour_of_day", explode(sequence(lit(0), lit(HOURS_OF_DAY - 1))))
        .filter(masks.has_hour("needs", hour_of_day))
        .groupBy("rank", *_DATE_STATE_KEY, hour_of_day)
        .agg(
            (sum_where(is_available, col("near_stations")) - F.max(self_offer)).alias(
                "alternatives"
            ),
            F.min(when(is_available & is_other_station, packed_candidate)).alias(
                "best"
            ),
        )
        .withColumn("near_rank", best_candidate % 2**_RANK_BITS)
    )
    with_ids_df = fallbacks_df.join(stations_df, "rank").join(
        prefix_columns(stations_df, "near_"), "near_rank", "left"
    )
    return with_ids_df.select(
        "station_id",
        add_hours(col("date").cast("timestamp_ntz"), hour_of_day).alias("join_hour"),
        "state",
        "alternatives",
        col("near_station_id").alias("fallback_id"),
        shiftright(best_candidate, _RANK_BITS).alias("distance_m"),
    )


def compute_spillover(
    hourly_df: DataFrame, positions_df: DataFrame, radius_m: int = 300
) -> DataFrame:
    """Compute each station's departures while a neighbour within ``radius_m`` was empty.

    Only hours that the station started with bikes are counted. The baseline is its hours in the
    same slot that started with no empty neighbour. A ratio above 1 suggests diverted riders.
    """
    positions_df = materialize(positions_df)
    hour = col("join_hour")
    flows_df = materialize(
        with_flow(hourly_df).select(
            "station_id", hour, "state", "previous_bikes", "departures"
        )
    )
    empty_at_start_df = (
        flows_df.filter(col("state") == EMPTY)
        .withColumn("join_hour", next_hour(hour))
        .join(positions_df, "station_id")
        .groupBy(*SITE, date_of(hour).alias("date"))
        .agg(masks.hour_mask(hour).alias("starved"))
    )
    site_exposure_df = (
        join_within_distance(
            empty_at_start_df, positions_df.select(*SITE).distinct(), radius_m
        )
        .groupBy(*(col(f"near_{axis}").alias(axis) for axis in SITE), "date")
        .agg(bit_or("starved").alias("starved"))
    )
    station_exposure_df = lookup_join(positions_df, site_exposure_df, SITE).drop(*SITE)

    is_exposed = masks.has_hour(coalesce("starved", lit(0)), col("hour_of_day"))
    departures = col("departures")
    return (
        with_slot(flows_df.filter("previous_bikes > 0"))
        .withColumn("date", date_of(hour))
        .join(station_exposure_df, ["station_id", "date"], "left")
        .groupBy(*SLOT_KEYS)
        .agg(
            count_if(is_exposed).alias("exposed_hours"),
            sum_where(is_exposed, departures).alias("departures"),
            avg(when(~is_exposed, departures)).alias("usual"),
        )
        .filter("exposed_hours > 0 AND usual IS NOT NULL")
        .groupBy("station_id")
        .agg(
            F.sum("exposed_hours").alias("exposed_hours"),
            F.sum("departures").alias("departures"),
            F.sum(col("exposed_hours") * col("usual")).alias("usual_departures"),
        )
        .withColumn("spillover_ratio", try_divide("departures", "usual_departures"))
    )


def _rank_by_id(positions_df: DataFrame) -> DataFrame:
    """Add a ``rank`` that increases with station ID, materialized to keep the values stable."""
    num_partitions = min(
        positions_df.sparkSession.sparkContext.defaultParallelism, _MAX_RANGES
    )
    sorted_df = positions_df.repartitionByRange(
        num_partitions, "station_id"
    ).sortWithinPartitions("station_id")
    return materialize(sorted_df.withColumn("rank", monotonically_increasing_id()))


def _daily_needs_and_offers(hourly_df: DataFrame) -> DataFrame:
    """Build hour bitmasks per station, date and state.

    ``needs`` marks the hours spent in the state, and ``offers`` the hours available as a fallback.
    """
    hour = col("join_hour")
    availability_by_state = {
        EMPTY: col("nb_bikes") > 0,
        FULL: col("nb_empty_docks") > 0,
    }
    state_structs = [
        struct(
            lit(state).alias("state"),
            masks.hour_mask(hour, col("state") == state).alias("needs"),
            masks.hour_mask(hour, is_available).alias("offers"),
        )
        for state, is_available in availability_by_state.items()
    ]
    return (
        hourly_df.groupBy("station_id", date_of(hour).alias("date"))
        .agg(array(*state_structs).alias("states"))
        .select("station_id", "date", inline("states"))
    )


def _aggregate_site_offers(
    daily_df: DataFrame, shared_sites_df: DataFrame
) -> DataFrame:
    """Aggregate ``offers`` by site, with ``stations`` counting the stations each row represents.

    A site shared by any number of stations produces at most three rows per hour: the station count
    and the two lowest ranks, where the second is the fallback for the first. A site with no
    availability also keeps a row, so its own stations are not dropped by the distance join.
    """
    output_columns = [*SITE, *_DATE_STATE_KEY, "rank", "offers"]
    single_station_df = lookup_join(
        daily_df, shared_sites_df, SITE, "left_anti"
    ).select(output_columns)
    shared_hourly_df = (
        lookup_join(daily_df, shared_sites_df, SITE, "left_semi")
        .withColumn("hour_of_day", explode_outer(masks.mask_to_hours("offers")))
        .withColumn("offers", masks.single_hour_mask(col("hour_of_day")))
    )
    site_hour_keys = [*SITE, *_DATE_STATE_KEY, "offers"]
    counts_df = shared_hourly_df.groupBy(site_hour_keys).agg(
        count("*").alias("stations")
    )
    lowest_ranks_df = top_per_key(
        shared_hourly_df, site_hour_keys, ["rank"], 2, "turn"
    ).select(output_columns)
    return (
        single_station_df.withColumn("stations", lit(1))
        .unionByName(lowest_ranks_df.withColumn("stations", lit(0)))
        .unionByName(counts_df, allowMissingColumns=True)
    )
