"""Gated hourly job that publishes a district's payloads to silver only once a run has both feeds."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from velolake.functions.times import epoch_micros, hour_bucket
from velolake.operators.latest import latest_per_key
from velolake.operators.sequences import with_running_max
from velolake.plans import gold, landing, silver
from velolake.session import materialize, validate_required_args, run_concurrently
from velolake.sources import bronze, files
from velolake.sources.dated import DatedTable
from velolake.sources.feeds import BIKE, FEEDS, WEATHER, Feed
from velolake.sources.ledger import Manifest
from velolake.sources.silver_tables import SilverTable
from velolake.sources.warehouse import Warehouse

_ATTEMPT_KEYS = ["feed", "poll_id"]
_PAYLOAD_SCHEMA = "poll_id bigint, run_ts timestamp_ntz, payload string"


def run_gated_refresh(
    bike_polls: DataFrame,
    weather_polls: DataFrame,
    lake_root: str,
    namespace: str,
    clock: datetime,
) -> DataFrame:
    """Ingest both feeds, and rebuild silver and gold if any new payloads are released.

    A run is ready once both of its feeds have landed, which releases everything its district has
    fetched so far. The latest released payload per feed and run is published. If nothing is
    released, silver and gold are unchanged; an interrupted refresh is completed by the next call.
    Returns every accepted attempt with its ``outcome`` and silver row count.
    """
    validate_required_args(
        bike_polls=bike_polls, weather_polls=weather_polls, clock=clock
    )
    spark = bike_polls.sparkSession
    polls = {BIKE: bike_polls, WEATHER: weather_polls}
    warehouse = Warehouse(spark, lake_root, namespace)
    run_concurrently(
        spark,
        {
            f.name: partial(_store_accepted_payloads, polls[f], lake_root, f)
            for f in FEEDS
        },
    )
    landing.ingest(bike_polls, weather_polls, lake_root)

    releases = materialize(
        compute_releases(landing.attempt_log(spark, lake_root).read().distinct())
    )
    published = releases.filter("outcome = 'published'")
    payload_count, digest = published.agg(
        count("*"), bit_xor(xxhash64(*_ATTEMPT_KEYS))
    ).first()
    tables = {feed: SilverTable(spark, lake_root, feed) for feed in FEEDS}

    def get_current_state() -> dict[str, str]:
        paths = {feed.name: table.current_path() for feed, table in tables.items()}
        return {"bodies": f"{payload_count}:{digest}", **paths}

    manifest = Manifest(spark, f"{lake_root}/control/gate/{warehouse.namespace}")
    if payload_count and manifest.read() != get_current_state():
        run_concurrently(
            spark,
            {f.name: partial(_publish, tables[f], published, clock) for f in FEEDS},
        )
        gold.rebuild_gold(spark, lake_root, namespace, clock)
        manifest.record(get_current_state())
    return _with_silver_row_counts(releases, tables)


def compute_releases(attempts: DataFrame) -> DataFrame:
    """Compute ``released_at`` and the current ``outcome`` for each accepted attempt."""
    accepted = attempts.filter(col("verdict") == landing.ACCEPTED)
    ready_events = landing.compute_run_readiness(accepted).filter("triggers_silver")

    # Forward as-of join: a running max over negated timestamps finds the next ready event.
    event_time = coalesce("ready_at", "fetched_at")
    events = (
        accepted.unionByName(
            ready_events.select("district_id", "ready_at"), allowMissingColumns=True
        )
        .withColumns(
            {"countdown": -epoch_micros(event_time), "district": struct("district_id")}
        )
        .withColumn(
            "next", when(isnotnull("ready_at"), struct("countdown", "ready_at"))
        )
    )
    negated_hour = -epoch_micros(hour_bucket(event_time))
    release_times = materialize(
        with_running_max(events, ["district"], negated_hour, "countdown", ["next"])
        .filter("ready_at IS NULL")
        .withColumn("released_at", col("next.ready_at"))
    )
    released = release_times.filter("released_at IS NOT NULL")
    latest = latest_per_key(
        released, ["feed", *bronze.RUN_KEY], bronze.ATTEMPT_ORDER_COLUMNS
    )
    outcome = (
        when(col("wins"), "published")
        .when(isnotnull("released_at"), "superseded")
        .otherwise("waiting")
    )
    flagged = release_times.join(
        latest.select(*_ATTEMPT_KEYS, lit(True).alias("wins")), _ATTEMPT_KEYS, "left"
    )
    return flagged.select(
        *_ATTEMPT_KEYS, *bronze.RUN_KEY, "released_at", outcome.alias("outcome")
    )


def _payload_table(spark: SparkSession, lake_root: str, feed: Feed) -> DatedTable:
    """Return the table of all accepted payloads for ``feed``.

    Bronze keeps only the latest payload per run, which may not have been released yet.
    """
    path = f"{lake_root}/control/bodies/{feed.name}"
    return DatedTable(spark, path, StructType.fromDDL(_PAYLOAD_SCHEMA), "run_ts")


def _store_accepted_payloads(polls: DataFrame, lake_root: str, feed: Feed) -> None:
    table = _payload_table(polls.sparkSession, lake_root, feed)
    new_polls = polls.join(
        table.read_dates_of(polls).select("poll_id"), "poll_id", "left_anti"
    )
    table.append(new_polls.filter(landing.attempt_verdict() == landing.ACCEPTED))


def _publish(table: SilverTable, published: DataFrame, clock: datetime) -> None:
    feed_attempts = published.filter(col("feed") == table.feed.name)
    stored_payloads = _payload_table(table.spark, table.lake_root, table.feed).read()
    payloads = stored_payloads.dropDuplicates(["poll_id"]).join(
        feed_attempts, "poll_id", "left_semi"
    )
    records = bronze.parse_records(payloads, table.feed, keep=["poll_id"])
    table.replace(silver.flatten(records, table.feed, clock, keep=["poll_id"]))


def _with_silver_row_counts(
    releases: DataFrame, tables: Mapping[Feed, SilverTable]
) -> DataFrame:
    def read_silver_rows(table: SilverTable) -> DataFrame:
        schema = "poll_id bigint, observation_time timestamp_ntz"
        if path := table.current_path():
            df = files.read_parquet(table.spark, path, schema)
        else:
            df = files.create_literal_df(table.spark, [], schema)
        return df.withColumn("feed", lit(table.feed.name))

    silver_stats = (
        reduce(DataFrame.union, map(read_silver_rows, tables.values()))
        .groupBy(_ATTEMPT_KEYS)
        .agg(
            count("*").alias("silver_rows"),
            F.max("observation_time").alias("last_observed"),
        )
    )
    return releases.join(silver_stats, _ATTEMPT_KEYS, "left").fillna({"silver_rows": 0})
