"""Raw responses to bronze: land one payload per run, rejecting HTTP errors and malformed JSON."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    from_json,
    greatest,
    json_array_length,
    lit,
    when,
)
from pyspark.sql.types import StructType

from velolake.functions.parsing import STRICT_JSON_OPTIONS, is_json
from velolake.operators.joins import broadcast_if_small
from velolake.operators.latest import latest_per_key
from velolake.session import materialize, validate_required_args, run_concurrently
from velolake.sources import bronze, schemas
from velolake.sources.dated import DatedTable, collect_distinct_dates
from velolake.sources.feeds import BIKE, FEEDS, WEATHER, Feed

ACCEPTED = "accepted"
HTTP_ERROR = "http_error"
NOT_JSON = "not_json"
FIRST_ERROR_STATUS = 400


def attempt_verdict() -> Column:
    """Classify attempts as ``accepted``, ``not_json`` or ``http_error`` (including no response)."""
    payload_verdict = when(is_json(col("payload")), ACCEPTED).otherwise(NOT_JSON)
    return when(col("status") < FIRST_ERROR_STATUS, payload_verdict).otherwise(
        HTTP_ERROR
    )


def land_feed(polls: DataFrame, lake_root: str, feed: Feed) -> DataFrame:
    """Write each run's latest valid payload to bronze; return every attempt with its ``verdict``.

    The write is idempotent, and a later failure never removes landed data. Payloads are parsed
    once, and deduplication runs on metadata so that only the selected payloads are shuffled.
    """
    validate_required_args(lake_root=lake_root)
    attempts = materialize(
        polls.withColumn("verdict", attempt_verdict()).drop("payload")
    )
    accepted = attempts.filter(col("verdict") == ACCEPTED)
    latest_poll_ids = latest_per_key(
        accepted, bronze.RUN_KEY, bronze.ATTEMPT_ORDER_COLUMNS
    ).select("poll_id")
    runs = polls.join(broadcast_if_small(latest_poll_ids), "poll_id", "left_semi")
    bronze.write_runs(runs, feed.bronze_path(lake_root))
    return attempts


def build_landing_report(attempts: DataFrame, lake_root: str, feed: Feed) -> DataFrame:
    """Report each attempt's outcome, with a check value read back from its landed payload.

    The check value is the length of a station list, or the epoch time of a weather reading.
    """
    payload = col("payload")
    check_name, check_value = {
        BIKE: ("station_count", json_array_length(payload)),
        WEATHER: (
            "reading_epoch",
            from_json(payload, "dt bigint", STRICT_JSON_OPTIONS)["dt"],
        ),
    }[feed]
    partition_paths = bronze.list_partition_paths(attempts, feed.bronze_path(lake_root))
    landed = bronze.read_runs(attempts.sparkSession, partition_paths).select(
        "poll_id", lit(True).alias("is_landed"), check_value.alias(check_name)
    )
    outcome = (
        when(col("verdict") != ACCEPTED, col("verdict"))
        .when(col("is_landed"), "landed")
        .otherwise("superseded")
    )
    return (
        attempts.join(landed, "poll_id", "left")
        .withColumns(bronze.run_partition_columns())
        .select(
            "poll_id",
            "district_id",
            "ingest_date",
            "run_id",
            outcome.alias("outcome"),
            check_name,
        )
    )


def land_feeds(polls: Mapping[Feed, DataFrame], lake_root: str) -> DataFrame:
    """Land the feeds concurrently and return their attempts with a ``feed`` column.

    If one feed fails, the other still lands before the error is raised.
    """
    spark = next(iter(polls.values())).sparkSession
    jobs = {
        feed.name: partial(land_feed, df, lake_root, feed) for feed, df in polls.items()
    }
    attempts_by_feed = run_concurrently(spark, jobs)
    labeled_attempts = (
        df.withColumn("feed", lit(name)) for name, df in attempts_by_feed.items()
    )
    return reduce(DataFrame.unionByName, labeled_attempts)


def ingest(
    bike_polls: DataFrame, weather_polls: DataFrame, lake_root: str
) -> DataFrame:
    """Run the hourly ingestion: land both feeds and record which runs are ready for silver.

    Attempts are logged in ``control/attempts``, so a run whose feeds arrive in different calls is
    marked ready by the later call. Returns ``control/runs`` for the dates of these polls.
    """
    validate_required_args(
        bike_polls=bike_polls, weather_polls=weather_polls, lake_root=lake_root
    )
    spark = bike_polls.sparkSession
    attempts = land_feeds({BIKE: bike_polls, WEATHER: weather_polls}, lake_root)
    dates = collect_distinct_dates(attempts, "run_ts")

    log_table = attempt_log(spark, lake_root)
    log_table.append(attempts)

    readiness = compute_run_readiness(log_table.read(dates).distinct())
    runs_table = DatedTable(
        spark, f"{lake_root}/control/runs", readiness.schema, "run_ts"
    )
    runs_table.replace_dates(readiness)
    return runs_table.read(dates)


def attempt_log(spark: SparkSession, lake_root: str) -> DatedTable:
    """Return the log table: a row per attempt and ``ingest`` call, with ``verdict`` and ``feed``."""
    metadata_fields = [
        field for field in StructType.fromDDL(schemas.POLLS) if field.name != "payload"
    ]
    schema = StructType(metadata_fields).add("verdict", "string").add("feed", "string")
    return DatedTable(spark, f"{lake_root}/control/attempts", schema, "run_ts")


def compute_run_readiness(attempts: DataFrame) -> DataFrame:
    """Compute each run's attempt count per feed and the time, if any, by which both had landed."""
    aggregations = []
    for feed in FEEDS:
        matches_feed = col("feed") == feed.name
        accepted_at = when(
            matches_feed & (col("verdict") == ACCEPTED), col("fetched_at")
        )
        aggregations.append(count_if(matches_feed).alias(f"{feed.name}_attempts"))
        aggregations.append(F.min(accepted_at).alias(f"{feed.name}_at"))
    bike_accepted_at = col("bike_at")
    weather_accepted_at = col("weather_at")
    both_landed = bike_accepted_at.isNotNull() & weather_accepted_at.isNotNull()
    return (
        attempts.groupBy(*bronze.RUN_KEY)
        .agg(*aggregations)
        .select(
            *bronze.RUN_KEY,
            "bike_attempts",
            "weather_attempts",
            bike_accepted_at.isNotNull().alias("bike_landed"),
            weather_accepted_at.isNotNull().alias("weather_landed"),
            both_landed.alias("triggers_silver"),
            when(both_landed, greatest(bike_accepted_at, weather_accepted_at)).alias(
                "ready_at"
            ),
        )
    )
