"""Feed health checks: missed polls, property drift, freshness and heavy-hitter terminals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    length,
    lit,
    percentile_approx,
    when,
)

from velolake.functions.aggregates import sum_where
from velolake.functions.parsing import all_not_null
from velolake.functions.times import (
    date_of,
    hour_bucket,
    hours_between,
    next_hour,
    add_hours,
    seconds_between,
)
from velolake.operators.joins import lookup_join
from velolake.plans.landing import ACCEPTED, HTTP_ERROR, NOT_JSON, attempt_verdict
from velolake.quality.validation import station_rules
from velolake.sources.feeds import BIKE, FEEDS, WEATHER

LATE_AFTER_SECONDS = 86_400
LAG_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}


def union_feeds(
    bike: DataFrame, weather: DataFrame, *columns: Column | str
) -> DataFrame:
    """Union ``columns`` from both feeds, adding a ``feed`` column that identifies the source."""
    return bike.select(lit(BIKE.name).alias("feed"), *columns).unionByName(
        weather.select(lit(WEATHER.name).alias("feed"), *columns)
    )


def find_poll_gaps(bike_polls: DataFrame, weather_polls: DataFrame) -> DataFrame:
    """Find hour ranges with no accepted poll per feed and district, with failed attempt counts.

    Every district is expected in both feeds from the first to the last hour polled overall.
    Gaps are computed between consecutive covered hours, so no time spine is needed. A sentinel
    covered hour just past the end of the range closes any trailing gaps.
    """
    run_ts, hour = col("run_ts"), col("hour")
    polls = union_feeds(
        bike_polls, weather_polls, "district_id", "run_ts", "status", "payload"
    )
    first_hour = (
        polls.agg(F.min(run_ts).alias("run_ts")).select(hour_bucket(run_ts)).scalar()
    )
    sentinel_hour = (
        polls.agg(F.max(run_ts).alias("run_ts")).select(next_hour(run_ts)).scalar()
    )

    hourly_polls = (
        polls.withColumns(
            {"hour": hour_bucket(run_ts), "covered": attempt_verdict() == ACCEPTED}
        )
        .groupBy("feed", "district_id", "hour")
        .agg(F.max("covered").alias("covered"), count("*").alias("attempts"))
    )
    sentinels = (
        polls.select("district_id")
        .distinct()
        .withColumn("feed", explode(lit([feed.name for feed in FEEDS])))
        .withColumns({"hour": sentinel_hour, "covered": lit(True), "attempts": lit(0)})
    )

    district_window = Window.partitionBy("feed", "district_id")
    next_covered_hour = F.min(when(col("covered"), hour)).over(
        district_window.orderBy(hour.desc())
    )
    prev_covered_hour = F.lag("gap_end").over(district_window.orderBy("gap_end"))
    return (
        hourly_polls.unionByName(sentinels)
        .withColumn("gap_end", next_covered_hour)
        .groupBy("feed", "district_id", "gap_end")
        .agg(F.sum(when(col("covered"), 0).otherwise(col("attempts"))).alias("failed"))
        .withColumn("gap_start", coalesce(add_hours(prev_covered_hour, 1), first_hour))
        .select(
            "feed",
            "district_id",
            "gap_start",
            hours_between(col("gap_start"), col("gap_end")).alias("missing_hours"),
            col("failed").alias("failed_attempts"),
        )
        .filter("missing_hours > 0")
    )


def summarize_poll_outcomes(
    bike_polls: DataFrame, weather_polls: DataFrame
) -> DataFrame:
    """Summarize first-try successes, retry successes, failed runs and latency per feed and date.

    Shows how effective retries are, and whether failures are HTTP errors or malformed payloads.
    """
    outcome = col("verdict")
    landed_at = col("landed_at")
    first_attempt_at = col("tried_at")
    latency = seconds_between(col("run_ts"), landed_at)
    columns = (
        "district_id",
        "run_ts",
        "fetched_at",
        attempt_verdict().alias("verdict"),
    )
    return (
        union_feeds(bike_polls, weather_polls, *columns)
        .groupBy("feed", "district_id", "run_ts")
        .agg(
            count_if(outcome == HTTP_ERROR).alias("http_errors"),
            count_if(outcome == NOT_JSON).alias("broken_bodies"),
            F.min("fetched_at").alias("tried_at"),
            F.min(when(outcome == ACCEPTED, col("fetched_at"))).alias("landed_at"),
        )
        .groupBy("feed", date_of(col("run_ts")).alias("run_date"))
        .agg(
            count("*").alias("runs"),
            count_if(landed_at == first_attempt_at).alias("first_try_runs"),
            count_if(landed_at > first_attempt_at).alias("retried_runs"),
            count_if(landed_at.isNull()).alias("lost_runs"),
            F.sum("http_errors").alias("http_errors"),
            F.sum("broken_bodies").alias("broken_bodies"),
            avg(latency).alias("mean_wait_seconds"),
            F.max(latency).alias("longest_wait_seconds"),
        )
    )


def profile_property_keys(records: DataFrame) -> DataFrame:
    """Profile each station property key: frequency, duplicates and value statistics.

    Records share a few key lists and stations repeat the same values, so both are pre-aggregated
    and each distinct combination is evaluated once.
    """
    frequency, value = col("count"), col("value")
    entry_stats = (
        records.select("id", explode("additionalproperties").alias("entry"))
        .filter(all_not_null("entry"))
        .groupBy("entry.key", "id", "entry.value")
        .count()
        .groupBy("key")
        .agg(
            F.sum(frequency).alias("entries"),
            count_distinct("id").alias("stations"),
            sum_where(value.isNull(), frequency).alias("null_values"),
            sum_where(value.rlike(r"\A[0-9]+\z"), frequency).alias("digit_values"),
            count_distinct(value).alias("distinct_values"),
            F.max(length(value)).alias("longest_value"),
        )
    )
    key_count = array_size(
        F.filter("keys", lambda key: key.eqNullSafe(col("property_key")))
    )
    record_stats = (
        records.groupBy(array_compact("additionalproperties")["key"].alias("keys"))
        .count()
        .withColumn("property_key", explode(array_distinct("keys")))
        .groupBy("property_key")
        .agg(
            F.sum(frequency).alias("records"),
            sum_where(key_count > 1, frequency).alias("repeating"),
        )
    )
    return record_stats.join(
        entry_stats, col("property_key").eqNullSafe(col("key"))
    ).select(
        "property_key",
        "entries",
        "records",
        col("repeating").alias("repeating_records"),
        *entry_stats.drop("key", "entries").columns,
    )


def compute_freshness(
    station_readings: DataFrame, weather_readings: DataFrame
) -> DataFrame:
    """Summarize the lag from observation to silver load, per feed and load date.

    Quantiles are approximated with mergeable summaries and have a rank error of at most 0.01%.
    """
    lag = col("lag")
    timestamps = union_feeds(
        station_readings, weather_readings, "observation_time", "processed_at"
    )
    return (
        timestamps.filter(all_not_null("observation_time"))
        .withColumn(
            "lag", seconds_between(col("observation_time"), col("processed_at"))
        )
        .groupBy("feed", date_of(col("processed_at")).alias("load_date"))
        .agg(
            count("*").alias("readings"),
            count_if(lag < 0).alias("future_readings"),
            count_if(lag > LATE_AFTER_SECONDS).alias("late_readings"),
            percentile_approx(lag, list(LAG_QUANTILES.values()), 10_000).alias(
                "quantiles"
            ),
        )
        .withColumns(
            {name: col("quantiles")[i] for i, name in enumerate(LAG_QUANTILES)}
        )
        .drop("quantiles")
    )


def detect_clock_faults(readings: DataFrame) -> DataFrame:
    """Find terminals whose clock is ``ahead`` of load time or was ``reset`` to the distant past.

    Affected rows fall into the wrong hours of the fact table. ``is_ongoing`` is true if the fault
    appears in the latest load containing a timestamped row for the station.
    """
    rules = station_rules()
    processed_at = col("processed_at")
    fault = when(rules["future_time"], "ahead").when(rules["ancient_time"], "reset")
    offset = seconds_between(processed_at, col("observation_time"))
    station_window = Window.partitionBy("station_id")
    return (
        readings.filter(all_not_null("station_id", "observation_time"))
        .groupBy("station_id", fault.alias("fault"))
        .agg(
            count("*").alias("readings"),
            F.min(processed_at).alias("first_load"),
            F.max(processed_at).alias("last_load"),
            F.max(when(fault.isNotNull(), F.abs(offset))).alias(
                "largest_offset_seconds"
            ),
        )
        .withColumn(
            "reading_share", col("readings") / F.sum("readings").over(station_window)
        )
        .withColumn(
            "is_ongoing", col("last_load") == F.max("last_load").over(station_window)
        )
        .filter("fault IS NOT NULL")
    )


def find_heavy_hitters(readings: DataFrame, threshold_pct: int = 2) -> DataFrame:
    """Find stations that account for at least ``threshold_pct`` percent of a load date's rows.

    Counts are exact: map-side aggregation already reduces the hottest keys the most.
    """
    station_counts = (
        readings.filter(all_not_null("station_id", "processed_at"))
        .groupBy(date_of(col("processed_at")).alias("load_date"), "station_id")
        .agg(count("*").alias("estimated_rows"))
    )
    daily_totals = station_counts.groupBy("load_date").agg(
        F.sum("estimated_rows").alias("day_rows")
    )
    return (
        lookup_join(station_counts, daily_totals, "load_date")
        .filter(col("estimated_rows") * 100 >= col("day_rows") * threshold_pct)
        .select("load_date", "station_id", "day_rows", "estimated_rows")
    )
