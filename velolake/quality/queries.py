"""Data quality checks, run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from velolake.plans.hourly import History
from velolake.quality import drift, feeds, mending, repair, star, validation
from velolake.session import new_scratch_path
from velolake.sources import files
from velolake.sources.extract import Extract
from velolake.sources.feeds import BIKE, WEATHER


def missed_poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hour ranges with no accepted poll, per feed and district."""
    data = Extract(spark, data_dir)
    return feeds.find_poll_gaps(data.polls(BIKE), data.polls(WEATHER))


def poll_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first-try successes, retry successes and failed runs per feed and date."""
    data = Extract(spark, data_dir)
    return feeds.summarize_poll_outcomes(data.polls(BIKE), data.polls(WEATHER))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List payload fields and types, with the first and last run in which each appears."""
    data = Extract(spark, data_dir)
    return drift.profile_payload_fields(data.polls(BIKE), data.polls(WEATHER))


def property_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each station property key: frequency, duplicates and value statistics."""
    return feeds.profile_property_keys(Extract(spark, data_dir).bronze(BIKE))


def feed_freshness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily quantiles of the lag between observation and load, per feed."""
    data = Extract(spark, data_dir)
    return feeds.compute_freshness(data.silver(BIKE), data.silver(WEATHER))


def terminal_clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terminals whose clock runs ahead or was reset, and flag ongoing faults."""
    return feeds.detect_clock_faults(Extract(spark, data_dir).silver(BIKE))


def chatty_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terminals that sent 2% or more of a day's rows."""
    return feeds.find_heavy_hitters(Extract(spark, data_dir).silver(BIKE))


def validate_station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the station history and return the quarantined rows."""
    readings = Extract(spark, data_dir).silver(BIKE)
    return validation.validate_stations(
        readings, new_scratch_path(spark, "validated")
    ).quarantine


def validate_weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the weather history and return the quarantined rows."""
    readings = Extract(spark, data_dir).silver(WEATHER)
    return validation.validate_weather(
        readings, new_scratch_path(spark, "validated")
    ).quarantine


def repair_station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the station history with missing IDs, attributes and counts imputed."""
    repaired = mending.mend_readings(Extract(spark, data_dir).silver(BIKE))
    return files.replace_parquet(repaired, new_scratch_path(spark, "repaired_readings"))


def consensus_hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weather readings by hour, normalizing units and interpolating short gaps."""
    return repair.build_consensus_weather(Extract(spark, data_dir).silver(WEATHER))


def star_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's gaps, null observation times and hours without weather."""
    data = Extract(spark, data_dir)
    return star.compute_coverage(data.silver(BIKE), data.silver(WEATHER))


def hourly_survivor_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station-hours whose bike count depends on which row survives deduplication."""
    return star.find_deduplication_conflicts(Extract(spark, data_dir).silver(BIKE))


def stuck_counter_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partially filled stations whose bike count was unchanged for a day or longer."""
    return star.find_stuck_counters(History(spark, data_dir).hours)
