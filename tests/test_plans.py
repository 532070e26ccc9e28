"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, repeat

from tests.support.compare import assert_same_rows, list_data_files
from velolake.analytics import usage
from velolake.catalog import get_named_queries
from velolake.operators.joins import broadcast_if_small, lookup_join
from velolake.plans import hourly
from velolake.session import (
    materialize,
    get_shared_dir,
    get_shuffle_partitions,
    repartition_by_keys,
)
from velolake.sources.warehouse import Warehouse

QUERIES = get_named_queries()


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def without_broadcasts(spark):
    """Return a session with auto-broadcast off and low AQE thresholds to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.shuffle.partitions", "64")
    return session


@pytest.mark.parametrize("name", ["silver_bike", "silver_weather"])
def test_flattening_has_no_shuffle_or_python_udf(spark, sample_folder, plan_of, name):
    assert not re.search(
        "Exchange|Python|Pandas", plan_of(QUERIES[name](spark, sample_folder))
    )


@pytest.mark.parametrize(
    "name", ["dedup_station", "dedup_station_hourly", "dedup_weather_hourly"]
)
def test_partial_deduplication_precedes_single_shuffle(
    spark, sample_folder, plan_of, name
):
    _, pre_shuffle_plan = plan_of(QUERIES[name](spark, sample_folder)).split("Exchange")
    uses_arrow = name == "dedup_station_hourly"
    pattern = (
        "MapInArrow _latest_of_block" if uses_arrow else "WindowGroupLimit.*Partial"
    )
    assert re.search(pattern, pre_shuffle_plan)


@pytest.mark.parametrize(
    "name",
    [
        "station_daily_summary",
        "stress_episodes",
        "lost_hires_estimate",
        "turnover_anomalies",
        "station_resize_effects",
        "stress_chance_by_fill_level",
    ],
)
def test_station_reports_shuffle_once_by_hour_and_once_by_station(
    spark, sample_folder, plan_of, name
):
    assert plan_of(QUERIES[name](spark, sample_folder)).count("Exchange") == 2


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_folder, plan_of):
    plan = plan_of(QUERIES["terminal_clock_faults"](spark, sample_folder), "formatted")
    assert re.search(r"PushedFilters: .*IsNotNull\(station_id\)", plan)
    (read_schema,) = re.findall("ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "station_id",
        "observation_time",
        "processed_at",
    ]


def test_reports_on_bucketed_hourly_table_avoid_shuffle(
    spark, sample_folder, tmp_path, plan_of
):
    history = hourly.History(spark, sample_folder)
    hourly_df = hourly.publish_hours(
        history.readings, Warehouse(spark, str(tmp_path), "bucketed")
    )
    assert "Exchange" not in plan_of(usage.daily_summary(hourly_df))
    assert_same_rows(usage.daily_summary(hourly_df), usage.daily_summary(history.hours))


def test_table_is_broadcast_only_within_size_threshold(without_broadcasts, plan_of):
    df = without_broadcasts.range(10)
    lookup_df = df.withColumn("text", repeat(lit("x"), 1_000))
    assert "Broadcast" in plan_of(df.join(broadcast_if_small(lookup_df, 20_000), "id"))
    assert "Broadcast" not in plan_of(
        df.join(broadcast_if_small(lookup_df, 5_000), "id")
    )


def test_non_broadcast_lookup_join_splits_skewed_partition(without_broadcasts, plan_of):
    ids_df = without_broadcasts.range(300_000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), "key", "left")
    totals_df = joined_df.agg(F.sum("count"), F.max("value"))
    assert totals_df.collect()[0][0] == 100_000**2 + 200_000
    assert "skew=true" in plan_of(totals_df)


def test_repartition_by_keys_uses_configured_shuffle_partitions(spark):
    assert repartition_by_keys(
        spark.range(99), "id"
    ).rdd.getNumPartitions() == get_shuffle_partitions(spark)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    shared_dir = get_shared_dir(spark)
    assert shared_dir == spark.conf.get("spark.checkpoint.dir")
    files_before = list_data_files(shared_dir)
    materialized_df = materialize(spark.range(5))
    assert list_data_files(shared_dir) - files_before and materialized_df.count() == 5
