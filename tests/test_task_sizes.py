"""Check that the fact table is shuffled once and that task count, not size, grows with input."""

import random
import re
from collections import Counter
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id, to_date

from tests.support import tables
from tests.support.compare import assert_matches_sql_definition, assert_same_rows
from tests.support.tables import make_reading, weather
from tests.test_footprint import (
    NAME_BYTES,
    QUERIES,
    measure_shuffle_bytes,
    get_shuffle_file_sizes,
)
from velolake.operators import locality
from velolake.plans import gold
from velolake.plans.hourly import History, publish_hours, with_flow
from velolake.plans.trial import RUN_CLOCK
from velolake.sources import files, schemas
from velolake.sources.warehouse import FACT, Warehouse
from velolake.streaming import layers
from velolake.streaming.runner import await_streams

STATIONS, DAYS = 60, 12


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write synthetic hourly readings in random order, some with a null station ID or timestamp."""
    rng = random.Random(5)
    station_ids = [None, *map(str, range(STATIONS - 1))]
    hours = range(24 * DAYS)
    station_rows = [
        make_reading(station_id, hour + rng.random() * 0.9, rng.randrange(30), 30)
        for station_id, hour in product(station_ids, hours)
    ]
    station_rows += [
        make_reading(station_id, None, bikes)
        for station_id, bikes in product(station_ids, range(3))
    ]
    rng.shuffle(station_rows)
    weather_rows = [weather(hour, rng.choice(["Clear", "Rain"])) for hour in hours]
    path = tmp_path_factory.mktemp("polls")
    return tables.write(
        path, station_readings=station_rows, weather_readings=weather_rows
    )


def assert_hours_shuffled_once(spark, folder: str, query_name: str) -> None:
    """Assert that the query is correct and shuffles under 1.3x the bytes of hourly deduplication."""
    baseline_bytes = measure_shuffle_bytes(
        spark, lambda: QUERIES["dedup_station_hourly"](spark, folder)
    )
    files_before = get_shuffle_file_sizes(spark)
    result_df = QUERIES[query_name](spark, folder)
    shuffle_bytes = sum(
        size
        for path, size in get_shuffle_file_sizes(spark).items()
        if path not in files_before
    )
    assert shuffle_bytes < 1.3 * baseline_bytes
    assert_matches_sql_definition(result_df, query_name, folder)


@pytest.mark.parametrize("name", ["silver_to_gold", "publish_gold_tables"])
def test_gold_job_shuffles_fact_table_once(spark, folder, name):
    assert_hours_shuffled_once(spark, folder, name)


def test_small_date_partition_writes_one_file_with_stored_columns(
    spark, folder, tmp_path
):
    readings_df = History(spark, folder).readings
    warehouse = Warehouse(spark, str(tmp_path), "dealt")
    warehouse.publish({FACT: gold.build_table_for_write(FACT, readings_df, RUN_CLOCK)})
    output_files = list(Path(warehouse.path(FACT)).glob("*/*.parquet"))
    assert list(Counter(path.parent for path in output_files).values()) == [1] * (
        DAYS + 1
    )
    assert (
        pq.read_schema(output_files[0]).names
        == gold.build_stored_table(FACT, readings_df).columns
    )


def test_large_date_partition_is_split_by_station(spark, folder):
    readings_df = History(spark, folder).readings
    partitioned_df = locality.with_date_task(
        readings_df, "station_id", "observation_time", task_rows=1_000
    )
    hourly_df = gold.latest_per_station_hour(partitioned_df).withColumn(
        "lies_in", spark_partition_id()
    )
    hourly_df = hourly_df.localCheckpoint()
    partition_counts = (
        hourly_df.groupBy("lies_in", to_date("join_hour")).count().collect()
    )
    assert sorted(partition_id for partition_id, _, _ in partition_counts) == list(
        range(2 * DAYS + 1)
    )
    assert max(row_count for _, _, row_count in partition_counts) <= 1_000
    assert_same_rows(
        hourly_df.drop(locality.TASK_ID, "lies_in"),
        gold.latest_per_station_hour(readings_df),
    )


def test_incremental_upsert_does_not_shuffle_station_name_for_every_hour(
    spark, tmp_path
):
    session = spark.newSession()
    rng = random.Random(6)
    session.conf.set("spark.sql.shuffle.partitions", "48")
    # Use long, random names so that they compress poorly.
    station_names = [rng.randbytes(NAME_BYTES // 2).hex() for _ in range(20)]
    silver_path = f"{tmp_path}/silver"
    warehouse = Warehouse(session, str(tmp_path), "merged")

    def upsert(hour_offset: float):
        rows = [
            make_reading(
                f"s{n}", hour + hour_offset, rng.randrange(7), station_name=name
            )
            for (n, name), hour in product(enumerate(station_names), range(48))
        ]
        tables.make_df(session, "station_readings", rows).coalesce(1).write.parquet(
            silver_path, "append"
        )
        stream = files.stream_parquet(session, silver_path, schemas.SILVER_BIKE)
        await_streams(*layers.upsert_stations(stream, warehouse, RUN_CLOCK))
        return warehouse.read(FACT)

    upsert(0.25)
    assert (
        measure_shuffle_bytes(spark, lambda: upsert(0.5))
        < len(station_names) * 48 * NAME_BYTES
    )
    rebuilt_df = gold.build_station_fact(session.read.parquet(silver_path), RUN_CLOCK)
    assert_same_rows(warehouse.read(FACT), rebuilt_df)


def test_standalone_fact_table_is_shuffled_once(spark, folder):
    assert_hours_shuffled_once(spark, folder, "fact_station_status")


@pytest.fixture
def narrow_session(spark, folder, monkeypatch):
    """Return a session with two shuffle partitions, capping task size at a tenth of the readings."""
    file_bytes = Path(folder, "station_readings.parquet").stat().st_size
    monkeypatch.setattr(
        locality, "TASK_FILE_BYTES", file_bytes // 10 + 1, raising=False
    )
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


def test_dedup_partition_count_scales_with_input_size(narrow_session, folder):
    hourly_df = QUERIES["dedup_station_hourly"](narrow_session, folder)
    partition_sizes = [
        size for _, size in hourly_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 10 and max(partition_sizes) < 0.2 * sum(
        partition_sizes
    )
    assert_matches_sql_definition(hourly_df, "dedup_station_hourly", folder)


def test_station_window_partition_count_scales_with_input_size(
    narrow_session, folder, capsys, monkeypatch
):
    # Checkpointing would truncate the lineage and hide the start of the plan.
    monkeypatch.setattr("velolake.analytics.ebikes.materialize", lambda df: df)
    result_df = QUERIES["ebike_weather_resilience"](narrow_session, folder)
    result_df.explain()
    plan = capsys.readouterr().out
    assert re.findall(r"Exchange hashpartitioning\(station_id.*?(\d+)\)", plan) == [
        "10",
        "10",
    ]
    assert_matches_sql_definition(result_df, "ebike_weather_resilience", folder)


def test_large_bucketed_hourly_table_needs_no_shuffle(
    narrow_session, folder, tmp_path, capsys
):
    warehouse = Warehouse(narrow_session, str(tmp_path), "many_bucketed")
    with_flow(
        publish_hours(History(narrow_session, folder).readings, warehouse)
    ).explain()
    assert "Exchange" not in capsys.readouterr().out
