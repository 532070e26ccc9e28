"""Check that failed rebuilds preserve existing tables and that batch and streaming loads agree."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col

from tests.support.compare import collect_sorted_rows
from tests.support.tables import (
    PROCESSING_TIME,
    at,
    append_data_file,
    make_df,
    make_poll,
    make_reading,
    make_station_payload,
    weather,
    weather_document,
)
from velolake.plans import gold, landing, loads, maintenance, silver
from velolake.plans.refresh import refresh_lake
from velolake.sources import bronze
from velolake.sources.extract import Extract
from velolake.sources.feeds import BIKE, WEATHER
from velolake.sources.silver_tables import SilverTable
from velolake.sources.warehouse import DIM_STATION, FACT, Warehouse
from velolake.streaming import layers
from velolake.streaming.runner import await_streams

STATIONS = "station_readings"


def polls(spark, poll_number, **bikes):
    return (
        make_df(
            spark, "bike_polls", [make_poll(poll_number, make_station_payload(**bikes))]
        ),
        make_df(spark, "weather_polls", [make_poll(poll_number, weather_document())]),
    )


def inject_failure(df):
    return df.filter(assert_true(col("station_id") != "B", "lost the disk").isNull())


def test_failed_silver_write_preserves_data_for_next_gold_rebuild(spark, tmp_path):
    root = str(tmp_path)
    refresh_lake(*polls(spark, 1, A=1, B=2), root, "kept_silver", PROCESSING_TIME)
    table = SilverTable(spark, root, BIKE)
    with pytest.raises(Exception, match="lost the disk"):
        table.replace(inject_failure(table.read()))
    assert collect_sorted_rows(silver.read_silver(spark, root, BIKE), "nb_bikes") == [
        (1,),
        (2,),
    ]
    assert (
        gold.rebuild_gold(spark, root, "kept_silver", PROCESSING_TIME)
        .read(FACT)
        .count()
        == 2
    )


def test_gold_rebuild_rejects_incomplete_silver_write(spark, tmp_path):
    root = str(tmp_path)
    failing_df = inject_failure(make_df(spark, STATIONS, [make_reading("B", 1, 1)]))
    with pytest.raises(Exception, match="lost the disk"):
        SilverTable(spark, root, BIKE).replace(failing_df)
    with pytest.raises(FileNotFoundError, match="No finished silver"):
        gold.rebuild_gold(spark, root, "refused", PROCESSING_TIME)
    with pytest.raises(Exception, match="lost the disk"):
        failing_df.write.parquet(f"{root}/elsewhere")
    with pytest.raises(FileNotFoundError, match="did not finish"):
        gold.rebuild_gold(
            spark, root, "refused", PROCESSING_TIME, {BIKE: f"{root}/elsewhere"}
        )


def test_partial_load_failure_publishes_no_tables_and_retry_succeeds(spark, tmp_path):
    warehouse = refresh_lake(
        *polls(spark, 1, A=1), str(tmp_path), "kept_star", PROCESSING_TIME
    )
    landing.land_feed(polls(spark, 2, A=5, B=6)[0], str(tmp_path), BIKE)
    silver.rebuild_silver(spark, str(tmp_path), PROCESSING_TIME)
    star_tables = gold.build_star_from_silver(warehouse, PROCESSING_TIME)
    with pytest.raises(ExceptionGroup, match=FACT):
        warehouse.publish({**star_tables, FACT: inject_failure(star_tables[FACT])})
    for name in (FACT, DIM_STATION):
        assert (
            warehouse.read(name).count()
            == spark.table(f"kept_star.{name}").count()
            == 1
        )

    spark.sql("DROP NAMESPACE kept_star CASCADE")
    assert collect_sorted_rows(loads.load_with_report(warehouse, PROCESSING_TIME)) == [
        ("dim_station", None, 1, 2, 1, 0),
        ("dim_weather", at(0).date(), 1, 1, 0, 0),
        ("fact_station_status", at(0).date(), 1, 2, 1, 1),
    ]


def test_merge_interrupted_during_swap_is_recovered_by_next_merge(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path), "half_merged")
    history_df = make_df(spark, STATIONS, [make_reading("A", 1, 1)])
    warehouse.publish(
        {FACT: gold.build_stored_table(FACT, history_df, PROCESSING_TIME)}
    )

    def fail_during_swap(*_):
        next(Path(warehouse.path(FACT)).rglob("part-*")).unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "update", fail_during_swap)
        maintenance.merge_backlog(
            warehouse,
            make_df(spark, STATIONS, [make_reading("B", 2, 2)]),
            PROCESSING_TIME,
        )
    maintenance.merge_backlog(warehouse, make_df(spark, STATIONS, []), PROCESSING_TIME)
    assert collect_sorted_rows(warehouse.read(FACT), "station_id") == [("A",), ("B",)]


def test_interleaved_batch_and_streaming_writes_keep_highest_precedence_rows(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), "alternating")
    input_dir = tmp_path / "inbox"

    def run_streaming_upsert(*rows):
        append_data_file(input_dir, STATIONS, rows)
        readings_df = Extract(spark, str(input_dir)).silver_stream(BIKE)
        await_streams(*layers.upsert_stations(readings_df, warehouse, PROCESSING_TIME))

    history_df = make_df(
        spark,
        STATIONS,
        [make_reading("A", 50.5, 9, docks=24), make_reading("B", 50.5, 2)],
    )
    weather_df = make_df(spark, "weather_readings", [weather(1)])
    warehouse.publish(gold.build_star_tables(history_df, weather_df, PROCESSING_TIME))
    run_streaming_upsert(
        make_reading("A", 50.5, 2),
        make_reading("A", 1, 1),
        make_reading("B", 50.5, 3, docks=30),
    )
    maintenance.merge_backlog(
        warehouse,
        make_df(spark, STATIONS, [make_reading("A", 49.5, 8)]),
        PROCESSING_TIME,
    )
    run_streaming_upsert(make_reading("A", 49.5, 4), make_reading("A", 50.5, 5))
    assert collect_sorted_rows(
        warehouse.read(FACT), "station_id", "join_hour", "total_bikes"
    ) == [
        ("A", at(1), 1),
        ("A", at(49), 8),
        ("A", at(50), 9),
        ("B", at(50), 3),
    ]
    assert collect_sorted_rows(warehouse.read(DIM_STATION), "total_docks") == [
        (24,),
        (30,),
    ]


def test_reports_read_latest_silver_from_batch_or_streaming_write(spark, tmp_path):
    root = str(tmp_path)
    warehouse = Warehouse(spark, root, "corrected")
    lake = Extract(spark, root)
    landing.ingest(*polls(spark, 1, A=9), root)
    layers.run_incremental_load(warehouse, PROCESSING_TIME)
    assert collect_sorted_rows(lake.silver(BIKE), "nb_bikes") == [(9,)]

    refresh_lake(*polls(spark, 2, A=3), root, "corrected", PROCESSING_TIME)
    assert collect_sorted_rows(lake.silver(BIKE), "nb_bikes") == [(3,)]

    new_polls_df = make_df(
        spark,
        "bike_polls",
        [make_poll(3, make_station_payload(8.5, A=4), run_ts=at(9))],
    )
    landing.land_feed(new_polls_df, root, BIKE)
    layers.run_incremental_load(warehouse, PROCESSING_TIME)
    assert collect_sorted_rows(lake.silver(BIKE), "nb_bikes") == [(3,), (4,)]
    assert collect_sorted_rows(warehouse.read(FACT), "total_bikes") == [(3,), (4,)]


@pytest.mark.parametrize("place", [0, 1, 2])
@pytest.mark.parametrize("stray", ["x", 7, [1]])
def test_malformed_property_does_not_affect_other_array_elements(spark, place, stray):
    (station,) = json.loads(make_station_payload(A=4))
    station["additionalProperties"].insert(place, stray)
    polls_df = make_df(
        spark, "bike_polls", [make_poll(1, json.dumps([station], sort_keys=True))]
    )
    flattened_df = silver.flatten_stations(bronze.parse_records(polls_df, BIKE))
    actual = collect_sorted_rows(
        flattened_df, "station_id", "nb_bikes", "nb_docks", "observation_time"
    )
    assert actual == [("A", 4, 20, at(7.5))]


def test_malformed_weather_condition_does_not_affect_other_array_elements(spark):
    condition_arrays = ['[{"main":"Rain"},7]', '[7,{"main":"Rain"}]']
    poll_rows = [
        make_poll(n, f'{{"weather":{entries},"name":"{n}"}}')
        for n, entries in enumerate(condition_arrays)
    ]
    records_df = bronze.parse_records(
        make_df(spark, "weather_polls", poll_rows), WEATHER
    )
    flattened_df = silver.flatten_weather(records_df)
    assert collect_sorted_rows(flattened_df, "city", "weather_condition") == [
        ("0", "Rain"),
        ("1", None),
    ]
