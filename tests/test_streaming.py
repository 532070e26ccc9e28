"""Streaming job tests covering incremental input, restarts between batches and batch replay."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.compare import (
    assert_matches_sql_definition,
    assert_same_rows,
    list_data_files,
    collect_sorted_rows,
)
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
from velolake.plans import gold, landing, silver
from velolake.sources import files
from velolake.sources.dated import DatedTable
from velolake.sources.extract import Extract
from velolake.sources.feeds import BIKE, WEATHER
from velolake.sources.warehouse import DIM_STATION, DIM_WEATHER, FACT, Warehouse
from velolake.streaming import layers, live, timelines
from velolake.streaming.runner import await_streams

STATIONS = "station_readings"
REPORTS = "weather_readings"


class Deployment:
    """Isolated test directories. Each job method runs its stream to completion and reads the output."""

    def __init__(self, spark, root: Path):
        self.spark = spark
        self.root = root
        self.inbox = root / "inbox"
        self.data = Extract(spark, str(self.inbox))
        self.path = str(root / "table")
        self.checkpoint = str(root / "checkpoint")
        self.warehouse = Warehouse(spark, str(root), "streamed")

    def forget_last_commits(self) -> None:
        """Delete each checkpoint's latest commit to simulate a crash before the batch committed."""
        for commits_dir in self.root.rglob("commits"):
            last_batch_id = max(
                int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
            )
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink()

    def incremental_silver_bike(self):
        bronze_stream = self.data.bronze_stream(BIKE)
        await_streams(
            layers.append_silver(
                bronze_stream, BIKE, self.path, self.checkpoint, PROCESSING_TIME
            )
        )
        return files.read_parquet(self.spark, self.path, BIKE.silver_schema)

    def incremental_gold_stations(self):
        await_streams(
            *layers.upsert_stations(
                self.data.silver_stream(BIKE), self.warehouse, PROCESSING_TIME
            )
        )
        stations_df = self.warehouse.read(DIM_STATION).drop("latitude", "longitude")
        return gold.join_stations(
            self.warehouse.read(FACT).drop("gold_loaded_at"), stations_df
        )

    def incremental_gold_weather(self):
        await_streams(
            layers.upsert_weather(self.data.silver_stream(WEATHER), self.warehouse)
        )
        return self.warehouse.read(DIM_WEATHER)

    def stream_station_board(self):
        await_streams(
            live.write_station_board(
                self.data.silver_stream(BIKE), self.path, self.checkpoint
            )
        )
        return files.read_parquet(self.spark, self.path, live.BOARD_SCHEMA)

    def stream_weather_enrichment(self):
        return self._keep(
            live.keep_stress_weather, live.stress_weather_table, BIKE, WEATHER
        )

    def stream_cell_occupancy(self):
        return self._keep(live.keep_cell_occupancy, live.occupancy_table, BIKE)

    def stream_stress_alerts(self):
        return self._keep(timelines.keep_alerts, timelines.alert_table, BIKE)

    def stream_reporting_sessions(self):
        return self._keep(timelines.keep_sessions, timelines.session_table, BIKE)

    def _keep(self, job, table_factory, *feeds):
        table = table_factory(self.spark, self.path)
        await_streams(job(*map(self.data.silver_stream, feeds), table, self.checkpoint))
        return table.read()


@pytest.fixture
def deployment(spark, tmp_path):
    yield Deployment(spark, tmp_path)
    spark.sql("DROP NAMESPACE IF EXISTS streamed CASCADE")


def test_late_row_rewrites_only_its_date_partition(deployment):
    append_data_file(
        deployment.inbox,
        STATIONS,
        [make_reading("A", 1.2, 1), make_reading("A", 50, 2, docks=24)],
    )
    deployment.incremental_gold_stations()
    files_before = list_data_files(deployment.warehouse.path(FACT))

    append_data_file(deployment.inbox, STATIONS, [make_reading("A", 1.7, 9)])
    star_df = deployment.incremental_gold_stations()
    assert collect_sorted_rows(star_df, "total_bikes", "total_docks") == [
        (2, 24),
        (9, 24),
    ]
    unchanged_files = files_before & list_data_files(deployment.warehouse.path(FACT))
    assert unchanged_files == {name for name in files_before if "2024-10-23" in name}


def test_replay_restores_partition_after_interrupted_write(deployment):
    for rows in ([make_reading("A", 1, 1)], [make_reading("B", 2, 2)]):
        append_data_file(deployment.inbox, STATIONS, rows)
        deployment.incremental_gold_stations()
    deployment.forget_last_commits()
    for file in Path(deployment.warehouse.path(FACT)).rglob("part-*"):
        file.unlink()
    assert collect_sorted_rows(
        deployment.incremental_gold_stations(), "station_id"
    ) == [("A",), ("B",)]


def test_stream_reads_new_file_with_old_modification_time(deployment):
    append_data_file(deployment.inbox, STATIONS, [make_reading("A", 1, 1)])
    deployment.stream_station_board()
    append_data_file(deployment.inbox, STATIONS, [make_reading("B", 1, 2)])
    os.utime(deployment.inbox / f"{STATIONS}.parquet" / "1.parquet", (10**9, 10**9))
    assert deployment.stream_station_board().count() == 2


def test_stream_upserts_into_star_schema_published_by_batch_job(spark, deployment):
    history_df = make_df(
        spark, STATIONS, [make_reading("A", 1.5, 1), make_reading("B", 1.5, 2)]
    )
    fact_df = gold.build_station_fact(history_df, PROCESSING_TIME)
    stations_df = gold.station_dimension(history_df)
    deployment.warehouse.publish({FACT: fact_df, DIM_STATION: stations_df})
    append_data_file(
        deployment.inbox, STATIONS, [make_reading("B", 1.2, 7), make_reading("C", 2, 3)]
    )
    star_rows = collect_sorted_rows(
        deployment.incremental_gold_stations(), "total_bikes", "total_docks"
    )
    assert star_rows == [(1, 20), (2, 20), (3, 20)]
    assert spark.table(f"streamed.{FACT}").count() == 3


def test_late_row_does_not_overwrite_rebuilt_dimensions(spark, deployment):
    readings_df = make_df(spark, STATIONS, [make_reading("A", 5.5, 1, docks=24)])
    weather_df = make_df(spark, REPORTS, [weather(5.5, "Snow")])
    deployment.warehouse.publish(
        gold.build_star_tables(readings_df, weather_df, PROCESSING_TIME)
    )
    append_data_file(deployment.inbox, STATIONS, [make_reading("A", 5.1, 1)])
    append_data_file(deployment.inbox, REPORTS, [weather(5.1, "Rain")])
    assert collect_sorted_rows(
        deployment.incremental_gold_stations(), "total_docks"
    ) == [(24,)]
    assert collect_sorted_rows(
        deployment.incremental_gold_weather(), "weather_condition"
    ) == [("Snow",)]


def test_replay_restores_history_after_interrupted_write(deployment):
    for rows in ([make_reading("A", 1, 1)], [make_reading("A", 2, 2)]):
        append_data_file(deployment.inbox, STATIONS, rows)
        deployment.stream_reporting_sessions()
    deployment.forget_last_commits()
    for file in Path(deployment.checkpoint, "history").rglob("part-*"):
        file.unlink()
    append_data_file(deployment.inbox, STATIONS, [make_reading("A", 3, 3)])
    assert collect_sorted_rows(deployment.stream_reporting_sessions()) == [
        ("A", at(1), at(3), 3, None)
    ]


def test_duplicates_do_not_accumulate_in_checkpoint(deployment):
    file_counts = []
    for _ in range(3):
        append_data_file(deployment.inbox, STATIONS, [make_reading("A", 5, 0)])
        assert (
            collect_sorted_rows(deployment.stream_cell_occupancy(), "observations")
            == [(1,)] * 3
        )
        file_counts.append(len(list_data_files(deployment.checkpoint)))
    assert file_counts[1] == file_counts[2]


def test_late_row_retracts_the_only_alert_in_another_partition(deployment):
    append_data_file(
        deployment.inbox, STATIONS, [make_reading("A", 30, 0), make_reading("A", 80, 5)]
    )
    append_data_file(deployment.inbox, STATIONS, [make_reading("A", 130, 20)])
    assert deployment.stream_stress_alerts().count() == 3
    unaffected_files = {
        name for name in list_data_files(deployment.path) if "2024-10-26" in name
    }

    append_data_file(deployment.inbox, STATIONS, [make_reading("A", 2, 0)])
    assert collect_sorted_rows(deployment.stream_stress_alerts()) == [
        ("A", at(2), "empty", "normal", None),
        ("A", at(80), "normal", "empty", at(2)),
        ("A", at(130), "full", "normal", at(80)),
    ]
    assert unaffected_files and unaffected_files <= list_data_files(deployment.path)


def test_late_row_merges_sessions_across_midnight(deployment):
    append_data_file(
        deployment.inbox, STATIONS, [make_reading("A", 20, 1), make_reading("A", 26, 1)]
    )
    assert deployment.stream_reporting_sessions().count() == 2
    append_data_file(
        deployment.inbox, STATIONS, [make_reading("A", 23, 1), make_reading("A", 26, 7)]
    )
    assert collect_sorted_rows(deployment.stream_reporting_sessions()) == [
        ("A", at(20), at(26), 3, None)
    ]


TIMELINE_JOBS = [Deployment.stream_stress_alerts, Deployment.stream_reporting_sessions]


@pytest.mark.parametrize("job", TIMELINE_JOBS)
def test_late_rows_update_timelines_across_months(deployment, job):
    rng = random.Random(5)
    # One station reports regularly with a single gap, one frequently, and several rarely.
    history = [
        make_reading("steady", hour, 0) for hour in range(3, 3_000, 3) if hour != 1_500
    ]
    for station_id, count in {
        "busy": 900,
        **{f"rare{n}": n for n in range(25)},
    }.items():
        hours = rng.sample(range(3_000), count)
        history += [
            make_reading(station_id, hour, rng.choice([0, 5, 20])) for hour in hours
        ]
    station_ids = sorted({row["station_id"] for row in history})
    late_batches = (
        [
            make_reading(station_id, hour, rng.choice([0, 5]))
            for station_id in station_ids
        ]
        for hour in (1_500, 0)
    )
    for rows in (history, *late_batches):
        append_data_file(deployment.inbox, STATIONS, rows)
        assert_matches_sql_definition(job(deployment), job.__name__, deployment.inbox)


@pytest.mark.parametrize("job", TIMELINE_JOBS)
def test_incremental_reads_stay_bounded_as_history_grows(
    spark, tmp_path, monkeypatch, job
):
    rows_read = []
    original_read_folders = DatedTable._read_folders

    def read_and_count_rows(table, partitions):
        df = original_read_folders(table, partitions)
        rows_read[-1] += df.count()
        return df

    for days in (30, 300):
        deployment = Deployment(spark, tmp_path / str(days))
        history = [
            make_reading("A", 250 - 4 * step, 20 * (step % 2))
            for step in range(6 * days)
        ]
        append_data_file(deployment.inbox, STATIONS, history)
        job(deployment)
        append_data_file(deployment.inbox, STATIONS, [make_reading("A", 252, 5)])
        rows_read.append(0)
        with monkeypatch.context() as patch:
            patch.setattr(DatedTable, "_read_folders", read_and_count_rows)
            result_df = job(deployment)
        rows_read[-1] -= result_df.count()
    assert rows_read[1] <= 1.3 * rows_read[0]


def test_weather_only_batch_updates_earlier_observations(deployment):
    append_data_file(deployment.inbox, STATIONS, [make_reading("A", 8.1, 0)])
    append_data_file(deployment.inbox, REPORTS, [])
    assert collect_sorted_rows(
        deployment.stream_weather_enrichment(), "weather_condition"
    ) == [(None,)]
    append_data_file(
        deployment.inbox, REPORTS, [weather(8.9, "Snow"), weather(8.2, "Rain")]
    )
    assert collect_sorted_rows(
        deployment.stream_weather_enrichment(), "weather_condition"
    ) == [("Snow",)]


def test_incremental_loads_match_full_rebuild(spark, tmp_path):
    root = str(tmp_path)
    incremental_warehouse = Warehouse(spark, root, "caught_up")
    runs = [(1, 8, 7.5), (2, 8, 7.6), (1, 60, 7.9), (1, 61, 60.5)]
    for index, (district_id, run_hour, observed_hour) in enumerate(runs):
        run_fields = {"district_id": district_id, "run_ts": at(run_hour)}
        bike_poll = make_poll(
            index,
            make_station_payload(observed_hour, **{"hub": index, f"S{district_id}": 2}),
            **run_fields,
        )
        weather_poll = make_poll(index, weather_document(observed_hour), **run_fields)
        poll_dfs = make_df(spark, "bike_polls", [bike_poll]), make_df(
            spark, "weather_polls", [weather_poll]
        )
        landing.land_feeds(dict(zip((BIKE, WEATHER), poll_dfs, strict=True)), root)
        layers.run_incremental_load(incremental_warehouse, PROCESSING_TIME)

    silver.rebuild_silver(spark, root, PROCESSING_TIME)
    rebuilt_warehouse = gold.rebuild_gold(spark, root, "rebuilt", PROCESSING_TIME)
    assert_same_rows(
        gold.read_star(incremental_warehouse), gold.read_star(rebuilt_warehouse)
    )
    for name in (DIM_STATION, DIM_WEATHER, FACT):
        assert_same_rows(
            spark.table(f"caught_up.{name}"), spark.table(f"rebuilt.{name}")
        )
    streamed_silver_df = files.read_parquet(
        spark, BIKE.streamed_silver_path(root), BIKE.silver_schema
    )
    assert_same_rows(streamed_silver_df, silver.read_silver(spark, root, BIKE))
