"""Tests for reruns, failures and backlogs in the scheduled silver, gold and maintenance jobs."""

import os
from pathlib import Path

import pytest

from tests.support import tables
from tests.support.compare import (
    assert_matches_sql_definition,
    assert_same_rows,
    list_data_files,
    collect_sorted_rows,
)
from tests.support.tables import (
    PROCESSING_TIME,
    at,
    make_df,
    make_poll,
    make_reading,
    make_station_payload,
    weather_document,
)
from velolake import cli
from velolake.analytics.queries import station_stress_hotspots
from velolake.plans import gold, landing, maintenance, silver
from velolake.plans.refresh import refresh_lake
from velolake.sources.extract import Extract
from velolake.sources.feeds import BIKE, WEATHER
from velolake.sources.warehouse import DIM_STATION, DIM_WEATHER, FACT, Warehouse


@pytest.fixture
def polls(spark):
    return (
        make_df(spark, "bike_polls", [make_poll(1, make_station_payload(A=0, B=5))]),
        make_df(spark, "weather_polls", [make_poll(1, weather_document())]),
    )


def test_silver_writes_healthy_feed_before_raising(spark, polls, tmp_path):
    landing.land_feed(polls[1], str(tmp_path), WEATHER)
    with pytest.raises(ExceptionGroup, match="bike"):
        silver.rebuild_silver(spark, str(tmp_path), PROCESSING_TIME)
    silver_df = silver.read_silver(spark, str(tmp_path), WEATHER)
    assert collect_sorted_rows(silver_df) == [
        (at(7.5), "T", 7.0, 80, 2.5, "Rain", PROCESSING_TIME)
    ]


def test_jobs_reject_missing_or_invalid_arguments(spark, tmp_path):
    with pytest.raises(ValueError, match="clock"):
        silver.rebuild_silver(spark, str(tmp_path), None)
    with pytest.raises(ValueError, match="lake_root, namespace"):
        gold.rebuild_gold(spark, "", None, PROCESSING_TIME)
    with pytest.raises(ValueError, match="namespace"):
        Warehouse(spark, str(tmp_path), "../elsewhere")


def test_gold_fails_without_silver(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No finished silver"):
        gold.rebuild_gold(spark, str(tmp_path), "unbuilt", PROCESSING_TIME)


def test_refresh_recovers_from_interrupted_run_with_empty_catalog(
    spark, polls, tmp_path
):
    warehouse = refresh_lake(*polls, str(tmp_path), "mended", PROCESSING_TIME)
    expected = gold.read_star(warehouse).toArrow()
    assert sorted(expected["total_bikes"].to_pylist()) == [0, 5]

    # Simulate a new session after a crash mid-publish: an empty catalog and a partially written file.
    spark.sql("DROP NAMESPACE mended CASCADE")
    next(Path(warehouse.path(FACT)).rglob("part-*")).write_bytes(b"half a file")

    assert_same_rows(
        gold.read_star(refresh_lake(*polls, str(tmp_path), "mended", PROCESSING_TIME)),
        expected,
    )
    assert spark.table(f"mended.{FACT}").count() == 2


def test_refresh_publishes_nothing_after_failed_stage(polls, tmp_path):
    with pytest.raises(ExceptionGroup):
        refresh_lake(
            polls[0].drop("status"),
            polls[1],
            str(tmp_path),
            "unpublished",
            PROCESSING_TIME,
        )
    assert not (tmp_path / "gold").exists()


def test_publish_overwrites_all_partitions_in_configured_format(spark, tmp_path):
    warehouse = Warehouse(
        spark, str(tmp_path), "in_orc", "orc", {"compression": "zlib"}
    )
    for hours in (1, 30):
        readings_df = make_df(
            spark, "station_readings", [make_reading(f"S{hours}", hours, 4)]
        )
        fact_df = gold.build_station_fact(readings_df, PROCESSING_TIME)
        stations_df = gold.station_dimension(readings_df)
        warehouse.publish({FACT: fact_df, DIM_STATION: stations_df})
    assert_same_rows(warehouse.read(FACT), fact_df)
    assert_same_rows(warehouse.read(DIM_STATION), stations_df)
    assert all(name.endswith(".zlib.orc") for name in list_data_files(tmp_path))


def test_star_schema_is_exported_through_connector(spark, polls, tmp_path):
    warehouse = refresh_lake(
        *polls, str(tmp_path / "lake"), "exported", PROCESSING_TIME
    )
    for _ in range(2):
        warehouse.export("json", lambda name: {"path": str(tmp_path / name)})
    for name in (DIM_STATION, DIM_WEATHER, FACT):
        published_df = warehouse.read(name)
        assert_same_rows(
            spark.read.json(str(tmp_path / name), published_df.schema), published_df
        )


def test_reports_support_relative_lake_root(spark, polls, tmp_path):
    root = os.path.relpath(tmp_path)
    assert (
        gold.read_star(refresh_lake(*polls, root, "relative", PROCESSING_TIME)).count()
        == 2
    )
    assert list_data_files(tmp_path / "gold" / "relative" / FACT)
    hotspots_df = station_stress_hotspots(spark, root)
    assert collect_sorted_rows(hotspots_df, "station_id", "action") == [
        ("A", "deliver"),
        ("B", "watch"),
    ]


def test_merge_rewrites_only_changed_partitions_and_is_idempotent(spark, tmp_path):
    published_rows = [
        make_reading("A", 1.5, 1),
        make_reading("A", 25.5, 2),
        make_reading("A", 49.5, 3),
    ]
    published_rows += [make_reading("B", 49.5, 4), make_reading(None, None, 5)]
    late_rows = [
        make_reading("A", 25.5, 12),
        make_reading("A", 49.6, 13),
        make_reading("A", 75, 14),
    ]
    backlog_df = make_df(
        spark, "station_readings", [*late_rows, make_reading(None, None, 15)]
    )
    warehouse = Warehouse(spark, str(tmp_path), "merged")
    warehouse.publish(
        {
            FACT: gold.build_station_fact(
                make_df(spark, "station_readings", published_rows), PROCESSING_TIME
            )
        }
    )
    files_before = list_data_files(tmp_path)

    merged_df = maintenance.merge_backlog(warehouse, backlog_df, PROCESSING_TIME)
    expected_actions = {
        1: "kept",
        2: "kept",
        4: "kept",
        5: "kept",
        13: "updated",
        14: "inserted",
    }
    assert (
        dict(collect_sorted_rows(merged_df, "total_bikes", "action"))
        == expected_actions
    )
    files_after = list_data_files(tmp_path)
    assert files_before - files_after == {
        name for name in files_before if "2024-10-23" in name
    }
    assert spark.table(f"merged.{FACT}").count() == len(expected_actions)

    rerun_df = maintenance.merge_backlog(warehouse, backlog_df, PROCESSING_TIME)
    assert dict(
        collect_sorted_rows(rerun_df, "total_bikes", "action")
    ) == dict.fromkeys(expected_actions, "kept")
    assert list_data_files(tmp_path) == files_after


def test_compaction_preserves_gold_tables_and_source_row_count(
    spark, awkward_folder, tmp_path
):
    readings_df = Extract(spark, awkward_folder).silver(BIKE)
    compacted_df = maintenance.compact_readings(readings_df, str(tmp_path))
    assert compacted_df.groupBy().sum("copies").first()[0] == readings_df.count()
    assert_same_rows(
        gold.build_station_fact(compacted_df, PROCESSING_TIME),
        gold.build_station_fact(readings_df, PROCESSING_TIME),
    )
    assert_same_rows(
        gold.station_dimension(compacted_df), gold.station_dimension(readings_df)
    )


def test_restatements_match_sql_when_skewed_stations_are_split(spark, awkward_folder):
    readings_df = Extract(spark, awkward_folder).silver(BIKE)
    restatements_df = maintenance.summarize_load_restatements(readings_df)
    assert_matches_sql_definition(
        restatements_df, "late_load_restatements", awkward_folder
    )


def test_cli_runs_pipeline_end_to_end(spark, tmp_path, capsys):
    data_dir = tables.write(
        tmp_path / "data",
        bike_polls=[make_poll(1, make_station_payload(A=3, B=4))],
        weather_polls=[make_poll(1, weather_document())],
    )
    lake_args = ["--lake", str(tmp_path / "lake")]
    totals_path = str(tmp_path / "totals")
    cli.main(["ingest", "--data", data_dir, *lake_args])
    cli.main(["rebuild-silver", *lake_args, "--clock", "2024-12-01T00:00"])
    cli.main(
        [
            "rebuild-gold",
            *lake_args,
            "--namespace",
            "by_command",
            "--output",
            totals_path,
        ]
    )
    control_totals = dict(
        collect_sorted_rows(
            spark.read.parquet(totals_path), "table_name", "control_total"
        )
    )
    assert control_totals == {
        "dim_station": 40,
        "dim_weather": 1,
        "fact_station_status": 7,
    }

    export_args = ["--connector", "orc", "--option", f"path={tmp_path}/copy/{{table}}"]
    cli.main(["export", *lake_args, "--namespace", "by_command", *export_args])
    with pytest.raises(FileNotFoundError, match="misspelt"):
        cli.main(["export", *lake_args, "--namespace", "misspelt", *export_args])
    assert spark.read.orc(f"{tmp_path}/copy/{FACT}").count() == 2

    cli.main(["list"])
    assert "station_stress_hotspots" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["rebuild-gold", *lake_args])
