"""Tests for idempotent ingestion of feed responses into the bronze layer."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from tests.support.compare import list_data_files, collect_sorted_rows
from tests.support.tables import (
    at,
    make_df,
    make_poll,
    make_station_payload,
    weather_document,
)
from velolake.plans import landing
from velolake.sources import bronze
from velolake.sources.feeds import BIKE, WEATHER


@pytest.fixture
def land(spark, tmp_path):
    """Return a helper that lands polls in the test's lake and returns all stored payloads by poll ID."""

    def land_polls(*attempts: dict) -> dict[int, str]:
        landing.land_feed(make_df(spark, "bike_polls", attempts), str(tmp_path), BIKE)
        bronze_df = bronze.read_runs(spark, [BIKE.bronze_path(str(tmp_path))])
        payloads = collect_sorted_rows(bronze_df, "poll_id", "payload")
        assert len(payloads) == len(dict(payloads))
        return dict(payloads)

    return land_polls


def test_payload_is_stored_losslessly_on_one_line(land, tmp_path):
    payload = '[\r\n {"id": "Şa\\n\\u00e9 🚲",\n "lat": 7.0, "n": 123456789012345678901234567890}\n]\n'
    stored = land(make_poll(1, payload))
    assert json.loads(stored[1]) == json.loads(payload) and "7.0" in stored[1]
    (file,) = tmp_path.glob(
        "bronze/bike/ingest_date=20241021/run_id=20241021T080000/part-*"
    )
    (line,) = file.read_text().splitlines()
    assert json.loads(line)["body"] == json.loads(payload)


def test_reingesting_run_overwrites_only_that_run(land, tmp_path):
    land(
        make_poll(1, "[1]"),
        make_poll(2, "[2]", district_id=2),
        make_poll(3, "[3]", run_ts=at(9)),
    )
    other_partition_files = {
        name for name in list_data_files(tmp_path) if "T090000" in name
    }
    assert land(make_poll(4, "[4]")) == {2: "[2]", 3: "[3]", 4: "[4]"}
    assert other_partition_files and other_partition_files <= list_data_files(tmp_path)


def test_new_district_is_appended_without_rewriting_existing_files(land, tmp_path):
    land(make_poll(1, "[1]"))
    files_before = list_data_files(tmp_path)
    assert land(make_poll(2, "[2]", district_id=2)) == {1: "[1]", 2: "[2]"}
    assert files_before < list_data_files(tmp_path)


def test_update_and_insert_in_same_partition_create_no_duplicates(land):
    land(make_poll(1, "[1]"))
    assert land(make_poll(1, "[9]"), make_poll(2, "[2]", district_id=2)) == {
        1: "[9]",
        2: "[2]",
    }


def test_duplicate_failed_and_stale_polls_are_ignored(land, tmp_path):
    payloads_before = land(make_poll(5, "[5]\n"))
    files_before = list_data_files(tmp_path)
    assert land(make_poll(5, "[5]\n")) == payloads_before
    assert (
        land(make_poll(6, "[6]", 500), make_poll(7, "<html>"), make_poll(8, None, None))
        == payloads_before
    )
    assert land(make_poll(4, "[4]")) == payloads_before
    assert list_data_files(tmp_path) == files_before


def test_uncommitted_task_output_is_not_duplicated_on_retry(land, tmp_path):
    land(make_poll(1, "[1]"))
    bronze_dir = Path(BIKE.bronze_path(str(tmp_path)))
    # Output from a completed task is staged here until the job commits.
    staging_dir = bronze_dir / "_temporary" / "0" / "task_1_0001_m_000000"
    staging_dir.mkdir(parents=True)
    (bronze_dir / "ingest_date=20241021").rename(staging_dir / "ingest_date=20241021")
    assert land(make_poll(1, "[1]")) == {1: "[1]"}


def test_interrupted_rewrite_loses_no_payloads(land, tmp_path, monkeypatch):
    land(make_poll(1, "[1]"), make_poll(2, "[2]", district_id=2))

    def crash_between_delete_and_rename(*_):
        for file in tmp_path.glob("bronze/bike/*/*/part-*"):
            file.unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(bronze, "_swap_in", crash_between_delete_and_rename)
        land(make_poll(3, "[3]"))
    assert land(make_poll(4, "[4]", district_id=4)) == {2: "[2]", 3: "[3]", 4: "[4]"}
    assert land() == {2: "[2]", 3: "[3]", 4: "[4]"}


def test_raw_payload_files_are_read_alongside_landed_files(spark, land, tmp_path):
    land(make_poll(1, make_station_payload(A=1)))
    raw_dir = Path(BIKE.bronze_path(str(tmp_path)), "20241020")
    raw_dir.mkdir()
    (raw_dir / "whole.json").write_text(make_station_payload(B=2, C=3) + "\n\n")
    (raw_dir / "empty.json").write_text("[]")
    (raw_dir / "cut_off.json").write_text(make_station_payload(D=4)[:30])
    records_df = bronze.read_records(spark, str(tmp_path), BIKE)
    assert collect_sorted_rows(records_df, "id") == [(None,), ("A",), ("B",), ("C",)]


def test_run_is_released_once_both_feeds_arrive(spark, tmp_path):
    def ingest(bike: list[dict], weather: list[dict]) -> list[tuple]:
        polls = make_df(spark, "bike_polls", bike), make_df(
            spark, "weather_polls", weather
        )
        runs_df = landing.ingest(*polls, str(tmp_path))
        return collect_sorted_rows(
            runs_df, "bike_attempts", "weather_attempts", "triggers_silver", "ready_at"
        )

    retry = make_poll(3, weather_document())
    assert ingest([make_poll(1, "[]")], [make_poll(2, "{}", 503)]) == [
        (1, 1, False, None)
    ]
    assert ingest([], [retry]) == [(1, 2, True, retry["fetched_at"])]
    assert ingest([], [retry]) == [(1, 2, True, retry["fetched_at"])]


def test_failed_feed_does_not_block_other_feed(spark, tmp_path):
    polls_df = make_df(spark, "weather_polls", [make_poll(1, weather_document())])
    failing_df = polls_df.withColumn(
        "payload", raise_error("made-up fault").cast("string")
    )
    with pytest.raises(ExceptionGroup, match="bike"):
        landing.ingest(failing_df, polls_df, str(tmp_path))
    assert bronze.read_records(spark, str(tmp_path), WEATHER).count() == 1
