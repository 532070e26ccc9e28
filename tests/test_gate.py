"""Tests for the gated hourly refresh with failed and late-arriving feeds."""

from datetime import timedelta

import pytest

from tests.support.compare import list_data_files, collect_sorted_rows
from tests.support.tables import (
    PROCESSING_TIME,
    at,
    make_df,
    make_poll,
    make_station_payload,
    weather_document,
)
from velolake.plans import gold
from velolake.plans.gate import run_gated_refresh
from velolake.sources.warehouse import FACT, Warehouse

REPORT_COLUMNS = ("poll_id", "released_at", "outcome", "silver_rows")


@pytest.fixture
def call(spark, tmp_path):
    def run_refresh(bike=(), weather=()):
        polls = make_df(spark, "bike_polls", bike), make_df(
            spark, "weather_polls", weather
        )
        return collect_sorted_rows(
            run_gated_refresh(*polls, str(tmp_path), "gated", PROCESSING_TIME),
            *REPORT_COLUMNS
        )

    yield run_refresh
    spark.sql("DROP NAMESPACE IF EXISTS gated CASCADE")


def test_run_waits_for_failed_feed_and_defers_late_payload_to_next_run(call, tmp_path):
    bike_polls = [
        make_poll(1, make_station_payload(A=1, B=2)),
        make_poll(5, make_station_payload(A=7)),
    ]
    waiting_report = call(bike_polls, [make_poll(2, "{}", status=503)])
    assert waiting_report == [(1, None, "waiting", 0), (5, None, "waiting", 0)]
    assert not (tmp_path / "silver").exists() and not (tmp_path / "gold").exists()

    released_at = at(8) + timedelta(seconds=3)
    released_report = call(weather=[make_poll(3, weather_document())])
    assert released_report == [
        (1, released_at, "published", 2),
        (3, released_at, "published", 1),
        waiting_report[1],
    ]

    files_before = list_data_files(tmp_path / "silver"), list_data_files(
        tmp_path / "gold"
    )
    unpaired_poll = make_poll(
        6, make_station_payload(8.5, A=8), run_ts=at(9), fetched_at=at(9)
    )
    assert call([*bike_polls, unpaired_poll]) == [
        *released_report,
        (6, None, "waiting", 0),
    ]
    assert (
        list_data_files(tmp_path / "silver"),
        list_data_files(tmp_path / "gold"),
    ) == files_before

    assert call(
        weather=[make_poll(7, weather_document(8.5), run_ts=at(9), fetched_at=at(9))]
    ) == [
        (1, released_at, "superseded", 0),
        (3, released_at, "published", 1),
        *((poll_id, at(9), "published", 1) for poll_id in (5, 6, 7)),
    ]


def test_rerun_completes_refresh_interrupted_before_gold(
    spark, call, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(gold, "rebuild_gold", simulate_crash)
        call(
            [make_poll(1, make_station_payload(A=1))],
            [make_poll(2, weather_document())],
        )
    call()
    assert Warehouse(spark, str(tmp_path), "gated").read(FACT).count() == 1
