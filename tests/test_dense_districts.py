"""Test that candidate pairs grow roughly linearly with the number of stations in one radius."""

import random

import pytest

from tests.support import tables
from tests.support.compare import assert_matches_sql_definition, collect_sorted_rows
from tests.support.tables import make_reading
from velolake.plans.hourly import History
from velolake.rebalancing import pairing
from velolake.spatial import outbreaks


def make_dense_district(spark, folder, num_stations: int) -> History:
    """Build a history of full and empty stations placed randomly in a square 450 metres wide."""
    rng = random.Random(num_stations)
    locations = (
        (47.2 + rng.random() * 0.004, rng.random() * 0.006) for _ in range(num_stations)
    )
    rows = [
        make_reading(f"S{i}", 1, 20 * (i % 2), latitude=latitude, longitude=longitude)
        for i, (latitude, longitude) in enumerate(locations)
    ]
    return History(
        spark, tables.write(folder / str(num_stations), station_readings=rows)
    )


@pytest.mark.parametrize(
    ("job", "module", "lister"),
    [
        (pairing.closest_pairs, pairing, "_candidates"),
        (outbreaks.find_outbreaks, outbreaks, "_touching"),
    ],
)
def test_candidate_pairs_scale_linearly_with_station_count(
    spark, tmp_path, monkeypatch, job, module, lister
):
    candidate_counts = []
    generate_pairs = getattr(module, lister)

    def generate_and_count_pairs(*args):
        pairs_df = generate_pairs(*args)
        candidate_counts[-1] += pairs_df.count()
        return pairs_df

    monkeypatch.setattr(module, lister, generate_and_count_pairs)
    for num_stations in (600, 1_200):
        candidate_counts.append(0)
        history = make_dense_district(spark, tmp_path, num_stations)
        assert not job(history.hours, history.positions).isEmpty()
    assert (
        candidate_counts[1] <= 2.5 * candidate_counts[0]
        and candidate_counts[1] <= 20 * 1_200
    )


def test_colocated_stations_at_two_sites_are_paired_in_id_order(spark, tmp_path):
    rows = [
        make_reading(f"S{n}", 1, 20 * (n % 2), longitude=0.01 + n % 2 / 100)
        for n in range(6_000)
    ]
    history = History(spark, tables.write(tmp_path, station_readings=rows))
    empty_ids, full_ids = (
        sorted(row["station_id"] for row in rows[offset::2]) for offset in (0, 1)
    )
    pairs_df = pairing.closest_pairs(history.hours, history.positions)
    assert collect_sorted_rows(pairs_df, "from_station_id", "to_station_id") == list(
        zip(full_ids, empty_ids)
    )


def test_outbreaks_match_sql_definition_when_initial_pass_misses_edges(
    spark, awkward_folder
):
    history = History(spark, awkward_folder)
    outbreaks_df = outbreaks.find_outbreaks(history.hours, history.positions, scouts=1)
    assert_matches_sql_definition(outbreaks_df, "stress_outbreaks", awkward_folder)
