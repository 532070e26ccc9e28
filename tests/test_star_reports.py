"""Check that the main reports return the same results from the published star schema and silver."""

import pytest

from tests.support.compare import assert_matches_sql_definition, collect_sorted_rows
from tests.support.tables import PROCESSING_TIME
from velolake.analytics import ebikes, stress, usage, weather
from velolake.plans import gold, hourly
from velolake.sources.extract import Extract
from velolake.sources.warehouse import DIM_STATION, DIM_WEATHER, FACT
from velolake.spatial import heatmaps


@pytest.fixture(scope="module")
def star(spark, awkward_folder, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("star"))
    extract = Extract(spark, awkward_folder)
    return gold.rebuild_gold(
        spark, root, "reported", PROCESSING_TIME, extract.silver_paths()
    )


@pytest.mark.parametrize(
    ("name", "report", "dimensions"),
    [
        ("station_hourly_flow", usage.hourly_flow, []),
        ("weather_demand_impact", weather.demand_by_condition, [DIM_WEATHER]),
        ("station_stress_hotspots", stress.hotspots, [DIM_STATION]),
        ("ebike_weather_mix", ebikes.weather_mix, [DIM_WEATHER]),
        ("spatial_turnover_heatmap", heatmaps.turnover_by_cell, [DIM_STATION]),
    ],
)
def test_star_schema_report_matches_sql_definition(
    star, awkward_folder, name, report, dimensions
):
    hours_df = hourly.station_hours_from_fact(star.read(FACT))
    assert_matches_sql_definition(
        report(hours_df, *map(star.read, dimensions)), name, awkward_folder
    )


def test_adverse_conditions_are_configurable(star):
    inputs = hourly.station_hours_from_fact(star.read(FACT)), star.read(DIM_WEATHER)
    demand_df = weather.demand_by_condition(*inputs, adverse=["Fog"])
    assert collect_sorted_rows(
        demand_df.filter("weather_class = 'adverse'"), "weather_condition"
    ) == [("Fog",)]
    mix_df = ebikes.weather_mix(*inputs, adverse=["Tornado"])
    assert collect_sorted_rows(mix_df, "weather_class") == [("fair",), ("unknown",)]


def test_heatmap_cell_size_and_time_zone_are_configurable(star):
    hours_df = hourly.station_hours_from_fact(star.read(FACT))
    midnight_df = hours_df.filter("station_id = 'hub' AND hour(join_hour) = 0")
    cells_df = heatmaps.turnover_by_cell(
        midnight_df, star.read(DIM_STATION), 0.25, "Asia/Tokyo"
    )
    assert collect_sorted_rows(cells_df, "lat_cell", "lon_cell", "hour_of_day") == [
        (189, 1, 9)
    ]
