"""Tests for job shuffle volume and per-task memory footprint."""

import random
import re
from contextlib import suppress
from datetime import datetime, timedelta
from functools import partial
from itertools import pairwise, product
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.support import tables
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import at, make_reading, weather
from velolake.catalog import get_named_queries
from velolake.models import forecasts, imputation
from velolake.operators import locality
from velolake.operators.latest import latest_per_key
from velolake.plans import gold
from velolake.plans.hourly import History
from velolake.session import materialize

QUERIES = get_named_queries()
STATIONS, HOURS, NAME_BYTES = 20, 48, 4_000


@pytest.fixture(scope="module")
def wide_session(spark):
    """A session with many shuffle partitions and auto-broadcast disabled, to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "48")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def long_names_folder(tmp_path_factory):
    """Two days of polls in random order, with long synthetic station names that compress poorly."""
    rng = random.Random(1)
    names = [rng.randbytes(NAME_BYTES // 2).hex() for _ in range(STATIONS)]
    times = [
        datetime(2024, 11, 3) + timedelta(hours=hour, seconds=hour)
        for hour in range(HOURS)
    ]
    time_fields = [{"observation_time": time, "processed_at": time} for time in times]
    rows = [
        make_reading(
            f"s{n}",
            0,
            rng.randrange(7),
            6,
            station_name=name,
            latitude=47 + n / 999,
            **fields,
        )
        for (n, name), fields in product(enumerate(names), time_fields)
    ]
    rng.shuffle(rows)
    weather_rows = [
        weather(0, rng.choice(["Clear", "Rain"]), **fields) for fields in time_fields
    ]
    folder = tmp_path_factory.mktemp("long_names")
    return tables.write(
        folder, station_readings=rows, weather_readings=weather_rows, bronze_bike=()
    )


def get_shuffle_file_sizes(spark) -> dict[Path, int]:
    """Return the size of each shuffle file. Spark may delete these files at any time."""
    local_dirs = spark._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    sizes = {}
    for local_dir in local_dirs:
        for path in Path(local_dir.getPath()).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
    return sizes


@pytest.mark.parametrize(
    "name",
    [
        "dedup_station",
        "commute_peak_weather",
        "commute_roles",
        "dedup_station_hourly",
        "ebike_share_trend",
        "ebike_weather_resilience",
    ],
)
def test_station_scan_feeds_map_in_arrow_before_any_sort(
    spark, long_names_folder, capsys, monkeypatch, name
):
    # Skip checkpointing, which would truncate the lineage and hide the scan.
    monkeypatch.setattr("velolake.analytics.ebikes.materialize", lambda df: df)
    QUERIES[name](spark, long_names_folder).explain()
    plan = capsys.readouterr().out
    operators = re.findall(r"Exchange|Sort |MapInArrow|Scan parquet \[station_id", plan)
    scan_consumers = {
        parent for parent, child in pairwise(operators) if child.startswith("Scan")
    }
    assert scan_consumers == {"MapInArrow"}


def test_map_blocks_bounds_block_size_and_keeps_all_rows(spark):
    def count_rows(block: pa.Table) -> pa.Table:
        return pa.table([[block.num_rows]], schema=block.schema)

    numbers_df = spark.range(95_000, numPartitions=1)
    sizes_df = locality.map_blocks(numbers_df, count_rows, block_bytes=150_000)
    assert [size for (size,) in sizes_df.collect()] == [20_000] * 4 + [15_000]


def test_block_deduplication_matches_spark_tie_breaking(spark):
    rng = random.Random(2)
    names = [None, "", "Z", "a", "é", "～", "\U0001f6b2"]
    degrees = [None, float("nan"), float("inf"), -1.5, 0.0, 47.2]
    rows = [
        make_reading(
            rng.choice([None, *map(str, range(150))]),
            rng.choice([None, 23.5, 23.75, 24.0]),
            rng.randrange(3),
            station_name=rng.choice(names),
            latitude=rng.choice(degrees),
            longitude=rng.choice(degrees),
        )
        for _ in range(6_000)
    ]
    readings_df = tables.make_df(spark, "station_readings", rows).coalesce(2)
    hourly_df = gold.with_join_hour(readings_df.drop("processed_at"))
    expected_df = latest_per_key(hourly_df, gold.STATION_HOUR, gold.STATION_RECENCY)
    assert_same_rows(gold.latest_per_station_hour(readings_df), expected_df)


def test_staged_load_detects_count_swapped_with_null(spark, tmp_path):
    old, new = ({"processed_at": datetime(2024, 11, day)} for day in (3, 5))
    rows = [
        make_reading(
            station, hours, 5, nb_standard_bikes=standard, nb_e_bikes=electric, **load
        )
        for station, hours in product(["a", None], [8.5, None])
        for standard, electric, load in [(None, 5, old), (5, None, new)]
    ]
    rows += [
        make_reading("a", 9.5, 5, **new),
        make_reading("b", 8.5, 5, **old),
        make_reading("c", 8.5, 5, **new),
    ]
    folder = tables.write(
        tmp_path, station_readings=rows, weather_readings=[weather(8.5)]
    )
    report_df = QUERIES["staged_warehouse_load"](spark, folder)
    fact_report_df = report_df.filter(col("table_name") == "fact_station_status").drop(
        "table_name"
    )
    assert collect_sorted_rows(fact_report_df) == [
        (None, 2, 2, 0, 2),
        (at(0).date(), 3, 5, 2, 2),
    ]


def test_only_skewed_days_use_minute_buckets(spark):
    rows = [
        make_reading(hot_key, 8 + second / 3_600, 5)
        for hot_key in ("hub", None)
        for second in range(180)
    ]
    rows += [make_reading("quiet", hour, 5) for hour in range(48)]
    readings_df = tables.make_df(spark, "station_readings", rows)
    bucketed_df = locality.with_time_bucket(
        readings_df, "station_id", "observation_time", crowded_rows=100
    )
    sizes = collect_sorted_rows(
        bucketed_df.groupBy("station_id", locality.TIME_BUCKET).count(),
        "station_id",
        "count",
    )
    assert sizes == [(None, 60)] * 3 + [("hub", 60)] * 3 + [("quiet", 24)] * 2


def test_fact_weather_join_uses_broadcast(wide_session, long_names_folder, capsys):
    QUERIES["join_fact_weather"](wide_session, long_names_folder).explain()
    assert re.findall(r"\w+Join", capsys.readouterr().out) == ["BroadcastHashJoin"]


def count_shuffled_rows(node) -> int:
    """Count the shuffle records written by an executed plan node and its descendants."""
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        return count_shuffled_rows(node.executedPlan())
    if name.endswith("QueryStage"):
        return count_shuffled_rows(node.plan())
    node_rows = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if name == "Exchange"
        else 0
    )
    return node_rows + sum(
        count_shuffled_rows(node.children().apply(n))
        for n in range(node.children().size())
    )


def test_pack_runs_preserves_nulls_nans_and_signed_zero():
    degrees = [None, None, 0.0, -0.0, float("nan"), float("nan"), 1.5, None]
    block = pa.table({"latitude": degrees, "nb_bikes": [1, None, 3, 4, 5, 6, None, 8]})
    (runs,) = locality.pack_runs(block, ["latitude"]).to_batches()
    assert runs["nb_bikes"].to_pylist() == [[1, None], [3], [4], [5, 6], [None], [8]]
    unpacked = locality.unpack_runs(runs.slice(1), ["latitude"])
    assert repr(unpacked.to_pydict()) == repr(block.slice(2).to_pydict())


def measure_shuffle_bytes(spark, build_df) -> int:
    """Return the shuffle bytes written while calling ``build_df`` and collecting its result."""
    files_before = get_shuffle_file_sizes(spark)
    df = build_df()
    assert df.toArrow().num_rows
    return sum(
        size
        for path, size in get_shuffle_file_sizes(spark).items()
        if path not in files_before
    )


@pytest.fixture(scope="module")
def long_history(spark, tmp_path_factory):
    """Months of synthetic station hours with gaps, their weather, and a single-shuffle baseline in bytes."""
    session = spark.newSession()
    rng = random.Random(3)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    polls = rng.sample(list(product("abc", range(4_000))), 10_000)
    folder = tables.write(
        tmp_path_factory.mktemp("long_history"),
        station_readings=[
            make_reading(station, hour, rng.randrange(7), 6) for station, hour in polls
        ],
        weather_readings=[
            weather(hour, rng.choice(["Clear", "Rain"])) for hour in range(4_000)
        ],
    )
    history = History(session, folder)
    hourly_df = materialize(history.hours)
    weather_df = materialize(history.weather)
    return (
        hourly_df,
        weather_df,
        measure_shuffle_bytes(
            spark, lambda: forecasts.build_forecast_examples(hourly_df, weather_df)
        ),
    )


@pytest.fixture
def shuffle_keys(monkeypatch, capsys):
    """Return a helper that finds the shuffle keys of ``build_df()`` and of DataFrames ``module`` materializes."""

    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    def get_shuffle_keys(module, build_df) -> set[str]:
        monkeypatch.setattr(module, "materialize", explain_and_materialize)
        build_df().explain()
        shuffles = re.findall(
            r"Exchange hashpartitioning\((.*?)\)", capsys.readouterr().out
        )
        return set(re.findall(r"(\w+)#", " ".join(shuffles)))

    return get_shuffle_keys


def test_stress_model_shuffles_station_hours_once(
    spark, long_history, shuffle_keys, tmp_path
):
    hourly_df, weather_df, baseline_bytes = long_history
    predict = partial(
        forecasts.stress_risk, hourly_df, weather_df, at(3_000), str(tmp_path)
    )
    assert shuffle_keys(forecasts, predict) == {"station_id"}
    assert measure_shuffle_bytes(spark, predict) < 1.3 * baseline_bytes


def test_fill_gaps_shuffles_station_hours_once(spark, long_history, shuffle_keys):
    hourly_df, weather_df, baseline_bytes = long_history
    impute = partial(imputation.fill_gaps, hourly_df, weather_df)
    assert shuffle_keys(imputation, impute) == {"station_id"}
    assert measure_shuffle_bytes(spark, impute) < baseline_bytes


def test_demand_model_materializes_only_predictions(
    spark, long_history, tmp_path, monkeypatch
):
    (hourly_df, weather_df, baseline_bytes), materialized_last_columns = (
        long_history,
        [],
    )

    def materialize_spy(df):
        materialized_last_columns.append(df.columns[-1])
        return materialize(df)

    monkeypatch.setattr(forecasts, "materialize", materialize_spy)
    predict = partial(
        forecasts.day_ahead_departures, hourly_df, weather_df, at(3_000), str(tmp_path)
    )
    assert measure_shuffle_bytes(spark, predict) < 1.3 * baseline_bytes
    assert materialized_last_columns == ["score"]


@pytest.mark.parametrize("name", ["commute_peak_weather", "ebike_weather_resilience"])
def test_weather_scan_feeds_map_in_arrow_before_any_sort(
    spark, long_names_folder, capsys, monkeypatch, name
):
    # Skip checkpointing, which would truncate the lineage and hide the scan.
    monkeypatch.setattr("velolake.analytics.ebikes.materialize", lambda df: df)
    QUERIES[name](spark, long_names_folder).explain()
    plan = capsys.readouterr().out
    operators = re.findall(
        r"Exchange|Sort |MapInArrow|Scan parquet \[observation_time", plan
    )
    assert {
        parent for parent, child in pairwise(operators) if child.startswith("Scan")
    } == {"MapInArrow"}


def test_timeline_sort_includes_only_station_hour_and_count(
    spark, long_names_folder, capsys
):
    QUERIES["commute_roles"](spark, long_names_folder).explain("formatted")
    *_, columns = re.findall(r"\) Sort\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert re.findall(r"(\w+)#", columns) == ["station_id", "join_hour", "nb_bikes"]


def test_deduplicates_across_partitions_and_arrow_batches(spark):
    session = spark.newSession()
    rng = random.Random(4)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    times = [
        datetime(1970, 1, 1) + timedelta(minutes=20 * step) for step in range(-9, 9)
    ]
    rows = [
        make_reading(
            rng.choice([None, "", "a"]),
            0,
            rng.randrange(9),
            station_name=rng.choice([None, "Old Name", "New Name"]),
            observation_time=rng.choice([None, *times]),
        )
        for _ in range(500)
    ]
    readings_df = tables.make_df(session, "station_readings", rows).coalesce(3)
    hourly_df = gold.with_join_hour(readings_df.drop("processed_at"))
    expected_df = latest_per_key(hourly_df, gold.STATION_HOUR, gold.STATION_RECENCY)
    assert_same_rows(gold.latest_per_station_hour(readings_df), expected_df)


def test_location_columns_break_ties_but_are_pruned_from_report_input(
    spark, tmp_path, capsys
):
    rows = [
        make_reading("a", 8.5, 9, station_name="A"),
        make_reading("a", 8.5, 3, station_name="B"),
    ]
    trend_df = QUERIES["ebike_share_trend"](
        spark, tables.write(tmp_path, station_readings=rows)
    )
    trend_df.explain()
    (columns,) = re.findall(r"merge_runs\(.*\)#\d+, \[(.*)\]", capsys.readouterr().out)
    assert not re.search("station_name|latitude|longitude", columns)
    assert collect_sorted_rows(trend_df, "e_bikes_docked", "standard_bikes_docked") == [
        (1, 2)
    ]
