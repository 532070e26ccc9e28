"""Check that shuffles stay balanced when a hot key or a duplicated row is a third of the data."""

from collections.abc import Iterator

import pytest
from pyspark.sql.functions import lit, pmod, timestamp_add, xxhash64

from tests.support.compare import assert_matches_sql_definition
from tests.support.tables import at
from velolake.catalog import get_named_queries
from velolake.functions.times import timestamp_literal
from velolake.sources.extract import Extract
from velolake.sources.feeds import BIKE, WEATHER

PARTITIONS = 32
MIN_SHUFFLE_BYTES = 500_000


@pytest.fixture(scope="module")
def skewed_folder(spark, sample_folder, tmp_path_factory):
    """Write equal numbers of sample rows, rows for one hub, and duplicates of one observation."""
    folder = tmp_path_factory.mktemp("skewed")
    sample = Extract(spark, sample_folder)
    base_df = sample.silver(BIKE)
    jitter = pmod(xxhash64("station_id", "processed_at"), lit(1_000_000))
    hot_key_cols = {
        "station_id": lit("hub"),
        "observation_time": timestamp_add("MICROSECOND", jitter, "observation_time"),
    }
    duplicate_cols = {
        "station_id": lit("stuck"),
        "observation_time": timestamp_literal(at(8.5)),
    }
    skewed_df = base_df.union(base_df.withColumns(hot_key_cols)).union(
        base_df.withColumns(duplicate_cols)
    )
    skewed_df.repartition(4).write.parquet(f"{folder}/station_readings.parquet")
    sample.silver(WEATHER).write.parquet(f"{folder}/weather_readings.parquet")
    return str(folder)


def shuffle_sizes(node) -> Iterator[list[int]]:
    """Yield the partition sizes in bytes for each shuffle in a subtree of an executed plan."""
    name = node.nodeName()
    if name == "ShuffleQueryStage" and node.mapStats().isDefined():
        yield list(node.mapStats().get().bytesByPartitionId())
    if name == "AdaptiveSparkPlan":
        yield from shuffle_sizes(node.executedPlan())
    elif name.endswith("QueryStage"):
        yield from shuffle_sizes(node.plan())
    for index in range(node.children().size()):
        yield from shuffle_sizes(node.children().apply(index))


@pytest.mark.parametrize(
    "name",
    [
        "join_fact_station",
        "join_fact_station_history",
        "station_hourly_flow",
        "time_weighted_availability",
        "weather_asof_join",
        "hourly_survivor_conflicts",
    ],
)
def test_no_partition_exceeds_ten_percent_of_shuffle_bytes(spark, skewed_folder, name):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", PARTITIONS)
    result_df = get_named_queries()[name](session, skewed_folder)
    assert_matches_sql_definition(result_df, name, skewed_folder)

    shuffles = shuffle_sizes(result_df._jdf.queryExecution().executedPlan())
    max_fractions = [
        max(sizes) / sum(sizes) for sizes in shuffles if sum(sizes) > MIN_SHUFFLE_BYTES
    ]
    assert max_fractions and max(max_fractions) <= 0.1
