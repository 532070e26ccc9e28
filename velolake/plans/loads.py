"""Replace the published star schema with a new version and report the changes readers see."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    col,
    count,
    count_if,
    isnull,
    lag,
    lit,
    struct,
    xxhash64,
)

from velolake.functions.aggregates import total
from velolake.functions.times import date_of
from velolake.operators.joins import broadcast_if_small
from velolake.plans import gold
from velolake.session import materialize, validate_required_args, run_concurrently
from velolake.sources.feeds import Feed
from velolake.sources.warehouse import DIM_STATION, DIM_WEATHER, FACT, Warehouse

_TABLE_KEYS = {
    DIM_STATION: ("station_id",),
    DIM_WEATHER: ("join_hour",),
    FACT: gold.STATION_HOUR,
}
_COUNT_COLUMNS = ("rows_while_staged", "rows_after", "added_rows", "changed_rows")


def load_with_report(
    warehouse: Warehouse,
    clock: datetime,
    silver_paths: Mapping[Feed, str] | None = None,
) -> DataFrame:
    """Stage and publish the star schema, then report row counts and changes per table and date.

    Both versions are read by their published names: the old one after all three new tables are
    staged, the new one after the switch. A failure before the switch leaves the old one in place.
    """
    validate_required_args(warehouse=warehouse, clock=clock)
    warehouse.register()
    staged = warehouse.stage(
        gold.build_star_from_silver(warehouse, clock, silver_paths)
    )
    count_jobs = {
        name: partial(materialize, _count_published_rows(warehouse, name))
        for name in _TABLE_KEYS
    }
    counts_before = run_concurrently(warehouse.spark, count_jobs)
    # Superseded versions stay in place, so these keep reading the old tables without a copy.
    before = {name: warehouse.read(name) for name in _TABLE_KEYS}
    warehouse.switch(staged)
    diff_jobs = {
        name: partial(_count_changes, name, before[name], warehouse.read(name))
        for name in _TABLE_KEYS
    }
    report_parts = list(run_concurrently(warehouse.spark, diff_jobs).values())
    for name in _TABLE_KEYS:
        report_parts += [
            counts_before[name].withColumnRenamed("count", "rows_while_staged"),
            _count_published_rows(warehouse, name).withColumnRenamed(
                "count", "rows_after"
            ),
        ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), report_parts)
        .groupBy("table_name", "service_date")
        .agg(*(total(name).alias(name) for name in _COUNT_COLUMNS))
    )


def _count_published_rows(warehouse: Warehouse, name: str) -> DataFrame:
    spark = warehouse.spark
    qualified_name = f"{warehouse.namespace}.{name}"
    df = (
        spark.table(qualified_name)
        if spark.catalog.tableExists(qualified_name)
        else warehouse.read(name)
    )
    return _group_by_date(name, _with_service_date(name, df)).count()


def _count_changes(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Return partial counts of added and changed rows, to be summed by date.

    A load leaves most history unchanged, so each station-day is first aggregated to a checksum.
    Only days that exist in both versions and differ are shuffled and compared row by row.
    """
    keys = _TABLE_KEYS[name]
    day_keys = [_TABLE_KEYS[name][0], "service_date"]
    columns = after.drop("gold_loaded_at").columns
    versions = before.withColumn("is_new", lit(False)), after.withColumn(
        "is_new", lit(True)
    )
    combined = _with_service_date(name, reduce(DataFrame.unionByName, versions))
    affected_days = materialize(
        combined.groupBy(day_keys)
        .agg(
            count("*").alias("rows"),
            bool_and("is_new").alias("is_added"),
            _has_checksum_mismatch(columns).alias("differs"),
        )
        .filter("is_added OR differs")
    )
    added_counts = _group_by_date(name, affected_days.filter("is_added")).agg(
        F.sum("rows").alias("added_rows")
    )

    changed_days = broadcast_if_small(
        affected_days.filter("NOT is_added").select(day_keys)
    ).toDF("key", "date")
    join_condition = col(keys[0]).eqNullSafe(col("key")) & F.expr(
        "service_date <=> date"
    )
    row = struct(*columns)
    version_window = Window.partitionBy(*day_keys, *keys[1:]).orderBy("is_new")
    row_pairs = (
        combined.join(changed_days, join_condition, "left_semi")
        .repartition(*day_keys)
        .withColumns({"new": row, "old": lag(row).over(version_window)})
        .filter("is_new")
    )
    diff_counts = _group_by_date(name, row_pairs).agg(
        count_if(isnull("old")).alias("added_rows"),
        count_if(col("old") != col("new")).alias("changed_rows"),
    )
    return diff_counts.unionByName(added_counts, allowMissingColumns=True)


def _has_checksum_mismatch(columns: Sequence[str]) -> Column:
    """Check for a nonzero 128-bit XOR checksum, in which matching rows cancel out.

    ``xxhash64`` skips nulls, so a null indicator is hashed with each column.
    """
    hash_inputs = [expr for name in columns for expr in (isnull(name), col(name))]
    low_bits, high_bits = (
        bit_xor(xxhash64(lit(seed), *hash_inputs)) for seed in range(2)
    )
    return (low_bits != 0) | (high_bits != 0)


def _with_service_date(name: str, df: DataFrame) -> DataFrame:
    hour = lit(None) if name == DIM_STATION else col("join_hour")
    return df.withColumn("service_date", date_of(hour))


def _group_by_date(name: str, df: DataFrame) -> GroupedData:
    return df.groupBy(lit(name).alias("table_name"), "service_date")
