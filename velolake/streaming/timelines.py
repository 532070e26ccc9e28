"""Per-station timelines, where late data can change the results for other dates.

Each job summarizes the affected dates independently, then combines the summaries across dates. In
months that a batch does not affect, only each station's first two and last two segments can
influence the result or be changed by it, so these are stored as the month's boundary rows
(``edges``). A batch combines the summaries of its own months with the boundary rows of the others,
both with and without its new data, and applies the difference.
"""

import calendar
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    trunc,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from velolake.functions.parsing import all_not_null
from velolake.functions.stock import stress_state
from velolake.functions.times import date_of, hour_bucket, add_hours
from velolake.operators.latest import top_per_key
from velolake.operators.locality import TIME_BUCKET, with_time_bucket
from velolake.operators.sequences import find_change_points
from velolake.plans import gold
from velolake.plans.hourly import filter_valid_observations
from velolake.session import materialize
from velolake.sources.dated import DATE_COLUMN, DatedTable, collect_distinct_dates
from velolake.streaming.runner import StagingArea, Transform, recompute_affected_dates

NORMAL = "normal"
SESSION_GAP_HOURS = 3

ALERT_SCHEMA = (
    "station_id string, alert_time timestamp_ntz, state string, previous_state string, "
    "previous_alert_time timestamp_ntz"
)
SESSION_SCHEMA = (
    "station_id string, first_seen timestamp_ntz, last_seen timestamp_ntz, observations bigint, "
    "next_seen timestamp_ntz"
)


def alert_table(spark: SparkSession, path: str) -> DatedTable:
    """Return the output table for ``keep_alerts``."""
    return DatedTable(spark, path, StructType.fromDDL(ALERT_SCHEMA), "alert_time")


def keep_alerts(
    readings: DataFrame, table: DatedTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a table with one alert per station transition to empty, full or back to normal.

    Late data may insert, update or delete alerts.
    """
    observations = filter_valid_observations(readings).drop("processed_at")
    timeline = _TimelineSpec(
        table, checkpoint, _extract_states, _detect_state_changes, _build_alerts
    )
    return recompute_affected_dates(
        observations, gold.last_per_stamp, timeline.revise, checkpoint, every
    )


def session_table(spark: SparkSession, path: str) -> DatedTable:
    """Return the output table for ``keep_sessions``. Open sessions stay in its latest partitions."""
    return DatedTable(spark, path, StructType.fromDDL(SESSION_SCHEMA), "last_seen")


def keep_sessions(
    readings: DataFrame, table: DatedTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each station's reporting sessions, splitting on gaps of more than three hours.

    Late data may extend a session or merge two sessions.
    """
    key_columns = ("station_id", "observation_time")
    timestamps = readings.filter(all_not_null(*key_columns)).select(*key_columns)
    timeline = _TimelineSpec(
        table, checkpoint, _aggregate_time_blocks, _merge_periods, _build_sessions
    )
    return recompute_affected_dates(
        timestamps, lambda df: df.distinct(), timeline.revise, checkpoint, every
    )


@dataclass(frozen=True)
class _TimelineSpec:
    """The transforms that maintain a timeline table.

    ``pieces`` converts rows to segments, ``merge`` combines the segments within a period, and
    ``stitch`` builds the output from the segments of all periods.
    """

    table: DatedTable
    checkpoint: str
    pieces: Transform
    merge: Callable[[DataFrame, list[str]], DataFrame]
    stitch: Transform

    def revise(self, known: DataFrame, batch_id: int) -> None:
        """Update the table from ``known``, the full history of the affected dates."""
        spark = self.table.spark
        time = self.table.time_column
        segments = self.pieces(known).withColumn(DATE_COLUMN, date_of(col(time)))
        new_summaries = materialize(
            self.merge(segments, ["station_id", DATE_COLUMN]).drop(DATE_COLUMN)
        )
        summaries = DatedTable(
            spark, f"{self.checkpoint}/digests", new_summaries.schema, time
        )
        boundary_schema = StructType(list(new_summaries.schema)).add("month", "date")
        boundaries = DatedTable(
            spark, f"{self.checkpoint}/edges", boundary_schema, "month"
        )
        if batch_id == 0:
            self.table.replace(self.stitch(new_summaries))
            summaries.replace(new_summaries)
            boundaries.replace(self._edges_of(new_summaries))
            return

        affected_dates = collect_distinct_dates(new_summaries, time)
        months = {day.replace(day=1) for day in affected_dates}
        month_dates = {day for month in months for day in _dates_in_month(month)}
        # Stage the diff first: it cannot be recomputed once the summaries are overwritten.
        staging = StagingArea(spark, f"{self.checkpoint}/result", self.table.path)
        if not staging.holds(batch_id):
            unchanged_summaries = summaries.read(month_dates.difference(affected_dates))
            context = materialize(
                unchanged_summaries.union(boundaries.read_except(months).drop("month"))
            )
            before = context.union(summaries.read(affected_dates))
            after = context.union(new_summaries)
            staging.hold(
                self._changed_dates(self.stitch(before), self.stitch(after)), batch_id
            )
        staged = staging.read(StructType(list(self.table.schema)).add("copies", "long"))
        self.table.rewrite(
            collect_distinct_dates(staged, time), staged.filter("copies > 0")
        )
        summaries.replace_dates(new_summaries)
        boundaries.replace_dates(self._edges_of(summaries.read(month_dates)))

    def _changed_dates(self, before: DataFrame, after: DataFrame) -> DataFrame:
        """Return all rows for the changed dates, with ``copies`` set to 0 for deleted rows."""
        columns = self.table.schema.names

        def with_copies(df: DataFrame, copies: int) -> DataFrame:
            return df.select(*columns, lit(copies).alias("copies"))

        def sum_copies(left: DataFrame, right: DataFrame) -> DataFrame:
            return (
                left.union(right).groupBy(columns).agg(F.sum("copies").alias("copies"))
            )

        changes = materialize(
            sum_copies(with_copies(after, 1), with_copies(before, -1)).filter(
                "copies != 0"
            )
        )
        return sum_copies(changes, with_copies(self.table.read_dates_of(changes), 1))

    def _edges_of(self, summaries: DataFrame) -> DataFrame:
        time = col(self.table.time_column)
        keys = ["station_id", "month"]
        merged = self.merge(
            summaries.withColumn("month", trunc(date_of(time), "month")), keys
        )
        first, last = (
            top_per_key(merged, keys, [order], 2, "place")
            for order in (time, time.desc())
        )
        return first.union(last).drop("place").distinct()


def _dates_in_month(month: date) -> list[date]:
    _, num_days = calendar.monthrange(month.year, month.month)
    return [month.replace(day=offset + 1) for offset in range(num_days)]


def _extract_states(known: DataFrame) -> DataFrame:
    """Derive station states, dropping consecutive duplicates (most rows) within each time bucket."""
    state = coalesce(stress_state(col("nb_bikes"), col("nb_docks")), lit(NORMAL))
    time = col("observation_time")
    states = known.select("station_id", time.alias("alert_time"), state.alias("state"))
    bucket_window = Window.partitionBy("station_id", TIME_BUCKET).orderBy("alert_time")
    return (
        with_time_bucket(states, "station_id", "alert_time")
        .withColumn(
            "is_repeat", lag("state").over(bucket_window).eqNullSafe(col("state"))
        )
        .filter("NOT is_repeat")
        .select(states.columns)
    )


def _detect_state_changes(states: DataFrame, keys: list[str]) -> DataFrame:
    """Return the initial state and every state transition for each key."""
    return find_change_points(states, keys, "alert_time", "state").select(
        *keys, "alert_time", "state"
    )


def _build_alerts(turns: DataFrame) -> DataFrame:
    """Build alerts from state transitions.

    Stations are assumed to start in the normal state, so a normal first observation neither raises
    an alert nor counts as the previous alert.
    """
    follows_normal_start = (col("ordinal") == 2) & (col("previous_value") == NORMAL)
    return (
        find_change_points(turns, ["station_id"], "alert_time", "state")
        .withColumn("previous_state", coalesce("previous_value", lit(NORMAL)))
        .filter("state != previous_state")
        .withColumn(
            "previous_alert_time", when(~follows_normal_start, col("previous_time"))
        )
    )


def _aggregate_time_blocks(known: DataFrame) -> DataFrame:
    """Pre-aggregate observations into time buckets the length of the session gap.

    Timestamps in one bucket always share a session, so they can be combined map-side. This leaves
    only a few rows per station per day for the window functions.
    """
    time = col("observation_time")
    return known.groupBy(
        "station_id", hour_bucket(time, SESSION_GAP_HOURS).alias("block")
    ).agg(
        F.min(time).alias("first_seen"),
        F.max(time).alias("last_seen"),
        count("*").alias("observations"),
    )


def _build_sessions(pieces: DataFrame) -> DataFrame:
    next_session_start = lead("first_seen").over(
        Window.partitionBy("station_id").orderBy("first_seen")
    )
    return _merge_periods(pieces, ["station_id"]).withColumn(
        "next_seen", next_session_start
    )


def _merge_periods(periods: DataFrame, keys: list[str]) -> DataFrame:
    """Merge each key's disjoint periods that are at most ``SESSION_GAP_HOURS`` apart."""
    window = Window.partitionBy(*keys).orderBy("first_seen")
    session_expiry = add_hours(lag("last_seen").over(window), SESSION_GAP_HOURS)
    return (
        periods.withColumn("after_silence", col("first_seen") > session_expiry)
        .withColumn("session", count_if("after_silence").over(window))
        .groupBy(*keys, "session")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("observations").alias("observations"),
        )
        .drop("session")
    )
