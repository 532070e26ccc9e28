"""Tests for hour bitmasks against a plain Python reference implementation."""

import random
from datetime import timedelta
from itertools import groupby, pairwise

from pyspark.sql.functions import col, lit

from tests.support.compare import collect_sorted_rows
from tests.support.tables import MONDAY, at
from velolake.functions import masks


def make_hour_mask(hours) -> int:
    return sum(1 << hour for hour in hours)


def test_mask_hours_bounds_runs_and_gaps_match_reference(spark):
    rng = random.Random(7)
    hour_sets = {(), (0,), (23,), (0, 23), tuple(range(24))}
    hour_sets |= {
        tuple(sorted(rng.sample(range(24), rng.randrange(24)))) for _ in range(200)
    }

    def build_expected_row(hours: tuple) -> tuple:
        runs = groupby(hours, key=lambda hour: hour - hours.index(hour))
        return (
            make_hour_mask(hours),
            list(hours),
            at(min(hours, default=None)),
            at(max(hours, default=None)),
            [make_hour_mask(run) for _, run in runs],
            max((later - earlier - 1 for earlier, later in pairwise(hours)), default=0),
        )

    mask, date = col("mask"), lit(MONDAY.date())
    result_df = spark.createDataFrame(
        [(make_hour_mask(hours),) for hours in hour_sets], "mask int"
    ).select(
        mask,
        masks.mask_to_hours(mask),
        masks.first_hour(date, mask),
        masks.last_hour(date, mask),
        masks.consecutive_runs(mask),
        masks.longest_hole(mask),
    )
    assert collect_sorted_rows(result_df) == sorted(map(build_expected_row, hour_sets))


def test_hour_mask_ignores_duplicates_null_timestamps_and_unmet_conditions(spark):
    end_of_day = at(24) - timedelta(microseconds=1)
    rows = [
        ("A", at(0), True),
        ("A", at(0.5), True),
        ("A", end_of_day, True),
        ("A", at(3), None),
    ]
    rows += [("B", None, True), ("B", at(4), False)]
    times_df = spark.createDataFrame(
        rows, "key string, time timestamp_ntz, wanted boolean"
    )
    result_df = times_df.groupBy("key").agg(masks.hour_mask(col("time"), col("wanted")))
    assert collect_sorted_rows(result_df) == [("A", make_hour_mask([0, 23])), ("B", 0)]
