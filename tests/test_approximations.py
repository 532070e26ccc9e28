"""Test sketch-based reports against exact results."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import rand

from tests.support.compare import ask, collect_sorted_rows
from velolake.analytics import availability
from velolake.analytics.queries import occupancy_quantiles, starved_station_counts
from velolake.quality.queries import feed_freshness_quantiles


@pytest.fixture(params=["sample_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(values, estimates: dict[float, float], rank_error: float) -> None:
    for quantile, estimate in estimates.items():
        assert (values == estimate).any()
        assert (values < estimate).mean() <= quantile + rank_error
        assert (values <= estimate).mean() >= quantile - rank_error


def test_occupancy_quantiles(spark, folder):
    groups = ask(
        folder,
        """SELECT weather_class, hour_of_day, nb_bikes / nb_docks AS occupancy
           FROM changes_in_weather WHERE nb_docks > 0""",
    ).groupby(["weather_class", "hour_of_day"])
    report = occupancy_quantiles(spark, folder).collect()
    assert len(report) == len(groups)
    for row in report:
        values = groups.get_group(row[:2]).occupancy
        assert row.station_hours == len(values)
        assert_quantiles(values, {0.1: row.p10, 0.5: row.p50, 0.9: row.p90}, 0.005)


def test_freshness_quantiles(spark, folder):
    groups = ask(
        folder,
        """SELECT feed, processed_at::DATE AS load_date,
                  floor((epoch_us(processed_at) - epoch_us(observation_time)) / 1e6) AS lag
           FROM (SELECT 'bike' AS feed, observation_time, processed_at FROM station_readings
                 UNION ALL SELECT 'weather', observation_time, processed_at FROM weather_readings)
           WHERE observation_time IS NOT NULL""",
    ).groupby(["feed", "load_date"])
    report = feed_freshness_quantiles(spark, folder).collect()
    assert len(report) == len(groups)
    for row in report:
        lag = groups.get_group(row[:2]).lag
        assert row[2:5] == (len(lag), (lag < 0).sum(), (lag > 86_400).sum())
        assert_quantiles(lag, dict(zip((0.5, 0.95, 0.99), row[5:], strict=True)), 0.001)


def test_starved_station_counts_are_exact_for_small_network(spark, folder):
    starved_pdf = ask(
        folder,
        """SELECT observation_time::DATE AS day, station_id FROM station_readings
           WHERE nb_bikes = 0 AND nb_docks > 0 AND day IS NOT NULL AND station_id IS NOT NULL""",
    )

    def count_stations(end_date, days: int) -> int:
        return starved_pdf[
            starved_pdf.day.between(end_date - timedelta(days - 1), end_date)
        ].station_id.nunique()

    expected = [
        (
            day,
            len(rows),
            count_stations(day, 1),
            count_stations(day, 7),
            count_stations(day, 100_000),
        )
        for day, rows in starved_pdf.groupby("day")
    ]
    assert collect_sorted_rows(starved_station_counts(spark, folder)) == expected


def test_large_starved_counts_are_within_tolerance_and_ignore_order_and_duplicates(
    spark,
):
    # Two days of 150,000 synthetic stations each, 250,000 distinct in total.
    readings_df = spark.range(300_000).selectExpr(
        "concat('S', id % 250000) AS station_id",
        "timestampadd(DAY, id div 150000, TIMESTAMP_NTZ '2024-10-21 08:00:00') AS observation_time",
        "0 AS nb_bikes",
        "9 AS nb_docks",
    )

    def estimate_counts(df) -> list[tuple]:
        counts_df = availability.count_starved_stations(
            availability.build_starvation_sketches(df)
        )
        return collect_sorted_rows(
            counts_df, "stations_to_date", "stations_7d", "stations_day"
        )

    first_day, second_day = estimate_counts(readings_df)
    assert first_day == pytest.approx((150_000,) * 3, rel=0.03)
    assert second_day == pytest.approx((250_000, 250_000, 150_000), rel=0.03)
    shuffled_df = (
        readings_df.union(readings_df).repartition(3).sortWithinPartitions(rand(1))
    )
    assert (
        estimate_counts(shuffled_df)
        == estimate_counts(readings_df.coalesce(1))
        == [first_day, second_day]
    )
