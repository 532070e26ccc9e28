"""Seasonal baselines per station and time slot (local hour of day, weekday or weekend)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    hour,
    least,
    lit,
    log2,
    map_from_entries,
    rint,
    struct,
    try_divide,
    try_element_at,
    var_samp,
    when,
)

from velolake.functions.aggregates import sum_where
from velolake.functions.parsing import all_not_null
from velolake.functions.times import HOURS_OF_DAY, is_weekend, local_time
from velolake.functions.weather import ADVERSE

BASELINE_KEYS = ("station_id", "local_weekend", "local_hour")
MEASURES = ("net_change", "turnover", "departures", "previous_bikes")

# Pseudo-count, in hours, used to shrink each slot mean toward its station mean.
PRIOR_HOURS = 2
# Counts up to this multiple of the station's typical count get full weight.
OUTLIER_SCALE_MULTIPLE = 32

_SUM_COLUMNS = [
    f"{scope}_{name}"
    for scope in ("slot", "adjacent", "station")
    for name in ("hours", *MEASURES)
]


def downweight_outliers(flows: DataFrame, *extra_columns: str) -> DataFrame:
    """Add a row weight (``trust``) and station ``scale``, and multiply the measures by the weight.

    A single overflowed counter would otherwise dominate a fit. The scale is the geometric mean of
    a station's counts, which is robust to such outliers. The weight is 1 up to
    ``OUTLIER_SCALE_MULTIPLE`` times the scale, with inverse-square decay beyond that. No rows are
    dropped, and stations of all sizes are treated alike. ``extra_columns`` also affect the weight.
    """
    names = ("nb_bikes", "previous_bikes", *extra_columns)
    counts = (F.abs(col(name).cast("double")) for name in names)
    magnitude = greatest(lit(1.0), *counts)
    station_window = Window.partitionBy("station_id")
    weight = least(OUTLIER_SCALE_MULTIPLE * col("scale") / magnitude, lit(1.0)) ** 2
    weighted = {
        name: rint(col("trust") * col(name)).cast("bigint") for name in MEASURES
    }
    scale = F.pow(2, avg(ceil(log2(magnitude))).over(station_window))
    return (
        flows.withColumn("scale", scale)
        .withColumn("trust", weight)
        .withColumns(weighted)
    )


def with_local_slot(df: DataFrame) -> DataFrame:
    """Add the hour of day and a weekend flag, both in local time."""
    local_ts = col("local_time")
    return (
        df.withColumn("local_time", local_time(col("join_hour")))
        .withColumns(
            {"local_weekend": is_weekend(local_ts), "local_hour": hour(local_ts)}
        )
        .drop("local_time")
    )


def fit_baselines(flows: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum the ``MEASURES`` over each slot, its adjacent hours and its whole station.

    The sums are integers, so they do not depend on row order. Any ``extra_aggs`` are computed per
    slot in the same pass.
    """
    station_window = Window.partitionBy("station_id")
    adjacent_window = (
        Window.partitionBy(*BASELINE_KEYS[:2]).orderBy("local_hour").rangeBetween(-1, 1)
    )
    sums = (F.sum(name).alias(f"slot_{name}") for name in MEASURES)
    slots = flows.groupBy(*BASELINE_KEYS).agg(
        count("*").alias("slot_hours"), *sums, *extra_aggs
    )
    window_sums = {}
    for name in ("hours", *MEASURES):
        slot_sum = col(f"slot_{name}")
        window_sums[f"station_{name}"] = F.sum(slot_sum).over(station_window)
        window_sums[f"adjacent_{name}"] = (
            F.sum(slot_sum).over(adjacent_window) - slot_sum
        )
    return slots.withColumns(window_sums)


def with_baselines(
    df: DataFrame, baselines: DataFrame, in_sample: bool = False
) -> DataFrame:
    """Add ``usual_``, ``adjacent_`` and ``station_`` means of each measure; 0 for unseen slots.

    With ``in_sample``, each row is excluded from its own slot's mean (leave-one-out). This limits
    target leakage, which would make a model trained on these rows rely too much on the baseline.

    Each station's slots are joined as one map, so input partitioned by station is not reshuffled.
    """

    def compute_means(name: str) -> dict[str, Column]:
        station_mean = col(f"station_{name}") / col("station_hours")

        def smooth_mean(total: Column, hours: Column) -> Column:
            return (total + PRIOR_HOURS * station_mean) / (hours + PRIOR_HOURS)

        total, hours = col(f"slot_{name}"), col("slot_hours")
        if in_sample:
            total, hours = total - col(name), hours - 1
        return {
            f"usual_{name}": smooth_mean(total, hours),
            f"adjacent_{name}": smooth_mean(
                col(f"adjacent_{name}"), col("adjacent_hours")
            ),
            f"station_{name}": station_mean,
        }

    columns = [
        coalesce(mean, lit(0.0)).alias(alias)
        for name in MEASURES
        for alias, mean in compute_means(name).items()
    ]
    slot = col("local_weekend").cast("int") * HOURS_OF_DAY + col("local_hour")
    station_baselines = (
        baselines.filter(all_not_null(*BASELINE_KEYS))
        .repartition("station_id")
        .groupBy("station_id")
        .agg(
            map_from_entries(collect_list(struct(slot, struct(*_SUM_COLUMNS)))).alias(
                "_slots"
            )
        )
    )
    return (
        df.join(station_baselines, "station_id", "left")
        .withColumn("_sums", try_element_at("_slots", slot))
        .select(*df.columns, "_sums.*")
        .select(*df.columns, *columns)
    )


def adverse_ratio_aggregates(change: Column) -> list[Column]:
    """Return the per-slot flow-hour aggregates required by ``estimate_adverse_ratio``."""
    is_adverse = col("weather_class") == ADVERSE
    return [
        count(when(is_adverse, change)).alias("adverse_hours"),
        var_samp(when(is_adverse, change)).alias("adverse_variance"),
        var_samp(when(~is_adverse, change)).alias("other_variance"),
        var_samp(change).alias("variance"),
    ]


def estimate_adverse_ratio(slots: DataFrame) -> float:
    """Estimate the within-slot ratio of ridership in adverse to other weather; 1 if unknown.

    With random hires and returns, ridership scales the variance of the hourly change rather than
    its magnitude. Variances are therefore compared within slots observed under both conditions,
    normalized so that busy stations carry no more weight than quiet ones.
    """
    variance_cols = ("adverse_variance", "other_variance")
    weight = col("adverse_hours") - 1

    def normalize_variance(name: str) -> Column:
        weighted_sum = sum_where(all_not_null(*variance_cols), weight * col(name))
        return try_divide(weighted_sum, avg("variance")).alias(name)

    stations = slots.groupBy("station_id").agg(*map(normalize_variance, variance_cols))
    (ratio,) = stations.agg(try_divide(*map(F.sum, variance_cols))).first()
    return round(ratio or 1.0, 6)
