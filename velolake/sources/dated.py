"""Date-partitioned tables, so late-arriving data rewrites only the affected partitions."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from velolake.functions.times import date_of
from velolake.operators.locality import TASK_ID
from velolake.sources import files

DATE_COLUMN = "observation_date"

Dates = Collection[date | None]


def collect_distinct_dates(df: DataFrame, time_column: str) -> list[date | None]:
    """Collect the distinct dates in ``df``. The result grows with the date range, not row count."""
    return [day for (day,) in df.select(date_of(col(time_column))).distinct().collect()]


def is_on_dates(time_column: str, dates: Dates) -> Column:
    """Return whether ``time_column`` falls on one of ``dates``. None matches null timestamps."""
    date_col = date_of(col(time_column))
    non_null_dates = [day for day in dates if day is not None]
    return date_col.isin(non_null_dates) | (date_col.isNull() & lit(None in dates))


@dataclass(frozen=True)
class DatedTable:
    """A table partitioned by the date of ``time_column``. Nulls go to the default partition."""

    spark: SparkSession
    path: str
    schema: StructType
    time_column: str
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, dates: Dates | None = None) -> DataFrame:
        """Read the table, pruned to ``dates`` if given. A missing table reads as empty."""
        return self._read_folders(
            lit(True) if dates is None else is_on_dates(DATE_COLUMN, dates)
        )

    def read_dates_of(self, df: DataFrame) -> DataFrame:
        """Read the partitions for the dates present in ``df``."""
        return self.read(collect_distinct_dates(df, self.time_column))

    def read_except(self, dates: Dates) -> DataFrame:
        """Read all partitions except those for ``dates``."""
        return self._read_folders(~is_on_dates(DATE_COLUMN, dates).eqNullSafe(True))

    def on_dates(self, df: DataFrame, dates: Dates) -> DataFrame:
        """Filter ``df`` to the rows that belong in the partitions for ``dates``."""
        return df.filter(is_on_dates(self.time_column, dates))

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer that overwrites the whole table.

        Rebalancing produces a few well-sized files per date and splits skewed dates across tasks.
        Input with a ``TASK_ID`` column is already partitioned that way and is not shuffled again.
        """
        dated_df = df.select(self.schema.names).withColumn(
            DATE_COLUMN, date_of(col(self.time_column))
        )
        balanced_df = (
            dated_df.drop(TASK_ID)
            if TASK_ID in df.columns
            else dated_df.hint("rebalance", DATE_COLUMN)
        )
        return (
            balanced_df.write.format(self.file_format)
            .options(**self.options)
            .partitionBy(DATE_COLUMN)
            .mode("overwrite")
            .option("partitionOverwriteMode", "static")
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self.writer(df).save(self.path)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without modifying existing files."""
        self.writer(df).mode("append").save(self.path)

    def replace_dates(self, df: DataFrame) -> None:
        """Overwrite only the partitions for the dates present in ``df``."""
        self.writer(df).option("partitionOverwriteMode", "dynamic").save(self.path)

    def rewrite(self, dates: Dates, df: DataFrame) -> None:
        """Overwrite the partitions for ``dates`` with ``df``, truncating any that get no rows."""
        self.replace_dates(df)
        for empty_date in set(dates) - set(
            collect_distinct_dates(df, self.time_column)
        ):
            partition_path = f"{self.path}/{DATE_COLUMN}={empty_date or '__HIVE_DEFAULT_PARTITION__'}"
            empty_df = df.select(self.schema.names).drop(DATE_COLUMN).limit(0)
            empty_df.write.save(partition_path, self.file_format, "overwrite")

    def _read_folders(self, partition_filter: Column) -> DataFrame:
        if not files.exists(self.spark, self.path):
            return files.create_literal_df(self.spark, [], self.schema)
        data_fields = [column for column in self.schema if column.name != DATE_COLUMN]
        stored_df = self.spark.read.load(
            self.path,
            self.file_format,
            StructType(data_fields).add(DATE_COLUMN, "date"),
            **self.options,
        )
        return stored_df.filter(partition_filter).select(self.schema.names)
