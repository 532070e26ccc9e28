"""Readers for a data extract: the poll, bronze and silver tables of both feeds, and the depots."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from velolake.sources import files, schemas
from velolake.sources.feeds import BIKE, FEEDS, WEATHER, Feed
from velolake.sources.silver_tables import SilverTable

_SILVER_TABLES = {BIKE: "station_readings", WEATHER: "weather_readings"}


@dataclass(frozen=True)
class Extract:
    """The seven tables in a data directory. Each ``<name>.parquet`` may be a file or a directory.

    Jobs that read only silver can also use a lake root as the data directory.
    """

    spark: SparkSession
    folder: str

    def polls(self, feed: Feed) -> DataFrame:
        """Read the feed's polls, one row per HTTP attempt."""
        path = f"{self.folder}/{feed.name}_polls.parquet"
        return files.read_parquet(self.spark, path, schemas.POLLS)

    def bronze_paths(self) -> dict[Feed, str]:
        """Return the bronze table path for each feed."""
        return {feed: f"{self.folder}/bronze_{feed.name}.parquet" for feed in FEEDS}

    def silver_paths(self) -> dict[Feed, str]:
        """Return the silver table path for each feed."""
        return {feed: self._silver_path(feed) for feed in FEEDS}

    def bronze(self, feed: Feed) -> DataFrame:
        """Read the feed's bronze table, one nested row per ingested record."""
        return files.read_parquet(
            self.spark, self.bronze_paths()[feed], feed.bronze_schema
        )

    def silver(self, feed: Feed) -> DataFrame:
        """Read the feed's silver table, one flattened row per record and poll."""
        return files.read_parquet(
            self.spark, self._silver_path(feed), feed.silver_schema
        )

    def depots(self) -> DataFrame:
        """Read the depots where trucks load, one row per depot."""
        return files.read_parquet(
            self.spark, f"{self.folder}/depots.parquet", schemas.DEPOTS
        )

    def bronze_stream(self, feed: Feed) -> DataFrame:
        """Read the feed's bronze table as a file stream."""
        return files.stream_parquet(
            self.spark, self.bronze_paths()[feed], feed.bronze_schema
        )

    def silver_stream(self, feed: Feed) -> DataFrame:
        """Read the feed's silver table as a file stream."""
        return files.stream_parquet(
            self.spark, self._silver_path(feed), feed.silver_schema
        )

    def _silver_path(self, feed: Feed) -> str:
        extract_path = f"{self.folder}/{_SILVER_TABLES[feed]}.parquet"
        if files.exists(self.spark, extract_path):
            return extract_path
        return SilverTable(self.spark, self.folder, feed).current_path() or extract_path
