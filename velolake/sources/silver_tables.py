"""Versioned silver tables and resolution of their current paths."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from velolake.sources import files
from velolake.sources.feeds import Feed
from velolake.sources.ledger import Manifest, generate_version_id


@dataclass(frozen=True)
class SilverTable:
    """A feed's silver table, as last committed by either the batch rebuild or the stream."""

    spark: SparkSession
    lake_root: str
    feed: Feed

    def current_path(self) -> str | None:
        """Return the path of the current version, or None if no write has been committed."""
        entries = self._ledger.read()
        if entries.get("writer") == "stream":
            return self.stream_path()
        return f"{self._ledger.folder}/{entries['version']}" if entries else None

    def read(self) -> DataFrame:
        """Read the whole table, raising if no write has been committed."""
        if (path := self.current_path()) is None:
            raise FileNotFoundError(
                f"No finished silver table in {self._ledger.folder}"
            )
        return files.read_parquet(self.spark, path, self.feed.silver_schema)

    def replace(self, df: DataFrame) -> DataFrame:
        """Write and commit ``df`` as a new version, and return a DataFrame that reads from it."""
        version = generate_version_id()
        written_df = files.replace_parquet(df, f"{self._ledger.folder}/{version}")
        self._ledger.record({"writer": "rebuild", "version": version})
        return written_df

    def generation(self) -> str:
        """Return the suffix for the stream's directories, which changes with every rebuild.

        A rebuild may delete rows but the stream is append-only, so it restarts from scratch.
        """
        version = self._ledger.read().get("version")
        return f"-{version}" if version else ""

    def stream_path(self) -> str:
        """Return the directory that the stream appends to."""
        return self.feed.streamed_silver_path(self.lake_root) + self.generation()

    def adopt_stream(self) -> None:
        """Make the stream's output current. Call this once it has caught up with bronze."""
        self._ledger.record({"writer": "stream"})

    @property
    def _ledger(self) -> Manifest:
        return Manifest(self.spark, self.feed.silver_path(self.lake_root))
