"""Bike and weather feed definitions, with their paths in each layer of the lake."""

from dataclasses import dataclass

from velolake.sources import schemas


@dataclass(frozen=True)
class Feed:
    """A polled JSON feed and its schemas before and after flattening."""

    name: str
    record_schema: str
    silver_schema: str
    list_member: str

    @property
    def bronze_schema(self) -> str:
        """The schema of parsed records: the feed's schema with lowercase field names."""
        return self.record_schema.lower()

    def bronze_path(self, lake_root: str) -> str:
        """Return the landing directory for raw JSON."""
        return f"{lake_root}/bronze/{self.name}"

    def silver_path(self, lake_root: str) -> str:
        """Return the directory containing the versions of the silver Parquet table."""
        return f"{lake_root}/silver/{self.name}"

    def streamed_silver_path(self, lake_root: str) -> str:
        """Return the streaming sink path. It has a commit log, so batch jobs never write to it."""
        return f"{lake_root}/silver/streamed_{self.name}"


BIKE = Feed("bike", schemas.BIKE_RECORD, schemas.SILVER_BIKE, "additionalProperties")
WEATHER = Feed("weather", schemas.WEATHER_RECORD, schemas.SILVER_WEATHER, "weather")
FEEDS = (BIKE, WEATHER)
