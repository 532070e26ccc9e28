"""Scratch lakes that let the named queries run jobs without modifying persistent data."""

import uuid
from datetime import datetime

from pyspark.sql import SparkSession

from velolake.session import new_scratch_path
from velolake.sources.warehouse import Warehouse

# Fixed audit timestamp, so that the output of trial runs can be compared.
RUN_CLOCK = datetime(2024, 12, 1)


def create_scratch_lake(spark: SparkSession) -> str:
    """Return the root path of a new, empty lake in the shared directory."""
    return new_scratch_path(spark, "lake")


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create a scratch warehouse with a unique namespace to avoid overwriting published tables."""
    return Warehouse(spark, create_scratch_lake(spark), f"trial_{uuid.uuid4().hex}")
