"""Registry of named queries, which take a session and a data directory and return a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from velolake.analytics import queries as analytics
from velolake.models import queries as models
from velolake.plans import queries as lake
from velolake.plans import stages
from velolake.quality import queries as quality
from velolake.rebalancing import queries as rebalancing
from velolake.spatial import queries as spatial
from velolake.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in (
            lake,
            stages,
            streaming,
            quality,
            analytics,
            spatial,
            rebalancing,
            models,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
