"""Publishing of the star schema to a catalog namespace."""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from velolake.session import validate_required_args, run_concurrently
from velolake.sources import files, schemas
from velolake.sources.dated import DATE_COLUMN, DatedTable
from velolake.sources.ledger import Manifest, generate_version_id

DIM_STATION = "dim_station"
DIM_WEATHER = "dim_weather"
FACT = "fact_station_status"

_SCHEMAS = {
    DIM_STATION: schemas.DIM_STATION,
    DIM_WEATHER: schemas.DIM_WEATHER,
    FACT: schemas.FACT_STATION_STATUS,
}
_HOURLY_TABLES = (DIM_WEATHER, FACT)

# The version of a table that has been streamed into but never published.
_FIRST_VERSION = "v-0"


@dataclass(frozen=True)
class Warehouse:
    """Gold tables under ``<lake_root>/gold/<namespace>``, in any self-describing file format.

    Publishing stages new table versions alongside the live ones and then commits them. The files
    and their manifest are the source of truth, so a new session with an empty catalog can read or
    replace tables from an earlier session. In the catalog, each table name is a view over its
    current version. Columns outside the declared schema are stored, but neither ``read`` nor the
    catalog exposes them.
    """

    spark: SparkSession
    lake_root: str
    namespace: str
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        validate_required_args(lake_root=self.lake_root, namespace=self.namespace)
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", self.namespace):
            raise ValueError(f"Not a plain namespace name: {self.namespace!r}")

    def path(self, name: str, version: str | None = None) -> str:
        """Return the path of table ``name`` at ``version``, defaulting to the current version."""
        return f"{self._folder}/{name}/{version or self.version(name)}"

    def version(self, name: str) -> str:
        """Return the current version of table ``name``."""
        return Manifest(self.spark, self._folder).read().get(name, _FIRST_VERSION)

    def hourly_table(
        self, name: str, schema: StructType | None = None, version: str | None = None
    ) -> DatedTable:
        """Return the fact table or weather dimension, partitioned by the date of ``join_hour``."""
        path = self.path(name, version)
        schema = schema or StructType.fromDDL(_SCHEMAS[name])
        return DatedTable(
            self.spark, path, schema, "join_hour", self.file_format, self.options
        )

    def read(self, name: str) -> DataFrame:
        """Read a star schema table with its declared schema. A missing table reads as empty."""
        if name in _HOURLY_TABLES:
            return self.hourly_table(name).read()
        return self._read_whole(name, _SCHEMAS[name])

    def displaced_by(self, name: str, df: DataFrame) -> DataFrame:
        """Read the rows that ``update(name, df)`` would overwrite, using the schema of ``df``."""
        if name in _HOURLY_TABLES:
            return self.hourly_table(name, df.schema).read_dates_of(df)
        return self._read_whole(name, df.schema)

    def publish(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace the given tables and register them in the catalog as ``<namespace>.<name>``."""
        self.switch(self.stage(tables))

    def stage(self, tables: Mapping[str, DataFrame]) -> dict[str, str]:
        """Write each table in full as a new, uncommitted version and return the version IDs."""
        self._create_namespace()
        write_tasks = {
            name: partial(self._stage, name, df) for name, df in tables.items()
        }
        return run_concurrently(self.spark, write_tasks)

    def switch(self, versions: Mapping[str, str]) -> None:
        """Commit staged ``versions``: atomically for ``read``, then one view at a time for SQL."""
        manifest = Manifest(self.spark, self._folder)
        old_versions = manifest.read()
        manifest.record(versions)
        for name, version in versions.items():
            self._expose(name, version)
            if old_versions.get(name, version) != version:
                self.spark.sql(
                    f"DROP TABLE IF EXISTS {self._listed_as(name, old_versions[name])}"
                )

    def publish_bucketed(
        self, name: str, df: DataFrame, sort_columns: Sequence[str], num_buckets: int
    ) -> DataFrame:
        """Publish a table bucketed by the first of ``sort_columns`` and read it back.

        Windows, joins and aggregations on that column then need no shuffle.
        """
        self._create_namespace()
        version = generate_version_id()
        key = sort_columns[0]
        writer = (
            self._writer(df.repartition(num_buckets, key))
            .bucketBy(num_buckets, key)
            .sortBy(*sort_columns)
        )
        writer.option("path", self.path(name, version)).saveAsTable(
            self._listed_as(name, version)
        )
        self.switch({name: version})
        return self.spark.table(f"{self.namespace}.{name}")

    def update(self, name: str, df: DataFrame) -> None:
        """Overwrite an hourly table's partitions found in ``df``, or the whole station dimension."""
        if name in _HOURLY_TABLES:
            self.hourly_table(name, df.schema).replace_dates(df)
        else:
            self._writer(df).save(self.path(name))
        if self.spark.catalog.tableExists(f"{self.namespace}.{name}"):
            self._register(name)

    def register(self) -> None:
        """Register the existing star schema tables in a catalog that does not have them yet."""
        self._create_namespace()
        for name in _SCHEMAS:
            if files.exists(self.spark, self.path(name)):
                self._register(name)

    def export(
        self, connector: str, get_options: Callable[[str], Mapping[str, str]]
    ) -> None:
        """Overwrite the star schema tables in an external system using any Spark ``connector``.

        ``get_options`` maps a table name to its connector options, such as the destination.
        Raises if any table is missing, since exporting it would truncate the target table.
        """
        if missing := [
            name for name in _SCHEMAS if not files.exists(self.spark, self.path(name))
        ]:
            raise FileNotFoundError(
                f"Not published in {self.namespace}: {', '.join(missing)}"
            )

        def export_table(name: str) -> None:
            self.read(name).write.save(
                format=connector, mode="overwrite", **get_options(name)
            )

        run_concurrently(
            self.spark, {name: partial(export_table, name) for name in _SCHEMAS}
        )

    @property
    def _folder(self) -> str:
        """The warehouse root, made absolute because the catalog would misresolve a relative path."""
        return files.to_absolute_path(
            self.spark, f"{self.lake_root}/gold/{self.namespace}"
        )

    def _create_namespace(self) -> None:
        """Create the namespace apart from the table data, since dropping it deletes its location."""
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} LOCATION :path",
            {"path": f"{self._folder}/_namespace"},
        )

    def _read_whole(self, name: str, schema: str | StructType) -> DataFrame:
        if not files.exists(self.spark, self.path(name)):
            return files.create_literal_df(self.spark, [], schema)
        return self.spark.read.load(
            self.path(name), self.file_format, schema, **self.options
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            df.write.format(self.file_format).options(**self.options).mode("overwrite")
        )

    def _stage(self, name: str, df: DataFrame) -> str:
        version = generate_version_id()
        if name in _HOURLY_TABLES:
            self.hourly_table(name, df.schema, version).replace(df)
        else:
            self._writer(df).save(self.path(name, version))
        self._list(name, version)
        return version

    def _register(self, name: str) -> None:
        version = self.version(name)
        self._list(name, version)
        self._expose(name, version)

    def _listed_as(self, name: str, version: str) -> str:
        return f"{self.namespace}.{name}_{version.replace('-', '_')}"

    def _list(self, name: str, version: str) -> None:
        """Register a version in the catalog as an external table and recover its partitions."""
        table = self._listed_as(name, version)
        partition_clause = (
            f"PARTITIONED BY ({DATE_COLUMN} date)" if name in _HOURLY_TABLES else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({_SCHEMAS[name]}) "
            f"USING {self.file_format} {partition_clause} LOCATION :path",
            {"path": self.path(name, version)},
        )
        if name in _HOURLY_TABLES:
            self.spark.catalog.recoverPartitions(table)
        self.spark.catalog.refreshTable(table)

    def _expose(self, name: str, version: str) -> None:
        """Point the table's view at ``version``. Unlike REPLACE, ALTER never briefly drops it."""
        view = f"{self.namespace}.{name}"
        command = "ALTER" if self.spark.catalog.tableExists(view) else "CREATE"
        self.spark.sql(
            f"{command} VIEW {view} AS SELECT * FROM {self._listed_as(name, version)}"
        )
