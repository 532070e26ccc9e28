"""Parquet I/O and file utilities for any file system that Spark can read."""

from collections.abc import Iterable
from contextlib import closing

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

MAX_BYTES_PER_BATCH = 512 * 2**30


def read_parquet(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema."""
    return spark.read.schema(schema).parquet(path)


def build_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Build a file stream reader that batches a large backlog, so a restart redoes only one batch.

    ``maxFileAge`` is raised because by default Spark skips files modified more than a week before
    the newest one it has seen.
    """
    return spark.readStream.options(
        maxBytesPerTrigger=MAX_BYTES_PER_BATCH, maxFileAge="36500d"
    )


def stream_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a file stream."""
    reader = build_stream_reader(spark).schema(schema)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.isFile(hadoop_path):
        # The file source requires a directory or a glob, so match the single file with a glob.
        path = f"{hadoop_path.getParent().toString()}/{{{hadoop_path.getName()}}}"
    return reader.parquet(path)


def replace_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return read_parquet(rows.sparkSession, path, rows.schema)


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str | StructType
) -> DataFrame:
    """Create a small or empty DataFrame as a local relation, so no Python worker is started."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_scan_size_bytes(rows: DataFrame) -> int:
    """Return the total size of the input files of ``rows``, using Spark's existing file listing.

    Bucketed tables are excluded because their bucket count determines the number of tasks.
    """
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = 0
    for leaf in (leaves.apply(i) for i in range(leaves.size())):
        if leaf.nodeName() == "LogicalRelation":
            table = leaf.catalogTable()
            if table.isEmpty() or table.get().bucketSpec().isEmpty():
                relation = leaf.relation()
                is_file_source = (
                    relation.getClass().getSimpleName() == "HadoopFsRelation"
                )
                total_bytes += relation.sizeInBytes() if is_file_source else 0
    return total_bytes


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def set_flag(spark: SparkSession, path: str, is_on: bool = True) -> None:
    """Write a flag file at ``path``: one byte if the flag is on, empty otherwise."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        if is_on:
            stream.write(1)


def is_flag_on(spark: SparkSession, path: str) -> bool:
    """Return the value ``set_flag`` last wrote at ``path``, or False if the file is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).getLen() > 0


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    with closing(fs.create(temp_path, True)) as stream:
        stream.write(bytearray(text.encode()))
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"Another job has written {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def read_committed_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, raising if a write to it is in progress or has failed."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.isDirectory(hadoop_path):
        if not len(fs.listStatus(hadoop_path)) or exists(spark, f"{path}/_temporary"):
            raise FileNotFoundError(f"The write of {path} did not finish")
    return read_parquet(spark, path, schema)


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` against the working directory if it is relative."""
    if path.startswith("/") or ":/" in path:
        return path
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(
    spark: SparkSession, base_dir: str, pattern: str, last: int = 0
) -> list[str]:
    """Return the sorted paths matching the glob ``pattern``, relative to ``base_dir``.

    If ``last`` is set, return only that many paths from the end of the list.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{base_dir}/{pattern}")
    depth = pattern.count("/") + 1
    statuses = fs.globStatus(hadoop_path) or []
    matches = (statuses[i].getPath().toString() for i in range(len(statuses))[-last:])
    return ["/".join(path.split("/")[-depth:]) for path in matches]


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
