"""Readers for corpus tables and helpers for filtering rows by document key."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number, struct, to_json

from velolake.llm.columns import document_key


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


def read_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the 0/1 ``quality`` and ``toxic`` labels, which cover a subset of ``doc_id`` values."""
    return spark.read.parquet(f"{corpus_dir}/labels.parquet")


def with_document_key(docs: DataFrame) -> DataFrame:
    """Add a ``document`` key, nesting the input columns under ``row`` to avoid name collisions."""
    return docs.select(document_key().alias("document"), struct("*").alias("row"))


def keep_documents(docs: DataFrame, selected_docs: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each ``document`` key in ``selected_docs``.

    Ties between rows with the same id and text are broken deterministically by the other columns.
    These duplicates are pruned before the shuffle, which the join then reuses.
    """
    tiebreaker = to_json(col("row").dropFields("text"))
    rank = row_number().over(Window.partitionBy("document").orderBy(tiebreaker))
    deduplicated = with_document_key(docs).withColumn("rank", rank).filter("rank = 1")
    selected_keys = selected_docs.select("document").hint("shuffle_hash")
    return deduplicated.join(selected_keys, "document", "left_semi").select("row.*")
