"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the corpus directory. Every
stage except the last returns a DataFrame of documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from velolake.llm.corpus import read_documents
from velolake.llm.exact_dedup import drop_duplicates
from velolake.llm.jaccard_join import JaccardJoin
from velolake.llm.quality_rules import drop_rejected
from velolake.llm.queries import packed_pieces
from velolake.llm.secret_scan import SecretScanner
from velolake.session import new_scratch_path
from velolake.sources.files import read_parquet


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_rejected(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the row with the largest ID.

    Null text is treated as empty, and non-null IDs take precedence over null IDs.
    """
    return drop_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest ID.

    Texts without words never match, and non-null IDs take precedence over null IDs.
    """
    return JaccardJoin(threshold=0.75, width=5).drop_near_copies(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``. All rows are kept and null text stays null."""
    redacted_df = SecretScanner().redact(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences, returning one row per piece with its token IDs.

    Null text is treated as empty.
    """
    return packed_pieces(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, passing each output on as Parquet in shared storage."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{scratch_dir}/{name}")
        docs = read_parquet(spark, f"{scratch_dir}/{name}", stage_df.schema)
    return docs
