"""Queries that run each corpus operator on a full corpus directory with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from velolake.llm.columns import in_fold
from velolake.llm.corpus import read_documents, read_labels
from velolake.llm.exact_dedup import mark_duplicates
from velolake.llm.jaccard_join import JaccardJoin
from velolake.llm.kneser_ney import TrigramModel
from velolake.llm.language_id import LanguageFilter
from velolake.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from velolake.llm.packing import pack_documents
from velolake.llm.quality_classifier import classify
from velolake.llm.quality_rules import BASE_RULES, assess_quality
from velolake.llm.secret_scan import ENTROPY_KIND, SIGNATURES, SecretScanner
from velolake.llm.sentence_pieces import encode_documents
from velolake.llm.toxicity import ToxicityModel
from velolake.llm.vocabularies import read_vocabulary
from velolake.operators.joins import broadcast_if_small

PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
PIECE_MODEL = "piece_bpe_32k.model"
TOXICITY_THRESHOLD = 0.7


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into windows of up to 2,048 tokens and add a checksum of each piece's ids."""
    pieces = pack_documents(
        docs, read_vocabulary(PACKING_VOCABULARY), END_OF_DOCUMENT_ID
    )
    leading_cols = ["doc_id", "start", "length"]
    other_cols = (name for name in pieces.columns if name not in leading_cols)
    return pieces.select(*leading_cols, crc32("ids").alias("ids_crc32"), *other_cols)


def packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the window, step and worker assigned to each piece of each document."""
    return packed_pieces(read_documents(spark, sf_dir)).drop("ids")


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of signature matches."""

    def count_spans(kind: str) -> Column:
        spans = F.filter("spans", lambda span: span.kind == kind)
        return size(spans).cast("bigint").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    signature_spans = F.filter("spans", lambda span: span.kind != ENTROPY_KIND)
    scanned = SecretScanner().scan(read_documents(spark, sf_dir))
    return scanned.select(
        "doc_id",
        *(count_spans(signature.kind) for signature in SIGNATURES),
        sha2(format_spans(signature_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's main quality metrics, whether it is kept, and the rules it fails."""
    base_rule_names = lit([rule.name for rule in BASE_RULES])
    return assess_quality(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rule_names).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def sentence_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each document with SentencePiece and flag whether its ids round-trip to the text."""
    encoded = encode_documents(
        read_documents(spark, sf_dir), read_vocabulary(PIECE_MODEL)
    )
    return encoded.withColumn("n_tokens", size("ids").cast("bigint"))


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the corpus."""
    docs = read_documents(spark, sf_dir)
    is_held_out = in_fold(4, 2)
    predictions = LanguageFilter.fit(docs.filter(~is_held_out)).predict(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify documents by perplexity under a model trained on all those labelled high quality."""
    docs = read_documents(spark, sf_dir)
    train_ids = broadcast_if_small(
        read_labels(spark, sf_dir).filter("quality = 1").select("doc_id")
    )
    return classify(docs, TrigramModel.fit(docs.join(train_ids, "doc_id", "left_semi")))


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the boilerplate lines dropped from each document and hash the remaining text."""
    docs = read_documents(spark, sf_dir)
    bitmaps = build_keep_bitmaps(docs, min_chars=40, min_documents=5, keep="largest")
    return apply_bitmaps(docs, bitmaps).select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the corpus."""
    docs = read_documents(spark, sf_dir)
    is_held_out = in_fold(3, 1)
    model = ToxicityModel.fit(
        docs.filter(~is_held_out), read_labels(spark, sf_dir).filter(~is_held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark each group's largest id as kept."""
    return mark_duplicates(read_documents(spark, sf_dir), keep="largest").drop(
        "document"
    )


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    components = JaccardJoin(threshold=0.75, width=5).components(
        read_documents(spark, sf_dir)
    )
    return components.select("doc_id", "n_shingles", "component_id")
