"""Test every corpus query on multi-megabyte text, invalid UTF-8 and all-null rows."""

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from tests.llm.support import generate_text
from velolake.llm import queries
from velolake.sources.files import create_literal_df

# The password and the corrupted bytes are synthetic test data.
ROWS = [
    (1, f"{generate_text(0, 300_000)} password=madeup12345".encode(), "en"),
    (
        2,
        generate_text(1, 40).encode()
        + b" \xff\xe2\x82 \xed\xa0\x80 password=madeup12345 \xf0",
        "en",
    ),
    (3, generate_text(2, 40).encode(), None),
    (None, None, None),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("extreme")
    docs = create_literal_df(spark, ROWS, "doc_id bigint, text binary, lang string")
    docs.withColumn("text", col("text").cast("string")).write.parquet(
        f"{path}/documents.parquet"
    )
    label_rows = [(1, 1, 0), (2, 1, 1), (3, None, None), (None, 1, 1)]
    labels = create_literal_df(
        spark, label_rows, "doc_id bigint, quality int, toxic int"
    )
    labels.write.parquet(f"{path}/labels.parquet")
    return str(path)


@pytest.mark.parametrize(
    "query",
    [
        queries.packing,
        queries.secret_scan,
        queries.quality_rules,
        queries.sentence_pieces,
        queries.language_id,
        queries.quality_classifier,
        queries.line_dedup,
        queries.toxicity,
        queries.exact_dedup,
        queries.jaccard_join,
    ],
)
def test_query_returns_result_for_every_document(spark, folder, query):
    assert {row.doc_id for row in query(spark, folder).collect()} == {1, 2, 3, None}


def test_pipeline_packs_every_document_with_text(spark, folder):
    assert {
        piece.doc_id for piece in corpus_pipeline.run_pipeline(spark, folder).collect()
    } == {1, 2, 3}
