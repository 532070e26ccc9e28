"""Test the pipeline on a small synthetic corpus that exercises every stage."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.support import documents, edge_case_rows, generate_text
from tests.support.compare import collect_sorted_rows

CLEAN, OTHER, LEAKY = (generate_text(seed, 200) for seed in (50, 51, 52))
ROWS = [
    (21, CLEAN),
    (22, CLEAN.capitalize()),
    (23, OTHER),
    (24, f"{OTHER} and more"),
    (25, "buy ### " * 50),
    # The password is a dummy test value.
    (26, f"{LEAKY} password=madeup12345"),
]


def make_corpus(spark, rows):
    return documents(spark, rows).withColumn("n_chars", length("text").cast("bigint"))


def test_each_stage_transforms_documents_and_preserves_columns(spark):
    docs = make_corpus(spark, ROWS + edge_case_rows())
    input_columns, ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").checkpoint()
        ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")
        ]
        assert docs.columns == input_columns
    assert ids_by_stage == {
        "quality_rules": [None, None, 6, 6, 7, 7, 10, 21, 22, 23, 24, 26],
        "exact_dedup": [None, 6, 7, 7, 10, 22, 23, 24, 26],
        "near_dedup": [None, 6, 7, 7, 10, 22, 23, 26],
        "secret_scan": [None, 6, 7, 7, 10, 22, 23, 26],
    }
    redacted = f"{LEAKY} [REDACTED]"
    assert collect_sorted_rows(docs.filter("doc_id = 26"), "text", "n_chars") == [
        (redacted, len(redacted))
    ]


@pytest.mark.parametrize(("rows", "packed"), [(ROWS, {22, 23, 26}), ([], set())])
def test_run_pipeline_packs_remaining_documents(spark, tmp_path, rows, packed):
    make_corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert {
        piece.doc_id
        for piece in corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect()
    } == packed
