"""Test exact deduplication against a pure-Python reference that groups by text."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tests.llm.support import ascii_lower, documents, sort_rows, edge_case_rows
from tests.support.compare import collect_sorted_rows
from velolake.llm.columns import document_key
from velolake.llm.exact_dedup import drop_duplicates, mark_duplicates
from velolake.llm.ranges import range_partition


def brute_force_exact_dedup(rows, select_keep_id):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[ascii_lower(text)].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = select_keep_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        for i, doc_id in enumerate(ids):
            yield doc_id, keep_id, len(ids), i == ids.index(keep_id), digest


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
@pytest.mark.parametrize("crowd_rows", [1, 256])
def test_duplicate_groups_match_brute_force(spark, keep, choose, crowd_rows):
    rows = edge_case_rows() + [
        (100 + n, "Same" if n % 2 else "sAME") for n in range(300)
    ]
    marked_df = mark_duplicates(
        documents(spark, rows), keep, crowd_rows=crowd_rows
    ).drop("document")
    assert collect_sorted_rows(marked_df) == sort_rows(
        brute_force_exact_dedup(rows, choose)
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda column: length(column).cast("bigint"))
    rows = [(n, "the same long opening, then " + "ab"[n % 2]) for n in range(30)]
    marked_df = mark_duplicates(documents(spark, rows), crowd_rows=4).drop("document")
    assert collect_sorted_rows(marked_df) == sort_rows(
        brute_force_exact_dedup(rows, min)
    )


def test_drop_duplicates_keeps_one_unmodified_row_per_text(spark):
    docs = documents(spark, edge_case_rows())
    deduped_df = drop_duplicates(docs)
    assert deduped_df.columns == docs.columns and deduped_df.exceptAll(docs).isEmpty()
    expected_ids = [
        (row[0],) for row in brute_force_exact_dedup(edge_case_rows(), min) if row[3]
    ]
    assert collect_sorted_rows(deduped_df, "doc_id") == sort_rows(expected_ids)


def test_skewed_key_is_split_into_small_shards(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 0, 0, id)) AS text"
    )
    sharded_df = range_partition(
        docs.select(document_key().alias("document"), "text"), ["text"]
    )
    assert (
        sharded_df.groupBy("text", "shard").count().agg(F.max("count")).first()[0] < 200
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_duplicates(documents(spark, [])).isEmpty()


def test_rejects_unknown_keep_strategy(spark):
    with pytest.raises(ValueError, match="keep must be"):
        mark_duplicates(documents(spark, []), keep="first")
