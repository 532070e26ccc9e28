"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from velolake.sources.files import create_literal_df

Row = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    block component content count document first ids keep_id kept key label length lines n_words
    node position rank row score shard size spans start toxic verdict
""".split()

_SPECIAL_CHARS_TEXT = "😀 é x y\x00z ﻿ ▁ ΟΔΟΣ İ 漢字 <|endoftext|> it's"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta ri vo pe du"
) -> str:
    """Generate text from synthetic words mixed with a few English stop words."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()

    def generate_word() -> str:
        if rng.random() < 0.2:
            return rng.choice(["the", "of", "and", "to"])
        return "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))

    return " ".join(generate_word() for _ in range(num_words))


def edge_case_rows() -> list[Row]:
    """Return rows that cover common edge cases.

    Includes nulls, blanks, duplicate rows and IDs, extreme IDs, special characters and long texts.
    """
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "one"),
        (5, "ONE"),
        (6, generate_text(1, 40)),
        (6, generate_text(1, 40)),
        (7, generate_text(2, 40)),
        (7, generate_text(3, 40)),
        (None, generate_text(4, 40)),
        (None, generate_text(2, 40)),
        (None, None),
        (8, f"Ärger {_SPECIAL_CHARS_TEXT}"),
        (9, f"ärger {_SPECIAL_CHARS_TEXT}"),
        (10, "\n".join(generate_text(100 + line, 50) for line in range(600))),
        (11, "a" * 50_000),
        (12, "12 345 !!! ..."),
        (-(2**63), "  two   words \n"),
        (2**63 - 1, "two words"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Row], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from ``rows``, with extra columns to expose name collisions."""
    docs = create_literal_df(spark, rows, "doc_id bigint, text string").repartition(
        num_partitions
    )
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort ``rows`` with nulls first, matching the order of ``collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
