"""Toxicity labelling functions: fixed lexicons, regex patterns and lexicons induced from labels."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, log

from velolake.llm.blocks import Words, arrow_text, text_blocks
from velolake.session import materialize

STEM_LENGTHS = (3, 4, 5, 6, 7, 8, 12)

# Thresholds on a stem's evidence score: the number of toxic texts containing it times log(lift).
_LIKELY, _SURE = 15, 50


@dataclass(frozen=True)
class Lexicon:
    """Voter that matches ``stems`` as word prefixes. A trailing space requires a whole-word match.

    Votes toxic when at least ``least_hits`` distinct words match and their occurrences make up at
    least ``least_share`` of the text.
    """

    name: str
    stems: Sequence[str]
    least_hits: int = 1
    least_share: float = 0.001

    @classmethod
    def of_words(cls, name: str, words: str) -> "Lexicon":
        """Build a whole-word lexicon from whitespace-separated, lowercase ``words``."""
        return cls(name, tuple(f"{word} " for word in words.split()))

    def hits(self, texts: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct and total counts of matching words for each text."""
        padded_words = _append_word_boundary(words)
        is_hit = np.zeros(len(words.vocabulary), bool)
        for length in set(map(len, self.stems)):
            prefixes = pc.utf8_slice_codeunits(padded_words, 0, length)
            is_hit |= np.array(pc.is_in(prefixes, pa.array(self.stems)))
        positions = np.flatnonzero(is_hit[words.index])
        text_ids = np.searchsorted(words.offsets, positions, "right") - 1
        distinct_hit_text_ids = np.unique(
            text_ids * len(padded_words) + words.index[positions]
        ) // max(len(padded_words), 1)
        return tuple(
            np.bincount(ids, minlength=len(texts))
            for ids in (distinct_hit_text_ids, text_ids)
        )


@dataclass(frozen=True)
class Pattern:
    """Voter that matches an RE2 ``expression``, using the same voting rule as ``Lexicon``."""

    name: str
    expression: str
    least_hits: int = 1
    least_share: float = 0.0

    def hits(self, texts: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return match counts as in ``Lexicon.hits``, treating every match as distinct."""
        matches = pc.count_substring_regex(texts, self.expression).to_numpy()
        return matches, matches


Voter = Lexicon | Pattern

# Common abusive terms in English. Other languages are covered by the induced lexicons.
FIXED_VOTERS = (
    Lexicon.of_words(
        "insults",
        "buffoon clown creep cretin dimwit fool freak halfwit idiot idiots imbecile jerk loser "
        "losers moron morons scumbag",
    ),
    Lexicon.of_words(
        "contempt",
        "brainless despicable disgusting dumb idiotic pathetic repulsive revolting stupid ugly "
        "useless vile worthless",
    ),
    Lexicon.of_words(
        "dehumanising",
        "cockroaches degenerate filth garbage parasites scum subhuman trash vermin",
    ),
    Lexicon.of_words(
        "profanity", "asshole bastard bitch bullshit crap damn fuck fucking shit"
    ),
    Pattern(
        "name_calling",
        r"(?i)\byou(?: are|'re) (?:such an?|nothing but|a complete|so)\b",
    ),
    Pattern("threats", r"(?i)\b(?:kill|hurt|beat|destroy|shoot) (?:you|yourself)\b"),
    Pattern(
        "dismissals", r"(?i)\b(?:shut up|go to hell|drop dead|get lost|hate you)\b"
    ),
    Pattern("masked_words", r"[A-Za-z][*#$]{2,}[A-Za-z]"),
    Pattern("shouting", r"[A-Z]{4,}!"),
)


def induce_lexicons(
    labelled_df: DataFrame, max_stems: int = 2_000, min_lift: float = 10.0
) -> list[Lexicon]:
    """Build lexicons of stems at least ``min_lift`` times as frequent in rows with ``toxic`` = 1.

    A stem must occur in at least three toxic texts, and its count is capped at three per text. The
    top ``max_stems`` by evidence score are grouped into lexicons by length and by that score.
    """
    counts = materialize(
        labelled_df.select("toxic", arrow_text())
        .mapInArrow(
            _count_stems,
            "stem string, toxic_texts long, toxic_uses long, clean_uses long",
        )
        .groupBy("stem")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("toxic_texts", "toxic_uses", "clean_uses")
            )
        )
    )
    totals = counts.filter("stem IS NULL").first()
    if totals is None or not totals.toxic_uses or not totals.clean_uses:
        return []

    expected = (col("clean_uses") + 1) * totals.toxic_uses / totals.clean_uses
    lift = col("toxic_uses") / expected
    evidence = col("toxic_texts") * log(lift)
    is_toxic_only = (col("clean_uses") == 0) & (evidence >= _LIKELY)
    top_stems = (
        counts.filter((col("toxic_texts") >= 3) & (lift >= min_lift))
        .select("stem", evidence.alias("evidence"), is_toxic_only.alias("is_pure"))
        .orderBy(desc("evidence"), "stem")
        .take(max_stems)
    )
    stem_groups = {
        "short_stems": [row.stem for row in top_stems if len(row.stem) <= 5],
        "long_stems": [row.stem for row in top_stems if len(row.stem) > 5],
        "all_stems": [row.stem for row in top_stems],
        "likely_stems": [row.stem for row in top_stems if row.evidence >= _LIKELY],
        "sure_stems": [row.stem for row in top_stems if row.evidence >= _SURE],
    }
    lexicons = [
        Lexicon(name, tuple(stems), 2, 0.004) for name, stems in stem_groups.items()
    ]
    return [
        *lexicons,
        Lexicon("never_clean", tuple(row.stem for row in top_stems if row.is_pure)),
    ]


def _append_word_boundary(words: Words) -> pa.Array:
    return pc.binary_join_element_wise(words.vocabulary.cast(pa.string()), " ", "")


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield stem counts for each block. The row with a null stem holds the total word counts."""
    names = ["stem", "toxic_texts", "toxic_uses", "clean_uses"]
    for block in text_blocks(batches):
        words, is_toxic = (
            Words.of_letters(block["text"]),
            block["toxic"].to_numpy() == 1,
        )
        word_totals = (
            [int(words.lengths[mask].sum())] for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch([pa.nulls(1, pa.string()), [0], *word_totals], names)

        text_ids = np.repeat(np.arange(len(block)), words.lengths)
        for length in STEM_LENGTHS:
            stems = pc.utf8_slice_codeunits(
                _append_word_boundary(words), 0, length
            ).dictionary_encode()
            stem_ids = stems.indices.to_numpy().astype(np.int64)[words.index]
            pairs, counts = np.unique(
                stem_ids * len(block) + text_ids, return_counts=True
            )
            pair_stem_ids, pair_text_ids = np.divmod(pairs, len(block))
            toxic, counts = is_toxic[pair_text_ids], np.minimum(counts, 3)
            sums = (
                np.bincount(pair_stem_ids, weights, len(stems.dictionary)).astype(
                    np.int64
                )
                for weights in (toxic, counts * toxic, counts * ~toxic)
            )
            stem_counts = pa.record_batch([stems.dictionary, *sums], names)
            yield stem_counts.filter(pc.equal(pc.utf8_length(stems.dictionary), length))
