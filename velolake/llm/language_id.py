"""Language identification using a bit-sliced Bloom filter of character n-grams."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_or,
    col,
    explode,
    expr,
    get,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
)

from velolake.llm.blocks import Words, arrow_text, splitmix64, sum_by_key, text_blocks
from velolake.session import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
MAX_LANGUAGES = 512

# An n-gram's slot indices come from three bit fields of its 64-bit hash.
_FIELD_BITS = 21
_FIELD_SHIFTS = (0, _FIELD_BITS, 2 * _FIELD_BITS)


@dataclass(frozen=True)
class LanguageFilter:
    """One Bloom filter per language, bit-sliced so that bit n of a slot belongs to language n.

    The bitwise AND of an n-gram's slots gives the mask of all languages that contain it.
    """

    languages: Sequence[str]
    slots: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        slot_bits: int = 20,
        min_rate: float = 2e-6,
        min_relative_rate: float = 0.25,
    ) -> "LanguageFilter":
        """Fit the filter on all rows that have both ``text`` and ``lang``.

        An n-gram is added to a language if its relative frequency there is at least ``min_rate``
        and at least ``min_relative_rate`` times its highest frequency in any language. This filters
        out noise from quotations and occasional mislabeled rows. Only the filter's
        ``2 ** slot_bits`` slots are collected to the driver, not the n-grams.
        """
        if not 0 < slot_bits <= _FIELD_BITS:
            raise ValueError(f"slot_bits must lie between 1 and {_FIELD_BITS}")
        counts = materialize(
            docs.filter(col("lang").isNotNull())
            .select(col("lang").cast("string"), arrow_text())
            .mapInArrow(_count_ngrams, "lang string, gram bigint, uses bigint")
            .groupBy("lang", "gram")
            .agg(F.sum("uses").alias("uses"))
        )
        totals = dict(
            counts.groupBy("lang").sum("uses").orderBy("lang").take(MAX_LANGUAGES + 1)
        )
        if len(totals) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

        lang_index = (
            array_position(lit(list(totals)).cast("array<string>"), col("lang")) - 1
        )
        lang_total = get(lit(list(totals.values())).cast("array<bigint>"), "language")
        hash_fields = (shiftrightunsigned("gram", shift) for shift in _FIELD_SHIFTS)
        slot_masks = (
            counts.withColumn("language", lang_index.cast("int"))
            .withColumn("rate", col("uses") / lang_total)
            .filter(col("rate") >= min_rate)
            .withColumn("top_rate", F.max("rate").over(Window.partitionBy("gram")))
            .filter(col("rate") >= min_relative_rate * col("top_rate"))
            .select("language", explode(array(*hash_fields)).alias("field"))
            .groupBy(pmod("field", lit(2**slot_bits)), shiftright("language", 3))
            .agg(bit_or(expr("shiftleft(1, language % 8)")))
        )
        slot_indices, byte_indices, masks = (
            column.to_numpy() for column in slot_masks.toArrow().columns
        )
        slots = np.zeros((2**slot_bits, (len(totals) + 7) // 8), np.uint8)
        slots[slot_indices, byte_indices] = masks
        return cls(tuple(totals), slots)

    def false_positive_rates(self) -> np.ndarray:
        """Return the estimated false positive rate of each language's Bloom filter."""
        fill_ratios = [
            _has_language_bit(self.slots, i).mean() for i in range(len(self.languages))
        ]
        return np.array(fill_ratios) ** len(_FIELD_SHIFTS)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, based on its full ``text``.

        For each language, counts the matching n-grams and subtracts the expected false positives.
        The language with the highest count is predicted, with ties broken by name, and ``score``
        is its fraction of the total count. Requires no shuffle.

        Returns ``und`` with score 0 if the text is null or has no letters, or if the filter has no
        languages. Null ids and duplicate rows get no special handling, other columns are ignored,
        and empty input returns an empty result.
        """
        broadcast_slots = docs.sparkSession.sparkContext.broadcast(self.slots)
        labels = pa.array([*self.languages, UNDETERMINED])
        fp_rates = self.false_positive_rates()

        def predict_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in text_blocks(batches):
                words = Words.of_letters(block["text"])
                counts = _corrected_counts(words, broadcast_slots.value, fp_rates)
                counts = np.pad(counts, ((0, 0), (0, 1)))
                has_letter = np.array(pc.match_substring_regex(block["text"], r"\pL"))
                label_indices = np.where(
                    has_letter, counts.argmax(axis=1), len(fp_rates)
                )
                scores = (
                    has_letter * counts.max(axis=1) / np.maximum(counts.sum(axis=1), 1)
                )
                yield pa.record_batch(
                    {
                        "doc_id": block["doc_id"],
                        "lang_pred": labels.take(label_indices),
                        "score": scores,
                    }
                )

        texts = docs.select(col("doc_id").cast("bigint"), arrow_text())
        return texts.mapInArrow(
            predict_partition, "doc_id bigint, lang_pred string, score double"
        )


def _has_language_bit(masks: np.ndarray, lang_index: int) -> np.ndarray:
    return (masks[:, lang_index // 8] & (1 << lang_index % 8)) > 0


def _hash_ngrams(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, yield the n-gram hashes of the space-padded words and their word indices."""
    joined = " ".join(["", *vocabulary.to_pylist(), ""])
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    is_letter = code_points != ord(" ")
    word_ids = np.cumsum(~is_letter, dtype=np.int32) - 1
    hashes = splitmix64(code_points)
    is_within_word = np.ones(len(code_points) - 1, bool)
    yield hashes[is_letter], word_ids[is_letter]
    for offset in range(1, MAX_NGRAM_LENGTH):
        hashes = splitmix64(hashes[:-1] + code_points[offset:])
        yield hashes[is_within_word], word_ids[:-offset][is_within_word]
        is_within_word = (is_within_word & is_letter[offset:])[:-1]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        for lang in block["lang"].unique():
            words = Words.of_letters(
                block["text"].filter(pc.equal(block["lang"], lang))
            )
            word_counts = words.counts
            for hashes, word_ids in _hash_ngrams(words.vocabulary):
                ngrams, ngram_counts = sum_by_key(
                    hashes.view(np.int64), word_counts[word_ids]
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "gram": ngrams,
                        "uses": ngram_counts,
                    }
                )


def _corrected_counts(
    words: Words, slots: np.ndarray, fp_rates: np.ndarray
) -> np.ndarray:
    """Estimate the n-gram matches per text and language, corrected for false positives."""
    vocab_size = len(words.vocabulary)
    lookup_counts = np.zeros(vocab_size, np.int64)
    hit_counts = np.zeros((len(fp_rates), vocab_size), np.int32)
    for hashes, word_ids in _hash_ngrams(words.vocabulary):
        probes = [
            slots[(hashes >> shift) & (len(slots) - 1)] for shift in _FIELD_SHIFTS
        ]
        masks = np.bitwise_and.reduce(probes)
        lookup_counts += np.bincount(word_ids, minlength=vocab_size)
        for lang_index, hits in enumerate(hit_counts):
            hits += np.bincount(
                word_ids[_has_language_bit(masks, lang_index)], minlength=vocab_size
            )

    ngram_totals = words.totals(lookup_counts)
    counts = np.zeros((len(words.lengths), len(fp_rates)))
    for lang_index, fp_rate in enumerate(fp_rates):
        if fp_rate < 1:
            excess_hits = words.totals(hit_counts[lang_index]) - fp_rate * ngram_totals
            counts[:, lang_index] = np.maximum(excess_hits / (1 - fp_rate), 0)
    return counts
