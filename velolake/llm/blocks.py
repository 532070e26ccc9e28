"""Vectorised work on the texts of one task, a bounded block at a time.

A block holds far fewer distinct words than words, so whatever is slow is done once per distinct
word and then spread over the texts by index.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8

from velolake.llm.columns import text_or_empty

BLOCK_BYTES = 8 * 2**20
BLOCK_ROWS = 2**16

ID_LIST_TYPE = pa.list_(pa.int32())


def arrow_text() -> Column:
    """``text`` as tasks take it: never null, and with broken UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty()).alias("text")


def text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into blocks of ``block_bytes`` of text and at most ``BLOCK_ROWS`` rows.

    No text is cut, and the borders depend on the rows alone, not on the batches they came in.
    """
    held, current, passed = [], 0, 0
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).to_numpy() + block_bytes // BLOCK_ROWS + 1
        )
        offsets = passed + lengths_to_offsets(sizes)
        numbers = offsets[:-1] // block_bytes
        passed = offsets[-1]
        for start, end in pairwise(run_offsets(numbers)):
            if numbers[start] != current:
                yield pa.concat_batches(held)
                held, current = [], numbers[start]
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.concat_batches(held)
    # The worker outlives its task, and would sit idle on all that Arrow has pooled.
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive stretches starts, and then where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, and then where the last ends."""
    is_border = np.ones(len(columns[0]) + 1, bool)
    is_border[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_border)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the whole numbers between each two ``offsets``; 0 for an empty stretch."""
    totals = np.insert(np.cumsum(values), 0, 0)
    return np.diff(totals[offsets])


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``keys`` in order, and the sum of the whole numbers ``values`` for each."""
    order = np.argsort(keys)
    offsets = run_offsets(keys[order])
    return keys[order[offsets[:-1]]], segment_sums(values[order], offsets)


def sum_by_columns(
    columns: Sequence[np.ndarray], values: np.ndarray
) -> list[np.ndarray]:
    """The distinct rows of unsigned 64-bit ``columns`` in order, then their summed ``values``."""
    keys = reduce(_sort_key, columns)
    order = np.argsort(keys)
    offsets = run_offsets(keys[order])
    firsts = order[offsets[:-1]]
    return [
        *(column[firsts] for column in columns),
        segment_sums(values[order], offsets),
    ]


def _sort_key(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    """One column that sorts as the two do. Values too wide for that give way to their ranks."""

    def bits(values: np.ndarray) -> int:
        return int(values.max(initial=0)).bit_length()

    def ranks(values: np.ndarray) -> np.ndarray:
        return np.unique(values, return_inverse=True)[1].view(np.uint64)

    if bits(major) + bits(minor) > 64:
        major = ranks(major)
    if bits(major) + bits(minor) > 64:
        minor = ranks(minor)
    return major << bits(minor) | minor


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, by the output function of SplitMix64."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> 31)


@dataclass(frozen=True)
class Words:
    """The words of a block: text n is ``vocabulary[index[offsets[n]:offsets[n + 1]]]``."""

    vocabulary: pa.Array
    index: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, lists: pa.ListArray) -> "Words":
        """From one list of strings per text, leaving out empty strings."""
        is_word = pc.binary_length(lists.values).to_numpy() > 0
        coded = lists.values.filter(is_word).dictionary_encode()
        offsets = lengths_to_offsets(is_word)[lists.offsets.to_numpy()]
        return cls(coded.dictionary, coded.indices.to_numpy(), offsets)

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """What lies between ASCII white space."""
        return cls.of(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_letters(cls, texts: pa.Array) -> "Words":
        """The runs of letters and their marks, lower-cased."""
        spaced = cls.between_spaces(texts)
        letters = pc.split_pattern_regex(
            pc.utf8_lower(spaced.vocabulary), r"[^\pL\pM]+"
        )
        return spaced.divided(letters)

    def divided(self, parts_per_word: pa.ListArray) -> "Words":
        """The same texts with each distinct word replaced by its parts."""
        parts = Words.of(parts_per_word)
        lists = self.spell(pa.ListArray.from_arrays(parts.offsets, parts.index))
        return Words(
            parts.vocabulary, lists.values.to_numpy(), lists.offsets.to_numpy()
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def counts(self) -> np.ndarray:
        """How often each distinct word occurs."""
        return np.bincount(self.index, minlength=len(self.vocabulary))

    def totals(self, per_word: np.ndarray) -> np.ndarray:
        """For each text, the sum of a whole number given per distinct word."""
        return segment_sums(per_word[self.index], self.offsets)

    def spell(self, per_word: pa.ListArray) -> pa.ListArray:
        """For each text, the concatenation of a list given per distinct word."""
        spelled = per_word.take(self.index)
        return pa.ListArray.from_arrays(
            spelled.offsets.take(self.offsets), spelled.values
        )


class WordCache:
    """The token ids of words met before. It starts afresh once it holds ``most_words``."""

    _WORDS_PER_CALL = 1_000

    def __init__(
        self, encode: Callable[[list[str]], pa.ListArray], most_words: int = 1_000_000
    ):
        self._encode = encode
        self._most_words = most_words
        self._forget()

    def ids_of(self, words: Words) -> pa.ListArray:
        """The ids of each text."""
        if len(self._words) >= self._most_words:
            self._forget()
        vocabulary = words.vocabulary.cast(pa.string())
        places = np.array(pc.index_in(vocabulary, self._words).fill_null(-1))
        fresh = vocabulary.filter(places < 0)
        places[places < 0] = len(self._words) + np.arange(len(fresh))
        encoded = (
            self._encode(fresh.slice(start, self._WORDS_PER_CALL).to_pylist())
            for start in range(0, len(fresh), self._WORDS_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *encoded])
        self._words = pa.concat_arrays([self._words, fresh])
        return words.spell(self._ids.take(places))

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], ID_LIST_TYPE)
