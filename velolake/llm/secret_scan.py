"""Credential detection and redaction: known formats by regex, unknown ones by entropy."""

import codecs
import math
import operator
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    exists,
    get,
    greatest,
    instr,
    least,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from velolake.llm.columns import let, prefix_scan, text_or_empty

ENTROPY_KIND = "entropy"
REDACTION_MASK = "[REDACTED]"


@dataclass(frozen=True)
class Signature:
    """A known secret format: ``pattern`` matches whose ``group`` is at least ``min_chars`` long."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """Flags strings over ``alphabet`` if any ``window`` reaches ``min_bits`` of entropy per char."""

    alphabet: str
    window: int
    min_bits: float


SIGNATURES = (
    Signature(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_chars=8,
    ),
    Signature("access", "AKIA[A-Z0-9]{12,}"),
    Signature("hex", "[0-9a-f]{32,}"),
)

# Hex, uppercase alphanumeric, and standard or URL-safe Base64, narrowest first. About 95% of
# random strings one window long meet the threshold, as do nearly all longer ones.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, window=20, min_bits=3.0),
    CharacterClass(string.ascii_uppercase + string.digits, window=20, min_bits=3.55),
    CharacterClass(
        string.ascii_letters + string.digits + "+/_-", window=24, min_bits=4.0
    ),
)

# Known false positives for the entropy check.
ALLOW_LIST = (
    r"^[0-9+/_-]+$",  # numbers and dates
    r"^[A-Z+/_-]+$",  # uppercase words
    r"^(?!.*[A-Z][^a-z])[A-Za-z+/_-]+$",  # words, paths and camelCaseNames
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(1|256|384|512)-",  # integrity checksums
    r"(?i)example|sample|dummy|placeholder|changeme",
    r"(?i)abcdefgh|01234567|12345678",
)

# Entropy sums use fixed-point integers so that the sliding window accumulates no rounding error.
_UNITS_PER_BIT = 2**30
_CHUNK_CHARS = 512


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets in a single projection, with no shuffle or Python UDF.

    A candidate is a contiguous run of characters from the classes' alphabets. It is tested against
    the first class that contains all its characters, unless it matches the ``allow_list``. The
    allow list never suppresses a signature match.

    Null or empty text has no secrets. Each row is scanned independently and in full, regardless of
    id, length or duplicates. Empty input produces an empty result.
    """

    signatures: Sequence[Signature] = SIGNATURES
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the detected ``spans`` for each row. Other columns are ignored."""
        return docs.select("doc_id", self.spans(text_or_empty()).alias("spans"))

    def redact(self, docs: DataFrame, mask: str = REDACTION_MASK) -> DataFrame:
        """Replace each contiguous run of secrets in ``text`` with ``mask``, preserving the rest."""
        masked = let(
            self.spans(text_or_empty()),
            lambda spans: _mask_spans(col("text"), spans, mask),
        )
        return docs.withColumn("text", masked)

    def spans(self, text: Column) -> Column:
        """Return the detected secrets as an array of (``kind``, ``start``, ``end``) structs.

        Offsets are zero-based code points, with ``end`` exclusive. Spans are ordered by start, then
        by signature, with entropy matches last. Spans of the same kind never overlap.
        """
        kinds = [*(signature.kind for signature in self.signatures), ENTROPY_KIND]
        matches_by_kind = [
            *(
                _find_signature_matches(text, signature)
                for signature in self.signatures
            ),
            self._random(text),
        ]

        def add_rank(rank: int, matches: Column) -> Column:
            return transform(
                matches,
                lambda match: struct(
                    match.start.alias("start"),
                    lit(rank).alias("rank"),
                    match.end.alias("end"),
                ),
            )

        sorted_spans = sort_array(
            concat(*(add_rank(*entry) for entry in enumerate(matches_by_kind)))
        )
        return transform(
            sorted_spans,
            lambda span: struct(
                get(lit(kinds), span.rank).alias("kind"),
                span.start.alias("start"),
                span.end.alias("end"),
            ),
        )

    def _random(self, text: Column) -> Column:
        """Find candidates that are not allow-listed and meet their class's entropy threshold."""
        char_pattern = _regex_char_class(
            "".join(char_class.alphabet for char_class in self.classes)
        )
        min_window = min(char_class.window for char_class in self.classes)

        def is_likely_secret(match: Column) -> Column:
            value = match.value
            allow_list_checks = (
                when(value.rlike(pattern), False) for pattern in self.allow_list
            )
            entropy_checks = (
                when(
                    value.rlike(f"^{_regex_char_class(char_class.alphabet)}++$"),
                    _meets_entropy_threshold(value, char_class),
                )
                for char_class in self.classes
            )
            return coalesce(*allow_list_checks, *entropy_checks)

        return F.filter(
            _regex_match_spans(text, f"{char_pattern}{{{min_window},}}"),
            is_likely_secret,
        )


def max_window_entropy(value: Column, char_class: CharacterClass) -> Column:
    """Return the maximum Shannon entropy of any window, in bits per character; null if none fits.

    A window of w characters with counts c has entropy log w - sum(c log c) / w. Each step updates
    the counts and the sum incrementally for the incoming and outgoing characters.
    """
    alphabet = char_class.alphabet
    window = char_class.window
    c_log_c = [
        0,
        *(
            round(count * math.log2(count) * _UNITS_PER_BIT)
            for count in range(1, window + 1)
        ),
    ]
    deltas = lit([after - before for before, after in zip(c_log_c, c_log_c[1:])])

    def compute_min_sum(symbols: Column) -> Column:
        def slide_window(state: Column, incoming: Column) -> Column:
            return let(
                coalesce(get(symbols, state.seen - window), lit(-1)),
                lambda outgoing: update_state(state, incoming, outgoing),
            )

        def update_state(state: Column, incoming: Column, outgoing: Column) -> Column:
            counts = transform(
                state.counts,
                lambda n, i: n
                + (i == incoming).cast("int")
                - (i == outgoing).cast("int"),
            )
            increment = get(deltas, get(state.counts, incoming))
            decrement = coalesce(get(deltas, get(state.counts, outgoing) - 1), lit(0))
            total = state.total + when(incoming == outgoing, 0).otherwise(
                increment - decrement
            )
            min_total = when(state.seen + 1 >= window, least(state.least, total))
            return _window_state(state.seen + 1, counts, total, min_total)

        zero = lit(0)
        initial_state = _window_state(
            zero, array_repeat(zero, len(alphabet)), zero, lit(None)
        )
        return aggregate(symbols, initial_state, slide_window).least

    symbol_ids = transform(
        split(value, ""), lambda char: instr(lit(alphabet), char) - 1
    )
    return math.log2(window) - let(symbol_ids, compute_min_sum) / (
        window * _UNITS_PER_BIT
    )


def _meets_entropy_threshold(value: Column, char_class: CharacterClass) -> Column:
    """Check if any window meets the threshold, scanning overlapping chunks until the first hit."""
    chunk_pattern = f"(?=(.{{{char_class.window},{_CHUNK_CHARS + char_class.window - 1}}})).{{1,{_CHUNK_CHARS}}}"
    chunks = regexp_extract_all(value, lit(chunk_pattern))
    return exists(
        chunks,
        lambda chunk: max_window_entropy(chunk, char_class) >= char_class.min_bits,
    )


def _window_state(
    n_seen: Column, counts: Column, total: Column, min_total: Column
) -> Column:
    return struct(
        n_seen.alias("seen"),
        counts.alias("counts"),
        total.cast("bigint").alias("total"),
        min_total.cast("bigint").alias("least"),
    )


def _regex_char_class(alphabet: str) -> str:
    return f"[{re.escape(''.join(sorted(set(alphabet))))}]"


def _find_signature_matches(text: Column, signature: Signature) -> Column:
    def meets_min_length(match: Column) -> Column:
        captured = regexp_extract(match.value, signature.pattern, signature.group)
        return length(captured) >= signature.min_chars

    return F.filter(_regex_match_spans(text, signature.pattern), meets_min_length)


def _regex_match_spans(text: Column, pattern: str) -> Column:
    """Return the ``value``, ``start`` and ``end`` of the leftmost non-overlapping matches.

    Spark does not expose match offsets, so they come from a prefix sum of match and gap lengths.
    """

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        strides = zip_with(
            when(size(values) > 0, gaps).otherwise(values),
            values,
            lambda gap, value: length(gap) + length(value),
        )
        return zip_with(
            values,
            prefix_scan(strides, operator.add),
            lambda value, end: struct(
                value.alias("value"),
                (end - length(value)).alias("start"),
                end.alias("end"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each contiguous region of ``text`` covered by the sorted ``spans`` with one ``mask``.

    The text is sliced as fixed-width UTF-32 to avoid scanning from the start for each offset.
    """

    def build_masked_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = utf32.substr(4 * start + 1, 4 * (end - start))
            return decode(concat(lit(codecs.BOM_UTF32_BE), chunk), "UTF-32")

        def emit_gap_and_mask(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            starts_region = (i == 0) | (span.start > prev_end)
            return when(
                starts_region, concat(slice_text(prev_end, span.start), lit(mask))
            )

        suffix = slice_text(array_max(max_ends), length(text))
        return concat_ws("", transform(spans, emit_gap_and_mask), suffix)

    def mask_utf32(utf32: Column) -> Column:
        return let(
            prefix_scan(spans.end, greatest),
            lambda max_ends: build_masked_text(utf32, max_ends),
        )

    return when(size(spans) > 0, let(encode(text, "UTF-32"), mask_utf32)).otherwise(
        text
    )
