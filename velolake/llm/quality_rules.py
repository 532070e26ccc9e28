"""Heuristic quality rules, defined as thresholds and compiled into a single projection.

The measures follow Rae et al., "Scaling Language Models" (2021), appendix A.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from velolake.llm.columns import WORD, let, text_or_empty

REPEAT_NGRAM_SIZE = 5

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it not of on that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et il la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on the measure ``count``, or on its ratio to the measure ``per``.

    Texts with fewer than ``from_words`` words are exempt, since some ratios are unreliable on
    short texts.
    """

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None
    from_words: int = 0

    def is_broken(self, measures: Column) -> Column:
        """Return whether ``measures`` violates this rule.

        Uses integer arithmetic, so a ratio exactly on a bound passes and there is no division by 0.
        """

        def compare_to_bound(bound: float) -> Column:
            ratio = Fraction(bound).limit_denominator(1_000_000)
            total = measures[self.per] if self.per else lit(1)
            return measures[self.count] * ratio.denominator - total * ratio.numerator

        too_low = lit(False) if self.least is None else compare_to_bound(self.least) < 0
        too_high = lit(False) if self.most is None else compare_to_bound(self.most) > 0
        return (measures.n_words >= self.from_words) & (too_low | too_high)


BASE_RULES = (
    Rule("too_short", "n_words", least=10),
    Rule("repeated_passages", "n_repeat_words", per="n_words", most=0.2),
)

RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", least=2.5, most=12),
    Rule("symbols", "n_symbols", per="n_words", most=0.1),
    Rule("few_letters", "n_letters", per="word_chars", least=0.5),
    Rule("capitals", "n_capitals", per="n_letters", most=0.6),
    Rule("few_stop_words", "n_stop_words", per="n_words", least=0.02, from_words=50),
    Rule("stutter", "n_echo_words", per="n_words", most=0.3),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    Rule("cut_off_lines", "n_ellipsis_lines", per="n_lines", most=0.3, from_words=50),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, the ``compute_measures`` fields, ``failed_rules`` and ``kept`` per row.

    Requires no shuffle or Python UDF. A null or empty text has 0 for every measure, so it fails as
    too short. Each row is evaluated independently, regardless of id, length or duplicates. Other
    columns are ignored, and empty input returns an empty result.
    """
    evaluated = docs.select(
        "doc_id", _evaluate_rules(rules, stop_words).alias("verdict")
    )
    return evaluated.select(
        "doc_id", "verdict.measures.*", "verdict.failed_rules"
    ).withColumn("kept", size("failed_rules") == 0)


def drop_rejected(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows of ``docs`` that ``assess_quality`` marks as kept, unchanged."""
    return docs.filter(size(_evaluate_rules(rules, stop_words).failed_rules) == 0)


def compute_measures(text: Column, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """Return a struct of the counts that rules can reference. Words are split on ASCII whitespace.

    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts duplicates of an earlier one.
    ``n_repeat_words`` counts the words covered by 5-grams that occur more than once, and
    ``n_echo_words`` counts the words equal to the preceding word.
    """
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def count_chars(char_class: str) -> Column:
        return length(regexp_replace(text, f"[^{char_class}]+", ""))

    def build_measures(words: Column, lines: Column) -> Column:
        def count_matching_lines(pattern: str) -> Column:
            return size(F.filter(lines, lambda line: line.rlike(pattern)))

        measures = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_chars("#*$%&|<>"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": let(_word_ngrams(words), _count_words_in_repeats),
            "n_letters": count_chars(r"\p{L}\p{M}"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(stop_word_forms))
            ),
            "n_echo_words": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_lines": size(lines),
            "n_bullet_lines": count_matching_lines(r"^\s*[-*•‣◦]\s"),
            "n_ellipsis_lines": count_matching_lines(r"(?:\.\.\.|…)\s*$"),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in measures.items())
        )

    all_words = regexp_extract_all(text, lit(WORD), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        all_words,
        lambda words: let(all_lines, lambda lines: build_measures(words, lines)),
    )


def _evaluate_rules(rules: Sequence[Rule], stop_words: Collection[str]) -> Column:
    def apply_rules(measures: Column) -> Column:
        rule_names = array(
            *(when(rule.is_broken(measures), rule.name) for rule in rules)
        )
        failed_rules = array_compact(rule_names.cast("array<string>"))
        return struct(measures.alias("measures"), failed_rules.alias("failed_rules"))

    return let(compute_measures(text_or_empty(), stop_words), apply_rules)


def _word_ngrams(words: Column) -> Column:
    """Return all n-grams of ``REPEAT_NGRAM_SIZE`` words as space-separated strings."""
    first_words = F.slice(
        words, 1, greatest(size(words) - REPEAT_NGRAM_SIZE + 1, lit(0))
    )
    return transform(
        first_words,
        lambda word, i: concat_ws(
            " ",
            word,
            *(get(words, i + offset) for offset in range(1, REPEAT_NGRAM_SIZE)),
        ),
    )


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by duplicate n-grams in ``windows``, skipping the sort if none."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = get(sorted_ngrams, i - 1)
            next_ngram = get(sorted_ngrams, i + 1)
            return (ngram.words == prev_ngram.words) | (ngram.words == next_ngram.words)

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: F.least(
                start - get(starts, i - 1), lit(REPEAT_NGRAM_SIZE)
            ),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, count: acc + count)

    indexed_ngrams = transform(
        windows, lambda ngram, i: struct(ngram.alias("words"), i.alias("start"))
    )
    has_duplicates = size(array_distinct(windows)) < size(windows)
    n_repeat_words = let(
        let(sort_array(indexed_ngrams), find_duplicate_starts), count_covered_words
    )
    return when(has_duplicates, n_repeat_words).otherwise(0)
