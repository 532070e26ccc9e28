"""Modified Kneser-Ney estimates from one shard of trigram counts.

The estimates follow Chen and Goodman, "An Empirical Study of Smoothing Techniques" (1998).
As in Heafield et al., "Language Model Rest Costs and Space-Efficient Storage" (2012), a context's
back-off weight is applied where the context ends, and cancelled if the next word has been observed
after it. A text's log probability is then a simple sum over the unigrams, bigrams and trigrams in
the model, and no shard needs every continuation of a context.
"""

from collections.abc import Sequence

import numpy as np

from velolake.llm.blocks import splitmix64, lengths_to_offsets, run_offsets
from velolake.llm.trigrams import BEGIN, END, ID_BITS

# Used when an n-gram order's counts are too sparse or irregular to estimate discounts.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# A histogram holds the numbers of n-grams with a count of 1, 2, 3, 4, and 5 or more.
HISTOGRAM_BINS = 5


class NgramShard:
    """Sorted trigram counts, with their suffix bigrams and middle words.

    A shard depends on other shards for *marginals*: for a set of n-grams, the sum of their counts
    and how many of those counts are 1, 2, and 3 or more.
    """

    def __init__(self, trigrams: Sequence[np.ndarray], word_ids: np.ndarray):
        middle, last, self._first, self._counts = trigrams
        offsets = run_offsets(middle, last)
        starts = offsets[:-1]
        predecessor_counts = np.diff(offsets)
        self._middle = middle[starts]
        self._last = last[starts]
        # Bigrams at the start of a text have no predecessors, so they keep their raw counts.
        self._continuations = np.where(
            self._middle == BEGIN,
            self._counts[starts],
            predecessor_counts.view(np.uint64),
        )
        self._words = np.union1d(self._middle[run_offsets(self._middle)[:-1]], word_ids)
        self._word_of = np.searchsorted(self._words, self._middle)
        self._bigram_of = np.repeat(np.arange(len(starts)), predecessor_counts)

    def histograms(self) -> np.ndarray:
        """Return the histograms of bigram continuation counts and of trigram counts."""
        return np.stack(
            [compute_histogram(self._continuations), compute_histogram(self._counts)]
        )

    def own_margins(self) -> list[np.ndarray]:
        """Return the sorted marginal keys this shard needs and its four partial aggregates."""
        keys, counts = zip(
            *(np.broadcast_arrays(*request) for request in self._wanted())
        )
        distinct_keys, key_indices = np.unique(
            np.concatenate(keys), return_inverse=True
        )
        counts = np.concatenate(counts).view(np.int64)
        bin_counts = np.bincount(
            4 * key_indices + np.minimum(counts, 3), minlength=4 * len(distinct_keys)
        )
        return [
            distinct_keys,
            np.bincount(key_indices, counts),
            *bin_counts.reshape(-1, 4).T[1:],
        ]

    def terms(self, marginals: Sequence[np.ndarray], histograms: np.ndarray) -> "Terms":
        """Compute the shard's terms from its keys' global ``marginals`` and three ``histograms``."""
        keys = [keys for keys, _ in self._wanted()]
        _, key_indices = np.unique(np.concatenate(keys), return_inverse=True)
        (
            first_middle_ctx,
            middle_ctx,
            last_suffix,
            middle_last_ctx,
            word_ctx,
            word_suffix,
            start_ctx,
        ) = np.split(key_indices, lengths_to_offsets([*map(len, keys)])[1:-1])
        totals, *bin_counts = (column.view(np.int64) for column in marginals)
        bigram_discounts, trigram_discounts = map(discounts, histograms[1:])

        def sum_discounts(
            context: np.ndarray, order_discounts: np.ndarray
        ) -> np.ndarray:
            return sum(
                n[context] * discount
                for n, discount in zip(bin_counts, order_discounts[1:])
            )

        def compute_backoff(
            context: np.ndarray, order_discounts: np.ndarray
        ) -> np.ndarray:
            is_unseen = totals[context] == 0
            return (sum_discounts(context, order_discounts) + is_unseen) / (
                totals[context] + is_unseen
            )

        def get_unigram_probs(suffix: np.ndarray) -> np.ndarray:
            return _unigram_probabilities(totals[suffix], histograms)

        backoff_probs = compute_backoff(
            middle_ctx, bigram_discounts
        ) * get_unigram_probs(last_suffix)
        bigram_probs = (
            backoff_probs
            + _apply_discounts(self._continuations, bigram_discounts)
            / totals[middle_ctx]
        )
        backoff_mass = (
            sum_discounts(first_middle_ctx, trigram_discounts)
            * bigram_probs[self._bigram_of]
        )
        unigram_factors = get_unigram_probs(word_suffix) * compute_backoff(
            word_ctx, bigram_discounts
        )
        unigram_factors[self._words == BEGIN] *= compute_backoff(
            start_ctx, trigram_discounts
        )
        return Terms(
            [
                self._words,
                _child_key(self._word_of, self._last),
                _child_key(self._bigram_of, self._first),
            ],
            [
                np.append(
                    unigram_factors,
                    _unigram_probabilities(np.zeros(1, np.int64), histograms),
                ),
                np.append(
                    bigram_probs
                    / backoff_probs
                    * compute_backoff(middle_last_ctx, trigram_discounts),
                    1,
                ),
                np.append(
                    1
                    + _apply_discounts(self._counts, trigram_discounts) / backoff_mass,
                    1,
                ),
            ],
        )

    def _wanted(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the required marginal keys, each with the count this shard contributes."""
        start = np.array([BEGIN], np.uint64)
        zero = np.uint64(0)
        # A word's unigram term is applied when it is the middle word; BEGIN carries END's term.
        scored_words = np.where(self._words == BEGIN, END, self._words)
        return [
            (_context_key(self._first, self._middle[self._bigram_of]), self._counts),
            (_context_key(self._middle), self._continuations),
            (_suffix_key(self._last), np.uint64(1)),
            (_context_key(self._middle, self._last), zero),
            (_context_key(self._words), zero),
            (_suffix_key(scored_words), zero),
            (_context_key(start, start), zero),
        ]


class Terms:
    """A shard's unigrams, bigrams and trigrams, each with its factor in a text's probability.

    Each n-gram order has one extra default factor for n-grams missing from the shard.
    """

    def __init__(self, keys: Sequence[np.ndarray], factors: Sequence[np.ndarray]):
        self._keys = [np.append(order_keys, ~np.uint64(0)) for order_keys in keys]
        self._surprisals = [-np.log(order_factors) for order_factors in factors]

    def surprisals(
        self, middle: np.ndarray, last: np.ndarray, first: np.ndarray
    ) -> np.ndarray:
        """Return per-trigram terms in nats, possibly negative, that sum to a text's surprisal."""
        indices = np.zeros(len(middle), np.int64)
        nats = np.zeros(len(middle))
        for ids, keys, surprisals in zip(
            (middle, last, first), self._keys, self._surprisals
        ):
            lookup_keys = _child_key(indices, ids)
            indices = np.searchsorted(keys, lookup_keys)
            indices[keys[indices] != lookup_keys] = len(keys) - 1
            nats += surprisals[indices]
        return nats


def compute_histogram(counts: np.ndarray) -> np.ndarray:
    """Count how many of ``counts`` fall in each bin, ignoring zeros."""
    binned = np.minimum(counts, HISTOGRAM_BINS).astype(np.int64)
    return np.bincount(binned, minlength=HISTOGRAM_BINS + 1)[1:]


def compute_unigram_histogram(keys: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Compute the histogram of distinct predecessors per word from fully aggregated marginals."""
    return compute_histogram(totals[keys & 1 == 1])


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2, and 3 or more."""
    n, k = counts_of_counts[:4], np.arange(1, 4)
    if n.all():
        estimates = k - (k + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
        if (estimates > 0).all():
            return np.array([0, *estimates])
    return np.array([0, *FALLBACK_DISCOUNTS])


def _apply_discounts(counts: np.ndarray, order_discounts: np.ndarray) -> np.ndarray:
    return counts - order_discounts[np.minimum(counts, 3)]


def _unigram_probabilities(counts: np.ndarray, histograms: np.ndarray) -> np.ndarray:
    """Smooth unigrams by spreading discounted mass evenly over known words plus one unknown."""
    unigram_histogram = histograms[0]
    n_bigrams = histograms[1].sum()
    if not n_bigrams:
        return np.ones(len(counts))
    unigram_discounts = discounts(unigram_histogram)
    discounted_mass = (
        unigram_histogram
        @ unigram_discounts[np.minimum(np.arange(HISTOGRAM_BINS) + 1, 3)]
    )
    return (
        _apply_discounts(counts, unigram_discounts)
        + discounted_mass / (unigram_histogram.sum() + 1)
    ) / n_bigrams


def _context_key(*context: np.ndarray) -> np.ndarray:
    """Return the marginal key, always even, for the n-grams that continue ``context``."""
    key = splitmix64(context[0])
    for ids in context[1:]:
        key = splitmix64(key + ids)
    return key << 1


def _suffix_key(ids: np.ndarray) -> np.ndarray:
    """Return the marginal key, always odd, for the bigrams that end in each word."""
    return splitmix64(ids) | 1


def _child_key(parent_indices: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Pack a parent n-gram's shard-local index and a word id into the extended n-gram's key."""
    if parent_indices.max(initial=0) >= 2 ** (64 - ID_BITS) - 1:
        raise ValueError("A shard holds too many bigrams; lower shard_tokens")
    return parent_indices.view(np.uint64) << ID_BITS | ids
