"""A generative label model that turns noisy labelling function (LF) votes into probabilities.

Given the latent label, each LF depends on at most one other (Friedman et al., "Bayesian Network
Classifiers", 1997). Correlated LFs are therefore not counted as independent evidence.
The model needs only the count of each vote pattern, regardless of corpus size.
"""

from dataclasses import dataclass

import numpy as np

_PSEUDO_COUNT = 0.5
_NUM_ITERATIONS = 300

# Two LFs are treated as dependent if they reach this correlation under both inferred labels, or
# under either known label. Other agreement is attributed to the label, to avoid explaining it away.
_MIN_CORRELATION = 0.25

# Maximum total weight of unlabelled rows relative to labelled rows, if there are any. Their volume
# would otherwise bias the latent label towards whatever the LFs agree on most.
_UNLABELLED_SHARE = 0.25


@dataclass(frozen=True)
class LabelModel:
    """A tree-augmented naive Bayes model over LF votes.

    ``joint[y, i, j, a, b]`` is the probability that LF i votes a and LF j votes b, given label y.
    ``parents[i]`` is the LF that LF i depends on, or i itself if there is none.
    """

    prior: np.ndarray
    joint: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> "LabelModel":
        """Fit by expectation-maximisation on patterns of 0/1 ``votes``, weighted by ``counts``.

        ``labels`` holds each pattern's true label, or NaN if unknown. A vote of 1 suggests label 1.
        """
        is_labelled = ~np.isnan(labels)
        labelled_correlations = np.zeros((votes.shape[1],) * 2)
        if len(set(labels[is_labelled])) == 2:
            _, joint = _estimate_frequencies(
                votes[is_labelled], counts[is_labelled], labels[is_labelled]
            )
            labelled_correlations = _correlations(joint).max(axis=0)
            weight_cap = _UNLABELLED_SHARE * counts[is_labelled].sum()
            counts = counts * np.where(
                is_labelled, 1, weight_cap / max(counts[~is_labelled].sum(), weight_cap)
            )

        probs = 1 - 0.5 ** votes.sum(axis=1)
        for _ in range(_NUM_ITERATIONS):
            prior, joint = _estimate_frequencies(
                votes, counts, np.where(is_labelled, labels, probs)
            )
            correlations = np.maximum(
                _correlations(joint).min(axis=0), labelled_correlations
            )
            model = cls(prior, joint, _max_spanning_forest(correlations))
            probs = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each pattern of ``votes``."""
        log_probs = np.log(self.prior)[:, None] + np.zeros(len(votes))
        for lf, parent in enumerate(self.parents):
            pair_probs = self.joint[:, lf, parent]
            if lf == parent:
                log_probs += np.log(pair_probs.sum(axis=2))[:, votes[:, lf]]
            else:
                conditional_probs = pair_probs / pair_probs.sum(axis=1, keepdims=True)
                log_probs += np.log(conditional_probs)[
                    :, votes[:, lf], votes[:, parent]
                ]
        return np.exp(log_probs[1] - np.logaddexp(*log_probs))

    @property
    def accuracies(self) -> np.ndarray:
        """The precision of each LF: the probability that the label is 1 when it votes 1."""
        positive_vote_probs = self.prior[:, None] * _positive_vote_rates(self.joint)
        return positive_vote_probs[1] / positive_vote_probs.sum(axis=0)

    @property
    def correlations(self) -> np.ndarray:
        """Pairwise LF correlations conditional on the label, averaged over the prior."""
        return np.tensordot(self.prior, _correlations(self.joint), 1)


def _estimate_frequencies(
    votes: np.ndarray, counts: np.ndarray, probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate ``prior`` and ``joint`` from ``probs``, each pattern's probability of label 1."""
    one_hot = np.stack([1 - votes, votes], axis=2)
    weights = np.stack([1 - probs, probs]) * counts
    prior = weights.sum(axis=1) + _PSEUDO_COUNT
    prior /= prior.sum()
    # Smooth unseen combinations towards the LFs' overall vote rates, which favour neither label.
    vote_rates = np.tensordot(counts, one_hot, 1) + _PSEUDO_COUNT
    vote_rates /= vote_rates.sum(axis=1, keepdims=True)
    joint = np.einsum("yp,pia,pjb->yijab", weights, one_hot, one_hot, optimize=True)
    joint += np.einsum("y,ia,jb->yijab", prior, vote_rates, vote_rates)
    return prior, joint / joint.sum(axis=(3, 4), keepdims=True)


def _positive_vote_rates(joint: np.ndarray) -> np.ndarray:
    """Return the probability that each LF votes 1, conditional on each label."""
    return np.einsum("yiib->yi", joint[:, :, :, 1])


def _correlations(joint: np.ndarray) -> np.ndarray:
    """Return the pairwise LF correlations, conditional on each label."""
    p_i = _positive_vote_rates(joint)[:, :, None]
    p_j = _positive_vote_rates(joint)[:, None, :]
    return (joint[..., 1, 1] - p_i * p_j) / np.sqrt(p_i * (1 - p_i) * p_j * (1 - p_j))


def _max_spanning_forest(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree with weak edges pruned."""
    parents = np.arange(len(weights))
    visited = np.arange(len(weights)) == 0
    while not visited.all():
        cut_weights = np.where(np.outer(visited, ~visited), weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        visited[child] = True
        if weights[parent, child] >= _MIN_CORRELATION:
            parents[child] = parent
    return parents
