"""Toxicity classification using weak supervision (Ratner et al., "Snorkel", 2017).

Labelling functions (voters) vote on every training text. A label model estimates their accuracies
and correlations, and a linear classifier is trained on the resulting probabilistic labels.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, exp, get, lit, xxhash64

from velolake.llm.blocks import Words, arrow_text, text_blocks
from velolake.llm.label_model import LabelModel
from velolake.llm.voters import FIXED_VOTERS, Voter, induce_lexicons
from velolake.session import materialize
from velolake.sources.files import create_literal_df

# Limits the size of the vote pattern table, which is collected and broadcast.
MAX_VOTERS = 20

_L2_PENALTY = 1e-3

# Keep labels away from 0 and 1 so the weights stay finite when the classes are separable.
_PROBABILITY_EPSILON = 1e-3


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression on each voter's match count and match density."""

    voters: Sequence[Voter]
    label_model: LabelModel
    weights: Sequence[float]
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        voters: Sequence[Voter] = FIXED_VOTERS,
        max_labels: int = 20_000,
    ) -> "ToxicityModel":
        """Train on all ``docs``, using ``labels.toxic`` for up to ``max_labels`` ids.

        The labelled ids are sampled by hash and used to induce extra lexicons and anchor the label
        model. Null labels are ignored, and an id with conflicting labels is treated as toxic. If
        there are no labels, only the fixed ``voters`` are used.
        """
        sampled_labels = materialize(
            labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
            .groupBy("doc_id")
            .agg(F.max(col("toxic").cast("int")).alias("toxic"))
            .orderBy(xxhash64("doc_id"))
            .limit(max_labels)
        )
        texts = docs.select("doc_id", "text")
        voters = (
            *voters,
            *induce_lexicons(texts.join(broadcast(sampled_labels), "doc_id")),
        )
        if not 0 < len(voters) <= MAX_VOTERS:
            raise ValueError(f"Need 1 to {MAX_VOTERS} voters, induced ones included")
        votes_df = materialize(
            _compute_votes(texts, voters).join(
                broadcast(sampled_labels), "doc_id", "left"
            )
        )

        vote_counts = votes_df.groupBy("votes", "toxic").count().toArrow().to_pandas()
        vote_counts = vote_counts.sort_values(["votes", "toxic"])
        votes = (vote_counts["votes"].to_numpy()[:, None] >> np.arange(len(voters))) & 1
        label_model = LabelModel.fit(
            votes, *vote_counts[["count", "toxic"]].to_numpy(float).T
        )
        posteriors = dict(
            zip(
                vote_counts["votes"],
                label_model.posterior(votes).clip(
                    _PROBABILITY_EPSILON, 1 - _PROBABILITY_EPSILON
                ),
            )
        )
        return cls(voters, label_model, *_train_classifier(votes_df, posteriors))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and a ``score`` in [0, 1] based only on its full ``text``.

        Requires no shuffle. Null or empty text is scored as text with no voter matches. Null ids
        and duplicate rows are scored normally, other columns are ignored, and empty input
        produces an empty result.
        """
        terms = (get("features", i) * weight for i, weight in enumerate(self.weights))
        score = 1 / (1 + exp(-sum(terms, lit(self.intercept))))
        return _compute_votes(docs, self.voters).select("doc_id", score.alias("score"))


def _compute_votes(docs: DataFrame, voters: Sequence[Voter]) -> DataFrame:
    """Return each row's ``doc_id``, ``votes`` bitmask (one bit per voter) and ``features``."""

    def apply_voters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        min_hits = np.array([voter.least_hits for voter in voters])
        min_densities = np.array([voter.least_share for voter in voters])
        for block in text_blocks(batches):
            words = Words.of_letters(block["text"])
            hits, occurrences = np.stack(
                [voter.hits(block["text"], words) for voter in voters], axis=2
            )
            densities = occurrences / np.maximum(words.lengths, 1)[:, None]
            toxic_votes = (hits >= min_hits) & (densities >= min_densities)
            votes = toxic_votes @ (1 << np.arange(len(voters)))
            values = np.hstack([np.minimum(hits, 3), np.tanh(100 * densities)])
            offsets = np.arange(len(block) + 1) * values.shape[1]
            features = pa.ListArray.from_arrays(offsets, values.ravel())
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "votes": votes, "features": features}
            )

    texts = docs.select(col("doc_id").cast("bigint"), arrow_text())
    return texts.mapInArrow(
        apply_voters, "doc_id bigint, votes bigint, features array<double>"
    )


def _train_classifier(
    votes_df: DataFrame, posteriors: dict[int, float]
) -> tuple[list[float], float]:
    """Fit a logistic regression on the soft labels and return its weights and intercept."""
    if len(set(posteriors.values())) < 2:
        probability = next(iter(posteriors.values()), _PROBABILITY_EPSILON)
        return [], float(np.log(probability / (1 - probability)))
    soft_labels = create_literal_df(
        votes_df.sparkSession, posteriors.items(), "votes bigint, chance double"
    )
    label = coalesce(F.abs(col("toxic") - _PROBABILITY_EPSILON), "chance")
    examples = votes_df.join(broadcast(soft_labels), "votes").select(
        label.alias("label"), array_to_vector(col("features")).alias("features")
    )
    model = GeneralizedLinearRegression(
        family="binomial", regParam=_L2_PENALTY, tol=1e-2
    ).fit(examples)
    return model.coefficients.toArray().tolist(), model.intercept
