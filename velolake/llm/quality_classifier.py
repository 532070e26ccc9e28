"""Per-language quality classification by perplexity under a model trained on trusted text.

The approach follows Wenzek et al., "CCNet" (2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, log, struct

from velolake.llm.kneser_ney import TrigramModel
from velolake.llm.perplexity import compute_perplexities
from velolake.operators.joins import lookup_join
from velolake.operators.sequences import with_running_total

# Rank perplexities in bins about 0.1% wide, which bounds the size of each language's histogram.
_BINS_PER_NAT = 1000
_BINS_PER_BAND = 128


def classify(
    docs: DataFrame, model: TrigramModel, keep_quantile: float = 0.9
) -> DataFrame:
    """Rank documents by perplexity within each language and flag the ones to keep.

    Returns ``doc_id``, ``lang``, ``n_words``, ``perplexity``, ``quantile`` and ``kept`` for each
    row. ``quantile`` is the fraction of same-language documents with a lower perplexity, and a
    document is kept if it is below ``keep_quantile``. Ties are kept or dropped together.

    A null text is scored as an empty string, and a null ``lang`` forms its own group. Every row is
    scored in full and counted, regardless of id, length or duplicates. Other columns are ignored,
    and empty input returns an empty result. A model trained on no text keeps every document.
    """
    bin_key = struct("lang", floor(log("perplexity") * _BINS_PER_NAT).alias("bin"))
    scores = compute_perplexities(docs, model).withColumn("cell", bin_key)
    histogram = (
        scores.groupBy("cell").count().withColumn("language", struct("cell.lang"))
    )
    band = floor(col("cell.bin") / _BINS_PER_BAND)
    quantiles = with_running_total(
        histogram, ["language"], band, ["cell"], "count"
    ).select("cell", (col("total_before") / col("key_total")).alias("quantile"))
    ranked = lookup_join(scores, quantiles, "cell").drop("cell")
    return ranked.withColumn("kept", col("quantile") < keep_quantile)
