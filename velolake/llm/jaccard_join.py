"""An exact Jaccard self-join of shingle sets, with prefix filters under several global orderings.

Two sets with enough overlap share a prefix token under *every* token ordering (Rong et al.,
"Efficient and Scalable Processing of String Similarity Join", 2013). Candidates are bucketed by
prefix token under the first ordering, and verified only if their prefixes overlap in all others.
"""

import math
import operator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_overlap,
    bool_or,
    ceil,
    col,
    explode,
    expr,
    first,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    map_from_arrays,
    map_values,
    map_zip_with,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from velolake.llm.blocks import BLOCK_BYTES
from velolake.llm.columns import let, prefix_scan
from velolake.llm.corpus import keep_documents
from velolake.llm.parcels import materialize_and_release_shuffle
from velolake.llm.ranges import keep_priority
from velolake.llm.shingles import build_shingle_sets
from velolake.operators.components import with_components, with_node_ids
from velolake.operators.joins import lookup_join, prefix_columns, salted_join
from velolake.session import materialize

_BUCKET_SHARD_ROWS = 2_000
_TILES = 256

# Candidates per set and bucket in the first pass, and the multiplier for each subsequent pass.
_INITIAL_PARTNERS = 16
_PARTNER_GROWTH_FACTOR = 8


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    ``orders`` is the number of global orderings. In each, shingles unique to a document sort first.
    The first ordering then sorts by ascending document frequency; the others each use their own hash.

    Text that is null or has no words yields the empty set and matches nothing. The threshold is
    inclusive. Every row counts as a document, regardless of its id, its length or whether it is
    a duplicate. Other columns are ignored, and empty input gives an empty result.
    """

    threshold: float = 0.75
    width: int = 5
    orders: int = 3
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or min(self.width, self.orders) < 1:
            raise ValueError(
                "threshold must lie in (0, 1], and width and orders be positive"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Assign each row to a connected component of near-duplicates.

        Returns ``document``, ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.
        ``component_id`` is the smallest id in the component, and is null only if all its ids are
        null. ``kept`` marks the document with that id.

        A near-duplicate cluster is never expanded into all its pairs. Each set is first compared
        with the pivot (most typical set) of each of its buckets. Later passes compare only sets
        that share a bucket but not yet a component. The number of candidates grows with each pass
        and the last pass covers them all, so no edge that could merge two components is missed.
        """
        doc_sets, sets = self._sets(docs)
        entries = self._entries(sets)
        labels = _merge_linked_labels(
            sets.select("node", "set_id", col("node").alias("label")),
            self._verified(self._pairs_with_pivots(entries), sets).select(
                "node", "near_node"
            ),
        )
        for iteration in count():
            labelled = entries.join(labels.select("node", "label"), "node")
            unresolved = _unresolved_bucket_entries(
                labelled, _INITIAL_PARTNERS * _PARTNER_GROWTH_FACTOR**iteration
            )
            new_edges = self._verified(self._pairs_across_labels(unresolved), sets)
            labels = _merge_linked_labels(
                labels, new_edges.select("label", "near_label")
            )
            if unresolved.filter("cell > 0").isEmpty():
                break

        prioritised = doc_sets.withColumn("own", keep_priority("smallest")).drop(
            "atoms"
        )
        linkable = lookup_join(
            prioritised.filter("may_link"), labels.select("set_id", "label"), "set_id"
        )
        representatives = linkable.groupBy("label").agg(F.min("own").alias("first"))
        singletons = prioritised.filter("NOT may_link").withColumn("first", col("own"))
        return singletons.unionByName(
            lookup_join(linkable, representatives, "label").drop("label")
        ).select(
            "document",
            "document.doc_id",
            col("size").alias("n_shingles"),
            col("first.document.doc_id").alias("component_id"),
            (col("first") == col("own")).alias("kept"),
        )

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Drop near-duplicates, keeping each component's row with the smallest id unchanged."""
        return keep_documents(docs, self.components(docs).filter("kept"))

    def links(self, docs: DataFrame) -> DataFrame:
        """Return all similar pairs of distinct sets: ``doc_id``, ``near_doc_id``, ``similarity``.

        Each set is identified by its smallest document id. Unlike ``components``, the output is
        inherently quadratic in the size of a near-duplicate cluster.
        """
        _, sets = self._sets(docs)
        entries = self._entries(sets).withColumn("label", col("node"))
        pairs = self._pairs_across_labels(
            _unresolved_bucket_entries(entries, partners=math.inf)
        )
        return self._verified(pairs, sets).select("doc_id", "near_doc_id", "similarity")

    def _reaches(self, overlap: Column, union_size: Column) -> Column:
        threshold = Fraction(self.threshold).limit_denominator(1_000_000)
        return overlap * threshold.denominator >= union_size * threshold.numerator

    def _suffices(self, overlap: Column) -> Column:
        """Check whether ``overlap`` meets the threshold for sets of ``size`` and ``near_size``."""
        return self._reaches(overlap, col("size") + col("near_size") - overlap)

    def _sets(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all documents' sets, and a node per distinct set with enough shared shingles to match."""
        size, atoms = col("size"), col("atoms")
        doc_sets = materialize_and_release_shuffle(
            build_shingle_sets(docs, self.width, self.block_bytes)
            .withColumn(
                "may_link", (size > 0) & self._reaches(_array_sum(atoms.weight), size)
            )
            .withColumn("atoms", when(col("may_link"), atoms))
        )
        frequency_scores = transform(
            atoms, lambda atom: ceil(atom.weight * log(atom.documents) * 100)
        )
        distinct_sets = (
            doc_sets.filter("may_link")
            .groupBy("set_id", "size")
            .agg(
                F.min("document.doc_id").alias("doc_id"), first("atoms").alias("atoms")
            )
            .select(
                "set_id",
                "doc_id",
                "size",
                (_array_sum(frequency_scores) / size).alias("typicality"),
                map_from_arrays(atoms.atom, atoms.weight).alias("weights"),
                array(*map(self._prefix, range(self.orders))).alias("prefixes"),
            )
        )
        return doc_sets, with_node_ids(distinct_sets)

    def _prefix(self, ordering: int) -> Column:
        """Return the prefix atoms under ``ordering``, each with its remaining (suffix) weight.

        An atom is in the prefix if it could be the first one shared with a similar set.
        """

        def with_rank(atom: Column) -> Column:
            rank = xxhash64(lit(ordering), atom.atom) if ordering else atom.documents
            return struct(rank, atom.atom.alias("atom"), atom.weight.alias("weight"))

        def with_suffix_weights(atoms_desc: Column) -> Column:
            return zip_with(
                atoms_desc.atom,
                prefix_scan(atoms_desc.weight, operator.add),
                lambda atom, suffix_weight: struct(
                    atom.alias("atom"), suffix_weight.alias("rest")
                ),
            )

        entries = let(
            sort_array(transform("atoms", with_rank), asc=False), with_suffix_weights
        )
        return F.filter(entries, lambda entry: self._reaches(entry.rest, col("size")))

    def _entries(self, sets: DataFrame) -> DataFrame:
        """Explode the first ordering's prefixes into bucket entries.

        The smaller set of a matching pair is always ``indexed``.
        """
        entries = sets.select("node", "size", "typicality", inline(get("prefixes", 0)))
        suffix_weight = col("rest")
        return entries.withColumn(
            "indexed", self._reaches(suffix_weight, 2 * col("size") - suffix_weight)
        )

    def _pairs_with_pivots(self, entries: DataFrame) -> DataFrame:
        pivots = (
            entries.filter("indexed")
            .groupBy("atom")
            .agg(F.max(struct("typicality", "node", "size", "rest")).alias("pivot"))
            .select("atom", "pivot.node", "pivot.size", "pivot.rest")
        )
        return (
            lookup_join(entries, prefix_columns(pivots, "near_", keep=["atom"]), "atom")
            .filter("node != near_node")
            .filter(self._suffices(least("rest", "near_rest")))
            .select("node", "near_node")
            .distinct()
        )

    def _pairs_across_labels(self, unresolved: DataFrame) -> DataFrame:
        """Pair differently labelled candidates within each cell; at least one has ``is_outsider``."""
        join_keys = ["atom", "cell", "is_outsider"]
        probe_cols = ("atom", "cell", "node", "label", "size", "rest")
        target_flags = when(col("is_outsider"), lit([True, False])).otherwise(
            lit([True])
        )
        probes = unresolved.select(
            *probe_cols, explode(target_flags).alias("is_outsider")
        )
        index = prefix_columns(
            unresolved.filter("indexed").drop("indexed"), "near_", keep=join_keys
        )
        endpoints = struct("node", "label"), expr(
            "struct(near_node AS node, near_label AS label)"
        )
        return (
            salted_join(probes, index, join_keys, _BUCKET_SHARD_ROWS)
            .filter("label != near_label AND near_size <= size")
            .filter(self._suffices(least("rest", "near_rest")))
            .select(least(*endpoints).alias("one"), greatest(*endpoints).alias("other"))
            .selectExpr("one.*", "other.node AS near_node", "other.label AS near_label")
            .distinct()
        )

    def _verified(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Filter ``pairs`` by the other orderings' prefixes, then by exact Jaccard similarity."""

        def prefixes_overlap(ordering: int) -> Column:
            left, right = (
                F.filter(
                    get(col_name, ordering), lambda entry: self._suffices(entry.rest)
                ).atom
                for col_name in ("prefixes", "near_prefixes")
            )
            return arrays_overlap(left, right)

        passes_filters = reduce(
            operator.and_, map(prefixes_overlap, range(1, self.orders)), lit(True)
        )
        shared_weights = map_zip_with(
            "weights",
            "near_weights",
            lambda _, left, right: when(left == right, left).otherwise(0),
        )
        set_lookup = sets.select("node", "doc_id", "size", "weights", "prefixes")
        overlap = col("overlap")
        return (
            pairs.join(set_lookup, "node")
            .join(prefix_columns(set_lookup, "near_"), "near_node")
            .withColumn(
                "overlap", when(passes_filters, _array_sum(map_values(shared_weights)))
            )
            .filter(self._suffices(overlap))
            .withColumn(
                "similarity", overlap / (col("size") + col("near_size") - overlap)
            )
        )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)


def _unresolved_bucket_entries(entries: DataFrame, partners: float) -> DataFrame:
    """Return the entries of buckets that contain more than one component label.

    ``is_outsider`` flags entries without their bucket's most common label. Each bucket is
    hash-partitioned so that each ``cell`` holds about ``partners`` such entries.
    """
    mixed_buckets = (
        entries.groupBy("atom", "label")
        .agg(F.count("*").alias("sets"), bool_or("indexed").alias("indexed"))
        .groupBy("atom")
        .agg(
            F.max(struct("sets", "label")).label.alias("main_label"),
            (F.sum("sets") - F.max("sets")).alias("outsiders"),
            bool_or("indexed").alias("has_index"),
        )
        .filter("outsiders > 0 AND has_index")
    )
    num_cells = floor(col("outsiders") / partners) + 1
    return materialize(
        lookup_join(entries, mixed_buckets, "atom").select(
            *entries.drop("typicality").columns,
            (col("label") != col("main_label")).alias("is_outsider"),
            pmod(xxhash64("atom", "node"), num_cells).alias("cell"),
        )
    )


def _merge_linked_labels(labels: DataFrame, label_pairs: DataFrame) -> DataFrame:
    """Merge all labels connected by ``label_pairs`` into one ``label`` per component."""
    edges = label_pairs.toDF("node", "near_node").withColumn(
        "tile", pmod("near_node", lit(_TILES))
    )
    nodes = labels.selectExpr("node AS member", "set_id", "label AS node")
    merged = with_components(nodes, edges, ["tile"])
    return materialize(
        merged.selectExpr("member AS node", "set_id", "component AS label")
    )
