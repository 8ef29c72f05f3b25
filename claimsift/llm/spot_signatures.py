"""Document fingerprinting with spot signatures, and near-duplicate detection by Jaccard similarity.

A signature is a common word, the anchor, with a chain of the content words after it (Theobald, Siddharth and
Paepcke, 2008, "SpotSigs: Robust and Efficient Near Duplicate Detection in Large Web Collections"). Anchors are frequent
in prose and rare in menus and link lists, so the signatures capture a page's main content and ignore boilerplate.
This module uses only built-in Spark expressions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    floor,
    get,
    lit,
    log,
    lower,
    lpad,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from claimsift.functions import ColumnOrName
from claimsift.functions.sequences import bind
from claimsift.llm.columns import to_valid_utf8
from claimsift.llm.components import connected_components, label_components
from claimsift.llm.function_words import ANCHOR_WORDS, STOP_WORDS
from claimsift.runtime import materialize, materialize_with_metrics, union_by_name

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Bounds are widened by this much, so that floating-point error cannot prune a pair that is right at the threshold.
_TOLERANCE = 1e-6
# Buckets with more candidate pairs than this are oversized, and are first split by how members differ from the leader.
CROWDED_PAIRS = 256
_POSTING_COLUMNS = ("bucket", "node", "offer", "need", "eager")


@dataclass(frozen=True)
class SpotSignatureConfig:
    """Signature settings: after each anchor, take every ``distance``-th content word, up to ``chain_length`` words."""

    anchors: Sequence[str] = ANCHOR_WORDS
    stop_words: Sequence[str] = STOP_WORDS
    distance: int = 1
    chain_length: int = 3

    def __post_init__(self) -> None:
        if min(self.distance, self.chain_length, len(self.anchors)) < 1:
            raise ValueError(
                "Signatures need an anchor, and a distance and chain length of at least 1"
            )

    def signatures(self, text: ColumnOrName = "text") -> Column:
        """Return the sorted, distinct 64-bit hashes of a text's signatures, ignoring case and punctuation.

        Chains may be truncated at the end of the text. A text with no chains falls back to its own hash as its only
        signature, so it matches only exact duplicates. Null and empty texts are treated as equal.
        """

        def extract_signatures(full_text: Column) -> Column:
            chains = bind(
                regexp_extract_all(lower(full_text), lit(_TERM_PATTERN), 0),
                self._chains,
            )
            return bind(
                chains,
                lambda hashes: when(size(hashes) > 0, hashes).otherwise(
                    array(xxhash64(full_text))
                ),
            )

        return sort_array(array_distinct(bind(to_valid_utf8(text), extract_signatures)))

    def _chains(self, terms: Column) -> Column:
        stop_words = sorted({*self.anchors, *self.stop_words})
        stop_positions = array_compact(
            transform(terms, lambda term, pos: when(term.isin(stop_words), pos))
        )
        offsets = range(
            self.distance - 1, self.distance * self.chain_length, self.distance
        )

        def build_chains(content_words: Column) -> Column:
            def hash_chain(pos: Column, n_preceding_stops: Column) -> Column:
                chain_words = [
                    get(content_words, pos - n_preceding_stops + offset)
                    for offset in offsets
                ]
                starts_chain = (
                    terms[pos].isin(*self.anchors) & chain_words[0].isNotNull()
                )
                return when(starts_chain, xxhash64(terms[pos], *chain_words))

            return array_compact(transform(stop_positions, hash_chain))

        return bind(F.filter(terms, lambda term: ~term.isin(stop_words)), build_chains)


def fingerprint(signatures: ColumnOrName) -> Column:
    """Format a signature set as a string, with 16 hex digits per signature."""
    return lower(
        array_join(
            transform(signatures, lambda signature: lpad(F.hex(signature), 16, "0")), ""
        )
    )


def jaccard(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the Jaccard similarity of two signature sets."""
    return bind(
        size(array_intersect(left, right)),
        lambda overlap: overlap / (size(left) + size(right) - overlap),
    )


def _find_candidate_sets(doc_signatures: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct signature sets that share enough signatures with other sets to reach the threshold.

    Each row has the set's ``size`` and its ``shared`` signatures, rarest first. The original in a group of
    near-duplicates has the lowest ``rank``: it has the fewest rare signatures and the most frequent ones.
    """
    row_number = F.row_number().over(Window.partitionBy("node").orderBy("doc_id"))
    sets = doc_signatures.withColumn("place", row_number).where("place = 1")
    postings = sets.select(
        "node",
        size("signatures").alias("size"),
        explode("signatures").alias("signature"),
    )
    frequencies = materialize(postings.groupBy("signature").count().where("count > 1"))
    rarest_first = sort_array(collect_list(struct("count", "signature")))["signature"]
    rank = expr("(1 + size - count(*) + sum(1 / count)) / size AS rank")
    shared = (
        postings.join(frequencies, "signature")
        .groupBy("node", "size")
        .agg(rarest_first.alias("shared"), rank)
    )
    return materialize(
        shared.where(size("shared") + _TOLERANCE >= threshold * col("size"))
    )


def _build_postings(
    sets: DataFrame,
    bucket: Column,
    max_overlap: Column,
    n_missing: Column,
    threshold: float,
) -> DataFrame:
    """Build inverted index postings with the bounds used to prune candidate pairs.

    Two sets in a bucket share at most the ``max_overlap`` of one minus the ``n_missing`` of the other. They can
    therefore be similar only if the upper bound (``offer``) of each is at least the required minimum (``need``) of the
    other. This implies that at least one of them has ``offer >= need``, which the ``eager`` column flags.
    """
    upper_bound = (1 + threshold) * max_overlap - threshold * col("size") + _TOLERANCE
    min_required = (1 + threshold) * n_missing + threshold * col("size")
    return sets.withColumns(
        {
            "bucket": bucket,
            "offer": upper_bound,
            "need": min_required,
            "eager": upper_bound >= min_required,
        }
    )


def _build_inverted_index(contenders: DataFrame, threshold: float) -> DataFrame:
    """Index each set by its rarest signatures (prefix filtering), in its own size partition and the one below.

    Partition bounds grow by a factor of ``1 / threshold``, so similar sets fall in the same or adjacent partitions.
    ``max_overlap`` bounds the overlap of two sets whose first common signature is the one being indexed.
    """
    postings = contenders.select(
        "node", "size", "rank", size("shared").alias("n_shared"), posexplode("shared")
    )
    max_overlap = col("n_shared") - col("pos")
    partition = floor(log("size") / (_TOLERANCE - math.log(threshold)))
    postings = postings.where(max_overlap + _TOLERANCE >= threshold * col("size"))
    postings = postings.withColumn(
        "partition", explode(array(partition, partition - 1))
    )
    return _build_postings(
        postings, xxhash64("col", "partition"), max_overlap, lit(0), threshold
    ).select(*_POSTING_COLUMNS, "rank")


def _with_sets(pairs: DataFrame, contenders: DataFrame, threshold: float) -> DataFrame:
    """Join each distinct ``left``/``right`` node pair to its signature sets and add a ``similar`` flag."""
    joined = pairs.toDF("left", "right").where("left != right").distinct()
    for side in ("left", "right"):
        joined = joined.join(
            contenders.drop("rank").toDF(side, f"{side}_size", f"{side}_shared"), side
        )
    overlap = size(array_intersect("left_shared", "right_shared"))
    similarity = bind(
        overlap, lambda count: count / (col("left_size") + col("right_size") - count)
    )
    return joined.withColumn("similar", similarity >= threshold)


def _verify_pairs(
    pairs: DataFrame, contenders: DataFrame, threshold: float
) -> DataFrame:
    return (
        _with_sets(pairs, contenders, threshold)
        .where("similar")
        .select("left", "right")
    )


def _elect_leaders(crowd: DataFrame) -> DataFrame:
    """Elect a new leader for each bucket and return the distinct (``node``, ``leader``) pairs.

    Each member votes for whichever of its current leaders is most frequent overall. This pairs near-duplicates with
    their original even in a size partition that does not contain it.
    """

    def get_top_leaders(counts: DataFrame, group_col: str) -> DataFrame:
        return materialize(
            counts.groupBy(group_col).agg(
                F.max(struct("count", "leader"))["leader"].alias("leader")
            )
        )

    members = crowd.select("bucket", "node")
    votes = get_top_leaders(
        crowd.join(materialize(crowd.groupBy("leader").count()), "leader"), "node"
    )
    leaders = get_top_leaders(
        members.join(votes, "node").groupBy("bucket", "leader").count(), "bucket"
    )
    return materialize(
        members.join(leaders, "bucket").select("node", "leader").distinct()
    )


def _reindex_by_leader_difference(
    leader_pairs: DataFrame, contenders: DataFrame, threshold: float
) -> DataFrame:
    """Reindex the members of oversized buckets by the signatures they add or drop relative to their leader.

    Two sets that match the leader are already connected. Any other set can be more similar to a member than to the
    leader only if both differ from the leader in the same way, and by enough: the member's ``offer`` must exceed the
    leader's. All sets order their differences the same way, so the first common one again bounds ``max_overlap``.
    A trailing sentinel represents the signatures that are unique to the leader.
    """
    sets = _with_sets(leader_pairs, contenders, threshold)
    shared_cols = ("left_shared", "right_shared")
    added, dropped = (
        sort_array(array_except(*cols)) for cols in (shared_cols, shared_cols[::-1])
    )
    sets = sets.withColumns({"added": added, "dropped": dropped}).selectExpr(
        *(
            "left AS node",
            "left_size AS size",
            "right AS leader",
            "right_size AS leader_size",
            "similar",
        ),
        *(
            "size(added) AS n_added",
            "right_size - size(right_shared) + size(dropped) AS loss",
        ),
        "posexplode(concat(added, dropped, array(0L)))",
    )
    max_overlap = expr("leader_size + n_added - pos")
    postings = _build_postings(
        sets, xxhash64("leader", "col"), max_overlap, col("loss"), threshold
    )
    # These postings tie with the leader's bound at any threshold; the tolerance must not make them appear to exceed it.
    is_tie = (max_overlap == col("leader_size")) & (max_overlap == col("size"))
    postings = postings.where(
        ~col("similar") | ((col("offer") >= col("leader_size")) & ~is_tie)
    )
    return postings.select(*_POSTING_COLUMNS, expr("need - offer AS rank"))


def _assign_leaders(index: DataFrame) -> DataFrame:
    """Add each bucket's ``leader`` to its postings and prune those that cannot match anything in the bucket."""
    leader = F.min(struct("rank", "node"))["node"].alias("leader")
    buckets = index.groupBy("bucket").agg(
        leader, F.max("offer").alias("most"), F.min("need").alias("least")
    )
    postings = index.join(materialize(buckets), "bucket").where(
        "offer >= least AND need <= most"
    )
    return materialize(postings.select(*_POSTING_COLUMNS, "leader"))


def _find_unresolved_buckets(
    index: DataFrame, components: DataFrame
) -> tuple[DataFrame, float, float]:
    """Find the buckets that still have candidate pairs across connected components (the ``camp`` column).

    Return their postings, the total number of candidate pairs, and the number of those in oversized buckets.
    """
    index = (
        index.join(components, "node", "left")
        .withColumn("camp", coalesce("root", "node"))
        .drop("root")
    )
    component_counts = index.groupBy("bucket", "camp").agg(
        F.count("*").alias("all"), count_if("eager").alias("eager")
    )
    totals = (F.sum(name).cast("double").alias(name) for name in ("all", "eager"))
    buckets = component_counts.groupBy("bucket").agg(
        F.max(struct("all", "camp", "eager")).alias("main"), *totals
    )
    n_pairs = expr("(all - main.all) * eager + (eager - main.eager) * (all - eager)")
    buckets = buckets.withColumns(
        {"pairs": n_pairs, "crowded": n_pairs > CROWDED_PAIRS}
    ).where("pairs > 0")
    buckets = buckets.selectExpr("bucket", "main.camp AS main_camp", "pairs", "crowded")
    buckets, metrics = materialize_with_metrics(
        buckets, pairs=F.sum("pairs"), crowded=expr("sum(if(crowded, pairs, 0))")
    )
    return (
        materialize(index.join(buckets.drop("pairs"), "bucket")),
        metrics["pairs"] or 0,
        metrics["crowded"] or 0,
    )


def _generate_candidate_pairs(contested: DataFrame) -> DataFrame:
    """Self-join each bucket to generate the candidate pairs that could connect two components.

    Only sets outside the bucket's largest component probe for matches. Non-``eager`` probes join only ``eager`` sets.
    """
    probes = contested.where("camp != main_camp").withColumn(
        "eager_seeker", col("eager")
    )
    targets = contested.select(
        "bucket", struct("node", "camp", "offer", "need").alias("other"), "eager"
    )
    targets = targets.select(
        "bucket",
        "other",
        expr("explode(array_distinct(array(true, NOT eager))) AS eager_seeker"),
    )
    pairs = probes.join(targets, ["bucket", "eager_seeker"]).where(
        "offer >= other.need AND need <= other.offer"
    )
    pairs = pairs.where(
        "camp != other.camp AND (other.camp = main_camp OR node < other.node)"
    )
    return pairs.selectExpr("node AS left", "other.node AS right")


def _build_similarity_edges(contenders: DataFrame, threshold: float) -> DataFrame:
    """Build edges that yield the same connected components as the full set of similar pairs.

    Each set is first compared with the leaders of its buckets, which resolves a group of near-duplicates in linear
    time. After that, only sets in different components need to be compared. Buckets with too many such pairs are
    split and the step is repeated, as long as each iteration at least halves the number of pairs.
    """
    index = _build_inverted_index(contenders, threshold)
    edges = []
    pending = []
    oversized = None
    n_oversized_pairs = math.inf
    while n_oversized_pairs:
        if oversized is not None:
            leader_pairs = _elect_leaders(oversized)
            index = materialize(
                _reindex_by_leader_difference(leader_pairs, contenders, threshold)
            )
            edges.append(_verify_pairs(leader_pairs, contenders, threshold))
        index = _assign_leaders(index)
        components = connected_components(
            union_by_name(
                [
                    *edges,
                    _verify_pairs(
                        index.select("node", "leader"), contenders, threshold
                    ),
                ]
            )
        )
        edges = [components.toDF("left", "right")]
        unresolved, n_pairs, n_remaining_oversized_pairs = _find_unresolved_buckets(
            index, components
        )
        if 2 * n_pairs > n_oversized_pairs:
            pending.append(oversized)
            break
        pending.append(unresolved.where("NOT crowded"))
        oversized = unresolved.where("crowded")
        n_oversized_pairs = n_remaining_oversized_pairs
    return union_by_name(
        [
            *edges,
            _verify_pairs(
                union_by_name(map(_generate_candidate_pairs, pending)),
                contenders,
                threshold,
            ),
        ]
    )


def _build_edges_via_representatives(
    contenders: DataFrame, threshold: float
) -> DataFrame:
    """Run :func:`_build_similarity_edges` on one representative per group of equivalent sets.

    Sets with the same size and shared signatures are equally similar to any other set. They are connected to their
    representative if it has an edge, or if they are similar to each other.
    """
    members = contenders.withColumn("stand_in", xxhash64("size", "shared"))
    representatives = members.groupBy(
        col("stand_in").alias("node"), "size", "shared"
    ).agg(F.min("rank").alias("rank"))
    edges = materialize(
        _build_similarity_edges(materialize(representatives), threshold)
    )
    linked = edges.select(
        explode(array("left", "right")).alias("stand_in"), lit(True).alias("linked")
    ).distinct()
    is_similar = size("shared") / (2 * col("size") - size("shared")) >= threshold
    return edges.union(
        members.join(linked, "stand_in", "left")
        .where(is_similar | col("linked"))
        .select("node", "stand_in")
    )


def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    config: SpotSignatureConfig = SpotSignatureConfig(),
) -> DataFrame:
    """Cluster near-duplicate documents, returning only ``doc_id``, ``n_signatures`` and ``component_id`` for each row.

    Documents are connected if the Jaccard similarity of their signatures is at least ``threshold``, and each component
    is identified by its smallest ``doc_id``. Pruning causes no false negatives. Duplicate rows are preserved. Rows with
    a null id are clustered but never supply the id: a component with only such rows has a null ``component_id``. Empty
    input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    doc_signatures = docs.select("doc_id", config.signatures().alias("signatures"))
    doc_signatures = materialize(doc_signatures).withColumn(
        "node", xxhash64("signatures")
    )
    edges = _build_edges_via_representatives(
        _find_candidate_sets(doc_signatures, threshold), threshold
    )
    doc_nodes = doc_signatures.select(
        "doc_id", "node", size("signatures").alias("n_signatures")
    )
    return label_components(doc_nodes, edges).select(
        "doc_id", "n_signatures", "component_id"
    )
