"""Detect near-duplicate documents with SimHash, using Golay-code keys to generate candidates.

Texts are scanned once to compute fingerprints. Later steps operate on distinct fingerprints, so exact duplicates
collapse into a single node. No match is missed, and each fingerprint is compared with only a few others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bit_count,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    expr,
    lit,
    lower,
    lpad,
    size,
    to_json,
    xxhash64,
)

from claimsift.functions import ColumnOrName
from claimsift.llm.columns import (
    nest_input_columns,
    prepare_join_side,
    release,
    to_valid_utf8,
)
from claimsift.llm.components import label_components
from claimsift.llm.golay import compute_fuzzy_keys, build_midpoint_masks
from claimsift.llm.prefix_sums import array_literal
from claimsift.llm.text_blocks import blockwise_udf
from claimsift.operators.lookup import Lookup
from claimsift.runtime import materialize

SEED = 42
MAX_DISTANCE = 4
# Buckets larger than this are matched on exact Hamming midpoints instead of by pairwise comparison.
SKEWED_BUCKET_THRESHOLD = 16
_SHINGLES_PER_BATCH = 65_535
_POINTS_PER_BATCH = 1 << 17


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    length = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(islice(words, shift, None) for shift in range(length)), strict=False),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return pa.array(
        [_compute_fingerprint(text, shingle_words) for text in encoded], pa.int64()
    )


def simhash(text: ColumnOrName = "text", shingle_words: int = 3) -> Column:
    """Compute a text's SimHash fingerprint: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and only A-Z are lowercased. A text shorter than a shingle is treated as one
    shingle, and a text without words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    return blockwise_udf(partial(_compute_fingerprints, shingle_words), "long")(
        to_valid_utf8(text)
    )


def _iter_key_batches(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunk_size = _POINTS_PER_BATCH // len(build_midpoint_masks(max_distance))
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            nodes, keys = compute_fuzzy_keys(
                batch["node"][start : start + chunk_size].to_numpy(), max_distance
            )
            yield pa.record_batch({"node": nodes, "key": keys})


def _find_verified_pairs(buckets: DataFrame, max_distance: int) -> DataFrame:
    """Return the pairs in each ``nodes`` array whose Hamming distance is at most ``max_distance``."""
    left = col("left")
    neighbors = F.filter(
        "nodes",
        lambda right: (right < left)
        & (bit_count(left.bitwiseXOR(right)) <= max_distance),
    )
    return buckets.select("nodes", explode("nodes").alias("left")).select(
        "left", explode(neighbors).alias("right")
    )


def _build_midpoint_edges(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Build edges by grouping fingerprints on shared Hamming midpoints, which bounds the size of each bucket."""
    node_masks = nodes.select(
        "node",
        explode(array_literal(build_midpoint_masks(max_distance).tolist())).alias(
            "flip"
        ),
    )
    buckets = node_masks.groupBy(col("node").bitwiseXOR(col("flip"))).agg(
        collect_list("node").alias("nodes")
    )
    buckets = buckets.where(size("nodes") > 1)
    if max_distance % 2:
        return _find_verified_pairs(buckets, max_distance)
    # For an even max_distance, all nodes sharing a midpoint are within range of each other, so a star graph suffices.
    return buckets.select(
        array_min("nodes").alias("left"), explode("nodes").alias("right")
    )


def build_fingerprint_edges(nodes: DataFrame, max_distance: int = 2) -> DataFrame:
    """Build ``(left, right)`` edges over distinct ``node`` fingerprints, preserving the connectivity of all matches."""
    # Each fingerprint expands to dozens of keys, so repartition instead of letting input size determine parallelism.
    nodes = nodes.repartition(
        int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")), "node"
    )
    keys = nodes.mapInArrow(
        partial(_iter_key_batches, max_distance), "node long, key long"
    )
    # Spark also applies this limit before the shuffle. One row over the threshold is enough to detect a skewed bucket.
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("node"))
    capped_keys = keys.withColumn("place", row_number).where(
        col("place") <= SKEWED_BUCKET_THRESHOLD + 1
    )
    buckets = materialize(
        capped_keys.groupBy("key")
        .agg(collect_list("node").alias("nodes"))
        .where(size("nodes") > 1)
    )

    is_skewed = size("nodes") > SKEWED_BUCKET_THRESHOLD
    skewed = (
        keys.join(
            prepare_join_side(buckets.where(is_skewed).select("key")),
            "key",
            "left_semi",
        )
        .select("node")
        .distinct()
    )
    return _find_verified_pairs(buckets.where(~is_skewed), max_distance).union(
        _build_midpoint_edges(skewed, max_distance)
    )


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    node = simhash("text", shingle_words)
    members = materialize(
        docs.select("doc_id", xxhash64("text").alias("text_hash"), node.alias("node"))
    )
    return label_components(
        members,
        build_fingerprint_edges(members.select("node").distinct(), max_distance),
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, hex ``fingerprint`` and ``component_id`` for every row, dropping other columns.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and each connected component is
    labeled with its smallest ``doc_id``. Null and empty texts are matched like any other, and duplicate rows are
    preserved. Rows with a null ID are matched but never supply the label, so a component with only null IDs has a
    null ``component_id``. Empty input returns no rows.
    """
    fingerprint = lower(lpad(F.hex("node"), 16, "0")).alias("fingerprint")
    return _group_near_duplicates(docs, shingle_words, max_distance).select(
        "doc_id", fingerprint, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per :func:`find_near_duplicates` component: the one whose ID equals ``component_id``.

    Ties between rows with that ID, or with only null IDs, are broken by content hash. Empty input returns no rows.
    Texts are not shuffled unless the list of rows to drop is too large to broadcast.
    """
    members = _group_near_duplicates(docs, shingle_words, max_distance).withColumn(
        "names_it", expr("doc_id <=> component_id")
    )
    members = materialize(
        members.groupBy("root", "doc_id", "text_hash", "names_it").count()
    )
    min_hashes = materialize(
        members.where("names_it")
        .groupBy("root")
        .agg(F.min("text_hash").alias("first_hash"))
    )
    members = members.join(min_hashes, "root").withColumn(
        "stays", expr("names_it AND text_hash = first_hash")
    )
    # Rows absent from this lookup have a unique (doc_id, text_hash) key and are always kept.
    duplicates = members.where("NOT stays OR count > 1").select(
        concat_ws(":", "doc_id", "text_hash"), "stays"
    )
    duplicates = Lookup.of(
        duplicates.toDF("identity", "stays"), "identity", repeated=count_if("stays")
    )

    rows = duplicates.join(
        nest_input_columns(docs, identity=concat_ws(":", "doc_id", xxhash64("text")))
    )
    unique_rows = release(rows.where("stays IS NULL"))
    if not duplicates.totals["repeated"]:
        return unique_rows
    metadata_json = to_json(col("row").withField("text", lit(0)))
    row_number = F.row_number().over(
        Window.partitionBy("identity").orderBy(xxhash64(metadata_json))
    )
    return unique_rows.union(
        release(rows.where("stays").withColumn("place", row_number).where("place = 1"))
    )
