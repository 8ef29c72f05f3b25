"""Storage for a corpus as a single stream of token ids, bit-packed to the minimum width for the vocabulary.

Directory layout:

``blocks/part=N/*.parquet``
    One row per block of consecutive whole documents. ``payload`` holds the block's ``i``-th token id at bit offset
    ``i * bits``, least significant bit first, zero-padded to a multiple of eight ids. ``start`` and ``stop`` are
    the block's token offsets within its partition; ``doc_ids`` and ``lengths`` list its documents.
``manifest.json``
    The bit width of an id and the start offset of each partition. It is written last, so it marks a complete store.

Partitions are ``doc_id`` ranges that are written in parallel. Parquet is only a container for the blocks: it provides
Spark's commit protocol on any file system, and its statistics let readers skip blocks they do not need.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_overlap,
    col,
    get,
    lit,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from claimsift.llm.columns import to_valid_utf8
from claimsift.llm.prefix_sums import KeyRanges, array_literal
from claimsift.llm.text_blocks import blocks
from claimsift.llm.tokenizing import ID_TYPE, Encoder
from claimsift.sources.files import JsonFolder

_MANIFEST_FILE = "manifest.json"
_BLOCK_SCHEMA = pa.schema(
    {
        "start": pa.int64(),
        "stop": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "payload": pa.binary(),
        "part": pa.int32(),
    }
)
_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.block.row.count.limit": 8,
}
MAX_FETCHED_IDS = 1 << 24


def _iter_bit_lanes(bits: int) -> Iterator[tuple[int, int, range]]:
    """Yield the lane, bit shift within the first byte, and byte range for each of the eight ids in ``bits`` bytes."""
    for lane in range(8):
        first_byte, shift = divmod(lane * bits, 8)
        yield lane, shift, range(first_byte, first_byte + (shift + bits + 7) // 8)


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack token ids using ``bits`` bits each, from 1 to 32."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"The id {ids.max()} does not fit into {bits} bits")
    groups = np.pad(ids, (0, -len(ids) % 8)).reshape(-1, 8)
    packed = np.zeros((len(groups), bits), np.uint8)
    for lane, shift, byte_range in _iter_bit_lanes(bits):
        values = groups[:, lane].astype(np.uint64) << shift
        for i, byte_index in enumerate(byte_range):
            packed[:, byte_index] |= (values >> 8 * i).astype(np.uint8)
    return packed.tobytes()


def unpack_bits(payload: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Unpack the token ids at positions ``[start, stop)``, reading only the groups of eight that contain them."""
    packed = np.frombuffer(payload, np.uint8).reshape(-1, bits)[
        start // 8 : (stop + 7) // 8
    ]
    groups = np.empty((len(packed), 8), ID_TYPE)
    for lane, shift, byte_range in _iter_bit_lanes(bits):
        values = sum(
            packed[:, byte_index].astype(np.uint64) << 8 * i
            for i, byte_index in enumerate(byte_range)
        )
        groups[:, lane] = (values >> shift) & ((1 << bits) - 1)
    return groups.ravel()[start % 8 :][: stop - start]


def _pack_partition(
    encoder: Encoder, bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    start = 0
    for block in blocks(batches):
        encoded = encoder.encode(block["text"].to_pylist())
        ids = np.frombuffer(b"".join(encoded), ID_TYPE)
        row = {
            "start": start,
            "stop": start + len(ids),
            "doc_ids": block["doc_id"].to_pylist(),
            "lengths": [len(document) // ID_TYPE.itemsize for document in encoded],
            "payload": pack_bits(ids, bits),
            "part": block["part"][0].as_py(),
        }
        yield pa.RecordBatch.from_pylist([row], _BLOCK_SCHEMA)
        start += len(ids)


def _unpack_documents(
    bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, payload in zip(*batch.columns, strict=True):
            offsets = np.concatenate([[0], np.cumsum(lengths.values.to_numpy())])
            ids = unpack_bits(payload.as_buffer(), bits, 0, int(offsets[-1]))
            buffers = [
                None,
                pa.py_buffer((offsets * ID_TYPE.itemsize).astype(np.int32)),
                pa.py_buffer(ids),
            ]
            documents = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
            starts = start.as_py() + offsets[:-1]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": starts,
                    "n_tokens": lengths.values,
                    "ids": documents,
                }
            )


class TokenStore:
    """A persisted token stream that can be read as a DataFrame of documents or by token offset."""

    def __init__(self, spark: SparkSession, path: str):
        manifest = JsonFolder(spark, path).read_json(_MANIFEST_FILE)
        self.bits: int = manifest["bits"]
        self._part_starts: list[int] = manifest["part_starts"]
        self._blocks = self._read_blocks(spark, path)

    @staticmethod
    def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
        schema = (
            from_arrow_schema(_BLOCK_SCHEMA)
            .add("first_doc_id", "long")
            .add("last_doc_id", "long")
        )
        return spark.read.schema(schema).parquet(f"{path}/blocks")

    @classmethod
    def write(cls, docs: DataFrame, path: str, encoder: Encoder) -> TokenStore:
        """Tokenize all texts and write them in ascending ``doc_id`` order. ``path`` must not already contain a store.

        Each row is stored as one document, regardless of length. Null ids sort first, rows with the same id are
        ordered by a hash of their text, and a null or empty text is stored as just the end id. Other columns are
        dropped. Empty input produces a store with no tokens.
        """
        spark = docs.sparkSession
        folder = JsonFolder(spark, path)
        bits = max((encoder.vocabulary_size - 1).bit_length(), 1)
        texts = docs.select(
            col("doc_id").cast("long").alias("doc_id"), to_valid_utf8().alias("text")
        )
        ranges = KeyRanges.of(texts, "doc_id")
        tiebreaker = xxhash64("text")
        partitioned = ranges.deal(
            texts.withColumn("part", ranges.part("doc_id", tiebreaker))
        )
        ordered = partitioned.sortWithinPartitions("doc_id", tiebreaker, "text")
        packed = ordered.mapInArrow(
            partial(_pack_partition, encoder, bits), from_arrow_schema(_BLOCK_SCHEMA)
        )
        packed = packed.withColumns(
            {"first_doc_id": array_min("doc_ids"), "last_doc_id": array_max("doc_ids")}
        )
        writer = packed.sortWithinPartitions("part", "start").write.options(
            **_WRITE_OPTIONS
        )
        writer.partitionBy("part").parquet(f"{folder.path}/blocks")

        part_sizes = dict(
            cls._read_blocks(spark, path).groupBy("part").agg(F.max("stop")).collect()
        )
        part_starts = list(
            accumulate(
                (part_sizes.get(part, 0) for part in range(len(ranges))), initial=0
            )
        )
        folder.add_json(
            _MANIFEST_FILE,
            {"bits": bits, "end_id": encoder.end_id, "part_starts": part_starts},
        )
        return cls(spark, path)

    @property
    def n_tokens(self) -> int:
        """The total number of tokens in the stream."""
        return self._part_starts[-1]

    def _placed(self, blocks_df: DataFrame) -> DataFrame:
        offset = get(array_literal(self._part_starts), "part")
        return blocks_df.withColumns(
            {"start": offset + col("start"), "stop": offset + col("stop")}
        )

    def documents(self, doc_ids: Sequence[int] | None = None) -> DataFrame:
        """Return ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``ids`` for all or the given documents."""
        blocks_df, doc_filter = self._blocks, lit(True)
        if doc_ids is not None:
            min_id = min(doc_ids, default=0)
            max_id = max(doc_ids, default=0)
            candidate_blocks = blocks_df.where(
                (col("last_doc_id") >= min_id) & (col("first_doc_id") <= max_id)
            )
            blocks_df = candidate_blocks.where(
                arrays_overlap("doc_ids", array_literal(doc_ids))
            )
            doc_filter = col("doc_id").isin(*doc_ids)
        packed = self._placed(blocks_df).select(
            "start", "doc_ids", "lengths", "payload"
        )
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return packed.mapInArrow(partial(_unpack_documents, self.bits), schema).where(
            doc_filter
        )

    def fetch(self, start: int, stop: int) -> np.ndarray:
        """Collect the token ids at stream offsets ``[start, stop)``, a range of at most :data:`MAX_FETCHED_IDS`."""
        if not 0 <= start <= stop <= min(self.n_tokens, start + MAX_FETCHED_IDS):
            raise IndexError(
                f"Cannot fetch {start} to {stop} of {self.n_tokens} ids, {MAX_FETCHED_IDS} at a time"
            )
        overlaps = lit(False)
        for part in range(
            bisect_right(self._part_starts, start) - 1,
            bisect_left(self._part_starts, stop),
        ):
            offset = self._part_starts[part]
            overlaps |= (
                (col("part") == part)
                & (col("stop") > start - offset)
                & (col("start") < stop - offset)
            )
        rows = sorted(
            self._placed(self._blocks.where(overlaps))
            .select("start", "stop", "payload")
            .collect()
        )
        chunks = [
            unpack_bits(data, self.bits, max(start - low, 0), min(stop, high) - low)
            for low, high, data in rows
        ]
        return np.concatenate([np.empty(0, ID_TYPE), *chunks])
