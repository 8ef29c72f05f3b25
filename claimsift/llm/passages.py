"""Find and remove passages that are exact or near duplicates of text in an earlier document.

1. ``seeds`` joins each short word n-gram to two of its earlier occurrences, which takes linear time.
2. ``chains`` merges a document's anchors into runs and chains the runs that are consecutive in a source.
3. Each chain is aligned word by word. Only the source's word hash blocks around the chain are shuffled.
4. A passage can be missed if the selected occurrences all lie in documents that contain only parts of it. So wherever
   nearly all seeds have been seen before but no source matched exactly, every n-gram of the minimum passage length
   becomes a seed itself. This guarantees that no exact duplicate is missed. A near duplicate is missed only if the
   seeds it shares with its source also occur in other documents, both before that source and between the two.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    dense_rank,
    explode,
    expr,
    inline,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from claimsift.llm.alignment import (
    Match,
    align_chain,
    find_exact_runs,
    find_longest_match,
)
from claimsift.llm.chains import (
    BLOCK_WORDS,
    CHAINS_SCHEMA,
    get_source_block_range,
    build_group_chains,
)
from claimsift.llm.columns import (
    nest_input_columns,
    prepare_join_side,
    release,
    to_valid_utf8,
)
from claimsift.llm.packets import map_groups
from claimsift.llm.seeds import ANCHOR_TYPE, RepeatConfig, find_anchors
from claimsift.llm.text_blocks import (
    Words,
    blocks,
    blockwise_udf,
    hash_runs,
    hash_strings,
    sliding_extrema,
)
from claimsift.runtime import materialize

_EXCERPT_SCHEMA = pa.schema(
    {"source_id": pa.int64(), "block": pa.int32(), "words": pa.binary()}
)
_PASSAGE_FIELDS = (
    "start",
    "end",
    "first_word",
    "n_words",
    "source_id",
    "source_first_word",
    "source_n_words",
    "edits",
)
# A document's aligned passages, plus its unresolved duplicate candidates as parallel lists.
_CANDIDATE_FIELDS = {
    "seed": pa.int64(),
    "position": pa.int32(),
    "start": pa.int32(),
    "end": pa.int32(),
    "cut": pa.bool_(),
}
_ALIGNED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "passages": pa.list_(pa.struct(dict.fromkeys(_PASSAGE_FIELDS, pa.int64()))),
        **{name: pa.list_(item_type) for name, item_type in _CANDIDATE_FIELDS.items()},
    }
)
_TRIMMED_TYPE = pa.struct({"text": pa.string(), "n_removed_words": pa.int64()})


def _hash_words(words: Words) -> np.ndarray:
    return hash_strings(words.terms).astype(np.uint32)[words.codes]


def _iter_excerpt_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        words, rows = Words.of(block["text"]), []
        hashes = _hash_words(words)
        for row_idx, row in enumerate(block.select(["doc_id", "blocks"]).to_pylist()):
            doc_hashes = hashes[words.within(row_idx)]
            for block_idx in row["blocks"]:
                rows.append(
                    (
                        row["doc_id"],
                        block_idx,
                        doc_hashes[block_idx * BLOCK_WORDS :][:BLOCK_WORDS].tobytes(),
                    )
                )
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_EXCERPT_SCHEMA))
        )


class _DocumentAlignment:
    """The word hashes and alignment state of a single document."""

    def __init__(self, repeats: RepeatConfig, hashes: np.ndarray):
        self._repeats, self._hashes = repeats, hashes
        self.passages: list[tuple[Match, int]] = []
        # Per-word masks: the word is in a passage (_cut); the minimum-length passage starting at it is a duplicate
        # candidate (_suspect); that passage is a confirmed exact duplicate (_settled).
        self._cut, self._suspect, self._settled = np.zeros((3, len(hashes)), bool)

    def align(self, sources: list[dict]) -> None:
        """Align each chain against its source document, longest chain first."""
        for packed_mask in filter(None, (source["suspects"] for source in sources)):
            self._suspect = np.unpackbits(
                np.frombuffer(packed_mask, np.uint8), count=len(self._hashes)
            ).view(bool)
        excerpts = {
            (source["source_id"], source["block"]): source["words"]
            for source in sources
        }
        chains = [
            (source["source_id"], packed)
            for source in sources
            for packed in source["chains"] or ()
        ]
        chains = [
            (source_id, np.frombuffer(packed, np.int32).reshape(-1, 2))
            for source_id, packed in chains
        ]
        for source_id, chain in sorted(
            chains, key=lambda item: item[1][0, 0] - item[1][-1, 0]
        ):
            block_range = get_source_block_range(chain, self._repeats)
            source = memoryview(
                b"".join(excerpts[source_id, block] for block in block_range)
            ).cast("I")
            valid_anchors = chain[
                chain[:, 0] + self._repeats.short_words <= len(self._hashes)
            ]
            self._align_chain(
                valid_anchors, source, source_id, block_range.start * BLOCK_WORDS
            )

    def _align_chain(
        self, chain: np.ndarray, source: memoryview, source_id: int, source_offset: int
    ) -> None:
        """Extend matches along a chain unless its seeds are already marked for removal.

        Then search for the longest match around each exact run that is not yet fully marked.
        """
        repeats = self._repeats
        words = memoryview(self._hashes)
        anchors = (chain - [0, source_offset]).tolist()
        is_new = not self._cut[chain[:, :1] + [0, repeats.short_words - 1]].all()
        matches = (
            align_chain(words, source, anchors, repeats.error_rate) if is_new else []
        )
        runs = list(find_exact_runs(words, source, anchors))
        bigrams = None
        for match in (*matches, *runs):
            self._record(match, source_id, source_offset)
        for run in runs:
            if self._cut[run.start : run.end].all():
                continue
            bigrams = bigrams or set(pairwise(source))
            if match := find_longest_match(
                words, source, bigrams, run, repeats.min_words, repeats.error_rate
            ):
                self._record(match, source_id, source_offset)

    def _record(self, match: Match, source_id: int, source_offset: int) -> None:
        if match.end - match.start < self._repeats.min_words:
            return
        if not match.edits:
            self._settled[match.start : match.end - self._repeats.min_words + 1] = True
        if not self._cut[match.start : match.end].all():
            self._cut[match.start : match.end] = True
            shifted = match._replace(
                source_start=source_offset + match.source_start,
                source_end=source_offset + match.source_end,
            )
            self.passages.append((shifted, source_id))

    def suspects(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each unresolved candidate's hash, position and whether it is already marked for removal."""
        length = self._repeats.min_words
        positions = np.flatnonzero(
            (self._suspect & ~self._settled)[: max(len(self._hashes) - length + 1, 0)]
        )
        if not len(positions):
            return positions, positions, positions.astype(bool)
        seeds = hash_runs(self._hashes, length)[positions].view(np.int64)
        return (
            seeds,
            positions,
            sliding_extrema(np.minimum, self._cut, length)[positions],
        )


def _iter_alignment_batches(
    repeats: RepeatConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        words, rows = Words.of(block["text"]), []
        hashes = _hash_words(words)
        for row_idx, row in enumerate(block.drop_columns("text").to_pylist()):
            alignment = _DocumentAlignment(repeats, hashes[words.within(row_idx)])
            alignment.align(row["sources"])
            seeds, positions, is_removed = alignment.suspects()
            if not alignment.passages and not len(seeds):
                continue
            (starts, ends), passages = words.spans(row_idx), []
            for (
                first,
                stop,
                source_first,
                source_stop,
                edits,
            ), source_id in alignment.passages:
                source = (source_id, source_first, source_stop - source_first)
                passages.append(
                    (starts[first], ends[stop - 1], first, stop - first, *source, edits)
                )
            offsets = np.array(
                [positions, starts[positions], ends[positions + repeats.min_words - 1]],
                np.int32,
            )
            rows.append(
                (row["doc_id"], row["text_hash"], passages, seeds, *offsets, is_removed)
            )
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_ALIGNED_SCHEMA))
        )


def _find_missed_passages(aligned: DataFrame, repeats: RepeatConfig) -> DataFrame:
    """Find exact duplicates among the candidates, merging those that are consecutive in both documents."""
    seeds = aligned.select(
        "doc_id", "text_hash", inline(arrays_zip(*_CANDIDATE_FIELDS))
    )
    # Very few candidates are unmarked duplicates; comparing two ids per seed is the cheapest way to drop the rest.
    repeated = seeds.groupBy("seed").agg(
        expr("min(doc_id) < max(if(cut, NULL, doc_id)) AS is_repeat")
    )
    seeds = materialize(
        seeds.join(
            prepare_join_side(repeated.where("is_repeat").select("seed")),
            "seed",
            "left_semi",
        )
    )
    earliest = F.min(
        struct(
            col("doc_id").alias("source_id"), col("position").alias("source_position")
        )
    )
    first_occurrences = materialize(
        seeds.groupBy("seed").agg(earliest.alias("first")).select("seed", "first.*")
    )
    matches = seeds.join(first_occurrences, "seed").where(
        "source_id != doc_id AND NOT cut"
    )
    matches = matches.withColumn("diagonal", col("position") - col("source_position"))
    diagonal_keys = ["doc_id", "text_hash", "source_id", "diagonal"]
    run_id = col("position") - dense_rank().over(
        Window.partitionBy(*diagonal_keys).orderBy("position")
    )
    n_words = F.max("position") - F.min("position") + repeats.min_words
    fields = (
        F.min("start"),
        F.max("end"),
        F.min("position"),
        n_words,
        F.min("source_id"),
        F.min("source_position"),
    )
    named_fields = zip(_PASSAGE_FIELDS, (*fields, n_words, lit(0)), strict=True)
    passage = struct(
        *(field.cast("long").alias(name) for name, field in named_fields)
    ).alias("passage")
    passages = (
        matches.withColumn("run", run_id).groupBy(*diagonal_keys, "run").agg(passage)
    )

    # In periodic text, nearly every word starts a passage. Bucket them by start; the outermost two cover the rest.
    buckets = passages.groupBy(
        "doc_id", "text_hash", expr(f"passage.first_word DIV {repeats.min_words}")
    )
    outermost = array(
        F.min("passage"), F.max(struct("passage.end", "passage"))["passage"]
    )
    return buckets.agg(explode(array_distinct(outermost)).alias("passage")).select(
        "doc_id", "text_hash", "passage"
    )


def _align_documents(
    texts: DataFrame, chains: DataFrame, repeats: RepeatConfig
) -> DataFrame:
    """Join each document to its source excerpts (bounded in size by the document's length) and align its chains."""
    requests = chains.select(
        "*", posexplode_outer("blocks").alias("number", "block")
    ).drop("blocks")
    is_first = expr("ifnull(number, 0) = 0")
    requests = requests.withColumns(
        {name: when(is_first, col(name)) for name in ("chains", "suspects")}
    )
    by_source = requests.where("block IS NOT NULL").groupBy(
        col("source_id").alias("doc_id")
    )
    source_blocks = prepare_join_side(
        by_source.agg(collect_set("block").alias("blocks"))
    )
    excerpts = texts.join(source_blocks, "doc_id").mapInArrow(
        _iter_excerpt_batches, from_arrow_schema(_EXCERPT_SCHEMA)
    )

    sources = sort_array(
        collect_list(struct("source_id", "block", "words", "chains", "suspects"))
    )
    # Force a sort-merge join: Spark estimates the excerpts' size from the compressed texts and might broadcast them.
    by_document = requests.join(
        excerpts.hint("merge"), ["source_id", "block"], "left"
    ).groupBy("doc_id")
    targets = texts.join(
        prepare_join_side(chains.select("doc_id").distinct()), "doc_id", "left_semi"
    )
    targets = targets.join(by_document.agg(sources.alias("sources")), "doc_id")
    align = partial(_iter_alignment_batches, repeats)
    hashed = targets.withColumn("text_hash", xxhash64("text"))
    return materialize(hashed.mapInArrow(align, from_arrow_schema(_ALIGNED_SCHEMA)))


def find_passages(docs: DataFrame, repeats: RepeatConfig = RepeatConfig()) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``passages`` for each document that contains duplicate passages."""
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), to_valid_utf8().alias("text")
    )
    texts = texts.where(col("doc_id").isNotNull())
    anchors, groups = find_anchors(texts, repeats)
    chains = map_groups(
        anchors,
        groups,
        ANCHOR_TYPE,
        partial(build_group_chains, repeats),
        from_arrow_schema(CHAINS_SCHEMA),
    )
    aligned = _align_documents(texts, materialize(chains), repeats)
    passages = aligned.select(
        "doc_id", "text_hash", explode("passages").alias("passage")
    )
    by_document = passages.union(_find_missed_passages(aligned, repeats)).groupBy(
        "doc_id", "text_hash"
    )
    return by_document.agg(sort_array(collect_set("passage")).alias("passages"))


def _trim_passages(text: str | None, passages: list[dict]) -> tuple[str | None, int]:
    segments = []
    n_removed = 0
    next_word = 0
    next_char = 0
    for passage in passages:
        segments.append(text[next_char : passage["start"]])
        stop = max(passage["first_word"] + passage["n_words"], next_word)
        n_removed += stop - max(passage["first_word"], next_word)
        next_word = stop
        next_char = max(passage["end"], next_char)
    return "".join([*segments, text[next_char:]]) if passages else None, n_removed


def _trim_block(texts: pa.Array, passages: pa.Array) -> pa.Array:
    return pa.array(
        map(_trim_passages, texts.to_pylist(), passages.to_pylist()), _TRIMMED_TYPE
    )


def remove_repeated_passages(
    docs: DataFrame, repeats: RepeatConfig = RepeatConfig()
) -> DataFrame:
    """Remove spans of ``text`` that duplicate a document with a smaller id; add ``n_removed_words`` and ``passages``.

    Words are split on ASCII whitespace and compared case-insensitively. Each passage has ``start`` and ``end`` as code
    point offsets into the original text, ``first_word`` and ``n_words``, their counterparts in the document
    ``source_id``, and its number of ``edits``. Passages are sorted by start and may overlap. The first occurrence of a
    passage is always kept, as are duplicates within a single document.

    All rows are preserved, and a text with no passages is unchanged, even if null. Rows with a null id cannot be
    ordered, so they are neither trimmed nor used as a source. Rows that share an id are never each other's source.
    Empty input gives empty output, and output columns overwrite input columns of the same name.
    """
    df = nest_input_columns(
        docs, doc_id=col("doc_id").cast("long"), text_hash=xxhash64(to_valid_utf8())
    )
    df = df.join(
        prepare_join_side(find_passages(docs, repeats)), ["doc_id", "text_hash"], "left"
    )
    df = df.withColumn("passages", coalesce("passages", array()))
    trim_udf = blockwise_udf(_trim_block, from_arrow_type(_TRIMMED_TYPE))
    result = trim_udf(when(size("passages") > 0, to_valid_utf8("row.text")), "passages")
    trimmed = df.withColumn("result", result).select("row", "passages", "result.*")
    return release(
        trimmed.withColumn("text", coalesce("text", "row.text")),
        "text",
        "n_removed_words",
        "passages",
    )
