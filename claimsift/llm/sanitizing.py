"""Mask personal data and the terms from which it could be inferred.

Masking an address helps little if the surname next to it occurs with no other address. The disclosure score of a term
``t`` for a protected entity ``c`` is their pointwise mutual information normalized by the entity's information
content, ``ln(p(c, t) / (p(c) p(t))) / -ln p(c)``: 1 if the term identifies the entity, 0 if they are independent
(Sánchez and Batet, 2016, "C-Sanitized: A Privacy Model for Document Redaction and Sanitization"). Probabilities are
estimated from corpus-wide document frequencies. The term frequency is smoothed with a fractional pseudo-document that
contains the term but not the entity, which discounts sparse evidence without leaving any entity unprotected.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expm1,
    expr,
    log,
    size,
    struct,
    try_divide,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from claimsift.llm.columns import nest_input_columns, release, to_valid_utf8
from claimsift.llm.identifiers import (
    PREFILTER_PATTERN,
    Span,
    normalize_entity,
    find_identifiers,
    replace_spans,
)
from claimsift.llm.text_blocks import Words, blocks, blockwise_udf, hash_strings
from claimsift.operators.lookup import Lookup
from claimsift.runtime import materialize

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "replacement": pa.string(),
    }
)
_SANITIZED_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})
_MENTION_SCHEMA = pa.schema(
    {
        "text_hash": pa.int64(),
        "entities": pa.list_(pa.int64()),
        "terms": pa.list_(pa.int64()),
    }
)
# Texts with more entities than this are treated as entity lists. Affects only the query plan, not the result.
LIST_ENTITIES = 6


def generalize_to_prefix(terms: pa.Array) -> pa.Array:
    """Generalize terms to a three-character prefix, e.g. "kow*" for a name or "941*" for a postal code."""
    return pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(terms, 0, 3).cast(pa.string()), "*", ""
    )


@dataclass(frozen=True)
class PrivacyConfig:
    """Settings for entity detection and disclosure scoring.

    Entities are all direct identifiers plus the words or phrases in ``protected``, such as diagnoses. A term
    co-occurs with an entity if both appear anywhere in the same text. It is revealing if its disclosure score reaches
    ``threshold`` for any entity, however rare, after adding ``smoothing`` to its document frequency. ``generalize``
    maps an Arrow array of lowercase terms to broader ones, which are scored like any other term.
    """

    protected: Sequence[str] = ()
    threshold: float = 0.95
    smoothing: float = 0.25
    generalize: Callable[[pa.Array], pa.Array] = generalize_to_prefix

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.smoothing < 0 or not all(self.protected):
            raise ValueError(
                "The threshold must be in (0, 1], the smoothing not negative and no phrase empty"
            )

    def entities(self, texts: pa.Array) -> dict[int, list[Span]]:
        """Return entity spans keyed by text index, omitting texts without entities."""
        phrase_pattern = "|".join(
            map(re.escape, sorted(self.protected, key=len, reverse=True))
        )
        is_candidate = pc.match_substring_regex(
            texts, "" if phrase_pattern else PREFILTER_PATTERN
        )
        spans_by_text = {}
        for text_idx in pc.indices_nonzero(is_candidate).to_pylist():
            text = texts[text_idx].as_py()
            matches = (
                re.finditer(rf"(?<!\w)(?:{phrase_pattern})(?!\w)", text, re.IGNORECASE)
                if phrase_pattern
                else ()
            )
            if spans := find_identifiers(text) + [
                Span("protected", *match.span(), "[PROTECTED]") for match in matches
            ]:
                spans_by_text[text_idx] = spans
        return spans_by_text


def _is_term_byte(data: np.ndarray) -> np.ndarray:
    """Flag ASCII alphanumeric and non-ASCII bytes, excluding Latin-1, general and CJK punctuation and symbols."""
    is_term = ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    lead_idx = np.flatnonzero((data == 0xC2) | (data == 0xE2) | (data == 0xE3))
    lead_idx = lead_idx[(data[lead_idx] != 0xE3) | (data[lead_idx + 1] == 0x80)]
    is_term[lead_idx] = is_term[lead_idx + 1] = is_term[
        lead_idx[data[lead_idx] != 0xC2] + 2
    ] = False
    return is_term


def _extract_terms(
    privacy: PrivacyConfig, texts: pa.Array
) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return a block's words, the distinct hashes of its terms and generalizations, and each term's two hash indices."""
    words = Words.of(texts, _is_term_byte)
    vocab = pa.concat_arrays(
        [words.terms, privacy.generalize(words.terms).cast(words.terms.type)]
    ).dictionary_encode()
    return (
        words,
        hash_strings(vocab.dictionary).view(np.int64),
        vocab.indices.to_numpy().reshape(2, -1),
    )


def _iter_mention_batches(
    privacy: PrivacyConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per text that mentions an entity, listing its distinct entity and term hashes."""
    for block in blocks(batches):
        if not (spans_by_text := privacy.entities(block["text"])):
            continue
        block, rows = block.take(list(spans_by_text)), []
        words, hashes, hash_idx = _extract_terms(privacy, block["text"])
        for text_idx, (row, spans) in enumerate(
            zip(block.to_pylist(), spans_by_text.values(), strict=True)
        ):
            entities = {
                xxhash.xxh64_intdigest(normalize_entity(row["text"], span).encode())
                >> 1
                for span in spans
            }
            terms = np.unique(hashes[hash_idx[:, words.codes[words.within(text_idx)]]])
            rows.append((row["text_hash"], sorted(entities), terms))
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_MENTION_SCHEMA))
        )


def _extract_distinct_terms(
    privacy: PrivacyConfig, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's term hashes and its distinct (text index, hash index) pairs as two parallel arrays."""
    words, hashes, hash_idx = _extract_terms(privacy, texts)
    pairs = np.sort(words.owners() << 32 | hash_idx[:, words.codes], axis=None)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return hashes, pairs >> 32, pairs & 0xFFFFFFFF


def _iter_frequency_batches(
    privacy: PrivacyConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        hashes, _, hash_idx = _extract_distinct_terms(privacy, block["text"])
        yield pa.record_batch(
            {"term": hashes, "docs": np.bincount(hash_idx, minlength=len(hashes))}
        )


def _iter_posting_batches(
    privacy: PrivacyConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        hashes, text_idx, hash_idx = _extract_distinct_terms(privacy, block["text"])
        yield pa.record_batch(
            {"text_hash": block["text_hash"].take(text_idx), "term": hashes[hash_idx]}
        )


def _hash_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        to_valid_utf8().alias("text"), xxhash64("text").alias("text_hash")
    )


def _group_cooccurring_entities(
    mentions: DataFrame, num_docs: int, privacy: PrivacyConfig
) -> DataFrame:
    """Group entities that occur in exactly the same texts, returning one row per ``text_hash`` and group.

    Entities in a group (``circle``) have identical scores. Each group carries its ``information`` content, the
    maximum document frequency at which a term can still reveal it (``most_docs``), and a hash of the entity lists
    that contain it (``lists``). ``is_list`` flags texts with many entities.
    """
    is_list = (size("entities") > LIST_ENTITIES).alias("is_list")
    exploded = mentions.select("text_hash", "copies", is_list, explode("entities"))
    entities = exploded.groupBy("col").agg(
        bit_xor("text_hash").alias("circle"),
        count("*").alias("texts"),
        F.sum("copies").alias("copies"),
        expr("bit_xor(if(is_list, text_hash, 0)) AS lists"),
    )
    information = log(num_docs / col("texts"))
    max_doc_freq = ceil(
        col("texts") * expm1((1 - privacy.threshold) * information)
    ) + col("copies")
    entities = entities.withColumns(
        {"information": information, "most_docs": max_doc_freq}
    ).drop("texts", "copies")
    return materialize(
        exploded.drop("copies")
        .join(materialize(entities), "col")
        .drop("col")
        .distinct()
    )


def find_revealing_terms(
    docs: DataFrame, privacy: PrivacyConfig = PrivacyConfig()
) -> DataFrame:
    """Return the XXH64 hash of each revealing ``term`` and its maximum ``disclosure`` score across entities.

    Exact duplicates of a text that mentions an entity count once for that entity, since they add no evidence.
    Terms and entities are shuffled and stored only as hashes.

    An entity list, such as a list of addresses, would produce a cross product of its entities and terms. Three
    optimizations avoid this without changing the result. Entities that occur in the same texts are scored as one
    group. Terms too frequent to reach the threshold are pruned. Terms in lists are counted once for all groups that
    share the same lists and scored against the rarest group, for which disclosure is highest. The other groups look
    up these counts only for terms that also occur in their non-list texts.
    """
    texts = _hash_texts(docs)
    mentions = texts.mapInArrow(
        partial(_iter_mention_batches, privacy), from_arrow_schema(_MENTION_SCHEMA)
    )
    mentions = materialize(
        mentions.groupBy(*_MENTION_SCHEMA.names).agg(count("*").alias("copies"))
    )
    counts = texts.select("text").mapInArrow(
        partial(_iter_frequency_batches, privacy), "term long, docs long"
    )
    doc_freqs = materialize(
        counts.groupBy("term").agg(F.sum("docs").alias("docs")).where("docs > 1")
    )

    entity_groups = _group_cooccurring_entities(mentions, docs.count(), privacy)
    freq_limits = materialize(
        entity_groups.groupBy("text_hash").agg(F.max("most_docs").alias("loosest"))
    )
    terms = mentions.join(freq_limits, "text_hash").selectExpr(
        "text_hash", "copies", "loosest", "explode(terms) AS term"
    )
    terms = materialize(
        terms.join(doc_freqs, "term", "left")
        .fillna({"docs": 1})
        .where("docs <= loosest")
        .drop("loosest")
    )

    def count_terms(groups: DataFrame, *keys: str) -> DataFrame:
        grouped = (
            groups.join(terms, "text_hash")
            .where("docs <= most_docs")
            .groupBy(*keys, "information", "term", "docs")
        )
        return grouped.agg(count("*").alias("texts"), F.sum("copies").alias("copies"))

    max_aggs = (F.max(name).alias(name) for name in ("information", "most_docs"))
    list_counts = materialize(
        count_terms(
            entity_groups.where("is_list").groupBy("text_hash", "lists").agg(*max_aggs),
            "lists",
        )
    )
    lookup = list_counts.select(
        "lists", "term", struct("texts", "copies").alias("listed")
    )
    non_list_counts = count_terms(
        entity_groups.where("NOT is_list"), "circle", "lists"
    ).join(lookup, ["lists", "term"], "left")
    totals = {
        name: expr(f"{name} + ifnull(listed.{name}, 0)") for name in ("texts", "copies")
    }
    pairs = list_counts.union(
        non_list_counts.withColumns(totals).select(*list_counts.columns)
    )

    conditional_prob = col("texts") / (
        expr("docs - copies + texts") + privacy.smoothing
    )
    scored = pairs.select(
        "term",
        (1 + try_divide(log(conditional_prob), "information")).alias("disclosure"),
    )
    revealing = materialize(scored.where(col("disclosure") >= privacy.threshold))
    return revealing.groupBy("term").agg(F.max("disclosure").alias("disclosure"))


def _isin_sorted(sorted_hashes: np.ndarray, terms: pa.Array) -> np.ndarray:
    hashes = hash_strings(terms).view(np.int64)
    return (
        sorted_hashes[np.searchsorted(sorted_hashes, hashes) % len(sorted_hashes)]
        == hashes
    )


def _add_term_spans(
    privacy: PrivacyConfig,
    revealing: np.ndarray,
    texts: pa.Array,
    spans_by_text: dict[int, list[Span]],
) -> None:
    """Add a span to ``spans_by_text`` for each revealing term not already covered by an entity span."""
    words = Words.of(texts, _is_term_byte)
    is_revealing = _isin_sorted(revealing, words.terms)
    generalized = privacy.generalize(words.terms.filter(is_revealing))
    candidates = zip(
        np.flatnonzero(is_revealing),
        generalized.to_pylist(),
        _isin_sorted(revealing, generalized),
        strict=True,
    )
    safe_replacements = {
        code: term for code, term, is_unsafe in candidates if not is_unsafe
    }

    flagged = is_revealing[words.codes]
    for text_idx in np.unique(words.owners()[flagged]).tolist():
        spans, (starts, ends), word_slice = (
            spans_by_text.setdefault(text_idx, []),
            words.spans(text_idx),
            words.within(text_idx),
        )
        for span in spans:
            flagged[word_slice][
                np.searchsorted(starts, span.start) : np.searchsorted(
                    ends, span.end, "right"
                )
            ] = False
        for word_idx in np.flatnonzero(flagged[word_slice]):
            term = safe_replacements.get(words.codes[word_slice][word_idx])
            kind, replacement = (
                ("removed", "[REMOVED]") if term is None else ("generalized", term)
            )
            spans.append(
                Span(kind, int(starts[word_idx]), int(ends[word_idx]), replacement)
            )


def _sanitize_block(
    privacy: PrivacyConfig, revealing: np.ndarray, texts: pa.Array
) -> pa.Array:
    """Return each text's sanitized form (null if it has no spans) and spans. ``revealing`` must be sorted hashes."""
    spans_by_text = privacy.entities(texts)
    if len(revealing):
        _add_term_spans(privacy, revealing, texts, spans_by_text)
    results = [(None, [])] * len(texts)
    for text_idx, spans in spans_by_text.items():
        spans.sort(key=lambda span: span.start)
        results[text_idx] = (
            replace_spans(texts[text_idx].as_py(), spans),
            [tuple(span) for span in spans],
        )
    return pa.array(results, _SANITIZED_TYPE)


def _sanitize_with_broadcast_terms(
    privacy: PrivacyConfig, revealing: Broadcast, texts: pa.Array
) -> pa.Array:
    return _sanitize_block(privacy, revealing.value, texts)


def _sanitize_with_joined_terms(
    privacy: PrivacyConfig, texts: pa.Array, revealing: pa.Array
) -> pa.Array:
    return _sanitize_block(privacy, np.unique(revealing.flatten().to_numpy()), texts)


def sanitize(docs: DataFrame, privacy: PrivacyConfig = PrivacyConfig()) -> DataFrame:
    """Replace ``text`` with its sanitized form and add the ``spans`` of the original that were replaced.

    Entities become placeholders such as ``[EMAIL]``. Every occurrence of a revealing term becomes its
    generalization, or ``[REMOVED]`` if that is also revealing. Spans have ``kind``, ``start``, ``end`` and
    ``replacement`` fields and are sorted by start. Revealing terms are broadcast if they fit the broadcast threshold
    and are otherwise joined to the texts that contain them; both paths give the same result.

    All rows are preserved, and identical texts produce identical output. IDs are unused and may be null or
    duplicated. Texts without spans, including nulls, are unchanged. Empty input returns no rows, and an existing
    ``spans`` column is overwritten.
    """
    revealing = Lookup.of(find_revealing_terms(docs, privacy).select("term"), "term")
    rows = nest_input_columns(docs, text_hash=xxhash64("text"))
    result_type = from_arrow_type(_SANITIZED_TYPE)
    if revealing.fits:
        terms_bc = docs.sparkSession.sparkContext.broadcast(
            np.sort(revealing.table.toArrow()["term"].to_numpy())
        )
        result = blockwise_udf(
            partial(_sanitize_with_broadcast_terms, privacy, terms_bc), result_type
        )(to_valid_utf8("row.text"))
    else:
        postings = _hash_texts(docs).mapInArrow(
            partial(_iter_posting_batches, privacy), "text_hash long, term long"
        )
        terms_by_text = postings.join(revealing.table, "term", "left_semi").groupBy(
            "text_hash"
        )
        rows = rows.join(
            materialize(terms_by_text.agg(collect_set("term").alias("terms"))),
            "text_hash",
            "left",
        )
        result = blockwise_udf(
            partial(_sanitize_with_joined_terms, privacy), result_type
        )(to_valid_utf8("row.text"), "terms")
    outputs = {
        "text": coalesce("result.text", "row.text"),
        "spans": col("result.spans"),
    }
    return release(rows.withColumn("result", result).withColumns(outputs), *outputs)
