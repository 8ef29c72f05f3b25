"""Jobs that run each corpus operator with production settings on a full table in a data directory."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    sha2,
    size,
    sort_array,
    split,
    transform,
    when,
)

from claimsift.llm import (
    mixing,
    packing,
    rule_ledger,
    sharding,
    simhash,
    spot_signatures,
    warc,
)
from claimsift.llm.clustering import cluster_vectors
from claimsift.llm.collocations import mine_collocations
from claimsift.llm.identifiers import IDENTIFIER_KINDS
from claimsift.llm.line_quality import LineQualityModel, fit_line_quality
from claimsift.llm.passages import RepeatConfig, remove_repeated_passages
from claimsift.llm.sanitizing import PrivacyConfig, sanitize
from claimsift.llm.token_store import TokenStore
from claimsift.llm.tokenizing import Encoder
from claimsift.runtime import resolve_output_folder, repartition_if_small
from claimsift.sources.tables import Schema, read_table, table_path, write_table

__all__ = [
    "remove_passages",
    "sanitize_documents",
    "pack_sequences",
    "store_token_ids",
    "mix_sources",
    "spot_signature_groups",
    "score_quality",
    "shard_documents",
    "simhash_groups",
    "apply_quality_rules",
    "quality_rule_ablations",
    "cluster_embeddings",
    "archive_pages",
    "top_collocations",
]

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
LABELS_SCHEMA = {"doc_id": "bigint", "quality": "int"}
EMBEDDINGS_SCHEMA = {"vec_id": "bigint", "embedding": "array<double>"}
PAGES_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}

# Sources in each curated domain. Unlisted sources default to the "web" domain.
SOURCES_BY_DOMAIN = {
    "books": ("src1", "src2", "src3"),
    "science": ("src4", "src5"),
    "news": ("src6", "src7", "src8", "src9"),
}
# Weights are relative to sibling nodes. Sources within a domain and language are weighted equally, regardless of size.
MIXTURE_WEIGHTS = {
    "domain": {"web": 9, "books": 4, "science": 4, "news": 3},
    "lang": {"en": 11, "de": 3, "fr": 3, "es": 3},
    "source": {},
}


def _load(spark: SparkSession, data_dir: str, name: str, schema: Schema) -> DataFrame:
    df = read_table(spark, table_path(spark, data_dir, name), schema)
    return repartition_if_small(df) if len(df.inputFiles()) == 1 else df


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``documents`` table, repartitioning it across cores if it is a single small file."""
    return _load(spark, data_dir, "documents", DOCUMENTS_SCHEMA)


def held_out() -> Column:
    """Return a predicate for the 25% of ids held out from training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def fit_quality_model(docs: DataFrame, data_dir: str) -> LineQualityModel:
    """Fit the line quality model on the ``labels`` table in ``data_dir``, excluding the holdout set."""
    spark = docs.sparkSession
    return fit_line_quality(
        docs,
        read_table(spark, table_path(spark, data_dir, "labels"), LABELS_SCHEMA).where(
            ~held_out()
        ),
    )


def with_domain(
    docs: DataFrame, domains: Mapping[str, Sequence[str]] = SOURCES_BY_DOMAIN
) -> DataFrame:
    """Add a ``domain`` column derived from ``source``. Null and unlisted sources default to "web"."""
    domain_cases = (
        when(col("source").isin(*sources), domain)
        for domain, sources in domains.items()
    )
    return docs.withColumn("domain", coalesce(*domain_cases, lit("web")))


def remove_passages(
    spark: SparkSession, data_dir: str, min_words: int = 50, error_rate: float = 0.2
) -> DataFrame:
    """Remove long passages that duplicate an earlier one, and list the removed passages for each document."""
    docs = load_documents(spark, data_dir).select("doc_id", "text")
    deduplicated = remove_repeated_passages(docs, RepeatConfig(min_words, error_rate))
    source_ids = sort_array(array_distinct("passages.source_id")).alias("source_ids")
    return deduplicated.select(
        "doc_id", "n_removed_words", source_ids, "passages", "text"
    )


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def sanitize_documents(
    spark: SparkSession, data_dir: str, protected: Sequence[str] = ()
) -> DataFrame:
    """Mask identifiers and the terms that reveal them, and report the detected spans for each document."""
    spans = col("spans")

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*kinds))

    return sanitize(
        load_documents(spark, data_dir).select("doc_id", "text"),
        PrivacyConfig(protected),
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        sha2(_format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        _format_spans(spans).alias("spans"),
        col("text").alias("sanitized_text"),
    )


def pack_sequences(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    capacity: int = 2048,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize and pack all documents and return each piece's placement. Write the sequences to ``out_dir`` if set."""
    pieces = packing.split_into_pieces(
        load_documents(spark, data_dir), Encoder.load(spark, tokenizer_file), capacity
    )
    pieces = pieces.withColumn("ids_crc32", crc32("ids"))
    if out_dir is None:
        return packing.pack_pieces(pieces.drop("ids"), capacity)
    packed = write_table(
        packing.pack_pieces(pieces, capacity),
        f"{resolve_output_folder(spark, out_dir, 'packing')}/pieces",
    )
    write_table(packing.assemble_sequences(packed), f"{out_dir}/sequences")
    return packed.drop("ids")


def store_token_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents as bit-packed token ids, then read them back and return their offsets and checksums."""
    path = resolve_output_folder(spark, out_dir, "token_ids")
    store = TokenStore.write(
        load_documents(spark, data_dir), path, Encoder.load(spark, tokenizer_file)
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def mix_sources(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[str, Mapping[str, float]] = MIXTURE_WEIGHTS,
    domains: Mapping[str, Sequence[str]] = SOURCES_BY_DOMAIN,
    total_tokens: int | None = None,
    max_epochs: float = 2.0,
    seed: int = 42,
) -> DataFrame:
    """Sample a document mixture by domain, language and source. The budget defaults to the corpus word count."""
    config = mixing.MixtureConfig(
        weights, total_tokens, max_epochs=max_epochs, seed=seed
    )
    mixed = mixing.mix_documents(
        with_domain(load_documents(spark, data_dir), domains), config
    )
    return mixed.select(
        "doc_id", "domain", "lang", "source", "n_tokens", "epoch", "draw"
    )


def spot_signature_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Group documents with near-duplicate prose using spot signatures."""
    return spot_signatures.near_duplicates(load_documents(spark, data_dir), threshold)


def score_quality(
    spark: SparkSession, data_dir: str, save_path: str | None = None
) -> DataFrame:
    """Fit the line quality model on the 75% training split of the labels, then score every document."""
    docs = load_documents(spark, data_dir)
    model = fit_quality_model(docs, data_dir)
    if save_path is not None:
        model.save(spark, save_path)
    return model.score(docs).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def shard_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, shards: int = 16
) -> DataFrame:
    """Write documents to byte-balanced shards, then read them back and return their locations and checksums.

    ``law`` names the balancing metric. ``grown_shard`` is null because changing the shard count moves every boundary.
    """
    stored = sharding.write_shards(
        load_documents(spark, data_dir),
        resolve_output_folder(spark, out_dir, "shards"),
        shards,
    )
    checksum = "crc32(coalesce(text, '')) AS text_crc32"
    return stored.selectExpr(
        "doc_id",
        "size",
        checksum,
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def simhash_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Compute the SimHash fingerprint and near-duplicate group of each document."""
    return simhash.find_near_duplicates(
        load_documents(spark, data_dir), shingle_words, max_distance
    )


def _materialize_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    ledger = rule_ledger.build_ledger(load_documents(spark, data_dir))
    return write_table(ledger, resolve_output_folder(spark, out_dir, "rule_ledger"))


def apply_quality_rules(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the quality rule ledger and return it with pass/fail results for the base and current policies."""
    evaluated = rule_ledger.apply_policy(_materialize_ledger(spark, data_dir, out_dir))
    evaluated = evaluated.withColumn(
        "base_failed", ~rule_ledger.BASE_POLICY.keeps(col("failed_bits"))
    )
    first_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated.select(
        *first_cols, *(name for name in evaluated.columns if name not in first_cols)
    )


def quality_rule_ablations(
    spark: SparkSession, data_dir: str, ledger_path: str | None = None
) -> DataFrame:
    """Report how much data is recovered by dropping each rule from each policy, using a stored or new ledger."""
    ledger = (
        _materialize_ledger(spark, data_dir, None)
        if ledger_path is None
        else spark.read.parquet(ledger_path)
    )
    return rule_ledger.compute_ablations(ledger)


def cluster_embeddings(
    spark: SparkSession,
    data_dir: str,
    dimensions: int = 64,
    clusters: int = 8,
    rounds: int = 10,
) -> DataFrame:
    """Cluster all valid embeddings and return each one's cluster assignment, inertia and centroid digest."""
    vectors = read_table(
        spark, table_path(spark, data_dir, "embeddings"), EMBEDDINGS_SCHEMA
    )
    clustering = cluster_vectors(vectors, dimensions, clusters, rounds)
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in clustering.centroids
    ]
    centroid_digest = get(split(lit(" ".join(digests)), " "), "cluster")
    return clustering.with_inertia().withColumn("centroid_sha256", centroid_digest)


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then read them back and return their record metadata and payload digests."""
    path = resolve_output_folder(spark, out_dir, "archives")
    warc.write_archives(_load(spark, data_dir, "pages", PAGES_SCHEMA), path)
    records = warc.resolve_revisits(
        warc.read_archives(spark, path).drop("file", "url", "date", "status", "payload")
    )
    metadata_cols = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return records.select(*metadata_cols, "segments", "problem")


def top_collocations(
    spark: SparkSession, data_dir: str, min_count: int = 30, top: int = 2000
) -> DataFrame:
    """Return the two- to four-word phrases with the highest association scores in each language."""
    return mine_collocations(load_documents(spark, data_dir), min_count, top)
