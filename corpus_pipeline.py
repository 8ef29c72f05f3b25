"""Build packed training sequences from raw documents: filter, deduplicate, sanitize, mix and pack.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages except the last return
only the ``documents`` columns. Every stage accepts empty input, nulls in any column and duplicate rows, and handles
them as documented by the underlying operator.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, when

from claimsift.llm import mixing, packing, sanitizing, simhash
from claimsift.llm.jobs import (
    DOCUMENTS_SCHEMA,
    MIXTURE_WEIGHTS,
    fit_quality_model,
    load_documents,
    with_domain,
)
from claimsift.llm.tokenizing import Encoder
from claimsift.runtime import resolve_output_folder
from claimsift.sources.files import JsonFolder
from claimsift.sources.tables import write_table

SEQUENCE_TOKENS = 2048
# Tokenization shares executors with four other stages, so use a smaller word cache at some cost in speed.
CACHED_WORDS = 100_000
# The input was just deduplicated, so approximate the target weights by dropping 20% of it rather than oversampling.
MIXTURE = mixing.MixtureConfig(MIXTURE_WEIGHTS, corpus_share=0.8, max_epochs=1)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality and blank documents using a line quality model fit on the labeled documents in ``sf_dir``."""
    model = fit_quality_model(load_documents(spark, sf_dir), sf_dir)
    return model.score(docs).where("predicted = 1").select(*DOCUMENTS_SCHEMA)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (Hamming distance <= 2), keeping the row with the smallest id in each group."""
    return simhash.drop_near_duplicates(
        docs.select(*DOCUMENTS_SCHEMA), shingle_words=3, max_distance=2
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that reveal it. Preserve all rows and recompute ``n_chars`` where the text changes."""
    sanitized_df = sanitizing.sanitize(docs.select(*DOCUMENTS_SCHEMA))
    n_chars = when(size("spans") > 0, length("text")).otherwise(col("n_chars"))
    return sanitized_df.withColumn("n_chars", n_chars).select(*DOCUMENTS_SCHEMA)


def sample_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample by domain, language and source according to :data:`MIXTURE`, excluding blank documents."""
    return mixing.mix_documents(
        with_domain(docs.select(*DOCUMENTS_SCHEMA)), MIXTURE
    ).select(*DOCUMENTS_SCHEMA)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per packed document piece with its token ``ids``, checksum, ``sequence_id`` and ``offset``."""
    pieces_df = packing.split_into_pieces(
        docs, replace(Encoder.load(spark), cached_words=CACHED_WORDS), SEQUENCE_TOKENS
    )
    packed_df = packing.pack_pieces(pieces_df, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", crc32("ids")
    )
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("mix_sources", sample_mixture),
    ("best_fit_packing", pack_into_sequences),
]


def _read_stage_output(spark: SparkSession, path: str) -> DataFrame:
    if not JsonFolder(spark, path).has("_SUCCESS"):
        raise FileNotFoundError(f"{path} holds no finished stage to go on from")
    return spark.read.parquet(path)


def run(
    spark: SparkSession,
    sf_dir: str,
    out_dir: str | None = None,
    first_stage: str = STAGES[0][0],
) -> DataFrame:
    """Run the pipeline on ``documents``, writing each result to a directory named after its stage and reading it back.

    To resume a run, pass a later ``first_stage``. The preceding stage's completed output must exist in ``out_dir``.
    """
    stage_names = [name for name, _ in STAGES]
    output_root = resolve_output_folder(spark, out_dir, "corpus_pipeline")
    if first_stage not in stage_names:
        raise ValueError(
            f"Unknown stage {first_stage!r}; the stages are {', '.join(stage_names)}"
        )
    start_index = stage_names.index(first_stage)
    docs = (
        _read_stage_output(spark, f"{output_root}/{stage_names[start_index - 1]}")
        if start_index
        else load_documents(spark, sf_dir)
    )
    for name, stage in STAGES[start_index:]:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs
