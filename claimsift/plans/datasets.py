"""Jobs that build labeled text datasets from annotated sentences, split them and write them as CSV.

The ``*_dataset`` functions build a dataset without writing it, for use in training experiments. Experiments pass the
``preparation`` that they save with their models; by default it is loaded from ``data_dir``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimsift.functions.entities import entity_window
from claimsift.functions.labels import (
    CLASSES,
    RELATION_FLAGS,
    to_binary_flag,
    label_by_score,
    label_code,
)
from claimsift.functions.text import null_to_empty
from claimsift.models.preparation import TextPreparation
from claimsift.operators.corpora import filter_classes, label_per_relation
from claimsift.operators.splits import STRATIFIED_SEED, split_ordered, split_stratified
from claimsift.plans.inputs import load_coded_sentences, load_preparation
from claimsift.runtime import (
    materialize,
    resolve_output_folder,
    repartition_if_small,
    run_concurrently,
)
from claimsift.sources.tables import load_table, write_csv, write_splits, write_table

__all__ = [
    "prepare_balanced_cause_treat",
    "prepare_balanced_neutral",
    "prepare_cause_binary",
    "prepare_crowd",
    "prepare_entity_windows",
    "prepare_multiclass",
    "prepare_per_relation",
    "prepare_tagged",
]

_CAUSE, _TREAT, _NEUTRAL = (
    CLASSES.index(name) for name in ("cause", "treat", "neutral")
)


def prepared(
    spark: SparkSession,
    data_dir: str,
    split_rows: Callable[[], DataFrame],
    tagged: bool = False,
) -> tuple[DataFrame, TextPreparation]:
    """Split using only ids and labels, then normalize and optionally POS-tag; return the rows and their preparation."""
    split_df, preparation = run_concurrently(
        spark, split_rows, lambda: load_preparation(spark, data_dir, tagged=tagged)
    )
    return preparation.render(repartition_if_small(split_df, "id")), preparation


def _write_dataset(dataset: DataFrame, folder: str) -> DataFrame:
    """Write the splits and return all rows, including the ``unused`` rows, which are not written."""
    dataset = materialize(dataset)
    write_splits(dataset, f"{folder}/splits")
    return dataset


def multiclass_dataset(
    spark: SparkSession, data_dir: str, seed: int = STRATIFIED_SEED
) -> DataFrame:
    """Build a dataset with ``id``, normalized ``sentence``, three-class ``label`` and stratified ``split``."""
    return prepared(
        spark,
        data_dir,
        lambda: split_stratified(load_coded_sentences(spark, data_dir), seed=seed),
    )[0]


def _clean_sentences(
    rows: DataFrame, data_dir: str, preparation: TextPreparation | None
) -> DataFrame:
    return (
        preparation or load_preparation(rows.sparkSession, data_dir, cleaned=True)
    ).render(rows)


def flagged_sentences(
    spark: SparkSession, data_dir: str, preparation: TextPreparation | None = None
) -> DataFrame:
    """Return ``relation``, ``id``, cleaned ``sentence`` and ``label`` for each annotation flag that is 0 or 1."""
    annotated = repartition_if_small(
        load_table(spark, data_dir, "relation_sentences"), "id"
    )
    cleaned = _clean_sentences(annotated, data_dir, preparation).select(
        "id", "sentence", *RELATION_FLAGS.values()
    )
    labeled = label_per_relation(materialize(cleaned)).where("label IS NOT NULL")
    return labeled.select("relation", "id", "sentence", "label")


def crowd_sentences(
    spark: SparkSession, data_dir: str, preparation: TextPreparation | None = None
) -> DataFrame:
    """Return deduplicated crowd annotations as ``relation``, ``sid``, cleaned ``sentence`` and ``label``."""
    crowd = load_table(spark, data_dir, "crowd_sentences")
    labeled = crowd.select(
        col("judged").alias("relation"),
        "sid",
        "sentence",
        label_by_score().alias("label"),
    )
    return materialize(
        _clean_sentences(
            repartition_if_small(labeled.distinct(), "sid"), data_dir, preparation
        )
    )


def per_relation_dataset(
    spark: SparkSession,
    data_dir: str,
    seed: int = STRATIFIED_SEED,
    preparation: TextPreparation | None = None,
) -> DataFrame:
    """Return :func:`flagged_sentences` with a stratified ``split`` per relation."""
    return split_stratified(
        flagged_sentences(spark, data_dir, preparation), seed=seed, within=["relation"]
    )


def crowd_dataset(
    spark: SparkSession,
    data_dir: str,
    seed: int = STRATIFIED_SEED,
    preparation: TextPreparation | None = None,
) -> DataFrame:
    """Return :func:`crowd_sentences` with a stratified ``split`` per relation."""
    return split_stratified(
        crowd_sentences(spark, data_dir, preparation),
        "sid",
        seed=seed,
        within=["relation"],
    )


def cause_treat_sentences(
    spark: SparkSession, data_dir: str, seed: int = STRATIFIED_SEED
) -> DataFrame:
    """Split raw sentences labeled cause (0) or treat (1), marking excess majority-class rows as ``unused``."""
    sentences = filter_classes(load_coded_sentences(spark, data_dir), [_CAUSE, _TREAT])
    return split_stratified(sentences, seed=seed, balanced=True)


def neutral_sentences(
    spark: SparkSession, data_dir: str, seed: int = STRATIFIED_SEED
) -> DataFrame:
    """Split raw sentences labeled non-neutral (0) or neutral (1), marking excess majority-class rows as ``unused``."""
    sentences = load_coded_sentences(spark, data_dir).withColumn(
        "label", (col("label") == _NEUTRAL).cast("int")
    )
    return split_stratified(sentences, seed=seed, balanced=True)


# Maps each balanced task to its sentence loader and the class names for labels 0 and 1.
BALANCED_TASKS = {
    "cause_treat": (cause_treat_sentences, ("cause", "treat")),
    "neutral": (neutral_sentences, ("non_neutral", "neutral")),
}


def balanced_dataset(
    spark: SparkSession, data_dir: str, task: str, seed: int = STRATIFIED_SEED
) -> DataFrame:
    """Return the normalized sentences for one of the :data:`BALANCED_TASKS`."""
    return prepared(
        spark, data_dir, lambda: BALANCED_TASKS[task][0](spark, data_dir, seed)
    )[0]


def tagged_dataset(
    spark: SparkSession, data_dir: str, seed: int = STRATIFIED_SEED
) -> DataFrame:
    """Return :func:`multiclass_dataset` with a part-of-speech tag per token and the cause flag as ``cause_label``."""
    labeled = load_table(spark, data_dir, "relation_sentences").select(
        "id",
        "sentence",
        label_code().alias("label"),
        to_binary_flag("is_cause").alias("cause_label"),
    )
    return prepared(
        spark, data_dir, lambda: split_stratified(labeled, seed=seed), tagged=True
    )[0]


def cause_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw sentences whose cause flag is 0 or 1, with the flag as ``label`` and an 80/20 ``split`` in id order."""
    labeled = load_table(spark, data_dir, "relation_sentences").select(
        "id",
        null_to_empty("sentence").alias("sentence"),
        to_binary_flag("is_cause").alias("label"),
    )
    return split_ordered(labeled.where("label IS NOT NULL"))


def prepare_multiclass(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = STRATIFIED_SEED,
) -> DataFrame:
    """Write the normalized, stratified three-class dataset used to train the sequence models."""
    folder = resolve_output_folder(spark, out_dir, "prepare_multiclass")
    return write_splits(multiclass_dataset(spark, data_dir, seed), f"{folder}/splits")


def prepare_per_relation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = STRATIFIED_SEED,
) -> DataFrame:
    """Write cleaned, stratified binary datasets for cause and for treat; quarantine rows with invalid flags."""
    folder = resolve_output_folder(spark, out_dir, "prepare_per_relation")
    invalid_rows = label_per_relation(
        load_table(spark, data_dir, "relation_sentences")
    ).where("label IS NULL")
    dataset = per_relation_dataset(spark, data_dir, seed)
    run_concurrently(
        spark,
        lambda: write_splits(dataset, f"{folder}/splits", ["relation"]),
        lambda: write_table(invalid_rows, f"{folder}/quarantine"),
    )
    return dataset


def prepare_crowd(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = STRATIFIED_SEED,
) -> DataFrame:
    """Write cleaned, stratified binary cause and treat datasets from the crowd-scored sentences."""
    folder = resolve_output_folder(spark, out_dir, "prepare_crowd")
    dataset = crowd_dataset(spark, data_dir, seed)
    write_splits(dataset, f"{folder}/splits", ["relation"])
    return dataset


def prepare_balanced_cause_treat(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = STRATIFIED_SEED,
) -> DataFrame:
    """Write a stratified cause vs. treat dataset, balanced by undersampling the majority class."""
    folder = resolve_output_folder(spark, out_dir, "prepare_balanced_cause_treat")
    return _write_dataset(
        balanced_dataset(spark, data_dir, "cause_treat", seed), folder
    )


def prepare_balanced_neutral(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = STRATIFIED_SEED,
) -> DataFrame:
    """Write a stratified neutral vs. non-neutral dataset, balanced by undersampling the majority class."""
    folder = resolve_output_folder(spark, out_dir, "prepare_balanced_neutral")
    return _write_dataset(balanced_dataset(spark, data_dir, "neutral", seed), folder)


def prepare_tagged(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = STRATIFIED_SEED,
) -> DataFrame:
    """Write POS-tagged sentences to ``splits`` with three-class labels and to ``cause`` with the cause flag."""
    folder = resolve_output_folder(spark, out_dir, "prepare_tagged")
    dataset = materialize(tagged_dataset(spark, data_dir, seed))
    run_concurrently(
        spark,
        lambda: write_splits(dataset.drop("cause_label"), f"{folder}/splits"),
        lambda: write_csv(
            dataset.select("id", "sentence", "cause_label"), f"{folder}/cause"
        ),
    )
    return dataset


def prepare_cause_binary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write raw sentences with an integer cause label, split 80/20 in id order; quarantine rows with invalid flags."""
    folder = resolve_output_folder(spark, out_dir, "prepare_cause_binary")
    invalid_rows = load_table(spark, data_dir, "relation_sentences").where(
        to_binary_flag("is_cause").isNull()
    )
    dataset = cause_dataset(spark, data_dir)
    run_concurrently(
        spark,
        lambda: write_csv(dataset, f"{folder}/dataset"),
        lambda: write_table(invalid_rows, f"{folder}/quarantine"),
    )
    return dataset


def prepare_entity_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    left: int = 5,
    right: int = 5,
) -> DataFrame:
    """Write the annotated table with each sentence trimmed to its entity span plus ``left``/``right`` context words."""
    folder = resolve_output_folder(spark, out_dir, "prepare_entity_windows")
    annotated = repartition_if_small(
        load_table(spark, data_dir, "relation_sentences"), "id"
    )
    windows = annotated.withColumn(
        "window",
        entity_window("sentence", "food_entity", "disease_entity", left, right),
    )
    trimmed = materialize(
        windows.withColumns(
            {"sentence": col("window.sentence"), "matched": col("window.matched")}
        ).drop("window")
    )
    write_csv(trimmed.drop("matched"), f"{folder}/windows")
    return trimmed.select("id", "sentence", "matched")
