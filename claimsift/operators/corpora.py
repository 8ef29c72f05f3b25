"""Transform annotated tables into labeled corpora."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, max_by, struct

from claimsift.functions import ColumnOrName, as_column
from claimsift.functions.labels import RELATION_FLAGS, to_binary_flag
from claimsift.operators.lookup import Lookup
from claimsift.runtime import (
    MAX_CONCURRENT_ACTIONS,
    collect_bounded,
    map_concurrently,
    union_by_name,
)

# A label column with higher cardinality is assumed to be an ID or free-text column passed by mistake.
MAX_CLASSES = 10_000


def project_corpus(
    df: DataFrame, id_col: ColumnOrName, text_col: ColumnOrName, label_col: ColumnOrName
) -> DataFrame:
    """Project a DataFrame to the schema the other operators expect: ``id``, ``sentence`` and ``label``."""
    return df.select(as_column(id_col), as_column(text_col), as_column(label_col)).toDF(
        "id", "sentence", "label"
    )


def filter_classes(
    df: DataFrame, classes: Iterable, label_col: str = "label"
) -> DataFrame:
    """Keep the rows whose true or predicted class in ``label_col`` is one of ``classes``."""
    return df.where(col(label_col).isin(list(classes)))


def label_per_relation(
    df: DataFrame, flag_cols: Mapping[str, str] = RELATION_FLAGS
) -> DataFrame:
    """Unpivot flag columns into ``relation`` and ``flag``, adding a ``label`` that is null unless the flag is 0 or 1."""
    entries = (
        struct(lit(name).alias("relation"), col(flag).alias("flag"))
        for name, flag in flag_cols.items()
    )
    return (
        df.select("*", inline(array(*entries)))
        .drop(*flag_cols.values())
        .withColumn("label", to_binary_flag("flag"))
    )


def union_corpora(
    corpora: Mapping[Any, DataFrame], key_col: str = "corpus"
) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and prepending each one's key as ``key_col``."""
    return union_by_name(
        df.select(lit(key).alias(key_col), "*") for key, df in corpora.items()
    )


def build_and_union(
    spark: SparkSession,
    key_col: str,
    keys: Iterable,
    build_fn: Callable[[Any], DataFrame],
    max_concurrency: int = MAX_CONCURRENT_ACTIONS,
) -> DataFrame:
    """Build one DataFrame per key concurrently and union them, prepending the key as ``key_col``."""
    keys = list(keys)
    return union_corpora(
        dict(
            zip(
                keys,
                map_concurrently(spark, build_fn, keys, max_concurrency),
                strict=True,
            )
        ),
        key_col,
    )


def get_latest_versions(
    df: DataFrame, key_cols: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the highest ``version_col`` per key. Partial aggregation deduplicates before the shuffle."""
    value_cols = [name for name in df.columns if name not in key_cols]
    latest_df = df.groupBy(*key_cols).agg(
        max_by(struct(*value_cols), version_col).alias("_latest")
    )
    return latest_df.select(
        *(name if name in key_cols else f"_latest.{name}" for name in df.columns)
    )


def collect_class_sizes(df: DataFrame, label_col: str = "label") -> dict[Any, int]:
    """Collect the row count of each non-null class, sorted by class."""
    counts_df = df.where(col(label_col).isNotNull()).groupBy(label_col).count()
    return dict(
        sorted(
            collect_bounded(counts_df, MAX_CLASSES, f"different values of {label_col}")
        )
    )


def with_class_size(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Add ``class_size`` with a lookup join; a window over the label would shuffle each class into a single task."""
    return Lookup.of(
        df.groupBy(label_col).agg(count("*").alias("class_size")), label_col
    ).join(df)


def class_distribution(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Return ``sentences``, ``share`` and ``position`` for each class, ranked by descending size."""
    counts_df = df.groupBy(col(label_col).alias("label")).agg(
        count("*").alias("sentences")
    )
    ranked_df = counts_df.selectExpr(
        "sort_array(collect_list(struct(-sentences, label, sentences))) AS classes",
        "sum(sentences) AS total",
    )
    return ranked_df.selectExpr(
        "total", "posexplode(classes) AS (place, class)"
    ).selectExpr(
        "class.label",
        "class.sentences",
        "class.sentences / total AS share",
        "place + 1 AS position",
    )
