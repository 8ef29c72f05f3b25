"""Classification metrics. Predictions are aggregated once into confusion counts, from which other metrics derive."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
)

from claimsift.functions.labels import encode_labels
from claimsift.functions.scores import cross_entropy, safe_divide

_RATES = ("precision", "recall", "f1")


def _rates(tp: str, fp: str, fn: str) -> dict[str, Column]:
    return {
        "precision": safe_divide(tp, expr(f"{tp} + {fp}")),
        "recall": safe_divide(tp, expr(f"{tp} + {fn}")),
        "f1": safe_divide(expr(f"2 * {tp}"), expr(f"2 * {tp} + {fp} + {fn}")),
    }


def accuracy() -> Column:
    """Return an aggregate expression for the fraction of rows where ``predicted`` equals ``label``."""
    return safe_divide(expr("count_if(label = predicted)"), count("*"))


def log_loss(logits: Sequence[Column], classes: Sequence) -> Column:
    """Return an aggregate expression for the mean cross-entropy of per-class logits against ``label``."""
    return avg(cross_entropy(logits, encode_labels("label", classes)))


def confusion_counts(
    predictions_df: DataFrame, classes: Sequence | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``sentences`` per true ``label`` and ``predicted`` class within each ``by`` group.

    If ``classes`` is given, missing class pairs are filled in with a count of 0.
    """
    counts_df = predictions_df.groupBy(*by, "label", "predicted").agg(
        count("*").alias("sentences")
    )
    if classes is None:
        return counts_df
    zero_cells = array(
        *(
            struct(lit(label), lit(pred), lit(0))
            for label, pred in product(classes, repeat=2)
        )
    )
    # A global aggregate returns one row even for empty input, so the zero-count cells are still emitted.
    observed_df = counts_df.groupBy(*by).agg(
        expr("collect_list(struct(label, predicted, sentences)) AS seen")
    )
    filled_df = observed_df.select(
        *by,
        inline(concat("seen", zero_cells.cast(observed_df.schema["seen"].dataType))),
    )
    return filled_df.groupBy(*by, "label", "predicted").agg(
        F.sum("sentences").alias("sentences")
    )


def confusion_matrix(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``share``, each confusion count normalized by the total for its true class."""
    class_total = F.sum("sentences").over(Window.partitionBy(*by, "label"))
    return counts_df.withColumn("share", safe_divide("sentences", class_total))


def class_metrics(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``support``, ``precision``, ``recall`` and ``f1`` for every true or predicted ``label`` in the counts."""
    return class_metrics_with_counts(counts_df, by).drop("predictions", "correct")


def class_metrics_with_counts(
    counts_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`class_metrics` plus each label's ``predictions`` and ``correct`` counts."""
    # Each cell counts as TP or FN for its true class; a misclassification also counts as FP for the predicted class.
    outcomes_sql = """inline(array(
        struct(label, if(label = predicted, sentences, 0) AS tp, 0L AS fp, if(label = predicted, 0, sentences) AS fn),
        struct(predicted AS label, 0L AS tp, if(label = predicted, 0, sentences) AS fp, 0L AS fn)))"""
    grouped = (
        counts_df.select(*by, expr(outcomes_sql))
        .where("label IS NOT NULL")
        .groupBy(*by, "label")
    )
    totals_df = grouped.agg(*(F.sum(name).alias(name) for name in ("tp", "fp", "fn")))
    rate_cols = (rate.alias(name) for name, rate in _rates("tp", "fp", "fn").items())
    count_cols = map(
        expr, ("tp + fn AS support", "tp + fp AS predictions", "tp AS correct")
    )
    return totals_df.select(*by, "label", *count_cols, *rate_cols)


def classification_report(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return per-class metrics and their ``micro``, ``macro`` and ``weighted`` averages, identified by ``scope``.

    Every row also includes its group's ``accuracy``, which equals each of the micro averages.
    """
    averages = {
        "micro": "try_divide(sum(round(recall * support)), sum(support))",
        "macro": "avg({rate})",
        "weighted": "try_divide(sum({rate} * support), sum(support))",
    }
    summaries = [
        struct(
            lit(scope).alias("scope"),
            *(
                expr(f"coalesce({formula.format(rate=rate)}, 0D)").alias(rate)
                for rate in _RATES
            ),
            expr("coalesce(sum(support), 0)").alias("support"),
        )
        for scope, formula in averages.items()
    ]
    class_rows = expr(
        "collect_list(struct(string(label) AS scope, precision, recall, f1, support))"
    )
    report_rows = concat(class_rows, array(*summaries)).alias("lines")
    report_df = (
        class_metrics(counts_df, by)
        .groupBy(*by)
        .agg(report_rows, expr(f"coalesce({averages['micro']}, 0D) AS accuracy"))
    )
    return report_df.select(*by, inline("lines"), "accuracy")


def match_counts(predictions_df: DataFrame, positive: str = "positive") -> DataFrame:
    """Return a single-row summary that counts every correct prediction as a ``tp``, regardless of class.

    A misclassification is an ``fn`` if its true label is ``positive`` and an ``fp`` otherwise. This summary is used by
    the word-count model; see :func:`class_metrics` for the standard definitions.
    """
    is_correct = col("label").eqNullSafe(col("predicted"))
    is_positive = col("label").eqNullSafe(positive)
    counts_df = predictions_df.agg(
        count_if(is_correct).alias("tp"),
        count_if(~is_correct & ~is_positive).alias("fp"),
        count_if(~is_correct & is_positive).alias("fn"),
    )
    return counts_df.withColumns(_rates("tp", "fp", "fn"))


def binary_metrics(
    predictions_df: DataFrame, positive: str, *extra_aggs: Column
) -> DataFrame:
    """Return a single row with ``extra_aggs`` followed by precision, recall and F1 for the ``positive`` class."""
    is_positive = col("label") == positive
    is_predicted_positive = col("predicted") == positive
    counts_df = predictions_df.agg(
        *extra_aggs,
        count_if(is_positive & is_predicted_positive).alias("tp"),
        count_if(~is_positive & is_predicted_positive).alias("fp"),
        count_if(is_positive & ~is_predicted_positive).alias("fn"),
    )
    return counts_df.withColumns(_rates("tp", "fp", "fn")).drop("tp", "fp", "fn")
