"""Compare classifiers against a baseline on the same sentences.

Two models agree on most sentences, which gives no evidence of which is better. The test is therefore paired and uses
only discordant pairs, where exactly one of the two models is correct (McNemar, 1947).
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, expr, lit, when

ALL_CLASSES = "all"
_CONTINGENCY_CELLS = {
    "both_right": "is_right AND baseline_right",
    "wins": "is_right AND NOT baseline_right",
    "losses": "NOT is_right AND baseline_right",
    "both_wrong": "NOT is_right AND NOT baseline_right",
}


def count_paired_outcomes(predictions_df: DataFrame, baseline: str) -> DataFrame:
    """Build a contingency table of correct and incorrect predictions for each other ``model`` against the baseline.

    ``predictions_df`` has one row per ``model`` and ``id``, with ``label`` and ``predicted`` columns; a null prediction
    counts as incorrect. Only labeled sentences present for both models are counted, once in their label's ``scope``
    and once in "all". Models with no sentences in common with the baseline are omitted.
    """
    labeled_df = predictions_df.where("label IS NOT NULL")
    outcomes_df = labeled_df.selectExpr(
        "model", "id", "string(label) AS label", "label <=> predicted AS is_right"
    )
    baseline_df = outcomes_df.where(col("model") == baseline).selectExpr(
        "id", "is_right AS baseline_right"
    )
    paired_df = outcomes_df.where(col("model") != baseline).join(baseline_df, "id")
    counts_df = paired_df.groupBy("model", "label").agg(
        *(
            count_if(expr(_CONTINGENCY_CELLS[name])).alias(name)
            for name in _CONTINGENCY_CELLS
        )
    )
    scoped_df = counts_df.withColumn("scope", explode(array("label", lit(ALL_CLASSES))))
    return scoped_df.groupBy("model", "scope").agg(
        *(F.sum(name).alias(name) for name in _CONTINGENCY_CELLS)
    )


def compare_with_baseline(
    predictions_df: DataFrame, baseline: str, confidence: float = 0.95
) -> DataFrame:
    """Extend :func:`count_paired_outcomes` with both accuracies, the model's ``gain`` and a significance ``verdict``.

    ``z`` is McNemar's statistic with continuity correction and the sign of the gain. The verdict is "better" or "worse"
    if ``|z|`` exceeds the two-sided critical value for ``confidence``, and "undecided" otherwise. Each row is a
    separate test; within a class, accuracy equals recall.
    """
    if not 0 < confidence < 1:
        raise ValueError("The confidence must lie between 0 and 1")
    z_critical = NormalDist().inv_cdf((1 + confidence) / 2)
    z = col("z")
    counts_df = count_paired_outcomes(predictions_df, baseline).selectExpr(
        "*", f"{' + '.join(_CONTINGENCY_CELLS)} AS sentences"
    )
    stats_df = counts_df.selectExpr(
        "*",
        "(both_right + losses) / sentences AS baseline_accuracy",
        "(both_right + wins) / sentences AS accuracy",
        "(wins - losses) / sentences AS gain",
        "if(wins = losses, 0D, (wins - losses - sign(wins - losses)) / sqrt(wins + losses)) AS z",
    )
    return stats_df.withColumn(
        "verdict",
        when(z > z_critical, "better")
        .when(z < -z_critical, "worse")
        .otherwise("undecided"),
    )
