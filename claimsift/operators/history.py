"""Summarize training logs that have one row per run and step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, struct, when

from claimsift.functions.scores import finite_or_null, is_finite
from claimsift.operators.corpora import get_latest_versions


def deduplicate_steps(log_df: DataFrame) -> DataFrame:
    """Keep the latest record for each run and step, so a resumed run supersedes its earlier records."""
    return get_latest_versions(log_df, ["run_id", "step"], "logged_at")


def loss_curve(steps_df: DataFrame, bucket_size: int = 5) -> DataFrame:
    """Return the mean finite training loss and the end-of-bucket validation loss per run and bucket of steps."""
    bucketed_df = steps_df.withColumn(
        "end_step", expr(f"step + pmod(-step, {bucket_size:d})")
    )
    return bucketed_df.groupBy("run_id", "end_step").agg(
        count("*").cast("int").alias("steps_logged"),
        avg(finite_or_null("train_loss")).alias("train_loss"),
        F.max(when(expr("step = end_step"), finite_or_null("valid_loss"))).alias(
            "valid_loss"
        ),
    )


def best_checkpoint(steps_df: DataFrame) -> DataFrame:
    """Return each run's last step, count of finite validation losses and earliest step with the lowest such loss."""
    has_finite_loss = is_finite("valid_loss")
    runs_df = steps_df.groupBy("run_id").agg(
        F.max("step").alias("last_step"),
        count_if(has_finite_loss).alias("validations"),
        F.min(when(has_finite_loss, struct("valid_loss", "step", "epoch"))).alias(
            "best"
        ),
    )
    best_cols = {
        f"best_{name}": col(f"best.{name}") for name in ("step", "epoch", "valid_loss")
    }
    return runs_df.withColumns(best_cols).drop("best")
