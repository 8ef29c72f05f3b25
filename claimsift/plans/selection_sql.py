"""DuckDB reference queries for the deterministic part of cross-validation."""

from claimsift.plans.bayes_sql import HOLDOUT_CORPUS, multinomial_predictions
from claimsift.plans.inputs_sql import shuffle_rank


def _fold_predictions(fold: int) -> str:
    train_sql, validation_sql = (
        f"SELECT id, fold, label, terms FROM dealt WHERE fold {op} {fold}"
        for op in ("!=", "=")
    )
    return f"SELECT id, fold, label, predicted FROM ({multinomial_predictions(train_sql, validation_sql)})"


OUT_OF_FOLD_BAYES_PREDICTIONS = f"""
WITH dealt AS MATERIALIZED (
    SELECT *, (({shuffle_rank(1024)} - 1) % 5 + 1)::INT AS fold FROM ({HOLDOUT_CORPUS}) WHERE split = 'train')
{" UNION ALL ".join(map(_fold_predictions, range(1, 6)))}"""
