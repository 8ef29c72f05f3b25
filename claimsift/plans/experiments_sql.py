"""DuckDB SQL equivalent of the report for the default experiments."""

from claimsift.plans.bayes_sql import MULTINOMIAL_PREDICTIONS, PRESENCE_PREDICTIONS
from claimsift.plans.inputs_sql import CLASSES, class_report

EXPERIMENT_REPORTS = " UNION ALL ".join(
    f"""SELECT '{model}' AS model, *, (SELECT coalesce(avg((label = predicted)::INT), 0) FROM ({query})) AS accuracy
        FROM ({class_report(query, CLASSES)})"""
    for model, query in (
        ("presence_nb", PRESENCE_PREDICTIONS),
        ("multinomial_nb", MULTINOMIAL_PREDICTIONS),
    )
)
