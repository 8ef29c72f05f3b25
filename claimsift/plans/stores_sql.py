"""DuckDB reference queries for the contents of the stores."""

from claimsift.plans.inputs_sql import (
    CODED_SENTENCES,
    DEDUPLICATED_STEPS,
    NAMED_SENTENCES,
    with_stratified_split,
    tokens,
)
from claimsift.plans.sentiment_sql import count_weights

EXPORTED_SPLITS = with_stratified_split(CODED_SENTENCES)

_ANNOTATED_TEXTS = f"SELECT sentence AS text, label FROM ({NAMED_SENTENCES})"
EXPORTED_WEIGHTS = (
    f"SELECT word, label, weight FROM ({count_weights(_ANNOTATED_TEXTS)})"
)

NETWORK_ROWS = "SELECT model, tensor, row_no, term, weights FROM network_weights"

LOSS_HISTORY = DEDUPLICATED_STEPS

DOCUMENT_FREQUENCIES = f"""
    SELECT word, label, count(*) AS label_docs, (sum(count(*)) OVER (PARTITION BY word))::BIGINT AS all_docs
    FROM (SELECT label, unnest(list_distinct({tokens("text")})) AS word FROM reviews WHERE label IS NOT NULL)
    GROUP BY word, label"""
