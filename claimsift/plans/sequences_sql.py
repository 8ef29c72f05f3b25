"""DuckDB reference queries for the sequence encoding jobs."""

from claimsift.plans.datasets_sql import CAUSE_DATASET
from claimsift.plans.features_sql import ranked_terms
from claimsift.plans.ingest_sql import SPLIT_RECORDS
from claimsift.plans.inputs_sql import (
    CODED_SENTENCES,
    basic_terms,
    with_holdout_split,
    lowercased,
    normalized,
    shuffle_rank,
    spaced_terms,
    tokens,
)

_TRAIN_DOCS = "SELECT * FROM docs WHERE split = 'train'"


def _with_token_ids(docs_sql: str, vocabulary_sql: str, unknown_id: int) -> str:
    """Add an ``ids`` column of token ids to a query that has ``id`` and ``terms`` columns."""
    return f"""
    WITH docs AS MATERIALIZED ({docs_sql}),
    encoded AS (
        SELECT id, list(coalesce(term_id, {unknown_id})::INT ORDER BY place) AS found
        FROM (SELECT id, unnest(terms) AS term, generate_subscripts(terms, 1) AS place FROM docs)
        LEFT JOIN ({vocabulary_sql}) USING (term) GROUP BY id)
    SELECT docs.*, coalesce(found, []) AS ids FROM docs LEFT JOIN encoded USING (id)"""


_UPLOADED = f"""
    SELECT record_id AS id, split, label, {lowercased(tokens("sentence"))} AS terms
    FROM ({SPLIT_RECORDS}) WHERE accepted"""
LENGTH_BATCHES = f"""
    SELECT id AS record_id, split, label, batch, len(ids)::INT AS length,
        list_resize(ids, max(len(ids)) OVER (PARTITION BY split, batch), 1) AS token_ids
    FROM (SELECT *, (row_number() OVER (PARTITION BY split ORDER BY len(ids), id) - 1) // 32 AS batch
          FROM ({_with_token_ids(_UPLOADED, ranked_terms(_TRAIN_DOCS, 3), 0)}))"""

_ANNOTATED = f"SELECT *, {basic_terms('sentence')} AS terms FROM ({normalized(with_holdout_split(CODED_SENTENCES, 2022))})"
FIXED_SEQUENCES = f"""
    SELECT id, split, label, ({shuffle_rank(2022, within="split")} - 1) // 64 AS batch,
        list_resize(ids, 20, 0) AS token_ids
    FROM ({_with_token_ids(_ANNOTATED, ranked_terms("SELECT * FROM docs"), 1)})"""

_RAW = f"SELECT *, {spaced_terms('sentence')} AS terms FROM ({CAUSE_DATASET})"
_LIMITED_VOCABULARY = (
    f"SELECT * FROM ({ranked_terms(_TRAIN_DOCS)}) WHERE term_id < 40000"
)
POOLED_SEQUENCES = f"""
    SELECT id, split, label, list_reverse(list_resize(list_reverse(ids[1:50]), 50, 0)) AS token_ids
    FROM ({_with_token_ids(_RAW, _LIMITED_VOCABULARY, 1)})"""
