"""DuckDB reference queries for the word-count and bag-of-words jobs."""

from claimsift.plans.ingest_sql import STORED_WEIGHTS
from claimsift.plans.inputs_sql import (
    best_scores,
    class_report,
    normalized,
    rates,
    three_way,
    tokens,
    words,
)

_REVIEWS = "SELECT review_id AS id, text, label FROM reviews"
LABELED_REVIEWS = f"{_REVIEWS} WHERE label IS NOT NULL"
_DOCUMENTS = (
    "SELECT doc_id AS id, text, lang AS label FROM documents WHERE lang IS NOT NULL"
)


def count_weights(train_sql: str) -> str:
    """Build a query that fits the word-count model, returning ``word``, ``label``, ``label_docs`` and ``weight``."""
    return f"""
    WITH train AS MATERIALIZED ({train_sql}),
    present AS MATERIALIZED (SELECT label, unnest(list_distinct({tokens("text")})) AS word FROM train),
    overall AS (SELECT word, count(*) AS docs, count(*) OVER () AS size FROM present GROUP BY word)
    SELECT word, label, coalesce(n, 0) AS label_docs, ln((label_docs + 1) / (docs + size)) AS weight
    FROM (SELECT *, unnest((SELECT list(DISTINCT label) FROM train)) AS label FROM overall)
    LEFT JOIN (SELECT word, label, count(*) AS n FROM present GROUP BY ALL) USING (word, label)"""


def _select_split(texts_sql: str, split: str) -> str:
    return f"SELECT * FROM ({three_way(texts_sql)}) WHERE split = '{split}'"


def _token_contributions(weights_sql: str, texts_sql: str) -> str:
    """Build a query for each token's weight per model label. A text without tokens gets a single null token."""
    return f"""
    WITH model AS MATERIALIZED (SELECT word AS token, label AS predicted, weight FROM ({weights_sql})),
    listed AS (
        SELECT id, label, {tokens("text")} AS found, if(len(found) > 0, found, [NULL]) AS tokens,
            unnest((SELECT list(DISTINCT predicted) FROM model)) AS predicted
        FROM ({texts_sql}))
    SELECT *
    FROM (SELECT id, label, predicted, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM listed)
    LEFT JOIN model USING (token, predicted)"""


def _scores(weights_sql: str, texts_sql: str) -> str:
    return f"""
    SELECT id, label, predicted, coalesce(sum(weight), 0) AS score
    FROM ({_token_contributions(weights_sql, texts_sql)}) GROUP BY ALL"""


def _match_counts(scores_sql: str) -> str:
    return f"""
    SELECT *, {rates("tp", "tp + fp", "tp + fn")}
    FROM (SELECT count(*) FILTER (label = predicted) AS tp,
              count(*) FILTER (label != predicted AND label != 'positive') AS fp,
              count(*) FILTER (label != predicted AND label = 'positive') AS fn
          FROM ({best_scores(scores_sql)}))"""


TRAINED_WEIGHTS = f"SELECT word, label, weight FROM ({count_weights(_select_split(LABELED_REVIEWS, 'train'))})"

TRAINED_MATCH_COUNTS = _match_counts(
    _scores(TRAINED_WEIGHTS, _select_split(LABELED_REVIEWS, "test"))
)

STORED_MATCH_COUNTS = _match_counts(_scores(STORED_WEIGHTS, LABELED_REVIEWS))

LABEL_SCORES = f"""
    SELECT id AS review_id, predicted AS label, score,
        row_number() OVER (PARTITION BY id ORDER BY round(score, 6) DESC, predicted) = 1 AS chosen
    FROM ({_scores(STORED_WEIGHTS, _REVIEWS)})"""

TOKEN_CONTRIBUTIONS = f"""
    SELECT id AS review_id, place::INT AS position, predicted AS label, token, weight IS NOT NULL AS known,
        coalesce(weight, 0) AS weight
    FROM ({_token_contributions(STORED_WEIGHTS, _REVIEWS)}) WHERE token IS NOT NULL"""

LANGUAGE_REPORT = class_report(
    best_scores(
        _scores(
            count_weights(_select_split(_DOCUMENTS, "train")),
            _select_split(_DOCUMENTS, "test"),
        )
    )
)

_POLAR_REVIEWS = "SELECT review_id AS id, text AS sentence, label FROM reviews WHERE label IN ('positive', 'negative')"
BAG_OF_WORDS_METRICS = f"""
    WITH docs AS MATERIALIZED ({normalized(_POLAR_REVIEWS, lowercase=True)}),
    network AS (
        SELECT tensor, term, arg_min(weights::DOUBLE[], row_no) AS w
        FROM network_weights WHERE model = 'bow' GROUP BY ALL),
    parts AS (
        SELECT id, label, (SELECT w FROM network WHERE tensor = 'bias') AS w FROM docs
        UNION ALL
        SELECT id, label, w FROM (SELECT id, label, unnest({words("sentence")}) AS term FROM docs)
        JOIN network USING (term) WHERE tensor = 'terms'),
    leads AS (SELECT label = 'positive' AS truth, sum(w[2]) - sum(w[1]) AS lead FROM parts GROUP BY id, label)
    SELECT count(*) AS reviews, avg(greatest(if(truth, -lead, lead), 0) + ln(1 + exp(-abs(lead)))) AS loss,
        {rates("count(*) FILTER (truth AND lead > 0)", "count(*) FILTER (lead > 0)", "count(*) FILTER (truth)")}
    FROM leads"""
