"""DuckDB SQL batch queries that compute the streaming jobs' final tables from the full input."""

from claimsift.plans.bayes_sql import multinomial_predictions
from claimsift.plans.evaluation_sql import LABELED_OUTPUTS, RUN_SUMMARIES
from claimsift.plans.features_sql import HOLDOUT_CORPUS
from claimsift.plans.inputs_sql import (
    LATEST_SENTENCES,
    normalized,
    with_word_terms,
    words,
)
from claimsift.plans.sentiment_sql import LABELED_REVIEWS, count_weights


def _utc_day(timestamp_col: str) -> str:
    return f"make_timestamp(epoch_us({timestamp_col}))::DATE"


_TRAIN = f"SELECT * FROM ({HOLDOUT_CORPUS}) WHERE split = 'train'"
_FEED = with_word_terms(
    f"SELECT sentence_id AS id, received_at, sentence FROM ({LATEST_SENTENCES})"
)
FEED_PREDICTIONS = f"""
    SELECT id AS sentence_id, received_at, predicted, score FROM ({multinomial_predictions(_TRAIN, _FEED)})"""

COUNT_MODEL = count_weights(LABELED_REVIEWS)

DAILY_ACCURACY = f"""
    SELECT model, {_utc_day("scored_at")} AS day, count(*) AS sentences, count(*) FILTER (label = predicted) AS correct,
        correct / sentences AS accuracy
    FROM ({LABELED_OUTPUTS}) GROUP BY model, day"""

RUN_PROGRESS = (
    f"SELECT run_id, last_step, best_step, best_valid_loss FROM ({RUN_SUMMARIES})"
)

_DELIVERIES = f"""
    SELECT DISTINCT sentence_id, received_at, sentence, {_utc_day("published_at")} AS day
    FROM incoming_sentences WHERE published_at IS NOT NULL"""
DAILY_UNKNOWN_WORDS = f"""
    WITH deliveries AS MATERIALIZED ({normalized(_DELIVERIES)}),
    vocabulary AS (
        SELECT DISTINCT term, true AS known FROM network_weights WHERE model = 'bi_lstm' AND tensor = 'embedding'),
    counts AS (
        SELECT day, count(*) AS total, count(*) - count(known) AS missing
        FROM (SELECT day, unnest({words("lower(sentence)")}) AS term FROM deliveries)
        LEFT JOIN vocabulary USING (term) GROUP BY day)
    SELECT day, deliveries, coalesce(total, 0) AS tokens, coalesce(missing, 0) AS unknown_tokens,
        coalesce(missing / total, 0) AS unknown_share
    FROM (SELECT day, count(*) AS deliveries FROM deliveries GROUP BY day) LEFT JOIN counts USING (day)"""
