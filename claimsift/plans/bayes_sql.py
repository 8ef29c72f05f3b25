"""DuckDB SQL equivalents of the naive Bayes jobs."""

from claimsift.plans.datasets_sql import (
    CROWD_DATASET,
    ENTITY_WINDOWS,
    PER_RELATION_DATASET,
)
from claimsift.plans.features_sql import HOLDOUT_CORPUS, RAW_WORD_CORPUS, tfidf_weights
from claimsift.plans.inputs_sql import (
    NAMED_SENTENCES,
    LATEST_SENTENCES,
    best_scores,
    class_report,
    with_holdout_split,
    lowercased,
    shuffle_rank,
    tokens,
    with_word_terms,
    word_terms,
)

_PRESENCE_MODEL = f"""
    train AS MATERIALIZED (SELECT * FROM ({RAW_WORD_CORPUS}) WHERE split = 'train'),
    classes AS (SELECT label, count(*) AS n FROM train GROUP BY label),
    seen AS (
        SELECT word, label, count(*) AS m
        FROM (SELECT label, unnest(list_distinct(terms)) AS word FROM train) GROUP BY ALL),
    features AS (SELECT word, if(sum(m) = (SELECT count(*) FROM train), 1, 2) AS b FROM seen GROUP BY word),
    likelihoods AS MATERIALIZED (
        SELECT word, label, coalesce(m, 0) AS with_word, n - with_word AS without_word,
            (with_word + 0.5)::DOUBLE / (n + 0.5 * b) AS p_present,
            (without_word + 0.5)::DOUBLE / (n + 0.5 * b) AS p_absent
        FROM (SELECT *, unnest((SELECT list(label) FROM classes)) AS label FROM features)
        JOIN classes USING (label) LEFT JOIN seen USING (word, label))"""


def _presence_predictions(docs_query: str) -> str:
    return best_scores(f"""
    WITH {_PRESENCE_MODEL},
    baselines AS (
        SELECT label AS predicted,
            ln((n + 0.5) / (sum(n) OVER () + 0.5 * count(*) OVER ())) + coalesce(absent, 0) AS base
        FROM classes
        LEFT JOIN (SELECT label, sum(ln(p_absent)) AS absent FROM likelihoods GROUP BY label) USING (label)),
    docs AS MATERIALIZED ({docs_query}),
    changes AS (
        SELECT id, label AS predicted, sum(ln(p_present) - ln(p_absent)) AS change, count(*) AS known
        FROM (SELECT id, unnest(list_distinct(terms)) AS word FROM docs) JOIN likelihoods USING (word) GROUP BY ALL)
    SELECT * EXCLUDE (terms), base + coalesce(change, 0) AS score, coalesce(known, 0)::INT AS known_words
    FROM (SELECT *, unnest((SELECT list(label) FROM classes)) AS predicted FROM docs)
    JOIN baselines USING (predicted) LEFT JOIN changes USING (id, predicted)""")


def multinomial_predictions(train_query: str, test_query: str) -> str:
    """Build SQL that fits a model on ``train_query`` and adds ``predicted`` and ``score`` to ``test_query`` rows."""
    return best_scores(f"""
    WITH train AS MATERIALIZED ({train_query}), test AS MATERIALIZED ({test_query}),
    masses AS MATERIALIZED (
        SELECT label AS predicted, term, sum(weight) AS mass
        FROM ({tfidf_weights("train", "train")}) JOIN train USING (id) GROUP BY ALL),
    classes AS (
        SELECT predicted, prior, coalesce(total, 0) + (SELECT count(DISTINCT term) FROM masses) AS denominator
        FROM (SELECT label AS predicted, ln(count(*) / sum(count(*)) OVER ()) AS prior FROM train GROUP BY label)
        LEFT JOIN (SELECT predicted, sum(mass) AS total FROM masses GROUP BY ALL) USING (predicted)),
    candidates AS (SELECT * EXCLUDE (terms), unnest((SELECT list(predicted) FROM classes)) AS predicted FROM test)
    SELECT candidates.*,
        any_value(prior) + coalesce(sum(weight * ln((coalesce(mass, 0) + 1) / denominator)), 0) AS score
    FROM candidates JOIN classes USING (predicted)
    LEFT JOIN ({tfidf_weights("test", "train")}) USING (id) LEFT JOIN masses USING (predicted, term)
    GROUP BY ALL""")


def _multinomial_experiment(corpus_query: str) -> str:
    train_query, test_query = (
        f"SELECT id, label, terms FROM corpus WHERE split = '{split}'"
        for split in ("train", "test")
    )
    return f"WITH corpus AS MATERIALIZED ({corpus_query}) SELECT * FROM ({multinomial_predictions(train_query, test_query)})"


_PRESENCE_TEST = f"SELECT * FROM ({RAW_WORD_CORPUS}) WHERE split = 'test'"
PRESENCE_PREDICTIONS = (
    f"SELECT id, label, predicted, score FROM ({_presence_predictions(_PRESENCE_TEST)})"
)

MULTINOMIAL_PREDICTIONS = _multinomial_experiment(HOLDOUT_CORPUS)

_NEUTRAL_OR_NOT = f"SELECT * REPLACE (if(label = 'neutral', label, 'non_neutral') AS label) FROM ({HOLDOUT_CORPUS})"
_CAUSE_OR_TREAT = (
    f"SELECT * FROM ({HOLDOUT_CORPUS}) WHERE split = 'test' OR label != 'neutral'"
)
TWO_STEP_PREDICTIONS = f"""
    SELECT id, truth.label, coarse.predicted AS first_step,
        if(first_step = 'neutral', NULL, fine.predicted) AS second_step, coalesce(second_step, 'neutral') AS predicted
    FROM ({_multinomial_experiment(_NEUTRAL_OR_NOT)}) AS coarse
    JOIN ({NAMED_SENTENCES}) AS truth USING (id)
    LEFT JOIN ({_multinomial_experiment(_CAUSE_OR_TREAT)}) AS fine USING (id)"""

INFORMATIVE_FEATURES = f"""
    WITH {_PRESENCE_MODEL},
    observed AS (
        SELECT word, true AS present, label, p_present AS p FROM likelihoods WHERE with_word > 0
        UNION ALL SELECT word, false, label, p_absent FROM likelihoods WHERE without_word > 0)
    SELECT (row_number() OVER (ORDER BY round(ratio, 6) DESC, word, present))::INT AS position, *
    FROM (SELECT word, present, first(label ORDER BY p DESC, label) AS top_class,
              first(label ORDER BY p, label) AS bottom_class, max(p) / min(p) AS ratio
          FROM observed GROUP BY word, present)
    QUALIFY position <= 30"""

_FEED_PREDICTIONS = _presence_predictions(
    f"SELECT *, sentence_id AS id, {lowercased(tokens('sentence'))} AS terms FROM ({LATEST_SENTENCES})"
)
NEW_SENTENCE_LABELS = (
    f"SELECT sentence_id, predicted, score, known_words FROM ({_FEED_PREDICTIONS})"
)

PAIR_EVIDENCE = f"""
    SELECT *, CASE WHEN cause_sentences + treat_sentences = 0 THEN 'neutral'
                   WHEN cause_sentences = treat_sentences THEN 'mixed'
                   WHEN cause_sentences > treat_sentences THEN 'cause' ELSE 'treat' END AS verdict
    FROM (SELECT trim(lower(food_entity), ' ') AS food, trim(lower(disease_entity), ' ') AS disease,
              count(*) FILTER (predicted = 'cause') AS cause_sentences,
              count(*) FILTER (predicted = 'treat') AS treat_sentences,
              count(*) FILTER (predicted = 'neutral') AS neutral_sentences
          FROM ({_FEED_PREDICTIONS}) GROUP BY ALL)
    WHERE food != '' AND disease != ''"""

CORPUS_VARIANTS = {
    "all": NAMED_SENTENCES,
    "cause_treat": f"SELECT * FROM ({NAMED_SENTENCES}) WHERE label != 'neutral'",
    "balanced": f"""
        SELECT * FROM ({NAMED_SENTENCES}) QUALIFY {shuffle_rank(1234, within="label")}
            <= (SELECT min(n) FROM (SELECT count(*) AS n FROM ({NAMED_SENTENCES}) GROUP BY label))""",
    "window": f"SELECT id, cut.sentence, label FROM ({ENTITY_WINDOWS}) AS cut JOIN ({NAMED_SENTENCES}) USING (id)",
}
VARIANT_REPORTS = " UNION ALL ".join(
    f"SELECT '{variant}' AS variant, * FROM ({class_report(_multinomial_experiment(with_word_terms(with_holdout_split(query))))})"
    for variant, query in CORPUS_VARIANTS.items()
)


def _transfer_report(relation: str) -> str:
    source_query, target_query = (
        f"SELECT {id_column} AS id, label, {word_terms('sentence')} AS terms FROM ({query}) WHERE relation = '{relation}'"
        for id_column, query in (("sid", CROWD_DATASET), ("id", PER_RELATION_DATASET))
    )
    report_query = class_report(
        multinomial_predictions(source_query, target_query), "(VALUES (0), (1))"
    )
    return f"SELECT '{relation}' AS relation, * FROM ({report_query})"


TRANSFER_REPORTS = f"{_transfer_report('cause')} UNION ALL {_transfer_report('treat')}"
