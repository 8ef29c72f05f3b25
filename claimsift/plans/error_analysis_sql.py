"""DuckDB SQL equivalents of the error analysis jobs."""

from claimsift.plans.evaluation_sql import DISTINCT_OUTPUTS
from claimsift.plans.inputs_sql import NAMED_SENTENCES, normalized, words

OUTCOMES = f"""
    SELECT id, label, predicted,
        CASE WHEN model IS NULL THEN 'train' WHEN predicted IS NULL THEN 'unscored'
             WHEN predicted = label THEN 'correct' ELSE 'misclassified' END AS outcome
    FROM ({NAMED_SENTENCES}) LEFT JOIN (SELECT * FROM ({DISTINCT_OUTPUTS}) WHERE model = 'baseline') USING (id)"""
_SENTENCES = normalized(
    f"""SELECT id, label, outcome, sentence FROM ({OUTCOMES}) JOIN relation_sentences USING (id)
        WHERE outcome != 'unscored'""",
    lowercase=True,
)

ERRORS_BY_FOOD = f"""
    SELECT trim(lower(coalesce(food_entity, '')), ' ') AS food,
        count(*) FILTER (outcome = 'train' AND label = 'cause') AS train_cause,
        count(*) FILTER (outcome = 'train' AND label = 'treat') AS train_treat,
        count(*) FILTER (outcome = 'train' AND label = 'neutral') AS train_neutral,
        count(predicted) AS evaluated, count(*) FILTER (predicted != label) AS misclassified,
        avg((predicted != label)::INT) AS error_rate
    FROM ({OUTCOMES}) JOIN relation_sentences USING (id) GROUP BY food"""

WORD_COUNTS = f"""
    SELECT outcome, label, word, count(*) AS occurrences, count(*) / any_value(documents) AS per_document
    FROM (SELECT outcome, label, documents, unnest(string_split(sentence, ' ')) AS word
          FROM (SELECT *, count(*) OVER (PARTITION BY label, outcome = 'train') AS documents FROM ({_SENTENCES})))
    GROUP BY outcome, label, word"""

TOP_WORDS = f"""
    SELECT outcome, label,
        (row_number() OVER (PARTITION BY outcome, label ORDER BY occurrences DESC, word))::INT AS position,
        word, occurrences
    FROM ({WORD_COUNTS}) QUALIFY position <= 15"""

TOP_WORD_PROFILES = f"""
    WITH pairs AS MATERIALIZED (
        SELECT top.label AS focus_label, top.outcome AS source, word, counts.outcome, counts.label, per_document
        FROM ({TOP_WORDS}) AS top JOIN ({WORD_COUNTS}) AS counts USING (word))
    SELECT focus_label, 'across_outcomes' AS view_name, word, outcome, label, per_document
    FROM pairs WHERE source = 'train' AND label = focus_label
    UNION ALL
    SELECT focus_label, if(source = 'train', 'across_classes', 'misclassified_words'),
        word, outcome, label, per_document
    FROM pairs WHERE source != 'correct' AND outcome = 'train'"""

SENTENCE_WORD_PROFILES = f"""
    SELECT id, word, counts.label AS train_label, held_out.outcome, per_document
    FROM (SELECT id, outcome, unnest(list_distinct(string_split(sentence, ' '))) AS word
          FROM ({_SENTENCES}) WHERE outcome != 'train') AS held_out
    JOIN ({WORD_COUNTS}) AS counts USING (word) WHERE counts.outcome = 'train'"""

ERRORS_BY_UNSEEN_WORDS = f"""
    WITH docs AS MATERIALIZED ({_SENTENCES}),
    uses AS (SELECT id, outcome, unnest({words("sentence")}) AS word FROM docs),
    unseen AS (
        SELECT id, count(DISTINCT word) AS n FROM uses
        WHERE word NOT IN (SELECT word FROM uses WHERE outcome = 'train') GROUP BY id)
    SELECT label, coalesce(n, 0)::INT AS unseen_words, count(*) AS sentences,
        count(*) FILTER (outcome = 'misclassified') AS misclassified, misclassified / sentences AS error_rate
    FROM docs LEFT JOIN unseen USING (id) WHERE outcome != 'train' GROUP BY label, unseen_words"""
