"""DuckDB SQL equivalents of the text dataset preparation jobs."""

from claimsift.plans.inputs_sql import (
    CODED_SENTENCES,
    CROWD_LABEL,
    FLAGGED_SENTENCES,
    cleaned,
    normalized,
    with_stratified_split,
    words,
)
from claimsift.plans.text_sql import MENTION_GAPS, TAG_LEXICON


def _cleaned_per_relation(query: str, id_column: str) -> str:
    split_query = with_stratified_split(query, id_column, within="relation")
    return f"SELECT relation, {id_column}, {cleaned('sentence')} AS sentence, label, split FROM ({normalized(split_query)})"


MULTICLASS_DATASET = normalized(with_stratified_split(CODED_SENTENCES))

PER_RELATION_DATASET = _cleaned_per_relation(FLAGGED_SENTENCES, "id")

CROWD_DATASET = _cleaned_per_relation(
    f"SELECT DISTINCT judged AS relation, sid, sentence, {CROWD_LABEL} AS label FROM crowd_sentences",
    "sid",
)

CAUSE_TREAT_DATASET = normalized(
    with_stratified_split(
        f"SELECT * FROM ({CODED_SENTENCES}) WHERE label < 2", balanced=True
    )
)

NEUTRAL_DATASET = normalized(
    with_stratified_split(
        f"SELECT id, sentence, (label = 2)::INT AS label FROM ({CODED_SENTENCES})",
        balanced=True,
    )
)

TAGGED_DATASET = f"""
    WITH dataset AS MATERIALIZED (SELECT *, {words("sentence")} AS tokens FROM ({MULTICLASS_DATASET})),
    rendered AS (
        SELECT id, string_agg('"' || token || '"/' || coalesce(tag, 'X'), ',' ORDER BY place) AS tagged
        FROM (SELECT id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM dataset)
        LEFT JOIN ({TAG_LEXICON}) USING (token) GROUP BY id)
    SELECT id, coalesce(tagged, '') AS sentence, label,
        if(is_cause IN (0, 1), is_cause, NULL)::INT AS cause_label, split
    FROM dataset JOIN relation_sentences USING (id) LEFT JOIN rendered USING (id)"""

CAUSE_DATASET = """
    SELECT id, coalesce(sentence, '') AS sentence, is_cause::INT AS label,
        if(row_number() OVER (ORDER BY id) <= round(0.8 * count(*) OVER ()), 'train', 'test') AS split
    FROM relation_sentences WHERE is_cause IN (0, 1)"""

ENTITY_WINDOWS = f"""
    SELECT id,
        if(food_mentions + disease_mentions >= 2,
           regexp_extract(opening, '(?:[a-z''-]+[^a-z''-]+){{0,4}}[a-z''-]+[^a-z''-]*$')
               || lower(sentence)[length(opening) + 1:length(lower(sentence)) - length(closing)]
               || regexp_extract(closing, '^[^a-z''-]*[a-z''-]+(?:[^a-z''-]+[a-z''-]+){{0,4}}'),
           lower(sentence)) AS sentence,
        food_mentions + disease_mentions >= 2 AS matched
    FROM (SELECT *, gaps[1][1] AS opening, gaps[-1][-1] AS closing FROM ({MENTION_GAPS}))"""
