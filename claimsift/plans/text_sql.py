"""DuckDB reference queries for the text processing jobs."""

from claimsift.operators.normalize import PLURAL_ENDINGS
from claimsift.plans.inputs_sql import (
    NAMED_SENTENCES,
    NOUN_LEMMAS,
    basic_terms,
    cleaned,
    lowercased,
    normalized,
    spaced_terms,
    tokens,
    word_terms,
    word_tokens,
)

TOKENS = f"SELECT id, {tokens('sentence')} AS tokens FROM relation_sentences"

TERMS = f"""
    SELECT review_id, {word_terms("text")} AS word_terms, {spaced_terms("text")} AS spaced_terms,
        {basic_terms("text")} AS basic_terms
    FROM reviews"""

WORD_TOKENS = f"SELECT id, {word_tokens('sentence')} AS tokens FROM relation_sentences"
_WORD_POSITIONS = f"SELECT id, unnest(tokens) AS form, generate_subscripts(tokens, 1) AS place FROM ({WORD_TOKENS})"

CONTENT_WORDS = f"""
    SELECT id, coalesce(kept, []) AS tokens FROM relation_sentences LEFT JOIN (
        SELECT id, list(form ORDER BY place) AS kept FROM ({_WORD_POSITIONS})
        WHERE form NOT IN (SELECT word FROM stop_words) GROUP BY id) USING (id)"""

LEMMAS = f"""
    SELECT id, coalesce(lemmas, []) AS tokens FROM relation_sentences LEFT JOIN (
        SELECT id, list(coalesce(lemma, form) ORDER BY place) AS lemmas FROM ({_WORD_POSITIONS})
        LEFT JOIN ({NOUN_LEMMAS}) USING (form) GROUP BY id) USING (id)"""

PLURAL_LEXICON = f"""
    WITH words AS (SELECT DISTINCT unnest({lowercased("tokens")}) AS form FROM ({WORD_TOKENS}))
    SELECT form, 'noun' AS pos, form[:length(form) - length(plural)] || singular AS lemma
    FROM words, (VALUES {", ".join(map(str, PLURAL_ENDINGS.items()))}) AS endings(plural, singular)
    WHERE ends_with(form, plural) AND length(lemma) >= 3 AND lemma IN (SELECT form FROM words)"""

NORMALIZED_TEXT = f"""
    SELECT id, kept.sentence AS cased, folded.sentence AS lowered
    FROM ({normalized(NAMED_SENTENCES)}) AS kept
    JOIN ({normalized(NAMED_SENTENCES, lowercase=True)}) AS folded USING (id)"""

CLEANED_TEXT = f"SELECT id, {cleaned('sentence')} AS cleaned FROM relation_sentences"

# Split each sentence on its food mentions, then split each segment on its disease mentions.
MENTION_GAPS = """
    SELECT *, coalesce(len(gaps) - 1, 0) AS food_mentions,
        coalesce(len(flatten(gaps)) - len(gaps), 0) AS disease_mentions
    FROM (
        SELECT *, list_transform(
            if(food_entity != '', string_split(lower(sentence), lower(food_entity)), [lower(sentence)]),
            lambda stretch: if(disease_entity != '', string_split(stretch, lower(disease_entity)), [stretch])) AS gaps
        FROM relation_sentences WHERE sentence IS NOT NULL
        UNION ALL
        SELECT *, NULL FROM relation_sentences WHERE sentence IS NULL)"""

MASKED_SENTENCES = f"""
    SELECT id,
        array_to_string(list_transform(gaps, lambda parts: array_to_string(parts, 'disease_entity')), 'food_entity')
            AS masked,
        food_mentions::INT AS food_mentions, disease_mentions::INT AS disease_mentions
    FROM ({MENTION_GAPS})"""

TAG_LEXICON = """
    SELECT token, tag, count(*) AS tag_count, (sum(count(*)) OVER (PARTITION BY token))::BIGINT AS token_count
    FROM (SELECT unnest(tokens, recursive := true) FROM tagged_sentences)
    WHERE token IS NOT NULL AND tag IS NOT NULL GROUP BY token, tag
    QUALIFY row_number() OVER (PARTITION BY token ORDER BY count(*) DESC, tag) = 1"""
