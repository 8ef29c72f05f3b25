"""DuckDB SQL equivalents of the feature jobs."""

from claimsift.plans.inputs_sql import (
    NAMED_SENTENCES,
    with_holdout_split,
    lowercased,
    normalized,
    three_way,
    tokens,
    with_word_terms,
    words,
)

RAW_WORD_CORPUS = f"""
    SELECT id, label, split, {lowercased(tokens("sentence"))} AS terms FROM ({three_way(NAMED_SENTENCES)})"""
HOLDOUT_CORPUS = with_word_terms(with_holdout_split(NAMED_SENTENCES))


def ranked_terms(query: str, min_count: int = 1) -> str:
    """Build SQL that ranks a query's ``terms`` by frequency as ``term_id`` (from 2), ``term`` and ``occurrences``."""
    return f"""
    SELECT row_number() OVER (ORDER BY count(*) DESC, term) + 1 AS term_id, term, count(*) AS occurrences
    FROM (SELECT unnest(terms) AS term FROM ({query})) GROUP BY term HAVING count(*) >= {min_count}"""


def tfidf_weights(docs_table: str, train_table: str) -> str:
    """Build SQL that computes TF-IDF weights for ``docs_table``, with IDF fitted on ``train_table``."""
    return f"""
    SELECT id, term, occurrences, raw / sqrt(sum(raw * raw) OVER (PARTITION BY id)) AS weight
    FROM (
        SELECT id, term, count(*) AS occurrences,
            count(*) * (ln((1 + (SELECT count(*) FROM {train_table})) / (1 + df)) + 1) AS raw
        FROM (SELECT id, unnest(terms) AS term FROM {docs_table})
        JOIN (SELECT term, count(*) AS df FROM (SELECT unnest(list_distinct(terms)) AS term FROM {train_table}) GROUP BY term)
            USING (term)
        GROUP BY id, term, df)"""


_LOWERED_WORDS = (
    f"SELECT {words('lower(sentence)')} AS terms FROM ({normalized(NAMED_SENTENCES)})"
)
RANKED_VOCABULARY = f"{ranked_terms(_LOWERED_WORDS, 3)} UNION ALL VALUES (0, '<unk>', 0), (1, '<pad>', 0)"

PRESENCE_FEATURES = f"""
    WITH present AS (SELECT id, unnest(list_distinct(terms)) AS word, split FROM ({RAW_WORD_CORPUS}))
    SELECT * FROM present WHERE word IN (SELECT word FROM present WHERE split = 'train')"""

NGRAM_OCCURRENCES = f"""
    SELECT id, label, split, n::INT AS n,
        unnest(list_transform(range(1, len(terms) - n + 2), lambda i: array_to_string(terms[i:i + n - 1], ' ')))
            AS ngram
    FROM ({HOLDOUT_CORPUS}), range(1, 4) AS sizes(n)"""

NGRAM_COUNTS = f"""
    WITH grams AS MATERIALIZED ({NGRAM_OCCURRENCES})
    SELECT id, ngram, split, n, count(*) AS occurrences FROM grams
    WHERE ngram IN (SELECT ngram FROM grams WHERE split = 'train') GROUP BY ALL"""

TFIDF_WEIGHTS = f"""
    WITH docs AS MATERIALIZED ({HOLDOUT_CORPUS}), train AS (SELECT * FROM docs WHERE split = 'train')
    SELECT id, term, split, occurrences, weight FROM ({tfidf_weights("docs", "train")}) JOIN docs USING (id)"""

TEXT_LENGTHS = f"""
    SELECT 'annotated' AS corpus, len({tokens("sentence")}) AS length FROM relation_sentences
    UNION ALL SELECT 'crowd', len({tokens("sentence")}) FROM crowd_sentences
    UNION ALL SELECT 'reviews', len({tokens("text")}) FROM reviews"""
