"""Equivalent DuckDB queries for the jobs that can be expressed in SQL."""

BYTE_BALANCED_SHARDS = """
WITH sized AS (SELECT doc_id, coalesce(strlen(text), 0) + 1 AS size FROM documents),
placed AS (
    SELECT *, (2 * sum(size) OVER (ORDER BY doc_id) - size) * 16 // (2 * sum(size) OVER ()) AS shard FROM sized
)
SELECT doc_id, size, CAST(shard AS INTEGER) AS shard, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot
FROM placed
"""

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS html FROM pages),
marked AS (
    SELECT *, CASE WHEN strlen(html) >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY html), page_id) END AS original
    FROM payloads
)
SELECT page_id, strlen(html) AS payload_bytes, sha1(html) AS payload_digest,
    if(original IS NULL, 'response', 'revisit') AS record_type, original AS refers_to
FROM marked
"""

TOP_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )) AS piece
    FROM documents
),
places AS (
    SELECT lang, words, unnest(range(1, len(words) + 1)) AS place
    FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces)
),
counts AS (
    SELECT lang, array_to_string(words[place:place + size - 1], ' ') AS phrase, size, count(*) AS a
    FROM (SELECT *, unnest(range(1, least(4, len(words) - place + 1) + 1)) AS size FROM places)
    GROUP BY ALL HAVING count(*) >= 30
),
candidates AS (SELECT *, string_split(phrase, ' ') AS words FROM counts WHERE size > 1),
inner_phrases AS (
    SELECT lang, array_to_string(words[span[1]:span[2]], ' ') AS phrase, max(a) AS longer
    FROM (SELECT *, unnest([[1, 2], [2, 3], [3, 4], [1, 3], [2, 4]]) AS span FROM candidates)
    WHERE span[2] <= size AND span[2] - span[1] + 1 < size GROUP BY ALL
),
cuts AS (
    SELECT c.lang, c.phrase, c.a, head.a AS l, rest.a AS r,
        CAST(2000000 * CAST(c.a AS HUGEINT) // (head.a + rest.a) AS BIGINT) AS score
    FROM (SELECT *, unnest(range(1, size)) AS k FROM candidates) c
    JOIN counts head ON head.lang = c.lang AND head.phrase = array_to_string(c.words[:k], ' ')
    JOIN counts rest ON rest.lang = c.lang AND rest.phrase = array_to_string(c.words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM cuts LEFT JOIN inner_phrases USING (lang, phrase)
JOIN (SELECT lang, count(*) AS n FROM places GROUP BY lang) USING (lang)
WHERE longer IS NULL OR 100 * longer < 80 * a
QUALIFY rank <= 2000
"""
