"""DuckDB SQL reference queries for the ingest jobs."""

from claimsift.plans.inputs_sql import CROWD_LABEL, FLAGGED_SENTENCES, WHITESPACE_CHARS

_FIELD = '(?:"(?:[^"]|"")*"|[^",][^,]*|)'
_RECORDS = f"""
    SELECT *, CASE WHEN regexp_full_match(record, '{_FIELD}(?:,{_FIELD})*') THEN list_transform(
        regexp_extract_all(record || ',', '({_FIELD}),', 1),
        lambda field: nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')) END AS fields
    FROM csv_records"""
_FLAG = r"'(-?[0-9]+(\.[0-9]+)?)?'"

LABELED_RECORDS = f"""
    SELECT record_id, coalesce(len(fields) = 2, false) AS accepted,
        if(accepted, fields[1], NULL) AS text, if(accepted, fields[2], NULL) AS label
    FROM ({_RECORDS}) WHERE kind = 'labeled'"""

ANNOTATION_RECORDS = f"""
    SELECT record_id, accepted, kept[1]::BIGINT AS id, kept[2] AS food_entity, kept[3] AS disease_entity,
        kept[4] AS sentence, kept[5] AS disease_doid, kept[6]::DOUBLE AS is_cause, kept[7]::DOUBLE AS is_treat
    FROM (
        SELECT record_id,
            coalesce(len(fields) = 7 AND regexp_full_match(fields[1], '[0-9]{{1,18}}')
                AND regexp_full_match(coalesce(fields[6], ''), {_FLAG})
                AND regexp_full_match(coalesce(fields[7], ''), {_FLAG}), false) AS accepted,
            if(accepted, fields, NULL) AS kept
        FROM ({_RECORDS}) WHERE kind = 'annotations' AND record_no != 1)"""

SPLIT_RECORDS = rf"""
    WITH records AS (SELECT * FROM ({_RECORDS}) WHERE kind = 'split'),
    headers AS (
        SELECT file_name, fields AS names FROM records
        WHERE record_no = 1 AND list_sort(fields) = ['label', 'sentence']),
    bound AS (
        SELECT record_id, regexp_replace(string_split(file_name, '/')[-1], '\.csv$', '') AS split, fields,
            fields[list_position(names, 'sentence')] AS text, fields[list_position(names, 'label')] AS code
        FROM records LEFT JOIN headers USING (file_name) WHERE record_no != 1)
    SELECT record_id, split,
        coalesce(split IN ('train', 'valid', 'test') AND len(fields) = 2 AND regexp_full_match(code, '[0-9]{{1,9}}'),
                 false) AS accepted,
        if(accepted, text, NULL) AS sentence, if(accepted, code, NULL)::INT AS label
    FROM bound"""

UPLOAD_AUDIT = rf"""
    WITH records AS ({_RECORDS}),
    headers AS (
        SELECT kind, file_name, fields AS names FROM records
        WHERE kind = 'split' AND record_no = 1 AND list_sort(fields) = ['label', 'sentence']),
    judged AS (
        SELECT kind, file_name, record_no, if(kind = 'annotations', 7, 2) AS width, CASE
            WHEN kind = 'split' AND NOT regexp_matches(file_name, '(^|/)(train|valid|test)(\.csv)?$')
                THEN 'unknown_split'
            WHEN kind = 'split' AND names IS NULL THEN 'bad_header'
            WHEN trim(record, ' ') = '' THEN 'blank_line'
            WHEN fields IS NULL THEN 'broken_quoting'
            WHEN len(fields) < width THEN 'too_few_fields'
            WHEN len(fields) > width THEN 'too_many_fields'
            WHEN kind = 'labeled' THEN 'accepted'
            WHEN kind = 'split' THEN
                if(regexp_full_match(fields[list_position(names, 'label')], '[0-9]{{1,9}}'), 'accepted', 'bad_label')
            WHEN NOT regexp_full_match(coalesce(fields[1], ''), '[0-9]{{1,18}}') THEN 'bad_id'
            WHEN NOT regexp_full_match(coalesce(fields[6], ''), {_FLAG}) THEN 'bad_is_cause'
            WHEN NOT regexp_full_match(coalesce(fields[7], ''), {_FLAG}) THEN 'bad_is_treat'
            ELSE 'accepted' END AS outcome
        FROM records LEFT JOIN headers USING (kind, file_name)
        WHERE kind = 'labeled' OR (kind IN ('annotations', 'split') AND record_no != 1))
    SELECT *, records / sum(records) OVER (PARTITION BY kind, file_name) AS share
    FROM (SELECT kind, file_name, outcome, count(*) AS records, min(record_no)::BIGINT AS first_record_no
          FROM judged GROUP BY ALL)"""

STORED_WEIGHTS = rf"""
    WITH lines AS (
        SELECT line_no, string_split(regexp_replace(line, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g'), chr(9)) AS fields
        FROM count_model_lines),
    entries AS (
        SELECT line_no, word, place, regexp_extract(field, '(?s)^(.*):', 1) AS label,
            string_split(field, ':')[-1] AS number
        FROM (SELECT line_no, fields[1] AS word, unnest(fields) AS field, generate_subscripts(fields, 1) AS place
              FROM lines)
        WHERE place > 1),
    good AS (
        SELECT line_no, word FROM entries GROUP BY ALL
        HAVING bool_and(label != '' AND coalesce(isfinite(try_cast(number AS DOUBLE)), false)
                        AND regexp_full_match(number, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')))
    SELECT word, label, arg_max(try_cast(number AS DOUBLE), place) AS weight
    FROM entries WHERE line_no IN (SELECT max(line_no) FROM good GROUP BY word) GROUP BY ALL"""

STACKED_CORPORA = f"""
    SELECT 'annotated' AS corpus, * FROM ({FLAGGED_SENTENCES})
    UNION ALL
    SELECT 'crowd', judged, sid, sentence, {CROWD_LABEL}, NULL FROM crowd_sentences"""
