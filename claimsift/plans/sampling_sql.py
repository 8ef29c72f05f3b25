"""DuckDB reference queries for the labeling and splitting jobs."""

from claimsift.plans.inputs_sql import (
    CODED_SENTENCES,
    LABEL_CODE,
    NAMED_SENTENCES,
    PRECEDENCE_CLASS,
    with_holdout_split,
    shuffle_rank,
    with_stratified_split,
    three_way,
)

RELATION_LABELS = f"""
    SELECT id, {PRECEDENCE_CLASS} AS precedence_class, ['cause', 'treat', 'neutral'][code + 1] AS exclusive_class,
        code AS label_code, if(code = 2, 'neutral', 'non_neutral') AS collapsed_class
    FROM (SELECT *, {LABEL_CODE} AS code FROM relation_sentences)"""

CLASS_DISTRIBUTION = f"""
    SELECT label, count(*) AS sentences, count(*) / sum(count(*)) OVER () AS share,
        (row_number() OVER (ORDER BY count(*) DESC, label))::INT AS position
    FROM ({NAMED_SENTENCES}) GROUP BY label"""

THREE_WAY_SPLIT = three_way("SELECT id FROM relation_sentences")

HOLDOUT_SPLIT = with_holdout_split("SELECT id FROM relation_sentences")

STRATIFIED_SPLIT = (
    f"SELECT id, label, split FROM ({with_stratified_split(CODED_SENTENCES)})"
)

UNDERSAMPLED = f"""
    SELECT id, label, count(*) OVER (PARTITION BY label) AS class_size,
        {shuffle_rank(1234, within="label")} <= 150 AS kept
    FROM ({NAMED_SENTENCES})"""
