"""DuckDB SQL equivalents of the evaluation jobs."""

from claimsift.plans.inputs_sql import (
    CLASSES,
    DEDUPLICATED_STEPS,
    NAMED_SENTENCES,
    rates,
)

DISTINCT_OUTPUTS = """
    SELECT DISTINCT *,
        CASE WHEN isfinite(score_cause) AND isfinite(score_treat) AND isfinite(score_neutral) THEN
            CASE WHEN score_cause >= score_treat AND score_cause >= score_neutral THEN 'cause'
                 WHEN score_treat >= score_neutral THEN 'treat' ELSE 'neutral' END
        END AS predicted
    FROM heldout_outputs"""
LABELED_OUTPUTS = f"SELECT * FROM ({DISTINCT_OUTPUTS}) JOIN ({NAMED_SENTENCES}) USING (id) WHERE predicted IS NOT NULL"

CONFUSION_MATRIX = f"""
    SELECT *, coalesce(sentences / nullif(sum(sentences) OVER (PARTITION BY model, label), 0), 0) AS share
    FROM (SELECT model, truth AS label, guess AS predicted,
              count(*) FILTER (judged.label = truth AND judged.predicted = guess) AS sentences
          FROM ({LABELED_OUTPUTS}) AS judged, {CLASSES} AS truths(truth), {CLASSES} AS guesses(guess)
          GROUP BY model, truth, guess)"""

CLASSIFICATION_REPORT = f"""
    WITH tallies AS (
        SELECT model, scope, count(*) FILTER (label = scope) AS support, count(*) FILTER (predicted = scope) AS guesses,
            count(*) FILTER (label = scope AND predicted = scope) AS hits
        FROM ({LABELED_OUTPUTS}), {CLASSES} AS classes(scope) GROUP BY ALL),
    classes AS (SELECT model, scope, {rates("hits", "guesses", "support")}, support FROM tallies)
    SELECT * FROM classes
    UNION ALL
    SELECT model, 'macro', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT FROM classes GROUP BY model
    UNION ALL
    SELECT model, 'weighted', sum("precision" * support) / sum(support), sum(recall * support) / sum(support),
        sum(f1 * support) / sum(support), sum(support)::BIGINT
    FROM classes GROUP BY model
    UNION ALL
    SELECT model, 'micro', {rates("sum(hits)", "sum(guesses)", "sum(support)")}, sum(support)::BIGINT
    FROM tallies GROUP BY model"""

ACCURACY_AND_LOSS = f"""
    SELECT model, count(*) AS sentences, avg((label = predicted)::INT) AS accuracy,
        avg(ln(exp(score_cause - top) + exp(score_treat - top) + exp(score_neutral - top)) + top
            - CASE label WHEN 'cause' THEN score_cause WHEN 'treat' THEN score_treat ELSE score_neutral END) AS log_loss
    FROM (SELECT *, greatest(score_cause, score_treat, score_neutral) AS top FROM ({LABELED_OUTPUTS})) GROUP BY model"""

MODEL_COMPARISON = f"""
    WITH judged AS (SELECT model, id, label, label = predicted AS hit FROM ({LABELED_OUTPUTS})),
    pairs AS (
        SELECT own.model, unnest([own.label, 'all']) AS scope, own.hit AS hit, base.hit AS base_hit
        FROM judged AS own JOIN judged AS base USING (id) WHERE own.model != 'baseline' AND base.model = 'baseline'),
    counts AS (
        SELECT model, scope, count(*) FILTER (hit AND base_hit) AS both_right, count(*) FILTER (hit > base_hit) AS wins,
            count(*) FILTER (hit < base_hit) AS losses, count(*) FILTER (NOT hit AND NOT base_hit) AS both_wrong,
            count(*) AS sentences, avg(base_hit::INT) AS baseline_accuracy, avg(hit::INT) AS accuracy
        FROM pairs GROUP BY ALL)
    SELECT *, accuracy - baseline_accuracy AS gain,
        sign(wins - losses) * sqrt((abs(wins - losses) - 1) ** 2 / greatest(wins + losses, 1)) AS z,
        CASE WHEN z * z <= 3.841458820694124 THEN 'undecided' WHEN z > 0 THEN 'better' ELSE 'worse' END AS verdict
    FROM counts"""

LOSS_CURVE = f"""
    SELECT run_id, end_step, count(*)::INT AS steps_logged, avg(train_loss) FILTER (isfinite(train_loss)) AS train_loss,
        any_value(valid_loss) FILTER (step = end_step AND isfinite(valid_loss)) AS valid_loss
    FROM (SELECT *, (ceil(step / 5) * 5)::INT AS end_step FROM ({DEDUPLICATED_STEPS})) GROUP BY run_id, end_step"""

RUN_SUMMARIES = f"""
    WITH steps AS ({DEDUPLICATED_STEPS}),
    best AS (
        SELECT run_id, step AS best_step, epoch AS best_epoch, valid_loss AS best_valid_loss
        FROM steps WHERE isfinite(valid_loss)
        QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY valid_loss, step) = 1)
    SELECT * FROM (SELECT run_id, max(step) AS last_step, count(*) FILTER (isfinite(valid_loss)) AS validations
                   FROM steps GROUP BY run_id)
    LEFT JOIN best USING (run_id)"""
BEST_CHECKPOINTS = f"SELECT * EXCLUDE (last_step) FROM ({RUN_SUMMARIES})"
