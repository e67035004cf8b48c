"""DuckDB reference queries for the evaluation jobs."""

from logitloom.jobs import common_sql as sql

_POSITIVES = "count(*) FILTER (label > 0)"
_NEGATIVES = "count(*) FILTER (label <= 0)"

# ROC AUC from the Mann-Whitney rank sum, using the mean rank for ties.
_AUC = "(sum(mean_rank) FILTER (label > 0) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)"


def _rank_scores(scores_sql: str, partition_key: str) -> str:
    """Add each row's ``mean_rank`` and the ``precision`` at or above its score, within each partition."""
    return f"""
        SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mean_rank,
            avg(if(label > 0, 1, 0)) OVER (PARTITION BY {partition_key} ORDER BY score DESC) AS precision
        FROM (SELECT *, round(margin, 6) AS score FROM ({scores_sql}))
        WINDOW ascending AS (PARTITION BY {partition_key} ORDER BY score)"""


DAILY_MODEL_METRICS = f"""
    SELECT {sql.utc_day("event_time")} AS event_day, placement, count(*) AS row_count, {_POSITIVES} AS positives,
        count(*) FILTER ((margin > 0) = (label > 0)) AS correct,
        avg({sql.probability()}) AS mean_probability, avg({sql.log_loss()}) AS mean_loss
    FROM ({sql.scored(sql.EXAMPLES, "ftrl_state", "event_time, placement, label")})
    GROUP BY ALL"""

ROC_AUC = f"""
    WITH scores AS (
        {sql.scored(sql.EXAMPLES, "ftrl_state", "'ftrl' AS name, label")}
        UNION ALL
        {sql.scored(sql.EXAMPLES, "adadelta_state", "'adadelta' AS name, label")}
    )
    SELECT name AS model, {_POSITIVES} AS positives, {_NEGATIVES} AS negatives, {_AUC} AS auc,
        avg(precision) FILTER (label > 0) AS average_precision
    FROM (SELECT unnest(['ftrl', 'adadelta']) AS name) LEFT JOIN ({_rank_scores("FROM scores", "name")}) USING (name)
    GROUP BY name"""

VISITOR_AUC = f"""
    SELECT visitor_id, {_POSITIVES} AS positives, {_NEGATIVES} AS negatives, {_AUC} AS auc
    FROM ({_rank_scores(sql.scored(sql.EXAMPLES, "ftrl_state", "visitor_id, label"), "visitor_id")})
    WHERE visitor_id IS NOT NULL
    GROUP BY visitor_id
    HAVING positives > 0 AND negatives > 0"""

CALIBRATION_TABLE = f"""
    WITH scores AS ({sql.scored(sql.EXAMPLES, "adadelta_state", "label")})
    SELECT CAST(least(floor(20 * {sql.probability()}), 19) AS INTEGER) AS bin, count(*) AS row_count,
        {_POSITIVES} AS positives, avg({sql.probability()}) AS mean_probability, positives / row_count AS positive_rate,
        positive_rate / (SELECT nullif({_POSITIVES}, 0) / count(*) FROM scores) AS lift
    FROM scores
    GROUP BY bin"""

THRESHOLD_METRICS = f"""
    SELECT cutoff_percent,
        count(*) FILTER (flagged AND label > 0) AS tp, count(*) FILTER (flagged AND label <= 0) AS fp,
        count(*) FILTER (NOT flagged AND label > 0) AS fn, count(*) FILTER (NOT flagged AND label <= 0) AS tn,
        tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
        2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
    FROM (SELECT CAST(unnest(range(1, 100)) AS INTEGER) AS cutoff_percent)
    LEFT JOIN (
        SELECT label, cutoff, {sql.probability()} >= cutoff / 100 AS flagged
        FROM (SELECT *, unnest(range(1, 100)) AS cutoff FROM ({sql.scored(sql.EXAMPLES, "ftrl_state", "label")}))
    ) ON cutoff = cutoff_percent
    GROUP BY cutoff_percent"""

FIELD_ABLATION = f"""
    SELECT field_no, count(*) FILTER (affected) AS rows_affected, avg({sql.log_loss("ablated")}) AS mean_loss,
        mean_loss - avg({sql.log_loss()}) AS loss_increase
    FROM (SELECT CAST(unnest(range(1, 9)) AS INTEGER) AS field_no)
    LEFT JOIN (
        SELECT field, example, label,
            sum(w ORDER BY slot) AS margin,
            sum(if(slot = field, 0, w) ORDER BY slot) AS ablated,
            bool_or(known AND slot = field) AS affected
        FROM (SELECT *, unnest(range(1, 9)) AS field FROM ({sql.join_weights(sql.EXAMPLES, "ftrl_state")}))
        GROUP BY ALL
    ) ON field = field_no
    GROUP BY field_no"""

TRUNCATION_SWEEP = f"""
    WITH thresholds AS (SELECT unnest([0e0, 0.05e0, 0.1e0, 0.2e0, 0.4e0, 0.8e0]) AS threshold),
    margins AS (
        SELECT threshold, example, label, sum(if(abs(w) > threshold + 1e-12, w, 0) ORDER BY slot) AS margin
        FROM (
            SELECT *, unnest((SELECT list(threshold) FROM thresholds)) AS threshold
            FROM ({sql.join_weights(sql.EXAMPLES, "adadelta_state")})
        )
        GROUP BY ALL
    )
    SELECT threshold, (SELECT count(*) FROM adadelta_state WHERE abs(w) > threshold + 1e-12) AS features_kept,
        avg({sql.log_loss()}) AS mean_loss
    FROM thresholds LEFT JOIN margins USING (threshold)
    GROUP BY threshold"""

EXPORT_LEADERBOARD = f"""
    WITH readable AS ({sql.VALID_EXPORTS}),
    sizes AS (SELECT model_id, optimizer, count(w) AS feature_count FROM ({sql.PARSED_EXPORTS}) GROUP BY ALL),
    margins AS (
        SELECT model_id, example, label, sum(coalesce(w, 0) ORDER BY slot) AS margin
        FROM (SELECT *, unnest((SELECT list(model_id) FROM sizes)) AS model_id FROM ({sql.occurrences(sql.HOLDOUT)}))
        LEFT JOIN readable USING (model_id, feature)
        GROUP BY ALL
    )
    SELECT *, CAST(row_number() OVER (ORDER BY mean_loss, model_id DESC) AS INTEGER) AS place
    FROM sizes
    LEFT JOIN (SELECT model_id, avg({sql.log_loss()} ORDER BY example) AS mean_loss FROM margins GROUP BY ALL)
        USING (model_id)"""
