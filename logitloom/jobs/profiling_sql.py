"""DuckDB SQL queries for the expected results of the profiling jobs."""

from logitloom.jobs import common_sql as sql

FEATURE_VOCABULARY = f"""
    SELECT feature, count(*) AS row_count, count(*) FILTER (label > 0) AS positives,
        min(event_time) AS first_seen, max(event_time) AS last_seen
    FROM ({sql.occurrences(sql.EXAMPLES)})
    GROUP BY feature"""

FIELD_PROFILE = f"""
    WITH split AS ({sql.SCORABLE_EXAMPLES}),
    positions AS (SELECT CAST(unnest(range(1, max(len(fields)) + 1)) AS INTEGER) AS field_no FROM split),
    counts AS (SELECT slot, feature, count(*) AS n FROM ({sql.occurrences("FROM split")}) GROUP BY ALL)
    SELECT field_no, CAST(coalesce(sum(n), 0) AS BIGINT) AS filled, (SELECT count(*) FROM split) - filled AS missing,
        count(n) AS distinct_values, count(*) FILTER (n = 1) AS single_values, coalesce(max(n), 0) AS top_count
    FROM positions LEFT JOIN counts ON slot = field_no
    GROUP BY field_no"""

APPROX_FREQUENT_FEATURES = f"""
    SELECT feature, count(*) AS estimated_rows
    FROM ({sql.occurrences(sql.SCORABLE_EXAMPLES)})
    GROUP BY feature
    HAVING count(*) * 1000 >= (SELECT count(features) FROM examples)"""

MODEL_COVERAGE = f"""
    SELECT CAST(slot AS INTEGER) AS field_no,
        count(*) AS occurrences, count(*) FILTER (NOT known) AS unknown_occurrences,
        count(DISTINCT feature) AS feature_count, count(DISTINCT feature) FILTER (NOT known) AS unknown_features
    FROM ({sql.join_weights(sql.with_fields("holdout_examples", sql.SCORABLE_FILTER), "adadelta_state")})
    WHERE slot > 0
    GROUP BY slot"""
