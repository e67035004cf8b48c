"""DuckDB SQL queries for the expected results of the preparation jobs."""

from logitloom.jobs import common_sql as sql

_PRESENT_FEATURES = "[f FOR f IN list_transform(fields, lambda v, i: if(v <> '', i || '#' || v, NULL)) IF f IS NOT NULL]"

LABELED_EXAMPLES = f"""
    SELECT row_id, label, array_to_string([replace(coalesce(v, ''), ',', ' ') FOR v IN fields], ',') AS features
    FROM ({sql.CLICK_EXAMPLES})"""

EXAMPLE_LINES_INGEST = sql.PARSED_LINES

EXAMPLE_VALIDATION = f"""
    SELECT {sql.utc_day("arrived_at")} AS arrival_day,
        CASE
            WHEN features IS NULL THEN 'null_features'
            WHEN label IS NULL THEN 'null_label'
            WHEN NOT isfinite(label) THEN 'non_finite_label'
            WHEN label NOT IN (0, 1) THEN 'odd_label'
            WHEN strlen(features) - strlen(replace(features, ',', '')) <> 7 THEN 'wrong_width'
            WHEN replace(features, ',', '') = '' THEN 'all_missing'
            ELSE 'ok'
        END AS verdict,
        count(*) AS row_count, count(*) - count(DISTINCT row_id) AS repeat_count
    FROM examples
    GROUP BY ALL"""

FEATURE_ENCODE = f"SELECT row_id, label, {_PRESENT_FEATURES} || ['bias'] AS encoded FROM ({sql.EXAMPLES})"

FEATURE_DROP_MISSING = f"""
    SELECT row_id, {_PRESENT_FEATURES} AS present, CAST(len([v FOR v IN fields IF v = '']) AS INTEGER) AS dropped
    FROM ({sql.SCORABLE_EXAMPLES})"""

FEATURE_ADD_BIAS = f"""
    SELECT row_id, [v FOR v IN fields IF v <> ''] || if(list_contains(fields, 'bias'), [], ['bias']) AS names,
        NOT list_contains(fields, 'bias') AS bias_added
    FROM ({sql.with_fields("named_examples", sql.SCORABLE_FILTER)})"""
