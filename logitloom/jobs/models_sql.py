"""DuckDB SQL queries for the expected results of the model jobs."""

from logitloom.jobs import common_sql as sql

MODEL_IMPORT = sql.PARSED_EXPORTS

MODEL_TRUNCATE = "SELECT feature, w, eg2, edx2 FROM adadelta_state WHERE abs(w) > 0.2e0 + 1e-12 AND NOT isnan(w)"

STATE_AVERAGE = f"""
    SELECT optimizer, feature, count(*) AS model_count, avg(w) AS w, avg(acc1) AS acc1, avg(acc2) AS acc2
    FROM ({sql.VALID_EXPORTS})
    GROUP BY optimizer, feature"""

# Each entry aggregates only the valid rows after the most recent model that omitted its feature.
MODEL_STORE_UPSERT = f"""
    SELECT optimizer, feature, arg_max(w, model_id) AS w, max(model_id) AS updated_by, min(model_id) AS inserted_by
    FROM (
        SELECT * FROM ({sql.PARSED_EXPORTS})
        QUALIFY dense_rank() OVER (PARTITION BY optimizer ORDER BY model_id DESC)
            = row_number() OVER (PARTITION BY optimizer, feature ORDER BY model_id DESC)
    )
    WHERE problem IS NULL
    GROUP BY optimizer, feature"""

MODEL_VERSION_DIFF = f"""
    WITH aged AS (
        SELECT feature, w, dense_rank() OVER (ORDER BY model_id DESC) AS age
        FROM ({sql.PARSED_EXPORTS})
        WHERE optimizer = 'ftrl'
    )
    SELECT feature, old_w, new_w,
        CASE
            WHEN old_w IS NULL THEN 'added'
            WHEN new_w IS NULL THEN 'dropped'
            WHEN (old_w > 0 AND new_w < 0) OR (old_w < 0 AND new_w > 0) THEN 'flipped'
            ELSE 'kept'
        END AS change
    FROM (SELECT feature, w AS old_w FROM aged WHERE age = 2 AND w IS NOT NULL)
    FULL JOIN (SELECT feature, w AS new_w FROM aged WHERE age = 1 AND w IS NOT NULL) USING (feature)"""

TOP_WEIGHTS_PER_FIELD = """
    SELECT split_part(feature, '#', 1) AS field, if(w > 0, 'up', 'down') AS direction,
        CAST(row_number() OVER (PARTITION BY field, direction ORDER BY abs(w) DESC, feature) AS INTEGER) AS place,
        feature, w
    FROM ftrl_state
    WHERE w <> 0
    QUALIFY place <= 10"""
