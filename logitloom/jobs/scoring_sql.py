"""DuckDB SQL queries for the expected results of the scoring jobs."""

from logitloom.jobs import common_sql as sql

_FTRL_SCORES = sql.scored(sql.EXAMPLES, "ftrl_state", "row_id, label")
_LATEST_MODEL_ID = "(SELECT max(model_id) FROM model_exports)"

STATE_LOOKUP = f"""
    SELECT row_id, feature, w IS NOT NULL AS known, coalesce(w, 0) AS w, coalesce(n, 0) AS n, coalesce(z, 0) AS z
    FROM ({sql.occurrences(sql.SCORABLE_EXAMPLES)}) LEFT JOIN ftrl_state USING (feature)"""

SCORE_MARGIN = f"""
    SELECT row_id, sum(w ORDER BY slot) AS margin, CAST(count(*) AS INTEGER) AS feature_count,
        CAST(count(*) FILTER (known) AS INTEGER) AS known_features
    FROM ({sql.join_weights(sql.SCORABLE_EXAMPLES, "adadelta_state")})
    GROUP BY example, row_id"""

SCORE_PROBABILITY = f"""
    SELECT row_id, margin, {sql.probability()} AS probability
    FROM ({sql.scored(sql.SCORABLE_EXAMPLES, "ftrl_state", "row_id")})"""

WEIGHTED_LOG_LOSS = f"SELECT row_id, label, {sql.log_loss(weight='3')} + 0e0 AS loss FROM ({_FTRL_SCORES})"

WEIGHTED_GRADIENT = f"""
    SELECT row_id, {sql.probability()} AS probability, if(label > 0, 3, 1) * (probability - label) AS gradient
    FROM ({_FTRL_SCORES})"""

ELASTIC_NET_LOSS = f"""
    SELECT row_id, {sql.log_loss()} + 0e0 AS log_loss, l1_penalty, l2_penalty,
        log_loss + l1_penalty + l2_penalty AS loss
    FROM (
        SELECT row_id, label, sum(w ORDER BY slot) AS margin,
            0.01e0 * sum(abs(w)) AS l1_penalty, 0.01e0 * sum(w * w) / 2 AS l2_penalty
        FROM ({sql.join_weights(sql.EXAMPLES, "adadelta_state")})
        GROUP BY example, row_id, label
    )"""

REGULARIZED_GRADIENT = f"""
    SELECT row_id, feature,
        {sql.probability("sum(w) OVER (PARTITION BY example)")} - label + 0.01e0 * sign(w) + 0.01e0 * w AS gradient
    FROM ({sql.join_weights(sql.EXAMPLES, "adadelta_state")})"""

SCORE_FROM_EXPORT = f"""
    WITH newest AS (SELECT * FROM ({sql.VALID_EXPORTS}) WHERE model_id = {_LATEST_MODEL_ID})
    SELECT row_id, {_LATEST_MODEL_ID} AS model_id, {sql.probability()} AS probability
    FROM ({sql.scored(sql.NEW_ROWS, "newest", "row_id")})"""

_TAB_DELIMITED_LINES = """
    SELECT line_id, string_split(line[strpos(line, chr(9)) + 1:], ',') AS fields
    FROM example_lines WHERE contains(line, chr(9))"""

SCORE_FROM_MODEL_FILES = f"""
    WITH newest AS (
        SELECT * FROM ({sql.VALID_EXPORTS}) WHERE model_id = {_LATEST_MODEL_ID} AND NOT regexp_matches(feature, '[,\n\r]')
    )
    SELECT line_id, {sql.probability("sum(w ORDER BY slot)")} AS probability,
        CAST(count(*) FILTER (known) AS INTEGER) AS known_features
    FROM ({sql.join_weights(_TAB_DELIMITED_LINES, "newest")})
    GROUP BY line_id"""

TOP_PRODUCTS_PER_VISITOR = f"""
    WITH views AS (
        SELECT *, fields[1] AS sku FROM ({sql.SCORABLE_EXAMPLES}) WHERE visitor_id IS NOT NULL AND sku <> ''
    ),
    best AS (
        SELECT visitor_id, sku, max(margin) AS margin
        FROM ({sql.scored("FROM views", "ftrl_state", "visitor_id, sku")})
        GROUP BY ALL
    )
    SELECT visitor_id,
        CAST(row_number() OVER (PARTITION BY visitor_id ORDER BY round(margin, 6) DESC, sku) AS INTEGER) AS place,
        sku, {sql.probability()} AS probability
    FROM best
    QUALIFY place <= 5"""

SCORE_EXPLANATIONS = f"""
    SELECT row_id, CAST(row_number() OVER (PARTITION BY row_id ORDER BY abs(w) DESC, slot) AS INTEGER) AS place,
        feature, w, abs(w) / sum(abs(w)) OVER (PARTITION BY row_id) AS share
    FROM ({sql.join_weights(sql.NEW_ROWS, "ftrl_state")})
    WHERE slot > 0 AND w <> 0
    QUALIFY place <= 3"""
