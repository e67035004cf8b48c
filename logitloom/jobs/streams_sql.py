"""DuckDB SQL queries for the expected results of the streaming jobs after the full log is processed."""

from logitloom.jobs import common_sql as sql

_DISTINCT_ARRIVALS = sql.with_fields(
    "(SELECT DISTINCT row_id, arrived_at, features FROM examples)", sql.SCORABLE_FILTER
)

STREAM_SCORING = f"""
    SELECT row_id, arrived_at, {sql.probability()} AS probability
    FROM ({sql.scored(_DISTINCT_ARRIVALS, "ftrl_state", "row_id, arrived_at")})"""

STREAM_HOURLY_LOSS = f"""
    SELECT to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS hour_start, count(*) AS row_count,
        count(*) FILTER (label > 0) AS positives, avg({sql.probability()}) AS mean_probability,
        avg({sql.log_loss()}) AS mean_loss
    FROM ({sql.scored(sql.EXAMPLES, "ftrl_state", "event_time, label")})
    WHERE event_time IS NOT NULL
    GROUP BY ALL"""

STREAM_UNKNOWN_FEATURES = f"""
    SELECT feature, count(*) AS row_count, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
    FROM ({sql.occurrences(sql.SCORABLE_EXAMPLES)}) ANTI JOIN ftrl_state USING (feature)
    GROUP BY feature
    HAVING row_count >= 3"""

_EXAMPLES_BY_DAY = f"SELECT *, dense_rank() OVER (ORDER BY {sql.utc_day('arrived_at')}) AS day_number FROM ({sql.EXAMPLES})"

STREAM_FTRL_UPDATE = f"""{sql.incremental_training(sql.run("ftrl"), _EXAMPLES_BY_DAY, "day_number", sql.FTRL_STATE)}
    SELECT feature, w, acc1 AS n, acc2 AS z FROM final"""

# One micro-batch per 10,000 log rows, counted before unusable rows are filtered out.
_EXAMPLES_BY_BATCH = sql.with_fields(
    "(SELECT *, (row_number() OVER (ORDER BY arrived_at, row_id) + 9999) // 10000 AS delivery FROM examples)"
)

STREAM_ADADELTA_ONLINE = f"""
    {sql.incremental_training(sql.run("adadelta", **sql.SPARSE_SETTINGS), _EXAMPLES_BY_BATCH, "delivery", sql.ADADELTA_STATE)}
    SELECT feature, w, acc1 AS eg2, acc2 AS edx2 FROM final"""
