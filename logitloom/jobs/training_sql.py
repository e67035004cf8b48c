"""DuckDB reference queries for the training jobs."""

from logitloom.jobs import common_sql as sql

_FTRL_RUN = sql.run("ftrl", "'ftrl'")
_ADADELTA_RUN = sql.run("adadelta", "'adadelta'", **sql.SPARSE_SETTINGS)
_FTRL_MODEL = "SELECT feature, w, acc1 AS n, acc2 AS z FROM final"
_ADADELTA_MODEL = "SELECT feature, w, acc1 AS eg2, acc2 AS edx2 FROM final"

_RETURN_EXAMPLES = """
    SELECT if(l_returnflag = 'R', 1e0, 0e0) AS label,
        [
            CAST(l_partkey AS VARCHAR), p_type, p_brand,
            if(NOT isnan(l_quantity), if(l_quantity > 25, '1', '0'), NULL),
            if(NOT isnan(l_discount) AND l_discount <> 0, if(l_discount > 0.055e0, '1', '0'), NULL),
            if(l_linestatus <> '', if(l_linestatus = 'F', '1', '0'), NULL)
        ] AS fields
    FROM lineitem JOIN part ON l_partkey = p_partkey
    WHERE l_returnflag IS NOT NULL"""

_LATEST_ADADELTA_EXPORT = f"""
    SELECT feature, w, acc1, acc2 FROM ({sql.VALID_EXPORTS})
    WHERE model_id = (SELECT max(model_id) FROM model_exports WHERE optimizer = 'adadelta')"""


def _build_loss_history_query(
    runs_sql: str, examples_sql: str, extra_columns: str = ""
) -> str:
    """Build a query for the training loss before each iteration and the model size after it."""
    penalty = "if(optimizer = 'adadelta', l1 * abs(w) + l2 * w * w / 2, 0)"
    return f"""{sql.training(runs_sql, examples_sql)}
        SELECT {extra_columns} iteration,
            lag(mean_loss) OVER (PARTITION BY run ORDER BY iteration) AS mean_loss, features_kept
        FROM ({sql.step_losses(examples_sql, penalty=penalty)})
        QUALIFY iteration > 0"""


def _build_single_pass_query(
    run_sql: str, state_sql: str, acc1_alias: str, acc2_alias: str
) -> str:
    """Build a query that averages each feature's updates from a stored state, with the given accumulator aliases."""
    joined_sql = f"""
        SELECT * REPLACE (coalesce(w, 0) AS w, coalesce(acc1, 0) AS acc1, coalesce(acc2, 0) AS acc2)
        FROM ({sql.occurrences(sql.EXAMPLES)}) JOIN ({run_sql}) ON true LEFT JOIN ({state_sql}) USING (feature)"""
    return f"""
        SELECT feature, count(*) AS row_count, avg(next_w) AS w, avg(next1) AS {acc1_alias}, avg(next2) AS {acc2_alias}
        FROM ({sql.proposals(joined_sql)})
        GROUP BY feature"""


def _build_pass_summary_query(optimizer: str, next_state_sql: str, penalty: str) -> str:
    """Build a query for the class-weighted loss under a stored state and the mean step size to the next state."""
    examples_sql = f"""
        SELECT label, sum(w ORDER BY slot) AS margin, sum({penalty}) AS penalty
        FROM ({sql.join_weights(sql.EXAMPLES, f"{optimizer}_state")})
        GROUP BY example, label"""
    return f"""
        SELECT '{optimizer}' AS optimizer, *
        FROM (SELECT count(*) AS row_count, avg({sql.log_loss(weight="3")} + penalty) AS mean_loss FROM ({examples_sql}))
        POSITIONAL JOIN (
            SELECT count(*) AS feature_count, avg(abs(moved.w - coalesce(stored.w, 0))) AS mean_step
            FROM ({next_state_sql}) AS moved LEFT JOIN {optimizer}_state AS stored USING (feature)
        )"""


FTRL_FIT = f"{sql.training(_FTRL_RUN, sql.EXAMPLES)} {_FTRL_MODEL}"

ADADELTA_FIT = f"{sql.training(_ADADELTA_RUN, sql.EXAMPLES)} {_ADADELTA_MODEL}"

FTRL_LOSS_HISTORY = _build_loss_history_query(_FTRL_RUN, sql.EXAMPLES)

ADADELTA_LOSS_HISTORY = _build_loss_history_query(_ADADELTA_RUN, sql.EXAMPLES)

LOSS_HISTORY = _build_loss_history_query(
    f"{_FTRL_RUN} UNION ALL {_ADADELTA_RUN}", _RETURN_EXAMPLES, "optimizer,"
)

FTRL_ROUND = _build_single_pass_query(
    sql.run("ftrl", l1=0.2, positive_weight=3), sql.FTRL_STATE, "n", "z"
)

ADADELTA_ROUND = _build_single_pass_query(
    sql.run("adadelta", l1=0.01, l2=0.01, positive_weight=3),
    sql.ADADELTA_STATE,
    "eg2",
    "edx2",
)

_BALANCED_RUN = f"""
    SELECT * REPLACE ((
        SELECT coalesce(nullif(count(*) FILTER (label <= 0), 0) / nullif(count(*) FILTER (label > 0), 0), 1)
        FROM ({sql.EXAMPLES})
    ) AS positive_weight)
    FROM ({sql.run("ftrl", l1=0.2, truncation=0.01)})"""

ROUND_LOSS = f"""{_build_pass_summary_query("ftrl", FTRL_ROUND, "0")}
    UNION ALL {_build_pass_summary_query("adadelta", ADADELTA_ROUND, "0.01e0 * abs(w) + 0.005e0 * w * w")}"""

FTRL_FIT_CLASS_BALANCED = f"""{sql.training(_BALANCED_RUN, sql.EXAMPLES)}
    SELECT *, (SELECT positive_weight FROM runs) AS positive_weight FROM ({_FTRL_MODEL})"""

_PLACEMENT_RUNS = f"{sql.run('ftrl', 'placement')} FROM examples WHERE placement IS NOT NULL GROUP BY placement"

FTRL_FIT_PER_PLACEMENT = f"""{sql.training(_PLACEMENT_RUNS, sql.EXAMPLES, learns_from="placement = run")}
    SELECT run AS placement, feature, w, acc1 AS n, acc2 AS z FROM final"""

FTRL_WARM_START = f"""{sql.training(sql.run("ftrl", truncation=0.01), sql.EXAMPLES, sql.FTRL_STATE)}
    SELECT *, if(feature IN (SELECT feature FROM ftrl_state), 'updated', 'inserted') AS origin FROM ({_FTRL_MODEL})
    UNION ALL
    SELECT feature, w, n, z, 'untouched' FROM ftrl_state ANTI JOIN lessons USING (feature)"""

FTRL_FIT_RESTART = (
    f"{sql.training(sql.run('ftrl', rounds=8), sql.EXAMPLES)} {_FTRL_MODEL}"
)

FTRL_FIT_TEXT_FILES = (
    f"{sql.training(_FTRL_RUN, sql.with_fields(f'({sql.PARSED_LINES})'))} {_FTRL_MODEL}"
)

ADADELTA_RESUME_FROM_EXPORT = f"""
    {sql.training(sql.run("adadelta", rounds=3, **sql.SPARSE_SETTINGS), sql.EXAMPLES, _LATEST_ADADELTA_EXPORT)}
    {_ADADELTA_MODEL}"""

ADADELTA_FIT_PREDICT = f"""{sql.training(_ADADELTA_RUN, sql.EXAMPLES)}
    SELECT row_id, {sql.probability("sum(w)")} AS probability,
        CAST(count(*) FILTER (known) AS INTEGER) AS known_features
    FROM ({sql.join_weights(sql.NEW_ROWS, "final")})
    GROUP BY row_id"""

ADADELTA_FIT_IMPRESSIONS = (
    f"{sql.training(_ADADELTA_RUN, sql.CLICK_EXAMPLES)} {_ADADELTA_MODEL}"
)

_VIEW_FIELDS = (
    "product_id",
    "on_sale",
    "free_shipping",
    "is_member",
    sql.PRICE_BAND,
    "search_term",
)
_VIEWS = f"""
    SELECT impression_id, CAST(clicked AS DOUBLE) AS label,
        [{", ".join(f"CAST({field} AS VARCHAR)" for field in _VIEW_FIELDS)}] AS fields
    FROM impressions"""

ESTIMATOR_FIT_PREDICT = f"""{sql.training(sql.run("ftrl", alpha=1), f"{_VIEWS} WHERE clicked IS NOT NULL")}
    SELECT impression_id, {sql.probability()} AS probability
    FROM ({sql.scored(f"{_VIEWS} WHERE clicked IS NULL", "final", "impression_id")})"""

RETURNED_ITEMS_FIT = f"{sql.training(_FTRL_RUN, _RETURN_EXAMPLES)} {_FTRL_MODEL}"
