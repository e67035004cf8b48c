"""DuckDB SQL queries for the expected results of the model selection jobs."""

from logitloom.jobs import common_sql as sql

_SHARED_CONSTRAINTS = {
    "l1": ">= 0",
    "l2": ">= 0",
    "positive_weight": "> 0",
    "truncation": ">= 0",
    "rounds": "> 0",
}


def _build_sweep_query(optimizer: str, optimizer_constraints: dict[str, str]) -> str:
    """Build a query that lists an optimizer's requested runs and trains those with valid settings."""
    constraints = _SHARED_CONSTRAINTS | optimizer_constraints
    setting_columns = ", ".join(
        f"coalesce({name if name in constraints else 'NULL'}, CAST({default} AS DOUBLE)) AS {name}"
        for name, default in sql.DEFAULT_SETTINGS.items()
    )
    valid_predicate = " AND ".join(
        f"isfinite({name}) AND {name} {constraint}"
        for name, constraint in constraints.items()
    )
    runs_query = f"""
        SELECT *, {valid_predicate} AS valid
        FROM (SELECT setting_id AS run, optimizer, {setting_columns} FROM train_settings WHERE optimizer = '{optimizer}')"""
    return f"""{sql.training(f"SELECT * FROM ({runs_query}) WHERE valid", sql.EXAMPLES)},
        results AS (
            SELECT run, features_kept, mean_loss AS holdout_loss
            FROM ({sql.step_losses(sql.HOLDOUT, "iteration = rounds")})
            WHERE iteration = rounds
        )
        SELECT run AS setting_id, valid, features_kept, holdout_loss FROM ({runs_query}) LEFT JOIN results USING (run)"""


FTRL_SETTINGS_SWEEP = _build_sweep_query("ftrl", {"alpha": "> 0", "beta": "> 0"})

ADADELTA_SETTINGS_SWEEP = _build_sweep_query(
    "adadelta", {"rho": "BETWEEN 0 AND 1", "epsilon": "> 0"}
)

_FOLD = "(row_id % 5 + 5) % 5"

FTRL_CROSS_VALIDATION = f"""
    {sql.training(sql.run("ftrl", "unnest(range(5))"), sql.EXAMPLES, learns_from=f"{_FOLD} <> run")}
    SELECT CAST(run AS INTEGER) AS fold, row_count AS test_rows, features_kept, mean_loss AS test_loss
    FROM ({sql.step_losses(sql.EXAMPLES, f"{_FOLD} = run AND iteration = rounds")})
    WHERE iteration = rounds"""

_BOTH_RUNS = f"{sql.run('ftrl', '1')} UNION ALL {sql.run('adadelta', '2', **sql.SPARSE_SETTINGS)}"

OPTIMIZER_COMPARISON = f"""{sql.training(_BOTH_RUNS, sql.EXAMPLES)}
    SELECT optimizer, iteration, features_kept, mean_loss AS holdout_loss
    FROM ({sql.step_losses(sql.HOLDOUT)})
    WHERE iteration > 0"""

FTRL_FIT_EARLY_STOP = f"""{sql.training(sql.run("ftrl", alpha=1, rounds=30), sql.EXAMPLES)},
    curve AS (
        SELECT iteration, features_kept, mean_loss AS holdout_loss,
            lag(mean_loss, 1, ln(2)) OVER (ORDER BY iteration) - mean_loss AS gain
        FROM ({sql.step_losses(sql.HOLDOUT)})
        WHERE iteration > 0
    )
    SELECT * EXCLUDE (gain) FROM curve
    WHERE iteration <= (SELECT coalesce(min(iteration), 30) FROM curve WHERE gain IS NULL OR gain < 0.002e0)"""

_DATED_EXAMPLES = f"""
    SELECT *, {sql.utc_day("event_time")} AS event_day, dense_rank() OVER (ORDER BY event_day) AS day_number
    FROM ({sql.EXAMPLES})
    WHERE event_time IS NOT NULL"""

FTRL_DAILY_BACKTEST = f"""{sql.incremental_training(sql.run("ftrl", alpha=0.5), _DATED_EXAMPLES, "day_number")}
    SELECT event_day, before.row_count, before.mean_loss, steps.features_kept
    FROM (SELECT DISTINCT event_day, day_number FROM ({_DATED_EXAMPLES}))
    JOIN ({sql.step_losses(_DATED_EXAMPLES, "day_number = iteration + 1")}) AS before
        ON before.iteration = day_number - 1
    JOIN steps ON steps.iteration = day_number"""


def _cross_fields(examples_query: str) -> str:
    """Build a query with one row per example and field pair, with its ``margin`` and nullable cross value ``joint``."""
    return f"""
        SELECT field_a, field_b, label, margin,
            nullif(fields[field_a], '') || ',' || nullif(fields[field_b], '') AS joint
        FROM ({sql.scored(f"SELECT *, fields AS kept FROM ({examples_query})", "ftrl_state", "label, kept AS fields")}), pairs"""


FIELD_CROSS_SEARCH = f"""
    WITH RECURSIVE
    pairs AS (
        SELECT CAST(a.range AS INTEGER) AS field_a, CAST(b.range AS INTEGER) AS field_b
        FROM range(1, 9) AS a JOIN range(1, 9) AS b ON a.range < b.range
    ),
    lessons AS MATERIALIZED (SELECT * FROM ({_cross_fields(sql.EXAMPLES)}) WHERE joint IS NOT NULL),
    states(iteration, field_a, field_b, joint, w, n, z) AS (
        SELECT DISTINCT 0, field_a, field_b, joint, 0e0, 0e0, 0e0 FROM lessons
        UNION ALL
        SELECT iteration + 1, field_a, field_b, joint, if(stays, mean_w, 0), if(stays, mean_n, 0), if(stays, mean_z, 0)
        FROM (
            SELECT iteration, field_a, field_b, joint, avg(-next_z / (11 + 10 * sqrt(next_n))) AS mean_w,
                avg(next_n) AS mean_n, avg(next_z) AS mean_z, abs(mean_w) > 1e-12 AS stays
            FROM (
                SELECT *, {sql.probability("margin + w")} - label AS g, n + g * g AS next_n,
                    z + g - 10 * w * (sqrt(next_n) - sqrt(n)) AS next_z
                FROM states JOIN lessons USING (field_a, field_b, joint)
                WHERE iteration < 5
            )
            GROUP BY iteration, field_a, field_b, joint
        )
    ),
    final AS MATERIALIZED (SELECT * FROM states WHERE iteration = 5 AND w <> 0)
    SELECT field_a, field_b, coalesce(kept, 0) AS crosses_kept, holdout_loss, base_loss
    FROM pairs
    LEFT JOIN (SELECT field_a, field_b, count(*) AS kept FROM final GROUP BY ALL) USING (field_a, field_b)
    LEFT JOIN (
        SELECT field_a, field_b, avg({sql.log_loss("margin + coalesce(w, 0)")}) AS holdout_loss,
            avg({sql.log_loss()}) AS base_loss
        FROM ({_cross_fields(sql.HOLDOUT)}) LEFT JOIN final USING (field_a, field_b, joint)
        GROUP BY ALL
    ) USING (field_a, field_b)"""

MODEL_PROMOTION = f"""{sql.training(sql.run("ftrl", alpha=1, rounds=10), sql.EXAMPLES)},
    champion AS (
        SELECT 'champion' AS model, (SELECT count(*) FROM ftrl_state) AS feature_count,
            avg({sql.log_loss()}) AS holdout_loss
        FROM ({sql.scored(sql.HOLDOUT, "ftrl_state", "label")})
    ),
    challenger AS (
        SELECT 'challenger' AS model, (SELECT count(*) FROM final) AS feature_count,
            avg({sql.log_loss()}) AS holdout_loss,
            coalesce(holdout_loss < (SELECT champion.holdout_loss FROM champion), false) AS published
        FROM ({sql.scored(sql.HOLDOUT, "final", "label")})
    )
    SELECT * FROM challenger
    UNION ALL
    SELECT *, NOT (SELECT published FROM challenger) FROM champion"""
