"""Shared DuckDB SQL fragments for the jobs' reference queries.

The queries implement the definitions row by row and share no code or structure with the Spark jobs, so they
serve as an independent check. Each input table must be registered as a view of the same name.
"""

SCORABLE_FILTER = "features IS NOT NULL"
USABLE_FILTER = "features IS NOT NULL AND isfinite(label)"
NUMBER_PATTERN = "'-?[0-9]+([.][0-9]+)?([eE][-+]?[0-9]+)?'"

DEFAULT_SETTINGS = {
    "alpha": 0.1,
    "beta": 1.0,
    "rho": 0.9,
    "epsilon": 1.0,
    "l1": 0.0,
    "l2": 1.0,
    "positive_weight": 1.0,
    "truncation": 0.0,
    "rounds": 5,
}
SPARSE_SETTINGS = {"l1": 0.01, "l2": 0.01, "truncation": 0.2}

FTRL_STATE = "SELECT feature, w, n AS acc1, z AS acc2 FROM ftrl_state"
ADADELTA_STATE = "SELECT feature, w, eg2 AS acc1, edx2 AS acc2 FROM adadelta_state"
EMPTY_STATE = "SELECT '' AS feature, 0e0 AS w, 0e0 AS acc1, 0e0 AS acc2 WHERE false"


def utc_day(timestamp: str) -> str:
    """Build an expression for the UTC date of a timestamp."""
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def probability(margin: str = "margin") -> str:
    """Build an expression for the sigmoid of the margin."""
    return f"(1 / (1 + exp(-({margin}))))"


def log_loss(margin: str = "margin", weight: str = "1") -> str:
    """Build a cross-entropy expression for rows with a ``label`` column."""
    p = probability(margin)
    return f"""
        CASE
            WHEN label > 0 THEN -{weight} * ln(greatest({p}, 1e-20))
            WHEN label <= 0 THEN -ln(greatest(1 - {p}, 1e-20))
        END"""


def number(text: str) -> str:
    """Build an expression that parses a string as a finite double, or yields null if invalid."""
    value = f"TRY_CAST({text} AS DOUBLE)"
    return f"if(regexp_full_match({text}, {NUMBER_PATTERN}) AND isfinite({value}), {value}, NULL)"


def with_fields(table: str, condition: str = USABLE_FILTER) -> str:
    """Filter a table by ``condition`` and split its field string into a ``fields`` array."""
    return f"SELECT * EXCLUDE (features), string_split(features, ',') AS fields FROM {table} WHERE {condition}"


def occurrences(rows_sql: str) -> str:
    """Explode ``fields`` into one row per ``example`` and ``feature``. Slot 0 is the intercept."""
    return f"""
        SELECT * EXCLUDE (value), if(slot = 0, 'bias', slot || '#' || value) AS feature
        FROM (
            SELECT * EXCLUDE (fields), unnest(range(len(fields) + 1)) AS slot, unnest(['bias'] || fields) AS value
            FROM (SELECT *, row_number() OVER () AS example FROM ({rows_sql}))
        )
        WHERE value <> ''"""


def join_weights(rows_sql: str, model_table: str) -> str:
    """Left join feature occurrences to the model, adding a ``known`` flag and the weight ``w`` (0 if unmatched)."""
    return f"""
        SELECT seen.*, model.w IS NOT NULL AS known, coalesce(model.w, 0) AS w
        FROM ({occurrences(rows_sql)}) AS seen LEFT JOIN {model_table} AS model USING (feature)"""


def scored(rows_sql: str, model_table: str, columns: str) -> str:
    """Select one row per example with the given columns and its ``margin``."""
    return f"SELECT example, {columns}, sum(w ORDER BY slot) AS margin FROM ({join_weights(rows_sql, model_table)}) GROUP BY ALL"


def run(optimizer: str, name: str = "0", **settings: float) -> str:
    """Select a single row with the optimizer and hyperparameters of a training ``run``."""
    values = ", ".join(
        f"CAST({value!r} AS DOUBLE) AS {key}"
        for key, value in (DEFAULT_SETTINGS | settings).items()
    )
    return f"SELECT {name} AS run, '{optimizer}' AS optimizer, {values}"


def proposals(joined_sql: str) -> str:
    """Add ``next_w``, ``next1`` and ``next2`` to occurrences joined with run settings and state (``w, acc1, acc2``)."""
    margin = "sum(w) OVER (PARTITION BY run, example)"
    return f"""
        SELECT *,
            if(optimizer = 'ftrl', -sign(z) * greatest(abs(z) - l1, 0) / (l2 + (beta + sqrt(n)) / alpha), w + d)
                AS next_w,
            if(optimizer = 'ftrl', n, eg2) AS next1,
            if(optimizer = 'ftrl', z, rho * acc2 + (1 - rho) * d * d) AS next2
        FROM (
            SELECT *,
                acc1 + g * g AS n,
                acc2 + g - w * (sqrt(n) - sqrt(acc1)) / alpha AS z,
                g + l1 * sign(w) + l2 * w AS h,
                rho * acc1 + (1 - rho) * h * h AS eg2,
                if(optimizer = 'adadelta', -h * sqrt(acc2 + epsilon) / sqrt(eg2 + epsilon), NULL) AS d
            FROM (SELECT *, ({probability(margin)} - label) * if(label > 0, positive_weight, 1) AS g FROM ({joined_sql}))
        )"""


def training(
    runs_sql: str,
    rows_sql: str,
    initial_state: str = EMPTY_STATE,
    learns_from: str = "true",
    turn: str | None = None,
) -> str:
    """Build the recursive ``WITH`` clause that trains every run.

    The ``models`` CTE holds each run's ``feature, w, acc1, acc2`` after each ``iteration``, and ``steps`` holds
    its settings and ``features_kept`` per iteration. Iteration 0 is the initial model. If ``turn`` is given,
    each row is used only in the iteration matching that value, and unseen features retain their state.
    """
    return f"""
        WITH RECURSIVE
        runs AS MATERIALIZED ({runs_sql}),
        lessons AS MATERIALIZED (
            SELECT run, {turn or "NULL"} AS turn, example, label, feature
            FROM ({occurrences(rows_sql)}) JOIN runs ON {learns_from}
        ),
        states(run, iteration, feature, kept, w, acc1, acc2) AS (
            SELECT run, 0, feature, w IS NOT NULL, coalesce(w, 0), coalesce(acc1, 0), coalesce(acc2, 0)
            FROM (SELECT DISTINCT run, feature FROM lessons)
            {"FULL" if turn else "LEFT"} JOIN (SELECT (SELECT min(run) FROM runs) AS run, * FROM ({initial_state}))
                USING (run, feature)
            UNION ALL
            SELECT run, iteration + 1, feature, stays, if(stays, mean_w, 0), if(stays, mean1, 0), if(stays, mean2, 0)
            FROM (
                SELECT run, iteration, feature,
                    if(count(example) = 0, w, avg(next_w)) AS mean_w,
                    if(count(example) = 0, acc1, avg(next1)) AS mean1,
                    if(count(example) = 0, acc2, avg(next2)) AS mean2,
                    if(count(example) = 0, kept, abs(mean_w) > truncation + 1e-12 AND NOT isnan(mean_w)) AS stays
                FROM ({proposals(_STATES_WITH_TRAINING_ROWS)})
                GROUP BY run, iteration, feature, kept, w, acc1, acc2, truncation
            )
        ),
        models AS MATERIALIZED (SELECT * EXCLUDE (kept) FROM states WHERE kept),
        steps AS MATERIALIZED (
            SELECT * REPLACE (coalesce(features_kept, 0) AS features_kept)
            FROM (SELECT *, CAST(unnest(range(CAST(rounds AS INTEGER) + 1)) AS INTEGER) AS iteration FROM runs)
            LEFT JOIN (SELECT run, iteration, count(*) AS features_kept FROM models GROUP BY ALL) USING (run, iteration)
        ),
        final AS (SELECT models.* FROM models JOIN runs USING (run) WHERE iteration = rounds)"""


def incremental_training(
    single_run_sql: str, rows_sql: str, turn: str, initial_state: str = EMPTY_STATE
) -> str:
    """Build the :func:`training` clause with one iteration per batch number in the column named by ``turn``."""
    runs_sql = f"SELECT * REPLACE ((SELECT coalesce(max({turn}), 0) FROM ({rows_sql})) AS rounds) FROM ({single_run_sql})"
    return training(runs_sql, rows_sql, initial_state, turn=turn)


def step_losses(rows_sql: str, eval_condition: str = "true", penalty: str = "0") -> str:
    """Evaluate each step's model, adding ``row_count`` and ``mean_loss`` to ``steps``. Must follow :func:`training`."""
    return f"""
        SELECT * REPLACE (coalesce(row_count, 0) AS row_count)
        FROM steps LEFT JOIN (
            SELECT run, iteration, count(*) AS row_count, avg({log_loss()} + penalty) AS mean_loss
            FROM (
                SELECT run, iteration, example, label,
                    coalesce(sum(w), 0) AS margin, coalesce(sum({penalty}), 0) AS penalty
                FROM ({occurrences(rows_sql)}) JOIN steps ON {eval_condition} LEFT JOIN models USING (run, iteration, feature)
                GROUP BY ALL
            )
            GROUP BY ALL
        ) USING (run, iteration)"""


_STATES_WITH_TRAINING_ROWS = """
    SELECT states.*, runs.* EXCLUDE (run), example, label
    FROM states JOIN runs USING (run)
    LEFT JOIN lessons
        ON lessons.run = states.run AND lessons.feature = states.feature AND coalesce(turn = iteration + 1, true)
    WHERE iteration < rounds"""

EXAMPLES = with_fields("examples")
HOLDOUT = with_fields("holdout_examples")
SCORABLE_EXAMPLES = with_fields("examples", SCORABLE_FILTER)
NEW_ROWS = with_fields(
    "(SELECT DISTINCT row_id, features FROM holdout_examples)", SCORABLE_FILTER
)

PARSED_LINES = f"""
    SELECT line_id, if(problem IS NULL, spelled, NULL) AS label,
        if(problem IS NULL, substr(line, tab + 1), NULL) AS features, problem
    FROM (
        SELECT *, strpos(line, chr(9)) AS tab, {number("split_part(line, chr(9), 1)")} AS spelled,
            CASE WHEN tab = 0 THEN 'no_tab' WHEN spelled IS NULL THEN 'bad_label' END AS problem
        FROM example_lines
    )"""

PARSED_EXPORTS = f"""
    SELECT model_id, feature, optimizer, if(problem IS NULL, v1, NULL) AS w, if(problem IS NULL, v2, NULL) AS acc1,
        if(problem IS NULL, v3, NULL) AS acc2, problem
    FROM (
        SELECT *, {number("parts[1]")} AS v1, {number("parts[2]")} AS v2, {number("parts[3]")} AS v3,
            CASE
                WHEN coalesce(state, '') = '' THEN 'missing'
                WHEN len(parts) <> 3 THEN 'wrong_count'
                WHEN v1 IS NULL OR v2 IS NULL OR v3 IS NULL THEN 'bad_number'
            END AS problem
        FROM (SELECT DISTINCT *, string_split(state, ',') AS parts FROM model_exports)
    )"""

VALID_EXPORTS = (
    f"SELECT * EXCLUDE (problem) FROM ({PARSED_EXPORTS}) WHERE problem IS NULL"
)

PRICE_BAND = "if(NOT isnan(price), len([edge FOR edge IN [5, 10, 20, 50, 100, 200, 500] IF edge <= price]), NULL)"

CLICK_EXAMPLES = f"""
    SELECT impression_id AS row_id, CAST(clicked AS DOUBLE) AS label,
        [
            sku, product_group, brand,
            CAST(CAST(on_sale AS INTEGER) AS VARCHAR),
            CAST(CAST(free_shipping AS INTEGER) AS VARCHAR),
            CAST(CAST(is_member AS INTEGER) AS VARCHAR),
            CAST({PRICE_BAND} AS VARCHAR),
            search_term
        ] AS fields
    FROM impressions LEFT JOIN products USING (product_id)
    WHERE clicked IS NOT NULL"""
