"""Small input tables covering edge cases. All text, including the malformed text, is synthetic."""

import random
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from logitloom.sources.tables import SCHEMAS

_SCHEMAS = {
    **SCHEMAS,
    "lineitem": "l_partkey bigint, l_quantity double, l_discount double, l_returnflag string, l_linestatus string",
    "part": "p_partkey bigint, p_type string, p_brand string",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}

START_TIME = datetime(2025, 3, 3, 23, 30, tzinfo=UTC)

# Values that differ only in case, whitespace or Unicode normalization form, or that could be mistaken for syntax.
EDGE_CASE_VALUES = [
    "a",
    "A",
    " a",
    " ",
    "caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "cafe\N{COMBINING ACUTE ACCENT}",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH LATIN SMALL LETTER Z}",
    "\N{BYTE ORDER MARK}a",
    "bias",
    "NULL",
    "a#b",
    'say "hi"',
    "tab\there",
    "back\\slash",
    "%0A",
    "x" * 12_000,
]
LINE_BREAKING_VALUES = ["two\nlines", "carriage\rreturn"]

MALFORMED_STATES = [
    None,
    "",
    "1,2",
    "1,2,3,4",
    "1, 2,3",
    "[1,2,3",
    "NaN,1,1",
    "1,Infinity,1",
    "1e999,1,1",
    "1,2,3\n",
    "1,,3",
]


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in _SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    columns = [column.split() for column in _SCHEMAS[table_name].split(",")]
    arrays = {
        name: pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
        for i, (name, dtype) in enumerate(columns)
    }
    pq.write_table(pa.table(arrays), path)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read all rows of a table without using Spark."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build all tables with nulls, non-finite numbers, edge-case text, ties and skew (one row is 1/3 of each log)."""
    rng = random.Random(7)
    return {
        "examples": _make_examples(rng, range(-20, 160)),
        "holdout_examples": _make_examples(rng, range(1000, 1060)),
        "named_examples": _make_named_examples(rng),
        "example_lines": _make_lines(rng),
        "impressions": _make_impressions(rng),
        "products": _make_products(rng),
        "ftrl_state": _state(rng, lowest_accumulator=-3),
        "adadelta_state": _state(rng, lowest_accumulator=0),
        "model_exports": _make_exports(rng),
        "train_settings": _make_settings(),
        "lineitem": _make_order_lines(rng),
        "part": [(1, "BIG, RED", "one"), (2, "", None), (3, None, "one")],
    }


def _with_skewed_duplicates(rows: list[tuple], hot_row: tuple) -> list[tuple]:
    return rows + rows[::9] + [hot_row] * (len(rows) * 5 // 9)


def _random_label(rng: random.Random) -> float | None:
    return rng.choice([0.0] * 14 + [1.0] * 8 + [-1.0, 0.5, 2.0, nan, inf, -inf, None])


def _random_field_string(rng: random.Random, terms: list[str]) -> str:
    sku = rng.choice(["", *EDGE_CASE_VALUES[:8]])
    fields = [sku, *(rng.choice(["0", "1", ""]) for _ in range(6)), rng.choice(terms)]
    return ",".join(
        rng.choice([fields] * 12 + [[""], [""] * 8, fields[:6], fields * 4])
    )


def _make_examples(rng: random.Random, ids: range) -> list[tuple]:
    rows = []
    for row_id in ids:
        impression_time = START_TIME + timedelta(minutes=rng.randrange(0, 30 * 60, 15))
        features = (
            None
            if rng.random() < 0.05
            else _random_field_string(rng, EDGE_CASE_VALUES + LINE_BREAKING_VALUES)
        )
        visitor_id = rng.choice([1, 1, 1, 2, 3, -4, None])
        placement = rng.choice(["home", "Home", "", "a/b=c", "y" * 300, None])
        arrival_time = impression_time + timedelta(hours=rng.choice([0, 0, 0, -1, 12]))
        label = _random_label(rng)
        event_time = rng.choice([impression_time] * 9 + [None])
        rows.append(
            (row_id, label, features, visitor_id, placement, event_time, arrival_time)
        )
    return _with_skewed_duplicates(
        rows, (ids.stop, 0.0, "a,1,0,1,0,1,0,hot", 1, "home", START_TIME, START_TIME)
    )


def _make_named_examples(rng: random.Random) -> list[tuple]:
    rows = [(-1, 1.0, None), (-2, 1.0, ""), (-3, 0.0, ",,")]
    for row_id in range(400):
        extra_feature = rng.choice(["1#a", "First#v1", " two#c1", "", "bias"])
        feature_names = [
            f"first#v{row_id}",
            f"two#c{row_id % 50}",
            "1#a",
            extra_feature,
        ]
        rows.append((row_id, _random_label(rng), ",".join(feature_names)))
    return _with_skewed_duplicates(rows, (400, 0.0, "first#hot,two#c1,bias"))


def _make_lines(rng: random.Random) -> list[tuple]:
    labels = [
        "0",
        "1",
        "0.0",
        "1.0E0",
        "-1",
        "NaN",
        "1e999",
        "yes",
        "1d",
        "1,0",
        " 1",
        "1 ",
        "+1",
        ".5",
        "1.",
        "",
    ]
    lines = [
        "\N{BYTE ORDER MARK}1\ta",
        "",
        "label\tfeatures",
        "1",
        "1\t",
        "1\ta\tb",
        "\N{ARABIC-INDIC DIGIT ONE}\ta",
    ]
    lines += [
        f"{rng.choice(labels[:2] * 9 + labels)}\t{_random_field_string(rng, EDGE_CASE_VALUES)}"
        for _ in range(120)
    ]
    return [
        (line_id, f"day {line_id % 3}/part.txt", line)
        for line_id, line in enumerate(lines + ["0\ta,1"] * 60)
    ]


def _make_impressions(rng: random.Random) -> list[tuple]:
    rows = []
    for key in range(200):
        flags = [rng.choice([True, False, None]) for _ in range(4)]
        typical_prices = [rng.uniform(1, 600) for _ in range(9)]
        price = rng.choice(
            [None, nan, inf, -inf, 0.0, -3.0, 5.0, 500.0, 1e300, *typical_prices]
        )
        term = rng.choice([None, "", ",", "red, large", *EDGE_CASE_VALUES])
        rows.append(
            (
                key,
                START_TIME,
                1,
                rng.choice([1, 1, 1, 0, 2, 3, 99, None]),
                *flags[:3],
                price,
                term,
                flags[3],
            )
        )
    return _with_skewed_duplicates(
        rows, (200, None, None, 1, True, False, None, 20.0, None, False)
    )


def _make_products(rng: random.Random) -> list[tuple]:
    return [
        (key, f"sku{key}", rng.choice(["g", "", None]), rng.choice(["b", "b,c", None]))
        for key in range(4)
    ]


def _random_features(rng: random.Random) -> list[str]:
    texts = [
        f"{position}#{value}"
        for position in (1, 8)
        for value in EDGE_CASE_VALUES + LINE_BREAKING_VALUES
    ]
    flags = [f"{position}#{value}" for position in range(2, 8) for value in (0, 1)]
    stale_features = ["", "#", "no mark", "\N{BYTE ORDER MARK}x", "first#v1", "two#c2"]
    return [
        "bias",
        *(feature for feature in texts + flags + stale_features if rng.random() < 0.8),
    ]


def _state(rng: random.Random, lowest_accumulator: float) -> list[tuple]:
    rows = []
    for feature in _random_features(rng):
        is_edge_case = feature[:2] == "8#" and rng.random() < 0.5
        weight = (
            rng.choice([0.0, 0.2, -0.2, 80.0, -800.0, 3.1e-9])
            if is_edge_case
            else rng.uniform(-1, 1)
        )
        rows.append(
            (feature, weight, rng.uniform(0, 3), rng.uniform(lowest_accumulator, 3))
        )
    return rows


def _make_exports(rng: random.Random) -> list[tuple]:
    rows = [(0, "adadelta", "bias", "all of this model is damaged")]
    for model_id, optimizer in (
        (1, "ftrl"),
        (2, "adadelta"),
        (5, "ftrl"),
        (8, "adadelta"),
        (9, "ftrl"),
    ):
        for feature, *values in _state(rng, lowest_accumulator=0):
            state = (
                rng.choice(MALFORMED_STATES)
                if rng.random() < 0.2
                else ",".join(map(repr, values))
            )
            rows.append((model_id, optimizer, feature, state))
    return _with_skewed_duplicates(rows, (9, "ftrl", "8#hot", "-2.5E-1,1,0"))


def _make_settings() -> list[tuple]:
    names = (
        "alpha",
        "beta",
        "rho",
        "epsilon",
        "l1",
        "l2",
        "positive_weight",
        "truncation",
        "rounds",
    )
    configs = [
        ("ftrl", {"alpha": 0.5, "rho": 7.0, "rounds": 2}),
        ("ftrl", {"l1": 9.0, "l2": 0.0, "positive_weight": 3.0, "rounds": 1}),
        ("ftrl", {"beta": nan}),
        ("ftrl", {"l2": inf}),
        ("adadelta", {"rho": 1.0, "alpha": -1.0, "truncation": 0.05, "rounds": 2}),
        ("adadelta", {"rho": 0.0, "rounds": 2}),
        ("adadelta", {"epsilon": 0.0, "rounds": -1}),
        ("FTRL", {}),
    ]
    return [
        (key, optimizer, *(params.get(name) for name in names))
        for key, (optimizer, params) in enumerate(configs)
    ]


def _make_order_lines(rng: random.Random) -> list[tuple]:
    column_values = (
        [1, 1, 1, 2, 3, 99, None],
        [25.0, 26.0, nan, None],
        [0.0, 0.055, 0.06, nan, None],
        ["R", "r", "A", "", None],
        ["F", "O", "", None],
    )
    return [tuple(map(rng.choice, column_values)) for _ in range(300)]
