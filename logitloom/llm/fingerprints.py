"""Fingerprints for paragraph-level diffs between two versions of a text.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher 2011; Eppstein et al. 2011) of
the text's paragraph digests. Each digest hashes to one cell in each of three rows of ``width`` cells; a cell
holds a count, the XOR of its digests and the XOR of their checksums. Subtracting two tables cancels the shared
paragraphs, however many there are. A *pure* cell holds a single digest, which can be decoded and removed to expose
more pure cells. If this *peeling* stalls, the comparison is retried with wider tables.

A paragraph is a line trimmed of surrounding whitespace. Blank lines, duplicates and paragraph order are ignored.
All logic uses built-in per-row expressions, so there is no shuffle, and n paragraphs cost about O(n log n).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logitloom.functions.arrays import nested_literal, bind_once
from logitloom.llm.columns import null_to_empty
from logitloom.llm.frames import require, unnest_columns, nest_columns

# Three rows of eight cells are usually enough to decode a dozen differing paragraphs.
DEFAULT_WIDTH = 8

_SKETCH_DEPTH = 3
_WIDTH_GROWTH_FACTOR = 4
_MAX_WIDTH = 2**40

# A lightly loaded table peels in a few rounds. Exceeding this limit counts as a decoding failure.
_MAX_PEEL_ROUNDS = 24

_CELL_FIELDS = ("cell", "count", "digests", "checks")
_CELLS_SCHEMA = "array<struct<cell:bigint,count:bigint,digests:bigint,checks:bigint>>"
_PEEL_STATE_SCHEMA = f"struct<cells:{_CELLS_SCHEMA},removed:array<bigint>,added:array<bigint>,moving:boolean>"
_DIFF_SCHEMA = (
    "struct<removed:array<bigint>,added:array<bigint>,likeness:double,width:bigint>"
)


def compare_versions(
    df: DataFrame,
    versions: Sequence[str],
    *,
    text: str = "text",
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Fingerprint each row's text and compare it with the other versions in the same row.

    Adds ``fingerprint`` and, for each column ``v`` in ``versions``, ``v_fingerprint`` and ``v_change``. The change
    struct holds the sorted digests of the ``removed`` and ``added`` paragraphs, the ``likeness`` (Jaccard similarity
    of the paragraph sets) and the ``width`` at which peeling succeeded.

    Null text is treated as empty, and two texts without paragraphs have similarity 1. Texts are never truncated.
    Returns one row per input row, so duplicates are preserved and empty input gives empty output. Other columns pass
    through unchanged, including nulls; any with the same name as a result column is replaced.
    """
    require(0 < width <= _MAX_WIDTH, f"width must be from 1 to {_MAX_WIDTH}")
    version_digests = {
        f"digests_{index}": paragraph_digests(F.col(name))
        for index, name in enumerate(versions)
    }
    results = {"fingerprint": _serialize_fingerprint(F.col("digests"), width)}
    for name, digest_column in zip(versions, version_digests, strict=True):
        results[f"{name}_fingerprint"] = _serialize_fingerprint(
            F.col(digest_column), width
        )
        results[f"{name}_change"] = _diff_with_retries(
            F.col("digests"), F.col(digest_column), width
        )
    return unnest_columns(
        nest_columns(
            df, digests=paragraph_digests(F.col(text)), **version_digests
        ).withColumns(results),
        *results,
    )


def paragraph_digests(text: Column) -> Column:
    """Return the distinct ``xxhash64`` values of a text's paragraphs."""
    lines = F.transform(
        F.split(null_to_empty(text), "\n"), lambda line: F.btrim(line, F.lit(" \t\r"))
    )
    return F.array_distinct(
        F.transform(F.array_remove(lines, ""), lambda paragraph: F.xxhash64(paragraph))
    )


def fingerprint(text: Column, width: int = DEFAULT_WIDTH) -> Column:
    """Return a text's IBLT serialized as a string: the width, then the non-empty cells in hexadecimal."""
    return _serialize_fingerprint(paragraph_digests(text), width)


def diff_fingerprints(old: Column, new: Column) -> Column:
    """Compute the diff between two serialized fingerprints without the original texts.

    Returns null if either is null, their widths differ, or the diff is too large to decode at that width.
    """
    old_width, new_width = (
        F.substring_index(serialized, ":", 1).cast("long") for serialized in (old, new)
    )
    return F.when(
        old_width == new_width,
        bind_once(
            old_width,
            lambda width: _change(
                _parse_fingerprint(old), _parse_fingerprint(new), width
            ),
        ),
    )


def _diff_with_retries(old: Column, new: Column, width: int) -> Column:
    widths = [width]
    while widths[-1] < _MAX_WIDTH:
        widths.append(widths[-1] * _WIDTH_GROWTH_FACTOR)

    def diff_digests(digests: Column) -> Column:
        def try_width(acc: Column, trial_width: Column) -> Column:
            return F.coalesce(
                acc,
                _change(
                    _table(digests[0], trial_width),
                    _table(digests[1], trial_width),
                    trial_width,
                ),
            )

        return F.aggregate(
            nested_literal(widths, "array<bigint>"),
            F.lit(None).cast(_DIFF_SCHEMA),
            try_width,
        )

    return bind_once(F.array(old, new), diff_digests)


def _change(old: Column, new: Column, width: Column) -> Column:
    """Subtract two IBLTs and decode the difference. Return null if any cells remain after peeling."""
    negated = F.transform(
        new,
        lambda cell: _make_cell(
            cell["cell"], -cell["count"], cell["digests"], cell["checks"]
        ),
    )

    def build_diff(cells: Column, peeled: Column) -> Column:
        num_paragraphs = (
            F.aggregate(cells, F.lit(0.0), lambda acc, cell: acc + cell["count"])
            / _SKETCH_DEPTH
        )
        similarity = F.try_divide(
            num_paragraphs - F.size(peeled["removed"]),
            num_paragraphs + F.size(peeled["added"]),
        )
        fields = (
            F.sort_array(peeled["removed"]),
            F.sort_array(peeled["added"]),
            F.coalesce(similarity, F.lit(1.0)),
        )
        return F.when(
            F.size(peeled["cells"]) == 0, F.struct(*fields, width).cast(_DIFF_SCHEMA)
        )

    def subtract_and_decode(cells: Column) -> Column:
        return bind_once(
            _peel_cells(_sum_by_cell(F.concat(cells, negated)), width),
            lambda peeled: build_diff(cells, peeled),
        )

    return bind_once(old, subtract_and_decode)


def _peel_cells(cells: Column, width: Column) -> Column:
    """Iteratively decode the digests in pure cells and remove each from every cell it hashes to."""

    def find_pure_digests(state: Column, sign: int) -> Column:
        pure_cells = F.filter(
            state["cells"],
            lambda c: (c["count"] == sign) & (c["checks"] == _checksum(c["digests"])),
        )
        return F.array_distinct(pure_cells["digests"])

    def remove_digests(state: Column, removed: Column, added: Column) -> Column:
        remaining = _sum_by_cell(
            F.concat(
                state["cells"],
                _build_cell_entries(removed, -1, width),
                _build_cell_entries(added, 1, width),
            )
        )
        return F.struct(
            remaining.alias("cells"),
            F.concat(state["removed"], removed).alias("removed"),
            F.concat(state["added"], added).alias("added"),
            (F.size(removed) + F.size(added) > 0).alias("moving"),
        )

    def peel_once(state: Column, _: Column) -> Column:
        next_state = bind_once(
            F.array(find_pure_digests(state, 1), find_pure_digests(state, -1)),
            lambda decoded: remove_digests(state, decoded[0], decoded[1]),
        )
        return F.when(state["moving"], next_state).otherwise(state)

    initial_state = F.struct(cells, F.array(), F.array(), F.lit(True)).cast(
        _PEEL_STATE_SCHEMA
    )
    return F.aggregate(
        F.array_repeat(F.lit(0), _MAX_PEEL_ROUNDS), initial_state, peel_once
    )


def _table(digests: Column, width: Column) -> Column:
    """Build a sparse IBLT as a sorted array of non-empty cells, so a wide table costs no more than a narrow one."""
    return _sum_by_cell(_build_cell_entries(digests, 1, width))


def _build_cell_entries(digests: Column, sign: int, width: Column) -> Column:
    def build_entries(digest: Column) -> Column:
        cell_ids = (
            width * row + F.pmod(F.xxhash64(digest, width + row), width)
            for row in range(_SKETCH_DEPTH)
        )
        return F.array(
            *(
                _make_cell(cell_id, F.lit(sign).cast("long"), digest, _checksum(digest))
                for cell_id in cell_ids
            )
        )

    return F.flatten(F.transform(digests, build_entries))


def _sum_by_cell(entries: Column) -> Column:
    """Aggregate entries by cell and drop cells that cancel to zero."""

    def merge_entry(acc: Column, entry: Column) -> Column:
        digests, checksums = (
            acc[name].bitwiseXOR(entry[name]) for name in ("digests", "checks")
        )
        return _make_cell(
            acc["cell"], acc["count"] + entry["count"], digests, checksums
        )

    def sum_runs(sorted_entries: Column) -> Column:
        def get_run_end(entry: Column, index: Column) -> Column:
            return F.when(
                ~entry["cell"].eqNullSafe(F.get(sorted_entries, index + 1)["cell"]),
                index + 1,
            )

        def sum_run(start: Column, end: Column) -> Column:
            return F.aggregate(
                F.slice(sorted_entries, start + 1, end - start - 1),
                sorted_entries[end - 1],
                merge_entry,
            )

        return bind_once(
            F.array_compact(F.transform(sorted_entries, get_run_end)),
            lambda ends: F.transform(
                ends,
                lambda end, i: sum_run(F.coalesce(F.get(ends, i - 1), F.lit(0)), end),
            ),
        )

    cells = bind_once(F.sort_array(entries), sum_runs)
    return F.filter(
        cells,
        lambda cell: (cell["count"] != 0)
        | (cell["digests"] != 0)
        | (cell["checks"] != 0),
    )


def _make_cell(*values: Column) -> Column:
    return F.struct(
        *(value.alias(name) for name, value in zip(_CELL_FIELDS, values, strict=True))
    )


def _checksum(digest: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(digest), 32)


def _serialize_fingerprint(digests: Column, width: int) -> Column:
    table = _table(digests, F.lit(width).cast("long"))
    cells = F.transform(
        table,
        lambda cell: F.concat_ws(".", *(F.hex(cell[name]) for name in _CELL_FIELDS)),
    )
    return F.concat(F.lit(f"{width}:"), F.array_join(cells, ","))


def _parse_fingerprint(serialized: Column) -> Column:
    def parse_cell(parts: Column) -> Column:
        return _make_cell(
            *(
                F.conv(parts[index], 16, -10).cast("long")
                for index in range(len(_CELL_FIELDS))
            )
        )

    cells = F.array_remove(F.split(F.substring_index(serialized, ":", -1), ","), "")
    return F.transform(cells, lambda cell: bind_once(F.split(cell, r"\."), parse_cell))
