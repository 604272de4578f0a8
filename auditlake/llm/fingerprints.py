"""Subtractable document fingerprints for computing paragraph-level diffs between versions.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011) of a text's
paragraph digests. Each digest is inserted into one cell in each of three rows. A cell stores a count, the
XOR of its digests and the XOR of their checksums. Subtracting two tables cancels their shared digests.
The difference is decoded by *peeling*: recover a digest from a pure cell (one with a single digest),
remove it from its other cells, and repeat until the table is empty. If the difference is too large to
decode, the comparison is retried with wider tables.

A paragraph is a non-blank line. Whitespace is normalized, and paragraph order and duplicates are ignored.
All computation is row-local and uses built-in SQL functions, so there is no shuffle. Tables are sparse
(only non-empty cells are stored), so a wide table costs no more than a narrow one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.operators.columns import with_column_evaluated_once

# Cells per IBLT row. This width almost always decodes 50 differing paragraphs, and never more than 96.
DEFAULT_WIDTH = 32

_ROWS = 3
_GROWTH_FACTOR = 4
_MAX_CELLS = 1 << 31
_PEELING_PASSES = 32

_CELL_FIELDS = ("place", "n", "digest", "checksum")
_DIFF_SCHEMA = (
    "struct<removed: array<bigint>, added: array<bigint>, likeness: double, width: int>"
)


def paragraph_digests(text_col: str) -> Column:
    """Return the distinct 64-bit paragraph digests in order of appearance, or an empty array for null text."""
    return F.expr(
        f"array_distinct(transform({_paragraphs(text_col)}, paragraph -> xxhash64(paragraph)))"
    )


def filter_paragraphs_by_digest(text_col: str, digests_col: str) -> Column:
    """Return the distinct paragraphs whose digests appear in an array column, such as ``added``."""
    return F.expr(
        f"array_distinct(filter({_paragraphs(text_col)}, p -> array_contains({digests_col}, xxhash64(p))))"
    )


def fingerprint(digests_col: str, width: int = DEFAULT_WIDTH) -> Column:
    """Encode paragraph digests as a bounded-length fingerprint string. Equal sets produce equal fingerprints."""
    return F.expr(
        _serialize_table(_sum_cells(_entries(digests_col, 1, str(width))), width)
    )


def subtract_fingerprints(old: str, new: str) -> Column:
    """Diff two columns of stored fingerprints without reading the source texts.

    The result contains the sorted digests ``removed`` from the old text and ``added`` to the new one, the
    ``likeness`` (Jaccard similarity of the paragraph sets; 1 if both are empty) and the ``width`` used.
    It is null if either fingerprint is null, the widths differ, or the difference is too large to decode.
    """
    width, new_width = (f"int(substring_index({name}, ':', 1))" for name in (old, new))
    diff_expr = _let(
        {
            "old_cells": _read(old, 1),
            "new_cells": _read(new, -1),
            "stored_width": width,
        },
        _diff_tables("old_cells", "new_cells", "stored_width"),
    )
    return F.expr(f"if({width} = {new_width}, {diff_expr}, NULL)")


def compare_versions(
    rows: DataFrame, old: str, *new: str, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Fingerprint the given text columns and diff each ``new`` column against ``old``.

    Adds or replaces ``<column>_fingerprint`` for every text column and ``<column>_change`` for each new
    one (see :func:`subtract_fingerprints`). If a difference is too large to decode, the tables are rebuilt
    from the texts, quadrupling the width on each retry, so the change columns are never null.
    """
    digest_cols = {name: f"digests_{uuid.uuid4().hex}" for name in [old, *new]}
    for name, digest_col in digest_cols.items():
        rows = with_column_evaluated_once(
            rows, digest_col, paragraph_digests(_quote_identifier(name))
        )
        rows = with_column_evaluated_once(
            rows, f"{name}_fingerprint", fingerprint(digest_col, width)
        )
    for name in new:
        initial_diff = subtract_fingerprints(
            _quote_identifier(f"{old}_fingerprint"),
            _quote_identifier(f"{name}_fingerprint"),
        )
        fallback_diff = F.expr(
            _diff_with_resize(digest_cols[old], digest_cols[name], width)
        )
        rows = with_column_evaluated_once(
            rows, f"{name}_change", F.coalesce(initial_diff, fallback_diff)
        )
    return rows.drop(*digest_cols.values())


# The helpers below build SQL expressions. Lambda variables shadow columns and outer variables of the
# same name, so each helper evaluates its arguments before binding any name they might reference.


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _let(bindings: dict[str, str], body: str) -> str:
    """Evaluate each expression once, in order, and bind it to a name visible to later bindings and the body."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def _paragraphs(text_col: str) -> str:
    normalized = (
        r"trim(regexp_replace(line, '[ \\t\\x0B\\f\\r]{2,}|[\\t\\x0B\\f\\r]', ' '))"
    )
    return rf"array_remove(transform(split(coalesce({text_col}, ''), '\n'), line -> {normalized}), '')"


def _checksum(digest: str) -> str:
    return f"shiftrightunsigned(xxhash64({digest}, -1), 32)"


def _cell_index(digest: str, row: str, width: str) -> str:
    return f"({row} * bigint({width}) + pmod(xxhash64({digest}, int({row})), {width}))"


def _cell(*values: str) -> str:
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in zip(_CELL_FIELDS, values))
        + ")"
    )


def _entries(digests: str, sign: int, width: str) -> str:
    """Build the cell entries that insert (``sign=1``) or delete (``sign=-1``) the given digests."""
    cells = (
        _cell(_cell_index("d", str(row), width), f"{sign}L", "d", _checksum("d"))
        for row in range(_ROWS)
    )
    return f"flatten(transform({digests}, d -> array({', '.join(cells)})))"


def _sum_cells(cells: str) -> str:
    """Aggregate cells by index (``place``) and return the non-empty ones in index order.

    Integers sort much faster than structs, so each cell's ``place`` and array position are packed into a sort key.
    """
    merged_cell = _cell(
        "a.place", "a.n + b.n", "a.digest ^ b.digest", "a.checksum ^ b.checksum"
    )
    sort_keys = "transform(loose, (c, i) -> shiftleft(c.place, 32) + i)"
    group_tail = "slice(sorted, first + 2, coalesce(get(firsts, run + 1), size(sorted)) - first - 1)"
    return _let(
        {
            "loose": cells,
            "sorted": f"transform(sort_array({sort_keys}), k -> loose[int(k & 4294967295)])",
            "firsts": "array_remove(transform(sorted, (c, i) -> if(c.place = get(sorted, i - 1).place, -1, i)), -1)",
        },
        f"filter(transform(firsts, (first, run) -> aggregate({group_tail}, sorted[first], (a, b) -> {merged_cell})),"
        " c -> c.n != 0 OR c.digest != 0 OR c.checksum != 0)",
    )


def _serialize_table(table: str, width: int) -> str:
    """Serialize a table as ``<width>:<cells>``, with hex-encoded cell fields."""
    fields = ", ".join(f"hex(c.{name})" for name in _CELL_FIELDS)
    return f"concat('{width}:', array_join(transform({table}, c -> concat_ws('-', {fields})), ','))"


def _read(serialized: str, sign: int) -> str:
    index, count, digest, checksum = (
        f"bigint(conv(parts[{i}], 16, -10))" for i in range(len(_CELL_FIELDS))
    )
    cells = f"transform(array_remove(split(substring_index({serialized}, ':', -1), ','), ''), c -> split(c, '-'))"
    return f"transform({cells}, parts -> {_cell(index, f'{sign} * {count}', digest, checksum)})"


def _peel_table(diff_table: str, width: str) -> str:
    """Decode a difference table into ``removed`` and ``added`` digests, or null if it cannot be fully peeled.

    Each pass removes all digests found in pure cells.
    """
    is_pure = (
        f"abs(c.n) = 1 AND c.checksum = {_checksum('c.digest')}"
        f" AND c.place = {_cell_index('c.digest', f'(c.place div {width})', width)}"
    )
    remaining_cells = _sum_cells(
        f"concat(state.cells, {_entries('ours', -1, width)}, {_entries('theirs', 1, width)})"
    )
    peel_step = _let(
        {
            "alone": f"filter(state.cells, c -> {is_pure})",
            "ours": "array_distinct(filter(alone, c -> c.n > 0).digest)",
            "theirs": "array_distinct(filter(alone, c -> c.n < 0).digest)",
        },
        f"if(size(alone) = 0, NULL, named_struct('cells', {remaining_cells},"
        " 'removed', concat(state.removed, ours), 'added', concat(state.added, theirs)))",
    )
    empty_array = "cast(array() AS array<bigint>)"
    initial_state = f"named_struct('cells', {diff_table}, 'removed', {empty_array}, 'added', {empty_array})"
    return (
        f"aggregate(sequence(1, {_PEELING_PASSES}), {initial_state},"
        f" (state, pass) -> if(size(state.cells) > 0, {peel_step}, state),"
        " state -> if(size(state.cells) = 0, state, NULL))"
    )


def _diff_tables(old_cells: str, negated_new_cells: str, width: str) -> str:
    """Diff two tables, returning null if decoding fails. Pass ``old_cells`` and ``width`` as SQL variable names."""
    old_count = f"aggregate({old_cells}.n, 0L, (a, b) -> a + b) div {_ROWS}"
    similarity = "coalesce(try_divide(before - size(found.removed), before + size(found.added)), 1D)"
    return _let(
        {
            "found": _peel_table(
                _sum_cells(f"concat({old_cells}, {negated_new_cells})"), width
            ),
            "before": old_count,
        },
        "if(found IS NULL, NULL, named_struct('removed', sort_array(found.removed),"
        f" 'added', sort_array(found.added), 'likeness', {similarity}, 'width', int({width})))",
    )


def _diff_with_resize(old_digests: str, new_digests: str, width: int) -> str:
    """Diff two digest sets, retrying with progressively wider tables until decoding succeeds."""
    widths = [
        str(width * _GROWTH_FACTOR**step)
        for step in range(1, 16)
        if width * _GROWTH_FACTOR**step * _ROWS < _MAX_CELLS
    ]
    diff_expr = _let(
        {"old_cells": _entries(old_digests, 1, "wider")},
        _diff_tables("old_cells", _entries(new_digests, -1, "wider"), "wider"),
    )
    return (
        f"aggregate(array({', '.join(widths)}), cast(NULL AS {_DIFF_SCHEMA}),"
        f" (change, wider) -> coalesce(change, {diff_expr}),"
        " change -> coalesce(change, raise_error('no table is wide enough for the difference of two texts')))"
    )
