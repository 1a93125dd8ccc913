"""Document fingerprints for identifying the paragraphs that changed between two versions.

A fingerprint is an invertible Bloom lookup table (IBLT) of a text's paragraph digests. Each digest
is hashed to one cell in each of three subtables. A cell stores the digest count, the XOR of the
digests and the XOR of their checksums. Subtracting two tables cancels all shared paragraphs. A
*pure* cell, left with a single digest, can be decoded directly, and removing that digest from its
other cells exposes more pure cells. If this peeling stalls, it is retried with larger tables.

The implementation uses only built-in column expressions and requires no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    flatten,
    forall,
    lit,
    pmod,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from ratetide.llm.tables import is_blank, let, with_struct_fields

DEFAULT_CELLS = 36

_HASHES = 3
_FIELDS = ("count", "digests", "checks")
_DIFFERENCE_SCHEMA = (
    "struct<removed: array<long>, added: array<long>, complete: boolean, n_cells: int>"
)

# Each retry triples the table size, so this many retries exceed Spark's maximum array length.
_MAX_RETRIES = 20

# Each pass peels all pure cells. A table needing more passes is nearly full and triggers a retry.
_MAX_PASSES = 32


def _make_cell(count: Column, digest_xor: Column, checksum_xor: Column) -> Column:
    values = count, digest_xor, checksum_xor
    return struct(
        *(value.cast("long").alias(name) for name, value in zip(_FIELDS, values))
    )


def _combine_cells(left: Column, right: Column, sign: int) -> Column:
    return _make_cell(
        left["count"] + sign * right["count"],
        left["digests"].bitwiseXOR(right["digests"]),
        left["checks"].bitwiseXOR(right["checks"]),
    )


def _checksum(digest: Column) -> Column:
    return xxhash64(digest)


def _digests_to_cells(digests: Column, count: int = 1) -> Column:
    """Convert each digest to a pure cell."""
    return transform(
        digests, lambda digest: _make_cell(lit(count), digest, _checksum(digest))
    )


def _table(entries: Column, n_cells: Column) -> Column:
    """Build an IBLT from ``entries``. Sorting by cell keeps the cost near linear for long texts."""
    width = (n_cells / _HASHES).cast("long")
    empty_cell = _make_cell(lit(0), lit(0), lit(0))

    # A slot packs the cell index into its high 32 bits and the 1-based entry index into its low 32.
    def assign_slots(entry: Column, index: Column) -> Column:
        cell_indices = (
            subtable * width + pmod(xxhash64(lit(subtable), entry["digests"]), width)
            for subtable in range(_HASHES)
        )
        return array(
            *(shiftleft(cell_index, 32) + index + 1 for cell_index in cell_indices)
        )

    def get_entry_index(slot: Column) -> Column:
        return slot.bitwiseAND(0xFFFFFFFF).cast("int")

    def add_entry(acc: Column, slot: Column) -> Column:
        return _combine_cells(acc, element_at(entries, get_entry_index(slot)), 1)

    def build_cells(slots: Column) -> Column:
        def aggregate_cell(bounds: Column, index: Column) -> Column:
            cell_slots = F.slice(
                slots, bounds[index] + 2, bounds[index + 1] - bounds[index] - 1
            )
            return aggregate(cell_slots, empty_cell, add_entry)

        positions = sequence(lit(0), size(slots) - 1)
        return let(
            F.filter(positions, lambda position: get_entry_index(slots[position]) == 0),
            lambda bounds: transform(
                sequence(lit(0), n_cells - 1),
                lambda index: aggregate_cell(bounds, index),
            ),
        )

    sentinels = sequence(lit(0), shiftleft(n_cells.cast("long"), 32), lit(1 << 32))
    entry_slots = flatten(transform(entries, assign_slots))
    return let(sort_array(concat(sentinels, entry_slots)), build_cells)


def _subtract_tables(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda x, y: _combine_cells(x, y, -1))


def _peel(diff_table: Column) -> Column:
    """Decode an IBLT difference into ``removed``, ``added``, ``complete`` and ``n_cells``."""

    def get_pure_digests(cells: Column, count: int) -> Column:
        def is_pure(cell: Column) -> Column:
            return (cell["count"] == count) & (
                cell["checks"] == _checksum(cell["digests"])
            )

        return array_distinct(F.filter(cells, is_pure)["digests"])

    def build_state(table: Column, decoded: Column) -> Column:
        def with_pure_cells(cells: Column) -> Column:
            pure_cells = concat(
                *(
                    _digests_to_cells(get_pure_digests(cells, count), count)
                    for count in (1, -1)
                )
            )
            return struct(
                cells.alias("cells"), pure_cells.alias("free"), decoded.alias("found")
            )

        return let(table, with_pure_cells)

    def peel_once(state: Column, _: Column) -> Column:
        cells, pure_cells = state["cells"], state["free"]
        remaining = _subtract_tables(cells, _table(pure_cells, size(cells)))
        next_state = build_state(remaining, concat(state["found"], pure_cells))
        return when(size(pure_cells) == 0, state).otherwise(next_state)

    def build_result(state: Column) -> Column:
        cells = state["cells"]
        is_empty = forall(
            cells, lambda cell: (cell["count"] == 0) & (cell["checks"] == 0)
        )
        return struct(
            sort_array(get_pure_digests(state["found"], 1)).alias("removed"),
            sort_array(get_pure_digests(state["found"], -1)).alias("added"),
            is_empty.alias("complete"),
            size(cells).alias("n_cells"),
        )

    initial_state = build_state(
        diff_table, _digests_to_cells(array().cast("array<long>"))
    )
    return aggregate(
        sequence(lit(1), lit(_MAX_PASSES)), initial_state, peel_once, build_result
    )


def _parse_fingerprint(serialized: Column) -> Column:
    def parse_cell(text: Column) -> Column:
        return let(
            split(text, ":"), lambda fields: _make_cell(fields[0], fields[1], fields[2])
        )

    empty_cell = _make_cell(lit(0), lit(0), lit(0))
    return transform(
        split(serialized, ","),
        lambda text: when(text == "", empty_cell).otherwise(parse_cell(text)),
    )


def paragraph_digests(text: Column) -> Column:
    """Return the distinct ``xxhash64`` digests of the non-blank lines in ``text``."""
    lines = split(coalesce(text, lit("")), "\n")
    paragraphs = F.filter(lines, lambda line: ~is_blank(line))
    return array_distinct(transform(paragraphs, lambda paragraph: xxhash64(paragraph)))


def fingerprint(digests: Column, n_cells: int = DEFAULT_CELLS) -> Column:
    """Serialize the IBLT of ``digests`` as comma-separated ``count:digests:checks`` cells."""
    if n_cells <= 0 or n_cells % _HASHES:
        raise ValueError(
            f"the number of cells must be a positive multiple of {_HASHES}"
        )

    def serialize_cell(cell: Column) -> Column:
        fields = concat_ws(":", *(cell[name] for name in _FIELDS))
        return when(cell["count"] == 0, "").otherwise(fields)

    table = let(
        _digests_to_cells(digests), lambda entries: _table(entries, lit(n_cells))
    )
    return array_join(transform(table, serialize_cell), ",")


def difference(old: Column, new: Column) -> Column:
    """Diff two fingerprints of the same size without reading the source texts.

    Returns a struct with the sorted digests ``removed`` from the old version and ``added`` in the
    new one, whether these lists are ``complete``, and the table size ``n_cells``.
    """
    return _peel(_subtract_tables(_parse_fingerprint(old), _parse_fingerprint(new)))


def reconcile(old: Column, new: Column) -> Column:
    """Return the complete ``difference`` of two ``version`` structs, plus their ``likeness``.

    If the fingerprints are too small, larger tables are built from the digests until decoding
    succeeds. ``likeness`` is the Jaccard similarity of the paragraph sets, or 1 if both are empty.
    """

    def try_decode(previous: Column, _: Column) -> Column:
        def get_table(side: Column) -> Column:
            resized = let(
                _digests_to_cells(side["digests"]),
                lambda entries: _table(entries, previous["n_cells"] * 3),
            )
            return when(
                previous.isNull(), _parse_fingerprint(side["fingerprint"])
            ).otherwise(resized)

        decoded = _peel(_subtract_tables(get_table(old), get_table(new)))
        return when(previous["complete"], previous).otherwise(decoded)

    def with_similarity(diff: Column) -> Column:
        n_common = size(old["digests"]) - size(diff["removed"])
        n_union = size(old["digests"]) + size(diff["added"])
        return diff.withField(
            "likeness", coalesce(try_divide(n_common, n_union), lit(1.0))
        )

    initial_diff = lit(None).cast(_DIFFERENCE_SCHEMA)
    return aggregate(
        sequence(lit(0), lit(_MAX_RETRIES)), initial_diff, try_decode, with_similarity
    )


def version(text: Column, n_cells: int = DEFAULT_CELLS) -> Column:
    """Build a struct of the text's ``fingerprint`` and the ``digests`` needed for retries."""
    return let(
        paragraph_digests(text),
        lambda digests: struct(
            fingerprint(digests, n_cells).alias("fingerprint"), digests.alias("digests")
        ),
    )


def compare_versions(
    docs: DataFrame,
    old_col: str = "text",
    new_col: str = "new_text",
    n_cells: int = DEFAULT_CELLS,
) -> DataFrame:
    """Compare text columns ``old_col`` and ``new_col``, adding the fields from ``reconcile``.

    Texts are compared as sets of paragraphs, ignoring order and duplicates. Null, empty and blank
    texts have no paragraphs. Texts are never truncated, and rows are processed independently.
    """
    # Stage the versions under two output column names to avoid collisions with other columns.
    old_version, new_version = (
        version(col(name), n_cells) for name in (old_col, new_col)
    )
    versions = with_struct_fields(
        docs, struct(old_version.alias("removed"), new_version.alias("added"))
    )
    return with_struct_fields(versions, reconcile(col("removed"), col("added")))
