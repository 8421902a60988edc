"""Document fingerprints for diffing versions: invertible Bloom lookup tables (IBLTs) of paragraphs.

Each paragraph digest is added to one cell in each of three rows. A cell holds a count, the XOR of
its digests and the XOR of their checksums. Subtracting the sketches of two versions cancels their
shared paragraphs, regardless of document length. A digest can be recovered from a *pure* cell, one
that holds only that digest, and removing it can make other cells pure; this is *peeling*. If too
many paragraphs differ, peeling stalls and the comparison is retried with wider sketches.

A sketch is stored as a sparse array of non-empty cells. Everything is implemented as per-row
column expressions that run in the JVM without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.corpus import WHITESPACE, let, unwrap_rows, wrap_rows

SKETCH_ROWS = 3
# Cells per row. Three rows of 32 almost always recover up to 50 differing paragraphs.
SKETCH_WIDTH = 32

_WIDTH_GROWTH_FACTOR = 4
_MAX_WIDTH = 2**40
_CHANGES_TYPE = "array<struct<digest: bigint, sign: int>>"


def paragraph_digests(text: Column | str) -> Column:
    """Return the distinct 64-bit digests of a text's trimmed, non-blank lines."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    trimmed = F.transform(lines, lambda line: F.btrim(line, F.lit(WHITESPACE)))
    paragraphs = F.array_remove(trimmed, "")
    return F.array_distinct(
        F.transform(paragraphs, lambda paragraph: F.xxhash64(paragraph))
    )


def build_sketch(digests: Column, width: Column | int = SKETCH_WIDTH) -> Column:
    """Build a sketch of at most `SKETCH_ROWS * width` cells from an array of distinct digests."""
    return _sum_contributions(
        F.flatten(
            F.transform(digests, lambda x: _cell_contributions(x, F.lit(1), width))
        )
    )


def serialise_sketch(sketch: Column) -> Column:
    """Serialise a sketch as text, with each cell's index, count, digests and checksums in hex."""
    fields = ("cell", "count", "digests", "checks")
    cells = F.transform(
        sketch, lambda cell: F.concat_ws(":", *(F.hex(cell[n]) for n in fields))
    )
    return F.array_join(cells, ",")


def sketch_difference(
    old: Column, new: Column, width: Column | int = SKETCH_WIDTH
) -> Column:
    """Return the `changes` between two equal-width sketches and whether peeling was `complete`.

    Each change has a `digest` and a `sign`: 1 if only in the new sketch, -1 if only in the old.
    """

    def peel(state: Column) -> Column:
        def remove_decoded(decoded: Column) -> Column:
            removals = F.transform(
                decoded, lambda x: _cell_contributions(x.digest, -x.sign, width)
            )
            cells = _sum_contributions(F.concat(state.cells, F.flatten(removals)))
            return _peeling_state(
                cells, F.concat(state.changes, decoded), F.size(decoded) > 0
            )

        pure_cells = F.filter(state.cells, _is_pure_cell)
        decoded = F.transform(
            pure_cells, lambda cell: F.struct(cell.digests, cell["count"])
        ).cast(_CHANGES_TYPE)
        return let(F.array_distinct(decoded), remove_decoded)

    def peel_all(cells: Column) -> Column:
        # Each pass that makes progress permanently empties a cell, so one pass per cell is enough.
        return F.aggregate(
            cells,
            _peeling_state(cells, F.array().cast(_CHANGES_TYPE), F.lit(True)),
            lambda state, _: F.when(state.moving, peel(state)).otherwise(state),
            lambda state: F.struct(
                state.changes.alias("changes"),
                (F.size(state.cells) == 0).alias("complete"),
            ),
        )

    negated = F.transform(old, lambda cell: cell.withField("count", -cell["count"]))
    return let(_sum_contributions(F.concat(new, negated)), peel_all)


def compare_versions(
    docs: DataFrame, old_col: str, *new_cols: str, width: int = SKETCH_WIDTH
) -> DataFrame:
    """Fingerprint the given text columns and diff each of `new_cols` against `old_col`.

    Adds `<column>_fingerprint` for all of them. Each of `new_cols` also gets `<column>_change`,
    with the `added` and `removed` paragraph digests, the sketch `width` that decoded them, and
    `likeness`, the Jaccard similarity of the two paragraph sets.

    Null is treated as empty, and two empty texts have similarity 1. Paragraph order and duplicates
    are ignored. Rows are processed independently, and other columns pass through unless their
    names collide with an output column.
    """
    text_cols = (old_col, *new_cols)
    digests = F.array(*map(paragraph_digests, text_cols))
    rows = wrap_rows(docs, digests=digests).select(
        "row",
        F.transform(
            "digests",
            lambda x: F.struct(
                x.alias("digests"), build_sketch(x, width).alias("table")
            ),
        ).alias("versions"),
    )
    versions = F.col("versions")
    old_version = versions[0]
    new_versions = F.slice(versions, 2, len(new_cols))
    rows = rows.withColumn(
        "changes", F.transform(new_versions, lambda x: _change(old_version, x, width))
    )
    return unwrap_rows(
        rows,
        **{
            f"{name}_fingerprint": versions[i].table for i, name in enumerate(text_cols)
        },
        **{f"{name}_change": F.col("changes")[i] for i, name in enumerate(new_cols)},
    )


def _change(old: Column, new: Column, width: int) -> Column:
    """Diff two fingerprints, retrying with wider sketches until peeling completes."""

    def try_decode(trial_width: Column) -> Column:
        sketches = (
            F.when(trial_width == width, version.table).otherwise(
                build_sketch(version.digests, trial_width)
            )
            for version in (old, new)
        )
        return F.struct(
            trial_width.alias("width"),
            sketch_difference(*sketches, trial_width).alias("difference"),
        )

    def summarise_diff(result: Column) -> Column:
        added, removed = (
            F.sort_array(
                F.filter(result.difference.changes, lambda x: x.sign == sign).digest
            )
            for sign in (1, -1)
        )
        old_count = (
            F.aggregate(old.table["count"], F.lit(0), lambda acc, x: acc + x)
            / SKETCH_ROWS
        )
        similarity = F.try_divide(
            old_count - F.size(removed), old_count + F.size(added)
        )
        return F.struct(
            added.alias("added"),
            removed.alias("removed"),
            result.width.alias("width"),
            F.coalesce(similarity, F.lit(1.0)).alias("likeness"),
        )

    widths = [width]
    while widths[-1] < _MAX_WIDTH:
        widths.append(widths[-1] * _WIDTH_GROWTH_FACTOR)
    result_type = f"struct<width: bigint, difference: struct<changes: {_CHANGES_TYPE}, complete: boolean>>"
    return F.aggregate(
        F.lit(widths).cast("array<bigint>"),
        F.lit(None).cast(result_type),
        lambda acc, x: F.when(acc.difference.complete, acc).otherwise(try_decode(x)),
        summarise_diff,
    )


def _cell_struct(
    index: Column, count: Column, digests: Column, checksums: Column
) -> Column:
    fields = {"cell": index, "count": count, "digests": digests, "checks": checksums}
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _cell_contributions(digest: Column, sign: Column, width: Column | int) -> Column:
    """Return the cell updates, one per sketch row, for inserting or removing a digest."""
    width = F.lit(width).cast("bigint")
    indices = (
        row * width + F.pmod(F.xxhash64(digest, F.lit(row)), width)
        for row in range(SKETCH_ROWS)
    )
    return F.array(
        *(_cell_struct(index, sign, digest, F.xxhash64(digest)) for index in indices)
    )


def _is_pure_cell(cell: Column) -> Column:
    return (F.abs(cell["count"]) == 1) & (cell.checks == F.xxhash64(cell.digests))


def _sum_contributions(contributions: Column) -> Column:
    """Aggregate contributions by cell into a sketch. Sorting keeps this fast for long texts."""

    def merge_cells(acc: Column, update: Column) -> Column:
        xor_sums = (
            acc[name].bitwiseXOR(update[name]) for name in ("digests", "checks")
        )
        return _cell_struct(acc.cell, acc["count"] + update["count"], *xor_sums)

    def reduce_by_cell(updates: Column) -> Column:
        def is_run_boundary(i: Column) -> Column:
            return ~F.get(updates, i).cell.eqNullSafe(F.get(updates, i - 1).cell)

        def merge_runs(bounds: Column) -> Column:
            def merge_run(end: Column, run: Column) -> Column:
                tail = F.slice(updates, bounds[run] + 2, end - bounds[run] - 1)
                return F.aggregate(tail, updates[bounds[run]], merge_cells)

            return F.transform(F.slice(bounds, 2, F.size(bounds)), merge_run)

        return let(
            F.filter(F.sequence(F.lit(0), F.size(updates)), is_run_boundary), merge_runs
        )

    cells = let(F.sort_array(contributions), reduce_by_cell)
    return F.filter(cells, lambda cell: (cell["count"] != 0) | (cell.checks != 0))


def _peeling_state(cells: Column, changes: Column, made_progress: Column) -> Column:
    return F.struct(
        cells.alias("cells"), changes.alias("changes"), made_progress.alias("moving")
    )
