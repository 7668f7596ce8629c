"""Per-task verification for the Jaccard join: find all links between two slabs without emitting a row per pair."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

LINK_SCHEMA = "set_id binary, leader binary, n_links bigint"
# Maximum number of cells of the set-by-shingle incidence matrix to multiply at a time.
MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class _Slab:
    set_ids: pa.Array
    copies: np.ndarray
    sizes: np.ndarray
    matches: np.ndarray
    shingles: list[np.ndarray]
    prefixes: list[np.ndarray]


def link_tiles(
    batches: Iterator[pa.RecordBatch], *, min_percent: int
) -> Iterator[pa.RecordBatch]:
    """Compare each ``left`` slab with its ``right`` slab, or with itself if ``right`` is null.

    Yields one row per linked set in each tile, with the representative (``leader``) of its connected component within
    the tile and the number of documents it links to.
    """
    for batch in batches:
        summaries = []
        for left, right in zip(batch["left"], batch["right"]):
            left = _read_slab(left.values)
            right = _read_slab(right.values) if right.is_valid else left
            rows, columns = _links(left, right, min_percent)
            if len(rows):
                summaries.append(_summarise_links(left, right, rows, columns))
        if summaries:
            yield pa.concat_batches(summaries)


def _read_slab(members: pa.StructArray) -> _Slab:
    copies, sizes, matches, prefix_lengths = (
        members.field(name).to_numpy()
        for name in ("copies", "n_shingles", "matches", "prefix_length")
    )
    shingles = list(members.field("shared").to_numpy(zero_copy_only=False))
    prefixes = [shared[:length] for shared, length in zip(shingles, prefix_lengths)]
    return _Slab(members.field("set_id"), copies, sizes, matches, shingles, prefixes)


def _links(
    left: _Slab, right: _Slab, min_percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Apply the size and prefix filters, then return the indices of the pairs that meet the Jaccard threshold."""
    smaller = np.minimum.outer(left.sizes, right.sizes)
    larger = np.maximum.outer(left.sizes, right.sizes)
    candidates = _count_overlaps(left.prefixes, right.prefixes) >= np.minimum.outer(
        left.matches, right.matches
    )
    candidates &= 100 * smaller >= min_percent * larger
    if left is right:
        candidates = np.triu(candidates, 1)
    rows = np.flatnonzero(candidates.any(axis=1))
    columns = np.flatnonzero(candidates.any(axis=0))
    if len(rows) == 0:
        return rows, columns
    overlap = _count_overlaps(
        [left.shingles[row] for row in rows],
        [right.shingles[column] for column in columns],
    )
    union = np.add.outer(left.sizes[rows], right.sizes[columns]) - overlap
    linked_rows, linked_columns = np.nonzero(
        candidates[np.ix_(rows, columns)] & (100 * overlap >= min_percent * union)
    )
    return rows[linked_rows], columns[linked_columns]


def _count_overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Return the intersection size of every left set with every right set."""
    sets = left + right
    set_indices = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
    present_by_side = np.zeros((2, len(distinct)), bool)
    present_by_side[(set_indices >= len(left)).astype(int), codes] = True
    # Only shingles present on both sides need a matrix column.
    is_shared = present_by_side.all(axis=0)
    codes = np.where(is_shared, np.cumsum(is_shared) - 1, -1)[codes]
    n_columns = np.count_nonzero(is_shared)
    counts = np.zeros((len(left), len(right)), np.int64)
    chunk_width = max(1, min(n_columns, MATRIX_CELLS // len(sets)))
    for start in range(0, n_columns, chunk_width):
        in_chunk = (codes >= start) & (codes < start + chunk_width)
        incidence = np.zeros((len(sets), chunk_width), np.float32)
        incidence[set_indices[in_chunk], codes[in_chunk] - start] = 1
        counts += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return counts


def _summarise_links(
    left: _Slab, right: _Slab, rows: np.ndarray, columns: np.ndarray
) -> pa.RecordBatch:
    set_ids, copies = left.set_ids, left.copies
    if left is not right:
        columns = columns + len(set_ids)
        set_ids = pa.concat_arrays([set_ids, right.set_ids])
        copies = np.concatenate([copies, right.copies])
    src = np.concatenate([rows, columns])
    dst = np.concatenate([columns, rows])
    leaders = np.arange(len(set_ids))
    while (leaders[rows] != leaders[columns]).any():
        np.minimum.at(leaders, leaders[src], leaders[dst])
        leaders = leaders[leaders]
    n_links = np.bincount(src, copies[dst], len(set_ids)).astype(np.int64)
    return pa.record_batch(
        {"set_id": set_ids, "leader": set_ids.take(leaders), "n_links": n_links}
    ).filter(n_links > 0)
