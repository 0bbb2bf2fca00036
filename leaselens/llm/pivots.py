"""Find all pairs of 64-bit fingerprints within a Hamming distance threshold, using pivot-based filtering.

By the triangle inequality, the distance between two fingerprints is at least the difference between
their distances to any reference fingerprint, or *pivot*. A pair is therefore pruned if its pivot distances
differ anywhere by more than the threshold, and only the remaining candidates are compared bit by bit.

Pivot distances also serve as blocking keys. The pivots consist of a base and several *families*, each of
which differs from the base only within its own disjoint subset of the bits. A bit that differs between two
fingerprints changes their base-relative distances in one family only. With three more families than the
threshold, close fingerprints therefore match exactly in at least three families, and share the corresponding
bucket, or *cell*. There are no false negatives, and unrelated fingerprints rarely become candidates.

Many variants of one text produce an oversized cell. Such a cell is recursively subdivided in the same way with
new pivots, using one more family than the threshold, so the work per fingerprint doesn't grow with cluster size.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from leaselens.distributed.components import merge_roots
from leaselens.distributed.joins import lookup_join
from leaselens.distributed.scratch import scratch_table

MAX_DISTANCE = 10

_BASE_PIVOT = int(np.random.PCG64(0).random_raw(1).view(np.int64)[0])
_MATCHING_FAMILIES = 3
_FAMILY_SIZE = 8
_TILE_COLUMNS = ["cell", "low", "high"]

# Cells that are still oversized at this level are tiled without further subdivision. The value doesn't affect results.
_MAX_LEVELS = 8


def generate_pivot_families(num_families: int, level: int = 0) -> list[list[int]]:
    """Generate pivot families as signed integers. Each level uses its own deterministic partition of the 64 bits."""
    random_values = np.random.PCG64(level).random_raw(
        1 + num_families * _FAMILY_SIZE + 64
    )[1:]
    bit_flips = random_values[:-64].reshape(num_families, _FAMILY_SIZE)
    bit_order = np.argsort(random_values[-64:]).tolist()
    family_masks = np.array(
        [
            sum(1 << bit for bit in bit_order[family::num_families])
            for family in range(num_families)
        ],
        np.uint64,
    )
    return (_BASE_PIVOT ^ (bit_flips & family_masks[:, None]).view(np.int64)).tolist()


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, slice_size: int = 256
) -> DataFrame:
    """Return edges ``(a, b)`` between ``node`` ids that give the same connected components as all close pairs.

    Each node has its own ``fingerprint``. A task returns a spanning forest of the pairs verified in its tiles
    (see ``assign_tiles``), so a cluster of near duplicates produces a linear number of edges.
    """
    sorted_df = (
        assign_tiles(fingerprints, max_distance, slice_size)
        .repartition(*_TILE_COLUMNS)
        .sortWithinPartitions(*_TILE_COLUMNS)
    )
    pivots = np.array(
        [
            _BASE_PIVOT,
            *np.ravel(generate_pivot_families(max_distance + _MATCHING_FAMILIES)),
        ],
        np.int64,
    ).view(np.uint64)
    return sorted_df.mapInPandas(
        partial(_find_tile_edges, pivots, max_distance), "a bigint, b bigint"
    )


def assign_tiles(
    fingerprints: DataFrame, max_distance: int, slice_size: int = 256
) -> DataFrame:
    """Assign each ``node`` and ``fingerprint`` to tiles (``cell``, ``low``, ``high``) so every close pair shares one.

    Each cell is split into slices of about ``slice_size`` rows, and every pair of slices forms a tile. This
    bounds memory and distributes the work without missing any pair.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {MAX_DISTANCE}")
    num_slices = ceil(col("count") / slice_size)
    members_df = _assign_candidate_cells(fingerprints, max_distance, slice_size)
    sliced_df = members_df.withColumn(
        "slice", pmod(xxhash64("fingerprint"), num_slices)
    )
    slice_pairs_df = sliced_df.withColumn(
        "partner", explode(sequence(lit(0), num_slices - 1))
    )
    tiles_df = slice_pairs_df.withColumns(
        {"low": least("slice", "partner"), "high": greatest("slice", "partner")}
    )
    return tiles_df.select(*_TILE_COLUMNS, "slice", "node", "fingerprint")


def _assign_candidate_cells(
    fingerprints: DataFrame, max_distance: int, slice_size: int
) -> DataFrame:
    """Return a row per fingerprint and non-singleton ``cell``, with the cell's ``count``. Oversized cells are subdivided."""
    # Subdividing with n families replicates m rows n times, and shrinks even the densest cell by the n-th root of m.
    # It is only worthwhile once that root is well above n.
    num_split_families = max_distance + 1
    is_oversized = col("count") > max(
        slice_size, (2 * num_split_families) ** num_split_families
    )

    families = generate_pivot_families(max_distance + _MATCHING_FAMILIES)
    cells_df = _subdivide_cells(
        fingerprints.withColumn("cell", lit(0)), families, _MATCHING_FAMILIES
    )
    finalized_dfs = []
    for level in range(1, _MAX_LEVELS + 1):
        cell_sizes_df = scratch_table(
            cells_df.groupBy("cell").count().filter(col("count") > 1)
        )
        if level == _MAX_LEVELS or cell_sizes_df.filter(is_oversized).count() == 0:
            break
        finalized_dfs.append(
            lookup_join(cells_df, cell_sizes_df.filter(~is_oversized), "cell")
        )
        oversized_df = scratch_table(
            lookup_join(
                cells_df, cell_sizes_df.filter(is_oversized), "cell", "left_semi"
            )
        )
        cells_df = _subdivide_cells(
            oversized_df, generate_pivot_families(num_split_families, level), 1
        )
    return reduce(
        DataFrame.union, finalized_dfs, lookup_join(cells_df, cell_sizes_df, "cell")
    )


def _subdivide_cells(
    members_df: DataFrame, families: list[list[int]], num_matching: int
) -> DataFrame:
    """Assign each row a child ``cell`` per combination of ``num_matching`` families by hashing its base-relative distances."""
    base_distance = bit_count(col("fingerprint").bitwiseXOR(_BASE_PIVOT))
    signatures = [
        xxhash64(
            lit(index),
            *(
                bit_count(col("fingerprint").bitwiseXOR(pivot)) - base_distance
                for pivot in family
            ),
        )
        for index, family in enumerate(families)
    ]
    signature_columns = {
        f"family_{index}": signature for index, signature in enumerate(signatures)
    }
    cell_keys = [
        xxhash64("cell", *column_names)
        for column_names in combinations(signature_columns, num_matching)
    ]
    return members_df.withColumns(signature_columns).select(
        "node", "fingerprint", explode(array(*cell_keys)).alias("cell")
    )


def _find_tile_edges(
    pivots: np.ndarray, max_distance: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Yield edges for each batch of sorted rows, buffering the last tile because it may continue in the next batch."""
    buffered_rows = None
    for batch in batches:
        rows = pd.concat([buffered_rows, batch], ignore_index=True)
        is_last_tile = (rows[_TILE_COLUMNS] == rows[_TILE_COLUMNS].iloc[-1]).all(axis=1)
        buffered_rows = rows[is_last_tile]
        yield _build_spanning_forest(rows[~is_last_tile], pivots, max_distance)
    if buffered_rows is not None:
        yield _build_spanning_forest(buffered_rows, pivots, max_distance)


def _build_spanning_forest(
    rows: pd.DataFrame, pivots: np.ndarray, max_distance: int
) -> pd.DataFrame:
    node_ids, node_indices = np.unique(rows["node"].to_numpy(), return_inverse=True)
    roots = np.arange(len(node_ids))
    for left, right in _find_close_pairs(rows, pivots, max_distance):
        roots = merge_roots(roots, node_indices[left], node_indices[right])
    has_parent = roots != np.arange(len(node_ids))
    return pd.DataFrame({"a": node_ids[has_parent], "b": node_ids[roots[has_parent]]})


def _find_close_pairs(
    rows: pd.DataFrame, pivots: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the close pairs within each tile, in batches.

    Each tile is sorted by distance to the base pivot. Every row is then compared with the row at an increasing
    offset, until the offset passes the end of the tile or the base distance alone rules out the remaining rows.
    """
    fingerprints = rows["fingerprint"].to_numpy().view(np.uint64)
    pivot_distances = np.bitwise_count(fingerprints[:, None] ^ pivots).astype(np.int8)
    slices = rows["slice"].to_numpy()
    is_diagonal = (rows["low"] == rows["high"]).to_numpy()
    # Distances are at most 64, so a stride of 128 keeps search windows from crossing tile boundaries.
    sort_keys = (
        rows.groupby(_TILE_COLUMNS).ngroup().to_numpy() * 128 + pivot_distances[:, 0]
    )
    order = np.argsort(sort_keys)
    window_ends = np.searchsorted(
        sort_keys[order], sort_keys[order] + max_distance, side="right"
    )

    active_indices, offset = np.arange(len(order)), 1
    while len(
        active_indices := active_indices[
            active_indices + offset < window_ends[active_indices]
        ]
    ):
        left = order[active_indices]
        right = order[active_indices + offset]
        belongs_to_tile = is_diagonal[left] | (slices[left] != slices[right])
        left = left[belongs_to_tile]
        right = right[belongs_to_tile]
        is_candidate = (
            np.abs(pivot_distances[left] - pivot_distances[right]).max(axis=1)
            <= max_distance
        )
        left = left[is_candidate]
        right = right[is_candidate]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        yield left[is_match], right[is_match]
        offset += 1
