"""Exact top-k inner product search using the No Random Access (NRA) algorithm.

Each dimension has a list of all candidates, sorted by their value in that dimension. A query scans a list from
the top if its own value is positive, and from the bottom otherwise. A candidate's unseen values lie between the
last value scanned and the end of the list, which gives lower and upper bounds on its score. The scan stops once
no candidate outside the top k has an upper bound that reaches the k-th lower bound. See Fagin, Lotem and
Naor, "Optimal Aggregation Algorithms for Middleware" (2001).

Candidates are hash-partitioned by id into shards, and queries into blocks, so duplicate vectors don't cause
skew. Each task searches one tile (a block and shard pair), and Spark merges the per-shard results. Each side
is replicated once per partition of the other, so partitions are as large as a task can hold. A task sorts its
shard in small chunks and uses the k-th score from earlier chunks to prune candidates in later ones.
"""

from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
)
from pyspark.sql.types import IntegralType

from leaselens.distributed.scratch import scratch_table
from leaselens.llm.vectors import as_matrix, is_valid_vector
from leaselens.session import run_concurrently

# Maximum number of vector elements per shard and per block (32 MB each).
_MAX_ENTRIES_PER_SIDE = 1 << 22

# Number of candidates that are sorted and searched together.
_CHUNK_ROWS = 4096

# Number of score bounds (one per query-candidate pair) that a task holds in memory at once.
_BOUNDS_BATCH_SIZE = 1 << 20

# The scan depth grows by this factor between bound checks.
_DEPTH_GROWTH_FACTOR = 4


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    shard_rows: int | None = None,
    block_rows: int | None = None,
) -> DataFrame:
    """Return the top ``k`` candidates for each query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector`` column. The score is the exact inner product; the
    job fails if a result's score overflows 64 bits. Ties are broken by the smaller id. A query never matches
    its own id, and gets fewer rows if there are too few candidates, so an empty input produces empty output.

    Rows with a null id, null vector or null vector element are skipped. Each input is deduplicated by id,
    keeping the greatest vector. Shorter or empty vectors are zero-padded. Extra columns are ignored regardless
    of name. ``shard_rows`` and ``block_rows`` control the rows per task and don't affect the results; their
    defaults are derived from the vector dimension.
    """
    if any(size is not None and size < 1 for size in (k, shard_rows, block_rows)):
        raise ValueError("k, shard_rows and block_rows must be positive")
    queries, candidates = run_concurrently(
        queries.sparkSession,
        partial(_prepare_vectors, queries),
        partial(_prepare_vectors, candidates),
    )
    num_blocks, num_shards = _compute_tile_counts(
        queries, candidates, block_rows, shard_rows
    )

    def assign_tiles(
        rows: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        replica_id = explode(sequence(lit(0), lit(num_replicas - 1)))
        return rows.withColumn(
            partition_col, pmod(F.hash("vec_id"), lit(num_partitions))
        ).withColumn(replica_col, replica_id)

    query_groups = assign_tiles(
        queries, "block", num_blocks, "shard", num_shards
    ).groupBy("block", "shard")
    candidate_groups = assign_tiles(
        candidates, "shard", num_shards, "block", num_blocks
    ).groupBy("block", "shard")

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(block, shard, k)

    tile_results = query_groups.cogroup(candidate_groups).applyInArrow(
        search_tile, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return tile_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


class TopKResult(NamedTuple):
    """Matched ``query`` and ``row`` indices with their ``score``, plus the scan ``depth`` of each query."""

    query: np.ndarray
    row: np.ndarray
    score: np.ndarray
    depth: np.ndarray


class SortedLists:
    """Index of an integer matrix's rows as descending lists, one for each dimension and one for its negation."""

    def __init__(self, matrix: np.ndarray) -> None:
        entries = np.hstack([matrix, -matrix])
        self._rows = np.argsort(-entries, axis=0, kind="stable")
        self._values = np.take_along_axis(entries, self._rows, axis=0)

    def search(
        self, queries: np.ndarray, k: int, min_scores: np.ndarray | None = None
    ) -> TopKResult:
        """Find each query's top ``k`` rows, breaking ties by lower row index. Each query stops once its top k is final.

        If fewer than ``k`` rows score strictly above a query's ``min_scores`` entry, arbitrary rows fill the rest.
        """
        num_rows, num_lists = self._rows.shape
        k = min(k, num_rows)
        weights = np.hstack([np.maximum(queries, 0), np.maximum(-queries, 0)])
        # Scale the scores to make room for a row index tie-breaker, so no two rows have equal bounds.
        scaled_weights = weights * num_rows
        tie_breaker = np.arange(num_rows)[::-1].astype(weights.dtype)
        min_entries = np.tile(self._values[-1], (num_rows, 1))
        is_seen = np.zeros((num_rows, num_lists), bool)
        cutoff = (
            scaled_weights @ self._values[-1]
            if min_scores is None
            else (min_scores.astype(weights.dtype) + 1) * num_rows
        )

        top_rows = np.zeros((len(queries), k), np.intp)
        depths = np.zeros(len(queries), np.intp)
        active, depth = np.arange(len(queries)), 0
        while len(active):
            prev_depth = depth
            depth = min(max(depth, k) * _DEPTH_GROWTH_FACTOR, num_rows)
            np.put_along_axis(
                min_entries,
                self._rows[prev_depth:depth],
                self._values[prev_depth:depth],
                axis=0,
            )
            np.put_along_axis(is_seen, self._rows[prev_depth:depth], True, axis=0)
            lower, depths[active] = (
                scaled_weights[active] @ min_entries.T + tie_breaker,
                depth,
            )

            # Every upper bound is at least that of a fully unseen row, so skip computing them until that is reached.
            may_stop = (
                np.maximum(lower.max(axis=1), cutoff[active])
                >= scaled_weights[active] @ self._values[depth - 1]
            )
            to_check = active[may_stop]
            lower = lower[may_stop]
            max_entries = np.where(is_seen, min_entries, self._values[depth - 1])
            upper = (
                lower
                if depth == num_rows
                else scaled_weights[to_check] @ max_entries.T + tie_breaker
            )

            top_rows[to_check] = np.argpartition(lower, num_rows - k, axis=1)[
                :, num_rows - k :
            ]
            is_viable = upper >= np.maximum(
                np.take_along_axis(lower, top_rows[to_check, :1], axis=1),
                cutoff[to_check, None],
            )
            np.put_along_axis(is_viable, top_rows[to_check], False, axis=1)
            active = np.append(active[~may_stop], to_check[is_viable.any(axis=1)])

        self._read_rest(min_entries, top_rows, depth)
        scores = (weights[:, None, :] * min_entries[top_rows]).sum(axis=2)
        return TopKResult(
            np.repeat(np.arange(len(queries)), k),
            top_rows.ravel(),
            scores.ravel().astype(np.int64),
            depths,
        )

    def _read_rest(self, entries: np.ndarray, top_rows: np.ndarray, depth: int) -> None:
        """Scan the rest of the lists and fill in ``entries`` for ``top_rows`` only, so their scores are exact."""
        offsets, list_indices = np.nonzero(np.isin(self._rows[depth:], top_rows))
        entries[self._rows[depth + offsets, list_indices], list_indices] = self._values[
            depth + offsets, list_indices
        ]


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    if not isinstance(rows.schema["vector"].dataType.elementType, IntegralType):
        raise TypeError("vectors must hold integers; see vectors.quantized")
    valid_rows = rows.filter(isnotnull("vec_id") & is_valid_vector("vector"))
    return scratch_table(
        valid_rows.groupBy("vec_id").agg(
            F.max(col("vector").cast("array<bigint>")).alias("vector")
        )
    )


def _compute_tile_counts(
    queries: DataFrame,
    candidates: DataFrame,
    block_rows: int | None,
    shard_rows: int | None,
) -> tuple[int, int]:
    """Return the number of blocks and shards. Shards shrink below a task's capacity only to keep all cores busy."""
    stats = (
        df.agg(count("*"), F.max(array_size("vector"))).first()
        for df in (queries, candidates)
    )
    (num_queries, num_candidates), dims = zip(*stats, strict=True)
    max_rows = ceil(_MAX_ENTRIES_PER_SIDE / max(dim or 1 for dim in dims))
    num_blocks = ceil(num_queries / (block_rows or max_rows)) or 1
    target_rows = (
        num_candidates
        * num_blocks
        / (2 * queries.sparkSession.sparkContext.defaultParallelism)
    )
    return (
        num_blocks,
        ceil(
            num_candidates
            / (shard_rows or min(max_rows, max(target_rows, _CHUNK_ROWS)))
        )
        or 1,
    )


def _search_tile(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Search one shard for a block of queries. Fetches ``k + 1`` matches because a query may match itself."""
    matches = np.zeros((3, 0), np.int64)
    if len(block) and len(shard):
        tables = block, shard.sort_by("vec_id")
        dim = max(
            pc.max(pc.list_value_length(table["vector"])).as_py() or 1
            for table in tables
        )
        query_ids, candidate_ids = (table["vec_id"].to_numpy() for table in tables)
        rows, scores = search_in_chunks(
            *(as_matrix(table["vector"].combine_chunks(), dim) for table in tables),
            k + 1
        )
        matches = np.stack(
            [
                query_ids.repeat(rows.shape[1]),
                candidate_ids[rows.ravel()],
                scores.ravel(),
            ]
        )
    return pa.table(
        list(matches[:, matches[0] != matches[1]]), ["query_id", "vec_id", "score"]
    )


def search_in_chunks(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of each query's top ``k`` candidates, best first, breaking ties by lower index."""
    queries, candidates = _cast_to_exact_dtype(queries, candidates)
    batch_size = max(
        _BOUNDS_BATCH_SIZE
        // max(min(len(candidates), _CHUNK_ROWS), 2 * candidates.shape[1] * k),
        1,
    )
    batches = [
        slice(offset, offset + batch_size)
        for offset in range(0, len(queries), batch_size)
    ]
    rows = scores = np.zeros((len(queries), 0), np.int64)
    for start in range(0, len(candidates), _CHUNK_ROWS):
        sorted_lists = SortedLists(candidates[start : start + _CHUNK_ROWS])
        results = [
            sorted_lists.search(
                queries[batch], k, scores[batch, -1] if start >= k else None
            )
            for batch in batches
        ]
        rows = np.hstack(
            [
                rows,
                start
                + np.concatenate([result.row for result in results]).reshape(
                    len(queries), -1
                ),
            ]
        )
        scores = np.hstack(
            [
                scores,
                np.concatenate([result.score for result in results]).reshape(
                    len(queries), -1
                ),
            ]
        )
        # Sort descending with bitwise NOT, which unlike negation can't overflow.
        order = np.lexsort((rows, ~scores))[:, :k]
        rows, scores = np.take_along_axis(rows, order, axis=1), np.take_along_axis(
            scores, order, axis=1
        )
    return rows, scores


def _cast_to_exact_dtype(
    queries: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast both matrices to the fastest dtype that represents every score bound without rounding or overflow."""
    query_max, candidate_max = (
        max(int(matrix.max()), -int(matrix.min())) + 1
        for matrix in (queries, candidates)
    )
    max_bound = query_max * candidate_max * candidates[:_CHUNK_ROWS].size
    dtype = (
        np.float64 if max_bound < 2**53 else np.int64 if max_bound < 2**63 else object
    )
    return queries.astype(dtype), candidates.astype(dtype)
