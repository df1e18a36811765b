"""Exact top-k search over integer vectors, pruned by segment statistics from coarse to fine.

Split two vectors into segments of n components. Their squared distance is at least the sum over the
segments of n * ((difference of means)^2 + (difference of standard deviations)^2). The inner product
is (|q|^2 + |x|^2 - distance^2) / 2, so this lower bound on the distance gives an upper bound on the
score: the sum of n * (product of means + product of standard deviations). Shorter segments cost
more and give a tighter bound. Only candidates that pass every resolution are scored exactly.

Queries and candidates are both hash-partitioned into blocks of bounded size, and each pair of
blocks is searched independently. Neither side is broadcast or collected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricehouse.sources.storage import materialize

# When adjacent components are independent, longer segments prune nothing.
_MIN_SEGMENT_LENGTH = 2
_REFINEMENT_FACTOR = 4
# Number of query-candidate pairs whose bounds are computed per batch.
_BATCH_PAIRS = 1 << 17
# Below this fraction of remaining pairs, per-pair bounds are faster than a full matrix product.
_SPARSE_DENSITY_THRESHOLD = 0.03
# Candidates scored per requested rank, highest upper bounds first, to set the pruning threshold.
_PROBES_PER_RANK = 16
# Bounds are widened by this fraction of the largest possible score, far above any rounding error.
_ROUNDING_TOLERANCE = 1e-9
_INT64_INFO = np.iinfo(np.int64)


def quantise(vector: Column, scale: int) -> Column:
    """Return floor(scale * x) per component, clamped to the long range, or null if not finite."""

    def quantise_component(x: Column) -> Column:
        return F.when(F.abs(x) < math.inf, F.floor(scale * x.cast("double")))

    return F.transform(vector, quantise_component)


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, block_values: int = 1 << 19
) -> DataFrame:
    """Return up to ``k`` top candidates per query as (query_id, rank, vec_id, score).

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. The score is
    the exact inner product, clamped to the long range. Ties go to the smaller id, and a query
    never matches its own id. A block holds about ``block_values`` components.

    Rows with a null id, vector or component are dropped. Short and empty vectors are zero-padded.
    Rows are deduplicated by id, keeping the greatest vector. If either input is empty, so is the
    result.
    """
    queries, n_query_blocks = _prepare_vectors(queries, block_values)
    candidates, n_candidate_blocks = _prepare_vectors(candidates, block_values)

    def group_by_tile(
        df: DataFrame, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
    ):
        return (
            df.withColumn(
                block_col, F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")
            )
            .withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
            )
            .groupBy("row", "column")
        )

    tiles = group_by_tile(
        queries, "row", n_query_blocks, "column", n_candidate_blocks
    ).cogroup(
        group_by_tile(candidates, "column", n_candidate_blocks, "row", n_query_blocks)
    )
    matches_df = tiles.applyInArrow(
        lambda query_table, candidate_table: _search_tile(
            query_table, candidate_table, k
        ),
        "query_id long, vec_id long, score long",
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(rank_window).alias("rank")
    return matches_df.select("query_id", rank, "vec_id", "score").filter(
        F.col("rank") <= k
    )


def compute_segment_statistics(vectors: np.ndarray) -> list[np.ndarray]:
    """Return segment means and standard deviations times sqrt(n) per resolution, coarsest first."""
    levels, length = [], _MIN_SEGMENT_LENGTH
    while not levels or length <= vectors.shape[1]:
        padded = np.pad(vectors, [(0, 0), (0, -vectors.shape[1] % length)])
        segments = padded.reshape(len(vectors), -1, length)
        levels.append(
            np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * math.sqrt(length)
        )
        length *= _REFINEMENT_FACTOR
    return levels[::-1]


class VectorBlock:
    """Equal-width vectors sorted by id, with their norms and segment statistics."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids)
        self.ids = ids[order]
        self.vectors = vectors[order]
        self.doubles = self.vectors.astype(np.float64)
        self.norms = np.linalg.norm(self.doubles, axis=1)
        self.longest = self.norms.max()
        self.levels = compute_segment_statistics(self.doubles)

    def survivors(self, queries: VectorBlock, batch: np.ndarray, k: int) -> np.ndarray:
        """Return, for each query in the batch, a mask of the rows not pruned from its top ``k``."""
        mask = self.ids != queries.ids[batch, None]
        tolerance = _ROUNDING_TOLERANCE * self.longest * queries.norms[batch]
        kth_scores = np.full(len(batch), _INT64_INFO.min)
        n_probes = min(k * _PROBES_PER_RANK, len(self.ids))
        for candidate_stats, query_stats in zip(self.levels, queries.levels):
            upper_bounds = _compute_masked_inner_products(
                query_stats[batch], candidate_stats, mask
            )
            for i, probes in enumerate(
                np.argpartition(upper_bounds, -n_probes)[:, -n_probes:]
            ):
                scores = self.scores(probes[mask[i, probes]], queries, batch[i])
                if len(scores) >= k:
                    kth_scores[i] = max(kth_scores[i], np.partition(scores, -k)[-k])
            # Scores are clamped to the long range, so a threshold at its minimum must not prune.
            thresholds = np.where(
                kth_scores > _INT64_INFO.min, kth_scores - tolerance, -math.inf
            )
            mask &= upper_bounds >= thresholds[:, None]
        return mask

    def scores(
        self, indices: np.ndarray, queries: VectorBlock, query_idx: int
    ) -> np.ndarray:
        """Compute exact inner products, in doubles if all partial sums fit, else in Python ints."""
        if self.longest * queries.norms[query_idx] < 2**52:
            return (
                self.doubles.take(indices, axis=0) @ queries.doubles[query_idx]
            ).astype(np.int64)
        exact = self.vectors[indices].astype(object) @ queries.vectors[
            query_idx
        ].astype(object)
        return exact.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)


def _compute_masked_inner_products(
    queries: np.ndarray, candidates: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return the inner product of each row pair selected by ``mask``, and -inf for other pairs."""
    if np.count_nonzero(mask) > _SPARSE_DENSITY_THRESHOLD * mask.size:
        return np.where(mask, queries @ candidates.T, -math.inf)
    products, (left, right) = np.full(mask.shape, -math.inf), np.nonzero(mask)
    products[left, right] = np.einsum("ij,ij->i", queries[left], candidates[right])
    return products


def _prepare_vectors(df: DataFrame, block_values: int) -> tuple[DataFrame, int]:
    """Materialize one valid vector per id and return the result with its required block count."""
    valid_df = (
        df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
        .filter(F.isnotnull("vec_id") & F.forall("vector", lambda x: x.isNotNull()))
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
    valid_df, metrics = materialize(valid_df, "vectors", width=F.max(F.size("vector")))
    return valid_df, max(
        1, math.ceil(metrics["rows"] * (metrics["width"] or 1) / block_values)
    )


def _search_tile(query_table: pa.Table, candidate_table: pa.Table, k: int) -> pa.Table:
    matches = [np.empty((0, 3), np.int64)]
    if query_table.num_rows and candidate_table.num_rows:
        sizes = [
            pc.list_value_length(table["vector"]).to_numpy()
            for table in (query_table, candidate_table)
        ]
        width = max(1, *(size.max() for size in sizes))
        queries = _block(query_table, sizes[0], width)
        candidates = _block(candidate_table, sizes[1], width)
        matches += _search_top_k(queries, candidates, k)
    return pa.table(
        list(np.concatenate(matches).T), names=["query_id", "vec_id", "score"]
    )


def _search_top_k(
    queries: VectorBlock, candidates: VectorBlock, k: int
) -> Iterator[np.ndarray]:
    """Yield each query's top ``k`` candidates as rows of (query id, candidate id, score)."""
    n_queries = len(queries.ids)
    batch_size = math.ceil(_BATCH_PAIRS / len(candidates.ids))
    for batch in np.split(
        np.arange(n_queries), range(batch_size, n_queries, batch_size)
    ):
        for query_idx, mask in zip(batch, candidates.survivors(queries, batch, k)):
            indices = np.flatnonzero(mask)
            scores = candidates.scores(indices, queries, query_idx)
            top_k = _top_k_indices(scores, k)
            hits = queries.ids[query_idx], candidates.ids[indices[top_k]], scores[top_k]
            yield np.column_stack(np.broadcast_arrays(*hits))


def _block(table: pa.Table, sizes: np.ndarray, width: int) -> VectorBlock:
    vectors = np.zeros((table.num_rows, width), np.int64)
    vectors[np.arange(width) < sizes[:, None]] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    return VectorBlock(table["vec_id"].to_numpy(), vectors)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the unsorted indices of the ``k`` highest scores. Ties go to the lower index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    kth_score = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > kth_score), np.flatnonzero(scores == kth_score)]
    )[:k]
