"""Exact top-k search by integer inner product, using term-at-a-time scoring over an inverted index."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galesift.llm.ragged import RaggedArray, find_equal_run_offsets
from galesift.session import materialize

# Tile dimensions, chosen so that one score matrix fits in the CPU cache.
TILE_QUERIES = 256
TILE_CANDIDATES = 1024
MATCH_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.int64())]
)


def quantize(
    vectors: DataFrame,
    scale: float,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Quantize dense vectors with ``floor(scale * x)`` and return them as sparse rows ``id, terms, weights``.

    ``terms`` and ``weights`` hold the indices and values of the non-zero components. Vectors that are null or
    contain a null, NaN or infinite component are dropped. Empty vectors are kept and have no terms.
    """
    is_finite = F.forall(vector_col, lambda x: F.abs(x.cast("double")) < math.inf)
    quantized = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    dense = vectors.where(is_finite).select(
        F.col(id_col).alias("id"), quantized.alias("steps")
    )
    terms = F.array_compact(
        F.transform("steps", lambda weight, term: F.when(weight != 0, term))
    )
    return dense.select(
        "id", terms.alias("terms"), F.array_remove("steps", 0).alias("weights")
    )


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, block_postings: int = 2_000_000
) -> DataFrame:
    """Return each query's top ``k`` candidates, or all if there are fewer, as ``query_id, rank, id, score``.

    Both inputs are sparse rows with an integer ``id`` and equal-length integer arrays ``terms`` (no duplicates) and
    ``weights``. Every candidate is scored except the one with the query's own id. Ties go to the smaller id.

    Both sides are hash-partitioned into blocks of about ``block_postings`` terms, and each pair of blocks is scored
    in one task. Nothing is broadcast, and only each block's top ``k`` per query are shuffled for the final merge.

    A row without terms scores 0 against everything. Rows with a null id or array are dropped. Rows are deduplicated
    by id, keeping the maximum ``(terms, weights)``. Other columns are ignored, and empty input returns an empty
    result. Sums never overflow silently: a top score that does not fit in 64 bits raises an error.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = _deduplicate_by_id(queries)
    candidates = _deduplicate_by_id(candidates)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    n_query_blocks = _block_count(queries, block_postings)
    n_shards = max(
        _block_count(candidates, block_postings),
        math.ceil(parallelism / n_query_blocks),
    )

    def hash_block(n_blocks: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int")

    def explode_blocks(n_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))

    query_blocks = queries.select(
        "*",
        hash_block(n_query_blocks).alias("block"),
        explode_blocks(n_shards).alias("shard"),
    )
    candidate_blocks = candidates.select(
        "*",
        explode_blocks(n_query_blocks).alias("block"),
        hash_block(n_shards).alias("shard"),
    )
    matches = (
        query_blocks.groupBy("block", "shard")
        .cogroup(candidate_blocks.groupBy("block", "shard"))
        .applyInArrow(
            lambda left, right: _search_block(left, right, k),
            "query_id BIGINT, id BIGINT, score BIGINT",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return matches.select("query_id", rank.alias("rank"), "id", "score").where(
        F.col("rank") <= k
    )


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    non_null = vectors.select(F.col("id").cast("long"), "terms", "weights").dropna()
    deduplicated = non_null.groupBy("id").agg(
        F.max(F.struct("terms", "weights")).alias("row")
    )
    return materialize(deduplicated.select("id", "row.*"))


def _block_count(vectors: DataFrame, block_postings: int) -> int:
    (n_postings,) = vectors.agg(F.sum(F.size("terms") + 1)).first()
    return math.ceil((n_postings or 1) / block_postings)


class _InvertedIndex:
    """Inverted index over sparse vectors, mapping each term to the rows that contain it and their weights."""

    def __init__(self, vectors: pa.Table) -> None:
        terms, weights = (
            RaggedArray.of_lists(vectors[name].combine_chunks())
            for name in ("terms", "weights")
        )
        term_order = np.argsort(terms.values, kind="stable")
        offsets = find_equal_run_offsets(terms.values[term_order])
        self.ids = vectors["id"].to_numpy()
        self.terms = terms.values[term_order[offsets[:-1]]]
        self.rows = RaggedArray(terms.owners[term_order], offsets)
        self.weights = RaggedArray(weights.values[term_order], offsets)
        self.greatest_norm = math.sqrt(
            np.bincount(weights.owners, weights.values.astype(float) ** 2).max(
                initial=0
            )
        )

    @classmethod
    def tiles(cls, vectors: pa.Table, size: int) -> Iterator[_InvertedIndex]:
        return (
            cls(vectors.slice(start, size)) for start in range(0, len(vectors), size)
        )


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Find each query's top matches in one candidate block. Keeps ``k + 1``, since one may be the query itself."""
    matches = [MATCH_SCHEMA.empty_table()]
    indexes = list(_InvertedIndex.tiles(candidates.sort_by("id"), TILE_CANDIDATES))
    for tile in _InvertedIndex.tiles(queries, TILE_QUERIES):
        ids = scores = np.empty((len(tile.ids), 0), np.int64)
        for index in indexes:
            ids, scores = _merge(
                ids, scores, index.ids, _accumulate_scores(tile, index), k + 1
            )
        rows, cols = np.nonzero(ids != tile.ids[:, None])
        matches.append(
            pa.table(
                [tile.ids[rows], ids[rows, cols], scores[rows, cols]],
                schema=MATCH_SCHEMA,
            )
        )
    return pa.concat_tables(matches).combine_chunks()


def _accumulate_scores(queries: _InvertedIndex, index: _InvertedIndex) -> np.ndarray:
    """Compute the candidate-by-query score matrix by scatter-adding each query term's weighted postings."""
    scores = np.zeros(
        (len(index.ids), len(queries.ids)),
        _accumulator_dtype(queries.greatest_norm * index.greatest_norm),
    )
    _, query_positions, index_positions = np.intersect1d(
        queries.terms, index.terms, assume_unique=True, return_indices=True
    )
    for query_pos, index_pos in zip(query_positions, index_positions):
        query_rows = queries.rows.row(query_pos)
        query_weights = queries.weights.row(query_pos)
        candidate_rows = index.rows.row(index_pos)
        weights = index.weights.row(index_pos).astype(scores.dtype)
        if 8 * len(query_rows) < len(queries.ids):
            scores[np.ix_(candidate_rows, query_rows)] += np.outer(
                weights, query_weights
            )
        else:
            # When many queries contain the term, updating whole rows is faster than updating individual cells.
            dense_weights = np.zeros(len(queries.ids), scores.dtype)
            dense_weights[query_rows] = query_weights
            sums = scores.take(candidate_rows, axis=0)
            sums += np.outer(weights, dense_weights)
            scores[candidate_rows] = sums
    return scores


def _accumulator_dtype(norm_product: float) -> type:
    """Return the narrowest dtype that fits every partial sum. By Cauchy-Schwarz, none exceeds ``norm_product``."""
    return next(
        (
            dtype
            for dtype in (np.int16, np.int32, np.int64)
            if 2 * norm_product < np.iinfo(dtype).max
        ),
        object,
    )


def _merge(
    ids: np.ndarray,
    scores: np.ndarray,
    new_ids: np.ndarray,
    new_scores: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new candidates into each query's running top ``k``. Once it is full, they must beat its lowest score."""
    if scores.shape[1] == k:
        exceeds_min = (new_scores > scores.min(axis=1)).any(axis=1)
        new_ids = new_ids[exceeds_min]
        new_scores = new_scores[exceeds_min]
    new_id_matrix = np.broadcast_to(new_ids, new_scores.T.shape)
    return _select_top_k(
        np.hstack([ids, new_id_matrix]), np.hstack([scores, new_scores.T]), k
    )


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the ``k`` highest scores in each row, preserving input order. Ties go to the earlier entry."""
    if scores.shape[1] <= k:
        return ids, scores
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    above = scores > kth_score
    tied = scores == kth_score
    selected = above | (
        tied
        & (tied.cumsum(axis=1, dtype=np.int32) <= k - above.sum(axis=1, keepdims=True))
    )
    return ids[selected].reshape(-1, k), scores[selected].reshape(-1, k)
