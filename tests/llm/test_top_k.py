import random

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from galesift.llm import top_k as search
from galesift.llm.top_k import quantize, top_k
from tests.llm.support import with_conflicting_columns
from tests.support import physical_plan, table

SPARSE_VECTOR_SCHEMA = "id BIGINT, terms ARRAY<BIGINT>, weights ARRAY<BIGINT>"


def make_sparse_vectors_df(spark, vectors):
    return table(
        spark,
        [(vec_id, list(v), list(v.values())) for vec_id, v in vectors.items()],
        SPARSE_VECTOR_SCHEMA,
    )


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries.items():
        scores = {
            vec_id: sum(w * v.get(term, 0) for term, w in query.items())
            for vec_id, v in candidates.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        )


@pytest.mark.parametrize(
    "n_terms, unit", [(5, 1), (400, 10**8)], ids=["dense with ties", "sparse and large"]
)
def test_matches_brute_force_across_blocks_and_tiles(spark, monkeypatch, n_terms, unit):
    monkeypatch.setattr(search, "TILE_QUERIES", 16)
    monkeypatch.setattr(search, "TILE_CANDIDATES", 9)
    rng = random.Random(0)
    vectors = {
        vec_id: {
            term << 40: unit * rng.randint(-2, 2)
            for term in rng.sample(range(n_terms), rng.randint(0, 5))
        }
        for vec_id in range(-50, 250)
    }
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 3 == 0}
    result = top_k(
        make_sparse_vectors_df(spark, queries),
        make_sparse_vectors_df(spark, vectors),
        k=7,
        block_postings=200,
    )
    assert sorted(result.collect()) == list(brute_force_top_k(queries, vectors, 7))
    assert not any(
        operator in physical_plan(result) for operator in ("Broadcast", "Cartesian")
    )


def test_handles_nulls_duplicates_and_fewer_than_k_candidates(spark):
    rows = [
        (1, [0], [2]),
        (1, [0], [2]),
        (2, [0], [1]),
        (2, [0], [3]),
        (3, [], []),
        (None, [0], [9]),
        (4, None, None),
    ]
    vectors = table(spark, rows, SPARSE_VECTOR_SCHEMA)
    assert sorted(top_k(vectors.where("id = 1"), vectors, k=20).collect()) == [
        (1, 1, 2, 6),
        (1, 2, 3, 0),
    ]


def test_empty_input_or_only_self_match_returns_no_rows(spark):
    vectors = make_sparse_vectors_df(spark, {1: {0: 1}})
    assert (
        top_k(vectors.limit(0), vectors, 3).isEmpty()
        and top_k(vectors, vectors.limit(0), 3).isEmpty()
    )
    assert top_k(vectors, vectors, 3).isEmpty()


def test_quantize_rounds_down_and_conflicting_columns_are_ignored(spark):
    dense = table(
        spark,
        [(7, [0.5, 0.01, -0.01]), (8, [1.0])],
        "vec_id BIGINT, embedding ARRAY<FLOAT>",
    )
    vectors = quantize(with_conflicting_columns(dense, "terms", "steps"), scale=64)
    assert sorted(vectors.collect()) == [(7, [0, 2], [32, -1]), (8, [0], [64])]
    conflicting_df = vectors.selectExpr(
        "*", "0 AS block", "0 AS shard", "0 AS score", "0 AS row"
    )
    assert sorted(top_k(conflicting_df, conflicting_df, 1).collect()) == [
        (7, 1, 8, 2048),
        (8, 1, 7, 2048),
    ]


@pytest.mark.parametrize("bits", [14, 15, 16, 30, 31, 32, 62])
def test_scores_at_integer_type_boundaries(bits):
    def make_vectors(ids, weights):
        return pa.table(
            {
                "id": ids,
                "terms": [[0]] * len(ids),
                "weights": [[weight] for weight in weights],
            }
        )

    for score in (2**bits - 1, 2**bits, -(2**bits) - 1):
        assert search._search_block(
            make_vectors([0], [1]), make_vectors([1, 2], [score, 0]), k=2
        )["score"].to_pylist() == [score, 0]


def test_scores_do_not_silently_overflow(spark):
    cancelling_vectors = make_sparse_vectors_df(
        spark, {1: {0: 2**40, 1: 2**40, 2: 1}, 2: {0: 2**40, 1: -(2**40), 2: 3}}
    )
    assert sorted(top_k(cancelling_vectors, cancelling_vectors, 1).collect()) == [
        (1, 1, 2, 3),
        (2, 1, 1, 3),
    ]
    vectors = make_sparse_vectors_df(spark, {1: {0: 2**40}, 2: {0: 2**40}})
    with pytest.raises(PythonException, match="too large"):
        top_k(vectors, vectors, 1).collect()
