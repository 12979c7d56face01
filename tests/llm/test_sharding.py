import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from galesift.llm import queries, sharding
from galesift.llm.sharding import assign_shards, compute_shard_boundaries, write_shards
from tests.llm.support import DOCS_SCHEMA, make_docs_df, with_conflicting_columns
from tests.support import assert_same_rows, to_sorted_pandas, physical_plan, table


def minimax_partition_size(sizes, n_parts):
    """Return the smallest possible maximum size of contiguous partitions, using dynamic programming."""
    prefix_sums = np.concatenate([[0], np.cumsum(sizes)])
    best = prefix_sums
    for _ in range(n_parts - 1):
        best = [
            np.maximum(best[: end + 1], prefix_sums[end] - prefix_sums[: end + 1]).min()
            for end in range(len(prefix_sums))
        ]
    return best[-1]


@pytest.mark.parametrize(
    "n_groups, n_shards, huge_at",
    [(400, 7, None), (400, 16, 3), (400, 16, 396), (5, 8, None), (9, 1, None)],
)
def test_boundaries_minimize_max_shard_size(
    spark, monkeypatch, n_groups, n_shards, huge_at
):
    monkeypatch.setattr(sharding, "SPLIT_BITS", 3)
    rng = random.Random(n_shards)
    hashes = sorted(
        [
            -(2**63),
            2**63 - 1,
            7,
            8,
            *(rng.getrandbits(64) - 2**63 for _ in range(n_groups - 4)),
        ]
    )
    sizes = [
        20_000 if i == huge_at else int(rng.paretovariate(1.5) * 30)
        for i in range(n_groups)
    ]
    boundaries = compute_shard_boundaries(
        table(spark, zip(hashes, sizes), "hash BIGINT, size BIGINT").cache(), n_shards
    )
    shard_sizes = np.bincount(
        np.searchsorted(np.array(boundaries, np.int64), hashes, "right"), sizes
    )
    assert shard_sizes.max() == minimax_partition_size(sizes, n_shards)
    assert len(shard_sizes) == np.count_nonzero(shard_sizes) == min(n_groups, n_shards)


def test_manifest_has_contiguous_slots_and_colocates_duplicate_texts(
    spark, corpus_dir, documents
):
    manifest = queries.sharding(spark, corpus_dir)
    rows = to_sorted_pandas(
        manifest.join(documents.select("doc_id", "text").fillna(""), "doc_id")
    )
    assert len(rows) == documents.count() and set(rows.shard) == set(range(16))
    assert list(rows["size"]) == [len(text.encode()) + 1 for text in rows.text]
    assert list(rows.text_crc32) == [zlib.crc32(text.encode()) for text in rows.text]
    assert rows.groupby("text").shard.nunique().max() == 1
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in rows.groupby("shard").slot
    )
    assert set(rows.law) == {"bytes"} and rows.grown_shard.isna().all()
    assert "Python" not in physical_plan(manifest)


def test_small_texts_are_sharded_evenly_regardless_of_partitioning(spark):
    docs = spark.range(200_000).selectExpr(
        "id AS doc_id", "repeat(string(id), int(id % 5) + 1) AS text"
    )
    manifest = assign_shards(docs, 16)
    shards = to_sorted_pandas(manifest).groupby("shard")
    assert (
        np.ptp(shards["size"].sum()) < 100
        and (shards.slot.max() + 1 == shards.slot.nunique()).all()
    )
    assert_same_rows(assign_shards(docs.repartition(3), 16), manifest)


def test_null_and_duplicate_rows_get_distinct_slots(spark):
    docs = with_conflicting_columns(
        table(spark, [(1, ""), (1, ""), (None, None)], DOCS_SCHEMA),
        "shard",
        "size",
        "slot",
    )
    assert assign_shards(docs, 4).orderBy("slot").collect() == [
        (None, 1, 0, 0, 0),
        (1, 1, 0, 0, 1),
        (1, 1, 0, 0, 2),
    ]


def test_empty_input(spark):
    assert assign_shards(make_docs_df(spark, []), 4).isEmpty()


def test_written_shards_match_manifest(documents, tmp_path):
    write_shards(
        with_conflicting_columns(documents, "shard"), str(tmp_path / "shards"), 4
    )
    for shard, rows in (
        to_sorted_pandas(assign_shards(documents, 4))
        .sort_values("slot")
        .groupby("shard")
    ):
        shard_table = pq.read_table(tmp_path / "shards" / f"shard={shard}")
        assert shard_table["doc_id"].to_pylist() == list(rows.doc_id) and set(
            shard_table["hash"].to_pylist()
        ) == {"mine"}
