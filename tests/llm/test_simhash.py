import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from galesift.llm import pivot_table, queries
from galesift.llm.components import EDGE_SCHEMA, find_component_roots
from galesift.llm.pivot_table import (
    find_near_duplicate_edges,
    find_pairs_within_distance,
)
from galesift.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    find_near_duplicate_groups,
)
from tests.llm import made_up
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    make_docs_df,
    with_conflicting_columns,
)
from tests.support import column, data_dir, table


def reference_simhash(text, width=3):
    words = (text or "").encode().lower().split()
    shingles = [
        words[i : i + width] for i in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    adjacency = {node: [] for node in nodes}
    roots = {}
    for left, right in edges:
        adjacency[left].append(right)
        adjacency[right].append(left)
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += adjacency[node]
    return roots


def all_close_pairs(values, max_distance):
    return {
        (a, b)
        for a in values
        for b in values
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    }


def clustered_fingerprints():
    """Return fingerprints comprising a dense cluster, a long chain of near-duplicates and random values."""
    rng = random.Random(0)
    values = {
        -5 ^ sum(1 << 3 * bit for bit in rng.sample(range(20), rng.randint(0, 6)))
        for _ in range(400)
    }
    chain_value = 12345
    for _ in range(150):
        values.add(
            chain_value := chain_value
            ^ (1 << rng.randrange(63))
            ^ (1 << rng.randrange(63))
        )
    return sorted(values | {rng.getrandbits(64) - 2**63 for _ in range(200)})


def assert_equals_brute_force(spark, input_dir):
    docs = queries.read_table(spark, input_dir, "documents").collect()
    fingerprints = {doc.doc_id: reference_simhash(doc.text) for doc in docs}
    ids = np.array(list(fingerprints))
    hashes = np.array(list(fingerprints.values()), np.uint64)
    edges = [
        (a, b)
        for a in fingerprints
        for b in ids[np.bitwise_count(hashes ^ np.uint64(fingerprints[a])) <= 2]
    ]
    roots = reference_connected_components(fingerprints, edges)
    assert any(
        fingerprints[doc_id] != fingerprints[root] for doc_id, root in roots.items()
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert sorted(queries.simhash_near_dedup(spark, input_dir).collect()) == expected


def test_query_on_edge_cases_with_salted_joins(spark, corpus_dir, salted_joins):
    assert_equals_brute_force(spark, corpus_dir)


def test_query_on_sample_tables(spark):
    assert_equals_brute_force(spark, data_dir("sf0.1"))


@pytest.mark.parametrize("width", [1, 5])
def test_custom_shingle_widths_match_reference(spark, width):
    actual = column(
        make_docs_df(spark, made_up.edge_case_texts()).withColumn(
            "bits", compute_simhash("text", width)
        ),
        "bits",
        "doc_id",
    )
    assert [fingerprint % 2**64 for fingerprint in actual] == [
        reference_simhash(text, width) for text in made_up.edge_case_texts()
    ]


@pytest.mark.parametrize("max_distance", [0, 1, 2, 5])
def test_pivot_pruning_keeps_all_pairs_within_distance(max_distance):
    values = clustered_fingerprints()
    left, right = find_pairs_within_distance(
        np.zeros(len(values), int), np.array(values), max_distance
    )
    assert set(
        zip(np.minimum(left, right), np.maximum(left, right))
    ) == all_close_pairs(values, max_distance)


@pytest.mark.parametrize("max_distance", [2, 3])
def test_splitting_oversized_cells_preserves_components(spark, max_distance):
    values = clustered_fingerprints()
    fingerprints = table(spark, zip(values), "fingerprint BIGINT")
    cells = pivot_table._partition_into_cells(
        fingerprints, max_distance, max_cell_rows=60
    )
    assert cells.groupBy("cell").count().agg(F.max("count")).first()[0] <= 60
    assert cells.count() > (max_distance + 1) * len(values)
    expected = reference_connected_components(
        values, all_close_pairs(values, max_distance)
    )
    roots = dict(
        find_component_roots(
            find_near_duplicate_edges(fingerprints, max_distance, max_cell_rows=60)
        ).collect()
    )
    assert {value: roots.get(value, value) for value in values} == expected


def test_connected_components_of_path_and_star_graphs(spark):
    shuffled = random.Random(0).sample(range(1000, 1300), 300)
    joined_path_edges = [(node + 2, node) for node in range(400)] + [
        (402, 400),
        (402, 401),
    ]
    star_edges = [(5000, node) for node in range(2000, 2500)]
    edges = [
        *joined_path_edges,
        *star_edges,
        *(sorted(pair, reverse=True) for pair in zip(shuffled, shuffled[1:])),
    ]
    roots = find_component_roots(table(spark, edges, EDGE_SCHEMA)).collect()
    assert len(roots) == len(dict(roots)) and Counter(dict(roots).values()) == {
        0: 402,
        1000: 299,
        2000: 500,
    }


def test_keeps_one_row_per_group_with_duplicates_blank_texts_and_null_ids(spark):
    rows = [
        (5, "a b c"),
        (5, "a b c"),
        (None, "A  B C"),
        (7, None),
        (6, " "),
        (None, "d e"),
        (None, "f"),
        (5, "g"),
    ]
    docs = table(spark, rows, DOCS_SCHEMA)
    groups = find_near_duplicate_groups(docs).select("doc_id", "component_id")
    assert Counter(groups.collect()) == {
        (5, 5): 3,
        (None, 5): 1,
        (7, 6): 1,
        (6, 6): 1,
        (None, None): 2,
    }
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(docs, "fingerprint", "component_id")
    )
    assert_conflicting_columns_preserved(deduplicated)
    assert Counter(deduplicated.select("doc_id", "text").collect()) == Counter(
        [(5, "a b c"), *rows[4:]]
    )


def test_empty_input(spark):
    assert drop_near_duplicates(make_docs_df(spark, [])).isEmpty()
