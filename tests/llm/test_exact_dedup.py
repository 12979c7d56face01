from collections import Counter

import pytest
from pyspark.sql import functions as F

from galesift.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    make_docs_df,
    with_conflicting_columns,
)
from tests.support import column, table


@pytest.mark.parametrize("bitmap_words", [1, 1 << 20])
def test_distinguishes_texts_by_length_prefix_and_full_hash(spark, bitmap_words):
    long_text = "x" * 1_000_000
    docs_df = make_docs_df(
        spark,
        [
            "abc",
            "ABC",
            "abd",
            "é",
            "É",
            long_text + "a",
            long_text + "b",
            long_text + "A",
            None,
            "",
        ],
    )
    marked_df = mark_exact_duplicates(
        docs_df, prefix_chars=2, bitmap_words=bitmap_words
    )
    assert column(marked_df, "keep_id", "doc_id") == [1, 1, 2, 3, 4, 7, 6, 7, 9, 9]


def test_only_duplicate_candidates_are_fully_hashed(spark, monkeypatch):
    original_sha2 = F.sha2

    def hash_or_fail_on_non_candidate(text, num_bits):
        return F.when(
            text.startswith("settled"), F.raise_error("hashed needlessly")
        ).otherwise(original_sha2(text, num_bits))

    monkeypatch.setattr(F, "sha2", hash_or_fail_on_non_candidate)
    docs_df = make_docs_df(
        spark,
        [
            "settled by its length",
            "settled by prefix",
            "a text and a copy",
            "a text and a copy",
        ],
    )
    assert column(
        mark_exact_duplicates(docs_df, prefix_chars=3), "group_size", "doc_id"
    ) == [1, 1, 2, 2]


def test_handles_duplicate_rows_and_null_ids(spark):
    docs_df = table(
        spark,
        [(2, "a"), (2, "a"), (2, "A"), (None, "a"), (None, "b"), (None, "b"), (2, "c")],
        DOCS_SCHEMA,
    )
    assert Counter(mark_exact_duplicates(docs_df).collect()) == {
        (2, 2, 4, True): 3,
        (None, 2, 4, False): 1,
        (None, None, 2, True): 2,
        (2, 2, 1, True): 1,
    }
    deduplicated_df = drop_exact_duplicates(docs_df).select("doc_id", F.lower("text"))
    assert Counter(deduplicated_df.collect()) == Counter(
        [(2, "a"), (None, "b"), (2, "c")]
    )


def test_handles_empty_input(spark):
    assert mark_exact_duplicates(make_docs_df(spark, [])).isEmpty()


def test_preserves_conflicting_columns(spark):
    docs_df = with_conflicting_columns(
        make_docs_df(spark, ["x", "X"]), "kept", "keep_id", "digest"
    )
    assert_conflicting_columns_preserved(mark_exact_duplicates(docs_df))
    assert (
        drop_exact_duplicates(docs_df).collect()
        == docs_df.where("doc_id = 1").collect()
    )


def test_unhashable_columns_pass_through(spark):
    docs_df = make_docs_df(spark, ["x", "x"]).selectExpr(
        "*", "map('at', doc_id) AS tags", "parse_json('[1]') AS raw"
    )
    assert drop_exact_duplicates(docs_df).selectExpr(
        "tags", "to_json(raw)"
    ).collect() == [({"at": 1}, "[1]")]
