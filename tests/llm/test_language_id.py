import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from galesift.llm import language_id, queries
from galesift.llm.automata import Trie
from galesift.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from galesift.llm.texts import TokenizedTexts
from tests.llm import made_up
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    make_docs_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, column, data_dir, to_sorted_pandas, table

PIECES = [
    b" a",
    b"ab",
    b"ba",
    b"bab",
    b" abab",
    "é".encode(),
    *(bytes([byte]) for byte in range(256)),
]


def segmentations(word: bytes) -> list[list[int]]:
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(PIECES)
        if word.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefixes
        for rest in segmentations(word[len(piece) :])
    ] or [[]]


@pytest.fixture(scope="module")
def model(documents):
    return queries.build_language_model(documents)


def test_forward_algorithm_sums_over_all_segmentations():
    piece_probs = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T
    model = LanguageModel(("x", "y"), Trie.of(PIECES), np.log(piece_probs))
    probabilities = np.column_stack(
        [piece_probs, np.full(len(PIECES), 1 / len(PIECES))]
    )
    samples = {
        "Abab, baé!": [" abab", " baé"],
        "ababababa a a": [" ababababa", " a", " a"],
        "42": [],
    }
    expected = [
        sum(
            np.log(
                sum(
                    probabilities[seg].prod(axis=0)
                    for seg in segmentations(word.encode())
                )
            )
            for word in words
        )
        * np.ones(3)
        for words in samples.values()
    ]
    assert model.log_likelihoods(
        TokenizedTexts.of_letters(pa.array(samples))
    ) == pytest.approx(np.array(expected))


def test_em_iteration_uses_expected_piece_counts(spark):
    docs = table(spark, [(1, "abab ba abab", "x")], f"{DOCS_SCHEMA}, lang STRING")
    counts = Counter()
    for word in (b" abab", b" ba", b" abab"):
        weights = {tuple(seg): len(PIECES) ** -len(seg) for seg in segmentations(word)}
        for seg, weight in weights.items():
            counts.update(
                {
                    piece: seg.count(piece) * weight / sum(weights.values())
                    for piece in seg
                }
            )
    smoothing = language_id.UNIFORM_SHARE
    expected = [
        (1 - smoothing) * counts[piece] / counts.total() + smoothing / len(PIECES)
        for piece in range(len(PIECES))
    ]
    assert np.exp(
        fit_language_model(docs, PIECES, rounds=1).log_probabilities[:, 0]
    ) == pytest.approx(expected, abs=1e-5)


def test_held_out_accuracy(spark):
    input_dir = data_dir("sf0.01")
    result = to_sorted_pandas(
        queries.language_id(spark, input_dir).join(
            queries.read_table(spark, input_dir, "documents"), "doc_id"
        )
    )
    assert list(result.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in result.doc_id
    ]
    assert result.score.between(0, 1).all()
    assert result[result.held_out].eval("lang_pred == lang").mean() > 0.99


def test_held_out_labels_do_not_leak_into_training(
    spark, corpus_dir, documents, tmp_path
):
    relabelled = documents.withColumn(
        "lang", F.expr("IF(crc32(string(doc_id)) % 4 = 2, 'leaked', lang)")
    )
    relabelled.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        queries.language_id(spark, str(tmp_path)),
        queries.language_id(spark, corpus_dir),
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    result = (
        identify_languages(
            make_docs_df(spark, [*made_up.edge_case_texts(), "qvj jqv"]), model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred == "und" for row in result] == [
        not any(map(str.isalpha, row.text or "")) for row in result
    ]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0 <= row.score <= 1
        for row in result
    )
    prose, gibberish = result[-2:]
    assert (gibberish.score, prose.score) == pytest.approx((0, 1), abs=1e-6)


def test_long_texts_and_words_are_not_truncated(spark, model):
    long_texts = [
        "the thing " * 2000 + "schung keit " * 20_000,
        "thing" * 300 + "schung" * 20_000,
    ]
    assert column(
        identify_languages(make_docs_df(spark, long_texts), model),
        "lang_pred",
        "doc_id",
    ) == ["de", "de"]


def test_ties_resolve_to_first_language_and_duplicates_get_same_prediction(spark):
    rows = [
        (1, "abba", "y"),
        (1, "abba", "y"),
        (None, "abba", "x"),
        (2, "zzz", None),
        (3, "7", "digits"),
    ]
    docs = table(spark, rows, f"{DOCS_SCHEMA}, lang STRING")
    model = fit_language_model(docs, PIECES)
    assert model.languages == ("x", "y")
    result = identify_languages(docs, model).select(
        "text", "lang_pred", F.round("score", 3)
    )
    assert Counter(result.collect()) == {
        ("abba", "x", 0.5): 3,
        ("zzz", "x", 0): 1,
        ("7", "und", 0): 1,
    }


def test_filter_drops_unknown_scripts_and_unselected_languages(spark, model):
    docs = make_docs_df(
        spark, ["The thing wherly.", "Schung der keit.", "日本語の文章", None]
    )
    assert column(filter_by_language(docs, model), "doc_id", "doc_id") == [0, 1]
    assert column(filter_by_language(docs, model, ["de"]), "doc_id", "doc_id") == [1]


def test_empty_input_and_empty_training_set(spark, documents):
    empty_model = fit_language_model(documents.limit(0), PIECES)
    assert identify_languages(documents.limit(0), empty_model).isEmpty()
    assert identify_languages(make_docs_df(spark, ["word"]), empty_model).collect() == [
        (0, "word", "und", 0.0)
    ]


def test_conflicting_column_names(spark):
    docs = with_conflicting_columns(
        table(spark, [(1, "abba", "x")], f"{DOCS_SCHEMA}, lang STRING"),
        "score",
        "lang_pred",
    )
    model = fit_language_model(docs, PIECES)
    assert_conflicting_columns_preserved(identify_languages(docs, model))
    assert identify_languages(docs, model).first().score > 0.99
    assert_same_rows(filter_by_language(docs, model), docs)
