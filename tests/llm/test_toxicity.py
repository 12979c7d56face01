"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscations are synthetic test data."""

import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from galesift.llm import deobfuscation, queries
from galesift.llm.deobfuscation import N_SYMBOLS, EMPTY_CODE_POINT, deobfuscate_text
from galesift.llm.texts import characters
from galesift.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm import made_up
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    make_docs_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, column, data_dir, to_sorted_pandas, table

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
OBFUSCATIONS = {
    "n1tw1t": "nitwit",
    "BL0CKH34D": "blockhead",
    "o@fi$h": "oafish",
    "d o l t": "dolt",
    "n.i.t.w.i.t": "nitwit",
    "block\N{ZERO WIDTH SPACE}head": "blockhead",
    "bloc khead": "blockhead",
    "dooooolttt": "dolt",
    "nniittwwiitt": "nitwit",
    "nitw*t": "nitwit",
    "0 4 f 1 5 h": "oafish",
}


@pytest.fixture(scope="module")
def model(spark, corpus_dir, documents):
    return fit_toxicity_model(
        documents, queries.read_table(spark, corpus_dir, "labels")
    )


def test_restores_obfuscated_words(model):
    obfuscated_texts = pa.array(
        [f"the {obfuscation} thing" for obfuscation in OBFUSCATIONS]
    )
    assert model.characters.restore(obfuscated_texts).to_pylist() == [
        f"the {word} thing" for word in OBFUSCATIONS.values()
    ]


def test_plain_text_is_only_lowercased(spark, model):
    plain_texts = [
        "The thing, in 2023: $5 + 10!",
        "Dolt!!",
        made_up.generate_text(random.Random(5), 200),
        "τα οιση",
        "",
        None,
    ]
    result = make_docs_df(spark, plain_texts).withColumn(
        "restored", deobfuscate_text("text", model.characters)
    )
    assert column(result, "restored", "doc_id") == [
        (text or "").lower() for text in plain_texts
    ]


def test_viterbi_finds_minimum_cost_lattice_path(model):
    def compute_path_cost(path):
        state, total = np.zeros(1, int), 0.0
        for code_point, channel_cost in path:
            total += channel_cost
            if code_point != EMPTY_CODE_POINT:
                state, cost = model.characters.step(
                    state,
                    np.array(
                        [code_point - 96 if chr(code_point).isalpha() else 0], int
                    ),
                )
                total += cost[0]
        return total

    rng = random.Random(0)
    spans = ["".join(rng.choices("nitw1!3*. ", k=rng.randint(1, 6))) for _ in range(60)]
    for span, decoded in zip(
        spans,
        model.characters._viterbi(characters(pa.array(spans))).to_lists().to_pylist(),
    ):
        emissions, costs = deobfuscation._build_lattice(
            characters(pa.array([span + "\n"]))
        )
        lattice = [
            dict(zip(emissions.values[a:b], costs[a:b]))
            for a, b in itertools.pairwise(emissions.offsets)
        ]
        viterbi_path = [
            (code_point, arc_costs[code_point])
            for code_point, arc_costs in zip([*decoded, ord("\n")], lattice)
        ]
        min_cost = min(
            map(compute_path_cost, itertools.product(*map(dict.items, lattice)))
        )
        assert compute_path_cost(viterbi_path) == pytest.approx(min_cost, abs=1e-3)


def test_character_probabilities_sum_to_one(model):
    assert np.exp(-model.characters.costs).reshape(-1, N_SYMBOLS)[1:].sum(
        axis=1
    ) == pytest.approx(1, abs=1e-4)


def test_flags_obfuscated_insults_but_not_clean_texts(spark, model):
    rng = random.Random(3)
    clean = [made_up.generate_text(rng, 60) for _ in range(40)] + [
        "th3 th1ng w h e r l y, annnnn"
    ]
    toxic = [
        made_up.insert_words(rng, text, rng.sample(list(OBFUSCATIONS), 2))
        for text in clean
    ]
    predicted = column(
        score_toxicity(make_docs_df(spark, clean + toxic), model), "predicted", "doc_id"
    )
    assert predicted == [0] * len(clean) + [1] * len(toxic)


def test_detects_insults_at_end_of_long_text(spark, model):
    long_text = made_up.generate_text(random.Random(4), 100_000)
    docs = make_docs_df(
        spark, [long_text, long_text + " n1tw1t d0lt o a f i s h blockheaaaad"]
    )
    assert column(score_toxicity(docs, model), "predicted", "doc_id") == [0, 1]


def test_edge_case_texts_get_low_scores(spark, model):
    scores = column(
        score_toxicity(make_docs_df(spark, made_up.edge_case_texts()), model),
        "score",
        "doc_id",
    )
    assert scores[0] == scores[1] and all(0 < score < 0.5 for score in scores)


def test_held_out_accuracy(spark):
    input_dir = data_dir("sf0.1")
    result = to_sorted_pandas(
        queries.toxicity(spark, input_dir).join(
            queries.read_table(spark, input_dir, "labels"), "doc_id"
        )
    )
    assert list(result.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in result.doc_id
    ]
    positive_rates = result[result.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.88 and positive_rates[0] < 0.01


def test_held_out_labels_do_not_leak_into_training(
    spark, corpus_dir, documents, tmp_path
):
    flipped_label = F.expr("IF(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    labels = queries.read_table(spark, corpus_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    documents.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        queries.toxicity(spark, str(tmp_path)), queries.toxicity(spark, corpus_dir)
    )


def test_duplicated_toxic_text_does_not_dominate_feature_selection(spark):
    rng = random.Random(6)
    toxic_text = " ".join("".join(rng.choices("qxzjv", k=7)) for _ in range(100))
    texts = [made_up.generate_text(rng, 30) + " nitwit" * (i < 20) for i in range(200)]
    docs = make_docs_df(spark, texts + [toxic_text] * 100)
    labels = docs.selectExpr("doc_id", "int(doc_id < 20 OR doc_id >= 200) AS toxic")
    scored = score_toxicity(docs, fit_toxicity_model(docs, labels, max_cues=32))
    assert column(scored, "predicted", "doc_id") == column(labels, "toxic", "doc_id")


def test_handles_duplicates_nulls_and_conflicting_columns(spark):
    rows = [(doc_id, "you dolt" if doc_id % 2 else "you star") for doc_id in range(12)]
    docs = with_conflicting_columns(
        table(spark, [*rows, rows[1], (None, "dolt"), (0, None)], DOCS_SCHEMA),
        "score",
        "predicted",
    )
    labels = table(
        spark,
        [*((doc_id, doc_id % 2) for doc_id in range(12)), (1, 0), (None, 1), (2, 7)],
        LABELS_SCHEMA,
    )
    scored = score_toxicity(
        docs, fit_toxicity_model(docs, with_conflicting_columns(labels))
    )
    assert_conflicting_columns_preserved(scored)
    assert [row.predicted for row in scored.collect()] == [
        "dolt" in (row.text or "") for row in docs.collect()
    ]


def test_empty_input_and_empty_training_set(spark):
    empty_model = fit_toxicity_model(
        make_docs_df(spark, []), table(spark, [], LABELS_SCHEMA)
    )
    assert score_toxicity(make_docs_df(spark, []), empty_model).isEmpty()
    assert (
        score_toxicity(make_docs_df(spark, ["d0lt"]), empty_model).first().predicted
        == 0
    )
