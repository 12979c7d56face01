from collections import Counter

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from galesift.llm import queries
from galesift.llm.simhash import find_near_duplicate_groups
from tests.llm import made_up
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    vocabulary_file,
    with_conflicting_columns,
)
from tests.support import column, table


@pytest.fixture(scope="module")
def stages(spark, corpus_dir, documents, tmp_path_factory):
    """Return the input and each stage's output for documents with duplicate rows, nulls and conflicting columns."""
    null_rows = [
        (None, "the thing anther wherly", None, None, None),
        (None, None, None, None, None),
    ]
    input_df = documents.union(documents.where("doc_id = 2")).union(
        table(spark, null_rows, documents.schema)
    )
    results = {
        "input": with_conflicting_columns(
            input_df, "score", "n_dropped", "fingerprint", "position", "size", "decoded"
        )
    }
    for name, stage in corpus_pipeline.STAGES:
        path = str(tmp_path_factory.mktemp("stages") / name)
        stage(spark, list(results.values())[-1], corpus_dir).write.parquet(path)
        results[name] = spark.read.parquet(path)
    return results


def ids(docs_df):
    return Counter(row.doc_id for row in docs_df.select("doc_id").collect())


def test_stages_preserve_input_columns(stages):
    *document_dfs, encoded_df = stages.values()
    assert all(docs_df.dtypes == stages["input"].dtypes for docs_df in document_dfs)
    assert_conflicting_columns_preserved(encoded_df)


def test_language_id_drops_unidentified_text_and_keeps_prose(stages):
    rejected_texts = {
        row.text for row in stages["input"].exceptAll(stages["language_id"]).collect()
    }
    assert (
        set(made_up.edge_case_texts()[:5])
        <= rejected_texts
        <= set(made_up.edge_case_texts()[:-1])
    )


def test_line_dedup_keeps_footer_in_one_document(stages):
    cleaned_rows = stages["line_dedup"].collect()
    assert ids(stages["line_dedup"]) == ids(stages["language_id"])
    assert [
        row.doc_id for row in cleaned_rows if made_up.FOOTER.lower() in row.text.lower()
    ] == [415]
    assert all(row.n_chars == len(row.text) for row in cleaned_rows)


def test_near_dedup_keeps_one_document_per_group(stages):
    groups_df = (
        find_near_duplicate_groups(stages["line_dedup"])
        .selectExpr("component_id AS doc_id")
        .distinct()
    )
    assert (
        ids(stages["simhash_near_dedup"]) == ids(groups_df) != ids(stages["line_dedup"])
    )


def test_source_mixing_upsamples_documents_to_budget(stages):
    input_rows, mixed_rows = (
        stages[name].collect() for name in ("simhash_near_dedup", "source_mixing")
    )
    input_word_counts, mixed_word_counts = (
        [len(row.text.encode().split()) for row in rows]
        for rows in (input_rows, mixed_rows)
    )
    assert set(mixed_rows) <= set(input_rows) and set(
        ids(stages["source_mixing"]).values()
    ) == {1, 2}
    assert sum(mixed_word_counts) == pytest.approx(
        1.5 * sum(input_word_counts), abs=max(input_word_counts)
    )


def test_every_document_occurrence_is_encoded(stages):
    reference_tokenizer = Tokenizer.from_file(
        vocabulary_file(queries.BPE_VOCABULARY_FILE)
    )
    encoded_rows = stages["bpe_encoding"].collect()
    expected = [
        (row.doc_id, *reference_tokenizer.encode(row.text).ids)
        for row in stages["source_mixing"].collect()
    ]
    assert Counter((row.doc_id, *row.token_ids) for row in encoded_rows) == Counter(
        expected
    )
    assert all(
        row.lossless and row.n_tokens == len(row.token_ids) for row in encoded_rows
    )


def test_encoded_rows_are_numbered_in_training_order(stages):
    doc_ids_per_file = [
        pq.read_table(path)["doc_id"].to_pylist()
        for path in sorted(stages["source_mixing"].inputFiles())
    ]
    assert column(stages["bpe_encoding"], "doc_id", "sequence_no") == sum(
        doc_ids_per_file, []
    )


def test_cli_writes_each_retained_document_once_or_twice(spark, corpus_dir, tmp_path):
    corpus_pipeline.main(["--tables", corpus_dir, "--output", str(tmp_path / "tokens")])
    assert set(ids(spark.read.parquet(str(tmp_path / "tokens"))).values()) == {1, 2}


def test_pipeline_handles_empty_input(spark, documents, tmp_path):
    documents.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
