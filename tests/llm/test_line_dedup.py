from collections import Counter

from galesift.llm.line_dedup import drop_repeated_lines_with_counts, deduplicate_lines
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    make_docs_df,
    with_conflicting_columns,
)
from tests.support import column, table


def test_deduplicates_normalized_lines_keeping_those_in_last_document(spark):
    docs = make_docs_df(
        spark, ["a\n MENU\t\nb\nmenu\r\n", "Menu", "MÉNU\nménu", "menu\nmenu", None]
    )
    assert sorted(
        drop_repeated_lines_with_counts(docs, min_chars=4, min_documents=3).collect()
    ) == [
        (0, "a\nb\n", 5, 2),
        (1, "", 1, 1),
        (2, "MÉNU\nménu", 2, 0),
        (3, "menu\nmenu", 2, 0),
        (4, "", 1, 0),
    ]


def test_thresholds_count_code_points_and_documents(spark):
    short = "😀" * 39
    long = "😀" * 40
    rare = "x" * 40
    docs = make_docs_df(
        spark, [f"{short}\n{long}\n{rare}\n{rare}"] * 4 + [f"{short}\n{long}"]
    )
    deduplicated = column(drop_repeated_lines_with_counts(docs), "text", "doc_id")
    assert deduplicated == [f"{short}\n{rare}\n{rare}"] * 4 + [f"{short}\n{long}"]


def test_rows_with_same_or_null_id_count_as_one_document(spark):
    rows = [
        (1, "x\ny"),
        (1, "x\ny"),
        (1, "z\nx"),
        (None, "x\ny"),
        (None, "y"),
        (2, "x"),
    ]
    deduplicated = deduplicate_lines(
        table(spark, rows, DOCS_SCHEMA), min_chars=1, min_documents=3
    )
    assert Counter(deduplicated.collect()) == {
        (1, "y"): 2,
        (1, "z"): 1,
        (None, "y"): 2,
        (2, "x"): 1,
    }


def test_preserves_line_order_in_long_text(spark):
    unique_lines = [f"own {i}" for i in range(40_000)]
    docs = make_docs_df(spark, ["\nshared\n".join(unique_lines), "shared"])
    assert column(deduplicate_lines(docs, 1, 2), "text", "doc_id") == [
        "\n".join(unique_lines),
        "shared",
    ]


def test_empty_input(spark):
    assert drop_repeated_lines_with_counts(make_docs_df(spark, [])).isEmpty()


def test_conflicting_column_names(spark):
    docs = with_conflicting_columns(
        make_docs_df(spark, ["x", "x"]), "n_lines", "dropped"
    )
    assert_conflicting_columns_preserved(drop_repeated_lines_with_counts(docs, 1, 2))
    deduplicated = deduplicate_lines(docs, 1, 2).select("text", "N_LINES")
    assert sorted(deduplicated.collect()) == [("", "mine"), ("x", "mine")]
