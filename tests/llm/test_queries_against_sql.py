import pytest

from galesift.llm import queries, queries_sql
from tests.support import assert_same_rows, data_dir, physical_plan, run_sql

SQL_BY_QUERY = {
    queries.exact_top_k: queries_sql.NEAREST_EMBEDDINGS,
    queries.line_dedup: queries_sql.LINE_DEDUPLICATED_TEXTS,
    queries.exact_dedup: queries_sql.EXACT_DUPLICATE_GROUPS,
    queries.url_filter: queries_sql.URL_VERDICTS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_matches_sql_on_edge_cases(spark, corpus_dir, query):
    assert_same_rows(query(spark, corpus_dir), run_sql(SQL_BY_QUERY[query], corpus_dir))


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_matches_sql_on_sample_tables(spark, query):
    input_dir = data_dir("sf0.01")
    assert_same_rows(query(spark, input_dir), run_sql(SQL_BY_QUERY[query], input_dir))


@pytest.mark.parametrize("query", [queries.line_dedup, queries.exact_dedup])
def test_matches_sql_with_salted_joins(spark, corpus_dir, query, salted_joins):
    result = query(spark, corpus_dir)
    assert "salt" in physical_plan(result)
    assert_same_rows(result, run_sql(SQL_BY_QUERY[query], corpus_dir))
