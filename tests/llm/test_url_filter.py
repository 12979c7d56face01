"""Tests for URL filtering. All URLs are synthetic test data."""

import pytest
from pyspark.sql import functions as F

from galesift.llm.bloom_cascade import BloomCascade
from galesift.llm.url_filter import apply_url_rules
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import physical_plan, table

RULES_SCHEMA = "host STRING, path STRING, verdict STRING"


def make_pages_df(spark, *urls):
    return table(spark, enumerate(urls), "page_id INT, url STRING")


def test_bloom_cascade_corrects_false_positives_of_earlier_levels(spark):
    universe = spark.range(30_000).selectExpr(
        "id", "string(id % 20000) AS key", "id % 20000 % 17 = 0 AS listed"
    )
    cascade = BloomCascade.of(
        universe.where("listed"), universe, universe_size=0, error_rate=1 / 8
    )
    assert len(cascade.levels) > 3
    assert (
        universe.where(
            cascade.levels[0].passes(F.col("key")) & ~F.col("listed")
        ).count()
        > 1000
    )
    assert universe.where(cascade.contains(F.col("key")) != F.col("listed")).isEmpty()


def test_large_blocklist_is_applied_exactly_without_join(spark):
    blocked_ids = spark.range(0, 150_000, 3)
    rules = blocked_ids.selectExpr(
        "concat('s', id, '.test') AS host", "'' AS path", "'block' AS verdict"
    )
    result = apply_url_rules(
        spark.range(100_000).selectExpr(
            "id", "concat('http://www.s', id, '.test/') AS url"
        ),
        rules,
    )
    assert result.where("(verdict = 'block') != (id % 3 = 0)").isEmpty()
    assert not any(
        operator in physical_plan(result) for operator in ("Join", "Exchange", "Python")
    )


def test_longest_match_tie_breaking_and_default_verdict(spark):
    rules = [("B.test", None, "allow"), ("a.b.test", "/", "block")]
    rules += [("b.test", "/xy", "allow"), ("b.test", "/xyz", "allow")]
    rules += [
        ("c.test", "/", "allow"),
        ("c.test", "/", "block"),
        ("c.test", "/", "allow"),
    ]
    urls = [
        "x://b.test",
        "x://a.b.test/xy",
        "x://a.b.test/xyz",
        "x://c.test/",
        "x://c.test/",
        "x://ab.test/",
        None,
    ]
    result = apply_url_rules(
        make_pages_df(spark, *urls), table(spark, rules, RULES_SCHEMA), default="block"
    )
    assert result.orderBy("page_id").select("rule", "verdict").collect() == [
        ("b.test", "allow"),
        ("a.b.test/", "block"),
        ("b.test/xyz", "allow"),
        ("c.test/", "block"),
        ("c.test/", "block"),
        (None, "block"),
        (None, "block"),
    ]


def test_empty_pages_and_empty_rules(spark):
    assert apply_url_rules(
        make_pages_df(spark), table(spark, [("test", "/", "block")], RULES_SCHEMA)
    ).isEmpty()
    assert apply_url_rules(
        make_pages_df(spark, "x://A/b"), table(spark, [], RULES_SCHEMA)
    ).first()[2:] == ("a", "/b", None, "allow")


def test_conflicting_column_names(spark):
    pages = with_conflicting_columns(
        make_pages_df(spark, "x://test/"), "host", "rule", "verdict"
    )
    result = apply_url_rules(
        pages,
        with_conflicting_columns(table(spark, [("test", "/", "block")], RULES_SCHEMA)),
    )
    assert_conflicting_columns_preserved(result)
    assert result.first().verdict == "block"


@pytest.mark.parametrize(
    "rule",
    [
        (None, "/", "block"),
        ("a/b", "", "block"),
        ("a", "b", "block"),
        ("a", "/", "drop"),
    ],
)
def test_rejects_malformed_rules(spark, rule):
    with pytest.raises(ValueError, match="a rule needs"):
        apply_url_rules(make_pages_df(spark), table(spark, [rule], RULES_SCHEMA))
