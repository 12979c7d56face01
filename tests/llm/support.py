"""Test helpers for the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

DOCS_SCHEMA = "doc_id BIGINT, text STRING"
# Column names the operators use internally, plus one that needs quoting.
INTERNAL_COLUMN_NAMES = (
    *"input_row id key hash label length members salt bucket lines keys word draw".split(),
    "a.b c",
)


def make_docs_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts), DOCS_SCHEMA)


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with internal columns and, in upper case, with the given output columns."""
    return df.withColumns(
        {
            name: F.lit("mine")
            for name in (*INTERNAL_COLUMN_NAMES, *map(str.upper, output_columns))
        }
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    assert {row[name] for row in df.collect() for name in INTERNAL_COLUMN_NAMES} == {
        "mine"
    }


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
