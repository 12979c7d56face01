"""Column expressions and projections shared by the corpus operators."""

from __future__ import annotations

import json
import string
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
INPUT_ROW_COL = "input_row"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. On pure ASCII, ``lower`` is equivalent to ``translate`` and many times faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(WORD_PATTERN)).cast("long")


def row_key(id_col: str, text_col: str) -> Column:
    """Build a non-null key that distinguishes different texts with the same id. It sorts by id, nulls last."""
    return F.struct(
        F.isnull(id_col).alias("anonymous"),
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("text_hash"),
    )


def pack_input_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack the input columns into the `INPUT_ROW_COL` struct to avoid name collisions with working columns."""
    return df.select(
        F.struct("*").alias(INPUT_ROW_COL),
        *[value.alias(name) for name, value in working_cols.items()],
    )


def unpack_input_columns(
    df: DataFrame, result_cols: Mapping[str, Column] | None = None
) -> DataFrame:
    """Undo `pack_input_columns`. Each result column replaces the input column of the same name, or is appended."""
    columns = {
        name.lower(): F.col(INPUT_ROW_COL)[name].alias(name)
        for name in df.schema[INPUT_ROW_COL].dataType.names
    }
    columns |= {
        name.lower(): value.alias(name) for name, value in (result_cols or {}).items()
    }
    return df.select(*columns.values())


def content_hash(df: DataFrame) -> Column:
    """Return a tie-breaking hash of the `INPUT_ROW_COL` struct, to be evaluated after ``df`` is packed."""
    is_hashable = not any(
        type_name in df.schema.simpleString() for type_name in ("map<", "variant")
    )
    return F.xxhash64(INPUT_ROW_COL if is_hashable else F.to_json(INPUT_ROW_COL))


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns. Using a generator stops Spark from recomputing it for later filters."""
    expanded_df = df.select(
        F.struct("*").alias(INPUT_ROW_COL), F.inline(F.array(struct_col))
    )
    return unpack_input_columns(
        expanded_df, {name: F.col(name) for name in expanded_df.columns[1:]}
    )


def select_one_row_per_key(
    docs: DataFrame, keys_df: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return one row of ``docs`` for each `row_key` in the ``key`` column of ``keys_df``."""
    window = Window.partitionBy("key").orderBy(content_hash(docs))
    packed_df = pack_input_columns(docs, key=row_key(id_col, text_col))
    deduplicated_df = packed_df.withColumn("copy", F.row_number().over(window)).where(
        "copy = 1"
    )
    return unpack_input_columns(deduplicated_df.join(keys_df, "key", "left_semi"))


def create_literal_table(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Embed constant rows in the query plan. Unlike ``createDataFrame``, reading them starts no Python worker."""
    literal_rows = F.from_json(
        F.lit(json.dumps(list(rows))), f"ARRAY<STRUCT<{schema}>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(literal_rows))
