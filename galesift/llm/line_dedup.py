"""Remove boilerplate lines repeated across many documents, such as menus, footers and licence notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galesift.llm.columns import (
    INPUT_ROW_COL,
    WHITESPACE,
    ascii_lower,
    pack_input_columns,
    null_to_empty,
    unpack_input_columns,
    row_key,
)
from galesift.llm.groups import GroupTable
from galesift.session import materialize

# Use two hashes with different seeds: a single 64-bit hash would have collisions across a trillion lines.
LINE_HASH_COLUMNS = ("hash_a", "hash_b")


def drop_repeated_lines_with_counts(
    docs: DataFrame,
    min_chars: int = 40,
    min_documents: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove repeated lines from each document, adding ``n_lines`` (the original line count) and ``n_dropped``.

    Texts are split on ``\\n``. Lines are compared after trimming ASCII whitespace and lowercasing A-Z. A line of at
    least ``min_chars`` characters that occurs in at least ``min_documents`` documents is removed from all but the
    document with the largest id. Lines are counted by hash, so the full texts are shuffled only once, for the join
    with the line positions to drop.

    A null or empty text counts as one empty line and is returned as an empty string, as is a text whose lines are
    all removed. Rows with the same id count as one document. So do all rows with a null id, which sorts lowest.
    Texts are never truncated. Other columns pass through unless their names conflict with an output column. Empty
    input produces empty output.
    """
    cleaned = _clean(docs, min_chars, min_documents, id_col, text_col)
    return unpack_input_columns(
        cleaned,
        {
            text_col: F.col("text"),
            "n_lines": F.col("n_lines"),
            "n_dropped": F.col("n_dropped"),
        },
    )


def deduplicate_lines(
    docs: DataFrame,
    min_chars: int = 40,
    min_documents: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove repeated lines as in `drop_repeated_lines_with_counts`, returning only the input columns."""
    return unpack_input_columns(
        _clean(docs, min_chars, min_documents, id_col, text_col),
        {text_col: F.col("text")},
    )


def _clean(
    docs: DataFrame, min_chars: int, min_documents: int, id_col: str, text_col: str
) -> DataFrame:
    if min_documents < 2:
        raise ValueError("a line must occur in at least two documents to be shared")
    join_key = row_key(id_col, text_col)
    line_hashes = materialize(
        _hash_lines(
            docs.select(join_key.alias("key"), _split_lines(text_col).alias("lines")),
            min_chars,
        )
    )
    repeated_lines = GroupTable(
        line_hashes.groupBy(*LINE_HASH_COLUMNS, F.col("key.id").alias("id"))
        .count()
        .groupBy(*LINE_HASH_COLUMNS)
        .agg(
            F.count("*").alias("n_documents"),
            F.max("id").alias("keeper"),
            F.sum("count").alias("members"),
        )
        .where(F.col("n_documents") >= min_documents),
        LINE_HASH_COLUMNS,
    )
    positions_to_drop = (
        repeated_lines.attach(line_hashes, spread_by="key", how="inner")
        .where(~F.col("key.id").eqNullSafe(F.col("keeper")))
        .groupBy("key")
        .agg(F.collect_set("position").alias("dropped"))
    )

    text = F.col(INPUT_ROW_COL)[text_col]
    lines = F.col("lines")
    joined = (
        pack_input_columns(docs, key=join_key)
        .join(positions_to_drop.hint("shuffle_hash"), "key", "left")
        .withColumn("lines", _split_lines(text))
    )
    kept_positions = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "dropped")
    cleaned_text = F.array_join(
        F.transform(kept_positions, lambda position: lines[position]), "\n"
    )
    return joined.select(
        INPUT_ROW_COL,
        F.when(F.isnull("dropped"), null_to_empty(text))
        .otherwise(cleaned_text)
        .alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def _split_lines(text: Column | str) -> Column:
    return F.split(null_to_empty(text), "\n")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the position and hashes of each normalised line with at least ``min_chars`` characters."""
    return (
        docs.select("key", F.posexplode_outer("lines").alias("position", "line"))
        .withColumn("line", F.btrim("line", F.lit(WHITESPACE)))
        .where(F.length("line") >= min_chars)
        .withColumn("line", ascii_lower(F.col("line")))
        .select(
            "key",
            "position",
            *[
                F.xxhash64(F.lit(name), "line").alias(name)
                for name in LINE_HASH_COLUMNS
            ],
        )
    )
