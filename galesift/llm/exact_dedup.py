"""Find exact duplicate documents by progressive refinement: length, then prefix hash, then full hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galesift.llm.columns import (
    INPUT_ROW_COL,
    ascii_lower,
    pack_input_columns,
    select_one_row_per_key,
    null_to_empty,
    unpack_input_columns,
    row_key,
)
from galesift.llm.groups import GroupTable
from galesift.session import materialize


def mark_exact_duplicates(
    docs: DataFrame,
    prefix_chars: int = 64,
    bitmap_words: int = 1 << 21,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return every row of ``docs`` without the text column, adding ``keep_id``, ``group_size`` and ``kept``.

    Texts are duplicates if they are identical after lower-casing A-Z, and the largest id in each group is kept. A
    text with a unique length, or a unique combination of length and first ``prefix_chars`` characters, needs no
    further comparison. Only the remaining candidates are fully normalised and hashed with SHA-256. Candidate groups
    are broadcast to that second scan as a bitmap of at most ``bitmap_words`` 64-bit words, so no text is shuffled.
    A bitmap collision causes an unnecessary hash but does not affect the result.

    Null is treated as an empty string, and texts are compared in full regardless of length. Repeated rows each count
    towards ``group_size`` and get the same result. A row with a null id is kept only if none of its duplicates has
    an id. Other columns pass through unless a result column has the same name. Empty input produces empty output.
    """
    text = null_to_empty(text_col)
    length = F.octet_length(text)
    prefix_hash = F.xxhash64(ascii_lower(F.substring(text, 1, prefix_chars)))
    fingerprints_df = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            length.alias("length"),
            prefix_hash.alias("prefix"),
        )
    )
    same_length_df = GroupTable(
        _find_duplicate_groups(fingerprints_df, "length"), ["length"]
    ).attach(fingerprints_df, spread_by="id", how="left_semi")
    bitmap_df = (
        _find_duplicate_groups(same_length_df, "length", "prefix")
        .withColumns(_bitmap_position(F.col("length"), F.col("prefix"), bitmap_words))
        .groupBy("word")
        .agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    )

    full_hash = F.unhex(
        F.sha2(ascii_lower(null_to_empty(F.col(INPUT_ROW_COL)[text_col])), 256)
    )
    hashed_df = materialize(
        pack_input_columns(
            docs,
            id=F.col(id_col),
            **_bitmap_position(length, prefix_hash, bitmap_words),
            length=length,
            prefix=prefix_hash,
        )
        .join(F.broadcast(bitmap_df), "word", "left")
        .select(
            F.col(INPUT_ROW_COL).dropFields(f"`{text_col}`").alias(INPUT_ROW_COL),
            "id",
            "length",
            "prefix",
            F.when(F.getbit("bits", "bit") == 1, full_hash)
            .otherwise(F.lit(b""))
            .alias("digest"),
        )
    )
    dedup_keys = ["length", "prefix", "digest"]
    duplicate_groups = GroupTable(
        _find_duplicate_groups(
            hashed_df.where(F.length("digest") > 0), *dedup_keys, keep_id=F.max("id")
        ),
        dedup_keys,
    )
    keep_id = F.coalesce("keep_id", "id")
    return unpack_input_columns(
        duplicate_groups.attach(hashed_df, spread_by="id"),
        {
            "keep_id": keep_id,
            "group_size": F.coalesce("members", F.lit(1)),
            "kept": keep_id.eqNullSafe(F.col("id")),
        },
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the rows that `mark_exact_duplicates` keeps, with all input columns. Repeated rows are deduplicated."""
    keyed_df = docs.select(
        row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text")
    )
    marked_df = mark_exact_duplicates(
        keyed_df.withColumn("id", F.struct("key.id", "key.text_hash")), id_col="id"
    )
    return select_one_row_per_key(
        docs, marked_df.where("kept").select("key"), id_col, text_col
    )


def _find_duplicate_groups(
    df: DataFrame, *keys: str, **aggregations: Column
) -> DataFrame:
    """Aggregate by ``keys`` and return the groups with more than one row."""
    agg_cols = [value.alias(name) for name, value in aggregations.items()]
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("members"), *agg_cols)
        .where("members > 1")
    )


def _bitmap_position(
    length: Column, prefix_hash: Column, n_words: int
) -> dict[str, Column]:
    key_hash = F.xxhash64(length, prefix_hash)
    return {
        "word": F.pmod(F.shiftright(key_hash, 6), F.lit(n_words)),
        "bit": key_hash.bitwiseAND(63).cast("int"),
    }
