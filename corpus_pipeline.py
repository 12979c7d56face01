"""Pipeline that converts raw documents to token ids in training order.

Each stage takes a Spark session, the previous stage's output and the input table directory. Every stage except the
last preserves its input columns, including extra ones, and all stages return an empty result for empty input. Texts
are never truncated.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galesift.llm.bpe import encode_and_decode
from galesift.llm.columns import (
    INPUT_ROW_COL,
    pack_input_columns,
    null_to_empty,
    unpack_input_columns,
    word_count,
)
from galesift.llm.language_id import filter_by_language
from galesift.llm.line_dedup import deduplicate_lines
from galesift.llm.mixing import mix, with_stored_order
from galesift.llm.queries import (
    CURRICULUM,
    build_bpe_encoder,
    build_language_model,
    read_table,
)
from galesift.llm.simhash import drop_near_duplicates
from galesift.llm.texts import configure_arrow_batch_size
from galesift.session import new_workspace_path, session_builder


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or cannot be confidently classified as a corpus language.

    The model is trained on documents with a ``lang`` label. All documents, labeled or not, are classified by text.
    """
    configure_arrow_batch_size(spark)
    return filter_by_language(docs, build_language_model(docs))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines of 40+ characters found in at least five documents, keeping them only in the last document.

    No documents are dropped, and ``n_chars`` is recomputed. Null text becomes an empty string.
    """
    deduplicated_df = deduplicate_lines(docs, min_chars=40, min_documents=5)
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, the one with the smallest id, per cluster of documents linked by SimHash Hamming distance <= 2."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to its source weight, and sort into training order.

    Upsampled documents keep their id. A null source is treated as a separate source. Documents with no words are dropped.
    """
    packed_df = pack_input_columns(docs, doc_id=F.col("doc_id"), source=F.col("source"))
    return unpack_input_columns(
        mix(packed_df, CURRICULUM, word_count(F.col(INPUT_ROW_COL)["text"]))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. ``lossless`` is true if the ids decode back to the text.

    ``sequence_no`` is the row's position in the training order. Null text is treated as empty, and duplicate rows are
    preserved. Existing columns with the same name as an output column are overwritten.
    """
    configure_arrow_batch_size(spark)
    numbered_df = with_stored_order(docs, "sequence_no")
    encoded_df = encode_and_decode(
        pack_input_columns(numbered_df, text=F.col("text")), build_bpe_encoder(docs)
    )
    output_cols = {
        "token_ids": F.col("token_ids"),
        "n_tokens": F.size("token_ids").cast("long"),
        "lossless": F.col("decoded") == null_to_empty("text"),
    }
    return unpack_input_columns(encoded_df, output_cols).drop("text")


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to ``documents``, writing each stage's output to the shared workspace as Parquet and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    workspace = new_workspace_path(spark)
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{workspace}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{workspace}/{name}")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids in training order."
    )
    parser.add_argument(
        "--tables", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the result as Parquet"
    )
    args = parser.parse_args(argv)
    run(session_builder().getOrCreate(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
