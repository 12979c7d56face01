"""Predefined corpus jobs. Each takes a SparkSession and a folder that contains the tables as ``<name>.parquet``."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galesift.llm.bpe import Encoder, compile_encoder, encode_and_decode
from galesift.llm.bpe_vocabulary import Vocabulary
from galesift.llm.columns import (
    ascii_lower,
    null_to_empty,
    create_literal_table,
    word_count,
)
from galesift.llm.exact_dedup import mark_exact_duplicates
from galesift.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    read_pieces,
)
from galesift.llm.line_dedup import drop_repeated_lines_with_counts
from galesift.llm.mixing import Curriculum, Schedule, plan_mix
from galesift.llm.sharding import assign_shards
from galesift.llm.simhash import find_near_duplicate_groups
from galesift.llm.texts import configure_arrow_batch_size
from galesift.llm.top_k import quantize, top_k
from galesift.llm.toxicity import fit_toxicity_model, score_toxicity
from galesift.llm.url_filter import apply_url_rules
from galesift.session import materialize

# Public vocabulary files, loaded from the directory given by the TOKENIZER_DIR environment variable.
LANGUAGE_PIECES_FILE = "byte_bpe_multi_50k.tiktoken"
BPE_VOCABULARY_FILE = "byte_bpe_50k.json"

# The (host, path, verdict) rules applied by `url_filter`.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

# Decreasing, increasing and constant schedules, with mean weights of 3, 1 and 2.
SCHEDULES = (Schedule((4, 2)), Schedule((0, 2)), Schedule((2, 2)))


def _round_robin_schedules(sources: Sequence[str | None]) -> list[Schedule]:
    return [SCHEDULES[index % len(SCHEDULES)] for index in range(len(sources))]


CURRICULUM = Curriculum(_round_robin_schedules, budget=1.5, max_epochs=2)


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. One of four folds is marked ``held_out`` and excluded from training."""
    configure_arrow_batch_size(spark)
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", _in_fold(2, n_folds=4)
    )
    predictions = identify_languages(
        docs, build_language_model(docs.where("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def exact_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours, by quantised inner product, of each embedding whose id is divisible by 20."""
    embeddings = quantize(read_table(spark, folder, "embeddings"), scale=64)
    return top_k(embeddings.where("id % 20 = 0"), embeddings, k=20).withColumnRenamed(
        "id", "vec_id"
    )


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity. Labels in the ``held_out`` fold, one of five, are excluded from training."""
    configure_arrow_batch_size(spark)
    docs = _read_texts(spark, folder)
    held_out = _in_fold(0, n_folds=5)
    model = fit_toxicity_model(
        docs, read_table(spark, folder, "labels").where(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of repeated lines removed from each document and a digest of the remaining text."""
    cleaned = drop_repeated_lines_with_counts(
        _read_texts(spark, folder), min_chars=40, min_documents=5
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256")
    )


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash over 3-word shingles, and its group when fingerprints link at up to 2 bits."""
    configure_arrow_batch_size(spark)
    groups = find_near_duplicate_groups(
        _read_texts(spark, folder), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    configure_arrow_batch_size(spark)
    docs = _read_texts(spark, folder)
    return encode_and_decode(docs, build_bpe_encoder(docs)).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _sha256(F.concat_ws(",", F.col("token_ids").cast("array<string>"))).alias(
            "ids_sha256"
        ),
        _sha256("decoded").alias("decoded_sha256"),
    )


def sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, keeping identical texts in the same shard."""
    return assign_shards(_read_texts(spark, folder), n_shards=16).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count and first and last positions under `CURRICULUM`, by first use."""
    docs = read_table(spark, folder, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    n_sampled_words = F.col("size") * F.size("positions")
    return (
        plan_mix(doc_sizes, CURRICULUM, F.col("size"))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            n_sampled_words.alias("taken"),
            "source",
            "positions",
        )
        .withColumns(
            {
                "first_position": F.array_min("positions"),
                "last_position": F.array_max("positions"),
            }
        )
        .drop("positions")
        .orderBy(F.asc_nulls_last("first_position"), "doc_id")
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Mark the document to keep in each group of exact duplicates, ignoring ASCII case."""
    docs = _read_texts(spark, folder).withColumn(
        "text_sha256", _sha256(ascii_lower(null_to_empty("text")))
    )
    return mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Apply `URL_RULES` to each page and return the verdict. Pages that match no rule are allowed."""
    rules = [
        {"host": host, "path": path, "verdict": verdict}
        for host, path, verdict in URL_RULES
    ]
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    verdicts = apply_url_rules(
        pages,
        create_literal_table(spark, rules, "host STRING, path STRING, verdict STRING"),
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def build_language_model(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> LanguageModel:
    return fit_language_model(
        docs, read_pieces(_vocabulary_path(LANGUAGE_PIECES_FILE, tokenizer_dir))
    )


def build_bpe_encoder(docs: DataFrame, tokenizer_dir: str | None = None) -> Encoder:
    return compile_encoder(
        docs, Vocabulary.read(_vocabulary_path(BPE_VOCABULARY_FILE, tokenizer_dir))
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _vocabulary_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. Documents with a null id belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _sha256(text: Column | str) -> Column:
    return F.sha2(text, 256)
