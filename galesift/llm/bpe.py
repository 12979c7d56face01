"""Byte-level BPE encoding and decoding that exactly matches the tokenizers library.

A few frequent words make up most of a corpus. These are counted, BPE-encoded once and compiled into a transducer that
every executor memory-maps. Only words missing from the transducer are encoded on the fly.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galesift.llm.bpe_vocabulary import Vocabulary
from galesift.llm.columns import expand_struct
from galesift.llm.ragged import RaggedArray
from galesift.llm.texts import as_utf8, iter_chunks, map_chunks
from galesift.llm.transducer import Transducer
from galesift.session import materialize, new_workspace_path
from galesift.sources import paths

# Longer words are always encoded on the fly. This bounds the lexicon's size in bytes as well as in words.
MAX_LEXICON_WORD_LENGTH = 64


@dataclass(frozen=True)
class Encoder:
    """BPE encoder holding a vocabulary and the `SparkFiles` name of its frequent-word transducer."""

    vocabulary: Vocabulary
    lexicon_file: str

    def ids(self, texts: pa.Array) -> RaggedArray:
        words = self.vocabulary.split(texts)
        is_hit, hit_ids = Transducer.memory_map(
            SparkFiles.get(self.lexicon_file)
        ).look_up(words.distinct)
        miss_ids = self.vocabulary.merge(words.distinct.take(~is_hit))
        return RaggedArray.assemble(
            [(np.flatnonzero(is_hit), hit_ids), (np.flatnonzero(~is_hit), miss_ids)]
        ).joined(words.uses)


def compile_encoder(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_lexicon_words: int = 100_000,
    text_col: str = "text",
) -> Encoder:
    """Build a session-scoped encoder whose lexicon holds up to ``max_lexicon_words`` of the most frequent words in ``docs``.

    The lexicon only affects performance, so the encoder works on any text. The lexicon file is written to the shared
    workspace and fetched by every executor, including those that start later.
    """
    spark = docs.sparkSession
    words = find_frequent_words(docs, vocabulary, max_lexicon_words, text_col)
    ids = vocabulary.merge(RaggedArray.of_bytes(words)).to_lists().to_pylist()
    entries = dict(zip(words, map(tuple, ids))) | {
        token: (token_id,) for token, token_id in vocabulary.specials.items()
    }
    lexicon_file = f"lexicon-{uuid.uuid4().hex}.arrow"
    lexicon_path = paths.qualify_path(
        spark, f"{new_workspace_path(spark)}/{lexicon_file}"
    )
    paths.write_bytes(spark, lexicon_path, Transducer.compile(entries).serialize())
    spark.sparkContext.addFile(lexicon_path)
    return Encoder(vocabulary, lexicon_file)


def find_frequent_words(
    docs: DataFrame, vocabulary: Vocabulary, limit: int, text_col: str = "text"
) -> list[bytes]:
    """Return words that occur more than once, using the lowest frequency threshold that yields at most ``limit`` words."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (texts,) in (batch.columns for batch in batches):
            for chunk in iter_chunks(texts):
                words = vocabulary.split(texts[chunk])
                counts_batch = pa.record_batch(
                    {
                        "word": words.distinct.to_binary().cast(pa.binary()),
                        "n": words.counts,
                    }
                )
                yield counts_batch.filter(
                    words.distinct.lengths <= MAX_LEXICON_WORD_LENGTH
                )

    partial_counts_df = docs.select(as_utf8(text_col)).mapInArrow(
        count_words, "word BINARY, n BIGINT"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1")
    )
    threshold, remaining_capacity = 1, limit
    for frequency, n_words in (
        counts_df.groupBy("n").count().orderBy(F.desc("n")).limit(limit + 1).collect()
    ):
        remaining_capacity -= n_words
        if remaining_capacity < 0:
            threshold = frequency
            break
    return counts_df.where(F.col("n") > threshold).toArrow()["word"].to_pylist()


def encode(docs: DataFrame, encoder: Encoder, text_col: str = "text") -> DataFrame:
    """Add a ``token_ids`` column to ``docs``, without adding special tokens, truncating or padding.

    Special token strings in the text are encoded as their ids. Null or empty text produces no ids. Texts and words may
    be any length, and duplicate rows get identical ids. Other columns pass through, but an existing ``token_ids`` column
    is overwritten. Empty input produces empty output.
    """
    ids = map_chunks(
        as_utf8(text_col), lambda texts: encoder.ids(texts).to_lists(), "ARRAY<INT>"
    )
    return expand_struct(docs, F.struct(ids.alias("token_ids")))


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column, keeping special tokens. Null arrays are treated as empty; null or unknown ids are skipped."""
    texts = map_chunks(
        F.col(ids_col),
        lambda ids: vocabulary.decode(RaggedArray.of_lists(ids)),
        "STRING",
    )
    return expand_struct(df, F.struct(texts.alias("decoded")))


def encode_and_decode(
    docs: DataFrame, encoder: Encoder, text_col: str = "text"
) -> DataFrame:
    """Perform `encode` followed by `decode` in one Python worker instead of two."""

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encoder.ids(texts)
        return pa.StructArray.from_arrays(
            [ids.to_lists(), encoder.vocabulary.decode(ids)], ["token_ids", "decoded"]
        )

    return expand_struct(
        docs,
        map_chunks(
            as_utf8(text_col), round_trip, "token_ids ARRAY<INT>, decoded STRING"
        ),
    )
