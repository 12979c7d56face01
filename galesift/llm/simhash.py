"""Group near-duplicate documents by their SimHash fingerprints (Charikar 2002; Manku, Jain and Das Sarma 2007)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galesift.llm.columns import WHITESPACE, select_one_row_per_key, row_key
from galesift.llm.components import find_component_roots
from galesift.llm.groups import GroupTable
from galesift.llm.pivot_table import find_near_duplicate_edges
from galesift.llm.ragged import RaggedArray, find_runs, span_indices
from galesift.llm.texts import as_utf8, map_chunks, iter_sections
from galesift.session import materialize

HASH_SEED = 42


def compute_simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a signed 64-bit SimHash. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    The text is split on ASCII whitespace with A-Z lowercased, and each shingle is ``shingle_words`` consecutive
    words joined by spaces. Repeated shingles count every time. A text with fewer words forms a single shingle,
    and a text that is null or has no words hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return map_chunks(
        as_utf8(text),
        lambda texts: _compute_fingerprints(texts, shingle_words),
        "BIGINT",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Two documents share an edge if the Hamming distance between their fingerprints is at most ``max_distance``,
    and no edge is missed. Each text is read once, in full. After that only distinct fingerprints are compared, so
    exact duplicates add no comparisons.

    Texts that are null or have no words get fingerprint 0 and are matched like any other. Duplicate rows are
    preserved, and a row with a null id gets its component's id, if there is one. Other columns are ignored. Empty
    input returns an empty result.
    """
    fingerprint = compute_simhash(text_col, shingle_words)
    hashed_docs = materialize(
        docs.select(F.col(id_col).alias("id"), fingerprint.alias("fingerprint"))
    )
    distinct = materialize(
        hashed_docs.groupBy("fingerprint").agg(
            F.min("id").alias("id"), F.count("*").alias("n_docs")
        )
    )
    roots = find_component_roots(
        find_near_duplicate_edges(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = materialize(
        distinct.join(roots, "fingerprint", "left").withColumn(
            "root", F.nvl("root", "fingerprint")
        )
    )
    components = GroupTable(
        with_roots.groupBy("root")
        .agg(
            F.min("id").alias("component_id"),
            F.count("*").alias("members"),
            F.sum("n_docs").alias("size"),
        )
        .where("size > 1"),
        ["root"],
    )
    assignments = components.attach(with_roots, spread_by="fingerprint", how="inner")
    by_fingerprint = GroupTable(
        assignments.selectExpr("fingerprint", "component_id", "n_docs AS members"),
        ["fingerprint"],
    )
    return by_fingerprint.attach(hashed_docs, spread_by="id").select(
        F.col("id").alias(id_col),
        "fingerprint",
        F.nvl("component_id", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged row per group from `find_near_duplicate_groups`, by smallest id with nulls last."""
    keyed = docs.select(
        row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text")
    )
    groups = find_near_duplicate_groups(
        keyed, shingle_words, max_distance, id_col="key"
    )
    return select_one_row_per_key(
        docs, groups.where("key = component_id").select("key"), id_col, text_col
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    parts = _split_with_overlap(texts, shingle_words) if len(texts) == 1 else [texts]
    margins = sum(_vote_margins(_hash_shingles(part, shingle_words)) for part in parts)
    return pa.array(np.packbits(margins > 0, bitorder="little").view("<i8"))


def _split_with_overlap(text: pa.Array, shingle_words: int) -> Iterator[pa.Array]:
    """Split a single text into overlapping parts so that every shingle falls in exactly one part."""
    overlap, has_full_shingle = [], False
    for section in iter_sections(text):
        part = b" ".join([*overlap, section[0].as_py().encode()])
        overlap = part.rsplit(maxsplit=shingle_words - 1)
        if len(overlap) == shingle_words:
            overlap, has_full_shingle = overlap[1:], True
            yield pa.array([part])
    if not has_full_shingle:
        yield pa.array([b" ".join(overlap)])


def _hash_shingles(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Hash each text's shingles. Whitespace is normalized to one space after each word, so every shingle is a slice."""
    padded = RaggedArray.of_bytes(texts).with_last(ord(" "))
    normalized = (
        padded.values.tobytes()
        .lower()
        .translate(bytes.maketrans(WHITESPACE.encode(), b" " * len(WHITESPACE)))
    )
    data = np.frombuffer(normalized, np.uint8)
    keep_mask = data != ord(" ")
    starts, ends = find_runs(keep_mask, padded.offsets)
    keep_mask[ends] = True
    words = RaggedArray.of_lengths(data[keep_mask], ends - starts + 1)

    first_words = np.searchsorted(starts, padded.offsets)
    n_words = np.diff(first_words)
    widths = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - widths + 1, 0)
    shingle_starts = span_indices(first_words[:-1], n_shingles)
    stops = words.offsets[shingle_starts + np.repeat(widths, n_shingles)] - 1
    shingles = map(
        words.values.tobytes().__getitem__,
        map(slice, words.offsets[shingle_starts].data, stops.data),
    )
    return RaggedArray.of_lengths(
        np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"),
        n_shingles,
    )


def _vote_margins(hashes: RaggedArray) -> np.ndarray:
    """Return, for each text and bit position, the number of hashes with the bit set minus the number without it.

    Votes are counted one byte at a time, by multiplying a histogram of byte values by each value's bits.
    """
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bin_offsets = 256 * hashes.owners
    votes = [
        np.bincount(bin_offsets + values, minlength=256 * len(hashes)).reshape(-1, 256)
        @ byte_to_bits
        for values in hashes.values.view(np.uint8).reshape(-1, 8).T
    ]
    return 2 * np.hstack(votes) - hashes.lengths[:, None]
