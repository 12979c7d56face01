"""Load Arrow string arrays into NumPy in size-bounded chunks and split them into code points and words."""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from galesift.llm.columns import null_to_empty
from galesift.llm.ragged import RaggedArray, blocks, deduplicate_spans, find_runs

# Intermediate arrays use roughly 30x the size of a chunk. A text larger than CHUNK_SIZE gets its own chunk and is
# processed in sections of about SECTION_CHARS characters.
CHUNK_SIZE = 2 << 20
SECTION_CHARS = 1 << 20
WORD_END_PATTERN = re.compile(r"\S(?=[ \t-\r])")
# Accounts for per-row memory overhead, which applies even to empty rows.
MIN_ROW_SIZE = 256
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MARK, LETTER = 1, 2


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to a few chunks, unless the session already sets a limit.

    Each task holds several copies of a batch off-heap. The batch size does not affect results.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, 7 * CHUNK_SIZE // 2)


def as_utf8(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(null_to_empty(text))


def iter_chunks(array: pa.Array) -> Iterator[slice]:
    """Yield slices of consecutive strings or lists totaling at most `CHUNK_SIZE` bytes or elements."""
    lengths = (
        pc.list_value_length(array)
        if pa.types.is_nested(array.type)
        else pc.binary_length(array)
    )
    row_sizes = np.maximum(lengths.fill_null(0).to_numpy(), MIN_ROW_SIZE)
    return blocks(
        np.concatenate([[0], np.cumsum(row_sizes, dtype=np.int64)]), CHUNK_SIZE
    )


def iter_sections(
    texts: pa.Array, boundary_pattern: re.Pattern = WORD_END_PATTERN
) -> Iterator[pa.Array]:
    """Yield a multi-text chunk unchanged, or split a single text into consecutive sections as one-element arrays.

    Splits occur only after a match of ``boundary_pattern``, so a span with no match is never split, however long.
    """
    if len(texts) != 1:
        yield texts
        return
    text, start = texts[0].as_py() or "", 0
    while match := boundary_pattern.search(text, start + SECTION_CHARS):
        yield pa.array([text[start : match.end()]])
        start = match.end()
    yield pa.array([text[start:]])


def map_chunks(
    column: Column, kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply a length-preserving Arrow kernel to a column, chunk by chunk. Only this column is sent to Python."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            kernel(batch[row_slice])
            for batch in batches
            for row_slice in iter_chunks(batch)
        )

    return F.arrow_udf(apply_kernel, return_type)(column)


def code_points(utf8_bytes: np.ndarray) -> np.ndarray:
    return np.frombuffer(utf8_bytes.tobytes().decode().encode("utf-32-le"), np.uint32)


def characters(strings: pa.Array) -> RaggedArray:
    """Return the code points of each string."""
    return RaggedArray.of_lengths(
        code_points(RaggedArray.of_bytes(strings).values),
        pc.utf8_length(strings).to_numpy(),
    )


def classify_bytes(
    utf8_bytes: np.ndarray, classify: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Label each byte with the class of its code point. Only non-ASCII bytes need to be decoded."""
    classes = classify(np.arange(256))[utf8_bytes]
    non_ascii = np.flatnonzero(utf8_bytes >= 0x80)
    classes[non_ascii] = classify(code_points(utf8_bytes[non_ascii]))[
        np.cumsum(utf8_bytes[non_ascii] >= 0xC0) - 1
    ]
    return classes


def letter_classes(points: np.ndarray) -> np.ndarray:
    """Classify each code point as `LETTER`, `MARK` or 0 based on its Unicode category."""
    lookup = np.zeros(sys.maxunicode + 1, np.uint8)
    lookup[points] = True
    present = np.flatnonzero(lookup)
    lookup[present] = [
        {"L": LETTER, "M": MARK}.get(unicodedata.category(chr(point))[0], 0)
        for point in present
    ]
    return lookup[points]


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts as dictionary-encoded word sequences, so per-word values are computed once per distinct word.

    Attributes:
        distinct: the vocabulary, holding the bytes of each distinct word.
        uses: the token IDs of each text, as indices into ``distinct``.
    """

    distinct: RaggedArray
    uses: RaggedArray

    @classmethod
    def at(
        cls, texts: RaggedArray, starts: np.ndarray, ends: np.ndarray
    ) -> TokenizedTexts:
        vocabulary, token_ids = deduplicate_spans(texts.values, starts, ends)
        return cls(
            vocabulary, RaggedArray(token_ids, np.searchsorted(starts, texts.offsets))
        )

    @classmethod
    def by_sections(
        cls, texts: pa.Array, split: Callable[[pa.Array], TokenizedTexts]
    ) -> TokenizedTexts:
        """Tokenize each section and merge the results. ``split`` must end a word at every `WORD_END_PATTERN` match."""
        parts = [split(section) for section in iter_sections(texts)]
        if len(parts) == 1:
            return parts[0]
        merged = pa.concat_arrays(
            [part.distinct.to_binary() for part in parts]
        ).dictionary_encode()
        id_mapping = RaggedArray.of_lengths(
            merged.indices.to_numpy(), [len(part.distinct) for part in parts]
        )
        token_ids = np.concatenate(
            [id_mapping.row(i)[part.uses.values] for i, part in enumerate(parts)]
        )
        return cls(
            RaggedArray.of_bytes(merged.dictionary),
            RaggedArray.of_lengths(token_ids, [len(token_ids)]),
        )

    @classmethod
    def of_letters(cls, texts: pa.Array, longest: int | None = None) -> TokenizedTexts:
        """Tokenize into lowercase runs of letters and their combining marks, splitting runs that exceed ``longest``."""
        return cls.by_sections(
            texts, lambda section: cls._letter_runs(section, longest)
        )

    @classmethod
    def _letter_runs(cls, texts: pa.Array, longest: int | None) -> TokenizedTexts:
        lowercased = RaggedArray.of_bytes(pc.utf8_lower(texts))
        classes = classify_bytes(lowercased.values, letter_classes)
        starts, ends = find_runs(classes > 0, lowercased.offsets, longest)
        has_letter = np.maximum.reduceat(classes, starts) == LETTER
        return cls.at(lowercased, starts[has_letter], ends[has_letter])

    @property
    def counts(self) -> np.ndarray:
        return np.bincount(self.uses.values, minlength=len(self.distinct))
