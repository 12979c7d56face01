"""Load and apply a byte-level BPE vocabulary stored in the JSON format of the tokenizers library."""

from __future__ import annotations

import heapq
import json
import re
import sys
from dataclasses import dataclass
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Regex, pre_tokenizers

from galesift.llm.ragged import RaggedArray
from galesift.llm.texts import WORD_END_PATTERN, TokenizedTexts, classify_bytes

OTHER, LETTER, NUMBER, SPACE = range(4)
CLASS_PATTERNS = {LETTER: r"\p{L}+", NUMBER: r"\p{N}+", SPACE: r"\s+"}
# English contraction suffixes that byte-level BPE treats as separate words, including the apostrophe.
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
# Vectorised merging is quadratic in word length, so longer words are merged individually using a heap.
LONG_WORD_THRESHOLD = 256


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables that tasks use to pre-tokenize texts, apply BPE merges and decode token ids.

    Attributes:
        tokens: the bytes of each token, indexed by id.
        byte_ids: the token id of each single byte.
        pairs: the mergeable id pairs, each packed into one integer, in ascending order.
        ranks: the merge rank of each pair. Lower ranks merge first.
        merged: the token id produced by each merge, indexed by rank.
        classes: `LETTER`, `NUMBER`, `SPACE` or `OTHER` for each code point.
        specials: the ids of added tokens, which are matched anywhere in a text.
    """

    tokens: RaggedArray
    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    classes: np.ndarray
    specials: dict[bytes, int]

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        _validate_byte_level_bpe(spec)
        ids = spec["model"]["vocab"]
        char_to_byte = _unicode_to_bytes()
        specials = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        bytes_to_id = {
            bytes(map(char_to_byte.__getitem__, token)): token_id
            for token, token_id in ids.items()
        }
        id_to_bytes = {
            token_id: token
            for token, token_id in chain(bytes_to_id.items(), specials.items())
        }
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        # Append a sentinel larger than any pair so that binary search always returns a valid index.
        pairs = np.array(
            [
                *(ids[left] << 32 | ids[right] for left, right in merges),
                np.iinfo(np.int64).max,
            ]
        )
        return cls(
            tokens=RaggedArray.of_bytes(
                [
                    id_to_bytes.get(token_id, b"")
                    for token_id in range(max(id_to_bytes) + 1)
                ]
            ),
            byte_ids=np.array([bytes_to_id[bytes([byte])] for byte in range(256)]),
            pairs=np.sort(pairs),
            ranks=np.argsort(pairs, kind="stable"),
            merged=np.array([ids[left + right] for left, right in merges], np.int64),
            classes=_character_classes(),
            specials=specials,
        )

    def split(self, texts: pa.Array) -> TokenizedTexts:
        """Pre-tokenize texts into words. Merges never cross a word boundary.

        A word is an added token, a contraction, or a run of letters, of numbers or of other characters with at most
        one leading space. A whitespace run is also a word, but its last character goes with the text that follows.

        Long texts are processed in sections, unless an added token has several words and could span two sections.
        """
        if any(WORD_END_PATTERN.search(token.decode()) for token in self.specials):
            return self._split_whole(texts)
        return TokenizedTexts.by_sections(texts, self._split_whole)

    def _split_whole(self, texts: pa.Array) -> TokenizedTexts:
        data = RaggedArray.of_bytes(texts)
        utf8 = data.values
        special_spans = self._special_spans(data)
        # The edges of texts and added tokens are hard boundaries that no splitting rule crosses.
        is_boundary = np.zeros(len(utf8) + 1, bool)
        is_boundary[[*data.offsets, *chain.from_iterable(special_spans)]] = True
        classes = classify_bytes(utf8, self.classes.take)
        is_word_start = is_boundary.copy()
        is_word_start[1:-1] |= (classes[1:] != classes[:-1]) & (utf8[:-1] != ord(" "))

        last_spaces = np.flatnonzero(
            (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~is_boundary[1:-1]
        )
        while (is_continuation_byte := utf8[last_spaces] & 0xC0 == 0x80).any():
            last_spaces -= is_continuation_byte
        is_word_start[last_spaces] = True

        apostrophes = np.flatnonzero((utf8 == ord("'")) & is_word_start[:-1])
        for contraction in CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(contraction[1:], 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[utf8[matches + offset] == byte]
            is_word_start[matches + 1], is_word_start[matches + len(contraction)] = (
                False,
                True,
            )

        for start, end in special_spans:
            is_word_start[start + 1 : end] = False
        word_offsets = np.flatnonzero(is_word_start)
        return TokenizedTexts.at(data, word_offsets[:-1], word_offsets[1:])

    def merge(self, words: RaggedArray) -> RaggedArray:
        """Encode each word's bytes as token ids by merging the leftmost lowest-rank pair until no merge applies."""
        symbols = RaggedArray(self.byte_ids[words.values], words.offsets).with_last(
            len(self.tokens)
        )
        rows = np.flatnonzero(words.lengths <= LONG_WORD_THRESHOLD)
        long_rows = np.flatnonzero(words.lengths > LONG_WORD_THRESHOLD)
        long_ids = [self._merge_long(symbols.row(row)) for row in long_rows]
        parts = [
            (
                long_rows,
                RaggedArray.of_lengths(
                    np.fromiter(chain(*long_ids), np.int32), list(map(len, long_ids))
                ),
            )
        ]

        # Each word ends with a sentinel id that never merges, so pairs can be ranked without checking word boundaries.
        active = symbols.take(rows)
        ranks = self._rank(active.values, np.roll(active.values, -1))
        while len(rows):
            ids, lengths = active.values, active.lengths
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), active.starts)
            can_merge = best >> 32 < len(self.merged)
            keep = np.repeat(can_merge, lengths)
            finished_ids = ids[~keep & (ids != len(self.tokens))].astype(np.int32)
            parts.append(
                (
                    rows[~can_merge],
                    RaggedArray.of_lengths(finished_ids, lengths[~can_merge] - 1),
                )
            )

            pos = best[can_merge] & 0xFFFFFFFF
            ids[pos], keep[pos + 1] = self.merged[ranks[pos]], False
            ranks[pos - 1], ranks[pos] = self._rank(ids[pos - 1], ids[pos]), self._rank(
                ids[pos], ids[pos + 2]
            )
            rows = rows[can_merge]
            ranks = ranks[keep]
            active = RaggedArray.of_lengths(ids[keep], lengths[can_merge] - 1)
        return RaggedArray.assemble(parts)

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode token id sequences to text. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        is_known = (ids.values >= 0) & (ids.values < len(self.tokens))
        offsets = np.concatenate([[0], np.cumsum(is_known)])[ids.offsets]
        texts = self.tokens.joined(
            RaggedArray(ids.values[is_known].astype(np.int32), offsets)
        ).to_binary()
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or the total number of merges if the pair is not mergeable."""
        keys = left << 32 | right
        indices = self.pairs.searchsorted(keys)
        return np.where(
            self.pairs[indices] == keys, self.ranks[indices], len(self.merged)
        )

    def _merge_long(self, symbols: np.ndarray) -> list[int]:
        ids = symbols.tolist()
        ranks = self._rank(symbols, np.roll(symbols, -1)).tolist()
        prev_pos = list(range(-1, len(ids) - 1))
        next_pos = list(range(1, len(ids) + 1))
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks))
        get_rank = cache(lambda left, right: int(self._rank(left, right)))
        while heap[0][0] < len(self.merged):
            rank, pos = heapq.heappop(heap)
            if rank == ranks[pos]:
                removed_pos = next_pos[pos]
                ids[pos], ids[removed_pos], ranks[removed_pos] = (
                    int(self.merged[rank]),
                    None,
                    None,
                )
                next_pos[pos], prev_pos[next_pos[removed_pos]] = (
                    next_pos[removed_pos],
                    pos,
                )
                for left in {max(prev_pos[pos], 0), pos}:
                    ranks[left] = get_rank(ids[left], ids[next_pos[left]])
                    heapq.heappush(heap, (ranks[left], left))
        return [token_id for token_id in ids[:-1] if token_id is not None]

    def _special_spans(self, texts: RaggedArray) -> list[tuple[int, int]]:
        if not self.specials:
            return []
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self.specials, key=len, reverse=True)))
        )
        matches = (
            pattern.finditer(texts.values.data, start, end)
            for start, end in pairwise(texts.offsets)
        )
        return [match.span() for match in chain.from_iterable(matches)]


def _validate_byte_level_bpe(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only plain byte-level BPE is supported: no normaliser, prefix space, dropout or word marks"
        )


def _unicode_to_bytes() -> dict[str, int]:
    """Map vocabulary characters to bytes: visible Latin-1 to its own byte, U+0100 onwards to the rest in order."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(remapped)
    }


def _character_classes() -> np.ndarray:
    """Classify code points using the tokenizers library, whose Unicode version may differ from Python's.

    Only the first four planes are scanned, since the rest contain no letters, numbers or whitespace.
    """
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    code_points = np.arange(0x40000, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    for char_class, pattern in CLASS_PATTERNS.items():
        matcher = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        for _, (start, end) in matcher.pre_tokenize_str(
            code_points.tobytes().decode("utf-32-le")
        ):
            classes[start:end] = char_class
    return classes
