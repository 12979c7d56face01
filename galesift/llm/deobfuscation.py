"""Normalise leetspeak, inserted separators and repeated characters using noisy-channel decoding.

Each observed character can be kept, replaced with a similar-looking letter, or deleted. These candidates form a
lattice, and the Viterbi algorithm finds the path with the lowest combined cost under the channel model and a character
language model of the corpus. All costs are negative natural log probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from galesift.llm.ragged import (
    RaggedArray,
    deduplicate_spans,
    find_equal_run_offsets,
    find_runs,
    span_indices,
)
from galesift.llm.texts import (
    TokenizedTexts,
    as_utf8,
    characters,
    iter_chunks,
    letter_classes,
    map_chunks,
    iter_sections,
)

# Leetspeak characters and the letters they can represent, most likely first.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "li",
}
# An asterisk inside a word may also mask a vowel.
LETTER_SUBSTITUTIONS = LOOKALIKES | {"*": "aeiou"}
# Characters inserted between letters to obfuscate a word.
SEPARATORS = " *,-./_~\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}"
MAX_GAP_LENGTH = 3
# Any other ASCII non-letter is a hard word boundary, so splitting a long text after it does not affect decoding.
BOUNDARY_CHARS = "".join(
    char
    for char in map(chr, range(128))
    if not (char.isalpha() or char in (*LETTER_SUBSTITUTIONS, *SEPARATORS))
)
HARD_BOUNDARY_PATTERN = re.compile(f"[{re.escape(BOUNDARY_CHARS)}]")

# Channel costs of replacing a lookalike with a letter, keeping it before a letter, or keeping it after the last one.
SUBSTITUTION_COST = 3.0
INNER_SIGN_COST = 7.0
TRAILING_SIGN_COST = 2.0
# Cost of deleting a separator. Between single characters, deletion is free and keeping the boundary is penalised.
SEPARATOR_COST, SPACED_BOUNDARY_COST = 1.0, 3.0
# Costs of deleting a repeated character when it is the only repeat, and when it is one of several.
DOUBLING_COST, STRETCHING_COST = 7.0, 0.3
# A space between longer fragments is ambiguous only if joining them lowers the language model cost by over this margin.
JOIN_MARGIN = 6.0
# Longer runs without a hard word boundary are decoded in multiple windows to bound the number of Viterbi steps.
WINDOW_SIZE = 256

# The model predicts each symbol from the previous three in the word. Symbol 0 marks the end of a word, 1 to 26 are
# a to z, and all other letters share the remaining five.
CONTEXT, SYMBOL_BITS = 3, 5
N_SYMBOLS = 1 << SYMBOL_BITS
N_STATES = 1 << SYMBOL_BITS * CONTEXT
EMPTY_CODE_POINT = np.uint32(0xFFFFFFFF)


@dataclass(frozen=True)
class CharacterModel:
    """A character n-gram model stored as ``costs[state * N_SYMBOLS + symbol]``.

    A state encodes the most recent symbols of the current word.
    """

    costs: np.ndarray

    @classmethod
    def of_counts(cls, counts: np.ndarray) -> CharacterModel:
        """Build a model with Witten-Bell smoothing, where contexts with more distinct successors back off more."""
        probs = np.full(N_SYMBOLS, 1 / N_SYMBOLS)
        for context_length in range(CONTEXT + 1):
            ngram_counts = counts.reshape(-1, *[N_SYMBOLS] * (context_length + 1)).sum(
                axis=0
            )
            n_successors = np.maximum((ngram_counts > 0).sum(axis=-1, keepdims=True), 1)
            probs = (ngram_counts + n_successors * probs) / (
                ngram_counts.sum(axis=-1, keepdims=True) + n_successors
            )
        costs = -np.log(probs).astype(np.float32).ravel()
        costs[0] = 0
        return cls(costs)

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one symbol and return the new states and transition costs."""
        return (
            _advance_states(states, symbols),
            self.costs[states << SYMBOL_BITS | symbols],
        )

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the most likely original of each text, in lower case."""
        return pc.binary_join_element_wise(
            *map(self._restore_whole, iter_sections(texts, HARD_BOUNDARY_PATTERN)), ""
        )

    def _restore_whole(self, texts: pa.Array) -> pa.Array:
        observed = characters(pc.utf8_lower(texts))
        starts, ends = self._doubtful_spans(observed)
        unique_spans, inverse = deduplicate_spans(observed.values, starts, ends)
        code_points = observed.values.copy()
        code_points[span_indices(starts, ends - starts)] = (
            self._viterbi(unique_spans).take(inverse).values
        )
        deleted = np.flatnonzero(code_points == EMPTY_CODE_POINT)
        restored = RaggedArray(
            np.delete(code_points, deleted),
            observed.offsets - np.searchsorted(deleted, observed.offsets),
        )
        return pa.array(
            [text.decode("utf-32-le") for text in restored.to_binary().to_pylist()],
            pa.string(),
        )

    def _doubtful_spans(self, observed: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Find the spans between unambiguous word boundaries that contain a letter and have multiple decodings.

        The model's context resets at a boundary, so each span can be decoded independently.
        """
        code_points = observed.values
        is_letter = letter_classes(code_points) > 0
        normalised = np.where(
            is_letter,
            code_points,
            _build_substitution_table(LOOKALIKES)[:, 0].take(code_points, mode="clip"),
        )
        in_word = normalised > 0
        starts, ends = find_runs(in_word, observed.offsets)
        gaps = self._doubtful_gaps(
            observed, _encode_symbols(normalised, in_word), starts, ends
        )
        in_word[span_indices(ends[gaps], starts[gaps + 1] - ends[gaps])] = True

        starts, ends = find_runs(in_word, observed.offsets, WINDOW_SIZE)
        is_ambiguous = in_word & (~is_letter | (code_points == np.roll(code_points, 1)))
        needs_decoding = np.logical_or.reduceat(
            is_ambiguous, starts
        ) & np.logical_or.reduceat(is_letter, starts)
        return starts[needs_decoding], ends[needs_decoding]

    def _doubtful_gaps(
        self,
        observed: RaggedArray,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Return the indices of fragments that may form one word with the next across a short run of separators."""
        lengths = ends - starts
        same_text = np.ones(len(starts) + 1, bool)
        same_text[np.searchsorted(starts, observed.offsets)] = False
        gaps = np.flatnonzero(
            same_text[1:-1] & (starts[1:] - ends[:-1] <= MAX_GAP_LENGTH)
        )
        left = ends[gaps]
        right = starts[gaps + 1]
        n_left = lengths[gaps]
        n_right = lengths[gaps + 1]
        gap_chars = [
            observed.values[np.minimum(left + offset, right - 1)]
            for offset in range(MAX_GAP_LENGTH)
        ]
        all_separators = np.all(
            [
                np.isin(char, list(map(ord, SEPARATORS)), kind="table")
                for char in gap_chars
            ],
            axis=0,
        )
        no_spaces = np.all([char != ord(" ") for char in gap_chars], axis=0)

        joined_states = split_states = np.zeros(len(gaps), np.int32)
        for lag in range(CONTEXT, 0, -1):
            joined_states = _advance_states(
                joined_states, symbols.take(left - lag, mode="clip") * (n_left >= lag)
            )
        _, join_gain = self.step(joined_states, split_states)
        for offset in range(CONTEXT):
            next_symbols = symbols.take(right + offset, mode="clip") * (
                n_right > offset
            )
            (joined_states, joined_cost), (split_states, split_cost) = self.step(
                joined_states, next_symbols
            ), self.step(split_states, next_symbols)
            join_gain += split_cost - joined_cost
        return gaps[
            all_separators
            & (no_spaces | (n_left + n_right == 2) | (join_gain > JOIN_MARGIN))
        ]

    def _viterbi(self, spans: RaggedArray) -> RaggedArray:
        """Find the lowest-cost decoding of all spans in one batch, marking deletions with `EMPTY_CODE_POINT`."""
        terminated = spans.with_last(ord("\n"))
        emitted, channel_costs = _build_lattice(terminated)
        symbols = _encode_symbols(
            emitted.values,
            letter_classes(
                np.where(emitted.values == EMPTY_CODE_POINT, 0, emitted.values)
            )
            > 0,
        )
        n_candidates = emitted.lengths

        positions = terminated.starts
        states = np.zeros(len(spans), np.int32)
        path_costs = np.zeros(len(spans), np.float32)
        active, history = np.arange(len(spans)), []
        while len(active):
            active_positions = positions[active]
            backpointers = np.repeat(active, n_candidates[active_positions])
            candidates = span_indices(
                emitted.starts[active_positions], n_candidates[active_positions]
            )
            is_deletion = emitted.values[candidates] == EMPTY_CODE_POINT
            next_states, model_costs = self.step(
                states[backpointers], symbols[candidates]
            )
            positions = positions[backpointers] + 1
            states = np.where(is_deletion, states[backpointers], next_states)
            path_costs = (
                path_costs[backpointers]
                + channel_costs[candidates]
                + np.where(is_deletion, 0, model_costs)
            )

            best = _argmin_per_key(positions * N_STATES + states, path_costs)
            positions = positions[best]
            states = states[best]
            path_costs = path_costs[best]
            finished = terminated.values[positions - 1] == ord("\n")
            history.append(
                (
                    positions - 1,
                    candidates[best],
                    backpointers[best],
                    np.flatnonzero(finished),
                )
            )
            active = np.flatnonzero(~finished)

        decoded = terminated.values.copy()
        best_paths = active
        for positions, candidates, backpointers, finished in reversed(history):
            best_paths = np.concatenate([best_paths, finished])
            decoded[positions[best_paths]] = emitted.values[candidates[best_paths]]
            best_paths = backpointers[best_paths]
        return RaggedArray(np.delete(decoded, terminated.ends - 1), spans.offsets)


def count_character_ngrams(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Count character n-grams in all texts for `CharacterModel.of_counts`. The result has a fixed size."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_STATES * N_SYMBOLS)
        for (texts,) in (batch.columns for batch in batches):
            for rows in iter_chunks(texts):
                words = TokenizedTexts.of_letters(texts[rows])
                counts += count_ngrams_in_words(
                    words.distinct.to_binary().cast(pa.large_string()), words.counts
                )
        ngram_ids = np.flatnonzero(counts)
        yield pa.record_batch(
            {"gram": ngram_ids, "n": counts[ngram_ids].astype(np.int64)}
        )

    partial_counts_df = docs.select(as_utf8(text_col)).mapInArrow(
        count_partition, "gram BIGINT, n BIGINT"
    )
    totals = partial_counts_df.groupBy("gram").sum("n").toArrow()
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), N_STATES * N_SYMBOLS)


def count_ngrams_in_words(words: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Count (state, symbol) transitions in lower-case words, weighted by the word frequencies in ``weights``."""
    chars = characters(words).with_last(0)
    symbols = _encode_symbols(chars.values, chars.values > 0)
    states = np.zeros(len(symbols), np.int32)
    for lag in range(CONTEXT, 0, -1):
        states = _advance_states(states, np.roll(symbols, lag))
    return np.bincount(
        states << SYMBOL_BITS | symbols,
        np.repeat(weights, chars.lengths),
        N_STATES * N_SYMBOLS,
    )


def deobfuscate_text(text: Column | str, model: CharacterModel) -> Column:
    """Return the full text in lower case with obfuscated words restored. Null becomes an empty string."""
    return map_chunks(as_utf8(text), model.restore, "STRING")


def _encode_symbols(code_points: np.ndarray, is_letter: np.ndarray) -> np.ndarray:
    symbols = (code_points - ord("a") + 1).astype(np.uint8)
    above_z = np.flatnonzero(code_points > ord("z"))
    symbols[above_z] = 27 + code_points[above_z] % (N_SYMBOLS - 27)
    return symbols * is_letter


def _advance_states(states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return ((states << SYMBOL_BITS | symbols) & (N_STATES - 1)) * (symbols > 0)


def _build_substitution_table(substitutions: dict[str, str]) -> np.ndarray:
    """Build a lookup table with one zero-padded row of candidate letters per ASCII character."""
    table = np.zeros((128, max(map(len, substitutions.values()))), np.uint32)
    for char, letters in substitutions.items():
        table[ord(char), : len(letters)] = list(map(ord, letters))
    return table


def _build_lattice(spans: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return the candidates for each character (keep, delete or substitute) and their channel costs.

    Every span must end with a line feed.
    """
    code_points, span_ids = spans.values, spans.owners
    substitutes = _build_substitution_table(LETTER_SUBSTITUTIONS).take(
        code_points, axis=0, mode="clip"
    )
    is_separator = np.isin(code_points, list(map(ord, SEPARATORS)))

    def get_second_neighbours(values: np.ndarray, fill_value: bool) -> np.ndarray:
        positions = np.arange(len(code_points)) + np.array([[-2], [2]])
        in_bounds = (positions >= spans.starts[span_ids]) & (
            positions < spans.ends[span_ids] - 1
        )
        return np.where(in_bounds, values.take(positions, mode="clip"), fill_value)

    is_spacing = is_separator & np.all(
        get_second_neighbours(is_separator, fill_value=True), axis=0
    )
    # In "a.b c.d" the letters are split by a different separator, so the space is a real word boundary.
    is_space = code_points == ord(" ")
    is_boundary = is_space & np.any(
        get_second_neighbours(is_spacing & ~is_space, fill_value=False), axis=0
    )
    is_separator = is_separator & ~is_boundary
    is_spacing = is_spacing & ~is_boundary
    is_repeat = code_points == np.roll(code_points, 1)
    is_stretched = is_repeat & (
        is_separator | (np.bincount(span_ids, is_repeat)[span_ids] > 1)
    )
    cumulative_letters = np.cumsum(letter_classes(code_points) > 0)
    is_inner = cumulative_letters < cumulative_letters[spans.ends - 1][span_ids]
    is_lookalike = (substitutes[:, 0] > 0) & ~is_separator & ~is_repeat

    emitted = np.column_stack(
        [code_points, np.full_like(code_points, EMPTY_CODE_POINT), substitutes]
    )
    costs = np.empty(emitted.shape, np.float32)
    costs[:, 0] = np.select(
        [is_lookalike & is_inner, is_lookalike, is_spacing],
        [INNER_SIGN_COST, TRAILING_SIGN_COST, SPACED_BOUNDARY_COST],
    )
    costs[:, 1] = np.select(
        [is_spacing, is_stretched, is_repeat, is_separator],
        [0, STRETCHING_COST, DOUBLING_COST, SEPARATOR_COST],
        np.inf,
    )
    costs[:, 2:] = np.where(
        substitutes > 0,
        np.where(is_repeat, STRETCHING_COST, SUBSTITUTION_COST)[:, None],
        np.inf,
    )
    is_valid = costs < np.inf
    return (
        RaggedArray.of_lengths(emitted[is_valid], is_valid.sum(axis=1)),
        costs[is_valid],
    )


def _argmin_per_key(keys: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the minimum cost for each key, breaking ties by first occurrence."""
    order = np.argsort(keys, kind="stable")
    groups = RaggedArray(costs[order], find_equal_run_offsets(keys[order]))
    min_costs = np.repeat(
        np.minimum.reduceat(groups.values, groups.starts), groups.lengths
    )
    min_indices = np.flatnonzero(groups.values == min_costs)
    return order[min_indices[np.searchsorted(min_indices, groups.starts)]]
