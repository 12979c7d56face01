"""Deterministic automata over bytes, stored as numpy arrays for vectorized traversal."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class ArcIndex:
    """Bitmap index of arcs (transitions), numbered in (state, byte) order.

    Each state has four 64-bit ``masks`` marking the bytes that have an arc, and ``firsts`` holds the id of each
    mask's first arc. A popcount of the bits below a byte's bit gives its arc's offset. Uses 48 bytes per state.
    """

    masks: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(
        cls, states: Sequence[int], labels: Sequence[int], n_states: int
    ) -> ArcIndex:
        masks = np.zeros(4 * n_states, np.uint64)
        np.bitwise_or.at(
            masks,
            *_slots_and_bits(np.array(states, np.int64), np.array(labels, np.uint8)),
        )
        arc_counts = np.bitwise_count(masks)
        return cls(masks, np.cumsum(arc_counts, dtype=np.int32) - arc_counts)

    def follow(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the (state, label) pairs that have an arc, and the ids of those arcs."""
        slots, bits = _slots_and_bits(states, labels)
        masks = self.masks[slots]
        active = np.flatnonzero(masks & bits)
        return active, self.firsts[slots[active]] + np.bitwise_count(
            (masks & (bits - np.uint64(1)))[active]
        )


@dataclass(frozen=True)
class Trie:
    """Trie over a list of byte strings. Arc ``i`` leads to state ``i + 1`` and completes string ``entries[i]`` (-1 if none)."""

    arcs: ArcIndex
    entries: np.ndarray
    size: int

    @classmethod
    def of(cls, strings: Sequence[bytes]) -> Trie:
        string_ids = {string: string_id for string_id, string in enumerate(strings)}
        prefixes = sorted(
            sorted(
                {string[: end + 1] for string in strings for end in range(len(string))}
            ),
            key=len,
        )
        states = {prefix: state for state, prefix in enumerate([b"", *prefixes])}
        arcs = ArcIndex.of(
            [states[prefix[:-1]] for prefix in prefixes],
            [prefix[-1] for prefix in prefixes],
            len(states),
        )
        return cls(
            arcs,
            np.array([string_ids.get(prefix, -1) for prefix in prefixes], np.int32),
            len(strings),
        )

    def prefixes(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return all prefix matches for the spans, shortest first, as arrays of span index, length and string id."""
        spans = np.arange(len(starts))
        states = np.zeros(len(starts), np.int32)
        length = 0
        matches = [(spans[:0], states[:0], states[:0])]
        while (has_next := starts[spans] + length < ends[spans]).any():
            spans = spans[has_next]
            active, arcs = self.arcs.follow(
                states[has_next], data[starts[spans] + length]
            )
            spans = spans[active]
            states = arcs + 1
            length = length + 1
            entries = self.entries[arcs]
            is_terminal = entries >= 0
            matches.append(
                (
                    spans[is_terminal],
                    np.full(is_terminal.sum(), length, np.int32),
                    entries[is_terminal],
                )
            )
        return tuple(np.concatenate(column) for column in zip(*matches))


def _slots_and_bits(
    states: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return 4 * states + (labels >> 6), np.uint64(1) << (labels & 63)
