"""Map words to id sequences with a minimal acyclic finite-state transducer (Mihov and Maurel, 2001).

Words with a common prefix share states, as in a trie. Ids are emitted on the earliest arc that determines them, so
words with a common suffix can share states too.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from galesift.llm.automata import ArcIndex
from galesift.llm.ragged import RaggedArray

# This byte never occurs in UTF-8. Appending it to every word encodes acceptance and any remaining ids as one more arc.
WORD_END = 0xFF


@dataclass(frozen=True)
class Transducer:
    """Transducer with one ``targets`` entry and one ``outputs`` row per arc. The start state is stored last."""

    arcs: ArcIndex
    targets: np.ndarray
    outputs: RaggedArray

    @classmethod
    def compile(cls, entries: Mapping[bytes, tuple[int, ...]]) -> Transducer:
        """Insert words in sorted order, merging equivalent states once no later word can pass through them."""
        state_ids: dict[tuple, int] = {}
        path: list[list[tuple]] = [[]]

        def register_state(arcs: tuple) -> int:
            return state_ids.setdefault(arcs, len(state_ids))

        def minimize_path(word: bytes, depth: int) -> None:
            while len(path) > depth + 1:
                arcs = path.pop()
                output_prefix = commonprefix([ids for _, ids, _ in arcs])
                state = register_state(
                    tuple(
                        (byte, ids[len(output_prefix) :], target)
                        for byte, ids, target in arcs
                    )
                )
                path[-1].append((word[len(path) - 1], output_prefix, state))

        previous = b""
        for word in sorted(entries, key=lambda word: word + bytes([WORD_END])):
            minimize_path(previous, len(commonprefix([previous, word])))
            path.extend([] for _ in range(len(word) + 1 - len(path)))
            path[-1].append((WORD_END, entries[word], register_state(())))
            previous = word
        minimize_path(previous, 0)

        states = [*state_ids, tuple(path[0])]
        sources = [state for state, arcs in enumerate(states) for _ in arcs]
        labels, outputs, targets = (
            [arc[field] for arcs in states for arc in arcs] for field in range(3)
        )
        output_ids = RaggedArray.of_lengths(
            np.fromiter(chain.from_iterable(outputs), np.int32), list(map(len, outputs))
        )
        return cls(
            ArcIndex.of(sources, labels, len(states)),
            np.array(targets, np.int32),
            output_ids,
        )

    @classmethod
    def memory_map(cls, path: str) -> Transducer:
        """Memory-map a file of `serialize` output without copying it. All processes on a machine share its pages."""
        batch = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        masks, first_arcs, targets, ids, offsets = (
            column.values.to_numpy() for column in batch.columns
        )
        return cls(ArcIndex(masks, first_arcs), targets, RaggedArray(ids, offsets))

    def serialize(self) -> bytes:
        """Serialize to a single-row Arrow IPC file with one list column per array."""
        arrays = vars(self.arcs) | {"targets": self.targets} | vars(self.outputs)
        batch = pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(a)], a)
                for name, a in arrays.items()
            }
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write(batch)
        return sink.getvalue().to_pybytes()

    @property
    def n_states(self) -> int:
        return len(self.arcs.masks) // 4

    def look_up(self, words: RaggedArray) -> tuple[np.ndarray, RaggedArray]:
        """Return a mask of the words found in the lexicon, and the id sequences of those words."""
        terminated = words.with_last(WORD_END)
        traversed_arcs = np.full(len(terminated.values), -1, np.int32)
        positions = terminated.starts
        states = np.full(len(words), self.n_states - 1)
        while len(positions):
            labels = terminated.values[positions]
            matched, arcs = self.arcs.follow(states, labels)
            traversed_arcs[positions[matched]] = arcs
            has_next = labels[matched] != WORD_END
            positions = positions[matched][has_next] + 1
            states = self.targets[arcs[has_next]]
        in_lexicon = traversed_arcs[terminated.ends - 1] >= 0
        return in_lexicon, self.outputs.joined(
            RaggedArray(traversed_arcs, terminated.offsets).take(in_lexicon)
        )
