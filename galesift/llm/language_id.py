"""Identify languages using unigram models over the subword pieces of a fixed, public byte-level vocabulary.

Each language assigns a probability to every piece. A word's probability is the product of its piece probabilities,
summed over all segmentations with the forward algorithm (Kudo, "Subword Regularization", 2018). Texts are tokenized
into lower-cased runs of letters, each prefixed with a space. Pieces never cross word boundaries, so a text's
probability is the product of its word probabilities.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galesift.llm.automata import Trie
from galesift.llm.columns import pack_input_columns, unpack_input_columns, expand_struct
from galesift.llm.ragged import RaggedArray, blocks, find_equal_run_offsets
from galesift.llm.sampling import sample_per_label
from galesift.llm.texts import TokenizedTexts, as_utf8, iter_chunks, map_chunks
from galesift.operators.relational import union_all
from galesift.session import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256
# Longer runs of letters are split into multiple words to bound the number of steps in the forward algorithm.
MAX_WORD_LENGTH = 1024
# Size limit for one lattice, measured as total word bytes times the number of languages.
MAX_LATTICE_CELLS = 1 << 19
# Interpolation weights for the per-language, pooled and uniform piece distributions.
OWN_SHARE = 0.98
POOLED_SHARE = 0.01
UNIFORM_SHARE = 0.01
# Expected counts are summed as integer multiples of this unit, so the model does not depend on summation order.
COUNT_UNIT = 2.0**-16


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``log_probabilities`` has one row per piece and one column per language."""

    languages: tuple[str, ...]
    pieces: Trie
    log_probabilities: np.ndarray

    def log_likelihoods(self, words: TokenizedTexts) -> np.ndarray:
        """Return each text's log-likelihood per language. The last column is a uniform model for unknown languages."""
        log_probs = np.pad(
            self.log_probabilities,
            [(0, 0), (0, 1)],
            constant_values=-np.log(self.pieces.size),
        )
        word_scores = np.empty((log_probs.shape[1], len(words.distinct)))
        for rows, lattice in _iter_lattices(
            words.distinct, self.pieces, log_probs.shape[1]
        ):
            word_scores[:, rows] = lattice.forward(log_probs)[lattice.last_nodes].T
        text_ids = words.uses.owners
        return np.stack(
            [
                np.bincount(text_ids, scores[words.uses.values], len(words.uses))
                for scores in word_scores
            ],
            axis=1,
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            words = TokenizedTexts.of_letters(texts, MAX_WORD_LENGTH)
            has_letters = words.uses.lengths > 0
            log_likelihoods = self.log_likelihoods(words)[has_letters]
            odds = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
            labels[has_letters] = np.array(self.languages, object)[
                log_likelihoods[:, :-1].argmax(axis=1)
            ]
            scores[has_letters] = odds[:, :-1].max(axis=1) / odds.sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang_pred", "score"]
        )


def read_pieces(path: str) -> list[bytes]:
    """Read the pieces from a tiktoken vocabulary file, where each line holds a base64-encoded piece and its rank."""
    with open(path, "rb") as file:
        return [
            piece for line in file if (piece := base64.b64decode(line.split(b" ")[0]))
        ]


def fit_language_model(
    docs: DataFrame,
    pieces: Sequence[bytes],
    max_docs_per_language: int = 2_000,
    rounds: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit piece probabilities on a sample of at most ``max_docs_per_language`` full texts per language.

    Word counts are computed once for the sample. Each of the ``rounds`` expectation-maximisation (EM) iterations then
    aggregates expected piece counts from them in parallel. Any missing single bytes are added to ``pieces``.
    Rows with a null language are ignored, as are languages whose sampled texts contain no letters.
    """
    if rounds < 1:
        raise ValueError("at least one round is needed")
    trie = Trie.of(
        list(dict.fromkeys([*pieces, *(bytes([byte]) for byte in range(256))]))
    )
    labelled_df = docs.select(
        F.col(id_col).alias("id"),
        F.col(lang_col).cast("string").alias("label"),
        as_utf8(text_col).alias("text"),
    )
    # Sample rows with a null id by text hash. A separate branch avoids reading the other rows' text when counting.
    with_id_df = labelled_df.where(F.isnotnull("id")).withColumn("id", F.xxhash64("id"))
    null_id_df = labelled_df.where(F.isnull("id")).withColumn("id", F.xxhash64("text"))
    sample_df = sample_per_label(
        union_all([with_id_df, null_id_df]), max_docs_per_language, MAX_LANGUAGES
    ).rows
    word_counts_df = materialize(
        sample_df.select("label", "text")
        .mapInArrow(_count_words, "label STRING, word BINARY, n BIGINT")
        .groupBy("label", "word")
        .agg(F.sum("n").alias("n"))
    )
    languages = tuple(
        sorted(
            label for (label,) in word_counts_df.select("label").distinct().collect()
        )
    )
    model = LanguageModel(
        languages,
        trie,
        np.full((trie.size, len(languages)), -np.log(trie.size), np.float32),
    )
    for _ in range(rounds if languages else 0):
        model = _reestimate(model, word_counts_df)
    return model


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and ``score``, its posterior under a uniform prior, to every row.

    The posterior includes an unknown-language class, so text in a script not seen in training scores near 0.

    Predictions use the full text and no other column, and require no shuffle. Texts that are null or have no letters
    get ``und`` with score 0, as do all texts if the model has no languages. Ties go to the first language by name,
    and repeated rows get the same result. Other columns pass through unless a result column has the same name.
    Empty input produces empty output.
    """
    return expand_struct(
        docs,
        map_chunks(as_utf8(text_col), model.predict, "lang_pred STRING, score DOUBLE"),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.65,
    text_col: str = "text",
) -> DataFrame:
    """Return the unmodified rows predicted as one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all languages in the model.
    """
    predictions_df = identify_languages(
        pack_input_columns(docs, text=F.col(text_col)), model
    )
    is_target_language = F.col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    return unpack_input_columns(
        predictions_df.where(is_target_language & (F.col("score") >= min_score))
    )


class _Lattice:
    """The segmentation lattice for a batch of words, with nodes before, between and after each word's bytes."""

    def __init__(self, words: RaggedArray, pieces: Trie) -> None:
        word_ids = words.owners
        starts, lengths, piece_ids = pieces.prefixes(
            words.values, np.arange(len(word_ids)), words.ends[word_ids]
        )
        end_offsets = (starts + lengths - words.starts[word_ids[starts]]).astype(
            np.uint16
        )
        order = np.argsort(end_offsets, kind="stable")
        starts = starts[order]
        self.lengths = lengths[order]
        self.pieces = piece_ids[order]
        self.words = word_ids[starts]
        self.sources = starts + self.words
        self.targets = self.sources + self.lengths
        self.first_nodes = words.starts + np.arange(len(words))
        self.last_nodes = words.ends + np.arange(len(words))
        # Edges with the same length and end offset in their words share no nodes, so they form one vectorised step.
        step_offsets = find_equal_run_offsets(
            end_offsets[order].astype(np.int32) << 16 | self.lengths
        )
        self.steps = [slice(start, stop) for start, stop in pairwise(step_offsets)]

    def forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the log probability of the word prefix ending at each node."""
        return self._sweep(
            log_probabilities, self.first_nodes, self.sources, self.targets, self.steps
        )

    def backward(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the log probability of the word suffix starting at each node."""
        return self._sweep(
            log_probabilities,
            self.last_nodes,
            self.targets,
            self.sources,
            self.steps[::-1],
        )

    def _sweep(
        self,
        log_probabilities: np.ndarray,
        start_nodes: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        steps: list,
    ) -> np.ndarray:
        log_sums = np.full(
            (self.last_nodes[-1] + 1, log_probabilities.shape[1]),
            -np.inf,
            log_probabilities.dtype,
        )
        log_sums[start_nodes] = 0
        for step in steps:
            incoming = log_sums.take(sources[step], axis=0) + log_probabilities.take(
                self.pieces[step], axis=0
            )
            current = log_sums.take(targets[step], axis=0)
            log_sums[targets[step]] = np.maximum(current, incoming) + np.log(
                1 + np.exp(-np.abs(current - incoming))
            )
        return log_sums


def _iter_lattices(
    words: RaggedArray, pieces: Trie, n_languages: int
) -> Iterator[tuple[slice, _Lattice]]:
    prefixed_words = words.with_first(ord(" "))
    for rows in blocks(
        prefixed_words.offsets, MAX_LATTICE_CELLS // max(n_languages, 4)
    ):
        yield rows, _Lattice(prefixed_words.take(rows), pieces)


def _split_by_label(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    labels = batch["label"].dictionary_encode()
    for index, label in enumerate(labels.dictionary.to_pylist()):
        yield label, batch.filter(labels.indices.to_numpy() == index)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label, docs in _split_by_label(batch):
            for rows in iter_chunks(docs["text"]):
                words = TokenizedTexts.of_letters(docs["text"][rows], MAX_WORD_LENGTH)
                word_bytes = words.distinct.to_binary().cast(pa.binary())
                yield pa.record_batch(
                    {
                        "label": pa.repeat(label, len(word_bytes)),
                        "word": word_bytes,
                        "n": words.counts,
                    }
                )


def _expected_piece_counts(
    words: RaggedArray, counts: np.ndarray, pieces: Trie, log_probabilities: np.ndarray
) -> np.ndarray:
    """Return the expected count of each piece in ``words`` under one language, in multiples of `COUNT_UNIT`."""
    piece_counts = np.zeros(pieces.size, np.int64)
    for rows, lattice in _iter_lattices(words, pieces, 1):
        log_alpha = lattice.forward(log_probabilities)
        log_beta = lattice.backward(log_probabilities)
        edge_log_probs = (
            log_alpha[lattice.sources]
            + log_probabilities[lattice.pieces]
            + log_beta[lattice.targets]
        )
        posteriors = np.exp(
            edge_log_probs - log_alpha[lattice.last_nodes][lattice.words]
        )[:, 0]
        np.add.at(
            piece_counts,
            lattice.pieces,
            np.rint(posteriors / COUNT_UNIT).astype(np.int64)
            * counts[rows][lattice.words],
        )
    return piece_counts


def _reestimate(model: LanguageModel, word_counts_df: DataFrame) -> LanguageModel:
    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(model.log_probabilities.shape, np.int64)
        for batch in batches:
            for label, words in _split_by_label(batch):
                lang_index = model.languages.index(label)
                word_bytes = RaggedArray.of_bytes(words["word"])
                log_probs = model.log_probabilities[:, [lang_index]].astype(float)
                piece_counts[:, lang_index] += _expected_piece_counts(
                    word_bytes, words["n"].to_numpy(), model.pieces, log_probs
                )
        cells = np.flatnonzero(piece_counts)
        yield pa.record_batch({"cell": cells, "uses": piece_counts.flat[cells]})

    totals = (
        word_counts_df.mapInArrow(run_e_step, "cell BIGINT, uses BIGINT")
        .groupBy("cell")
        .sum("uses")
        .toArrow()
    )
    piece_counts = np.zeros(model.log_probabilities.shape)
    piece_counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    probs = piece_counts / piece_counts.sum(axis=0)
    smoothed_probs = (
        OWN_SHARE * probs
        + POOLED_SHARE * probs.mean(axis=1, keepdims=True)
        + UNIFORM_SHARE / len(probs)
    )
    return replace(model, log_probabilities=np.log(smoothed_probs).astype(np.float32))
