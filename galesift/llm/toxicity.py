"""Deobfuscate texts and score them for toxicity.

Each text is normalized by `deobfuscation`, then scored by a logistic regression over its cues: words and word
prefixes that occur mostly in toxic texts. Regularization keeps a cue only if the others cannot explain the same
documents, so harmless words in a heavily duplicated toxic text get zero weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galesift.llm.automata import Trie
from galesift.llm.columns import expand_struct
from galesift.llm.deobfuscation import (
    CharacterModel,
    count_character_ngrams,
    deobfuscate_text,
)
from galesift.llm.ragged import RaggedArray, deduplicate_spans
from galesift.llm.sampling import sample_per_label
from galesift.llm.texts import TokenizedTexts, as_utf8, iter_chunks, map_chunks
from galesift.session import materialize

# A cue is either a whole word followed by a space, or a word prefix with one of these lengths in bytes.
STEM_BYTES = (4, 5, 6, 7, 8)
MAX_CUE_LENGTH = 48
MIN_CUE_DOCUMENTS = 2
# Pseudo-count of documents that smooths each cue's toxic rate toward the corpus base rate.
PRIOR_DOCUMENTS = 4
L1_PENALTY, L2_PENALTY = 0.3, 0.05
FIT_SWEEPS = 40
# One heavily duplicated text can fill the cue list. While the false negative rate exceeds TOLERATED_MISSES, the
# false negatives are searched for more cues.
SEARCHES, TOLERATED_MISSES = 3, 0.05
FEATURE_SCHEMA = "n_words BIGINT, cues ARRAY<INT>, strengths ARRAY<DOUBLE>"


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier with log odds ``bias + length_weight * ln(1 + words)`` plus the weighted cue strengths."""

    characters: CharacterModel
    cues: tuple[bytes, ...]
    weights: np.ndarray
    length_weight: float
    bias: float

    def score(self, texts: pa.Array) -> pa.Array:
        return self.score_restored(self.characters.restore(texts))

    def score_restored(self, texts: pa.Array) -> pa.Array:
        return pa.array(self._probabilities(_Features.of(texts, Trie.of(self.cues))))

    def _probabilities(self, features: _Features) -> np.ndarray:
        return _sigmoid(
            self.bias
            + self.length_weight * np.log1p(features.n_words)
            + features.dot(self.weights)
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs_per_class: int = 15_000,
    max_cues: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit the character model on all texts and the classifier on a stratified sample of the labelled ones.

    ``labels`` holds ids with a label of 0 or 1. Other labels are ignored, and an id with both is treated as toxic.
    The sample has at most ``max_docs_per_class`` ids per class and is reweighted to the true class proportions.
    Spark selects at most ``max_cues`` cues from it per round, and only their occurrences are collected to the
    driver. Without labels, all scores are low.
    """
    char_model = CharacterModel.of_counts(count_character_ngrams(docs, text_col))
    valid_labels = (
        labels.select(
            F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
        )
        .where("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    sample = sample_per_label(valid_labels, max_docs_per_class, max_labels=2)
    examples = materialize(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(F.broadcast(sample.rows), "id")
        .repartition(docs.sparkSession.sparkContext.defaultParallelism, "id")
        .groupBy("id", "label")
        .agg(F.max("text").alias("text"))
        .select("id", "label", deobfuscate_text("text", char_model).alias("text"))
    )
    n_sampled = dict(examples.groupBy("label").count().collect())
    class_weights = np.array(
        [
            sample.totals[label] / n_sampled[label] if label in n_sampled else 1.0
            for label in (0, 1)
        ]
    )
    class_weights /= class_weights.min()

    cues = ()
    remaining_examples = examples
    class_sizes = dict(n_sampled)
    for _ in range(SEARCHES):
        candidates = tuple(
            dict.fromkeys(
                cues + _select_candidate_cues(remaining_examples, class_sizes, max_cues)
            )
        )
        model, class_sizes[1] = _fit_cues(
            examples, candidates, class_weights, char_model
        )
        if class_sizes[1] <= TOLERATED_MISSES * n_sampled.get(1, 0):
            break
        predicted_negative = (
            map_chunks(F.col("text"), model.score_restored, "DOUBLE") < 0.5
        )
        cues = model.cues
        remaining_examples = materialize(
            examples.where(predicted_negative | (F.col("label") == 0))
        )
    return model


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score`` (the toxicity probability) and ``predicted`` (1 if ``score >= threshold``) to every row.

    Scoring uses only the text, reads it in full and needs no shuffle. Null and empty texts are scored as texts
    with no words, and duplicate rows get the same score. Other columns pass through unless their names collide
    with an output column. Empty input returns an empty result.
    """
    scored = expand_struct(
        docs,
        F.struct(map_chunks(as_utf8(text_col), model.score, "DOUBLE").alias("score")),
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


@dataclass(frozen=True)
class _Features:
    """Word count and matched cues for each text. A cue's strength saturates as its term frequency grows."""

    n_words: np.ndarray
    cues: RaggedArray
    strengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, cues: Trie) -> _Features:
        words = TokenizedTexts.of_letters(texts)
        padded = words.distinct.with_last(ord(" "))
        word_ids, _, cue_ids = cues.prefixes(padded.values, padded.starts, padded.ends)
        cues_by_word = RaggedArray.of_lengths(
            cue_ids[np.argsort(word_ids)], np.bincount(word_ids, minlength=len(padded))
        )
        cues_by_text, counts = _count_values_per_row(cues_by_word.joined(words.uses))
        return cls(words.uses.lengths, cues_by_text, 2 - 1 / counts)

    @classmethod
    def from_arrow(cls, table: pa.Table) -> _Features:
        cues, strengths = (
            RaggedArray.of_lists(table[name].combine_chunks())
            for name in ("cues", "strengths")
        )
        return cls(table["n_words"].to_numpy(), cues, strengths.values)

    def to_arrow(self) -> pa.Array:
        columns = [
            self.n_words,
            self.cues.to_lists(),
            RaggedArray(self.strengths, self.cues.offsets).to_lists(),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "cues", "strengths"])

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.cues.owners, self.strengths * weights[self.cues.values], len(self.cues)
        )


def _count_values_per_row(rows: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return each row's distinct values and their counts within that row."""
    pairs, counts = np.unique(rows.owners << 32 | rows.values, return_counts=True)
    return (
        RaggedArray.of_lengths(
            pairs.astype(np.int32), np.bincount(pairs >> 32, minlength=len(rows))
        ),
        counts,
    )


def _count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunks(batch["text"]):
            words = TokenizedTexts.of_letters(batch["text"][chunk])
            labels = batch["label"][chunk].to_numpy()
            padded = words.distinct.with_last(ord(" "))
            for min_length, max_length in zip(
                (1, *(n + 1 for n in STEM_BYTES)), (*STEM_BYTES, MAX_CUE_LENGTH)
            ):
                ends = np.minimum(padded.ends, padded.starts + max_length)
                cues, word_to_cue = deduplicate_spans(
                    padded.values, padded.starts, ends
                )
                cues_by_text, _ = _count_values_per_row(
                    RaggedArray(word_to_cue[words.uses.values], words.uses.offsets)
                )
                counts = {
                    "cue": cues.to_binary().cast(pa.binary()),
                    "n_docs": np.bincount(cues_by_text.values),
                    "n_toxic": np.bincount(
                        cues_by_text.values, labels[cues_by_text.owners]
                    ).astype(np.int64),
                }
                yield pa.record_batch(counts).filter(cues.lengths >= min_length)


def _select_candidate_cues(
    examples: DataFrame, class_sizes: dict[int, int], max_cues: int
) -> tuple[bytes, ...]:
    """Select the cues with the highest rate of toxic documents, smoothed to discount rare cues."""
    base_rate = class_sizes.get(1, 0) / max(sum(class_sizes.values()), 1)
    smoothed_rate = (F.col("n_toxic") + PRIOR_DOCUMENTS * base_rate) / (
        F.col("n_docs") + PRIOR_DOCUMENTS
    )
    ranked = (
        examples.select("label", "text")
        .mapInArrow(_count_cues, "cue BINARY, n_docs BIGINT, n_toxic BIGINT")
        .groupBy("cue")
        .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_toxic").alias("n_toxic"))
        .where((F.col("n_toxic") >= MIN_CUE_DOCUMENTS) & (smoothed_rate > base_rate))
        .orderBy(smoothed_rate.desc(), "cue")
    )
    return tuple(bytes(row.cue) for row in ranked.limit(max_cues).collect())


def _fit_cues(
    examples: DataFrame,
    cues: tuple[bytes, ...],
    class_weights: np.ndarray,
    char_model: CharacterModel,
) -> tuple[ToxicityModel, int]:
    """Fit a model, prune its zero-weight cues, and return it with its number of false negatives."""
    trie = Trie.of(cues)
    features_expr = map_chunks(
        F.col("text"),
        lambda texts: _Features.of(texts, trie).to_arrow(),
        FEATURE_SCHEMA,
    )
    table = expand_struct(examples, features_expr).drop("text").toArrow().sort_by("id")
    features = _Features.from_arrow(table)
    labels = table["label"].to_numpy()
    model = ToxicityModel(
        char_model,
        cues,
        *_fit_logistic_regression(features, labels, class_weights[labels], len(cues)),
    )
    pruned = replace(
        model,
        cues=tuple(compress(cues, model.weights)),
        weights=model.weights[model.weights > 0],
    )
    return pruned, int(labels[model._probabilities(features) < 0.5].sum())


def _fit_logistic_regression(
    features: _Features, labels: np.ndarray, sample_weights: np.ndarray, n_cues: int
) -> tuple[np.ndarray, float, float]:
    """Fit non-negative cue weights, the length weight and the bias by coordinate descent with damped Newton steps."""
    cue_order = np.argsort(features.cues.values, kind="stable")
    rows_by_cue = RaggedArray.of_lengths(
        features.cues.owners[cue_order],
        np.bincount(features.cues.values, minlength=n_cues),
    )
    strengths = RaggedArray(features.strengths[cue_order], rows_by_cue.offsets)
    log_lengths = np.log1p(features.n_words)
    mean_log_length = log_lengths.sum() / max(len(log_lengths), 1)
    base_log_odds = np.log(
        (sample_weights @ labels + 0.5) / (sample_weights @ (1 - labels) + 5)
    )
    all_rows = np.arange(len(labels))
    columns = [(rows_by_cue.row(cue), strengths.row(cue)) for cue in range(n_cues)]
    columns += [
        (all_rows, log_lengths - mean_log_length),
        (all_rows, np.ones(len(labels))),
    ]

    weights = np.zeros(len(columns))
    log_odds = np.full(len(labels), base_log_odds)
    for sweep in range(FIT_SWEEPS):
        # Zero-weight cues rarely re-enter the active set, so most sweeps skip them.
        for index in (
            range(len(columns)) if sweep % 10 == 0 else np.flatnonzero(weights)
        ):
            rows, values = columns[index]
            probs = _sigmoid(log_odds[rows])
            is_cue = index < n_cues
            gradient = (
                sample_weights[rows] * (probs - labels[rows])
            ) @ values + L2_PENALTY * weights[index]
            hessian = (
                sample_weights[rows] * probs * (1 - probs)
            ) @ values**2 + L2_PENALTY
            step = min(
                max(
                    -(gradient + L1_PENALTY * is_cue) / hessian,
                    -1.0,
                    -weights[index] if is_cue else -1.0,
                ),
                1.0,
            )
            weights[index] += step
            log_odds[rows] += step * values
    length_weight, offset = weights[n_cues:]
    return (
        weights[:n_cues],
        float(length_weight),
        float(base_log_odds + offset - length_weight * mean_log_length),
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
