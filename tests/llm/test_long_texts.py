"""Test that processing long texts in sections bounds memory without changing results. Obfuscated words are synthetic."""

import random
import tracemalloc
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from galesift.llm import queries, simhash, texts
from galesift.llm.bpe_vocabulary import Vocabulary
from galesift.llm.deobfuscation import CharacterModel, count_ngrams_in_words
from galesift.llm.texts import TokenizedTexts, iter_sections
from tests.llm import made_up
from tests.llm.support import vocabulary_file

FRAGMENTS = [
    *"the th1ng t h ING annn 's 'll ' é Σ 日本 12 . , ! ? * - 😀 <|endoftext|>".split(),
    *"     \n\n\t\r\x00\x1c\x85\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}\N{COMBINING ACUTE ACCENT}",
]
READERS = ["letters", "bpe words", "restored", "1-word shingles", "3-word shingles"]


def serialize_words(words):
    return words.distinct.to_binary().to_pylist(), words.uses.values.tobytes()


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(vocabulary_file(queries.BPE_VOCABULARY_FILE))


@pytest.fixture(scope="module")
def readers(vocabulary):
    words = (
        made_up.generate_text(random.Random(0), 2000).lower().replace(".", "").split()
    )
    char_model = CharacterModel.of_counts(
        count_ngrams_in_words(pa.array(words), np.ones(len(words)))
    )
    return {
        "letters": lambda text: serialize_words(
            TokenizedTexts.of_letters(text, longest=8)
        ),
        "bpe words": lambda text: serialize_words(vocabulary.split(text)),
        "restored": char_model.restore,
        "1-word shingles": lambda text: simhash._compute_fingerprints(text, 1),
        "3-word shingles": lambda text: simhash._compute_fingerprints(text, 3),
    }


@pytest.mark.parametrize("name", READERS)
@settings(deadline=None, database=None, max_examples=150)
@given(
    st.lists(st.sampled_from(FRAGMENTS), min_size=3, max_size=60).map("".join),
    st.integers(1, 6),
)
def test_result_is_independent_of_section_size(readers, name, text, section_chars):
    expected = readers[name](pa.array([text]))
    with patch.object(texts, "SECTION_CHARS", section_chars):
        assert readers[name](pa.array([text])) == expected


@pytest.mark.parametrize("name", READERS)
def test_peak_memory_is_bounded_for_long_text(readers, name, monkeypatch):
    monkeypatch.setattr(texts, "SECTION_CHARS", 30_000)
    text = pa.array([(made_up.generate_text(random.Random(1), 30_000) + "\n") * 10])
    tracemalloc.start()
    readers[name](text)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 5 * text.nbytes


def test_splits_only_single_text_batches_at_word_boundaries(monkeypatch):
    def split_sections(values):
        return [
            section.to_pylist()
            for section in iter_sections(pa.array(values, pa.string()))
        ]

    monkeypatch.setattr(texts, "SECTION_CHARS", 2)
    assert split_sections(["a b unbroken\n c"]) == [["a b"], [" unbroken"], ["\n c"]]
    assert split_sections(["a b c", "d e f"]) == [["a b c", "d e f"]]
    assert split_sections([None]) == split_sections([""]) == [[""]] and split_sections(
        []
    ) == [[]]


def test_multiword_special_token_is_not_split(vocabulary, monkeypatch):
    monkeypatch.setattr(texts, "SECTION_CHARS", 2)
    monkeypatch.setitem(vocabulary.specials, b"<new page>", 50_257)
    assert serialize_words(vocabulary.split(pa.array(["a<new page>b"])))[0] == [
        b"a",
        b"<new page>",
        b"b",
    ]
