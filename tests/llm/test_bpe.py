import hashlib
import random
import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from galesift.llm import queries
from galesift.llm.bpe import compile_encoder, decode, encode, find_frequent_words
from galesift.llm.bpe_vocabulary import Vocabulary
from galesift.llm.ragged import RaggedArray
from galesift.llm.transducer import Transducer
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    make_docs_df,
    vocabulary_file,
    with_conflicting_columns,
)
from tests.support import column, data_dir, table

FRAGMENTS = [
    *"'s 't 're 'll 'S ' s l the é 日本 1 ½ . ! 😀 <|endoftext|> <| endoftext|>".split(),
    *" \n\t\x00\x1c\x85\N{NO-BREAK SPACE}\N{EM SPACE}\N{COMBINING ACUTE ACCENT}",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary_file(queries.BPE_VOCABULARY_FILE))


@pytest.fixture(scope="module")
def encoder(documents):
    return queries.build_bpe_encoder(documents)


def assert_encoding_matches_reference(encoder, reference_tokenizer, texts):
    expected = [
        encoding.ids
        for encoding in reference_tokenizer.encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert encoder.ids(pa.array(texts, pa.string())).to_lists().to_pylist() == expected


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=10).map("".join) | st.text(),
        min_size=1,
        max_size=20,
    )
)
def test_encoding_matches_reference_for_arbitrary_text(encoder, library, texts):
    assert_encoding_matches_reference(encoder, library, texts)


def test_pre_token_count_matches_reference_across_unicode_planes(encoder, library):
    code_points = [
        code_point
        for code_point in range(0, sys.maxunicode + 1, 37)
        if not 0xD800 <= code_point < 0xE000
    ]
    text = "".join(
        f"a{chr(code_point)}1{chr(code_point)}.{chr(code_point)}\n"
        for code_point in code_points
    )
    words = encoder.vocabulary.split(pa.array([text]))
    assert len(words.uses.values) == len(library.pre_tokenizer.pre_tokenize_str(text))


def test_encoding_matches_reference_for_very_long_words(encoder, library):
    random_word = "".join(random.Random(0).choices("abcdeé", k=20_000))
    assert_encoding_matches_reference(
        encoder,
        library,
        ["a" * 20_001, " " * 999 + "x", random_word, random_word[:200], "=" * 257],
    )


@pytest.mark.parametrize("sample", [False, True], ids=["odd rows", "sample tables"])
def test_round_trip_query_matches_reference(spark, corpus_dir, library, sample):
    def build_expected_row(doc):
        ids = library.encode(doc.text or "", add_special_tokens=False).ids
        hash_inputs = ",".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        return (
            doc.doc_id,
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs),
        )

    folder = data_dir("sf0.01") if sample else corpus_dir
    docs = queries.read_table(spark, folder, "documents").collect()
    assert sorted(queries.bpe_round_trip(spark, folder).collect()) == sorted(
        map(build_expected_row, docs)
    )


def test_decoding_matches_reference_for_arbitrary_ids(spark, encoder, library):
    rng = random.Random(0)
    sequences = [
        rng.choices([*range(94, 256), 50256, 60000, 1169], k=9) for _ in range(200)
    ]
    tokens_df = table(
        spark,
        enumerate([*sequences, None, [None, -1, 64]]),
        "doc_id INT, token_ids ARRAY<INT>",
    )
    expected = library.decode_batch(sequences, skip_special_tokens=False)
    assert column(decode(tokens_df, encoder.vocabulary), "decoded", "doc_id") == [
        *expected,
        "",
        "a",
    ]


def test_lexicon_contains_most_frequent_words(spark, encoder):
    docs_df = make_docs_df(spark, [" a a a a b b b c c d d e"])
    assert sorted(find_frequent_words(docs_df, encoder.vocabulary, limit=3)) == [
        b" a",
        b" b",
    ]
    assert len(find_frequent_words(docs_df, encoder.vocabulary, limit=99)) == 4


WORDS = st.text("ab\x00é", max_size=4).map(str.encode)


@settings(deadline=None, database=None)
@given(
    st.dictionaries(WORDS, st.lists(st.integers(0, 2), max_size=3).map(tuple)),
    st.lists(WORDS),
)
def test_transducer_returns_ids_only_for_compiled_words(
    tmp_path_factory, entries, extra_words
):
    path = tmp_path_factory.mktemp("lexicon") / "words.arrow"
    path.write_bytes(Transducer.compile(entries).serialize())
    words = [*extra_words, *entries]
    found_mask, ids = Transducer.memory_map(str(path)).look_up(
        RaggedArray.of_bytes(words)
    )
    assert list(found_mask) == [word in entries for word in words]
    assert ids.to_lists().to_pylist() == [
        list(entries[word]) for word in words if word in entries
    ]


def test_words_with_different_ids_share_suffix_states():
    stems = {b"walk": 1, b"talk": 2, b"balk": 3}
    suffixes = {b"ing": 7, b"ed": 8}
    entries = {
        stem + suffix: (stem_id, suffix_id)
        for stem, stem_id in stems.items()
        for suffix, suffix_id in suffixes.items()
    }
    single_stem_entries = {
        word: ids for word, ids in entries.items() if word.startswith(b"w")
    }
    assert (
        Transducer.compile(entries).n_states
        == Transducer.compile(single_stem_entries).n_states
        == 10
    )


def test_encoder_from_empty_corpus_handles_nulls_duplicates_and_conflicting_columns(
    spark, encoder
):
    empty_corpus_encoder = compile_encoder(make_docs_df(spark, []), encoder.vocabulary)
    assert encode(make_docs_df(spark, []), empty_corpus_encoder).isEmpty()
    docs_df = with_conflicting_columns(
        table(spark, [(1, "a é"), (1, "a é"), (None, None)], DOCS_SCHEMA),
        "token_ids",
        "decoded",
    )
    result_df = decode(encode(docs_df, empty_corpus_encoder), encoder.vocabulary)
    assert_conflicting_columns_preserved(result_df)
    assert column(result_df, "decoded", "doc_id") == ["", "a é", "a é"]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.read(vocabulary_file("word_bpe_49k.json"))
