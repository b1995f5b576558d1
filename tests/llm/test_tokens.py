from __future__ import annotations

import random

import pytest
from corpus import DOCUMENT_SCHEMA, documents, make_texts
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedloom.llm.encoding import byte_pairs, encode_documents
from feedloom.llm.token_counts import count_pieces
from feedloom.llm.vocabulary import default_vocabulary, parse_tokens, read_vocabulary

ODD_TEXTS = [
    "it's  we'll\n\n I'd've 'tis",
    "<|endoftext|> in  <|endoftext|><|endoftext|>the text <|endoftext",
    "tabs\t\tand \x1c\x1f\x85\xa0  blanks  　x",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa " * 3,
    "½ ² Ⅷ ٣ 漢字 ไทย é 👩‍👩‍👧 \x00\x7f",
    "unbelievable,unbelievably... antidisestablishmentarianism!!!" + "x" * 3000,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_vocabulary())


def test_ids_equal_the_tokenizers_library(spark, library):
    texts = make_texts() + ODD_TEXTS
    for row in encode_documents(documents(spark, texts)).collect():
        want = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == want, row.doc_id
        assert row.decoded == library.decode(want, skip_special_tokens=False) == (texts[row.doc_id] or "")


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("aeinrsth 'S.,\n\t9éß漢\x1c\x85 <|>"), max_size=60) | st.text(max_size=30))
def test_any_text_encodes_as_in_the_library(library, text):
    model = byte_pairs(read_vocabulary(default_vocabulary()))
    ids = model.encode(text)
    assert ids == library.encode(text, add_special_tokens=False).ids
    assert model.decode(ids) == text


def test_piece_counts_equal_greedy_cutting(spark):
    tokens = set(parse_tokens(read_vocabulary(default_vocabulary())))
    longest = max(map(len, tokens))
    rng = random.Random(3)
    texts = make_texts() + ODD_TEXTS + ["".join(rng.choices("aeinorst ", k=200)) for _ in range(50)]

    def greedy(word: bytes) -> int:
        n, word = 0, b" " + word
        while word:
            size = next(k for k in range(min(longest, len(word)), 0, -1) if word[:k] in tokens)
            n, word = n + 1, word[size:]
        return n

    for row in count_pieces(documents(spark, texts)).collect():
        found = (texts[row.doc_id] or "").encode().split()
        assert (row.n_words, row.n_tokens) == (len(found), sum(map(greedy, found)))


def test_empty_table_and_null_ids(spark):
    empty = spark.createDataFrame([], DOCUMENT_SCHEMA)
    assert encode_documents(empty).count() == count_pieces(empty).count() == 0
    twice = spark.createDataFrame([(None, "a b", None, None, None, None, None)] * 2, DOCUMENT_SCHEMA)
    assert [tuple(r) for r in count_pieces(twice).collect()] == [(None, 2, 2)] * 2
    assert [r.ids for r in encode_documents(twice).collect()] == [[64, 275]] * 2
