"""Streamed byte-pair encoding against the tokenizers library, on texts made up for the tests."""

import os
import random

import numpy as np
import pytest

from ledgerline.llm.bpe import TextDecoder, encode_texts, read_vocabulary, sufficient_lookahead, vocabulary


@pytest.fixture(scope="module")
def file():
    return read_vocabulary()


@pytest.fixture(scope="module")
def library(file):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(file)


def check(texts, file, library):
    known = vocabulary(file)
    for text, ids in zip(texts, known.encode(texts)):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected, text[:100]
        assert known.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_random_texts_are_encoded_as_the_library_does(file, library):
    rng = random.Random(3)
    alphabets = ["ab", "haha", "=-", "0123abc'", "the quick, brown", "ééΣİs \x1c\x85　x", "\U0001f602\U0001f60d", "日本語 한국어"]
    check(["".join(rng.choices(rng.choice(alphabets), k=rng.choice([0, 1, 9, 70, 900]))) for _ in range(600)], file, library)


def test_words_longer_than_a_window(file, library):
    rng = random.Random(4)
    words = ["a" * 5000, "ha" * 4000, "".join(rng.choices("etaoinshrdlu", k=20_000)), "=" * 3000 + "x"]
    check(words + [" ".join(words)], file, library)


def test_special_tokens_and_every_kind_of_character(file, library):
    check(["<|endoftext|>", "a<|startoftext|>B<|endoftext|><|endoftext|> x", "<|endoftext", "", " \n"], file, library)
    check(["".join(f"a{chr(c)}b " for c in range(k, k + 512) if not 0xD800 <= c < 0xE000) for k in range(0, 0x3400, 512)], file, library)


def test_tokens_before_the_lookahead_are_final():
    # b merges with c unless the a before it took it; each change travels one merge further to the left.
    merges = [("b", "c"), ("a", "b"), ("x", "ab")]
    assert sufficient_lookahead(merges, dict.fromkeys("abcx", 1)) == 3
    with pytest.raises(ValueError):
        sufficient_lookahead([("ab", "c")], dict.fromkeys("abc", 1))


def test_characters_spread_over_tokens_are_held_back():
    decoder = TextDecoder([b"\xc3", b"\xa9", b"!"])
    assert [decoder.feed([0]), decoder.feed([1, 2]), decoder.feed([0]), decoder.finish()] == ["", "é!", "", "�"]


def test_tables_of_texts(spark, file, library):
    text = "a line that repeats " * 20_000
    rows = [(1, None, "x"), (2, "", "x"), (None, "no id", "x"), (3, text, "x"), (3, text, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = encode_texts(documents, file, decode=True).collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens"]) for r in got) == [(0, 2), (1, 0), (2, 0), (3, 80_000), (3, 80_000)]
    assert encode_texts(documents.limit(0), file).collect() == []


def test_whole_documents(spark, data_root, file, library):
    documents = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    texts = {r["doc_id"]: r["text"] or "" for r in documents.collect()}
    got = encode_texts(documents, file, decode=True).collect()
    assert len(got) == len(texts)
    for r in got:
        expected = library.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == expected
        assert r["decoded"] == library.decode(expected, skip_special_tokens=False)
