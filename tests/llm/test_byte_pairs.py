"""Byte-pair ids and decoded texts against the tokenizer library's own."""

import hashlib
import os
import random

import numpy as np
import pytest

from curbscan.llm import byte_pairs

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def coder():
    return byte_pairs.BytePairs(open(PATH, encoding="utf-8").read())


def test_random_texts_have_the_same_ids(coder, tokenizer):
    rng = random.Random(3)
    # The last ones are a character of a recent version of Unicode and one that no version has.
    parts = ["a", "aa", "aaa", " ", "  ", "\n", "\t", "the", "ing", "é", "漢", "ſ", "1", "22", "'s", "'S", ".", "--", "==", "\x00",
             "<|endoftext|>", "<|endof", "tion", "\xa0", "　", "🙂", "Ᲊ", "՘"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(8000)]
    texts += ["".join(rng.choices("aeinrst", k=rng.randint(1, 60))) for _ in range(4000)]
    texts += [c * n for c in "a =\n" for n in range(150)] + ["ab" * 5000]
    for text in texts:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == ids, text
        assert coder.decode(coder.encode(text)) == tokenizer.decode(ids, skip_special_tokens=False)


def test_any_ids_decode_as_the_library_does(coder, tokenizer):
    rng = random.Random(4)
    for _ in range(5000):
        ids = [rng.randrange(tokenizer.get_vocab_size()) for _ in range(rng.randint(0, 6))]
        assert coder.decode(np.array(ids, "<u4").tobytes()) == tokenizer.decode(ids, skip_special_tokens=False)


def test_words_of_a_large_vocabulary_are_encoded_once():
    coder = byte_pairs.BytePairs(open(PATH, encoding="utf-8").read())
    text = " ".join(f"{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676 % 26)}{chr(97 + i // 17576)}" for i in range(150_000))
    ids = coder.encode(text)
    coder.packed.encode = None  # any word not kept would now fail
    assert coder.encode(text) == ids


def test_unknown_ids_decode_to_nothing(coder, tokenizer):
    a, b = (tokenizer.encode(t, add_special_tokens=False).ids for t in ("left", "right"))
    assert coder.decode(np.array([*a, 4_000_000_000, *b], "<u4").tobytes()) == "leftright"


def test_other_kinds_of_tokenizers_are_refused():
    with pytest.raises(ValueError):
        byte_pairs.BytePairs(open(PATH.replace("byte_bpe_50k", "word_bpe_49k"), encoding="utf-8").read())


def test_rows_of_any_kind_keep_their_place(spark):
    # Made-up rows: null and empty texts, a null id, repeated rows, a long text and a column called like the result.
    rows = [(1, None, "x"), (2, "", "x"), (None, "a b", "x"), (3, "same", "x"), (3, "same", "x"), (4, "long text " * 50_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    found = byte_pairs.with_decoded_text(byte_pairs.with_token_ids(docs, PATH), PATH).collect()
    assert sorted((r.doc_id or 0, r.decoded) for r in found) == sorted((i or 0, t or "") for i, t, _ in rows)
    assert byte_pairs.with_token_ids(docs.limit(0), PATH).count() == 0


def test_every_document_has_its_checksums(spark, sf0001, tokenizer):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(sf0001 + "/documents.parquet").collect()}
    found = byte_pairs.document_token_ids(spark, sf0001, os.path.dirname(PATH)).collect()
    assert len(found) == len(texts)
    for r in found:
        ids = tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(texts[r.doc_id].encode()).hexdigest())
