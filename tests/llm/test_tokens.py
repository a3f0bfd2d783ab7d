"""Token counts and byte-level BPE against the libraries whose results they must equal."""

from __future__ import annotations

import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from dealscope.llm import byte_bpe, token_counts, words

# Invented texts with odd spacing, signs and scripts.
ODD = [
    None, "", "   ", "a", "Hello  World\n\n next\tline ", "x y　z \u0085 w", "<|endoftext|> in a text<|endoftext|>now",
    "é café ﬁ İ Σας", "aaaa" * 900, "1234 5678,90 it's we'll", "\U0001f600\U0001f601 ok", "\x00\x1c\x1f b",
]


def _random_texts(n):
    draw = random.Random(4)
    return ["".join(draw.choice("ab  \n\t'sé1中.,the ") for _ in range(draw.randrange(150))) for _ in range(n)]


def _rows(texts):
    return [(i, t, "en", "s") for i, t in enumerate(texts)]


def test_counts_equal_the_library(spark, documents, tokenizer_file, tmp_path):
    texts = ODD + _random_texts(100) + ["same text", "same  text", "same text"]
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    table, cache = documents(_rows(texts)), str(tmp_path / "cache")
    for _ in range(2):  # the second time, all counts come from the cache
        got = token_counts.count_tokens(spark, table, tokenizer_file("word_bpe_49k.json"), cache)
        assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in got.collect()} == {
            i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)
        }
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.select("content").distinct().count()


def test_counts_of_repeated_ids_and_no_rows(spark, documents, tokenizer_file):
    count = lambda rows: token_counts.count_tokens(spark, documents(rows), tokenizer_file("word_bpe_49k.json")).collect()
    assert count([]) == []
    got = count([(1, "one two", "en", "s"), (1, "one", "en", "s"), (None, "one", "en", "s"), (None, "one", "en", "s")])
    assert sorted(r.n_tokens for r in got) == [1, 1, 1, 2]


def test_ids_equal_the_library_and_decode_to_the_text(spark, documents, tokenizer_file):
    file = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    with open(file, "rb") as f:
        library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(f.read()), special_tokens={})
    texts = ODD + _random_texts(300)
    encoded = byte_bpe.encode_documents(spark, documents(_rows(texts)), file)
    got = {r.doc_id: r for r in byte_bpe.decode_documents(spark, encoded, file).collect()}
    for i, text in enumerate(texts):
        assert np.frombuffer(got[i].ids, "<u4").tolist() == library.encode_ordinary(text or "")
        assert bytes(got[i].bytes) == (text or "").encode()


def test_a_merge_of_lower_rank_that_comes_up_goes_first():
    # "bc" merges at 7, and only then "abc" can, which has a lower rank than the next "bc".
    ranks = {bytes((i,)): i + 10 for i in range(256)} | {b"abc": 5, b"bc": 7, b"abcb": 6}
    merges = byte_bpe.Merges(ranks)
    library = tiktoken.Encoding("own", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
    for text in ("abcbc", "bcabcbcabc", "xabcbcx", "aabcbcbc"):
        assert np.frombuffer(byte_bpe.merge_pieces([text.encode()], merges)[0], "<u4").tolist() == library.encode_ordinary(text)


@pytest.mark.parametrize("size", [7, 64, 1 << 18])
def test_word_hashes_name_words(monkeypatch, size):
    monkeypatch.setattr(words, "SLICE_BYTES", size)
    texts = [(t or "").encode() for t in ODD + _random_texts(50)]
    hashes, counts = words.word_hashes(texts)
    fold = lambda w: bytes(b + 32 if 65 <= b <= 90 else b for b in w)
    expected = [[fold(w) for w in t.split()] for t in texts]
    assert counts.tolist() == [len(w) for w in expected]
    names = {}
    for word, h in zip((w for ws in expected for w in ws), hashes.tolist()):
        assert names.setdefault(word, h) == h
    assert len(set(names.values())) == len(names)


def test_new_words_of_many_texts_are_merged_together(monkeypatch):
    codec = byte_bpe.Codec({bytes((i,)): i for i in range(256)} | {b" a": 256, b"bc": 257, b" abc": 258})
    calls, merge = [], byte_bpe.merge_pieces
    monkeypatch.setattr(byte_bpe, "WORDS_AT_ONCE", 10)
    monkeypatch.setattr(byte_bpe, "merge_pieces", lambda pieces, merges: calls.append(len(pieces)) or merge(pieces, merges))
    texts = ["x abc ab bca 1bc  abc" * 5, "", "abc bca ab"] * 20
    assert [codec.decode(ids).decode() for ids in codec.encode(texts)] == texts
    assert len(calls) == 1
