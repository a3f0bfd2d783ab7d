"""Token alignment against a plain comparison of both libraries' whole encodings."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256
from itertools import accumulate

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dealscope.llm import token_alignment

# Invented texts with odd spacing, signs and scripts; the second tokenizer reads the bar-like sign as a space.
ODD = [
    None, "", " ", "   ", "a ", "a  b", " a", "\n \n ", "x\t y\n\n z  ", "é  é　 x", "日本語 テキスト", "low▁line", "<|endoftext|> <s> </s>",
    "a\x1c b \x00", "don't we'll 1234 5678,90", "aaaa" * 500, "same text again", "same text again",
]


def _expected(texts, byte_level_file, piece_file):
    a_side, b_side = Tokenizer.from_file(byte_level_file), SentencePieceProcessor(model_file=piece_file)
    a_side.encode_special_tokens = True
    signs = token_alignment.byte_of_sign()
    a_text = {i: bytes(signs[c] for c in t) for t, i in a_side.get_vocab().items() if not t.startswith("<|")}
    b_text = [bytes((int(p[3:5], 16),)) if b_side.is_byte(i) else p.replace("▁", " ").encode() for i in range(b_side.get_piece_size()) for p in [b_side.id_to_piece(i)]]
    found = []
    for text in texts:
        a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        if b"".join(b_text[i] for i in b) != b"".join(a_text[i] for i in a):
            a, b = [], []
        a_ends, b_ends = (list(accumulate(len(of[i]) for i in ids)) for of, ids in ((a_text, a), (b_text, b)))
        groups, links, start = [], [], 0
        for end in sorted(set(a_ends) & set(b_ends)):
            sides = [[i for i, e in zip(ids, ends) if start < e <= end] for ids, ends in ((a, a_ends), (b, b_ends))]
            groups.append("|".join(",".join(map(str, side)) for side in sides))
            links.append((sides[0][-1], sides[1][-1]))
            start = end
        found.append((len(a), len(b), ";".join(groups), links))
    counts = Counter(link for *_, links in found for link in links)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    return [
        (a, b, len(links), groups, len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links))
        for a, b, groups, links in found
    ]


def test_alignment_equals_whole_encodings(spark, documents, tokenizer_file, monkeypatch):
    draw = random.Random(6)
    texts = ODD + ["".join(draw.choice("ab  \n\t'sé1中.,the ") for _ in range(draw.randrange(120))) for _ in range(150)]
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    got = token_alignment.align_documents(spark, documents([(i, t, "en", "s") for i, t in enumerate(texts)]), *files)
    rows = got.collect()
    assert all(r.groups_sha256 == (sha256(r.groups.encode()).hexdigest() if r.groups else "") for r in rows)
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.groups, r.n_links, r.n_best, r.count_sum) for r in rows}
    assert got == dict(enumerate(_expected(texts, *files)))


def test_alignment_of_repeated_ids_and_no_rows(spark, documents, tokenizer_file):
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    align = lambda rows: token_alignment.align_documents(spark, documents(rows), *files).collect()
    assert align([]) == []
    assert [r.n_a for r in align([(1, None, "en", "s")])] == [0]
    got = align([(1, "one", "en", "s"), (1, "one", "en", "s"), (None, "one two", "en", "s")])
    assert sorted((r.n_links, r.count_sum) for r in got) == [(1, 3), (1, 3), (2, 4)]


def test_long_texts_are_read_in_parts(monkeypatch, tokenizer_file):
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as a, open(tokenizer_file("piece_bpe_32k.model"), "rb") as b:
        aligner = token_alignment.Aligner(a.read(), b.read())
    text = "one  two three\n four five " * 20
    whole = [w for part in aligner.words(text) for w in part]
    monkeypatch.setattr(token_alignment, "PART_CHARS", 10)
    parts = list(aligner.words(text))
    assert len(parts) > 10 and [w for part in parts for w in part] == whole


def _aligner(tokenizer_file):
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as a, open(tokenizer_file("piece_bpe_32k.model"), "rb") as b:
        return token_alignment.Aligner(a.read(), b.read())


def _plain(aligned):
    sizes, groups, links = aligned
    return list(zip(sizes.tolist(), groups.to_pylist(), links.to_pylist()))


def test_new_words_of_many_texts_are_encoded_together(monkeypatch, tokenizer_file):
    aligner, calls = _aligner(tokenizer_file), []
    encode = aligner.b.encode
    monkeypatch.setattr(aligner.b, "encode", lambda text: calls.append(text) or encode(text))
    texts = [f"word{i} of{i} text" for i in range(300)]
    found = _plain(aligner.align(texts))
    assert len(calls) == 1
    aligner.forget()
    assert found == [x for text in texts for x in _plain(aligner.align([text]))]


def test_frequent_words_are_remembered(monkeypatch, tokenizer_file):
    aligner = _aligner(tokenizer_file)
    texts = ["the of the of", "the of rare", "the\tof", "", "low▁line", "the of once"]
    expected = _plain(aligner.align(texts))
    aligner.forget()
    monkeypatch.setattr(token_alignment, "WORDS_REMEMBERED", 3)
    monkeypatch.setattr(token_alignment, "WORDS_KEPT", 2)
    assert [x for text in texts for x in _plain(aligner.align([text]))] == expected
    assert {"the", "of"} <= aligner.known.keys() and "rare" not in aligner.known
