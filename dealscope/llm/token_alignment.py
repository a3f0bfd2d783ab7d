"""Alignment of two tokenizers' tokens over the same text.

Tokens of both tokenizers are placed by the byte at which they end. An end-to-index dictionary for each side
gives the ends that both share; sorted, these cut both id lists into groups that cover the same bytes. In each
group, the tokens that end together are linked.

Neither tokenizer has tokens that go on from a sign to a space, so no token crosses the start of a word, and a
text's groups are those of its words. Each Python worker aligns the new words of many texts together, and
remembers them; when there are too many, it forgets those that it met least.

Of two tokens that end together, one's bytes are the end of the other's. So the vocabularies bound the number of
different links, whatever the size of the corpus (about half a million for vocabularies of 50,000 tokens), and
their counts fit in memory everywhere.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, count, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm.tables import stored
from dealscope.llm.words import in_turns
from dealscope.session import ship_package

#: Words whose alignment a Python worker remembers at most between texts, and how many of them it then keeps.
WORDS_REMEMBERED = 250_000
WORDS_KEPT = 150_000
#: Characters of a text read at a time, bytes of short texts aligned together, and words encoded at a time.
PART_CHARS = 1 << 18
TEXT_BYTES_AT_ONCE = 1 << 20
WORDS_AT_ONCE = 2000
#: Bytes of links that are looked up, and counted, at a time; a link has six.
LINK_BYTES_AT_ONCE = 6 << 17
#: A link as one number: the first tokenizer's id above these bits, the second's below.
ID_BITS = 24

# A word starts at a space after another character; spaces at the end of a text belong to its last word.
_WORD_START = re.compile(r"(?<=\S)(?= +\S)")
_MORE_SPACE = re.compile(r" (?<=\s )")

_LOADED: dict[int, "Aligner"] = {}


def byte_of_sign() -> dict[str, int]:
    """The byte that each sign of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, for the characters from 256 on.
    """
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def packed(links: np.ndarray) -> bytes:
    """Links as six bytes each, highest first."""
    return links.astype(">i8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def unpacked(links: bytes) -> np.ndarray:
    """The links that ``packed`` gave."""
    six = np.frombuffer(links, dtype=np.uint8).reshape(-1, 6)
    return np.pad(six, ((0, 0), (2, 0))).view(">i8").astype(np.int64).ravel()


def shared_ends(a_ends: list[int], b_ends: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ends that both sides have, in order, and how many tokens of either side lie before or at each."""
    a_index, b_index = dict(zip(a_ends, count(1))), dict(zip(b_ends, count(1)))
    ends = sorted(a_index.keys() & b_index.keys())
    return tuple(np.array(x, dtype=np.int64) for x in (ends, [*map(a_index.__getitem__, ends)], [*map(b_index.__getitem__, ends)]))


def joined(values: pa.Array, at: np.ndarray, sign: str | bytes) -> pa.Array:
    """Values from each place in ``at`` up to the next as one, with the sign between them."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(at, pa.int32()), values), pa.scalar(sign, values.type))


def split_words(text: str) -> Iterator[list[str]]:
    """Words of a text without the space in front of each, a part of the text at a time; an empty text has none."""
    text, at = text and " " + text, 0
    while at < len(text):
        cut = _WORD_START.search(text, at + PART_CHARS)
        part, at = text[at + 1 : cut.start() if cut else len(text)], cut.start() if cut else len(text)
        if part[:1] == " " or part[-1:] == " " or _MORE_SPACE.search(part):
            yield [w[1:] for w in _WORD_START.split(" " + part)]
        else:
            yield part.split(" ")


def texts_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold few bytes of text, or one long text at their end."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(size // TEXT_BYTES_AT_ONCE)) + 2
        for start, end in pairwise([0, *cuts[cuts < len(size)].tolist(), len(size)]):
            if end > start:
                yield batch.slice(start, end - start)


class Aligner:
    """Both tokenizers, and the words that they have aligned."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = SentencePieceProcessor(model_proto=pieces)
        signs = byte_of_sign()
        special = {t["id"] for t in json.loads(byte_level).get("added_tokens", [])}
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.a_bytes[i] = b"" if i in special else bytes(map(signs.__getitem__, token))
        self.b_bytes = [
            bytes((int(p[3:5], 16),)) if self.b.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        ]
        self.a_size, self.b_size = (np.array([*map(len, x)], dtype=np.int64) for x in (self.a_bytes, self.b_bytes))
        #: Each id as text with the sign after it: ids of the first tokenizer inside and at the end of a group, then the
        #: second's inside and at the end of a group, and at the end of a word.
        blocks = ((",", self.a_bytes), ("|", self.a_bytes), (",", self.b_bytes), (";", self.b_bytes), ("", self.b_bytes))
        self.texts = pa.array([f"{i}{sign}" for sign, ids in blocks for i in range(len(ids))])
        self.forget()

    def forget(self) -> None:
        #: Number of each word, by its text without the space in front; numbers ascend.
        self.known: dict[str, int] = {}
        #: By number of the word: its groups as text, its links, how many tokens and groups it has, and how often it came.
        #: A word that a tokenizer doesn't keep byte for byte has no groups.
        self.groups = pa.array([], pa.string())
        self.links = pa.array([], pa.binary())
        self.sizes = np.zeros((0, 3), dtype=np.int64)
        self.times = np.zeros(0, dtype=np.int64)

    def forget_rare(self) -> None:
        """Keep the words that came most often; what came long ago counts less."""
        kept = np.sort(np.argsort(-self.times, kind="stable")[:WORDS_KEPT])
        words = list(self.known)
        self.known = {words[i]: number for number, i in enumerate(kept.tolist())}
        self.groups, self.links = self.groups.take(pa.array(kept)), self.links.take(pa.array(kept))
        self.sizes, self.times = self.sizes[kept], self.times[kept] // 2

    def _align_words(self, words: list[str]) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray]]:
        """Groups, links and sizes of words, each with a space in front of it; no token crosses from one into the next."""
        text = " ".join(words)
        # The second tokenizer puts a space in front of what it is given.
        a, b = self.a.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids, self.b.encode(text)
        data = (" " + text).encode()
        if any(b"".join(map(of.__getitem__, ids)) != data for of, ids in ((self.a_bytes, a), (self.b_bytes, b))):
            if len(words) > 1:
                half = len(words) // 2
                yield from self._align_words(words[:half])
                yield from self._align_words(words[half:])
            else:
                yield pa.array([""]), pa.array([b""]), np.zeros((1, 3), dtype=np.int64)
            return
        a, b = np.array(a, dtype=np.int64), np.array(b, dtype=np.int64)
        ends, a_to, b_to = shared_ends(np.cumsum(self.a_size[a]).tolist(), np.cumsum(self.b_size[b]).tolist())
        links = packed(a[a_to - 1] << ID_BITS | b[b_to - 1])

        # Each word ends where a group ends.
        word_ends = np.cumsum([len(w.encode()) + 1 for w in words])
        last = np.append(0, np.searchsorted(ends, word_ends) + 1)
        a_word, b_word = np.append(0, a_to)[last], np.append(0, b_to)[last]

        # The ids of all groups in one list: a group's of the first side, then its of the second.
        order = np.empty(len(a) + len(b), dtype=np.int64)
        a_group, b_group = np.searchsorted(a_to, np.arange(len(a)), side="right"), np.searchsorted(b_to, np.arange(len(b)), side="right")
        a_sign, b_sign = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
        a_sign[a_to - 1], b_sign[b_to - 1], b_sign[b_word[1:] - 1] = len(self.a_bytes), len(self.b_bytes), 2 * len(self.b_bytes)
        order[np.arange(len(a)) + np.append(0, b_to)[a_group]] = a + a_sign
        order[np.arange(len(b)) + np.append(a_to, 0)[b_group]] = b + b_sign + 2 * len(self.a_bytes)
        groups = joined(self.texts.take(pa.array(order)), a_word + b_word, "")
        link_ends = pa.py_buffer((6 * last).astype(np.int32))
        links = pa.Array.from_buffers(pa.binary(), len(words), [None, link_ends, pa.py_buffer(links)])
        yield groups, links, np.diff(np.stack((a_word, b_word, last), axis=1), axis=0)

    def _learn(self, new: set[str]) -> None:
        """Align words that are not known yet, and remember them."""
        # The last word of a text may end in white space, which would join the space of the next.
        ending = [w for w in new if w[-1:].isspace()]
        words = [*new.difference(ending), *ending]
        within = len(words) - len(ending)
        at = [*range(0, within, WORDS_AT_ONCE), *range(within, len(words) + 1)]
        groups, links, sizes = zip(*(found for i, j in pairwise(at) for found in self._align_words(words[i:j])))
        self.known.update(zip(words, count(len(self.known))))
        self.groups, self.links = pa.concat_arrays([self.groups, *groups]), pa.concat_arrays([self.links, *links])
        self.sizes = np.concatenate([self.sizes, *sizes])
        self.times = np.append(self.times, np.zeros(len(words), dtype=np.int64))

    def words(self, text: str) -> Iterator[list[int]]:
        """Numbers of the words of a text, a part of the text at a time; an empty text has none."""
        for words in split_words(text):
            numbers = [*map(self.known.get, words)]
            if None in numbers:
                self._learn(set(words).difference(self.known))
                numbers = [*map(self.known.get, words)]
            yield numbers

    def align(self, texts: list[str]) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Sizes, groups and links of texts. One that a tokenizer doesn't keep byte for byte has none."""
        new = set()
        for text in texts:
            for words in split_words(text):
                new.update(set(words).difference(self.known))
        if new:
            self._learn(new)
        numbers = [np.fromiter(chain.from_iterable(self.words(text)), dtype=np.int64) for text in texts]
        n_words, numbers = np.array([*map(len, numbers)]), np.concatenate(numbers)
        self.times += np.bincount(numbers, minlength=len(self.times))
        sizes = self.sizes[numbers]
        if not sizes.all():
            row = np.repeat(np.arange(len(texts)), n_words)
            changed = np.unique(row[sizes[:, 2] == 0])
            n_words[changed] = 0
            whole = ~np.isin(row, changed)
            numbers, sizes = numbers[whole], sizes[whole]
        at = np.append(0, np.cumsum(n_words))
        sizes = np.diff(np.pad(np.cumsum(sizes, axis=0), ((1, 0), (0, 0)))[at], axis=0)
        taken = pa.array(numbers)
        groups, links = joined(self.groups.take(taken), at, ";"), joined(self.links.take(taken), at, b"")
        if len(self.known) > WORDS_REMEMBERED:
            self.forget_rare()
        return sizes, groups, links


def _aligner(spark: SparkSession, byte_level_file: str, piece_file: str):
    """A function that gives each Python worker its own aligner, made once."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast((Path(byte_level_file).read_text(encoding="utf-8"), Path(piece_file).read_bytes()))
    key = hash(shared.value)

    def load() -> Aligner:
        if key not in _LOADED:
            _LOADED[key] = Aligner(*shared.value)
        return _LOADED[key]

    return load


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of a task's texts with their counts; they are summed up whenever enough have gathered."""
    codes, n = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    waiting, size = [], 0
    for batch in chain(in_turns(batches, 200), [None]):
        if batch:
            waiting += [links.as_py() for links in batch["links"]]
            size += batch["links"].nbytes
        if size > LINK_BYTES_AT_ONCE or not batch:
            new, times = np.unique(unpacked(b"".join(waiting)), return_counts=True)
            codes, place = np.unique(np.append(codes, new), return_inverse=True)
            n = np.bincount(place, weights=np.append(n, times), minlength=len(codes)).astype(np.int64)
            waiting, size = [], 0
    yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(n)], ["link", "n"])


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all texts: ``link`` and ``n``, a row per pair.

    A link is a number: the first tokenizer's id times 2^24, plus the second's.
    """
    counted = aligned.select("links").mapInArrow(_count_links, "link long, n long")
    return counted.groupBy("link").agg(F.sum("n").alias("n"))


def align_documents(spark: SparkSession, documents: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Align the tokens of a byte-level BPE (a, a ``.json`` definition) and a sentencepiece model (b) in every text.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. Both tokenizers read the whole text with
    a space in front, without special tokens; special strings in a text are plain text. Returns, a row per input row:

    - ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``
    - ``groups``: ids of both sides, group by group, like ``a1,a2|b1;a3|b2,b3``
    - ``groups_sha256``: its digest, which can be read without it; empty if it is
    - ``n_links``: pairs of tokens that end at the same byte
    - ``n_best``: links that, of all links of their b id in the corpus, are of the most frequent pair, ties included
    - ``count_sum``: how often each link's pair of ids is linked in the corpus, summed over the links

    Texts that are null or empty, or that a tokenizer doesn't keep byte for byte, have no tokens: zeros, and an
    empty ``groups``. They count for no pair. Repeated ids and rows each keep their own row.
    """
    load = _aligner(spark, byte_level_file, piece_file)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load()
        for batch in texts_together(batches):
            sizes, groups, links = aligner.align([text or "" for text in batch["text"].to_pylist()])
            digests = pa.array([sha256(g.as_buffer()).hexdigest() if len(g.as_buffer()) else "" for g in groups], pa.string())
            columns = [batch["doc_id"], *map(pa.array, sizes.T.copy()), groups, digests, links]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "groups", "groups_sha256", "links"])
        # The worker stays, and later steps need its memory.
        aligner.forget()

    rows = documents.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    aligned = rows.mapInArrow(align, f"doc_id {kind}, n_a long, n_b long, n_groups long, groups string, groups_sha256 string, links binary")
    aligned = stored(spark, aligned, "aligned-texts")

    # A row for each pair of tokens of which one ends the other, at most.
    counts = link_counts(aligned).toArrow().sort_by("link")
    codes, n = (counts[c].to_numpy() for c in ("link", "n"))
    of_b = codes & ((1 << ID_BITS) - 1)
    most = np.zeros(of_b.max(initial=0) + 1, dtype=np.int64)
    np.maximum.at(most, of_b, n)
    shared = spark.sparkContext.broadcast((codes, n, n == most[of_b]))

    @F.pandas_udf("n_best long, count_sum long")
    def totals(links: pd.Series) -> pd.DataFrame:
        codes, n, best = shared.value
        sums = np.zeros((len(links), 2), dtype=np.int64)
        for row, packed_links in enumerate(links):
            for start in range(0, len(packed_links), LINK_BYTES_AT_ONCE):
                at = np.searchsorted(codes, unpacked(packed_links[start : start + LINK_BYTES_AT_ONCE]))
                sums[row] += best[at].sum(), n[at].sum()
        return pd.DataFrame(sums, columns=["n_best", "count_sum"])

    found = aligned.withColumn("found", totals("links"))
    n_links = (F.octet_length("links") / 6).cast("long").alias("n_links")
    return found.select("doc_id", "n_a", "n_b", "n_groups", n_links, "found.n_best", "found.count_sum", "groups", "groups_sha256")
