"""Byte-level BPE encoding and decoding with a rank queue.

Merges wait in buckets, one for each merge rank, which hold positions in a linked list of symbols. A
hierarchical bitmap marks the buckets in use, so finding the next rank takes three find-first-set steps
however many merges wait. An entry whose symbols have changed since is stale and skipped. The work for a
piece of text thus grows with its length, also for pieces of millions of characters without a break.
Many short pieces share one queue, since merges in different pieces don't affect each other; a bucket's
merges then take place together, as array operations.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from dealscope.llm.words import in_turns, texts_of
from dealscope.session import ship_package

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose ids a Python worker remembers at a time, characters split at a time, and distinct words encoded at a time.
WORDS_REMEMBERED = 300_000
PART_CHARS = 1 << 18
WORDS_AT_ONCE = 80_000

# No match of the split pattern goes on from another character to a space.
_CUT = re.compile(r"(?<=\S)(?= )")
_SPACE_AFTER_SPACE = re.compile(r"\s ")

_LOADED: dict[int, "Codec"] = {}


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Merge ranks by token from a file with a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


class RankBitmap:
    """A set of ranks below 2^18 with a quick minimum: three levels of 64-bit words."""

    def __init__(self) -> None:
        self.low, self.middle, self.top = [0] * 4096, [0] * 64, 0

    def add(self, rank: int) -> None:
        word, group = rank >> 6, rank >> 12
        self.low[word] |= 1 << (rank & 63)
        self.middle[group] |= 1 << (word & 63)
        self.top |= 1 << group

    def pop(self) -> int:
        """Remove and return the lowest rank."""
        group = (self.top & -self.top).bit_length() - 1
        bits = self.middle[group]
        word = group << 6 | (bits & -bits).bit_length() - 1
        bits = self.low[word]
        rank = word << 6 | (bits & -bits).bit_length() - 1
        self.low[word] = bits = bits & (bits - 1)
        if not bits:
            self.middle[group] &= self.middle[group] - 1
            if not self.middle[group]:
                self.top &= self.top - 1
        return rank


class Merges:
    """Ranks of all pairs of tokens that merge, for lookup by arrays of tokens."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        found = {
            ranks[token[:i]] << 20 | ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self.keys = np.array(sorted(found) or [-1], dtype=np.int64)
        self.ranks = np.array([found.get(k, -1) for k in self.keys.tolist()], dtype=np.int64)
        self.of_byte = np.array([ranks.get(bytes((i,)), -1) for i in range(256)], dtype=np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, -1 where it doesn't merge or a side is missing (-1)."""
        keys = left << 20 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], -1)


def merge_pieces(pieces: list[bytes], merges: Merges) -> list[bytes]:
    """Packed token ids of each piece: the pair of lowest rank merges first, the leftmost of equal ones."""
    data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    n, stops = len(data), np.cumsum([0, *map(len, pieces)])
    # Symbols are a linked list by start position; position n stands for none.
    token = np.append(merges.of_byte[data], -1)
    after, before = np.arange(1, n + 2), np.arange(-1, n)
    after[n], before = n, np.append(before, n)
    after[stops[1:] - 1] = n
    before[stops[:-1]] = n
    due = merges(token, token[after])
    buckets: dict[int, list[np.ndarray]] = {}
    waiting = RankBitmap()

    def enqueue(positions: np.ndarray, ranks: np.ndarray) -> None:
        due_ones = (ranks >= 0).nonzero()[0]
        if not len(due_ones):
            return
        order = due_ones[ranks[due_ones].argsort(kind="stable")]
        positions, ranks = positions[order], ranks[order]
        cuts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, lo, hi in zip(ranks[cuts].tolist(), cuts, [*cuts[1:], len(ranks)]):
            if rank in buckets:
                buckets[rank].append(positions[lo:hi])
            else:
                buckets[rank] = [positions[lo:hi]]
                waiting.add(rank)

    enqueue(np.arange(n + 1), due)
    while buckets:
        rank = waiting.pop()
        found = buckets.pop(rank)
        at = np.unique(np.concatenate(found)) if len(found) > 1 else found[0]
        at = at[due[at] == rank]  # the others are stale
        if len(at) > 1:
            # Of merges that overlap, like those in a run of one letter, every other one takes place.
            touching = after[at[:-1]] == at[1:]
            if touching.any():
                overlaps = np.append(False, touching)
                place = np.arange(len(at))
                at = at[(place - np.maximum.accumulate(np.where(overlaps, 0, place))) % 2 == 0]
            made = np.full(len(at), rank)
            lower = merges(np.concatenate((made, token[before[at]])), np.concatenate((token[after[after[at]]], made)))
            if ((lower >= 0) & (lower < rank)).any():
                # A merge of lower rank comes up and goes first, so only the first one in each piece takes place now.
                piece = np.searchsorted(stops, at, side="right")
                first = np.diff(piece, prepend=-1) > 0
                enqueue(at[~first], np.full((~first).sum(), rank))
                at = at[first]
        if not len(at):
            continue
        middle = after[at]
        stop = after[middle]
        token[at], token[middle], due[middle] = rank, -1, -1
        after[at], before[stop] = stop, at
        before[n] = n
        changed = np.concatenate((at, before[at]))
        changed = changed[changed < n]
        due[changed] = ranks = merges(token[changed], token[after[changed]])
        enqueue(changed, ranks)
    left = token[:n] >= 0
    ids = token[:n][left].astype("<u4").tobytes()
    ends = (4 * np.append(0, np.cumsum(left))[stops]).tolist()
    return [ids[lo:hi] for lo, hi in zip(ends, ends[1:])]


class Codec:
    """Encoder and decoder for one set of ranks; remembers the ids of words it has met."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.split = regex.compile(pattern).findall
        # Letters after a space are one match of the usual pattern; other patterns may part them.
        self.letters_stay_whole = pattern == SPLIT_PATTERN
        self.after_space: dict[str, bytes] = {}

    @cached_property
    def merges(self) -> Merges:
        """Made when something is encoded first; decoding doesn't need it."""
        return Merges(self.ranks)

    def _pieces(self, text: str) -> list[bytes]:
        """Matches of the split pattern."""
        return [p.encode() for p in self.split(text)]

    def _encode_all(self, texts: list[str], words: list[str]) -> tuple[list[bytes], list[bytes]]:
        """Packed ids of texts that no token crosses, and of words with a space before them."""
        ranks = self.ranks
        split = [self._pieces(t) for t in texts]
        whole = self.letters_stay_whole
        split += [(f" {w}".encode(),) if whole and w.isascii() and w.isalpha() else self._pieces(" " + w) for w in words]
        new = list({p for pieces in split for p in pieces if p not in ranks})
        ids = dict(zip(new, merge_pieces(new, self.merges)))
        found = [
            (ids[pieces[0]] if pieces[0] in ids else pack("<I", ranks[pieces[0]])) if len(pieces) == 1
            else b"".join([ids[p] if p in ids else pack("<I", ranks[p]) for p in pieces])
            for pieces in split
        ]
        return found[: len(texts)], found[len(texts) :]

    @staticmethod
    def _parts(texts: list[str]) -> Iterator[tuple[int, str]]:
        """Each text in parts that no token crosses, with its number."""
        for number, text in enumerate(texts):
            at = 0
            while at < len(text):
                cut = _CUT.search(text, at + PART_CHARS)
                end = cut.start() if cut else len(text)
                yield number, text[at:end]
                at = end

    @staticmethod
    def _words(part: str) -> list[str]:
        """What comes before the first word of a part, and the words with the space before them left out."""
        if _SPACE_AFTER_SPACE.search(part):
            first, *rest = _CUT.split(part)
            return [first, *(word[1:] for word in rest)]
        return part.split(" ")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        out: list[list[bytes]] = [[] for _ in texts]
        parts, firsts, distinct = [], [], set()
        for part in chain(self._parts(texts), [None]):
            if part:
                first, *rest = self._words(part[1])
                parts.append(part)
                firsts.append(first)
                distinct.update(rest)
            if len(distinct) > WORDS_AT_ONCE or not part:
                # New words of many texts are encoded together. The texts are split again then, as all their words take more memory.
                if len(self.after_space) > WORDS_REMEMBERED:
                    self.after_space.clear()
                known = self.after_space
                new = list(distinct.difference(known))
                starts, found = self._encode_all(firsts, new)
                known.update(zip(new, found))
                for (number, text), start in zip(parts, starts):
                    _, *rest = self._words(text)
                    out[number].append(start + b"".join(map(known.__getitem__, rest)))
                parts, firsts, distinct = [], [], set()
        return [b"".join(x) for x in out]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def _codec(spark: SparkSession, rank_file: str, pattern: str):
    """A function that gives each Python worker its own codec for the ranks in a file, made once."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(Path(rank_file).read_bytes())
    key = hash((rank_file, shared.value, pattern))

    def load() -> Codec:
        if key not in _LOADED:
            _LOADED[key] = Codec(read_ranks(shared.value), pattern)
        return _LOADED[key]

    return load


def encode_documents(spark: SparkSession, documents: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode every whole text: ``doc_id`` and ``ids``, a row per input row.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. ``ids`` is binary: little-endian
    unsigned 32-bit token ids, each match of ``pattern`` encoded separately, no special tokens. A null or
    empty text has empty ``ids``. Rows are encoded where they are read, without a shuffle.
    """
    load = _codec(spark, rank_file, pattern)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load()
        for batch in in_turns(batches, 2000):
            ids = pa.array(codec.encode([t.decode() for t in texts_of(batch["text"])]), pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids], ["doc_id", "ids"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode_documents(spark: SparkSession, encoded: DataFrame, rank_file: str) -> DataFrame:
    """Decode ``ids`` back to the UTF-8 bytes they stand for, in column ``bytes``; other columns stay.

    ``encoded`` has columns as ``encode_documents`` returns them, or more.
    """
    load = _codec(spark, rank_file, SPLIT_PATTERN)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load()
        for batch in in_turns(batches):
            found = pa.array([codec.decode(x.as_py() or b"") for x in batch["ids"]], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, "bytes"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)
    return encoded.mapInArrow(decode, f"{schema}, bytes binary")
