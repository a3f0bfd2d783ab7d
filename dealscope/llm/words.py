"""Words of UTF-8 text in bulk, for Arrow functions: bounded slices, hashes of all words of many texts."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
_WHITE = re.compile(rb"[\x20\x09-\x0D]")


def texts_of(column: pa.Array) -> Iterator[bytes]:
    """UTF-8 bytes of each text of an Arrow string column; null is empty."""
    for value in column.cast(pa.binary()):
        yield value.as_py() or b""


def in_turns(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that less of a large batch is held in several forms at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def slices(text: bytes, size: int = SLICE_BYTES, border: re.Pattern[bytes] = _WHITE) -> Iterator[bytes]:
    """The text in parts of about ``size`` bytes, cut in front of ASCII white space only, or where ``border`` matches."""
    at = 0
    while at < len(text):
        cut = border.search(text, at + size)
        end = cut.start() if cut else len(text)
        yield text[at:end]
        at = end


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_BASE = 0x9E3779B97F4A7C15
_POWER = _powers(_BASE, SLICE_BYTES + 1)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), SLICE_BYTES + 1)
_VALUE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_VALUE[ord("A") : ord("Z") + 1] = _VALUE[ord("a") : ord("z") + 1]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the last steps of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts, A-Z as a-z, and the number of words of each text."""
    hashes, _, counts = hashed_words(texts)
    return hashes, counts


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes and last two bytes of the words of all texts, A-Z as a-z, and the number of words of each text.

    Words are runs of bytes other than ASCII white space. A word's hash is a polynomial in its bytes,
    read off running sums, so that no step loops over words, and a slice border may cut a word.
    """
    data = np.frombuffer(b" ".join([*texts, b""]), dtype=np.uint8)
    sizes = np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts))
    places, before, factors = [], [], []
    inside, carry, scale, unscale = False, np.uint64(0), np.uint64(1), np.uint64(1)
    with np.errstate(over="ignore"):
        for lo in range(0, len(data), SLICE_BYTES):
            part = data[lo : lo + SLICE_BYTES]
            solid = ~WHITE_SPACE[part]
            turns = np.flatnonzero(solid != np.concatenate(([inside], solid[:-1])))
            sums = np.concatenate(([carry], carry + scale * np.cumsum(_VALUE[part] * _POWER[: len(part)], dtype=np.uint64)))
            places.append(turns + lo)
            before.append(sums[turns])
            factors.append(unscale * _INVERSE[turns])
            inside, carry = bool(solid[-1]), sums[-1]
            scale, unscale = scale * _POWER[SLICE_BYTES], unscale * _INVERSE[SLICE_BYTES]
        if not places:
            return np.empty(0, np.uint64), np.empty(0, np.uint16), np.zeros(len(texts), np.int64)
        sums, factors = np.concatenate(before), np.concatenate(factors)
        hashes = mixed((sums[1::2] - sums[::2]) * factors[::2])
    places = np.concatenate(places)
    last = places[1::2] - 1
    lower = lambda byte: (byte | ((byte - 65 < 26) << 5)).astype(np.uint16)  # bytes wrap below 65
    endings = lower(data[last]) | lower(data[last - 1]) << np.uint16(8)
    return hashes, endings, np.diff(np.searchsorted(places[::2], np.cumsum(sizes)), prepend=0)
