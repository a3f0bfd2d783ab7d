"""Language identification: averaged embeddings of hashed subwords, a linear softmax, calibrated rejection.

A text is the mean of the embeddings of its byte 3- and 4-grams, which lie within words or at their
borders. Training runs in numpy on a bounded sample of labelled texts, which executors first reduce to
n-gram counts. To predict, each n-gram needs only its embedding times the softmax weights, a small
table; every text is then scored as a whole, where it is read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm.words import SLICE_BYTES, WHITE_SPACE, texts_of
from dealscope.session import ship_package

UNDETERMINED = "und"
BUCKET_BITS = 16

_BYTE = np.arange(256, dtype=np.uint32)
_BYTE[ord("A") : ord("Z") + 1] += 32
_BYTE[WHITE_SPACE] = 32


def subwords(data: np.ndarray) -> np.ndarray:
    """Buckets of the 3- and 4-grams of UTF-8 bytes, without those that reach over white space."""
    byte, inner = _BYTE[data], ~WHITE_SPACE[data]
    threes = byte[:-2] | byte[1:-1] << np.uint32(8) | byte[2:] << np.uint32(16)
    fours = threes[:-1] | byte[3:] << np.uint32(24)
    found = np.concatenate((threes[inner[1:-1]], fours[inner[1:-2] & inner[2:-1]] ^ np.uint32(0x5BD1E995)))
    return (found * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)


def _parts(text: bytes) -> Iterator[np.ndarray]:
    """Buckets of the whole text, a slice at a time; slices overlap so that no n-gram is lost."""
    data = np.frombuffer(b" " + text + b" ", dtype=np.uint8)
    for lo in range(0, max(1, len(data) - 3), SLICE_BYTES):
        yield subwords(data[lo : lo + SLICE_BYTES + 3])


@dataclass
class LanguageModel:
    """Languages, their logits by subword bucket, the softmax temperature and the score to accept from."""

    languages: list[str]
    logits: np.ndarray
    temperature: float
    accept_from: float

    def predict(self, text: bytes) -> tuple[str, float]:
        total, n = np.zeros(len(self.languages)), 0
        for buckets in _parts(text):
            total += self.logits[buckets].sum(axis=0, dtype=np.float64)
            n += len(buckets)
        share = _softmax(total / max(n, 1) / self.temperature)
        best = int(share.argmax())
        return self.languages[best], float(share[best])


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def fit(
    samples: list[tuple[str, np.ndarray, np.ndarray]], dimensions: int = 16, epochs: int = 8, rate: float = 0.5, precision: float = 0.99
) -> LanguageModel:
    """Train on (language, buckets, counts) by stochastic gradient descent; every fifth sample calibrates.

    The temperature makes scores match how often predictions are right. ``accept_from`` is the lowest score
    from which predictions are right in a share of ``precision``.
    """
    languages = sorted({s[0] for s in samples})
    random = np.random.default_rng(7)
    vectors = random.normal(0, 0.1, (1 << BUCKET_BITS, dimensions)).astype(np.float32)
    weights = np.zeros((dimensions, len(languages)), np.float32)
    weights += random.normal(0, 0.1, weights.shape)
    rows = [(languages.index(lang), buckets, (counts / counts.sum()).astype(np.float32)) for lang, buckets, counts in samples]
    train = [r for i, r in enumerate(rows) if i % 5] or rows
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(len(train)):
            label, buckets, share = train[i]
            mean = share @ vectors[buckets]
            error = _softmax(mean @ weights)
            error[label] -= 1
            pull = weights @ error
            weights -= step * np.outer(mean, error)
            # Shares are small, so a text moves its subwords by their share times its size.
            vectors[buckets] -= (step * len(buckets)) * np.outer(share, pull)
    logits = vectors @ weights
    # Whole texts are easy; excerpts of a few subwords show how far short texts can be trusted.
    held = rows[::5]
    excerpt = lambda buckets, share, n: logits[random.choice(buckets, n, p=share / share.sum(dtype=np.float64))].mean(axis=0)
    scores = np.array([s for _, b, share in held for s in (share @ logits[b], *(excerpt(b, share, n) for n in (2, 5, 12)))])
    labels = np.repeat([label for label, _, _ in held], 4)
    loss = lambda t: -np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean()
    temperature = float(min(np.geomspace(0.005, 20, 80), key=loss))
    share = _softmax(scores / temperature)
    order = np.argsort(-share.max(axis=1))
    right = np.cumsum(share.argmax(axis=1)[order] == labels[order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(right >= precision)
    accept_from = float(share.max(axis=1)[order[good[-1]]]) if len(good) else 1.0
    return LanguageModel(languages, logits, temperature, accept_from)


def train_language_model(spark: SparkSession, labelled: DataFrame, per_language: int = 500) -> LanguageModel | None:
    """Fit on about ``per_language`` texts of each language of ``labelled`` (``doc_id``, ``text``, ``lang``).

    The choice depends on a hash of the id only. Texts reach the driver as n-gram counts, at most 65,536
    for a text. Rows with a null text or language are not used. None if no row is left.
    """
    ship_package(spark)
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = labelled.groupBy("lang").count().collect()
    if not sizes:
        return None
    chance = F.create_map(*[F.lit(x) for row in sizes for x in (row["lang"], min(1.0, per_language / row["count"]))])
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003 < chance[F.col("lang")]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in texts_of(batch["text"]):
                counts = sum(np.bincount(b, minlength=1 << BUCKET_BITS) for b in _parts(text))
                buckets = np.flatnonzero(counts)
                found.append((buckets.astype(np.uint16).tobytes(), counts[buckets].astype(np.uint32).tobytes()))
            columns = [pa.array([f[i] for f in found], pa.binary()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["lang"], *columns], ["doc_id", "lang", "buckets", "counts"])

    id_type = labelled.schema["doc_id"].dataType.simpleString()
    drawn_rows = labelled.where(drawn).mapInArrow(count, f"doc_id {id_type}, lang string, buckets binary, counts binary")
    rows = sorted(drawn_rows.collect(), key=lambda r: (str(r["doc_id"]), r["lang"], bytes(r["buckets"])))
    samples = [
        (r["lang"], np.frombuffer(r["buckets"], np.uint16).astype(np.int64), np.frombuffer(r["counts"], np.uint32))
        for r in rows
        if len(r["buckets"])
    ]
    return fit(samples) if samples else None


def identify_languages(spark: SparkSession, documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Language of every whole text: ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``accepted``.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. A null text, or one without any
    letter, is ``und`` with score 0, as is every text if there is no model. ``accepted`` is false where the
    score is too low to trust the prediction. Each input row gives a row.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            found = [
                model.predict(text) if model and has_letter else (UNDETERMINED, 0.0)
                for text, has_letter in zip(texts_of(batch["text"]), batch["has_letter"].to_pylist())
            ]
            accepted = [lang != UNDETERMINED and score >= model.accept_from for lang, score in found]
            columns = [pa.array(x, t) for x, t in zip((*zip(*found), accepted), (pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "lang_pred", "score", "accepted"])

    has_letter: Column = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = documents.select("doc_id", "text", has_letter.alias("has_letter"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"doc_id {id_type}, lang_pred string, score double, accepted boolean")
