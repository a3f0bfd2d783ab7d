"""Scores of documents under a masked language model: how well each word follows from both its neighbours.

Each word is masked in turn, and predicted from the words left and right of it. What the corpus holds elsewhere
decides: how often a neighbour occurs, and how often this very word stands beside it. The masked place itself
doesn't count. These counts are kept for every word and every pair of neighbours, so they grow with the corpus; Spark
adds them up, and each part of the corpus gets those that it asks for.

Where neighbours are rare, a small network fills in. It predicts a masked word from coarser tokens: frequent words
are tokens of their own, and others fall into classes by their ending, in which a word has its share. Its training
data are the counts of all token triples of the corpus: executors count, and numpy then fits the network to the
counts. As a context is two tokens, the trained network is evaluated once for each, and scoring looks tokens up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm.tables import stored
from dealscope.llm.words import hashed_words, mixed, texts_of
from dealscope.session import ship_package

TOKENS = 128
#: Frequent words that are tokens of their own; then come the classes of other words, and the border of a text.
FREQUENT = 95
BORDER = TOKENS - 1
CLASSES = BORDER - FREQUENT
BUCKET_BITS = 18
#: Occurrences of a neighbour that weigh as much as the network.
NETWORK_WEIGHT = 4.0
#: Bytes of text whose words are counted and scored together.
PART_BYTES = 1 << 22
#: Stands for the border of a text among the hashes of words.
BORDER_HASH = np.uint64(0)


@dataclass
class MaskedModel:
    """What scoring looks up: frequent words, a token's log-probability by context, a word's share of its class."""

    frequent: np.ndarray  # hashes in order
    context: np.ndarray  # by left, right and masked token
    share: np.ndarray  # by bucket of the word's hash


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def tokens_of(texts: list[bytes], frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens and hashes of the words of all texts, and the number of words of each text."""
    hashes, endings, counts = hashed_words(texts)
    tokens = (endings * np.uint16(0x9E37) >> np.uint16(5)).astype(np.int64) % CLASSES + FREQUENT
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
        tokens = np.where(frequent[at] == hashes, at, tokens)
    return tokens, hashes, counts


def contexts(tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One number for each token's left neighbour, right neighbour and itself."""
    left, right = np.append(BORDER, tokens[:-1])[: len(tokens)], np.append(tokens[1:], BORDER)[: len(tokens)]
    ends = np.cumsum(counts)[counts > 0]
    left[(ends - counts[counts > 0])], right[ends - 1] = BORDER, BORDER
    return (left * TOKENS + right) * TOKENS + tokens


def _lists(batches: Iterator[pa.RecordBatch], size: int = PART_BYTES) -> Iterator[list[bytes]]:
    """Texts of all batches in lists of about ``size`` bytes."""
    held, total = [], 0
    for batch in batches:
        for text in texts_of(batch["text"]):
            held.append(text)
            total += len(text)
            if total >= size:
                yield held
                held, total = [], 0
    yield held


def fit_network(counts: np.ndarray, dimensions: int = 32, steps: int = 1500, batch: int = 1024, rate: float = 0.1) -> np.ndarray:
    """Log-probability of the masked token by left and right token, from counts of all triples.

    Stochastic gradient descent (with step sizes by Adagrad) over contexts, drawn as often as they occur.
    """
    random = np.random.default_rng(5)
    counts = counts.reshape(-1, TOKENS)
    often = counts.sum(axis=1)
    totals = counts.sum(axis=0) + 0.5
    normal = lambda *shape: random.normal(0, 0.1, shape).astype(np.float32)
    weights = [normal(TOKENS, dimensions), normal(TOKENS, dimensions), normal(dimensions, TOKENS), np.log(totals / totals.sum()).astype(np.float32)]
    squares = [np.full_like(w, 1e-6) for w in weights]

    def predict(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(weights[0][left] + weights[1][right])
        scores = hidden @ weights[2] + weights[3]
        scores -= scores.max(axis=1, keepdims=True)
        return hidden, scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    for _ in range(steps if often.sum() else 0):
        drawn = random.choice(len(often), batch, p=often / often.sum())
        left, right = drawn // TOKENS, drawn % TOKENS
        hidden, found = predict(left, right)
        error = (np.exp(found) - counts[drawn] / often[drawn, None]).astype(np.float32) / batch
        back = (error @ weights[2].T) * (1 - hidden**2)
        slopes = [np.zeros_like(weights[0]), np.zeros_like(weights[1]), hidden.T @ error, error.sum(axis=0)]
        np.add.at(slopes[0], left, back)
        np.add.at(slopes[1], right, back)
        for w, s, slope in zip(weights, squares, slopes):
            s += slope**2
            w -= rate * slope / np.sqrt(s)
    sides = np.arange(TOKENS * TOKENS)
    return predict(sides // TOKENS, sides % TOKENS)[1].astype(np.float32).ravel()


def train_masked_model(spark: SparkSession, documents: DataFrame) -> MaskedModel:
    """Learn from every text of ``documents`` (column ``text``; null texts are empty).

    The driver receives counts of a fixed number of words, buckets and triples, however many documents there are.
    """
    ship_package(spark)
    texts = documents.select("text")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _lists(batches):
            words, n = np.unique(hashed_words(part)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    words = texts.mapInArrow(count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = stored(spark, words, "word-counts")
    top = words.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()["word"].to_numpy()
    frequent = np.sort(top.view(np.uint64))
    by_bucket = words.where(~F.col("word").isin(top.tolist())).groupBy(F.shiftrightunsigned("word", 64 - BUCKET_BITS).alias("bucket"))
    buckets = by_bucket.agg(F.sum("n").alias("n")).toArrow()

    def count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(TOKENS**3, dtype=np.int64)
        for part in _lists(batches):
            tokens, _, counts = tokens_of(part, frequent)
            found += np.bincount(contexts(tokens, counts), minlength=TOKENS**3)
        seen = np.flatnonzero(found)
        for lo in range(0, len(seen), 1 << 16):
            some = seen[lo : lo + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], ["triple", "n"])

    triples = texts.mapInArrow(count_triples, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(TOKENS**3, dtype=np.float64)
    counts[triples["triple"].to_numpy()] = triples["n"].to_numpy()
    in_bucket = np.full(1 << BUCKET_BITS, 0.5)
    in_bucket[buckets["bucket"].to_numpy()] += buckets["n"].to_numpy()
    # A word of a class has the chance of its class times its part of the class's words.
    in_class = np.log(counts.reshape(-1, TOKENS).sum(axis=0) + 1)
    in_class[:FREQUENT] = in_class[BORDER] = 0
    context = fit_network(counts).reshape(-1, TOKENS) - in_class.astype(np.float32)
    return MaskedModel(frequent, context.ravel(), np.log(in_bucket).astype(np.float32))


def words_and_pairs(hashes: np.ndarray, counts: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all words, each text behind a border, and of each of them with the next one (at last, a border).

    A number has 32 bits, above which it has one of so many ``groups``.
    """
    counts = counts[counts > 0]
    words = np.insert(hashes, np.cumsum(counts) - counts, BORDER_HASH)
    pairs = mixed(words * np.uint64(0x9E3779B97F4A7C15) + np.append(words[1:], BORDER_HASH)[: len(words)])
    low, half = np.uint64(0xFFFFFFFF), np.uint64(32)
    return tuple((x >> half) * np.uint64(groups) & ~low | x & low for x in (words, pairs))


def log_likelihoods(texts: list[bytes], model: MaskedModel, groups: int = 1, totals: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the words' conditional log-probabilities in each text, and the number of words.

    ``totals`` says how often the corpus holds each of the texts' distinct words and pairs, in the order of their numbers.
    Without it, ``texts`` are the corpus.
    """
    tokens, hashes, counts = tokens_of(texts, model.frequent)
    network = model.context[contexts(tokens, counts)] + np.where(tokens < FREQUENT, np.float32(0), model.share[_bucket(hashes)])
    words, pairs = words_and_pairs(hashes, counts, groups)
    _, place, own = np.unique(np.concatenate((words, pairs)), return_inverse=True, return_counts=True)
    # The masked place is left out of all counts.
    others = ((own if totals is None else totals) - 1.0)[place]
    of_word, of_pair = others[: len(words)], others[len(words) :]
    at = np.delete(np.arange(len(words)), np.cumsum(counts[counts > 0] + 1) - counts[counts > 0] - 1)
    prior = NETWORK_WEIGHT * np.exp(network.astype(np.float64))
    left = (of_pair[at - 1] + prior) / (of_word[at - 1] + NETWORK_WEIGHT)
    right = (of_pair[at] + prior) / (of_word[(at + 1) % max(len(words), 1)] + NETWORK_WEIGHT)
    sums = np.append(0.0, np.cumsum(np.log((left + right) / 2)))[np.append(0, np.cumsum(counts))]
    return np.diff(sums), counts


def score_documents(spark: SparkSession, documents: DataFrame, model: MaskedModel) -> DataFrame:
    """Pseudo-log-likelihood of every whole text: ``doc_id``, ``n_tokens``, ``log_likelihood``, ``per_token``.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. They are the corpus in which words and their
    neighbours are counted. ``per_token`` is the mean over the words, in natural logarithms; the higher, the more the
    text is like the corpus. A null text, or one without words, has no tokens, likelihood 0 and a null mean. Each input
    row gives a row.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    # Texts are dealt out in parts, and numbers of words and pairs in as many groups, so neither grows with the corpus.
    n = (documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1
    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n)).cast("int")
    parts = documents.select("doc_id", "text", part.alias("part")).groupBy("part")

    def count(rows: pa.Table) -> pa.Table:
        hashes, _, counts = hashed_words(list(texts_of(rows["text"])))
        found, times = np.unique(np.concatenate(words_and_pairs(hashes, counts, n)), return_counts=True)
        cuts = np.searchsorted(found, np.arange(n + 1, dtype=np.uint64) << np.uint64(32)).astype(np.int32)
        lists = (pa.ListArray.from_arrays(cuts, x) for x in (found.astype(np.uint32).view(np.int32), times.astype(np.int32)))
        return pa.table([pa.repeat(rows["part"][0], n), np.arange(n, dtype=np.int32), *lists], ["part", "group", "numbers", "times"])

    def add_up(rows: pa.Table) -> pa.Table:
        numbers, times = (rows[name].combine_chunks() for name in ("numbers", "times"))
        _, place = np.unique(numbers.flatten().to_numpy(), return_inverse=True)
        totals = np.bincount(place, times.flatten().to_numpy())[place].astype(np.float32)
        cuts = np.append(0, np.cumsum(numbers.value_lengths().to_numpy())).astype(np.int32)
        return pa.table([rows["part"], rows["group"], pa.ListArray.from_arrays(cuts, totals)], ["part", "group", "totals"])

    counted = parts.applyInArrow(count, "part int, group int, numbers array<int>, times array<int>")
    totals = counted.groupBy("group").applyInArrow(add_up, "part int, group int, totals array<float>")

    def score(rows: pa.Table, totals: pa.Table) -> pa.Table:
        known = totals.sort_by("group")["totals"].combine_chunks().flatten().to_numpy()
        sums, counts = log_likelihoods(list(texts_of(rows["text"])), shared.value, n, known)
        return pa.table({"doc_id": rows["doc_id"], "n_tokens": pa.array(counts, pa.int64()), "log_likelihood": pa.array(sums, pa.float64())})

    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_tokens long, log_likelihood double"
    scored = parts.cogroup(totals.groupBy("part")).applyInArrow(score, schema)
    return scored.withColumn("per_token", F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens")))
