"""Token counts through a cache keyed by digests, so that a text is encoded once per tokenizer.

A stored table holds (content digest, tokenizer digest, token count). Documents are joined to it by the
digest of their normalised text. Only distinct texts that the table lacks are encoded and appended.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm.tables import stored
from dealscope.llm.words import slices, texts_of
from dealscope.session import new_store_dir, ship_package

CACHE_SCHEMA = "content binary, n_tokens long, tokenizer string"
#: Words whose counts a Python worker remembers at a time.
WORDS_REMEMBERED = 800_000

_LOADED: dict[str, tuple] = {}


def drops_white_space(definition: dict) -> bool:
    """Whether a tokenizer turns white space into word ends only, so that words can be counted one by one."""
    steps = (definition.get("normalizer") or {}).get("normalizers", [])
    merges_space = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "} in steps
    splits = (definition.get("pre_tokenizer") or {}).get("pretokenizers", [])
    keeps_words = any(
        s.get("type") == "Split" and s.get("behavior") == "Removed" and s.get("invert") and r"[^\s" in s["pattern"].get("Regex", "")
        for s in splits
    )
    spaced = any(any(c.isspace() for c in t["content"]) or t["lstrip"] or t["rstrip"] for t in definition.get("added_tokens", []))
    return merges_space and keeps_words and not spaced


def _counter(version: str, source: str):
    """The function that counts the tokens of a text's UTF-8 bytes; one per tokenizer and Python worker."""
    if version not in _LOADED:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(source)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        _LOADED[version] = tokenizer, {}, drops_white_space(json.loads(source))
    tokenizer, known, by_word = _LOADED[version]

    def lengths(texts: list[str]) -> list[int]:
        return [len(e.ids) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(text: bytes) -> int:
        if not by_word:
            return lengths([text.decode()])[0]
        total = 0
        for part in slices(text):
            words = part.split()
            if len(known) > WORDS_REMEMBERED:
                known.clear()
            new = [w for w in set(words) if w not in known]
            known.update(zip(new, lengths([w.decode() for w in new])))
            total += sum(map(known.__getitem__, words))
        return total

    return count


def _content(text: Column, by_word: bool) -> Column:
    """Digest of a text as the tokenizer sees it: for tokenizers that drop it, any white space is one space."""
    text = F.coalesce(text, F.lit(""))
    return F.unhex(F.sha2(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ") if by_word else text, 256))


def count_tokens(spark: SparkSession, documents: DataFrame, tokenizer_file: str, cache_dir: str | None = None) -> DataFrame:
    """Number of tokens of every document: ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``, a row per input row.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. ``tokenizer_file`` is a ``.json``
    definition. Counts are those of the tokenizers library for the whole text, without added special tokens,
    truncation or padding; special strings that stand in a text count as one token. A null text is an empty
    one. Repeated ids and rows each keep their own row.

    ``cache_dir`` is a folder that all executors reach; later calls with it encode only what is new. Without
    it, the call starts an empty cache. Two calls that append at once may store a text twice, which does no harm.
    """
    source = Path(tokenizer_file).read_text(encoding="utf-8")
    version = hashlib.sha256(source.encode()).hexdigest()
    by_word = drops_white_space(json.loads(source))
    cache_dir = cache_dir or new_store_dir(spark, "token-counts")
    ship_package(spark)
    shared = spark.sparkContext.broadcast(source)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(version, shared.value)
        for batch in batches:
            n = pa.array([count(t) for t in texts_of(batch["text"])], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["content"], n], ["content", "n_tokens"])

    # The first write makes an empty table, which later reads can rely on.
    empty = spark.createDataFrame([], CACHE_SCHEMA)
    empty.write.mode("append").partitionBy("tokenizer").parquet(cache_dir)
    counts = lambda: (
        spark.read.schema(CACHE_SCHEMA).parquet(cache_dir).where(F.col("tokenizer") == version)
        .groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    )
    keys = stored(
        spark,
        documents.select(
            "doc_id",
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
            _content(F.col("text"), by_word).alias("content"),
        ),
        "token-keys",
    )
    # One document stands for each text that the cache lacks; only digests are grouped, not texts.
    missing = (
        keys.groupBy("content").agg(F.min("doc_id").alias("holder")).join(counts(), "content", "left_anti")
        .withColumnRenamed("content", "wanted")
    )
    texts = (
        documents.select("doc_id", "text")
        .join(missing, F.col("doc_id").eqNullSafe(F.col("holder")))
        .where(_content(F.col("text"), by_word) == F.col("wanted"))
        .select(F.col("wanted").alias("content"), "text")
    )
    (
        texts.mapInArrow(encode, "content binary, n_tokens long")
        .groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
        .withColumn("tokenizer", F.lit(version))
        .write.mode("append").partitionBy("tokenizer").parquet(cache_dir)
    )
    # Plain stored rows on both sides let Spark split the join where many documents share a text.
    return keys.join(stored(spark, counts(), "token-counts-used"), "content").select("doc_id", "n_bytes", "n_tokens")
