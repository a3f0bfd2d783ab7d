"""The corpus operations applied to whole tables, with production parameters.

Each query takes (spark, tables_dir) and returns one row per document or vector, with digests in
place of long outputs. Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm import byte_bpe, fingerprints, language, mixing, pseudo_likelihood, secret_scan, shingle_join, token_alignment, token_counts, toxicity, vector_duplicates

#: Tokens that a model's context holds.
CONTEXT_TOKENS = 2048


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a model's context."""
    documents = _table(spark, tables_dir, "documents")
    counts = token_counts.count_tokens(spark, documents, _tokenizer_file("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well every document fits a masked language model of all documents."""
    documents = _table(spark, tables_dir, "documents")
    return pseudo_likelihood.score_documents(spark, documents, pseudo_likelihood.train_masked_model(spark, documents))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every string in the documents that could be a secret, where it stands, and the forest's judgement."""
    found = secret_scan.scan_secrets(spark, _table(spark, tables_dir, "documents"))
    return found.select("doc_id", "start", F.length("found").alias("length"), F.sha2("found", 256).alias("found_sha256"), "score", "is_secret")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate embeddings within each label, by a cosine of 0.93 or more."""
    return vector_duplicates.link_vectors(spark, _table(spark, tables_dir, "embeddings"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles are similar to 75 percent or more."""
    return shingle_join.join_similar(spark, _table(spark, tables_dir, "documents"))


def _remainder(divisor: int) -> Column:
    """Remainder of a checksum of the id, which splits documents into folds."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor, F.lit(-1))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them; the held-out third shows the accuracy."""
    documents = _table(spark, tables_dir, "documents")
    held_out = _remainder(3) == 1
    model = language.train_language_model(spark, documents.where(~held_out))
    found = language.identify_languages(spark, documents, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edit of it, and how alike they and the next document are."""
    found = fingerprints.fingerprint_edits(spark, _table(spark, tables_dir, "documents"))
    as_text = {name: fingerprints.as_text(F.col(name)) for name in ("fingerprint", "edited_fingerprint")}
    return found.withColumns(as_text)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    documents, labels = (_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = _remainder(5) == 0
    model = toxicity.train_toxicity_model(spark, documents, labels.where(~held_out))
    found = toxicity.score_toxicity(spark, documents, model)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words a training mix takes of each document, so that sources reach their weighted targets."""
    mixed = mixing.mix_sources(spark, _table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document to token ids and decode them again; digests of both."""
    ranks = _tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_documents(spark, _table(spark, tables_dir, "documents"), ranks)
    return byte_bpe.decode_documents(spark, encoded, ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    files = map(_tokenizer_file, ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = token_alignment.align_documents(spark, _table(spark, tables_dir, "documents"), *files)
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
