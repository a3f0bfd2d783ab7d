"""Fixtures of the corpus tests: rows built by the tests, and the folder of tokenizer files."""

from __future__ import annotations

import os

import pytest


@pytest.fixture
def documents(spark):
    """Make a documents table of (doc_id, text, lang, source), with a column that could clash with names used inside."""

    def make(rows):
        schema = "doc_id long, text string, lang string, source string, n_chars long, `set` string, n long, label string"
        filled = [(i, t, lang, source, None if t is None else len(t), "x", 7, "y") for i, t, lang, source in rows]
        return spark.createDataFrame(filled, schema)

    return make


@pytest.fixture(scope="session")
def tokenizer_file():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
