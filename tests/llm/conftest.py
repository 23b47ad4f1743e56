"""Small document tables with the odd rows that every operator must take."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, length string, kept string"

#: Made up for the tests: ordinary, null, empty, blank, repeated and very long texts, and a null id.
TEXTS = {
    0: "The quick brown fox doesn't jump over the lazy dog.\nIt sleeps, and the dog barks at 12 o'clock.",
    1: None,
    2: "",
    3: " \n\t ",
    4: "Größe und Übermaß: naïve café — 日本語のテキスト 🙂 <|endoftext|>",
    5: "word " * 30_000,
    6: "x" * 70_000,
    None: "A text without an id.",
}


@pytest.fixture(scope="session")
def odd_rows():
    rows = [(i, text, "en", "made up", len(text or ""), "clash", "clash") for i, text in TEXTS.items()]
    return rows + [rows[0], rows[1]]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
