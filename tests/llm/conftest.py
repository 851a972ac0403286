import os
from pathlib import Path

import pytest

# Rows made up for the tests: nulls, empty and blank texts, ties, repeats, a
# very long text, special strings and unusual white space.
TEXTS = [None, "", "   \n", "One two three four", "one TWO three four", "Don't stop; it's 12 o'clock",
         "a <|endoftext|> b<|startoftext|>c", "naïve Éclair 日本語 😀", "x  y z \x01 \x1f", "word " * 20000,
         "One two three four", "short", "the same words again and again and again", "one two three five"]


@pytest.fixture(scope="session")
def docs(spark):
    """Rows with extra columns whose names clash with those of the results."""
    rows = [(i * 7 % 100, text, f"s{i % 3}" if i % 5 else None, "x") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, size string").repartition(3)


@pytest.fixture(scope="session")
def nothing(docs):
    return docs.limit(0)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def texts(docs):
    return {row.doc_id: row.text or "" for row in docs.collect()}
