import os

import pytest

# Made-up texts: nulls, blanks, repeats, a very long text and one with odd characters.
TEXTS = [
    (1, "The quick brown fox jumps over the lazy dog", "en", "a"),
    (2, "the QUICK brown fox jumps over the lazy dog", "en", "b"),
    (3, None, None, None),
    (4, "", "en", "a"),
    (5, " \t\n ", "en", "a"),
    (6, "naïve café — 日本語 ́x <|endoftext|> it's", "fr", None),
    (7, "word " * 6000, "en", "a"),
    (8, "one", "en", "c"),
    (None, "a row without an id", "en", "a"),
    (1, "The quick brown fox jumps over the lazy dog", "en", "a"),
]


@pytest.fixture(scope="session")
def docs(spark):
    """Odd rows, with extra columns named like the operators' own."""
    rows = [(*r, "x", "y", "z", 0) for r in TEXTS]
    schema = "doc_id long, text string, lang string, source string, id string, digest string, bits string, kept int"
    return spark.createDataFrame(rows, schema).repartition(3)


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
