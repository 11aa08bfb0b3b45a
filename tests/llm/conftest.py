"""Small document tables for the corpus operators."""

import os

import pytest

COLUMNS = "doc_id long, text string, _file string, fp string, tile int"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of documents; its extra columns bear names that operators use inside."""

    def make(rows):
        return spark.createDataFrame([(i, t, "x", None, 1) for i, t in rows], COLUMNS)

    return make


@pytest.fixture(scope="session")
def tokenizers() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty, blank, very long, repeated and unusual texts."""
    return [
        (1, None), (2, ""), (3, "  \n\t "), (4, "one"), (5, "word " * 30_000), (5, "word " * 30_000), (6, "né́ \U0001f600 ΑΣ İ"),
        (None, "no id here at all"), (7, "a  b\n c\x00d \x1c e"), (8, "<|endoftext|> it's 'S 12,345!"), (9, "one"),
        (-3, "letters \u1c89new to\u1c89 Unicode 1\U00011de1"),
    ]
