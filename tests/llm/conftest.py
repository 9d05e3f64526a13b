import os

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from texts, with doc_ids in order."""
    def make(texts, **columns):
        rows = [(i, text, *(c[i] for c in columns.values())) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, ", ".join(["doc_id bigint", "text string", *(f"{c} string" for c in columns)]))

    return make


@pytest.fixture(scope="session")
def tokenizer():
    """Reads a tokenizer file."""
    def read(name):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            return file.read()

    return read
