import os

import pytest

TEXT = "doc_id long, text string, id long, row string, node long, bucket string"


@pytest.fixture
def documents(spark):
    """Makes (doc_id, text) tables whose other columns have names that operators use themselves."""
    def make(rows):
        return spark.createDataFrame([(i, t, 7, "x", 8, "y") for i, t in rows], TEXT)
    return make


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
