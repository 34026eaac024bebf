import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture()
def documents(spark: SparkSession):
    """A documents table from (doc_id, text) pairs; lang and source may follow."""
    def build(*rows):
        full = [(*r, *("en", "web")[len(r) - 2:], None) for r in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long")
    return build
