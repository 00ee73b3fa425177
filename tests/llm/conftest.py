import os

import pytest

from shoplens.session import checkpoint_root


@pytest.fixture(autouse=True)
def checkpoints(spark):
    return checkpoint_root(spark)


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture()
def documents(spark):
    """Documents made up for the tests, with a null id, null, empty and repeated texts."""
    rows = [(1, "The quick brown fox jumps over the lazy dog."), (2, None), (3, ""), (None, "no id here"),
            (5, "  two  spaces\nand a line"), (5, "  two  spaces\nand a line"), (6, "x" * 5000), (-7, "Été à Łódź ▁ 漢字 🎉")]
    return spark.createDataFrame(rows, "doc_id long, text string")
