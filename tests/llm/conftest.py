import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def tokenizer_dir():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.fail(
            "Set TOKENIZER_DIR to the folder of the tokenizer files", pytrace=False
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def corpus(data_dir):
    """Return the rows of the standard documents table as dicts."""
    return pq.read_table(f"{data_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def awkward_rows():
    """Return edge-case ``(doc_id, text)`` rows, including duplicates, an ID conflict and null IDs."""
    base_rows = list(enumerate(EDGE_CASE_TEXTS))
    duplicate_id_rows = [base_rows[-1], base_rows[5], (5, "Another text.")]
    return [*base_rows, *duplicate_id_rows, (None, "No id."), (None, None)]


@pytest.fixture
def awkward(spark, awkward_rows):
    return with_conflicting_columns(documents(spark, awkward_rows))


@pytest.fixture
def no_documents(spark):
    return documents(spark, [])
