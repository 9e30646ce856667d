"""Tokenizer and sample document fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tallycast.llm.inputs import load_vocabulary
from tallycast.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER


@pytest.fixture(scope="session")
def tokenizers():
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    return {
        name: Tokenizer.from_file(str(tokenizer_dir / name))
        for name in (WORD_TOKENIZER, BYTE_TOKENIZER)
    }


@pytest.fixture(scope="session")
def vocabularies(spark, tokenizers):
    return {name: load_vocabulary(spark, name) for name in tokenizers}


@pytest.fixture(scope="session")
def tiny_documents(tiny_dir):
    return pq.read_table(f"{tiny_dir}/documents.parquet").to_pylist()
