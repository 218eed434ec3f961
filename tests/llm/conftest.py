import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cupcast.llm.queries import EOS_TOKEN_ID
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    DOCUMENTS_SCHEMA,
    make_edge_case_documents,
)


@pytest.fixture
def documents(table):
    """Return a factory for document DataFrames with extra columns. Rows may omit lang and source."""

    def create_documents(rows):
        padded_rows = [(*row, "aa", "web")[:4] for row in rows]
        extra_cols = (F.lit(name).alias(name) for name in CLASHING_COLUMNS)
        return table(DOCUMENTS_SCHEMA, padded_rows).coalesce(3).select("*", *extra_cols)

    return create_documents


@pytest.fixture(scope="session")
def odd_rows():
    return make_edge_case_documents()


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that runs `tokenizers` on whole texts and appends the EOS id."""

    def encode(name: str, texts) -> list[list[int]]:
        tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
        return [
            tokenizer.encode(t or "", add_special_tokens=False).ids + [EOS_TOKEN_ID]
            for t in texts
        ]

    return encode
