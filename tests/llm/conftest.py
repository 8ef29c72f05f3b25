"""Shared DataFrame and tokenizer fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from claimsift.llm.tokenizing import Encoder, default_tokenizer_file
from tests.llm.corpus import CONFLICTING_COLUMNS, documents, make_edge_case_rows


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    documents(spark, make_edge_case_rows()).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty") / "documents.parquet")
    documents(spark, []).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def encoder(spark):
    return Encoder.load(spark)


@pytest.fixture(scope="session")
def plain_ids():
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
