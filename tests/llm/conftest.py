"""Fixtures for the corpus operators. ``TOKENIZER_DIR`` points to the directory containing the tokenizer files."""

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from labelmill.llm.encoding import resolve_tokenizer_path
from labelmill.llm.queries import TOKENIZER
from tests.llm.corpora import CLASHING_NAMES, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS
from tests.support import create_df


@pytest.fixture(scope="session")
def tokenizer_path():
    return resolve_tokenizer_path(TOKENIZER)


@pytest.fixture(scope="session")
def encode(tokenizer_path):
    """Return a reference encoder that converts a full text to token ids using ``tokenizers`` directly."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    """Return ``EDGE_CASE_ROWS`` read from Parquet, with extra columns that collide with operators' internal names."""
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    docs = create_df(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA).withColumns(
        dict.fromkeys(CLASHING_NAMES, F.lit("extra"))
    )
    docs.repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_df(spark, [], DOCUMENTS_SCHEMA)
