import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

from assaylake.llm.queries import TOKENIZER
from assaylake.llm.tokens import vocabulary_file
from tests.llm.corpora import PYTHON_PLAN_NODES


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return vocabulary_file(TOKENIZER)


@pytest.fixture(scope="session")
def token_ids(tokenizer_file):
    """Return a function that encodes a full text with the reference tokenizer."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def without_python(monkeypatch):
    """Fail any Parquet write whose plan runs Python on the executors. Call it on a DataFrame to check that plan too."""

    def assert_no_python_nodes(df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not [node for node in PYTHON_PLAN_NODES if node in plan]
        return df

    def check_and_write(
        writer, *args, original_write=DataFrameWriter.parquet, **kwargs
    ):
        assert_no_python_nodes(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_and_write)
    return assert_no_python_nodes
