import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from cohortkit.llm.jobs import TOKENIZER
from cohortkit.llm.tokens import tokenizer_path


@pytest.fixture(scope="session")
def plain_ids():
    """A function that encodes text to token ids directly with the tokenizer, without adding special tokens."""
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def tiny_documents(tiny_dir):
    """The ``(doc_id, text)`` pairs from the smallest sample dataset, sorted by id."""
    return sorted(
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{tiny_dir}/documents.parquet").to_pylist()
    )
