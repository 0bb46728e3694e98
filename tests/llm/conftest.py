import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(corpus_dir) -> dict[int, str]:
    table = pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
