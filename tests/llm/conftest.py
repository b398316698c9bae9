import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample(data_folder):
    return str(data_folder / "sf0.001")


@pytest.fixture(scope="session")
def sample_texts(sample):
    """Return the sample texts ordered by ``doc_id``, which starts at 0."""
    return (
        pq.read_table(f"{sample}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
