import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS

EDGE_CASE_CORPORA = {
    "odd": EDGE_CASE_ROWS,
    "empty": [],
    "nulls": [(None, None, None)] * 3,
}


@pytest.fixture(params=EDGE_CASE_CORPORA)
def awkward_rows(request) -> list[tuple]:
    """Run a test against the edge-case, empty and all-null corpora."""
    return EDGE_CASE_CORPORA[request.param]


@pytest.fixture(scope="session")
def generated_rows(generated_dir) -> list[tuple]:
    table = pq.read_table(
        generated_dir / "documents.parquet", columns=["doc_id", "text", "source"]
    )
    return [tuple(row.values()) for row in table.to_pylist()]
