import pytest

from foldsmith.llm import workspace
from tests.helpers import read_pandas


@pytest.fixture(scope="session")
def given_texts(tiny_dir):
    documents = read_pandas(tiny_dir, "documents")
    return dict(zip(documents.doc_id.tolist(), documents.text))


@pytest.fixture
def salted_joins(monkeypatch):
    """Force salted joins by disabling lookup broadcasts and treating almost every repeated key as a hot key."""
    monkeypatch.setattr(workspace, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(workspace, "ROWS_PER_SALT", 3)
