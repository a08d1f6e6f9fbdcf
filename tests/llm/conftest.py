import pytest

from playtally.llm import documents


@pytest.fixture
def at_scale(harsh, monkeypatch):
    """Return a session with broadcasting disabled, in which a dozen rows are enough to make a hot key."""
    monkeypatch.setattr(documents, "MAX_BROADCAST_ENTRIES", -1)
    return harsh


@pytest.fixture(scope="session")
def corpus_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")
