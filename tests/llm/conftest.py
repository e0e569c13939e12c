import pytest


@pytest.fixture(scope="session")
def corpus(samples) -> str:
    """Return the tables directory that holds the smallest sample corpus."""
    return str(samples / "sf0.001")
