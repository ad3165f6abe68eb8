import pytest

from tillflow.llm.vocabulary import read_ranks


@pytest.fixture(scope="session")
def ranks():
    return read_ranks()


@pytest.fixture(scope="session")
def corpus_dir(shop_export):
    """Return the corpus directory, which is shared with the shop tables."""
    return shop_export
