import pytest

from tests.llm.corpora import Corpus, make_edge_case_tables, write_corpus


@pytest.fixture(scope="session")
def sample_corpus(sample):
    return Corpus(sample.folder)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("none"))


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus(request):
    """Parametrise a test over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(f"{request.param}_corpus")
