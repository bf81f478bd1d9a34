import pytest

from tidemark.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    yield build_session(app="tidemark-llm-tests", master="local[4]", shuffle_partitions=4,
                        checkpoint_dir=str(tmp_path_factory.mktemp("shared")))
