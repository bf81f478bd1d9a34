import os

import pytest

from tidemark.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(DATA_DIR, scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        app="tidemark-tests",
        master="local[4]",
        shuffle_partitions=8,
        checkpoint_dir=str(tmp_path_factory.mktemp("shared")),
    )
    yield session


@pytest.fixture(scope="session")
def raw_small():
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def raw_mid():
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def raw_odd():
    return os.path.join(DATA_DIR, "odd")
