from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def data_root_dir() -> str:
    return os.environ["TEST_DATA_DIR"]
