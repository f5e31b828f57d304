import os

import pytest
from hypothesis import settings

# Generate deterministic examples. Disable the deadline because the first example also includes import time.
settings.register_profile("repeatable", deadline=None, derandomize=True)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
