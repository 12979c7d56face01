import pytest

from tests import made_up
from tests.support import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a temporary directory containing the small synthetic tables from `tests.made_up`."""
    folder = tmp_path_factory.mktemp("tables")
    made_up.write_tables(folder)
    return str(folder)
