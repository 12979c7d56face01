import pytest

from galesift.llm import groups
from galesift.operators import relational
from tests.llm import made_up


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory):
    """Return a temporary directory containing the small synthetic tables from `tests.llm.made_up`."""
    folder = tmp_path_factory.mktemp("corpus")
    made_up.write_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def documents(spark, corpus_dir):
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


@pytest.fixture
def salted_joins(monkeypatch):
    """Force salted joins, as if there were too many groups to broadcast."""
    monkeypatch.setattr(relational, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(groups, "MAX_HOT_GROUPS", 20)
