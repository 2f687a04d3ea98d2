from datetime import datetime

import pytest

from reconflow.jobs.run import Run
from tests import awkward
from tests.inputs import RUN_AT, write_tables
from tests.storefront import FakeStorefront
from tests.support import create_local_session, sample_dir


@pytest.fixture(scope="session")
def spark():
    return create_local_session()


@pytest.fixture(scope="session")
def sample() -> str:
    """Return a directory of realistic sample tables, large enough for model training."""
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    """Return a directory of small tables with many ties, nulls, duplicates and malformed values."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=1))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, awkward_tables) -> str:
    """Parametrize a test over the smallest sample dataset and the edge-case dataset."""
    return sample_dir("sf0.001") if request.param == "sample" else awkward_tables


@pytest.fixture
def storefront(tmp_path) -> FakeStorefront:
    return FakeStorefront(tmp_path / "storefront")


@pytest.fixture
def run_on(spark, tmp_path, tmp_path_factory):
    """Return a factory that builds a Run from input rows.

    All runs within a test share the same output directory.
    """

    def make_run_context(
        store: str = "prd", at: datetime = RUN_AT, **rows: list[dict]
    ) -> Run:
        input_dir = write_tables(tmp_path_factory.mktemp("inputs"), **rows)
        return Run(spark, input_dir, str(tmp_path), store, at)

    return make_run_context
