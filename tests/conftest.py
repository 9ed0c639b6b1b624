import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrameWriter

from tests.odd_tables import write_edge_case_tables, write_empty_tables
from tests.support import physical_plan, get_sample_data_dir, start_session

settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def data_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def distorted_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("distorted"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["data_dir", "distorted_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def path(tmp_path):
    """Return a landing table path with special characters, to catch code that treats paths as globs or URLs."""
    return str(tmp_path / "landing [a] é 100%")


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "replica {b}")


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written while this fixture is active."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans
