import pytest
from hypothesis import HealthCheck, settings

from tests.llm import made_up

settings.register_profile(
    "repeatable",
    derandomize=True,
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("repeatable")


@pytest.fixture(autouse=True)
def few_partitions(session_settings):
    session_settings({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture(params=["odd", "empty"])
def rows(request) -> list[tuple]:
    """Parametrize a test over edge-case rows and empty input."""
    return made_up.make_edge_case_rows() if request.param == "odd" else []


@pytest.fixture
def docs(spark, rows):
    return made_up.make_documents_df(spark, rows)


@pytest.fixture(scope="session")
def sample_rows(sample_dir) -> list[tuple]:
    return made_up.read_rows(sample_dir, "documents", "doc_id", "text")
