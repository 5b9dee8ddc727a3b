import pytest

from tests.awkward_records import generate_edge_case_records
from tests.support import SMALL_BLOCK_CONF, write_sources
from wardlens.session import build_session, settings_applied


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        # Use a time zone with DST, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def tiny_blocks(spark):
    with settings_applied(spark, SMALL_BLOCK_CONF):
        yield


@pytest.fixture(params=["whole keys", "split keys"])
def either_path(request):
    """Run a test twice: with each key processed in a single task, and with skewed keys split into blocks."""
    if request.param == "split keys":
        request.getfixturevalue("tiny_blocks")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_sources(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_records()
    )
