import os
from pathlib import Path

import pytest

from sightline.operators.cubes import MAX_CUBE_ROWS_SETTING
from sightline.operators.skew import HOT_KEY_ROWS_SETTING
from sightline.session import build_session
from tests.rough_tables import write_dirty_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.unset(key)
        if value is not None:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Force small inputs through the code paths used for hot keys and dense regions at scale."""
    configure(
        {
            HOT_KEY_ROWS_SETTING: "8",
            MAX_CUBE_ROWS_SETTING: "4",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "5",
        }
    )


@pytest.fixture(params=["small", "large"])
def any_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def given_tables(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def rough_tables(data_root, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("rough")
    write_dirty_copy(data_root / "sf0.001", folder)
    return str(folder)


@pytest.fixture(params=["given", "rough"])
def tables(request, configure) -> str:
    """Return the path to the provided test tables or to a dirty copy.

    The dirty copy runs with the large-input settings and a time zone with daylight saving time.
    """
    if request.param == "rough":
        request.getfixturevalue("as_if_large")
        configure({"spark.sql.session.timeZone": "America/New_York"})
    return request.getfixturevalue(f"{request.param}_tables")
