from __future__ import annotations

import os
from pathlib import Path

import pytest

from claimworks.operators import skew
from claimworks.session import build_session, temporary_settings
from tests import datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Dderby.system.home={scratch_dir}",
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the folder containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def rough(data_dir, tmp_path_factory) -> str:
    return datasets.write_dirty_copy(
        data_dir / "sf0.001", tmp_path_factory.mktemp("rough")
    )


@pytest.fixture(scope="session")
def empty(data_dir, tmp_path_factory) -> str:
    return datasets.write_empty_copy(
        data_dir / "sf0.001", tmp_path_factory.mktemp("empty")
    )


@pytest.fixture(scope="session", params=["sample", "rough", "empty"])
def folder(request) -> str:
    """Parametrize a test over the sample, dirty (`rough`) and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force shuffle joins and hot-key salting, so small tables use the large-table code path."""
    monkeypatch.setattr(skew, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 10)
    monkeypatch.setattr(skew, "SAMPLE_SHARE", 1.0)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
