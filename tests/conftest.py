"""Shared fixtures for the Spark session and the test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from farelake.session import build_session
from farelake.storage.workspace import Workspace
from tests.awkward_tables import write_edge_case_tables, write_tables
from tests.lakes import LakeHarness


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so use one far from UTC, with daylight
        # saving time and a fractional-hour offset.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.driver.memory": "4g",
        # Tests run the same plans repeatedly; these settings let them reuse the generated code.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def workspace(spark):
    return Workspace.scratch(spark)


@pytest.fixture
def lake(spark, tmp_path):
    lake = LakeHarness(spark, tmp_path)
    lake.send(("a", 10), ("b", 5))
    return lake


class InputFolders(dict):
    """Input directories by name. Requesting a sample skips the test if `TEST_DATA_DIR` is unset."""

    SAMPLES = {"small": "sf0.001", "sample": "sf0.01"}

    def __missing__(self, name: str) -> str:
        if "TEST_DATA_DIR" not in os.environ:
            pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
        return str(Path(os.environ["TEST_DATA_DIR"], self.SAMPLES[name]))


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Return the input directories for the sample, edge-case and empty datasets."""
    return InputFolders(
        awkward=write_edge_case_tables(tmp_path_factory.mktemp("awkward")),
        empty=write_tables(tmp_path_factory.mktemp("empty")),
    )
