"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from contextlib import ExitStack
from itertools import count

import pytest

from spokewatch.operators import joins
from spokewatch.session import build_session, overridden
from spokewatch.sources import files
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with DST and a half-hour offset to catch time-zone-dependent results.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def awkward():
    return samples.make_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward):
    return samples.write_data_dir(tmp_path_factory.mktemp("awkward"), awkward)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return samples.write_data_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def folder(request):
    """Resolve the data directory fixture named by the test's indirect parameter."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark SQL config for the duration of the test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(overridden(spark, overrides))


@pytest.fixture
def without_broadcasts(monkeypatch, settings):
    """Disable broadcast joins, so every join runs as if both sides were large."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def interrupted(monkeypatch):
    """Return a job runner that injects a failure once ``after_writes`` table writes complete."""
    original_write_text = files.write_text

    def run_with_failure(job, after_writes):
        commit_counter = count(1)

        def failing_write_text(spark, location, text):
            if after_writes:
                original_write_text(spark, location, text)
            if location.endswith("_FINISHED") and next(commit_counter) >= after_writes:
                raise OSError("the store is gone")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="the store is gone"
        ):
            patch.setattr(files, "write_text", failing_write_text)
            job()

    return run_with_failure
