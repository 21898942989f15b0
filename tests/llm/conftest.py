"""Spark settings for the corpus tests, which run many-stage plans on tiny inputs."""

import pytest


@pytest.fixture(autouse=True)
def few_partitions(settings):
    settings({"spark.sql.shuffle.partitions": "3"})
