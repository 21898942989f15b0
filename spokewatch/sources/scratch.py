"""Temporary storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from spokewatch.sources import files

_temporary_paths: ContextVar[list[str]] = ContextVar("short_lived")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path in the shared folder that ``spark.checkpoint.dir`` names."""
    app_dir = f"spokewatch-{spark.sparkContext.applicationId}"
    return files.join(
        _get_checkpoint_dir(spark), app_dir, f"{prefix}-{uuid.uuid4().hex}"
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to temporary Parquet files and read it back, so it is computed only once.

    This truncates the lineage of iterative jobs, survives executor loss, and gives the optimizer
    accurate size statistics and a columnar source for downstream steps. The files are deleted when
    the application or the enclosing :func:`short_lived_copies` block exits.
    """
    path = scratch_path(frame.sparkSession, "step")
    frame.write.parquet(path)
    files.delete_on_exit(frame.sparkSession, path)
    _temporary_paths.get([]).append(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def short_lived_copies(spark: SparkSession) -> Iterator[None]:
    """Delete the files materialized within the block on exit, so they do not accumulate."""
    paths: list[str] = []
    token = _temporary_paths.set(paths)
    try:
        yield
    finally:
        _temporary_paths.reset(token)
        for path in paths:
            files.delete_early(spark, path)


def checkpointed(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame``. Cheaper to write than :func:`materialize`, but its size is estimated."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_checkpoint_dir(frame.sparkSession))
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for reuse across actions within the block, and unpersist it on exit."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    checkpoint_dir = tempfile.mkdtemp(prefix="spokewatch-")
    files.delete_on_exit(spark, checkpoint_dir)
    sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()
