"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextvars import copy_context
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    md5,
    pmod,
    spark_partition_id,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from spokewatch.llm.batches import iter_rows, rows_to_batches
from spokewatch.llm.expressions import null_to_empty
from spokewatch.session import overridden
from spokewatch.sources.scratch import materialize, short_lived_copies

MAX_BATCH_BYTES = 2**21

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def written(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` to shared storage and clean up its upstream shuffle files.

    After an executor failure, at most one step is recomputed. Operators also materialize an
    aggregate before joining to it, because AQE splits a skewed key only when both sides of the
    join are plain shuffles.
    """
    with overridden(frame.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(frame)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build()``, then delete the intermediate copies it created."""
    outer_context = copy_context()
    with short_lived_copies(spark):
        return outer_context.run(written, build())


def limit_arrow_batch_size(frame: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to about ``MAX_BATCH_BYTES`` and return ``frame``.

    Full documents fill Spark's default 64 MB batch, and each task holds several off-heap copies:
    as Arrow vectors, in transit to the Python worker, and in the worker. The setting is read at
    execution time, so it is left on the session. A value set by the caller is preserved, and a row
    that exceeds the limit is not split.
    """
    conf = frame.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONF_KEY, str(MAX_BATCH_BYTES))
    return frame


def repartition_if_needed(scan: DataFrame) -> DataFrame:
    """Repartition a table scan if it has too few files and row groups to use all cores."""
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    if len(scan.inputFiles()) >= parallelism:
        return scan
    non_empty_partitions = scan.select(spark_partition_id()).distinct().count()
    return scan.repartition(parallelism) if non_empty_partitions < parallelism else scan


def row_key() -> Column:
    """Return the ``row_key`` column, a hash of ``doc_id`` and ``text``.

    It is the join key between results and documents, so ids may be null or duplicated. Identical
    texts with different ids get different keys, which avoids skew.
    """
    doc_id = null_to_empty(col("doc_id").cast("string"))
    return unhex(md5(concat_ws(":", doc_id, "text"))).alias("row_key")


def wrap_with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``row_key`` and nest the original columns in a ``row`` struct to avoid name clashes."""
    return docs.select(row_key(), struct("*").alias("row"))


def bounded_sample(frame: DataFrame, limit: int, *keys: str) -> DataFrame:
    """Sample at most ``limit`` rows by a hash of ``keys``, independent of input partitioning.

    A prefilter keeps about twice the limit, so the final sort stays small for any input size.
    """
    uniform_hash = pmod(xxhash64(*keys), lit(2**53)) / 2**53
    fraction = 2 * limit / max(frame.count(), 1)
    return frame.where(uniform_hash < fraction).orderBy(uniform_hash).limit(limit)


def map_rows(
    frame: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func``, passing array columns as NumPy arrays.

    Rows are transferred in Arrow batches bounded by byte size, regardless of individual row size.
    """
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    @wraps(func)
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(func(iter_rows(batches)), arrow_schema)

    return limit_arrow_batch_size(frame).mapInArrow(map_batches, schema)
