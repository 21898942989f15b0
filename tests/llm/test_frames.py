"""Test the DataFrame helpers shared by the corpus operators."""

from pathlib import Path
from urllib.parse import urlparse

from spokewatch.llm.frames import (
    MAX_BATCH_BYTES,
    limit_arrow_batch_size,
    written,
    materialize_with_cleanup,
)
from spokewatch.sources.scratch import short_lived_copies

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def get_batch_sizes(session, lengths):
    """Return the character count of each Arrow batch, given texts of these lengths."""

    def count_chars(batches):
        for batch in batches:
            yield type(batch).from_pydict(
                {"size": [sum(map(len, batch["text"].to_pylist()))]}
            )

    df = session.createDataFrame(
        [(length,) for length in lengths], "length int"
    ).coalesce(1)
    texts = limit_arrow_batch_size(df.selectExpr("repeat('x', length) AS text"))
    return [size for (size,) in texts.mapInArrow(count_chars, "size long").collect()]


def test_limits_batch_bytes_without_splitting_oversized_text(spark):
    lengths = [100_000] * 100 + [3 * MAX_BATCH_BYTES]
    *regular_sizes, last_size = get_batch_sizes(spark.newSession(), lengths)
    assert max(regular_sizes) <= MAX_BATCH_BYTES + 100_000
    assert last_size >= lengths[-1]
    assert sum(regular_sizes) + last_size == sum(lengths)


def test_preserves_user_configured_batch_limit(spark):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_KEY, "32m")
    assert get_batch_sizes(session, [100_000] * 100) == [10_000_000]


def test_materialize_deletes_intermediates_and_keeps_result_until_scope_exit(spark):
    intermediate_paths = []

    def get_file_path(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    def build():
        intermediate = written(spark.range(10))
        intermediate_paths.append(get_file_path(intermediate))
        return intermediate.filter("id < 3")

    with short_lived_copies(spark):
        result = materialize_with_cleanup(spark, build)
        assert not intermediate_paths[0].exists() and get_file_path(result).exists()
        assert sorted(row.id for row in result.collect()) == [0, 1, 2]
    assert not get_file_path(result).exists()
