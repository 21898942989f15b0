"""Partition and sort rows deterministically so that seeded algorithms are reproducible."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame


def repartition_deterministically(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition and sort by ``keys``, which must be unique, so layout depends only on the data.

    K-means initialization samples by partition and row position, which otherwise depend on the
    input files and the cluster. Partition count and size both scale with ``sqrt(row_count)``.
    """
    return df.repartition(
        math.ceil(math.sqrt(row_count) / 40), *keys
    ).sortWithinPartitions(*keys)
