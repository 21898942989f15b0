"""File formats for storing job output."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source with the read and write options needed for a lossless round trip."""

    name: str
    write_options: dict[str, str] = field(default_factory=dict)
    read_options: dict[str, str] = field(default_factory=dict)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for ``df`` configured for this format."""
        return df.write.format(self.name).options(**self.write_options)

    def reader(self, spark: SparkSession, schema: StructType | str) -> DataFrameReader:
        """Return a reader configured for this format and the given schema."""
        return spark.read.format(self.name).options(**self.read_options).schema(schema)


PARQUET = FileFormat("parquet")

_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

CSV = FileFormat(
    "csv",
    write_options={
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        # A multiline CSV file is read by a single task, so limit the file size.
        "maxRecordsPerFile": "500000",
    },
    read_options={
        **_CSV_DIALECT,
        "multiLine": "true",
        "mode": "FAILFAST",
        "enforceSchema": "false",
        # Nulls are written as empty fields and empty strings as "". Spark distinguishes them only
        # if nullValue is a sentinel that never occurs in the data.
        "nullValue": uuid.uuid4().hex,
    },
)
