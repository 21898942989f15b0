"""Tables with atomic commits, so failed or retried writes cannot corrupt them.

Each write goes to a new numbered directory and becomes visible once its commit marker exists.
Nothing is overwritten, renamed or deleted, so this is as safe on an object store as on a file
system, and reads can run concurrently with a write. A table supports one writer at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby, islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, substring, when
from pyspark.sql.types import StructType

from spokewatch.functions.sql import identifier
from spokewatch.operators.joins import join_lookup
from spokewatch.operators.merge import latest, filter_new_rows, row_digest
from spokewatch.schema import SchemaError
from spokewatch.sources import files
from spokewatch.sources.formats import PARQUET, FileFormat

_FINISHED = "_FINISHED"
_LAYOUT = "_layout.json"
_FOLDER = re.compile(r"/commit=(\d+)_(append|replace)_([^/]*)$")

# Internal columns hidden from readers. Cleaned column names have no spaces, so cannot collide.
_DIGEST, _WRITE = "row digest", "written in"
_PARTITION = "part"


class Commit(NamedTuple):
    """Metadata for a single write to a table."""

    number: int
    replaces: bool
    tag: str
    path: str

    @classmethod
    def at(cls, path: str) -> Commit:
        """Parse a commit from its directory name."""
        number, mode, tag = _FOLDER.search(path).groups()
        return cls(int(number), mode == "replace", tag, path)


class Table:
    """A directory-backed table that supports appends, full overwrites and partition overwrites.

    A write may carry a tag, such as a micro-batch ID, which makes it idempotent. ``schema`` is the
    table's schema until its first write. That write also fixes ``partition_by``, a low-cardinality
    integer expression.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        *,
        partition_by: str | None = None,
        file_format: FileFormat = PARQUET,
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self._schema = schema
        self._format = file_format
        self._first_layout = {"partition_by": partition_by, "patched": []}

    def commits(self) -> list[Commit]:
        """Return all completed commits, oldest first."""
        return list(self.newest_first())[::-1]

    def newest_first(self, before: str | None = None) -> Iterator[Commit]:
        """Iterate over completed commits, newest first, optionally those preceding tag ``before``.

        Only the table's root directory is listed. Commit markers are checked lazily.
        """
        attempts = self._attempts()
        if tagged_commit := self._tagged(attempts, before):
            attempts = attempts[: attempts.index(tagged_commit)]
        return self._finished(attempts)

    def exists(self, before: str | None = None) -> bool:
        """Return whether any commit has completed, optionally before the one tagged ``before``."""
        return any(self.newest_first(before))

    def has_write(self, tag: str) -> bool:
        """Return whether the write tagged ``tag`` has been committed."""
        return self._tagged(self._attempts(), tag) is not None

    def read(
        self, before: str | None = None, partitions: Sequence | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the one preceding the commit tagged ``before``.

        If ``partitions`` is given, only those partitions are read.
        """
        return self.rows_of(self._live(before), partitions)

    def rows_of(
        self, commits: Sequence[Commit], partitions: Sequence | None = None
    ) -> DataFrame:
        """Read the rows written by ``commits``."""
        return self._read(commits, partitions).drop(_DIGEST, _WRITE)

    def append(self, rows: DataFrame, tag: str = "") -> DataFrame:
        """Append ``rows`` and return them as stored. Columns missing from a write are null."""
        return self._write(rows, "append", tag)

    def replace(
        self, rows: DataFrame, tag: str = "", **layout_updates: str
    ) -> DataFrame:
        """Overwrite the table with ``rows``, which may derive from it, and return them as stored."""
        return self._write(rows, "replace", tag, patched=[], **layout_updates)

    def patch(self, rows: DataFrame, partitions: Sequence) -> None:
        """Overwrite ``partitions`` with ``rows`` without rewriting other partitions."""
        self.compact()
        last_commit = next(self.newest_first())
        patches = [
            *self._layout([last_commit])["patched"],
            (last_commit.number, partitions),
        ]
        self._write(rows, "append", "", patched=patches)

    def compact(self, max_commits: int = 32) -> None:
        """Rewrite the table as one commit if it has more than ``max_commits`` live commits."""
        if len(self._live()) > max_commits:
            self.replace(self.read())

    def partitioning(self) -> str | None:
        """Return the table's partition expression."""
        return self._current_layout()["partition_by"]

    def partitions_of(self, rows: DataFrame) -> list | None:
        """Return the distinct partition values of ``rows``, or None for an unpartitioned table."""
        partition_expr = self.partitioning()
        return partition_expr and [
            value for (value,) in rows.selectExpr(partition_expr).distinct().collect()
        ]

    def unused_folders(self) -> list[str]:
        """List the directories of superseded and failed writes, which new readers never open."""
        live_commits = self._live()
        last_number = live_commits[-1].number if live_commits else 0
        return [
            commit.path
            for commit in self._attempts()
            if commit.number < last_number and commit not in live_commits
        ]

    def _entries(self, pattern: str) -> list[str]:
        return files.glob_paths(
            self.spark, files.join(files.escape_glob(self.path), pattern)
        )

    def _attempts(self) -> list[Commit]:
        return [
            Commit.at(commit_dir)
            for commit_dir in self._entries("commit=*")
            if _FOLDER.search(commit_dir)
        ]

    def _finished(self, attempts: Sequence[Commit]) -> Iterator[Commit]:
        for attempt in reversed(attempts):
            if files.is_file(self.spark, files.join(attempt.path, _FINISHED)):
                yield attempt

    def _tagged(self, attempts: Sequence[Commit], tag: str | None) -> Commit | None:
        return next(
            self._finished(
                [attempt for attempt in attempts if tag and attempt.tag == tag]
            ),
            None,
        )

    def _live(self, before: str | None = None) -> list[Commit]:
        live_commits = []
        for commit in self.newest_first(before):
            live_commits.append(commit)
            if commit.replaces:
                break
        return live_commits[::-1]

    def _stored(self, rows: DataFrame) -> DataFrame:
        return rows

    def _write(
        self, rows: DataFrame, mode: str, tag: str, **layout_updates: object
    ) -> DataFrame:
        entries = self._entries("[!_.]*")
        if not all(map(_FOLDER.search, entries)):
            raise ValueError(
                f"{self.path} holds other files, which a table there would hide"
            )
        attempts = list(map(Commit.at, entries))
        if existing_commit := self._tagged(attempts, tag):
            return self.rows_of([existing_commit])

        latest_commits = list(islice(self._finished(attempts), 1))
        layout = self._layout(latest_commits) | layout_updates
        if latest_commits and mode == "append":
            schema_df = self.rows_of(latest_commits).limit(0)
            if any(
                dict(schema_df.dtypes).get(name, dtype) != dtype
                for name, dtype in rows.dtypes
            ):
                raise SchemaError(
                    f"{self.path} holds rows of {schema_df.schema.simpleString()}"
                )
            rows = schema_df.unionByName(rows, allowMissingColumns=True)
        rows = self._stored(rows)
        layout["schema"] = rows.schema.jsonValue()
        commit_number = max((attempt.number for attempt in attempts), default=0) + 1
        commit_dir = files.join(self.path, f"commit={commit_number:010d}_{mode}_{tag}")
        if layout["partition_by"]:
            # Rebalance to write few files per partition while still splitting skewed partitions.
            rows = rows.withColumn(_PARTITION, expr(layout["partition_by"]))
            rebalanced_df = rows.hint("rebalance", _PARTITION)
            self._format.writer(rebalanced_df).partitionBy(_PARTITION).save(commit_dir)
        else:
            self._format.writer(rows).save(commit_dir)

        files.write_text(
            self.spark, files.join(commit_dir, _LAYOUT), json.dumps(layout)
        )
        files.write_text(self.spark, files.join(commit_dir, _FINISHED), "")
        return self.rows_of([Commit.at(commit_dir)])

    def _current_layout(self) -> dict:
        return self._layout(list(islice(self.newest_first(), 1)))

    def _layout(self, commits: Sequence[Commit]) -> dict:
        """Return the table's layout metadata as of the last commit in ``commits``."""
        if not commits:
            return self._first_layout
        return json.loads(
            files.read_text(self.spark, files.join(commits[-1].path, _LAYOUT))
        )

    def _read(
        self, commits: Sequence[Commit], partitions: Sequence | None = None
    ) -> DataFrame:
        if not commits:
            if self._schema is None:
                raise FileNotFoundError(f"no table at {self.path}")
            return self.spark.createDataFrame([], self._schema).limit(0)
        if self._format != PARQUET:
            # Only Parquet resolves columns by name, so read other formats with each commit's schema.
            layout_groups = groupby(commits, lambda commit: self._layout([commit]))
            dfs = (self._scan(list(group), layout) for layout, group in layout_groups)
            return reduce(
                lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
            )

        layout = self._layout(commits)
        rows = self._scan(commits, layout)
        if not layout["partition_by"]:
            return rows.withColumnRenamed("commit", _WRITE) if "key" in layout else rows
        # Both filters use only partition columns, so partition pruning skips the excluded files.
        predicate = lit(True) if partitions is None else _in_partitions(partitions)
        commit_number = substring("commit", 1, 10).cast("long")
        for last_superseded, patched_partitions in layout["patched"]:
            predicate &= ~(
                _in_partitions(patched_partitions) & (commit_number <= last_superseded)
            )
        return rows.filter(predicate).drop("commit", _PARTITION)

    def _scan(self, commits: Sequence[Commit], layout: dict) -> DataFrame:
        schema = StructType.fromJson(layout["schema"])
        options = {}
        if layout["partition_by"] or "key" in layout:
            schema = schema.add("commit", "string")
            options = {"basePath": self.path}
        if layout["partition_by"]:
            schema = schema.add(_PARTITION, "long")
        reader = self._format.reader(self.spark, schema).options(**options)
        rows = reader.load([files.escape_glob(commit.path) for commit in commits])
        return (
            rows
            if rows.columns == schema.names
            else rows.select(*map(identifier, schema.names))
        )


class DistinctTable(Table):
    """A table that stores a digest per row to deduplicate appends without reading full rows.

    Columns listed in ``ignoring`` are excluded from the digest.
    """

    def __init__(self, *args, ignoring: Sequence[str] = (), **kwargs) -> None:
        super().__init__(*args, **kwargs)
        self._ignoring = ignoring

    def append_new(
        self, rows: DataFrame, tag: str = "", is_distinct: bool = False
    ) -> DataFrame:
        """Deduplicate ``rows``, append those not yet in the table, and return them as stored."""
        if not self.exists():
            return self.append(rows if is_distinct else rows.distinct(), tag)
        digests = self._read(self._live(), self.partitions_of(rows)).select(_DIGEST)
        return self.append(filter_new_rows(rows, digests, is_distinct), tag)

    def _stored(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(_DIGEST, row_digest(rows.drop(*self._ignoring)))


class KeyedTable(Table):
    """A merge-on-read table that exposes the most recently written row for each key.

    An upsert writes only the incoming rows, so its cost doesn't grow with the table. Row versions
    are merged at read time, and :meth:`compact` merges them permanently once commits accumulate. To
    delete a key, upsert a tombstone: a row that does not satisfy the ``shown`` predicate.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None,
        key: Sequence[str],
        shown: str = "true",
    ) -> None:
        super().__init__(spark, path, schema)
        self._key, self._shown = tuple(key), shown
        self._first_layout |= {"key": self._key, "shown": shown}

    def read(
        self, before: str | None = None, among: Column | str = "true"
    ) -> DataFrame:
        """Read the latest row per key, optionally as of just before the commit tagged ``before``.

        ``among`` filters the scan. If it matches a row, it must match all later versions of it.
        """
        commits = self._live(before)
        return self._settle(self._read(commits).filter(among), commits)

    def lookup(self, keys_df: DataFrame, before: str | None = None) -> DataFrame:
        """Like :meth:`read`, but return only rows that match ``keys_df`` on its key columns."""
        commits = self._live(before)
        rows = self._read(commits)
        if commits:
            rows = join_lookup(rows, keys_df.distinct(), keys_df.columns, "left_semi")
        return self._settle(rows, commits)

    def upsert(self, rows: DataFrame, tag: str = "") -> DataFrame:
        """Insert or update ``rows`` by key. Keys must be unique within ``rows``."""
        self.compact()
        return self.append(rows, tag)

    def _settle(self, rows: DataFrame, commits: Sequence[Commit]) -> DataFrame:
        if len(commits) > 1:
            rows = latest(rows, self._key, order=[identifier(_WRITE)])
        return rows.drop(_WRITE).filter(self._shown)


def open_table(spark: SparkSession, path: str) -> Table:
    """Open the table at ``path``, as a :class:`KeyedTable` if its stored layout defines a key."""
    table = Table(spark, path)
    layout = table._current_layout()
    if "key" in layout:
        return KeyedTable(spark, path, None, layout["key"], layout["shown"])
    return table


def _in_partitions(partitions: Sequence) -> Column:
    matches_non_null = col(_PARTITION).isin(
        [value for value in partitions if value is not None]
    )
    return when(isnull(_PARTITION), None in partitions).otherwise(matches_non_null)
