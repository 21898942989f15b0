"""Write web pages to WARC archives with revisit records, and read them back, skipping corrupt data.

Tasks stream the files through Arrow filesystems, so archives can be stored on a shared mount, HDFS,
S3 or GCS, and can be larger than a task's memory.
"""

from __future__ import annotations

import io
import logging
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2

from spokewatch.functions.sql import aliased_columns
from spokewatch.llm.expressions import null_to_empty
from spokewatch.llm.frames import map_rows, written
from spokewatch.llm.warc_format import Gap, build_record, recover_records
from spokewatch.sources import files

log = logging.getLogger(__name__)

MANIFEST = "manifest"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    max_file_bytes: int = 2**28,
    compress: bool = True,
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html``, and return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` is written
    as a response and the rest as revisits. Smaller payloads are always responses. A null ``html``
    is treated as empty, and a null ``url`` or ``page_id`` omits that header. Spaces and control
    characters in URLs are percent-encoded. A row without an id is never the target of a revisit.
    Duplicate rows produce duplicate records.

    Each task attempt writes uniquely named files, and only committed attempts are listed in the
    manifest, a table of ``path`` and ``length`` in ``output_dir``. A lost executor therefore leaves
    only orphaned files at worst. The write fails if the directory already has a manifest.
    """
    warc_date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    prefix = files.join(files.qualify_path(pages_df.sparkSession, output_dir), "part-")
    suffix = ".warc.gz" if compress else ".warc"

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        records = (
            build_record(*_build_page_record(*row, warc_date), compress) for row in rows
        )
        for first_record in records:
            path = f"{prefix}{uuid.uuid4().hex}{suffix}"
            filesystem, fs_path = _resolve_filesystem(path)
            filesystem.create_dir(fs_path.rpartition("/")[0])
            with filesystem.open_output_stream(
                fs_path, compression=None, buffer_size=2**20
            ) as file:
                bytes_written = 0
                for record in chain([first_record], records):
                    bytes_written += file.write(record)
                    if bytes_written >= max_file_bytes:
                        break
            yield path, bytes_written

    marked_df = _mark_revisits(pages_df, min_revisit_bytes)
    map_rows(marked_df, write_partition, "path string, length long").write.parquet(
        files.join(output_dir, MANIFEST)
    )
    return list_archives(pages_df.sparkSession, output_dir)


def list_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each archive's ``path`` and ``length`` from the manifest, or else a file listing."""
    manifest_path = files.join(archive_dir, MANIFEST)
    if files.glob_paths(spark, manifest_path):
        return spark.read.parquet(manifest_path)
    files_df = spark.read.load(
        archive_dir, "binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    )
    return files_df.selectExpr(
        "url_decode(replace(path, '+', '%2B')) AS path", "length"
    )


def read_archives(archives_df: DataFrame, max_record_bytes: int = 2**28) -> DataFrame:
    """Read the files in the ``path`` column, returning one row per valid record or quarantined gap.

    All rows have ``path`` and ``offset``. Records also have ``record_type``, ``record_id``,
    ``refers_to``, ``page_id``, ``url``, ``headers`` keyed by lowercase name, and ``payload``.
    Gaps have ``record_type`` set to ``gap``, plus ``gap_bytes`` and ``gap_reason``.

    The gzip checksum, header, length and block digest are validated. Only corrupt records are lost,
    along with the rest of their gzip member if decompression fails. In that case the whole member
    is logged as a gap, even if its leading records were recovered. Records larger than
    ``max_record_bytes`` are also gaps. Empty files and null paths produce no rows; a missing file
    fails the job.
    """

    def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (path,) in rows:
            filesystem, fs_path = _resolve_filesystem(path)
            with io.BufferedReader(filesystem.open_input_file(fs_path), 2**22) as file:
                for item in recover_records(file, max_record_bytes):
                    if isinstance(item, Gap):
                        log.warning("quarantined in %s: %s", path, item)
                        yield path, item.offset, None, None, item.length, item.reason
                    else:
                        yield path, item.offset, item.headers, item.payload, None, None

    num_partitions = int(
        archives_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    paths_df = archives_df.select("path").dropna().repartition(num_partitions)
    schema = "path string, offset long, headers map<string, string>, payload binary"
    fields = aliased_columns(
        record_type="coalesce(headers['warc-type'], 'gap')",
        record_id="headers['warc-record-id']",
        refers_to="headers['warc-refers-to']",
        page_id="try_cast(headers['page-id'] AS long)",
        url="headers['warc-target-uri']",
    )
    raw_df = map_rows(
        paths_df, read_partition, f"{schema}, gap_bytes long, gap_reason string"
    )
    return raw_df.select(
        "path", "offset", *fields, "headers", "payload", "gap_bytes", "gap_reason"
    )


def quarantined_gaps(df: DataFrame) -> DataFrame:
    """Return the location, size and reason for each byte range :func:`read_archives` skipped."""
    return df.filter("record_type = 'gap'").select(
        "path", "offset", "gap_bytes", "gap_reason"
    )


def index_pages(df: DataFrame) -> DataFrame:
    """Index response and revisit records with the size and SHA-256 of their resolved payload.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``
    (a revisit's original page id). Values are computed from the bytes actually read, so a revisit
    whose response is missing has nulls.
    """
    stats = aliased_columns(
        payload_bytes="bigint(length(payload))", payload_digest="sha2(payload, 256)"
    )
    index_df = written(
        df.select("page_id", *stats, "record_type", "record_id", "refers_to")
    )
    responses_df = index_df.filter("record_type = 'response'")
    originals_df = responses_df.selectExpr(
        "record_id AS refers_to",
        "page_id AS original",
        "payload_bytes",
        "payload_digest",
    )
    originals_df = written(originals_df.distinct())
    revisits_df = index_df.filter("record_type = 'revisit'").select(
        "page_id", "record_type", "refers_to"
    )
    output_columns = ("page_id", "payload_bytes", "payload_digest", "record_type")
    return responses_df.selectExpr(*output_columns, "bigint(NULL) AS refers_to").union(
        revisits_df.join(originals_df, "refers_to", "left").select(
            *output_columns, "original"
        )
    )


def _mark_revisits(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its payload digest and, for revisits, the original page id."""
    payload = null_to_empty("html").cast("binary")
    pages_df = pages_df.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    duplicates_df = written(
        pages_df.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(*aliased_columns(first="min(page_id)", copies="count(*)"))
        .filter("copies > 1")
    )
    return pages_df.join(duplicates_df, "digest", "left").selectExpr(
        "page_id",
        "url",
        "payload",
        "digest",
        "IF(page_id <=> first, NULL, first) AS original",
    )


def _build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original_page_id: int | None,
    warc_date: str,
) -> tuple[dict[str, str], bytes]:
    """Build the WARC headers and content block for a page."""

    def build_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{record_page_id} {digest}').urn}>"

    is_revisit = original_page_id is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": warc_date,
        "WARC-Target-URI": url
        and _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": build_record_id(original_page_id) if is_revisit else None,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    block = _HTTP_HEADER % len(payload) + (b"" if is_revisit else payload)
    return {
        name: str(value) for name, value in headers.items() if value is not None
    }, block


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow filesystem and a path within it."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))
