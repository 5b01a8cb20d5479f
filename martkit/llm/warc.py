"""Read and write Zstandard-compressed WARC files as DataFrames."""

from __future__ import annotations

import io
import math
import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martkit.llm.corpus import as_bytes, slice_by_bytes
from martkit.llm.warc_format import (
    ArchiveError,
    ArchiveReader,
    Record,
    compute_digest,
    encode_record,
    write_frames,
)
from martkit.operators.joins import salted_join
from martkit.session import task_count
from martkit.storage import SharedPath, materialize, task_file_system

RECORD_COLUMNS = """
    path string, offset bigint, length bigint, record_type string, record_id string,
    target_uri string, fields map<string, string>, http_headers string, payload binary,
    error string"""
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 8 * 2**20
_HEADER_BYTES = 512
_MIN_ARCHIVE_BYTES = 2**20


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = 2**30,
    stream_above: int = 64 * 2**20,
) -> DataFrame:
    """Read the ``.warc.zst`` files at ``path`` into one `RECORD_COLUMNS` row per record.

    ``offset`` and ``length`` locate the record's frame, and ``fields`` maps lowercase header names
    to values. A frame that is corrupt or exceeds ``max_record_bytes``, or a record with an invalid
    header, length or digest, fails the job if ``strict``. Otherwise it produces a row with
    ``error`` set, and reading continues. Empty files and directories produce no rows.

    Files of up to ``stream_above`` bytes are read by Spark, from any file system it supports.
    Larger files are streamed in bounded memory through Arrow, which must support the file system.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(path)
    )
    small_df = files.where(F.col("length") <= stream_above).select(
        "path", "length", "content"
    )
    large_df = files.where(F.col("length") > stream_above).select(
        "path", "length", F.lit(None)
    )
    schema = StructType.fromDDL(RECORD_COLUMNS)
    read_task = _ArchiveReadTask(to_arrow_schema(schema), strict, max_record_bytes)
    return small_df.union(large_df).mapInArrow(read_task.batches, schema)


@dataclass(frozen=True)
class _ArchiveReadTask:
    schema: pa.Schema
    strict: bool
    max_record_bytes: int

    def batches(self, files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for path, length, content in chain.from_iterable(
            zip(*batch.columns) for batch in files
        ):
            with self._open(path.as_py(), content.as_py()) as stream:
                for entry in ArchiveReader(
                    stream, length.as_py(), self.max_record_bytes
                ):
                    rows.append(self._row(path.as_py(), *entry))
                    batch_bytes += _HEADER_BYTES + len(rows[-1].get("payload", b""))
                    if batch_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, self.schema)
                        rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, self.schema)

    @staticmethod
    def _open(path: str, content: bytes | None) -> BinaryIO:
        if content is not None:
            return io.BytesIO(content)
        fs, fs_path = task_file_system(quote(path, safe=":/@"))
        return io.BufferedReader(fs.open_input_file(fs_path), _BATCH_BYTES)

    def _row(
        self, path: str, offset: int, length: int, result: Record | ArchiveError
    ) -> dict:
        location = {"path": path, "offset": offset, "length": length}
        if isinstance(result, ArchiveError):
            if self.strict:
                raise ArchiveError(f"{path} at byte {offset}: {result}")
            return location | {"error": str(result)}
        return location | {
            "record_type": result.fields["warc-type"],
            "record_id": result.fields["warc-record-id"],
            "target_uri": result.fields.get("warc-target-uri"),
            "fields": result.fields,
            "http_headers": result.http_headers,
            "payload": result.payload,
        }


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    revisit_from: int = 0,
    archive_bytes: int = 128 * 2**20,
    compression_level: int = 3,
) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` rows in a new directory and return the file list.

    Payloads of at least ``revisit_from`` bytes are deduplicated: the page with the smallest id is
    written as a response and the rest as revisit records that refer to it. Null ids sort last, and
    only one of a set of duplicate rows becomes the response. Ids are stored in the ``Page-ID`` and
    ``Refers-To-Page-ID`` fields. Null html is written as empty, a null URL as ``about:blank``, and
    invalid URL characters are percent-encoded. Records are dated ``captured_at`` (default: now).

    Each task writes one file with about ``archive_bytes`` of pages, under a deterministic name
    that retries reuse. Tasks write through Arrow, which must support the file system.
    """
    spark = pages.sparkSession
    target = SharedPath(spark, output_dir)
    if target.exists():
        raise FileExistsError(output_dir)
    payload = as_bytes("html")
    digest = F.sha1(payload).alias("sha1")
    page_key = F.struct(F.isnull("page_id").alias("no_id"), "page_id", "url", digest)
    keyed_df = pages.select(page_key.alias("page"), payload.alias("payload"))
    metadata = materialize(
        keyed_df.selectExpr("page", "page.sha1", "length(payload) AS size")
    )
    by_payload = metadata.frame.where(F.col("size") >= revisit_from).groupBy("sha1")
    copy_counts = by_payload.agg(
        F.min("page").alias("original"), F.count("*").alias("copies")
    )
    duplicates = salted_join(
        metadata, materialize(copy_counts.where("copies > 1")).frame, "sha1"
    )
    originals = materialize(duplicates.select("page", "original").distinct())

    size = metadata.measure(size=F.sum(F.col("size") + _HEADER_BYTES))["size"] or 1
    min_partitions = min(task_count(spark), size // _MIN_ARCHIVE_BYTES)
    shuffled_df = keyed_df.repartition(
        max(math.ceil(size / archive_bytes), min_partitions), "page"
    )
    sorted_df = shuffled_df.join(originals.frame, "page", "left").sortWithinPartitions(
        "page"
    )
    target.make_folder()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_task = _ArchiveWriteTask(target.url, date, compression_level)
    return materialize(
        sorted_df.mapInArrow(write_task.file, "name string, records bigint")
    ).frame


@dataclass(frozen=True)
class _ArchiveWriteTask:
    url: str
    date: str
    level: int

    def file(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = self._records(batches)
        if (first := next(records, None)) is None:
            return
        fs, output_dir = task_file_system(self.url)
        name = f"part-{TaskContext.get().partitionId():05}.warc.zst"
        temp_path = f"{output_dir}/.draft-{uuid.uuid4().hex}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            count = write_frames(stream, chain([first], records), self.level)
        fs.move(temp_path, f"{output_dir}/{name}")
        yield pa.record_batch({"name": [name], "records": [count]})

    def _records(self, batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        chunks = (
            batch[rows]
            for batch in batches
            for rows in slice_by_bytes(batch["payload"])
        )
        rows = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        for page, page_rows in groupby(rows, itemgetter("page")):
            for occurrence, row in enumerate(page_rows):
                is_original = row["original"] == page and not occurrence
                original = None if is_original else row["original"]
                yield self._record(page, occurrence, row["payload"], original)

    def _record(
        self, page: dict, occurrence: int, payload: bytes, original: dict | None
    ) -> bytes:
        fields = {
            "WARC-Type": "revisit" if original else "response",
            "WARC-Record-ID": self._record_id(page, occurrence),
            "WARC-Date": self.date,
            "WARC-Target-URI": _target_uri(page),
            "WARC-Payload-Digest": compute_digest(payload),
            "Content-Type": "application/http; msgtype=response",
            "Page-ID": page["page_id"],
        }
        http_headers = (
            b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload)
        )
        if not original:
            return encode_record(fields, http_headers + payload)
        revisit_fields = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": self._record_id(original, 0),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": self.date,
            "Refers-To-Page-ID": original["page_id"],
        }
        return encode_record(fields | revisit_fields, http_headers)

    def _record_id(self, page: dict, occurrence: int) -> str:
        """Derive a deterministic record id from the page, so other tasks can refer to it."""
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((self.date, *page.values(), occurrence))).urn}>"


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=string.punctuation)
