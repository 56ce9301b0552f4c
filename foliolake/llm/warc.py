"""Store pages as WARC 1.1 records in seekable Zstandard bundles, with an index for random access.

The folder holds the ``.warc.zst`` bundles and a Parquet table, ``index``, that maps each ``record_id`` to its
``file``, its ``frame`` in that file, and its ``offset`` and ``length`` in that frame. The index is written last, so
a folder without it is incomplete. Payloads are deduplicated: one copy is stored and the rest become revisit records.
"""

from __future__ import annotations

import base64
import hashlib
import string
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    md5,
    regexp_replace,
    sha1,
    struct,
    to_json,
)

from foliolake.llm.columns import text_or_empty
from foliolake.llm.seekable import SeekableReader, SeekableWriter
from foliolake.llm.storage import (
    StepScratch,
    open_file,
    hint_document_join,
    repartition_by_row_count,
    write_file,
)
from foliolake.operators.joins import skew_join
from foliolake.sources.folders import Folder, OwnedFolder

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"
_ROWS_PER_BATCH = 256
_INDEX_SCHEMA = (
    "record_id string, page_id long, file string, frame long, offset long, length long"
)
_RECORD_SCHEMA = (
    "record_id string, page_id long, url string, record_type string, payload binary, payload_bytes long, "
    "payload_digest string, refers_to long, refers_to_record string"
)
_ARROW_TYPES = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}


def write_archive(
    pages: DataFrame,
    location: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    frame_bytes: int = 256 << 10,
    bundle_bytes: int = 64 << 20,
) -> Archive:
    """Write one record per page to a new folder, with the UTF-8 encoded ``html`` as its payload.

    Among pages that share a payload of at least ``min_revisit_bytes``, the one with the largest ``page_id`` becomes
    the response record and the others become revisits. Null ids sort lowest, and ties are broken by record id.
    The record id is a hash of the row, so a duplicate row writes the same record twice. Null html becomes an empty
    payload, a null URL becomes ``about:blank``, and spaces, control characters and non-ASCII characters in a URL
    are percent-encoded.
    """
    spark = pages.sparkSession
    folder = OwnedFolder(spark, location).uri
    warc_date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = _with_record_ids(pages)

    scratch = StepScratch(spark)
    candidates = scratch.table(
        records.filter(length("payload") >= min_revisit_bytes).drop("payload")
    )
    responses = candidates.groupBy("digest").agg(
        F.max(struct("page_id", "record_id", "url")).alias("response")
    )
    duplicates = skew_join(candidates, responses, ["digest"]).filter(
        col("record_id") != col("response.record_id")
    )
    revisits = scratch.table(duplicates.select("record_id", "response").distinct())

    def write_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _rows(batches)
        while True:
            writer, entries = SeekableWriter(frame_bytes), []
            for row in rows:
                record = _format_record(row, warc_date)
                frame, offset = writer.add(record)
                position = {"frame": frame, "offset": offset, "length": len(record)}
                entries.append(
                    {
                        "record_id": row["record_id"],
                        "page_id": row["page_id"],
                        **position,
                    }
                )
                if writer.n_bytes >= bundle_bytes:
                    break
            if not entries:
                return
            file_name = write_file(folder, "bundle", ".warc.zst", writer.finish())
            yield _to_record_batch(
                [{**entry, "file": file_name} for entry in entries], _INDEX_SCHEMA
            )

    # Join revisits back on record id, so that a very common payload cannot skew the join.
    records_with_revisits = records.join(
        hint_document_join(revisits), "record_id", "left"
    )
    records_with_revisits.mapInArrow(write_bundles, _INDEX_SCHEMA).write.parquet(
        f"{folder}/index"
    )
    scratch.clear()
    return Archive(spark, folder)


class Archive:
    """Reader for a folder written by :func:`write_archive`.

    Records have the columns ``record_id``, ``page_id``, ``url``, ``record_type``, ``payload`` (null for a revisit),
    and the full payload's ``payload_bytes`` and ``payload_digest`` (hex SHA-1). For a revisit, ``refers_to`` and
    ``refers_to_record`` hold the response's page id and record id. A payload digest mismatch raises an error.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, location).uri
        self.index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{self._folder}/index")

    def records(self) -> DataFrame:
        """Return all records, scanning each bundle frame by frame."""
        folder = self._folder

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for entry in _rows(batches):
                with open_file(folder, entry["file"]) as file:
                    reader = SeekableReader(file)
                    for frame_index in range(reader.n_frames):
                        yield _to_record_batch(
                            list(parse_records(reader.frame(frame_index))),
                            _RECORD_SCHEMA,
                        )

        # Tasks with identical rows write the same file, so scan it once per write instead of deduplicating by name.
        bundle_files = self.index.filter(
            (col("frame") == 0) & (col("offset") == 0)
        ).select("file")
        return repartition_by_row_count(
            StepScratch(self._spark).table(bundle_files), 1
        ).mapInArrow(scan, _RECORD_SCHEMA)

    def fetch(self, ids_df: DataFrame) -> DataFrame:
        """Return the distinct records whose ``record_id`` is in ``ids_df``, decompressing only their frames."""
        folder = self._folder

        def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for file_name, file_entries in groupby(
                _rows(batches), lambda entry: entry["file"]
            ):
                with open_file(folder, file_name) as file:
                    reader = SeekableReader(file)
                    for frame_index, frame_entries in groupby(
                        file_entries, lambda entry: entry["frame"]
                    ):
                        frame = reader.frame(frame_index)
                        spans = [
                            frame[entry["offset"] : entry["offset"] + entry["length"]]
                            for entry in frame_entries
                        ]
                        yield _to_record_batch(
                            list(parse_records(b"".join(spans))), _RECORD_SCHEMA
                        )

        entries = self.index.join(
            ids_df.select("record_id"), "record_id", "left_semi"
        ).dropDuplicates(["record_id"])
        return (
            entries.repartition("file")
            .sortWithinPartitions("file", "frame")
            .mapInArrow(read_records, _RECORD_SCHEMA)
        )


def parse_records(content: bytes) -> Iterator[dict]:
    """Parse decompressed WARC content into dicts with the columns described in :class:`Archive`."""
    position = 0
    while position < len(content):
        warc_headers, block_start = _parse_headers(content, position)
        block_end = block_start + int(warc_headers["Content-Length"])
        http_headers, payload_start = _parse_headers(content, block_start)
        digest = base64.b32decode(
            warc_headers["WARC-Payload-Digest"].removeprefix("sha1:")
        ).hex()
        payload = (
            content[payload_start:block_end]
            if warc_headers["WARC-Type"] == "response"
            else None
        )
        if payload is not None and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(
                f"The payload of {warc_headers['WARC-Record-ID']} does not match its digest"
            )
        yield {
            "record_id": warc_headers["WARC-Record-ID"],
            "page_id": (
                int(warc_headers["Page-ID"]) if "Page-ID" in warc_headers else None
            ),
            "url": warc_headers["WARC-Target-URI"],
            "record_type": warc_headers["WARC-Type"],
            "payload": payload,
            "payload_bytes": (
                int(http_headers["Content-Length"]) if payload is None else len(payload)
            ),
            "payload_digest": digest,
            "refers_to": (
                int(warc_headers["Refers-To-Page-ID"])
                if "Refers-To-Page-ID" in warc_headers
                else None
            ),
            "refers_to_record": warc_headers.get("WARC-Refers-To"),
        }
        position = block_end + len(_BLANK_LINE)


def _with_record_ids(pages: DataFrame) -> DataFrame:
    """Select ``page_id``, ``url``, ``payload`` and its ``digest``, and add a name-based UUID as ``record_id``."""
    page_id = col("page_id").cast("long").alias("page_id")
    payload = text_or_empty("html").cast("binary")
    with_digest = pages.select(
        page_id, "url", payload.alias("payload"), sha1(payload).alias("digest")
    )
    row_hash = md5(to_json(struct("page_id", "url", "digest")))
    record_id = regexp_replace(
        row_hash, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    return with_digest.withColumn("record_id", record_id)


def _format_record(row: dict, warc_date: str) -> bytes:
    payload = row["payload"]
    response = row["response"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if response else payload
    )
    warc_headers = {
        "WARC-Type": "revisit" if response else "response",
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(row["url"]),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(row["digest"])).decode(),
        "Page-ID": row["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if response:
        warc_headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": response["record_id"],
            "WARC-Refers-To-Target-URI": _target_uri(response["url"]),
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": response["page_id"],
        }
    return _format_headers("WARC/1.1", warc_headers) + block + _BLANK_LINE


def _target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=string.punctuation)


def _format_headers(start_line: str, fields: dict) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_headers(content: bytes, start: int) -> tuple[dict[str, str], int]:
    """Parse the header fields that follow the start line at ``start``, and return them with the body's offset."""
    end = content.index(_BLANK_LINE, start)
    lines = content[start:end].decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines), end + len(_BLANK_LINE)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch[start : start + _ROWS_PER_BATCH].to_pylist()


def _to_record_batch(rows: list[dict], schema: str) -> pa.RecordBatch:
    fields = (field.split() for field in schema.split(", "))
    return pa.RecordBatch.from_pylist(
        rows, pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    )
