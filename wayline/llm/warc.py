"""WARC archives: a deduplicating writer and a reader that splits compressed files across tasks.

Tasks open files with pyarrow, so archives can be stored on a shared mount, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    sequence,
    sha2,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wayline.functions.dates import utc_now
from wayline.llm.corpus import text_or_empty
from wayline.llm.tasks import (
    Batches,
    map_batches,
    iter_rows,
    materialize_and_free_shuffle,
)
from wayline.llm.warc_format import WarcReader, WarcRecord, encode_record, split_message
from wayline.operators.skew import skew_aware_join
from wayline.session import get_default_parallelism, repartition_if_small
from wayline.storage.files import Folder
from wayline.storage.scratch import save

MIN_REVISIT_BYTES = 100
SPLIT_BYTES = 32 * 2**20

_SUFFIX = ".warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES = 8 * 2**20
_PAGE_COLUMNS = ("page_id", "url", "payload", "digest", "original")
_RECORD_SCHEMA = (
    "file string, offset long, record_type string, url string, "
    "headers map<string, string>, http_headers map<string, string>, payload binary"
)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archived_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of `pages` to a new or empty folder and return `file`, `records` and `bytes`.

    The payload is `html` encoded as UTF-8. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the lowest `page_id` gets a response
    record, and the rest get revisit records that reference it and omit the payload.

    Null html becomes an empty payload, and long pages are not truncated. Headers
    for a null url or id are omitted, and a page without an id is always a response.
    Duplicate rows produce duplicate records of the same type. Other columns are
    ignored, and empty input produces an empty folder.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    target.create()
    payload = text_or_empty("html").cast("binary").alias("payload")
    df = repartition_if_small(pages.select(col("page_id").cast("long"), "url", payload))
    df = df.withColumn("digest", sha2("payload", 256))
    groups = df.where(length("payload") >= min_revisit_bytes).groupBy("digest")
    originals = groups.agg(
        F.min("page_id").alias("original"), F.max("page_id").alias("last")
    ).where("original < last")
    with save(originals.select("digest", "original"), "originals") as saved_originals:
        write = partial(
            _write_partition,
            target.uri,
            (archived_at or utc_now()).strftime("%Y-%m-%dT%H:%M:%SZ"),
        )
        joined = skew_aware_join(df, saved_originals.rows, ["digest"], "left")
        return materialize_and_free_shuffle(
            map_batches(joined, write, "file string, records long, bytes long"),
            "archives",
        ).rows


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read every record in the `.warc.gz` files under `path` exactly once, regardless of `split_bytes`.

    Each task scans its splits for the gzip magic number, validates candidate
    offsets by decoding them, and reads the records that start within each split.

    The output columns are `file`, `offset`, `record_type`, `url`, `headers`,
    `http_headers` (null unless the record contains an HTTP message) and the raw
    `payload` as transferred. Header names are lowercased. Empty files and folders
    yield no records; a corrupt file fails the job with `CorruptArchiveError`.
    """
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=f"*{_SUFFIX}", recursiveFileLookup=True)
        .load(path)
    )
    split_offsets = sequence(lit(0), col("length") - 1, lit(split_bytes))
    splits = files.where("length > 0").select(
        "path", explode(split_offsets).alias("start")
    )
    num_tasks = max(
        get_default_parallelism(spark),
        (files.agg(F.sum("length")).first()[0] or 0) // max(split_bytes, SPLIT_BYTES),
    )
    read = partial(
        _read_splits, split_bytes, to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))
    )
    return map_batches(splits.repartition(num_tasks), read, _RECORD_SCHEMA)


def build_page_index(records: DataFrame) -> DataFrame:
    """Build an index of page metadata and file offsets from records written by `write_warc`.

    `payload_bytes` and `payload_digest` describe the full payload. They are
    computed from the payload for responses and read from the headers for revisits.
    """
    headers = col("headers")
    is_revisit = col("record_type") == "revisit"
    declared_bytes = col("http_headers")["content-length"].cast("long")
    declared_digest = substring_index(headers["warc-payload-digest"], ":", -1)
    return records.select(
        headers["page-id"].cast("long").alias("page_id"),
        when(is_revisit, declared_bytes)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(sha2("payload", 256))
        .alias("payload_digest"),
        "record_type",
        headers["refers-to-page-id"].cast("long").alias("refers_to"),
        "url",
        substring_index("file", "/", -1).alias("file"),
        "offset",
    )


def _locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a file system and path. Hadoop leaves special characters unescaped."""
    return FileSystem.from_uri(quote(uri, safe="/:@"))


def _write_partition(folder: str, date: str, batches: Batches) -> Batches:
    """Write a partition to a hidden temp file, then rename it so failed or duplicate attempts are never visible."""
    pages = iter_rows(batches, *_PAGE_COLUMNS)
    task_context = TaskContext.get()
    if not (first_page := next(pages, None)):
        return
    filename = f"pages-{task_context.partitionId():06d}{_SUFFIX}"
    fs, root = _locate(folder)
    temp_path = posixpath.join(root, f"_attempt-{task_context.taskAttemptId()}")
    record_count = 0
    with fs.open_output_stream(temp_path, compression=None, buffer_size=2**20) as file:
        for page in chain([first_page], pages):
            file.write(_encode_page_record(date, *page))
            record_count += 1
        size = file.tell()
    fs.move(temp_path, posixpath.join(root, filename))
    yield pa.record_batch(
        {"file": [f"{folder}/{filename}"], "records": [record_count], "bytes": [size]}
    )


def _encode_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original_id: int | None,
) -> bytes:
    def make_record_id(target_page_id: int | None) -> str:
        return (
            f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{target_page_id}:{digest}').urn}>"
        )

    is_revisit = None not in (page_id, original_id) and page_id != original_id
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url
        and _INVALID_HEADER_CHARS.sub(lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    block = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
    if not is_revisit:
        return encode_record(headers, block + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original_id),
        "Refers-To-Page-ID": original_id,
    }
    return encode_record(headers | revisit_headers, block)


def _read_splits(split_bytes: int, schema: pa.Schema, batches: Batches) -> Batches:
    rows, buffered_bytes = [], 0
    for file, record in _iter_split_records(split_bytes, batches):
        rows.append(_record_to_row(file, record))
        buffered_bytes += len(record.block) + record.end - record.start
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _iter_split_records(
    split_bytes: int, splits: Batches
) -> Iterator[tuple[str, WarcRecord]]:
    for uri, start in iter_rows(splits, "path", "start"):
        fs, path = _locate(uri)
        with fs.open_input_file(path) as file:
            for record in WarcReader(file, uri).records_starting_in(
                start, start + split_bytes
            ):
                yield uri, record


def _record_to_row(file: str, record: WarcRecord) -> dict:
    is_http = record.headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        split_message(record.block) if is_http else (None, record.block)
    )
    return {
        "file": file,
        "offset": record.start,
        "record_type": record.headers.get("warc-type"),
        "url": record.headers.get("warc-target-uri"),
        "headers": record.headers,
        "http_headers": http_headers,
        "payload": payload,
    }
