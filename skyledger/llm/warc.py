"""Write web pages as a sharded WARC archive, and read such an archive back.

Output is byte-for-byte deterministic, regardless of input partitioning or task retries. Records are globally
sorted by URL, and each is a separate gzip member. Each file is written under a temporary name and renamed when
complete; the archive is committed by renaming its manifest into place. Readers only open files listed in the
manifest, so orphaned files from failed attempts are never read.
"""

from __future__ import annotations

import bisect
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    replace,
    sha1,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.llm.arrays import Batches, iter_rows
from skyledger.llm.corpus import (
    sha256_digest,
    prepare_python_tasks,
    settle,
    text_or_empty,
)
from skyledger.llm.warc_records import (
    Capture,
    Record,
    base32,
    build_info_record,
    build_page_record,
    parse_fields,
    read_records,
)
from skyledger.operators.joins import skew_aware_join
from skyledger.sources.files import Folder

MANIFEST = "manifest"
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
_PAGE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "file": pa.string(),
    }
)

# Shard bounds are computed from a sample of sort keys. These limits cap the sample at about 100 MB.
_KEYS_PER_SHARD = 32
_MAX_SAMPLED_KEYS = 400_000
_MAX_SAMPLED_BYTES = 64 << 20
_BATCH_BYTES = 8 << 20


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: datetime = EPOCH,
    file_bytes: int = 256 << 20,
    shard_bytes: int = 2 << 30,
    least_shards: int = 32,
    least_revisit_bytes: int = 0,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row, and return the manifest.

    Each shard holds about ``shard_bytes`` of payload, and rolls over to a new file before the compressed size
    would exceed ``file_bytes``. Payloads of at least ``least_revisit_bytes`` are deduplicated: the page with the
    smallest id gets a response record, and the others get revisit records. ``path`` must not already contain an
    archive, and must be on a file system that PyArrow can access from all executors.

    A null ``html`` is an empty payload. A null or empty URL becomes ``urn:page:<id>``, and characters not allowed in
    a URI are percent-encoded. Null ids sort last, ties are broken by URL, and duplicate rows become revisits like
    any other duplicate payload.
    """
    spark = pages.sparkSession
    prepare_python_tasks(spark)
    root = Folder(spark, path)
    if root.exists(MANIFEST):
        raise FileExistsError(f"{root.path} already holds an archive")
    records = _prepare_records(pages)
    index = settle(
        records.select("key", "capture", "content", length("payload").alias("size"))
    )
    bounds = _compute_shard_bounds(index, shard_bytes, least_shards)

    # Each revisit's marker row sorts just before its page, which avoids passing the payloads through a join.
    revisit_markers = _find_revisits(index.where(col("size") >= least_revisit_bytes))
    rows = records.drop("content").unionByName(
        revisit_markers, allowMissingColumns=True
    )
    rows = rows.withColumn("shard", _shard_id_column(spark, bounds)).repartitionById(
        len(bounds) + 1, "shard"
    )
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = partial(
        _write_shards,
        root=root.path,
        date=date,
        file_bytes=file_bytes,
        least_bytes=least_revisit_bytes,
    )
    manifest = rows.sortWithinPartitions(
        "shard", "key", col("original").isNull()
    ).mapInArrow(write_partition, from_arrow_schema(_MANIFEST_SCHEMA))

    staging_dir = f"_{MANIFEST}-{uuid.uuid4().hex}"
    manifest.write.json(f"{root.path}/{staging_dir}")
    root.rename(staging_dir, MANIFEST)
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per archive ``file``, with its number of page ``records``, size in ``bytes`` and ``sha256``."""
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).json(
        f"{path.rstrip('/')}/{MANIFEST}"
    )


def read_archive(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Return one row per page record. Files and records are verified against their digests; a mismatch is an error.

    ``payload_bytes`` and ``payload_digest`` always describe the full payload. For a revisit, ``payload`` is
    null and ``refers_to`` is the id of the page that stores it.
    """
    prepare_python_tasks(spark)
    manifest = read_manifest(spark, path)
    read_partition = partial(
        _read_files, root=Folder(spark, path).path, with_payloads=with_payloads
    )
    partitioned_by_file = manifest.repartitionByRange(max(1, manifest.count()), "file")
    return partitioned_by_file.mapInArrow(
        read_partition, from_arrow_schema(_PAGE_SCHEMA)
    )


def _prepare_records(pages: DataFrame) -> DataFrame:
    """Return each page's sort ``key`` (unique per distinct row), ``capture``, ``content`` digest and ``payload``."""
    cleaned = pages.select(
        col("page_id").cast("long"),
        text_or_empty("url").alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("content", sha256_digest(col("payload")))
    identity = concat_ws(
        " ", coalesce(col("page_id").cast("string"), lit("")), F.hex("content"), "url"
    )
    # A NUL byte terminates the URL in the key, so embedded NULs need an order-preserving escape.
    escaped_url = replace(
        replace("url", lit("\1"), lit("\1\2")), lit("\0"), lit("\1\1")
    )
    key = concat(
        escaped_url.cast("binary"), lit(b"\0"), sha256_digest(identity).substr(1, 16)
    )
    capture = struct("page_id", "url", unhex(sha1("payload")).alias("payload_sha1"))
    return cleaned.select(
        key.alias("key"), capture.alias("capture"), "content", "payload"
    )


def _find_revisits(index: DataFrame) -> DataFrame:
    """Return the ``key`` of each page with a duplicate payload, and the ``original`` capture that stores it."""
    first_capture = F.min(
        struct(col("capture.page_id").isNull(), "capture", "key")
    ).alias("first")
    duplicate_payloads = (
        index.groupBy("content")
        .agg(first_capture, count("*").alias("pages"))
        .where(col("pages") > 1)
    )
    revisits = skew_aware_join(index, duplicate_payloads, ["content"]).where(
        col("key") != col("first.key")
    )
    return revisits.select("key", col("first.capture").alias("original"))


def _compute_shard_bounds(
    index: DataFrame, shard_bytes: int, least_shards: int
) -> list[bytes]:
    """Return boundary keys that split the records into ranges of roughly equal size.

    Spark's range partitioning samples randomly; this samples deterministically by key hash, weighted by record size.
    Long keys reduce the sample size. Truncating them would put URLs with a long common prefix in a single shard.
    """
    weight = col("size").cast("long") + 512
    total, weighted_key_bytes = index.agg(
        F.sum(weight), F.sum(weight.cast("decimal(20)") * length("key"))
    ).first()
    if not total:
        return []
    num_shards = max(least_shards, -(-total // shard_bytes))
    score = (xxhash64("key") / 2.0**64 + 0.5) / weight
    sample_size = min(
        num_shards * _KEYS_PER_SHARD,
        _MAX_SAMPLED_KEYS,
        _MAX_SAMPLED_BYTES * total // int(weighted_key_bytes),
    )
    keys = sorted(
        bytes(row["key"])
        for row in index.where(score < sample_size / total)
        .select("key")
        .distinct()
        .collect()
    )
    return sorted(
        {
            keys[shard * len(keys) // num_shards]
            for shard in range(1, num_shards)
            if keys
        }
    )


def _shard_id_column(spark: SparkSession, bounds: list[bytes]) -> Column:
    broadcast_bounds = spark.sparkContext.broadcast(bounds)

    @arrow_udf("int")
    def assign_shards(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect.bisect(broadcast_bounds.value, key) for key in keys.to_pylist()],
            pa.int32(),
        )

    return assign_shards("key")


def _resolve_filesystem(root: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop directory URI to a PyArrow file system and path."""
    scheme, _, rest = root.partition(":")
    return FileSystem.from_uri(
        rest if scheme == "file" else f"s3:{rest}" if scheme == "s3a" else root
    )


def _write_shards(
    batches: Batches, root: str, date: str, file_bytes: int, least_bytes: int
) -> Batches:
    for shard, shard_rows in groupby(iter_rows(batches), lambda row: row["shard"]):
        members = map(_compress, _iter_page_records(shard_rows, date, least_bytes))
        next_member, file_index = next(members), 0
        while next_member:
            writer = _ArchiveFileWriter(
                root, f"part-{shard:06d}-{file_index:05d}", date
            )
            while next_member and (
                not writer.records or writer.size + len(next_member) <= file_bytes
            ):
                writer.add(next_member)
                next_member = next(members, None)
            yield pa.RecordBatch.from_pylist([writer.commit()], _MANIFEST_SCHEMA)
            file_index += 1


def _iter_page_records(
    rows: Iterator[dict], date: str, least_bytes: int
) -> Iterator[bytes]:
    for _, key_rows in groupby(rows, lambda row: row["key"]):
        original, occurrence = None, 0
        for row in key_rows:
            if row["original"]:
                original = Capture(**row["original"])
                continue
            capture = Capture(**row["capture"], repeat=occurrence)
            yield build_page_record(capture, row["payload"], date, original)
            occurrence += 1
            if not original and len(row["payload"]) >= least_bytes:
                original = capture


def _compress(record: bytes) -> bytes:
    """Compress a record as a single gzip member with no timestamp."""
    return zlib.compress(record, wbits=31)


class _ArchiveFileWriter:
    """Writes one WARC file. The final name includes its digest, so an existing file of that name has the same content."""

    def __init__(self, root: str, label: str, date: str):
        self._store, self._folder = _resolve_filesystem(root)
        self._label, self._draft = (
            label,
            f"{self._folder}/_{label}-{uuid.uuid4().hex}.tmp",
        )
        self._store.create_dir(self._folder)
        self._stream = self._store.open_output_stream(self._draft, buffer_size=1 << 20)
        self._hash = hashlib.sha256()
        self.records = self.size = 0
        self._write(_compress(build_info_record(f"{label} {date}", date)))

    def add(self, member: bytes) -> None:
        self._write(member)
        self.records += 1

    def commit(self) -> dict:
        """Rename the temporary file to its final name, and return its manifest entry."""
        self._stream.close()
        name = f"{self._label}-{self._hash.hexdigest()[:16]}.warc.gz"
        if (
            self._store.get_file_info(f"{self._folder}/{name}").type
            == FileType.NotFound
        ):
            self._store.move(self._draft, f"{self._folder}/{name}")
        else:
            self._store.delete_file(self._draft)
        return {
            "file": name,
            "records": self.records,
            "bytes": self.size,
            "sha256": self._hash.hexdigest(),
        }

    def _write(self, member: bytes) -> None:
        self._stream.write(member)
        self._hash.update(member)
        self.size += len(member)


class _HashingReader(io.RawIOBase):
    """Wraps a stream and computes the SHA-256 of the bytes read."""

    def __init__(self, stream: pa.NativeFile):
        self._stream, self.hash = stream, hashlib.sha256()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        size = self._stream.readinto(buffer)
        self.hash.update(buffer[:size])
        return size


def _read_files(batches: Batches, root: str, with_payloads: bool) -> Batches:
    filesystem, folder = _resolve_filesystem(root)
    for entry in iter_rows(batches):
        pages, buffered_bytes = [], 0
        with filesystem.open_input_stream(
            f"{folder}/{entry['file']}", compression=None
        ) as stream:
            reader = _HashingReader(stream)
            for record in read_records(
                gzip.GzipFile(fileobj=io.BufferedReader(reader, 1 << 20))
            ):
                if record.headers["WARC-Type"] != "warcinfo":
                    pages.append(
                        _parse_page(record, with_payloads) | {"file": entry["file"]}
                    )
                    buffered_bytes += len(record.block)
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(pages, _PAGE_SCHEMA)
                    pages, buffered_bytes = [], 0
        if reader.hash.hexdigest() != entry["sha256"]:
            raise ValueError(f"{entry['file']} does not match the manifest")
        yield pa.RecordBatch.from_pylist(pages, _PAGE_SCHEMA)


def _parse_page(record: Record, with_payload: bool) -> dict:
    headers, (http_headers, _, payload) = record.headers, record.block.partition(
        b"\r\n\r\n"
    )
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = headers["WARC-Type"] == "response"
    if is_response and digest != base32(hashlib.sha1(payload).digest()):
        raise ValueError(
            f"the payload of record {headers['WARC-Record-ID']} is damaged"
        )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to,
        "payload": payload if is_response and with_payload else None,
        "payload_bytes": int(parse_fields(http_headers)["Content-Length"]),
        "payload_digest": digest,
    }
