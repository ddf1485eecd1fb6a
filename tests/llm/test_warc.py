"""All pages in these tests are synthetic, and one archive is deliberately corrupted."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from skyledger.llm import warc
from skyledger.llm.reports import warc_round_trip
from tests.llm.support import to_multiset, generate_text, with_conflicting_columns

PAGES = [
    (n, f"https://example.org/{n % 37:02d}", f"<p>{generate_text(n % 90, 150)}</p>")
    for n in range(120)
]
EDGE_CASE_PAGES = [
    (201, None, None),
    (200, "", ""),
    (
        202,
        "https://example.org/é x\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\n\x00🙂",
    ),
    (203, "https://example.org/" + "long" * 500, generate_text(1, 60_000)),
    (204, "https://example.org/twice", "twice"),
    (204, "https://example.org/twice", "twice"),
    (None, "https://example.org/a", "twice"),
    (None, None, "nameless"),
]


def make_pages_df(spark, pages):
    return with_conflicting_columns(
        spark.createDataFrame(pages, "page_id long, url string, html string")
    )


def expected_records(pages, least_bytes: int = 0) -> list[tuple]:
    first_id_by_payload, records = {}, []
    for page_id, _, html in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_fields = (
            ("revisit", first_id_by_payload[payload], None)
            if payload in first_id_by_payload
            else ("response", None, payload)
        )
        records.append((page_id, len(payload), digest, *record_fields))
        if len(payload) >= least_bytes:
            first_id_by_payload.setdefault(payload, page_id)
    return records


def read_warc_bytes(archive_dir: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


@pytest.mark.parametrize(
    ("pages", "least_bytes"),
    [(PAGES + EDGE_CASE_PAGES, 0), (PAGES + EDGE_CASE_PAGES, 6), ([], 0)],
)
def test_round_trip_preserves_pages(spark, tmp_path, pages, least_bytes):
    path = str(tmp_path / "an archive")
    warc.write_archive(
        make_pages_df(spark, pages),
        path,
        least_shards=3,
        least_revisit_bytes=least_bytes,
    )
    records_df = warc.read_archive(spark, path)
    actual_df = records_df.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert to_multiset(actual_df) == to_multiset(expected_records(pages, least_bytes))


def test_files_are_sorted_rolled_by_size_and_deterministic_across_retries(
    spark, tmp_path, monkeypatch
):
    options = {"file_bytes": 8000, "least_shards": 4}
    write_shards = warc._write_shards
    manifest = warc.write_archive(
        make_pages_df(spark, PAGES), str(tmp_path / "first"), **options
    ).collect()
    files = read_warc_bytes(tmp_path / "first")
    assert {row.file: row.sha256 for row in manifest} == {
        name: hashlib.sha256(data).hexdigest() for name, data in files.items()
    }
    assert (
        len(files) > 8
        and max(map(len, files.values())) <= 8000
        and sum(row.records for row in manifest) == 120
    )
    urls = re.findall(
        rb"\nWARC-Target-URI: (\S+)", gzip.decompress(b"".join(files.values()))
    )
    assert urls == sorted(url.encode() for _, url, _ in PAGES)
    assert all(
        zlib.decompressobj(31).decompress(data).count(b"WARC/1.1") == 1
        for data in files.values()
    )

    def fail_first_attempt(batches, **kwargs):
        yield from write_shards(batches, **kwargs)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("simulated loss")

    monkeypatch.setattr(warc, "_write_shards", fail_first_attempt)
    retry_manifest_df = warc.write_archive(
        make_pages_df(spark, PAGES[::-1]).repartition(5),
        str(tmp_path / "second"),
        **options,
    )
    assert read_warc_bytes(tmp_path / "second") == files and to_multiset(
        retry_manifest_df
    ) == to_multiset(manifest)
    assert not list(tmp_path.rglob("*.tmp"))


@pytest.mark.parametrize("sampled_bytes", [64 << 20, 10_000])
def test_urls_with_long_common_prefix_are_sorted_and_sharded(
    spark, tmp_path, monkeypatch, sampled_bytes
):
    monkeypatch.setattr(warc, "_MAX_SAMPLED_BYTES", sampled_bytes, raising=False)
    suffixes = sorted(
        ["", "\0", "\0\0", "\0a", "\1", "\1\0", "\2", "é", *map(str, range(100))]
    )
    pages = [
        (n, f"https://example.org/{'long/' * 60}{suffix}", f"<p>{n % 90}</p>")
        for n, suffix in enumerate(suffixes)
    ]
    warc.write_archive(make_pages_df(spark, pages[::-1]), str(tmp_path), least_shards=4)
    files = read_warc_bytes(tmp_path)
    written_ids = re.findall(
        rb"\nPage-ID: (\d+)", gzip.decompress(b"".join(files.values()))
    )
    assert list(map(int, written_ids)) == list(range(len(pages)))
    assert len(files) == 4


def test_rejects_overwrite_and_detects_corruption(spark, tmp_path):
    pages_df = make_pages_df(spark, PAGES[:5])
    warc.write_archive(pages_df, str(tmp_path), least_shards=1)
    with pytest.raises(FileExistsError):
        warc.write_archive(pages_df, str(tmp_path))
    ((name, data),) = read_warc_bytes(tmp_path).items()
    (tmp_path / "stray.warc.gz").write_bytes(data)
    assert warc.read_archive(spark, str(tmp_path)).count() == 5
    (tmp_path / name).write_bytes(
        gzip.compress(gzip.decompress(data).replace(b"<p>", b"<b>"))
    )
    with pytest.raises(Exception, match="is damaged"):
        warc.read_archive(spark, str(tmp_path)).collect()


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    pages = [
        tuple(page.values())
        for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    ]
    assert to_multiset(warc_round_trip(spark, sample_dir)) == to_multiset(
        record[:-1] for record in expected_records(pages)
    )
