"""Pages written to archives and read back."""

import gzip
import hashlib
from pathlib import Path

import pytest

from starmart.llm import web_archive

LONG = "<p>été</p>\r\n\r\n" * 20


@pytest.fixture(scope="module")
def pages():
    """The last rows are odd: a repeated row, null keys, and text that looks like a record."""
    texts = [LONG, "short", "short", None, "", LONG, "WARC/1.1\r\nWARC-Type: revisit\r\n\r\n" * 9, "z" * 3_000_000, LONG]
    return [(i, f"https://a.example/{i}?q=é x", t, 7) for i, t in enumerate(texts)] + [(0, None, LONG, 7), (None, "u", LONG, 7), (None, "u\r\nInjected: 1", "n" * 100, 7)]


@pytest.fixture(scope="module")
def archive(spark, pages, tmp_path_factory):
    folder = f"file://{tmp_path_factory.mktemp('warc')}/run"
    table = spark.createDataFrame(pages, "page_id long, url string, html string, offset int").repartition(3)
    return folder, web_archive.write_archives(table, folder)


def test_every_page_comes_back(archive, pages):
    folder, index = archive
    got = sorted(((r.key, r.payload_bytes, r.digest, r.record_type, r.refers_to, r.payload) for r in web_archive.read_records(index, folder).collect()), key=str)
    want = []
    for i, _, text, _ in pages:
        body = (text or "").encode()
        copy = text == LONG and i != 0
        want.append((None if i is None else str(i), len(body), hashlib.sha256(body).hexdigest(), *(("revisit", "0", None) if copy else ("response", None, body))))
    assert got == sorted(want, key=str)


def test_index_finds_one_record(archive):
    folder, index = archive
    chosen = index.where("key = '6'")
    entry = chosen.first()
    data = Path(folder.removeprefix("file://"), "archives", entry.archive).read_bytes()
    record = gzip.decompress(data[entry.offset : entry.offset + entry.length]).decode()
    assert record.startswith("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:6>\r\n") and record.endswith("\r\n\r\n\r\n\r\n")
    assert "WARC-Target-URI: https://a.example/6?q=é%20x\r\n" in record
    assert [r.key for r in web_archive.read_records(chosen, folder).collect()] == ["6"]


def test_url_cannot_add_fields(archive):
    folder, index = archive
    urls = {r.url for r in web_archive.read_records(index.where("key is null"), folder).collect()}
    assert urls == {"u", "u%0D%0AInjected:%201"}


def test_neighbours_share_a_request():
    gap, most = web_archive.GAP, web_archive.READ_BYTES
    entries = [("a", 0, 10), ("a", 10, 10), ("a", 20 + gap, 5), ("a", 26 + 2 * gap, 5), ("a", 31 + 2 * gap, most), ("b", 31, 5)]
    assert list(web_archive.requests(iter(entries))) == [entries[:3], entries[3:4], entries[4:5], entries[5:]]


def test_no_pages_give_no_records(spark, tmp_path):
    folder = f"{tmp_path}/none"
    index = web_archive.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert web_archive.read_records(index, folder).count() == 0
