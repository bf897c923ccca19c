"""Archives written and read back, in ranges of any size. All pages are made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os

from tradeshare.llm.web_archives import MAGIC, archive_files, page_record, read_archives, records_from, write_archives

SCHEMA = "page_id long, url string, html string, digest string, first int"
LONG = "<p>" + "".join(f"{i * i} ünï " for i in range(60_000))
PAGES = [(5, "http://a/", "same"), (3, "http://b/\r\nx: y", "same"), (9, None, "same"), (1, "u", None), (2, "u", ""), (4, "u", LONG), (6, "u", "WARC/1.1\r\n\r\n"), (7, "", "\x00 한국")]


def frame(spark, rows):
    return spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def read(files, **kw):
    rows = [r for r in read_archives(files, **kw).collect() if r.record_type != "warcinfo"]
    assert all(r.intact for r in rows)
    page = lambda name: name and int(name.rpartition(":")[2])
    return sorted((page(r.record_id), r.record_type, page(r.refers_to), r.payload_digest, r.payload_bytes, r.payload and bytes(r.payload)) for r in rows)


def test_round_trip_in_ranges_of_any_size(spark, tmp_path):
    files = write_archives(frame(spark, PAGES), str(tmp_path / "all"))
    first = {"same": 3, "": 1}
    want = []
    for page_id, _, html in PAGES:
        text = html or ""
        again = first.get(text, page_id) != page_id
        want.append((page_id, "revisit" if again else "response", first[text] if again else None, digest(html), len(text.encode()), None if again else text.encode()))
    for size in (1 << 26, 70_000, 333):
        assert read(files, range_bytes=size) == sorted(want, key=lambda r: r[0])
    listed = archive_files(spark, str(tmp_path / "all"))
    assert listed.count() == files.count() and read(listed) == sorted(want, key=lambda r: r[0])


def test_small_payloads_are_never_revisits(spark, tmp_path):
    got = read(write_archives(frame(spark, PAGES), str(tmp_path), least_bytes=5))
    assert {r[1] for r in got} == {"response"}


def test_any_gzip_reader_reads_the_files(spark, tmp_path):
    write_archives(frame(spark, PAGES), str(tmp_path))
    texts = [gzip.open(tmp_path / f, "rb").read() for f in os.listdir(tmp_path) if f.endswith(".gz")]
    heads = b"".join(texts).count(b"WARC-Type: re")
    assert heads == len(PAGES) and b"\r\nx: y" not in b"".join(texts)


def test_false_magic_and_damaged_members(tmp_path):
    """Magic bytes without a record, another gzip member, and a record cut short, all made up for the test."""
    good = [page_record(i, "u", b"page %d" % i, None, "2024-01-01T00:00:00Z") for i in range(3)]
    data = MAGIC * 3 + good[0] + gzip.compress(b"no record") + good[1][: len(good[1]) // 2] + good[2]
    path = str(tmp_path / "x.warc.gz")
    with open(path, "wb") as f:
        f.write(data)
    for size in (7, len(data)):
        found = [r for start in range(0, len(data), size) for r in records_from(path, start, min(start + size, len(data)))]
        assert [r["payload"] for r in found if r["intact"]] == [b"page 0", b"page 2"]


def test_repeated_rows_missing_ids_and_empty_table(spark, tmp_path):
    rows = [(3, "u", "a"), (3, "u", "a"), (None, "u", "a"), (None, "u", "b")]
    got = read_archives(write_archives(frame(spark, rows), str(tmp_path / "odd"))).where("record_type <> 'warcinfo'").collect()
    assert sorted((r.record_id, r.record_type) for r in got) == [("urn:x-page:", "response"), ("urn:x-page:", "revisit"), ("urn:x-page:3", "response"), ("urn:x-page:3", "response")]
    assert read_archives(write_archives(frame(spark, []), str(tmp_path / "none"))).count() == 0
