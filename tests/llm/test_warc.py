import base64
import gzip
import hashlib
import io
import json
import zipfile

import pytest

from starloom.llm.warc import RECORDS, parse_record, read_packages, warc_record, write_packages, zip_members


def test_pages_come_back_from_their_packages(spark, scratch):
    long = "é" * 700
    rows = [(1, "http://a/ b\r\nc", "<p>short</p>"), (2, None, None), (3, "u", long), (9, "u", long), (5, "u", long),
            (6, "u", "<p>short</p>"), (7, "u", "z" * 3_000_000), (8, "u", "a\r\n\r\nb" * 300)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    packages = write_packages(pages, f"{scratch}/archives", package_bytes=2000)
    got = {r["id"]: r for r in read_packages(packages, range_bytes=500).collect()}
    assert set(got) == {r[0] for r in rows}
    for key, _, html in rows:
        data, row = (html or "").encode(), got[key]
        last = {3: 9, 5: 9}.get(key)
        assert row["refers_to"] == last and row["record_type"] == ("revisit" if last else "response")
        assert (row["payload_bytes"], row["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert row["payload"] == (None if last else data)


def test_pages_without_an_id_are_archived_too(spark, scratch):
    long, big = "x" * 2000, 2**60 + 1
    rows = [(None, "u", "<p>a</p>"), (None, "u", long), (big, "u", long), (None, "u", "y" * 2000), (None, "u", "y" * 2000)]
    packages = write_packages(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/archives")
    got = [(r["id"], r["payload_bytes"], r["record_type"], r["refers_to"]) for r in read_packages(packages).collect()]
    assert sorted(got, key=str) == sorted([
        (None, 8, "response", None), (None, 2000, "revisit", big), (big, 2000, "response", None),
        (None, 2000, "response", None), (None, 2000, "response", None)], key=str)


def test_packages_of_other_software_are_read(spark, scratch):
    """Made-up records as crawlers write them: two archives, one with an index, and types without a page."""
    def record(kind, name, block, *more):
        lines = ["WARC/1.0", f"warc-type: {kind}", f"WARC-Record-ID: <urn:uuid:{name}>", "WARC-Target-URI: http://a/",
                 f"Content-Length:{len(block)}", *more]
        return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")

    page, chunked = b"HTTP/1.1 200 OK\r\ncontent-type:text/html\r\n\r\n<p>a</p>", b"HTTP/1.1 200\r\nTransfer-Encoding: chunked\r\n\r\n1\r\na\r\n0\r\n\r\n"
    sha1 = "sha1:" + base64.b32encode(hashlib.sha1(b"<p>a</p>").digest()).decode()
    one = [record("warcinfo", "1", b"software: x"), record("request", "2", b"GET / HTTP/1.1\r\n\r\n"),
           record("response", "3", page, f"WARC-Payload-Digest: {sha1}"),
           record("revisit", "4", b"", f"WARC-Payload-Digest: {sha1}", "WARC-Refers-To: <urn:uuid:3>")]
    two = [record("response", "5", page), record("response", "6", chunked, f"WARC-Payload-Digest: {sha1}"),
           record("response", "7", page, "WARC-Payload-Digest: sha256:00")]
    with zipfile.ZipFile(f"{scratch}/other.wacz", "w") as package:
        package.writestr("datapackage.json", "{}", zipfile.ZIP_DEFLATED)
        package.writestr("archive/one.warc.gz", b"".join(one))
        package.writestr("archive/two.warc.gz", b"".join(two))
        places = [f"com,a)/ 2024 {json.dumps({'offset': str(len(b''.join(two[:n]))), 'filename': 'two.warc.gz'})}" for n in (2, 1)]
        package.writestr("indexes/index.cdx.gz", gzip.compress("\n".join(["!meta", *places]).encode()))
    rows = read_packages(spark.createDataFrame([(f"file://{scratch}/other.wacz",)], "package string"), range_bytes=1)
    got = {r["record_id"]: r for r in rows.collect()}
    assert sorted(got) == [f"urn:uuid:{n}" for n in (3, 4, 5, 6, 7)] and rows.count() == 5
    assert all(got[f"urn:uuid:{n}"]["payload"] == b"<p>a</p>" for n in (3, 5, 7))
    revisit = got["urn:uuid:4"]
    assert revisit["refers_to_record"] == "urn:uuid:3" and revisit["payload_digest"] == hashlib.sha1(b"<p>a</p>").hexdigest()
    assert revisit["payload_bytes"] is None and revisit["id"] is None


def test_damaged_payloads_are_refused():
    record = warc_record(1, "u", b"x" * 10, 10, hashlib.sha1(b"y").hexdigest(), None, "2024-01-01T00:00:00Z")
    with pytest.raises(ValueError):
        parse_record(record)


@pytest.mark.parametrize("members", [3, 70_000])
def test_zip_directories_name_every_stored_member(members):
    """More than 65,535 members need the 64-bit directory."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        for n in range(members):
            package.writestr(f"m{n}", b"%d" % n)
        package.writestr("packed", b"x" * 100, zipfile.ZIP_DEFLATED)
        package.comment = b"a comment"
    found = zip_members(out, len(out.getvalue()))
    assert len(found) == members and RECORDS not in found
    for n in (0, members - 1):
        start, length = found[f"m{n}"]
        assert out.getvalue()[start:start + length] == b"%d" % n


def test_other_files_are_refused():
    with pytest.raises(ValueError):
        zip_members(io.BytesIO(b"x" * 100), 100)
