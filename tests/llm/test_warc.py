import base64
import hashlib
import io
import zipfile

import pytest

from spindex.llm.warc import find_members, read_packages, write_packages
from spindex.session import scratch_path


@pytest.mark.parametrize("least", [0, 6])
def test_round_trip(spark, least):
    """Pages made up for the test: null, empty, equal and long ones, odd URLs."""
    pages = [(5, None, None), (3, "http://x.test/ä b\r\nX: y", ""), (9, "http://x.test/", "<p>é</p>"), (2, "u", "<p>é</p>"), (4, "v", "abc"), (1, "w", "abc"), (8, "z", "\r\n\r\n" * 9),
             *[(100 + i, str(i), "long page " * 20_000 + str(i % 7)) for i in range(20)]]
    folder = scratch_path(spark, "warc")
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "1 AS id", "2 AS payload").repartition(3)
    rows = {r.page_id: r for r in read_packages(spark, write_packages(frame, folder, least_revisit_bytes=least), folder).collect()}
    assert len(rows) == len(pages)
    for page, _, html in pages:
        body = (html or "").encode()
        first = min(p for p, _, h in pages if (h or "") == (html or "")) if len(body) >= least else page
        row = rows[page]
        assert (row.payload_bytes, row.payload_digest) == (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode())
        assert (row.record_type, row.refers_to) == (("response", None) if first == page else ("revisit", first))
        assert row.payload == (body if first == page else None)


def test_zip64_directory(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        package.writestr("a", b"first member")
        package.writestr("b/c", b"second, longer member")
    members = find_members(file, len(file.getvalue()))
    assert {name: file.getvalue()[a:a + n] for name, (a, n) in members.items()} == {"a": b"first member", "b/c": b"second, longer member"}


def test_empty_table(spark):
    folder = scratch_path(spark, "warc")
    names = write_packages(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert read_packages(spark, names, folder).count() == 0
