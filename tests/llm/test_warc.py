import gzip
from hashlib import sha256
from pathlib import Path

import pytest

from tickwise.llm.warc import convert, iso_date, read, read_arc

ABOUT = {1: b"1 0 made-up\nURL IP-address Archive-date Content-type Archive-length\n", 2: b"2 0 made-up\nURL IP-address ...\n"}


def archive(version, records):
    """An ARC archive made up for the test from (url, content) pairs."""
    middle = {1: "", 2: " 200 - - 0 test.arc"}[version]
    data = f"filedesc://t.arc 0.0.0.0 20080101 text/plain{middle} {len(ABOUT[version])}\n".encode() + ABOUT[version] + b"\n"
    for url, content in records:
        data += f"{url} 192.0.2.1 20080102030405 text/html{middle} {len(content)}\n".encode() + content + b"\n"
    return data


def test_conversion_round_trip(spark, tmp_path):
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
    large, small, odd = b"\r\n\r\n<p>" + b"x" * 200, b"tiny", bytes(range(256)) * 3
    archives = [
        (3, archive(1, [("http://a/1", head + large), ("http://a/b c", head + small)])),
        (1, archive(2, [("http://a/2", head + odd), ("dns:a", large), ("http://a/3", head)])),
        (7, archive(2, [("https://a/4", head + odd), ("http://a/5", head + small), ("http://a/6", head + large)])),
        (8, None),
        (9, b""),
        (10, archive(1, [])),
    ]
    folder = str(tmp_path / "warc")
    convert(spark.createDataFrame([(*row, "clash") for row in archives], "archive BIGINT, content BINARY, first STRING"), folder, file_records=1)
    assert len(list(Path(folder).glob("part-*"))) == 8
    rows = {(r.archive, r.number): r for r in read(spark, folder).collect()}
    held = {(1, 0): odd, (1, 1): large, (1, 2): b"", (3, 0): large, (3, 1): small, (7, 0): odd, (7, 1): small, (7, 2): large}
    refers = {(3, 0): (1, 1), (7, 0): (1, 0), (7, 2): (1, 1)}
    assert rows.keys() == held.keys()
    for key, row in rows.items():
        assert (row.payload_bytes, row.payload_digest) == (len(held[key]), sha256(held[key]).hexdigest())
        assert (row.refers_to_archive, row.refers_to_number) == refers.get(key, (None, None))
        assert row.type == ("revisit" if key in refers else "resource" if key == (1, 1) else "response")
        assert row.payload == (None if key in refers else held[key])
    assert rows[3, 1].uri == "http://a/b c" and rows[3, 1].date == "2008-01-02T03:04:05Z"
    files = [gzip.decompress(p.read_bytes()) for p in Path(folder).glob("part-*")]
    assert all(f.startswith(b"WARC/1.1\r\n") and f.endswith(b"\r\n\r\n") for f in files if f)


def test_many_copies_and_no_archives(spark, tmp_path):
    record = ("http://a/", b"HTTP/1.1 200 OK\r\n\r\n" + b"same" * 50)
    rows = [(i, archive(1, [record])) for i in range(50)]
    convert(spark.createDataFrame(rows, "archive BIGINT, content BINARY"), str(tmp_path / "a"))
    found = read(spark, str(tmp_path / "a")).collect()
    assert len(found) == 50 and {r.refers_to_archive for r in found if r.archive} == {0}
    convert(spark.createDataFrame([], "archive BIGINT, content BINARY"), str(tmp_path / "b"))
    assert read(spark, str(tmp_path / "b")).collect() == []


def test_header_lines_must_fit_the_version():
    with pytest.raises(ValueError):
        list(read_arc(archive(1, []) + b"http://a/ 192.0.2.1 20080102 5\nhello"))
    with pytest.raises(ValueError):
        list(read_arc(b"http://a/ 192.0.2.1 20080102 text/html 5\nhello"))
    assert [r.content for r in read_arc(archive(1, [("http://a/", b"cut off")])[:-4])] == [b"cut "]
    assert iso_date("200802") == "2008-02-01T00:00:00Z"
