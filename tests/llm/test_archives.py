"""Conversion of small ARC files, made up for the tests, and reading them back."""

from __future__ import annotations

import gzip
import hashlib
import os

from pyspark.sql import functions as F

from sluice.llm import archives

PAGE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
LONG = b"\xff\x00\r\n\r\nWARC/1.0\r\n" + b"long page " * 20


def arc(version, *records):
    said = {1: b"1 0 Maker\nURL IP-address Archive-date Content-type Archive-length\n", 2: b"2 0 Maker\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"}[version]
    more = {1: b"", 2: b" 200 abc - 77 old.arc"}[version]
    out = b"filedesc://old.arc 0.0.0.0 20010101000000 text/plain %d\n%s\n" % (len(said), said)
    for url, date, mime, body in records:
        out += b"%s 192.0.2.7 %s %s%s %d\n%s\n" % (url, date, mime, more, len(body), body)
    return out


def saved(folder, **files):
    os.makedirs(folder)
    for name, data in files.items():
        with open(os.path.join(folder, f"{name}.arc"), "wb") as file:
            file.write(data)
    return folder


def test_both_versions(spark, tmp_dir):
    old = arc(1, (b"http://a.example/x y", b"20020203040506", b"text/html", PAGE + LONG), (b"dns:a.example", b"200202", b"text/dns", b"a.example. 1 IN A"))
    new = arc(2, (b"http://b.example/", b"20010203040506", b"text/html", PAGE + LONG), (b"http://c.example/", b"20010203", b"text/html", PAGE))
    folder = saved(f"{tmp_dir}/arc", old=old, new=b"".join(gzip.compress(part) for part in (new[:150], new[150:])), empty=b"", broken=b"no header\n" + old[:-200])
    archives.convert_archives(spark, folder, f"{tmp_dir}/warc")
    rows = archives.read_warc(spark, f"{tmp_dir}/warc").collect()
    assert all(r.intact for r in rows) and len({r.record_id for r in rows}) == len(rows)
    found = {(r.url, r.type, r.date, r.refers_to is not None, bytes(r.payload or b"")) for r in rows if r.url}
    assert found >= {
        ("http://b.example/", "response", "2001-02-03T04:05:06Z", False, LONG),
        ("http://a.example/x y", "revisit", "2002-02-03T04:05:06Z", True, b""),
        ("http://c.example/", "response", "2001-02-03T00:00:00Z", False, b""),
        ("dns:a.example", "resource", "2001-01-01T00:00:00Z", False, b"a.example. 1 IN A"),
    }
    first = next(r.record_id for r in rows if r.url == "http://b.example/")
    assert {r.refers_to for r in rows if r.type == "revisit"} == {first}
    assert sum(r.type == "warcinfo" for r in rows) == 3


def test_captures_name_the_record_they_refer_to(spark, tmp_dir):
    records = [(b"http://%d.example/" % k, b"20010203040506", b"text/html", PAGE + body) for k, body in enumerate([b"short", LONG, b"short", LONG, LONG, b""])]
    archives.convert_archives(spark, saved(f"{tmp_dir}/arc", one=arc(1, *records[3:]), two=arc(2, *records[:3])), f"{tmp_dir}/warc", first=F.col("url"))
    got = {r.name: tuple(r)[1:] for r in archives.captures(spark, f"{tmp_dir}/warc", F.col("url")).collect()}
    digest = lambda body: hashlib.sha256(body).hexdigest()
    assert got == {
        "http://0.example/": (5, digest(b"short"), "response", None),
        "http://1.example/": (len(LONG), digest(LONG), "response", None),
        "http://2.example/": (5, digest(b"short"), "response", None),
        "http://3.example/": (len(LONG), digest(LONG), "revisit", "http://1.example/"),
        "http://4.example/": (len(LONG), digest(LONG), "revisit", "http://1.example/"),
        "http://5.example/": (0, digest(b""), "response", None),
    }
