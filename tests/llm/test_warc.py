"""Exact round trip of archives. All pages are made up for the test."""

from __future__ import annotations

import gzip
import hashlib
import io

import pytest

from herdrecon.llm.warc import archived, indexed_records, inflated, normalise_archives, records, write_archives

SCHEMA = "page_id long, url string, html string, digest string"
BIG = "<p>é\r\n\r\nWARC/1.1\r\n" * 30


def made_up_pages():
    rows = [(i, f"http://a.example/{i} x\n", BIG + str(i % 7), "clash") for i in range(10, 50)]
    return rows + [(1, None, None, None), (2, "", "", None), (3, "u", "short", None), (4, "u", "short", None),
                   (5, "u", "y" * 100, None), (6, "u", "y" * 100, None), (7, "u", "y" * 99, None), (8, "u", "y" * 99, None),
                   (9, "u", "z" * 3_000_000, None), (None, "u", BIG + "1", None), (None, "u", "alone", None)]


def test_round_trip(spark):
    rows = made_up_pages()
    first = {}
    for i, _, html, _ in rows:
        if i is not None and len((html or "").encode()) >= 100:
            first[html] = min(i, first.get(html, i))
    want = []
    for i, _, html, _ in rows:
        data = (html or "").encode()
        refers = first.get(html) if first.get(html) != i else None
        want.append((i, len(data), hashlib.sha256(data).hexdigest(), "response" if refers is None else "revisit", refers))
    got = [tuple(r) for r in archived(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_payloads_survive(spark, tmp_path):
    rows = made_up_pages()
    archives = normalise_archives(write_archives(spark.createDataFrame(rows, SCHEMA), str(tmp_path)))
    found = [r for a in archives.collect() for r in indexed_records(a.path)]
    assert len(found) == len(rows)
    texts = {data.split(b"\r\n\r\n", 2)[2][:-4].decode() for head, data in found if head["WARC-Type"] == "response"}
    assert texts == {html or "" for _, _, html, _ in rows}


def test_members_and_cut_files():
    whole = b"".join(gzip.compress(x) for x in (b"ab", b"", b"c" * 3_000_000))
    assert b"".join(inflated(io.BytesIO(whole))) == b"ab" + b"c" * 3_000_000
    with pytest.raises(EOFError):
        list(inflated(io.BytesIO(whole[:-9])))
    with pytest.raises(EOFError):
        list(records(iter([b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc"])))


def test_empty_table(spark):
    assert archived(spark.createDataFrame([], SCHEMA)).collect() == []
