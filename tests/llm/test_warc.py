import base64
import gzip
import hashlib

import pytest

from curata.llm.warc import archive_folder, read_archives, write_archives


@pytest.fixture
def pages(spark):
    return lambda rows: spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, sha1 string")


def test_payloads_come_back_in_chunks(pages):
    big = "é<p>" * 50_000
    rows = [(1, "http://a/ b\n", big), (2, None, None), (3, "", ""), (4, "u", "x\r\n\r\nWARC/1.1\r\n"), (9, "u", big), (5, "u", big)]
    table = pages(rows)
    archives = write_archives(table, archive_folder(table))
    assert sum(r.records for r in archives.collect()) == len(rows)
    chunks = read_archives(archives, chunk_bytes=1000).collect()
    assert all(len(c.data or b"") <= 1000 for c in chunks)
    last = {c.page_id: c for c in chunks if c.last}
    whole = {}
    for c in sorted(chunks, key=lambda c: c.chunk_no):
        whole[c.page_id] = whole.get(c.page_id, b"") + bytes(c.data or b"")
        if c.record_type == "response":  # each chunk's digest covers what came before
            assert c.payload_digest == base64.b32encode(hashlib.sha1(whole[c.page_id]).digest()).decode()
    refers = {1: 9, 5: 9, 2: 3}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        got = last[page_id]
        assert got.payload_bytes == len(payload)
        assert got.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (got.record_type, got.refers_to) == (("revisit", refers[page_id]) if page_id in refers else ("response", None))
        assert whole[page_id] == (b"" if page_id in refers else payload)


def test_small_payloads_are_not_referred_to(pages):
    table = pages([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcdef"), (4, "u", "abcdef")])
    archives = write_archives(table, archive_folder(table), least_revisit_bytes=3)
    got = read_archives(archives, with_data=False).collect()
    assert {r.page_id: r.refers_to for r in got} == {1: None, 2: None, 3: 4, 4: None}


def test_damaged_archives_are_reported(pages):
    table = pages([(1, "u", "some text")])
    archives = write_archives(table, archive_folder(table))
    path = archives.first().path.removeprefix("file://")
    with gzip.open(path) as f:
        data = f.read()
    with gzip.open(path, "wb") as f:  # deliberately corrupted for this test
        f.write(data.replace(b"some", b"same"))
    with pytest.raises(Exception, match="digest"):
        read_archives(archives).collect()


def test_empty_table_and_null_ids(pages):
    table = pages([])
    assert read_archives(write_archives(table, archive_folder(table))).count() == 0
    table = pages([(None, "u", "a"), (None, "u", "b"), (7, "u", "a")])
    got = read_archives(write_archives(table, archive_folder(table))).collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to or 0) for r in got) == [
        (0, "response", 0),
        (0, "revisit", 7),
        (7, "response", 0),
    ]
