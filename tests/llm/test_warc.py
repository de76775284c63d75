"""Archives: exact round trips, and errors for damaged records."""

from __future__ import annotations

import base64
import hashlib

import pytest

from millwright.llm import warc

SCHEMA = "record_id long, url string, payload binary, sha1 string"


def made_up_pages() -> list[tuple]:
    bodies = [f"<p>Page {i} ä</p>".encode() * (i % 50) for i in range(600)]
    pages = [(i, f"http://example.com/{i}?q=ü x", b, "clash") for i, b in enumerate(bodies)]
    odd = [None, b"", b"\r\n\r\nWARC/1.1\r\n", bytes(range(256)) * 2000, b"\x50\x2a\x4d\x18\0\0\0\0"]
    return pages + [(-i - 1, None, body, None) for i, body in enumerate(odd)]


@pytest.mark.parametrize("archive_bytes", [2_000, 8 << 20])
def test_round_trip(spark, tmp_path, monkeypatch, archive_bytes):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", archive_bytes)
    pages = made_up_pages()
    folder = f"{tmp_path}/archives"
    warc.write_archives(spark.createDataFrame(pages, SCHEMA), folder, revisit_bytes=1)
    records = {r.record_id: r for r in warc.read_archives(spark, folder).collect()}
    assert len(records) == len(pages)
    largest: dict[bytes, int] = {}
    for i, _, body, _ in pages:
        largest[body or b""] = max(i, largest.get(body or b"", i))
    for i, _, body, _ in pages:
        record, body = records[i], body or b""
        response = largest[body] if body else i
        assert record.record_type == ("response" if i == response else "revisit")
        assert record.refers_to == (None if i == response else response)
        assert record.payload == (body if i == response else None)
        assert record.payload_bytes == len(body)
        assert record.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()


def test_repeated_rows_and_empty_tables(spark, tmp_path):
    pages = spark.createDataFrame([(1, "a", b"x", ""), (1, "a", b"x", ""), (0, "b", b"x", "")], SCHEMA)
    warc.write_archives(pages, f"{tmp_path}/a")
    kinds = [(r.record_id, r.record_type) for r in warc.read_archives(spark, f"{tmp_path}/a").collect()]
    assert sorted(kinds) == [(0, "revisit"), (1, "response"), (1, "response")]
    unnamed = spark.createDataFrame([(None, "a", b"x", ""), (None, None, b"x", ""), (5, "b", b"x", "")], SCHEMA)
    warc.write_archives(unnamed, f"{tmp_path}/c")
    (tmp_path / "c").joinpath("elsewhere.warc.zst").write_bytes(
        next(p for p in (tmp_path / "c").glob("part-*") if p.stat().st_size).read_bytes()
    )
    found = [(r.record_id, r.record_type, r.payload) for r in warc.read_archives(spark, f"{tmp_path}/c").collect()]
    assert set(found) == {(None, "response", b"x"), (5, "response", b"x")}
    assert len(found) > 3
    warc.write_archives(pages.limit(0), f"{tmp_path}/b")
    assert warc.read_archives(spark, f"{tmp_path}/b").count() == 0


def test_damaged_records_are_refused():
    page = {"record_id": 1, "url": "u", "refers_to": None, "payload": b"body", "payload_bytes": 4}
    record = warc._record(page | {"sha1": hashlib.sha1(b"body").hexdigest()}, "2024-01-01T00:00:00Z")
    assert warc.parse_record(record)["payload"] == b"body"
    for wrong in (record[:-1], record.replace(b"body", b"bodY"), record[4:], record + b"\r\n"):
        with pytest.raises(ValueError):
            warc.parse_record(wrong)
    archive = b"".join(warc._archives(iter([record] * 3)))
    assert list(warc._frames(archive)) == [record] * 3
    with pytest.raises((ValueError, warc.zstd.ZstdError)):
        list(warc._frames(archive[:-3]))
