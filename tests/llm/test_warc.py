"""Round trips through WARC archives, whole and deliberately damaged."""

from __future__ import annotations

import gzip
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from givesnap.llm import warc

SCHEMA = "page_id long, url string, html string, digest string"
LONG = "é" * 600


def test_round_trip(spark, tmp_path):
    rows = [(i, f"http://a.example/{i} x", f"<p>{i}</p>" * i, "x") for i in range(50)]
    rows += [(60, "u", LONG, "x"), (70, None, LONG, "x"), (65, "u", LONG, "x"), (80, "u", "short", "x"), (81, "u", "short", "x"), (82, "u", None, "x")]
    rows += [(90, "u", "y" * 3_000_000, "x"), (None, "u", "no id", "x")]
    archives = warc.write_archives(spark.createDataFrame(rows, SCHEMA), str(tmp_path), archive_bytes=2000)
    got = {r["record_id"].removeprefix(warc.PAGE_ID): r for r in warc.read_archives(archives).collect()}
    assert len(got) == len(rows)
    for page_id, _, html, _ in rows:
        raw, r = (html or "").encode(), got["" if page_id is None else str(page_id)]
        revisit = page_id in (60, 65)
        assert (r["problem"], r["payload_bytes"], r["payload_digest"]) == (None, len(raw), hashlib.sha1(raw).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", "urn:page:70") if revisit else ("response", None))
        assert revisit or bytes(r["payload"]) == raw
    empty = spark.createDataFrame([], SCHEMA)
    assert warc.read_archives(warc.write_archives(empty, str(tmp_path))).count() == 0


@pytest.mark.parametrize("pack", [gzip.compress, bytes])
def test_damage_costs_only_the_damaged_records(pack):
    """The damage is made on purpose."""
    payloads = [f"page {i} ".encode() * 40 for i in range(9)]
    records = [pack(warc.render_record(i, "u", p, hashlib.sha1(p).hexdigest(), None, "2020-01-01T00:00:00Z")) for i, p in enumerate(payloads)]
    middle = bytearray(records[2])
    middle[-40] ^= 0xFF
    parts = [*records[:2], bytes(middle), records[3], b"noise \x1f\x8b\x08 WARC/1. noise", records[4], records[5][:-40], *records[6:8], records[8][:60]]
    found = list(warc.salvage(io.BytesIO(b"".join(parts))))
    assert [r["record_id"][-1] for r in found if "problem" not in r] == list("013467")
    starts = [sum(map(len, parts[:i])) for i in range(len(parts) + 1)]
    gaps = [(r["offset"], r["offset"] + r["length"]) for r in found if "problem" in r]
    assert gaps == [(starts[2], starts[3]), (starts[4], starts[5]), (starts[6], starts[7]), (starts[9], starts[10])]
    assert sum(r["length"] for r in found) == starts[-1]


def test_empty_file():
    assert list(warc.salvage(io.BytesIO(b""))) == []


def test_archives_are_read_by_several_tasks(spark, tmp_path):
    """One of the archives is cut short on purpose."""
    for i in range(20):
        payload = f"page {i}".encode()
        record = gzip.compress(warc.render_record(-i, "u", payload, hashlib.sha1(payload).hexdigest(), None, "2020-01-01T00:00:00Z"))
        (tmp_path / f"{i}.warc.gz").write_bytes(record + record[:-9] * (i == 7))
    archives = spark.createDataFrame([(f"file://{tmp_path}/{i}.warc.gz",) for i in range(20)], "archive string")
    rows = warc.read_archives(archives).withColumn("task", F.spark_partition_id()).collect()
    assert len({r["task"] for r in rows}) > 1
    assert sorted(int(r["record_id"].split(":")[-1]) for r in rows if r["problem"] is None) == list(range(-19, 1))
    (gap,) = [r for r in rows if r["problem"] is not None]
    assert gap["archive"].endswith("/7.warc.gz") and gap["length"] > 0
