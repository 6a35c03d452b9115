"""Write web pages as WARC archives, and read archives back even where they are damaged.

Pages of equal payload are stored once: the others become revisit records that
refer to it. The reader checks each record. After a failed check it looks for
the next gzip member or version line that starts a valid record, goes on from
there, and reports the bytes between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from givesnap.llm.tables import read
from givesnap.session import checkpointed, run_path

#: Payloads of fewer bytes are always stored in full.
SHARED_FROM = 1000
ARCHIVE_BYTES = 256 << 20
BLOCK, STEP = 4 << 20, 1 << 15
MEMBER, VERSION = b"\x1f\x8b\x08", b"WARC/1."
PAGE_ID = "urn:page:"
RECORD = (
    "archive string, offset long, length long, problem string, record_type string, record_id string, uri string, "
    "refers_to string, payload_digest string, payload_bytes long, payload binary"
)


def render_record(page_id, uri: str | None, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """A response record of the payload, or a revisit record if it refers to another page."""
    revisit = refers_to is not None
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if revisit else head + payload
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<{PAGE_ID}{'' if page_id is None else page_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", re.sub(r"[\x00-\x20]+", "%20", uri) if uri else None),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()),
        ("WARC-Refers-To", f"<{PAGE_ID}{refers_to}>" if revisit else None),
        ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode("utf-8", "replace") + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write pages(page_id, url, html) as gzipped WARC files under folder; returns (archive, size) of each.

    Of pages with equal payloads of at least SHARED_FROM bytes, the one with the
    largest page_id is stored and the others refer to it. A null html is empty.
    Each task writes files of its own under new names, so a task that runs again
    leaves a whole file beside the lost one; only the files returned count.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    long = F.octet_length("payload") >= SHARED_FROM
    stored = rows.filter(long).groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).filter("n > 1")
    joined = rows.join(stored.select("digest", "stored"), "digest", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored"))
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        out, name, size = None, "", 0
        for frame in frames:
            for r in frame.astype({"refers_to": object, "page_id": object}).itertuples():
                if out is None:
                    name = f"pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}.warc.gz"
                    out, size = store.open_output_stream(f"{base}/{name}", compression=None), 0
                refers_to, page_id = (None if pd.isna(x) else int(x) for x in (r.refers_to, r.page_id))
                squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
                member = squeeze.compress(render_record(page_id, r.url, r.payload, r.digest, refers_to, date)) + squeeze.flush()
                out.write(member)
                size += len(member)
                if size >= archive_bytes:
                    out.close()
                    out = None
                    yield pd.DataFrame({"archive": [f"{folder}/{name}"], "size": [size]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"archive": [f"{folder}/{name}"], "size": [size]})

    columns = ["page_id", "url", "payload", "digest", "refers_to"]
    return checkpointed(joined.select(*columns).mapInPandas(write, "archive string, size long"))


def _blocks(source) -> Callable[[int, int], bytes]:
    """read(at, n) over a file, through one block held in memory."""
    held = [0, b""]

    def get(at: int, n: int) -> bytes:
        if not held[0] <= at or at + n > held[0] + len(held[1]):
            source.seek(at)
            held[:] = [at, source.read(max(n, BLOCK))]
        return held[1][at - held[0] : at - held[0] + n]

    return get


def _member(get: Callable[[int, int], bytes], at: int) -> tuple[bytes, int]:
    """The content of the gzip member at a place, and where it ends."""
    inflate, parts, end = zlib.decompressobj(31), [], at
    while not inflate.eof:
        piece = get(end, STEP)
        if not piece:
            raise ValueError("gzip member is cut short")
        parts.append(inflate.decompress(piece))
        if len(parts) == 1 and len(parts[0]) >= len(VERSION) and not parts[0].startswith(VERSION):
            raise ValueError("gzip member is no WARC record")
        end += len(piece)
    return b"".join(parts), end - len(inflate.unused_data)


def _plain(get: Callable[[int, int], bytes], at: int) -> tuple[bytes, int]:
    """The uncompressed record at a place, and where it ends."""
    head = get(at, STEP)
    while (stop := head.find(b"\r\n\r\n")) < 0:
        more = get(at + len(head), STEP)
        if not more or len(head) > BLOCK:
            raise ValueError("record header does not end")
        head += more
    size = re.search(rb"\r\nContent-Length:[ \t]*(\d+)[ \t]*\r\n", head[: stop + 2], re.IGNORECASE)
    if not size:
        raise ValueError("record has no length")
    end = at + stop + 4 + int(size[1]) + 4
    raw = get(at, end - at)
    if len(raw) < end - at:
        raise ValueError("record is cut short")
    return raw, end


def parse_record(raw: bytes) -> dict:
    """Type, ids and payload of a whole record; ValueError if a check fails."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
    if not re.fullmatch(r"WARC/1\.\d", lines[0]) or not fields.get("content-length", "").isdigit():
        raise ValueError("record has no valid header")
    size = int(fields["content-length"])
    if rest[size:] != b"\r\n\r\n":
        raise ValueError("record length is wrong")
    block, kind = rest[:size], fields.get("warc-type")
    http = fields.get("content-type", "").startswith("application/http")
    web_head, _, body = block.partition(b"\r\n\r\n") if http else (b"", b"", block)
    name, _, value = fields.get("warc-payload-digest", "").partition(":")
    digest, length = hashlib.sha1(body).hexdigest(), len(body)
    stated = None
    if name.lower() == "sha1" and value:
        stated = (base64.b32decode(value) if len(value) == 32 else bytes.fromhex(value)).hex()
    if kind == "revisit":  # the payload is elsewhere
        known = re.search(rb"\r\nContent-Length:[ \t]*(\d+)", web_head, re.IGNORECASE)
        digest, length = stated, int(known[1]) if known else None
    elif stated and stated != digest:
        raise ValueError("payload digest is wrong")
    return {
        "record_type": kind,
        "record_id": fields.get("warc-record-id", "").strip("<>"),
        "uri": fields.get("warc-target-uri"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload_digest": digest,
        "payload_bytes": length,
        "payload": body,
    }


def _next_start(get: Callable[[int, int], bytes], at: int) -> int | None:
    """The next place from `at` where a gzip member or a version line may start; None at the end."""
    while len(piece := get(at, STEP)) >= len(MEMBER):
        if found := re.search(re.escape(MEMBER) + b"|" + re.escape(VERSION), piece):
            return at + found.start()
        at += len(piece) - len(VERSION) + 1 if len(piece) == STEP else len(piece)
    return None


def salvage(source) -> Iterator[dict]:
    """Every valid record of a seekable WARC file, and every gap between them, by offset.

    A gap has a `problem`, the first check that failed in it. Files may be
    gzipped by record, plain, or both. An empty file yields nothing.
    """
    get = _blocks(source)
    at, lost, problem = 0, None, ""
    while get(at, 1):
        try:
            start = get(at, len(VERSION))
            if start[: len(MEMBER)] != MEMBER and start != VERSION:
                raise ValueError("no record starts here")
            raw, end = (_plain if start == VERSION else _member)(get, at)
            record = parse_record(raw)
        except (ValueError, zlib.error) as e:
            if lost is None:
                lost, problem = at, str(e)
            found = _next_start(get, at + 1)
            if found is None:
                break
            at = found
            continue
        if lost is not None:
            yield {"offset": lost, "length": at - lost, "problem": problem}
            lost = None
        yield {"offset": at, "length": end - at} | record
        at = end
    if lost is not None:
        source.seek(0, 2)
        yield {"offset": lost, "length": source.tell() - lost, "problem": problem}


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records and gaps of archives(archive), a row each; gaps have a problem and no record.

    payloads: whether to return the payloads themselves beside their digests.
    """
    names = [c.split()[0] for c in RECORD.split(", ")]

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for archive in frame["archive"]:
                store, path = fs.FileSystem.from_uri(archive)
                with store.open_input_file(path) as source:
                    rows, size = [], 0
                    for found in salvage(source):
                        if not payloads:
                            found["payload"] = None
                        rows.append(found | {"archive": archive})
                        size += 1000 + len(found.get("payload") or b"")
                        if size > BLOCK:
                            yield pd.DataFrame(rows, columns=names, dtype=object)
                            rows, size = [], 0
                    yield pd.DataFrame(rows, columns=names, dtype=object)

    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # named, or Spark would join these few names into one task
    return archives.select("archive").repartition(tasks, "archive").mapInPandas(parse, RECORD)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and list what each record holds."""
    archives = write_archives(read(spark, data_dir, "pages"), run_path(spark, "warc"))
    records = read_archives(archives, payloads=False).filter(F.col("problem").isNull())

    def number(column: str):
        return F.substring_index(column, ":", -1).try_cast("long")

    return records.select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )
