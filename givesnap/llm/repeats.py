"""Remove every passage that occurs more than once, to the byte.

Each 200-byte string is filed under its anchor: the 64-byte string in it with
the smallest hash. Equal strings have equal anchors at equal places, so only
segments around an anchor that occurs again can hold a repeat, and segments with
the same anchor line up column by column.

The lined-up segments are then built into a suffix order column by column, from
right to left: each round inserts one symbol per segment, moves the order of the
suffixes on by that symbol, as the Burrows-Wheeler transform does, and updates
the common prefixes of neighbours. Columns are read from, and findings written
to, sequential files. Since anchors line up, a string can only equal one that
starts in the same column, and earlier columns need not be searched.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from givesnap.llm.tables import packed, read, unpacked, whole_groups
from givesnap.session import checkpointed

LENGTH, GRAM = 200, 64
#: Places of the anchor inside a string.
PLACES = LENGTH - GRAM + 1
PIECE = 1 << 18
PLACE_BITS = np.uint64((1 << 24) - 1)
#: An anchor that occurs more often has its strings grouped a few at a time, or, beyond 50 times that, one by one.
CROWD, FEW = 20_000, 8
#: Different segments that a task gathers before it sends them on.
GATHERED = 100_000
_RANDOM = np.random.default_rng(64).integers(1, 2**63, 264, dtype=np.uint64) | np.uint64(1)


def _gram_hashes(raw: np.ndarray) -> np.ndarray:
    """A hash of each 64-byte string, from hashes of its halves."""
    h = _RANDOM[raw]
    width = 1
    while width < GRAM:
        h = h[:-width] * _RANDOM[256 + width.bit_length()] + h[width:]
        width *= 2
    return (h ^ (h >> np.uint64(31))) * _RANDOM[-1]


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _piece_anchors(pieces: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, ...]:
    sizes = np.array([len(p[2]) for p in pieces])
    begin = np.cumsum(sizes) - sizes
    hashes = _gram_hashes(np.frombuffer(b"".join(p[2] for p in pieces), np.uint8))
    ranked = (hashes & ~PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)  # the first of equal hashes wins
    anchor = (_least(ranked, PLACES) & PLACE_BITS).astype(np.int64)
    counts = sizes - LENGTH + 1
    piece = np.repeat(np.arange(len(pieces)), counts)
    at = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts) + begin[piece]
    anchor = anchor[at]
    first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (piece[1:] != piece[:-1])])
    of = piece[first]
    doc, offset = (np.array([p[i] for p in pieces])[of] for i in (0, 1))
    strings = np.diff(np.r_[first, len(piece)])
    return doc, at[first] - begin[of] + offset, strings, anchor[first] - at[first], hashes[anchor[first]].view(np.int64)


def find_anchors(texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """Arrays (text, start, strings, place, anchor) of all runs of 200-byte strings that share an anchor.

    start: the first string's; strings: how many start from there on; place:
    the anchor's, from start. Long texts are read in overlapping pieces.
    """
    held, size = [], 0
    for i, raw in enumerate(texts):
        for at in range(0, len(raw) - LENGTH + 1, PIECE):
            held.append((i, at, raw[at : at + PIECE + LENGTH - 1]))
            size += len(held[-1][2])
            if size >= PIECE:
                yield _piece_anchors(held)
                held, size = [], 0
    if held:
        yield _piece_anchors(held)


def _anchor_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        uid = frame["uid"].to_numpy()
        for doc, start, strings, place, anchor in find_anchors([t or b"" for t in frame["text"]]):
            yield pd.DataFrame({"anchor": anchor, "uid": uid[doc], "start": start, "shape": strings * 256 + place})


def _segments(row) -> Iterator[tuple[int, int, int, int, int, bytes]]:
    """(group, digest, start, strings, place, bytes) of the row's segments around repeated anchors."""
    text = row.text
    for start, shape, anchor, step in zip(*(x.tolist() for x in (row.starts, row.shapes, row.anchors, row.steps))):
        strings, place = divmod(shape, 256)
        at, stop = start + place, start + strings
        if step:  # up to `step` strings at a time, grouped by all the bytes that such neighbours share
            while start < stop:
                place = at - start
                n = min(place % step + 1, stop - start)
                shared, part = at - place // step * step, text[start : start + n + LENGTH - 1]
                group = xxhash.xxh3_64_intdigest(text[shared : shared + LENGTH - step + 1], place // step)
                yield group, xxhash.xxh3_64_intdigest(part), start, n, place, part
                start += n
        else:
            part = text[start : start + strings + LENGTH - 1]
            yield anchor % 2**64, xxhash.xxh3_64_intdigest(part), start, strings, place, part


def _signed(values: list[int]) -> np.ndarray:
    return np.array(values, np.uint64).view(np.int64)


def _owners(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Which document holds which segment where."""
    for frame in frames:
        rows = [(s[0], s[1], r.uid, s[2], i) for i, r in enumerate(frame.itertuples()) for s in _segments(r)]
        group, digest, uid, start, i = zip(*rows) if rows else [()] * 5
        ids = frame["doc_id"].take(np.array(i, int)).reset_index(drop=True)
        yield pd.DataFrame({"group": _signed(group), "digest": _signed(digest), "uid": uid, "doc_id": ids, "start": start})


def _distinct_segments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each different segment among many neighbours once, with its count, so that copies don't travel one by one."""
    found: dict[tuple[int, int], list] = {}

    def taken() -> pd.DataFrame:
        keys = {"group": _signed([k[0] for k in found]), "digest": _signed([k[1] for k in found])}
        columns = list(zip(*found.values())) or [()] * 4
        found.clear()
        return pd.DataFrame(keys | dict(zip(["copies", "strings", "place", "part"], columns, strict=True)))

    for frame in frames:
        for row in frame.itertuples():
            for group, digest, _, strings, place, part in _segments(row):
                found.setdefault((group, digest), [0, strings, place, part])[0] += 1
            if len(found) >= GATHERED:
                yield taken()
    yield taken()


def repeated_strings(group: np.ndarray, place: np.ndarray, parts: list[bytes]) -> np.ndarray:
    """Whether the string of each segment (row) that starts at each column equals one of another segment of its group.

    Rows are sorted by group. Column c stands for the string that starts
    PLACES - 1 - c bytes before the anchor.
    """
    n, left = len(parts), PLACES - 1
    width = left + LENGTH
    with tempfile.TemporaryFile() as columns, tempfile.TemporaryFile() as marks:
        lined = np.zeros((n, width), np.uint16)  # 0: no symbol
        for i, (at, part) in enumerate(zip(left - place, parts, strict=True)):
            lined[i, at : at + len(part)] = np.frombuffer(part, np.uint8)
            lined[i, at : at + len(part)] += 1
        lined.T[::-1].tofile(columns)
        del lined
        columns.seek(0)
        number = np.cumsum(np.r_[0, group[1:] != group[:-1]]) * 257
        order, common = np.arange(n), np.zeros(n + 1, np.int32)  # common[i]: prefix shared by order[i - 1] and order[i]
        for column in range(width - 1, -1, -1):
            symbol = np.frombuffer(columns.read(2 * n), np.uint16)[order]
            rank = number[order] + symbol
            shared = common[1:n]
            if (rank[1:] < rank[:-1]).any():
                moved = np.argsort(rank, kind="stable")
                order, rank, symbol = order[moved], rank[moved], symbol[moved]
                start, stop = moved[:-1] + 1, moved[1:] + 1
                shared = common[moved[1:]]
                far = np.flatnonzero((rank[1:] == rank[:-1]) & (stop > start + 1))
                if len(far):
                    shared[far] = np.minimum.reduceat(common, np.c_[start[far], stop[far]].ravel())[::2]
            common[1:n] = np.where((rank[1:] == rank[:-1]) & (symbol[1:] > 0), shared + 1, 0)
            if column < PLACES:
                same = common >= LENGTH
                found = np.empty(n, bool)
                found[order] = same[:-1] | same[1:]
                found.tofile(marks)
        marks.seek(0)
        return np.frombuffer(marks.read(), bool).reshape(PLACES, n)[::-1].T


def _repeated_runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The byte ranges of each segment that repeated strings cover."""
    for frame in whole_groups(frames, ["group"], 20_000):
        frame = frame.groupby(["group", "digest"], as_index=False).agg(
            {"copies": "sum", "strings": "first", "place": "first", "part": "first"}
        )
        place, strings = frame["place"].to_numpy(), frame["strings"].to_numpy()
        found = repeated_strings(frame["group"].to_numpy(), place, list(frame["part"])) | (frame["copies"].to_numpy() > 1)[:, None]
        first = (PLACES - 1 - place)[:, None]
        column = np.arange(PLACES)
        found &= (column >= first) & (column < first + strings[:, None])
        edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, begin = np.nonzero(edges == 1)
        end = np.nonzero(edges == -1)[1]
        yield pd.DataFrame(
            {
                "group": frame["group"].to_numpy()[row],
                "digest": frame["digest"].to_numpy()[row],
                "begin": begin - first[row, 0],
                "end": end - first[row, 0] + LENGTH - 1,
            }
        )


def cut(raw: bytes, begins: np.ndarray, ends: np.ndarray) -> tuple[bytes, int, int]:
    """What is left of raw without the ranges, the bytes removed and the number of removed runs."""
    kept, done, runs = [], 0, 0
    reach = -1
    for begin, end in sorted(zip(begins, ends, strict=True)):
        if begin > reach:
            runs += 1
            kept.append(raw[done:begin])
        reach = done = max(reach, end)
    kept.append(raw[done:])
    left = b"".join(kept)
    return left, len(raw) - len(left), runs


def _cut_texts(texts: pd.Series, begins: pd.Series, ends: pd.Series) -> pd.DataFrame:
    none = np.empty(0, int)
    rows = [cut(t or b"", none if b is None else b, none if e is None else e) for t, b, e in zip(texts, begins, ends, strict=True)]
    return pd.DataFrame(rows, columns=["bytes", "n_removed", "n_spans"])


def without_repeats(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """docs with `kept`: the text's UTF-8 bytes that no repeated 200-byte string covers, n_removed and n_spans.

    A string is repeated if it starts anywhere else in docs, in the same text or
    another; all its occurrences go. Null texts are empty. Rows that repeat an
    id and text are occurrences of their own and all come back. A column of docs
    named kept is replaced.

    crowd: strings of an anchor that occurs more often than this are grouped by
    more of their bytes than the anchor, and by all of them beyond 50 times
    that, so that no task gets an unbounded number of different segments.
    """
    keyed = docs.withColumn("uid", F.xxhash64("doc_id", "text"))
    texts = keyed.select("uid", F.col("text").cast("binary").alias("text"))
    anchors = texts.mapInPandas(_anchor_rows, "anchor long, uid long, start int, shape int")
    again = checkpointed(anchors.groupBy("anchor").count().filter("count > 1"))
    step = F.when(F.col("count") > 50 * crowd, 1).when(F.col("count") > crowd, FEW).otherwise(0)
    places = (
        anchors.join(again, "anchor")
        .groupBy("uid")
        .agg(F.collect_set(F.struct("start", "shape", "anchor", step.alias("step"))).alias("found"))
    )
    around = keyed.join(places, "uid").select(  # the same shuffle of texts serves the last join
        "uid",
        "doc_id",
        F.col("text").cast("binary").alias("text"),
        *(F.col(f"found.{c}").alias(f"{c}s") for c in ("start", "shape", "anchor", "step")),
    )
    kind = docs.schema["doc_id"].dataType.simpleString()
    owners = around.mapInPandas(_owners, f"group long, digest long, uid long, doc_id {kind}, start int")
    runs = (
        around.mapInPandas(_distinct_segments, "group long, digest long, copies int, strings int, place int, part binary")
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInPandas(_repeated_runs, "group long, digest long, begin int, end int")
    )
    spans = (
        owners.join(runs, ["group", "digest"])
        .groupBy("uid")
        .agg(F.collect_set(F.struct("doc_id", (F.col("start") + F.col("begin")).alias("begin"), (F.col("start") + F.col("end")).alias("end"))).alias("spans"))
    )
    own = F.filter("spans", lambda s: s["doc_id"].eqNullSafe(F.col("doc_id")))  # not of a text whose hash is the same
    # Spark would cut the texts once more for every use of the result if it took the function for a plain one.
    cut_texts = F.pandas_udf(_cut_texts, "bytes binary, n_removed long, n_spans long").asNondeterministic()
    kept = cut_texts(F.col("text").cast("binary"), F.col("own.begin"), F.col("own.end"))
    columns = [c for c in docs.columns if c.lower() != "kept"]
    return keyed.join(spans, "uid", "left").withColumn("own", own).select(*columns, kept.alias("kept"))


def _readable(raw: pd.Series) -> pd.Series:
    return raw.map(lambda b: b.decode("utf-8", "ignore"), na_action="ignore")


def deduplicated_texts(docs: DataFrame) -> DataFrame:
    """docs without their repeated passages; a text of which nothing is left goes.

    A character that a removed range cuts through goes as a whole.
    """
    rows, places = packed(docs, "doc_id", "text")
    found = without_repeats(rows)
    touched = F.col("kept.n_removed") > 0
    left = F.pandas_udf(_readable, "string").asNondeterministic()(F.when(touched, F.col("kept.bytes")))
    cut = found.withColumn("left", left).filter(~touched | (F.length("left") > 0))
    return unpacked(cut.withColumn("text", F.when(touched, F.col("left")).otherwise(F.col("text"))), places)


def repeat_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a checksum of the rest."""
    found = without_repeats(read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "kept.n_removed",
        "kept.n_spans",
        F.sha2("kept.bytes", 256).alias("kept_sha256"),
    )
