"""Near-duplicates by SimHash, compared in bit planes.

A document's fingerprint holds the majority of each bit over the hashes of its
shingles. Fingerprints within the radius share at least two of five bit blocks,
so only fingerprints that agree on two blocks are compared. The comparison
keeps 64 fingerprints in the bits of one word per bit plane: it adds up 64
distances at a time in carry-save counters and drops a word as soon as every
distance in it is beyond the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from givesnap.llm.components import connected_components
from givesnap.llm.tables import packed, read, unpacked, whole_groups
from givesnap.session import checkpointed

SEED = 42
RADIUS = 3
#: (first bit, bits) of the blocks; with 3 bits changed, two of five blocks are untouched.
BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
#: Fingerprints of one tile; a larger bucket is compared tile by tile in several tasks.
TILE = 2048
ONES = np.uint64(2**64 - 1)
#: Each bit of a byte in a byte of its own, so that one addition counts eight bits.
LANES = np.array([sum((v >> i & 1) << 8 * i for i in range(8)) for v in range(256)], np.uint64)


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """XXH64 of each run of `width` lower-cased words; of all words where there are fewer."""
    words = text.lower().split()  # of bytes: A-Z and ASCII white space only
    if not words:
        return np.empty(0, np.uint64)
    runs = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) > width else [b" ".join(words)]
    return np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(SEED)), np.uint64)


def majority_bits(hashes: np.ndarray) -> int:
    """The bits that are set in over half of the hashes."""
    if not len(hashes):
        return 0
    lanes = LANES[hashes.view(np.uint8).reshape(-1, 8)]
    sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255), axis=0)  # a byte counts to 255
    counts = sums.view(np.uint8).reshape(len(sums), 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, width: int, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The keys and fp of every document; fp is the fingerprint's 64 bits as a long."""

    def of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            bits = [majority_bits(shingle_hashes(t or b"", width)) for t in frame["text"]]
            yield frame[list(keys)].assign(fp=np.array(bits, np.uint64).view(np.int64))

    kinds = "".join(f"{k} {docs.schema[k].dataType.simpleString()}, " for k in keys)
    return docs.select(*keys, F.col("text").cast("binary").alias("text")).mapInPandas(of, f"{kinds}fp long")


def near_pairs(fps: np.ndarray, ends: np.ndarray, radius: int, words: int = 1 << 15) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (i, j), i < j < ends[i], of fingerprints at most `radius` bits apart."""
    n = len(fps)
    bits = np.unpackbits(fps.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    padded = np.zeros((64, -(-n // 64) * 64), np.uint8)
    padded[:, :n] = bits.T
    planes = np.packbits(padded, axis=1, bitorder="little").view(np.uint64)
    first, last = (np.arange(n) + 1) // 64, (ends - 1) // 64
    spans = np.where(ends > np.arange(n) + 1, last - first + 1, 0)
    stops = np.cumsum(spans)
    start = 0
    while start < n:
        stop = max(start + 1, int(np.searchsorted(stops, (stops[start - 1] if start else 0) + words, "right")))
        probe = np.repeat(np.arange(start, stop), spans[start:stop])
        if len(probe):
            nth = np.arange(len(probe)) - np.repeat(stops[start:stop] - spans[start:stop] - (stops[start - 1] if start else 0), spans[start:stop])
            yield from _compare(planes, fps, ends, probe, first[probe] + nth, radius)
        start = stop


def _compare(planes, fps, ends, probe, word, radius) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    low = np.clip(probe + 1 - word * 64, 0, 63).astype(np.uint64)
    high = np.clip((word + 1) * 64 - ends[probe], 0, 63).astype(np.uint64)
    beyond = ~((ONES << low) & (ONES >> high))  # bits that stand for no partner count as too far
    counters = [np.zeros(len(probe), np.uint64) for _ in range(radius.bit_length())]
    for plane in range(64):
        carry = planes[plane, word] ^ (np.uint64(0) - (fps[probe] >> np.uint64(plane) & np.uint64(1)))
        for c in counters:
            c ^= carry
            carry &= ~c  # was 1 and is 0 now
        beyond |= carry
        if plane % 8 == 7:
            near = beyond != ONES
            if not near.all():
                probe, word, beyond = probe[near], word[near], beyond[near]
                counters = [c[near] for c in counters]
            if not len(probe):
                return
    unit, bit = np.nonzero(np.unpackbits((~beyond).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    yield probe[unit], word[unit] * 64 + bit


def _spanning_links(frames: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """For each fingerprint that has a near one in its group, a link to the smallest it is connected with."""
    for frame in whole_groups(frames, ["bucket", "tiles"], 50_000):
        fps = frame["fp"].to_numpy().view(np.uint64)
        group = np.flatnonzero(np.r_[True, (np.diff(frame["bucket"]) != 0) | (np.diff(frame["tiles"]) != 0)])
        ends = np.repeat(np.r_[group[1:], len(fps)], np.diff(np.r_[group, len(fps)]))
        root = np.arange(len(fps))
        for a, b in near_pairs(fps, ends, radius):
            while (apart := root[a] != root[b]).any():
                a, b = a[apart], b[apart]
                x, y = root[a], root[b]
                np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
                while not np.array_equal(up := root[root], root):
                    root = up
        own = np.flatnonzero(root != np.arange(len(fps)))
        yield pd.DataFrame({"a": frame["fp"].to_numpy()[own], "b": frame["fp"].to_numpy()[root[own]]})


def fingerprint_links(fps: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Links (a, b) between the distinct fingerprints fps(fp) that connect all those within the radius.

    Buckets that hold many fingerprints are cut into tiles and each pair of
    tiles is compared in a group of its own, so no link is lost and no task
    holds a whole bucket.
    """
    if not 0 < radius <= 3:
        raise ValueError("five blocks find all pairs up to 3 bits apart")
    block = [F.shiftrightunsigned("fp", at).bitwiseAND((1 << n) - 1) for at, n in BLOCKS]
    buckets = [
        F.shiftleft(F.lit(k).cast("long"), 26) + F.shiftleft(block[i], 13) + block[j]
        for k, (i, j) in enumerate(combinations(range(len(BLOCKS)), 2))
    ]
    rows = fps.select("fp", F.explode(F.array(*buckets)).alias("bucket"))
    crowded = rows.groupBy("bucket").count().filter("count > 1").withColumn("n", F.ceil(F.col("count") / tile).cast("int"))
    own = F.pmod(F.xxhash64("fp"), F.col("n")).cast("int")
    tiled = (
        rows.join(crowded, "bucket")
        .select("bucket", "fp", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("other"))
        .select("bucket", "fp", (F.least("own", "other") * 100_000 + F.greatest("own", "other")).cast("long").alias("tiles"))
    )
    return (
        tiled.repartition("bucket", "tiles")
        .sortWithinPartitions("bucket", "tiles")
        .mapInPandas(lambda frames: _spanning_links(frames, radius), "a long, b long")
    )


def _least_of_components(found: DataFrame, value: Column, radius: int) -> tuple[DataFrame, DataFrame]:
    """(fp, component) of every fingerprint in found, and (component, least) with each component's smallest value."""
    distinct = checkpointed(found.groupBy("fp").agg(F.min(value).alias("least")))
    component = connected_components(fingerprint_links(distinct.select("fp"), radius))
    of_fp = distinct.join(component.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp")
    )
    return of_fp.select("fp", "component"), of_fp.groupBy("component").agg(F.min("least").alias("least"))


def near_duplicates(docs: DataFrame, width: int = 3, radius: int = RADIUS) -> DataFrame:
    """(doc_id, fp, component_id) of every document.

    Documents belong together if a chain of fingerprints, each at most `radius`
    bits from the next, connects them; component_id is the smallest doc_id of
    the component. Null and wordless texts have fingerprint zero and are linked
    like any other. A null doc_id is never a component's name unless all its
    ids are null. Repeated rows come back as often as they occur.
    """
    found = checkpointed(fingerprints(docs, width))
    of_fp, names = _least_of_components(found, F.col("doc_id"), radius)
    named = of_fp.join(names, "component").select("fp", F.col("least").alias("component_id"))
    return found.join(named, "fp").select("doc_id", "fp", "component_id")


def without_near_duplicates(docs: DataFrame, width: int = 3, radius: int = RADIUS) -> DataFrame:
    """docs with exactly one row of each group of near-duplicates, that of the smallest doc_id.

    Rows without an id come after all others, and a hash of the whole row
    decides between rows that share an id. Of identical rows one stays: they
    are reduced where they are read, before any are brought together.
    """
    rows, places = packed(docs, "doc_id", "text")
    values = [c for column in places.values() for c in (F.isnull(column), column)]
    row_key = F.concat_ws(" ", F.xxhash64(*values), F.xxhash64(F.lit(1), *values))  # 128 bits tell all rows apart
    keyed = rows.withColumn("row_key", row_key)
    found = checkpointed(fingerprints(keyed, width, ("doc_id", "row_key")))
    _, least = _least_of_components(found, F.struct(F.isnull("doc_id").alias("absent"), "doc_id", "row_key"), radius)
    return unpacked(keyed.dropDuplicates(["row_key"]).join(least.select("least.row_key"), "row_key", "left_semi"), places)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document's three-word shingles and the near-duplicate group it belongs to."""
    found = near_duplicates(read(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
