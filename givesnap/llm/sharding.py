"""Cut a corpus into shards of equal bytes by a histogram sort.

The sort key is a hash of the row. Rounds of exact byte counts below candidate
key boundaries narrow down each splitter; then the rows move once, to the
shard and key range they belong to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from givesnap.llm.tables import hash_key, key_range, range_bits, read
from givesnap.session import checkpointed

KEY_BITS = 63
FIRST_BITS, MORE_BITS = 12, 8


def find_splitters(keys: DataFrame, shards: int, tolerance: float) -> list[int]:
    """Keys that cut the rows of keys(key, size) into `shards` runs of near-equal size.

    Each round counts, over all partitions, the exact bytes in the cells that
    a splitter may still lie in. A splitter is settled when a cell boundary is
    within `tolerance` of a shard's size from its target, or when its cell is a
    single key. The driver sees at most 2**8 counts per open splitter.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    targets = {i: total * i / shards for i in range(1, shards)} if total else {}
    slack = tolerance * total / shards
    settled: dict[int, int] = {}
    open_cells = {0: (0, list(targets))}  # prefix: bytes below it, splitters inside
    bits = 0
    while open_cells and targets:
        shift = max(KEY_BITS - bits - (MORE_BITS if bits else FIRST_BITS), 0)
        inside = F.lit(True) if not bits else F.shiftright("key", KEY_BITS - bits).isin(list(open_cells))
        counts = (
            keys.filter(inside).groupBy(F.shiftright("key", shift).alias("cell")).agg(F.sum("size").alias("size")).collect()
        )
        width = KEY_BITS - shift - bits
        cells: dict[int, list[tuple[int, int]]] = {}
        for cell, size in sorted(map(tuple, counts)):
            cells.setdefault(cell >> width, []).append((cell, size))
        narrower: dict[int, tuple[int, list[int]]] = {}
        for prefix, (below, splitters) in open_cells.items():
            for cell, size in cells.get(prefix, []):
                for i in [i for i in splitters if below <= targets[i] < below + size]:
                    low, high = targets[i] - below, below + size - targets[i]
                    if min(low, high) <= slack or shift == 0:
                        settled[i] = (cell if low <= high else cell + 1) << shift
                    else:
                        narrower.setdefault(cell, (below, []))[1].append(i)
                below += size
        open_cells, bits = narrower, KEY_BITS - shift
    return [settled[i] for i in sorted(settled)]


def shard_by_bytes(
    docs: DataFrame, identity: list[str], weight: Column, shards: int = 40, tolerance: float = 0.001, range_mb: int = 64
) -> DataFrame:
    """Every row of docs with `shard` (from 0) and `slot` (its gapless place in the shard, from 0).

    weight: a row's bytes, above 0. identity: the columns that tell rows apart;
    nulls in them are values like any other. Shards differ by about `tolerance`
    of their size plus one row. Rows equal in every identity column share one
    key and so one shard; they take neighbouring slots. No rows give no rows.
    Columns of docs named shard or slot are replaced.

    Inside a shard, rows are numbered by key range of about range_mb, each
    range in a task of its own, so that no task holds a whole shard.
    """
    keyed = docs.select(F.struct("*").alias("row"), hash_key(*identity).alias("key"), weight.cast("long").alias("size"))
    keys = checkpointed(keyed.select("key", "size"))
    splitters = find_splitters(keys, shards, tolerance)
    bits = range_bits(keys.agg(F.sum("size")).first()[0] or 0, range_mb * 2**20)
    shard = sum(((F.col("key") >= s).cast("int") for s in splitters), F.lit(0))
    place = [shard.alias("shard"), key_range(F.col("key"), bits).alias("range")]

    earlier = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        keys.select(*place)
        .groupBy("shard", "range")
        .count()
        .select("shard", "range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    )
    by_key = Window.partitionBy("shard", "range").orderBy("key")
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")]
    return (
        keyed.select("row", "key", *place)
        .join(ranges, ["shard", "range"])
        .withColumn("slot", F.col("before") + F.row_number().over(by_key) - 1)
        .select(*kept, "shard", F.col("slot").cast("long").alias("slot"))
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all documents into 40 shards of near-equal bytes and list each one's place and checksum."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    placed = shard_by_bytes(read(spark, data_dir, "documents"), ["doc_id", "text"], size)
    return placed.select(
        "doc_id",
        size.alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
