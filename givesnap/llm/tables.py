"""Helpers the operators share: reading tables, hash keys and whole groups from sorted batches."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from givesnap.session import table_path

#: ASCII white space ends a word; every other character belongs to one.
WORD = r"[^\x20\x09-\x0D]+"


#: Rows that go to Python at a time; texts are long, and every core holds a batch.
TEXT_BATCH = 1000


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table `name` under data_dir.

    Long texts are the rule here, so rows then go to Python in small batches.
    """
    small_batches(spark)
    return spark.read.parquet(table_path(data_dir, name))


def small_batches(spark: SparkSession) -> None:
    """Send TEXT_BATCH rows at a time to Python where the session has Spark's default of 10,000."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(key) == "10000":
        spark.conf.set(key, str(TEXT_BATCH))


def hash_key(*columns: Column) -> Column:
    """A 63-bit key, spread evenly, that depends on the given columns alone."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 1)


def range_bits(total: float, per_range: float) -> int:
    """How many leading bits of a hash key cut `total` into ranges of about per_range."""
    return min(40, max(0, math.ceil(math.log2(max(total, 1) / per_range))))


def key_range(key: Column, bits: int) -> Column:
    """The range of a 63-bit key among 2**bits equal ranges."""
    return F.shiftright(key, 63 - bits) if bits else F.lit(0).cast("long")


def whole_groups(frames: Iterator[pd.DataFrame], keys: list[str], rows: int) -> Iterator[pd.DataFrame]:
    """Regroup frames that are sorted by `keys` so that each holds whole groups only.

    A frame has about `rows` rows, or one group where that is larger.
    """
    held: list[pd.DataFrame] = []
    n = 0
    for frame in frames:
        if frame.empty:
            continue
        held.append(frame)
        n += len(frame)
        if n < rows:
            continue
        frame = pd.concat(held, ignore_index=True)
        same = np.ones(len(frame), bool)
        for k in keys:
            v = frame[k].to_numpy()
            same &= v == v[-1]
        cut = int(np.argmax(same))  # the last group may go on in the next frame
        if cut:
            yield frame.iloc[:cut].reset_index(drop=True)
        held, n = [frame.iloc[cut:]], len(frame) - cut
    if n:
        yield pd.concat(held, ignore_index=True)


def packed(docs: DataFrame, *needed: str) -> tuple[DataFrame, dict[str, Column]]:
    """docs with only the needed columns and one struct of all others, and where each column now stands.

    An operator can then add columns of any name without touching the caller's.
    """
    others = [c for c in docs.columns if c not in needed]
    places = {c: F.col(c) if c in needed else F.col("others")[c] for c in docs.columns}
    return docs.select(*needed, *([F.struct(*others).alias("others")] if others else [])), places


def unpacked(rows: DataFrame, places: dict[str, Column]) -> DataFrame:
    """The caller's columns again, as `packed` found them."""
    return rows.select(*(column.alias(name) for name, column in places.items()))


def text_slices(batches: Iterator[pa.RecordBatch], column: str, size: int) -> Iterator[pa.RecordBatch]:
    """The rows of the batches, about `size` bytes of text at a time, or one text where that is longer."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = done = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, done + size, "right")))
            yield batch.slice(start, stop - start)
            start, done = stop, int(ends[stop - 1])
