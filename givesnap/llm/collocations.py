"""Find phrases whose words occur together far more often than by chance.

Every word starts a window of up to five words, which ends with its piece of
text. Sorted, the windows that begin with the same words lie next to each other,
so one ordered stream holds the count of every phrase: tasks read it range by
range, and what a range's edge cuts through is added up afterwards.

The counts of frequent phrases then stand in two streams, one in the order of
first parts and one in the order of last parts, and sorted merge joins run both
beside the phrases to score them and to find phrases that only occur within
longer ones. A phrase is never more frequent than its parts, so the counts of
frequent phrases are all that scoring needs.
"""

from __future__ import annotations

import os.path
from bisect import bisect_left
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from givesnap.llm.tables import read, text_slices
from givesnap.session import checkpointed

#: Words in the longest phrase, occurrences that make a phrase frequent, phrases reported per language.
LONGEST, LEAST, BEST = 5, 100, 2000
#: Word totals of up to so many languages are sent to every task.
FEW_LANGUAGES = 10_000
#: What a byte does: 0 belongs to a word, 1 parts words, 2 ends a piece of text.
KIND = np.zeros(256, np.uint8)
KIND[list(b" \t")] = 1
KIND[list(b".,;:!?\n\v\f\r")] = 2
#: Bytes of text that a task cuts into windows at a time, and windows it counts at a time.
TEXT_BYTES, COUNTED = 1 << 22, 400_000
#: Bytes of text behind the windows of one range; the sample that finds the ranges' bounds has as many.
RANGE_BYTES = 1 << 23
#: Leading bytes of a window that decide its range.
LEAD = 40


def word_windows(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """(windows, text of each): the words from each word on, lower-cased and each followed by a space."""
    low = pc.ascii_lower(texts.fill_null("")).cast(pa.large_binary())
    offsets = np.frombuffer(low.buffers()[1], np.int64)[low.offset : low.offset + len(low) + 1]
    raw = np.frombuffer(low.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    kind = KIND[raw]
    letter = kind == 0
    begins = letter & np.r_[True, ~letter[:-1]][: len(raw)]
    first = offsets[:-1][offsets[:-1] < len(raw)]
    begins[first] = letter[first]
    start = np.flatnonzero(begins)
    if not len(start):
        return pa.array([], pa.binary()), start
    text = np.searchsorted(offsets, start, "right") - 1
    piece = text + np.cumsum(kind == 2)[start]

    word = np.cumsum(begins)[letter] - 1
    line = np.full(len(word) + len(start), 32, np.uint8)
    line[np.arange(len(word)) + word] = raw[letter]
    edge = np.r_[0, np.cumsum(np.bincount(word) + 1)]

    turn = np.r_[0, np.flatnonzero(np.diff(piece)) + 1, len(start)]
    stop = np.minimum(np.arange(len(start)) + LONGEST, np.repeat(turn[1:], np.diff(turn)))
    size = edge[stop] - edge[:-1]
    end = np.cumsum(size)
    taken = line[np.arange(end[-1]) + np.repeat(edge[:-1] - end + size, size)]
    buffers = [None, pa.py_buffer(np.r_[0, end].astype(np.int32)), pa.py_buffer(taken)]
    return pa.Array.from_buffers(pa.binary(), len(start), buffers), text


def leads(windows: pa.Array) -> np.ndarray:
    """The first LEAD bytes of each window."""
    if not len(windows):
        return np.empty(0, f"S{LEAD}")
    offsets = np.frombuffer(windows.buffers()[1], np.int32)[windows.offset : windows.offset + len(windows) + 1]
    raw = np.frombuffer(windows.buffers()[2], np.uint8)
    at = offsets[:-1, None] + np.arange(LEAD, dtype=np.int32)
    found = np.where(at < offsets[1:, None], raw[np.minimum(at, len(raw) - 1)], 0).astype(np.uint8)
    return found.view(f"S{LEAD}").ravel()


def range_bounds(docs: DataFrame, range_bytes: int) -> np.ndarray:
    """Where to part the sorted windows of docs so that each range stands for about range_bytes of text.

    The bounds come from a sample of about as many bytes. They only decide which
    task counts a window, never a result.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = int(total // range_bytes)
    if not count:
        return np.empty(0, f"S{LEAD}")

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", TEXT_BYTES):
            lead = leads(word_windows(batch["text"])[0])[::50]
            yield pa.record_batch({"lead": pa.array(lead.tolist(), pa.binary())})

    sample = docs.select("text").sample(min(1.0, range_bytes / total), seed=1).mapInArrow(sampled, "lead binary")
    found = np.sort(np.array([bytes(r["lead"]) for r in sample.collect()], f"S{LEAD}"))
    return np.unique(found[np.arange(1, count + 1) * len(found) // (count + 1)]) if len(found) else found


def counted_prefixes(windows: list[bytes], counts: np.ndarray, least: int) -> dict[bytes, int]:
    """Occurrences of the phrases that start these sorted windows.

    Holds every phrase with `least` occurrences or more, and those that start
    the first or last window, as they may go on in the neighbouring windows.
    """
    total = np.r_[0, np.cumsum(counts)]
    # A phrase with `least` occurrences spans two neighbours of these marks, so only they are compared.
    marks = np.searchsorted(total, np.arange(0, total[-1], max(1, least // 2)), "right") - 1
    shared = {windows[0], windows[-1]} | {os.path.commonprefix([windows[a], windows[b]]) for a, b in pairwise(marks)}
    phrases = {b""} | {s[: i + 1] for s in shared for i, byte in enumerate(s) if byte == 32}
    found = {}
    for phrase in phrases:
        low, high = bisect_left(windows, phrase), bisect_left(windows, phrase + b"\xff")
        n = int(total[high] - total[low])
        if n >= least or low == 0 or high == len(windows):
            found[phrase] = n
    return found


def phrase_counts(docs: DataFrame, least: int = LEAST, range_bytes: int = RANGE_BYTES, counted: int = COUNTED) -> DataFrame:
    """lang, phrase and n: all phrases of up to LONGEST words with `least` occurrences (2 or more) in a language.

    Words stand in lower case (A-Z) with a space after each. The empty phrase
    has the number of all words. Texts without a language are `und`.
    """
    bounds = range_bounds(docs, range_bytes)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", TEXT_BYTES):
            phrase, text = word_windows(batch["text"])
            table = pa.table({"lang": batch["lang"].take(pa.array(text)), "phrase": phrase})
            table = table.group_by(["lang", "phrase"], use_threads=False).aggregate([([], "count_all")])
            for part in table.combine_chunks().to_batches():
                piece = np.searchsorted(bounds, leads(part["phrase"]), "right").astype(np.int32)
                yield pa.record_batch([part["lang"], part["phrase"], part["count_all"], pa.array(piece)], ["lang", "phrase", "n", "piece"])

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in gathered(batches, counted):
            for lang in table["lang"].unique():
                own = table.filter(pc.equal(table["lang"], lang))
                found = counted_prefixes(own["phrase"].to_pylist(), own["n"].to_numpy(), least)
                yield pa.record_batch(
                    {"lang": pa.array([lang.as_py()] * len(found), pa.string()), "phrase": [p.decode() for p in found], "n": list(found.values())}
                )

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    return (
        texts.mapInArrow(windows, "lang string, phrase binary, n long, piece int")
        .repartitionById(len(bounds) + 1, "piece")
        .sortWithinPartitions("phrase")
        .mapInArrow(counts, "lang string, phrase string, n long")
        .groupBy("lang", "phrase")
        .agg(F.sum("n").alias("n"))
        .filter((F.col("n") >= least) | (F.col("phrase") == ""))
    )


def gathered(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The batches joined into tables of at least `rows` rows; the last may have fewer."""
    held, n = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            n += batch.num_rows
        if n >= rows:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if held:
        yield pa.Table.from_batches(held)


def score(a: Column, n: Column, left: Column, right: Column) -> Column:
    """1000 * a * n / (left * right), rounded down; exact for all counts below 10**17."""
    wide = lambda c: c.cast("decimal(18,0)")
    top, bottom = wide(a) * wide(n) * F.lit(1000).cast("decimal(4,0)"), wide(left) * wide(right)
    return F.call_function("div", top, bottom)


def collocations(docs: DataFrame, least: int = LEAST, best: int = BEST, **sizes: int) -> DataFrame:
    """The `best` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    A phrase of 2 to LONGEST words with a >= least occurrences is cut in two
    where that gives the lowest score 1000 * a * n / (l * r); n counts all words
    of the language, l and r the occurrences of the two parts. Phrases that
    occur only within a longer phrase are left out. Ties go to the more frequent
    phrase, then to the first in byte order. Null and empty texts hold no words;
    no other columns than lang and text are read. **sizes go to phrase_counts.
    """
    counts = checkpointed(phrase_counts(docs, least, **sizes).withColumn("phrase", F.rtrim("phrase")))
    words = F.split("phrase", " ")
    length = F.size(words)
    joined = lambda start, n: F.array_join(F.slice(words, start, n), " ")

    phrases = counts.filter(length > 1)
    within = (  # a phrase that always occurs within a longer one does so within one longer by a word
        counts.filter(length > 2)
        .select("lang", F.explode(F.array(joined(F.lit(1), length - 1), joined(F.lit(2), length - 1))).alias("phrase"), "n")
        .groupBy("lang", "phrase")
        .agg(F.max("n").alias("longer"))
    )
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), length - 1)).alias("k")).select(
        "*", joined(F.lit(1), F.col("k")).alias("first"), joined(F.col("k") + 1, length).alias("last")
    )
    firsts = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    lasts = counts.select("lang", F.col("phrase").alias("last"), F.col("n").alias("r"))
    totals = counts.filter(F.col("phrase") == "").select("lang", "n")
    if totals.count() <= FEW_LANGUAGES:  # else most phrases of a common language would meet in one task
        totals = F.broadcast(totals)
    scored = (
        cuts.join(firsts.hint("merge"), ["lang", "first"])
        .join(lasts.hint("merge"), ["lang", "last"])
        .join(totals, "lang")
        .select("lang", "phrase", "a", "n", F.struct(score(F.col("a"), F.col("n"), F.col("l"), F.col("r")).alias("score"), "k", "l", "r").alias("cut"))
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min("cut").alias("cut"))
    )
    kept = scored.join(within.hint("merge"), ["lang", "phrase"], "left").filter(F.col("longer").isNull() | (F.col("longer") < F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (
        kept.withColumn("rank", F.row_number().over(order).cast("long"))
        .filter(F.col("rank") <= best)
        .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of every language in the documents."""
    return collocations(read(spark, data_dir, "documents"))
