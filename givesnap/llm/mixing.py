"""Mix sources to target weights, measured in words.

Documents of a source get hash-random keys. Ranges of the key order are summed
first, so each document's running total inside its source is the sum of the
earlier ranges plus the running sum in its own range: no task sorts a whole
source. A source whose budget is above its size repeats in full epochs, and the
last epoch is cut at the exact word where the budget ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from givesnap.llm.tables import WORD, hash_key, key_range, packed, range_bits, read, unpacked
from givesnap.session import checkpointed

WEIGHTS = (5, 2, 1)


def word_count(text: Column) -> Column:
    """Words of a text; none in a null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_budget(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Shares of total by weight, none above `most` times its size.

    What a capped source can't take goes to the others by weight, until no
    source is above its cap.
    """
    targets = [0.0] * len(sizes)
    free = set(range(len(sizes)))
    while free and total > 0:
        unit = total / sum(weights[i] for i in free)
        full = {i for i in free if unit * weights[i] >= most * sizes[i]}
        for i in full or free:
            targets[i] = float(most * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        total -= sum(targets[i] for i in full)
        free -= full
    return targets


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    most_epochs: int = 3,
    seed: int = 17,
    range_rows: int = 500_000,
    range_mb: int = 16,
) -> DataFrame:
    """Every document with how much of it a weighted mix of the sources takes.

    docs needs doc_id, text and source. Sources in code-point order, null last,
    get the weights in turn, repeating. The mix is as large as all documents
    together. Adds size (words), source_size, target (the source's words in the
    mix), taken (words of this document, repeats counted), epochs (whole copies
    taken) and part (words of one more, cut copy). Documents without words are
    taken 0 times. Equal rows count as often as they occur. Columns of docs with
    the added names are replaced. The same rows always give the same mix.

    Each source is cut into key ranges so that all documents together would
    have at most about range_rows rows and range_mb of text in each, and every
    range can go to a task of its own. The driver holds one total per source.
    """
    own = ["size", "source_size", "target", "taken", "epochs", "part"]
    kept = [c for c in docs.columns if c.lower() not in own]
    rows = docs.select(
        F.struct(*kept).alias("row"),
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("of"),
        hash_key(F.lit(seed), F.col("doc_id"), F.col("text")).alias("key"),
        word_count(F.col("text")).alias("size"),
    )
    n_bytes = F.coalesce(F.octet_length(F.col("row.text")), F.lit(0)).cast("long")
    sizes = checkpointed(rows.select("of", "key", "size", n_bytes.alias("bytes")))
    totals = sorted(
        (tuple(r) for r in sizes.groupBy("of").agg(F.sum("size"), F.count("*"), F.sum("bytes")).collect()), key=lambda r: (r[0] == "", r[0])
    )
    words = [r[1] for r in totals]
    targets = share_budget(words, [weights[i % len(weights)] for i in range(len(words))], sum(words), most_epochs)
    budgets = docs.sparkSession.createDataFrame(
        [
            (of, size, t, *(divmod(round(t), size) if size else (0, 0)))
            for (of, size, *_), t in zip(totals, targets, strict=True)
        ],
        "of string, source_size long, target double, full long, rest long",
    )
    bits = max(range_bits(sum(r[2] for r in totals), range_rows), range_bits(sum(r[3] for r in totals), range_mb * 2**20))
    earlier = Window.partitionBy("of").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        sizes.groupBy("of", key_range(F.col("key"), bits).alias("range"))
        .agg(F.sum("size").alias("words"))
        .select("of", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
        .join(budgets, "of")
        .repartition("of", "range")  # else the documents would be dealt by source alone, as these few rows are
    )
    in_range = Window.partitionBy("of", "range").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("before") + F.coalesce(F.sum("size").over(in_range), F.lit(0))
    return (
        rows.withColumn("range", key_range(F.col("key"), bits))
        .join(ranges, ["of", "range"])
        .withColumn("part", F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - before)))
        .select(
            *(F.col("row")[c].alias(c) for c in kept),
            "size",
            "source_size",
            "target",
            (F.col("full") * F.col("size") + F.col("part")).alias("taken"),
            F.when(F.col("size") > 0, F.col("full")).otherwise(0).alias("epochs"),
            "part",
        )
    )


def first_words(text: Column, n: Column) -> Column:
    """A text up to the end of its n-th word, white space as it was."""
    ends = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    return F.array_join(F.slice(ends, F.lit(1), n.cast("int")), "")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, the last copy cut where the budget ends."""
    rows, places = packed(docs, "doc_id", "text", "source")
    mix = mix_sources(rows)
    copies = F.col("epochs") + (F.col("part") > 0).cast("int")
    cut = (F.col("copy") > F.col("epochs")) & (F.col("part") < F.col("size"))
    text = F.when(cut, first_words(F.col("text"), F.col("part"))).otherwise(F.col("text"))
    taken = mix.filter(copies > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), copies.cast("int"))))
    return unpacked(taken.withColumn("text", text), places)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a 5 : 2 : 1 mix of the sources takes."""
    mix = mix_sources(read(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")
