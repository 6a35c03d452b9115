"""Rearrange texts so that a model learns to fill in their middle.

A text is cut at two random places between words. The parts are then told apart
by tags and written as prefix, suffix, middle, or as suffix, prefix, middle, so
that the middle comes last. Whole batches of texts are cut and rejoined with
Arrow's own functions: the words of all texts lie in one array, beside the number
of the text that each came from.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from givesnap.llm.tables import WORD, read, text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Per cent of texts to rearrange, and per cent of those that begin with the suffix.
RATE, SUFFIX_FIRST = 50, 80
SEED = 42
#: Bytes of text that are cut at a time.
TEXT_BYTES = 1 << 22
RESULT = T.StructType(
    [T.StructField(name, T.LongType()) for name in ("n", "prefix_chars", "middle_chars")] + [T.StructField("output", T.StringType())]
)


def units(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """(units, text of each): each word with the white space before it, and white space that ends a text."""
    # The byte 255 never occurs in UTF-8, so it can mark where words end.
    marked = pc.replace_substring_regex(texts, pattern=f"({WORD})", replacement=b"\\1\xff")
    parts = pc.split_pattern(marked, b"\xff")
    found, text = pc.list_flatten(parts), pc.list_parent_indices(parts)
    real = pc.greater(pc.binary_length(found), 0)
    return found.filter(real), text.filter(real).to_numpy()


def rearranged(texts: pa.Array, first: np.ndarray, second: np.ndarray, form: pa.Array) -> pa.StructArray:
    """Cut each text after first and second units, counted modulo one more than it has, and join it in its form."""
    texts = texts.fill_null("").cast(pa.large_binary())
    found, text = units(texts)
    n = np.bincount(text, minlength=len(texts))
    place = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
    low, high = np.sort([first % (n + 1), second % (n + 1)], axis=0)
    role = (place >= low[text]).astype(np.int8) + (place >= high[text])

    nothing = pa.scalar(b"", pa.large_binary())

    def part(r: int) -> pa.Array:
        ends = np.cumsum(np.bincount(text[role == r], minlength=len(texts)))
        return pc.binary_join(pa.LargeListArray.from_arrays(np.r_[0, ends], found.filter(pa.array(role == r))), nothing)

    prefix, middle, suffix = (part(r) for r in range(3))
    tag = lambda name: pa.scalar(name.encode(), pa.large_binary())
    joined = lambda *parts: pc.binary_join_element_wise(*parts, nothing)
    psm = joined(tag(PREFIX), prefix, tag(SUFFIX), suffix, tag(MIDDLE), middle)
    spm = joined(tag(SUFFIX), suffix, tag(PREFIX), prefix, tag(MIDDLE), middle)
    plain = pc.equal(form, "plain")
    output = pc.if_else(plain, texts, pc.if_else(pc.equal(form, "psm"), psm, spm))
    chars = lambda a: pc.if_else(plain, None, pc.utf8_length(a.cast(pa.large_string())).cast(pa.int64()))
    return pa.StructArray.from_arrays(
        [pa.array(n, pa.int64()), chars(prefix), chars(middle), output.cast(pa.string())],
        ["n", "prefix_chars", "middle_chars", "output"],
    )


@F.arrow_udf(RESULT)
def _rearranged(texts: pa.Array, first: pa.Array, second: pa.Array, form: pa.Array) -> pa.Array:
    rows = pa.record_batch([texts, first, second, form], ["text", "first", "second", "form"])
    parts = list(text_slices([rows], "text", TEXT_BYTES)) or [rows]
    return pa.concat_arrays([rearranged(p["text"], p["first"].to_numpy(), p["second"].to_numpy(), p["form"]) for p in parts])


def form(text: Column, key: Column, rate: int = RATE, suffix_first: int = SUFFIX_FIRST, seed: int = SEED) -> Column:
    """plain, psm or spm: how the text of this key is to be written.

    Null and empty texts, and texts that hold a tag already, stay plain.
    """
    free = ~reduce(Column.__or__, (text.contains(t) for t in (PREFIX, SUFFIX, MIDDLE)))
    chosen = (text != "") & free & (_draw(key, seed, 2) % 100 < rate)
    return F.when(chosen, F.when(_draw(key, seed, 3) % 100 < suffix_first, "spm").otherwise("psm")).otherwise("plain")


def _draw(key: Column, seed: int, i: int) -> Column:
    """The i-th random number, from 0 to 2**32 - 1, that belongs to the key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")


def infilled(text: Column, form: Column, key: Column, seed: int = SEED) -> Column:
    """The text written in its form: a struct of n (its units), prefix_chars, middle_chars and output.

    The key and seed alone decide where a text of a given length is cut, so
    repeated rows give equal results. A null text is an empty one; a null key
    counts as an empty one. The counts of characters are null for plain texts.
    """
    return _rearranged(text, _draw(key, seed, 0), _draw(key, seed, 1), form)


def restored(output: Column, form: Column) -> Column:
    """The text that was written as `output` in this form."""
    parts = F.split(output, "<[PSM]>")
    order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}  # where prefix, middle and suffix stand
    joined = {name: F.concat(*(F.get(parts, F.lit(i)) for i in places)) for name, places in order.items()}
    return F.when(form == "plain", output).when(form == "psm", joined["psm"]).otherwise(joined["spm"])


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document was rearranged, with checksums of the result and of the text rebuilt from it."""
    text, key = F.col("text"), F.col("doc_id")
    docs = read(spark, data_dir, "documents").select("doc_id", "text", form(text, key).alias("form"))
    done = docs.select("doc_id", "form", infilled(text, F.col("form"), key).alias("done"))
    return done.select(
        "doc_id",
        "done.n",
        "form",
        "done.prefix_chars",
        "done.middle_chars",
        F.sha2("done.output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("done.output"), F.col("form")), 256).alias("restored_sha256"),
    )
