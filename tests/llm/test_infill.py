"""Rearranged texts against a plain rewriting of each, on made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from givesnap.llm import infill

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def one_by_one(key, text):
    text = text or ""
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    low, high = sorted(x % (len(tokens) + 1) for x in h[:2])
    if not text or any(t in text for t in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text, text
    prefix, middle, suffix = ("".join(tokens[a:b]) for a, b in ((0, low), (low, high), (high, None)))
    spm = h[3] % 100 < 80
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(tokens), "spm" if spm else "psm", len(prefix), len(middle), output, text


def test_equals_rewriting_one_by_one(spark):
    rng = random.Random(5)
    parts = ["a", "été", " ", "\x1f", "\x00", " ", "\n", "\t ", "\r\n", "<", "P>", "<S", "<M><", "word", "日本"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(400)]
    texts += [None, "", " ", "x", "has <P> inside", "<S>", "<M>", "long " * 2_000_000, "w" * 3_000_000]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, texts[3])] * 2 + [(None, "no key here"), (None, None)]
    # `form` and `done` are columns of the caller's own, and stay as they are.
    docs = spark.createDataFrame([(*r, "own", 7) for r in rows], "doc_id long, text string, form string, done int")
    form = infill.form(F.col("text"), F.col("doc_id"))
    found = docs.select("*", form.alias("kind"), infill.infilled(F.col("text"), form, F.col("doc_id")).alias("r"))
    back = infill.restored(F.col("r.output"), F.col("kind"))
    got = found.select("doc_id", "text", "form", "done", F.struct("r.n", "kind", "r.prefix_chars", "r.middle_chars", "r.output", back.alias("text")).alias("r"))
    rows = got.collect()
    assert len(rows) == len(texts) + 4
    for r in rows:
        assert (r["form"], r["done"]) == ("own", 7)
        assert tuple(r["r"]) == one_by_one(r["doc_id"], r["text"]), r["doc_id"]
    assert {r["r"]["kind"] for r in rows} == {"plain", "psm", "spm"}


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    form = infill.form(F.col("text"), F.col("doc_id"))
    assert docs.select(infill.infilled(F.col("text"), form, F.col("doc_id"))).collect() == []
