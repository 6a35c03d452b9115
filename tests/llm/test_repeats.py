"""Repeated passages against a brute-force count of all 200-byte strings."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from givesnap.llm import repeats


def brute_force(texts):
    raws = [(t or "").encode() for t in texts]
    seen = Counter(r[i : i + 200] for r in raws for i in range(len(r) - 199))
    out = []
    for r in raws:
        gone = bytearray(len(r))
        for i in range(len(r) - 199):
            if seen[r[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        runs = len([x for x in bytes(gone).split(b"\0") if x])
        out.append((bytes(b for b, g in zip(r, gone) if not g), sum(gone), runs))
    return out


def made_up(seed):
    rng = random.Random(seed)
    text = lambda n: "".join(rng.choices("abcdé \n", k=n))
    shared = [text(n) for n in (150, 199, 201, 260, 900)]
    rows = [None, "", "short", "z" * 1000, "ab" * 300, text(199)]
    for _ in range(60):
        rows.append("".join(rng.choice([text(rng.randrange(300)), rng.choice(shared), shared[3][rng.randrange(40) :]]) for _ in range(5)))
    return rows + rows[-5:] + [rows[-1]] * 3 + [text(700_000) + shared[4]]


@pytest.mark.parametrize("crowd", [20_000, 5, 0])
def test_equals_brute_force(spark, crowd):
    texts = made_up(crowd)
    docs = spark.createDataFrame([(i if i != 8 else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    got = {r["doc_id"]: r["kept"] for r in repeats.without_repeats(docs, crowd=crowd).collect()}
    for i, (left, removed, runs) in enumerate(brute_force(texts)):
        found = got[i if i != 8 else None]
        assert (found["n_removed"], found["n_spans"], bytes(found["bytes"]) == left) == (removed, runs, True), i


def test_texts_stay_readable(spark):
    passage = "é" * 150
    docs = spark.createDataFrame([(1, "a" + passage + "b", "s"), (2, "c" + passage, "s"), (3, "own", "s"), (4, None, "s"), (5, "x" * 400, "s")], "doc_id long, text string, source string")
    got = {r["doc_id"]: r["text"] for r in repeats.deduplicated_texts(docs).collect()}
    assert got == {1: "ab", 2: "c", 3: "own", 4: None}
    assert repeats.deduplicated_texts(docs.limit(0)).count() == 0
