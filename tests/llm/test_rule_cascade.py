"""The rule cascade on made-up texts: measures, verdicts and the order of rules."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

from pyspark.sql import functions as F

from givesnap.llm import rule_cascade as R


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    again = {j for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    earlier, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in earlier
            earlier.add(line)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
    return len(words), sum(map(len, words)), symbols, dup, len(again), failed


def made_up():
    rng = random.Random(3)
    words = ["a", "b", "été", " ", "\x1f", "<b>", "50%", "日本語", "c|d"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", "\n", " \n", "\t"]) for _ in range(rng.randrange(120))) for _ in range(200)]
    return [*texts, None, "", "\n \n", "one two three", "same line\nsame line\nsame line", "x " * 300_000, *texts[:3]]


def test_measures_and_base_limits(spark):
    docs = spark.createDataFrame([(t, "own") for t in made_up()], "text string, kept string")
    rows = docs.select("*", R.verdict(F.col("text"), R.RULES).alias("v")).collect()
    assert len(rows) == len(made_up())
    for r in rows:
        assert tuple(r["v"])[:6] == counted(r["text"]) and r["kept"] == "own"
        assert r["v"]["kept"] == (r["v"]["rejected_by"] is None)
        assert r["v"]["base_failed"] == (r["v"]["rejected_by"] == "base")


def prose(seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeinorst", k=rng.randrange(2, 9))) for _ in range(80)) + "."


def test_each_rule_rejects_what_it_names():
    text = prose(1)
    lines = text.replace(" ", "\n", 30)
    poor = {
        "words too short or long": " ".join(w * 6 for w in text.split()),
        "symbols": text.replace(" ", " # ", 20),
        "repeated lines": "\n".join([prose(2), prose(3), *["read more"] * 3]),
        "shouting": text.upper(),
        "words without letters": text + " 12.5" * 2 + " " + " ".join(map(str, range(40))),
        "list items": "- " + text.replace(" ", "\n- ", 79),
        "cut lines": lines.replace("\n", "...\n"),
        "insults": text + " What a Moron!",
    }
    by_name = {r.name: r for r in R.RULES}
    assert set(poor) == set(by_name)
    assert not any(r.rejects(R.measured(text)) for r in R.RULES)
    for name, made in poor.items():
        assert by_name[name].rejects(R.measured(made)), name


def test_order_follows_rejections_per_second():
    # Rule 0 rejects 6 texts in 6 s, rule 1 the same 6 and one more in 1 s, rule 2 two others in 1 s, rule 3 none.
    patterns = Counter({0b0011: 6, 0b0010: 1, 0b0100: 2, 0: 50})
    assert R.profitable_order(patterns, [6.0, 1.0, 1.0, 0.5]) == [1, 2, 3, 0]


def test_sample_finds_the_profitable_rule_and_order_never_changes_a_verdict(spark):
    slow = R.Rule("slow", lambda m: time.sleep(0.002) or b"x" in m.raw)
    quick = R.Rule("quick", lambda m: b"y" in m.raw)
    never = R.Rule("never", lambda m: False)
    texts = spark.createDataFrame([(prose(i) + " " + "xy"[i % 2] * (i % 3 > 0),) for i in range(90)], "text string")
    order = R.ordered_rules(texts, (never, slow, quick))
    assert order[0].name == "quick" and order[1].name == "slow"
    kept = lambda rules: [r[0] for r in texts.select(R.verdict(F.col("text"), rules)["kept"]).collect()]
    assert kept(order) == kept((never, slow, quick)) and len(set(kept(order))) == 2
    assert [r.name for r in R.ordered_rules(texts.limit(0), (never,))] == ["never"]
