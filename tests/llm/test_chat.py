"""Speaker views of small dialogues; all turns are made up for the test."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from givesnap.llm.chat import rotate_speakers

SCHEMA = "conv_id long, turn long, role string, text string, speaker string"


def views(spark, rows, **how):
    return rotate_speakers(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), **how).collect()


def expected(rows):
    """Every view written turn by turn, for rows with a conversation."""
    dialogues = defaultdict(list)
    for conv, *turn in rows:
        dialogues[conv].append(turn)
    found = Counter()
    for conv, said in dialogues.items():
        said = [(turn, role, (text or "").replace("<|", "< |") + "<|end|>\n") for turn, role, text in said]
        said.sort(key=lambda t: (t[0] is None, t[0] or 0, t[1] is not None, t[1] or "", t[2]))
        for speaker in {role for _, role, _ in said} - {None, "system"}:
            view, mask = "", []
            for _, role, line in said:
                name = {None: "user", "system": "system", speaker: "assistant"}.get(role, f"user name={role}")
                view += f"<|{name}|>\n"
                start = len(view)
                view += line
                if role == speaker:
                    mask.append((start, len(view)))
            found[conv, speaker, len(said), view, tuple(mask)] += 1
    return found


def test_each_speaker_is_the_assistant_once(spark):
    rows = [(1, 0, "system", "Be kind"), (1, 2, "bo", "Hé <|end|>"), (1, 1, "al", "Hi"), (1, 3, None, None), (1, 4, "al", "Bye")]
    got = {r["speaker"]: r for r in views(spark, rows)}
    assert set(got) == {"al", "bo"}
    al = got["al"]
    assert al["text"] == (
        "<|system|>\nBe kind<|end|>\n<|assistant|>\nHi<|end|>\n<|user name=bo|>\nHé < |end|><|end|>\n"
        "<|user|>\n<|end|>\n<|assistant|>\nBye<|end|>\n"
    )
    assert [al["text"][a:b] for a, b in al["mask"]] == ["Hi<|end|>\n", "Bye<|end|>\n"]
    assert [got["bo"]["text"][a:b] for a, b in got["bo"]["mask"]] == ["Hé < |end|><|end|>\n"]


def test_views_equal_those_written_turn_by_turn(spark):
    pick = random.Random(5)
    roles, texts = ["a", "bob", "系统", "system", None], ["", None, "hi", "<|x", "😀 long " * 500]
    rows = [(pick.randrange(6), pick.choice([None, *range(9)]), pick.choice(roles), pick.choice(texts)) for _ in range(300)]
    rows += [(9, i, "ab"[i % 2], f"t{i}") for i in range(200)]  # one long dialogue
    rows += [(10, 5, "c", f"r{i % 9}") for i in range(90)]  # one turn number, with repeated rows
    got = views(spark, rows)
    assert Counter((r["conv_id"], r["speaker"], r["turns"], r["text"], tuple(map(tuple, r["mask"]))) for r in got) == expected(rows)
    assert len([r for r in got if r["conv_id"] == 9]) == 2


def test_long_dialogues_can_be_cut(spark):
    rows = [(1, i, "ab"[i % 2], f"t{i}") for i in range(150)]
    got = sorted((r for r in views(spark, rows, span=64) if r["speaker"] == "a"), key=lambda r: r["from_turn"])
    assert [(r["from_turn"], r["turns"]) for r in got] == [(0, 64), (64, 64), (128, 22)]
    said = "".join(r["text"] for r in got)
    assert [x.split("<|end|>")[0] for x in said.split("|>\nt")[1:]] == [str(i) for i in range(150)]


def test_turns_without_a_conversation_stand_alone(spark):
    rows = [(None, None, "d", "no number"), (None, 1, "d", "one"), (None, 1, "e", "two"), (4, 1, None, "nobody"), (5, 0, "system", "alone")]
    got = views(spark, rows)
    assert sorted((r["conv_id"], r["speaker"], r["turns"], r["text"]) for r in got) == [
        (None, "d", 1, "<|assistant|>\nno number<|end|>\n"),
        (None, "d", 1, "<|assistant|>\none<|end|>\n"),
        (None, "e", 1, "<|assistant|>\ntwo<|end|>\n"),
    ]
    assert views(spark, []) == []
