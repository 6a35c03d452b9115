"""Chat training text from every speaker's point of view.

A dialogue is rendered once for each of its speakers: that speaker's turns are
the assistant's, and the only ones a model is trained on; all others speak as
named users.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from givesnap.llm.tables import read

ASSISTANT = "<|assistant|>\n"
END = "<|end|>\n"


def _plain(text: Column) -> Column:
    """A text in which no marker can begin."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def _head(role: Column, shared: list[str]) -> Column:
    """How a turn opens for everyone but the one who says it."""
    return (
        F.when(role.isNull(), F.lit("<|user|>\n"))
        .when(role.isin(shared), F.concat(F.lit("<|"), _plain(role), F.lit("|>\n")))
        .otherwise(F.concat(F.lit("<|user name="), _plain(role), F.lit("|>\n")))
    )


def _mask(said: str, speaker: Column) -> Column:
    """Where the speaker's turns lie in the text of their own view.

    `at` counts characters as if nobody were the assistant. Each earlier turn of
    the speaker shifts that by the difference between the two ways to open it.
    """

    def place(turn: Column, earlier: Column) -> Column:
        opened = F.lit(len(ASSISTANT))
        start = turn["at"] + opened + earlier * (opened - F.length(turn["head"]))
        return F.struct(start.cast("int").alias("start"), (start + F.length(turn["body"])).cast("int").alias("stop"))

    return F.transform(F.filter(said, lambda turn: turn["role"] == speaker), place)


def rotate_speakers(turns: DataFrame, shared: tuple[str, ...] = ("system",), span: int | None = None) -> DataFrame:
    """The dialogues of turns(conv_id, turn, role, text) as each speaker's training text.

    Returns one row per dialogue and speaker: conv_id, speaker, from_turn (its
    smallest turn number), turns, text and mask: the [start, stop) character
    ranges of text that the speaker says, end marker included. Roles in `shared`
    keep their name in every view and have none of their own. A turn without a
    role is an unnamed user's, a null text is empty, and markers inside a text
    are spaced apart. Turns without a number come last; turns of one number go
    by role and rendered text, and repeated rows repeat. A conversation in which nobody is
    named has no view and gives no row. Turns without a conv_id belong to no
    common dialogue: each stands alone, together with its exact copies.

    A dialogue is one text and so has to fit into a task. With `span`, it is
    instead cut into pieces of that many turn numbers, each rendered for those
    who speak in it.
    """
    role, text = F.col("role").cast("string"), F.col("text").cast("string")
    lines = turns.select(
        "conv_id",
        "turn",
        role.alias("role"),
        _head(role, list(shared)).alias("head"),
        F.concat(_plain(text), F.lit(END)).alias("body"),
        F.when(F.col("conv_id").isNull(), F.xxhash64("turn", role, text)).alias("alone"),
        (F.floor(F.col("turn") / span) if span else F.lit(0)).alias("part"),
    )
    dialogue = ["conv_id", "alone", "part"]
    before = Window.partitionBy(*dialogue).orderBy(F.col("turn").asc_nulls_last(), "role", "body").rowsBetween(Window.unboundedPreceding, -1)
    at = F.coalesce(F.sum(F.length("head") + F.length("body")).over(before), F.lit(0))
    dialogues = (
        lines.withColumn("at", at)
        .groupBy(*dialogue)
        .agg(F.min("turn").alias("from_turn"), F.sort_array(F.collect_list(F.struct("at", "role", "head", "body"))).alias("said"))
    )
    named = F.array_distinct(F.filter("said.role", lambda r: r.isNotNull() & ~r.isin(list(shared))))
    speaker = F.col("speaker")
    opened = F.transform(
        "said", lambda turn: F.concat(F.when(turn["role"] == speaker, F.lit(ASSISTANT)).otherwise(turn["head"]), turn["body"])
    )
    return dialogues.withColumn("speaker", F.explode(named)).select(
        "conv_id",
        "speaker",
        "from_turn",
        F.size("said").alias("turns"),
        F.array_join(opened, "").alias("text"),
        _mask("said", speaker).alias("mask"),
    )


def speaker_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as the training text of each of its speakers."""
    return rotate_speakers(read(spark, data_dir, "conversations"))
