"""Render conversations once from the point of view of each participant.

In every rendering one speaker is the assistant, whose turns are to be learnt,
and all others are users known by name.  System turns stay what they are.
Long conversations are rendered in parts of a fixed number of turns, so no
conversation has to fit into one task; each part begins with the system turns
that came before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _markup(role: str, name: Column | None, text: Column) -> Column:
    head = F.lit(f"<|im_start|>{role}")
    if name is not None:
        head = F.concat(head, F.lit(" name="), name)
    return F.concat(head, F.lit("\n"), text, F.lit("<|im_end|>\n"))


def _offsets(voices: DataFrame, system: str) -> DataFrame:
    """For every part and participant, where the part begins in the participant's rendering of the conversation."""
    # Lengths follow from counts: a turn's markup depends only on who speaks and who is the assistant.
    marks = {role: len(f"<|im_start|>{role}\n<|im_end|>\n") for role in ("system", "assistant", "user name=")}
    as_user = marks["user name="] + F.length("speaker")
    heard = F.col("chars") + F.col("own") * F.when(F.col("speaker") == system, marks["system"]).otherwise(as_user)
    sizes = voices.groupBy("conversation", "part").agg(F.sum(heard).alias("size"))
    participants = voices.where(F.col("speaker") != system).select("conversation", "speaker").distinct()
    size = F.col("size") + F.coalesce("own", F.lit(0)) * (marks["assistant"] - as_user)
    earlier = Window.partitionBy("conversation", "speaker").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return (
        sizes.join(participants, "conversation")
        .join(voices.drop("chars"), ["conversation", "part", "speaker"], "left")
        .select("conversation", "part", "speaker", F.coalesce(F.sum(size).over(earlier), F.lit(0)).alias("offset"))
    )


def _earlier_system_turns(said: DataFrame, voices: DataFrame, system: str) -> DataFrame:
    """For every part but the first, the system turns of all parts before it."""
    parts = voices.groupBy("conversation").agg(F.collect_set("part").alias("parts")).where(F.size("parts") > 1)
    parts = parts.select("conversation", F.explode("parts").alias("part"))
    turns = said.where(F.col("turn.speaker") == system).withColumnRenamed("part", "_from")
    return (
        turns.join(parts, "conversation")
        .where("_from < part")
        .groupBy("conversation", "part")
        .agg(F.sort_array(F.collect_list("turn")).alias("_head"))
    )


def rotate(
    turns: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
    system: str = "system",
    part_turns: int = 128,
) -> DataFrame:
    """One row per conversation, participant and part.

    Columns: the conversation's id, ``speaker`` (the assistant of this
    rendering), ``part``, ``turns``, ``text`` and ``learnt``, the stretches of
    ``text`` (``start``, ``length``, in characters) that the assistant says,
    end marks included.  The first ``repeated`` characters of ``text`` are
    system turns of earlier parts, which ``turns`` does not count; what follows
    them stands at ``offset`` in the rendering of the whole conversation.

    A part covers ``part_turns`` turn numbers.  A null speaker is called
    ``unknown``, a null text is empty, a null turn number counts as 0.  Turns
    of one number are put in order of speaker and text; exact repeats stay.
    A conversation with nothing but system turns has no participant and gives
    no row.  White space and angle brackets in names become underscores.
    """
    name = F.regexp_replace(F.coalesce(speaker_col, F.lit("unknown")), r"[\s<>]", "_")
    number = F.coalesce(F.col(turn_col).cast("long"), F.lit(0))
    said = turns.select(
        F.struct(F.col(conversation_col).alias("id")).alias("conversation"),  # in a struct, nulls join
        F.floor(number / part_turns).alias("part"),
        F.struct(number.alias("number"), name.alias("speaker"), F.coalesce(text_col, F.lit("")).alias("text")).alias("turn"),
    )
    parts = said.groupBy("conversation", "part").agg(F.sort_array(F.collect_list("turn")).alias("said"))
    voices = said.groupBy("conversation", "part", F.col("turn.speaker").alias("speaker")).agg(
        F.count("*").alias("own"), F.sum(F.length("turn.text")).alias("chars")
    )
    both = parts.join(_offsets(voices, system), ["conversation", "part"]).join(
        _earlier_system_turns(said, voices, system), ["conversation", "part"], "left"
    )
    none = F.slice("said", 1, 0)
    both = both.withColumn("_head", F.coalesce("_head", none)).withColumn("said", F.concat("_head", "said"))

    def render(turn: Column) -> Column:
        text = turn["text"]
        return (
            F.when(turn["speaker"] == system, _markup("system", None, text))
            .when(turn["speaker"] == F.col("speaker"), _markup("assistant", None, text))
            .otherwise(_markup("user", turn["speaker"], text))
        )

    opening = len("<|im_start|>assistant\n")
    # The turns' ends in the text, then the stretches between an assistant's opening and its end.
    ends = F.aggregate(
        "_rendered",
        F.array(F.lit(0)),
        lambda ends, text: F.concat(ends, F.array(F.element_at(ends, -1) + F.length(text))),
    )
    learnt = F.filter(
        F.transform(
            "said",
            lambda turn, i: F.when(
                turn["speaker"] == F.col("speaker"),
                F.struct(
                    (F.get("_ends", i) + opening).alias("start"),
                    (F.get("_ends", i + 1) - F.get("_ends", i) - opening - 1).alias("length"),
                ),
            ),
        ),
        lambda stretch: stretch.isNotNull(),
    )
    return (
        both.withColumn("_rendered", F.transform("said", render))
        .withColumn("_ends", ends)
        .select(
            F.col("conversation.id").alias(conversation_col),
            "speaker",
            "part",
            (F.size("said") - F.size("_head")).alias("turns"),
            F.array_join("_rendered", "").alias("text"),
            learnt.alias("learnt"),
            F.get("_ends", F.size("_head")).alias("repeated"),
            "offset",
        )
    )
