"""Dialogues rendered once from every speaker's point of view.

In a speaker's view their own turns are the assistant's and are trained on;
everyone else is a user with a name. System turns stay as they are and are no
speaker's view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNNAMED = "unknown"


def speaker_views(turns: DataFrame, part_turns: int | None = None) -> DataFrame:
    """Render ``turns`` (conv_id, turn, role, text); one row per conversation,
    part and speaker in the conversation.

    ``text`` is the whole rendering and ``trained`` lists the character spans
    (start, end exclusive) of the speaker's own words with their end mark.
    ``messages`` holds the same turns as role, name, content and train. In
    ``text`` a ``<|`` that someone said has a space inside.

    A dialogue is one part, unless ``part_turns`` is given: then turn numbers are
    cut into parts of that many, for dialogues too long to be held by a task.
    Every speaker has a view of every part, also where they are silent, and
    each part begins with the system turns of the parts before it.

    Turns are ordered by number, then role and text; those without a number
    come first, in part 0. A row delivered several times counts once. A null
    role speaks as ``unknown``, a null text says nothing. Rows without conv_id
    form one conversation. Other columns are ignored.
    """
    part = F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(0)) if part_turns else F.lit(0)
    said = F.struct(
        "turn",
        F.coalesce("role", F.lit(UNNAMED)).alias("speaker"),
        F.coalesce("text", F.lit("")).alias("content"),
    )
    rows = (
        turns.select("conv_id", "turn", "role", "text")
        .distinct()
        .select("conv_id", part.cast("long").alias("part"), said.alias("said"))
    )
    system = F.col("said.speaker") == "system"
    parts = rows.select(F.col("conv_id").alias("conv"), F.col("part").alias("into")).distinct()
    same = F.col("conv_id").eqNullSafe(F.col("conv"))
    into = F.col("into").alias("part")
    speakers = rows.where(~system).select("conv_id", "said.speaker").distinct()
    present = speakers.join(parts, same).select("conv_id", into, "speaker")
    carried = rows.where(system).join(parts, same & (F.col("into") > F.col("part"))).select("conv_id", into, "said")
    # Only names and system turns meet all parts; the texts stay in their own.
    views = (
        rows.unionByName(carried)
        .unionByName(present, allowMissingColumns=True)
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list("said")).alias("said"), F.collect_list("speaker").alias("speakers"))
        .select("conv_id", "part", "said", F.explode("speakers").alias("speaker"))
    )

    def message(t):
        own = t["speaker"] == F.col("speaker")
        system = t["speaker"] == "system"
        return F.struct(
            F.when(own, "assistant").when(system, "system").otherwise("user").alias("role"),
            F.when(~own & ~system, t["speaker"]).alias("name"),
            t["content"].alias("content"),
            own.alias("train"),
        )

    def plain(words):
        """What speakers say or are called must not look like a mark."""
        return F.replace(words, F.lit("<|"), F.lit("< |"))

    def head(m):
        name = F.coalesce(F.concat(F.lit(" name="), plain(m["name"])), F.lit(""))
        return F.concat(F.lit("<|"), m["role"], name, F.lit("|>\n"))

    def body(m):
        return F.concat(plain(m["content"]), F.lit("<|end|>\n"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:long,end:long>>").alias("spans"))

    def advance(state, m):
        begin = state["at"] + F.length(head(m))
        end = begin + F.length(body(m))
        span = F.struct(begin.alias("start"), (end - 1).alias("end"))
        spans = F.when(m["train"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    views = views.withColumn("messages", F.transform("said", message))
    return views.select(
        "conv_id",
        "part",
        "speaker",
        F.array_join(F.transform("messages", lambda m: F.concat(head(m), body(m))), "").alias("text"),
        F.aggregate("messages", start, advance)["spans"].alias("trained"),
        "messages",
    )
