"""Chat formatting from every participant's perspective.

A dialogue of several speakers gives one training text per participant: that speaker's turns
are the assistant's and count for the loss, everyone else's are those of named users. All of
it is DataFrame code.

A turn is written as ``<|assistant|>``, ``<|user:NAME|>`` or ``<|system|>``, a line break, the
text, ``<|end|>`` and a line break; ``<|`` inside texts and names is written ``< |``.

Long dialogues come in parts of ``TURNS_PER_PART`` turn numbers, so no task holds all turns of
one. Every participant of the dialogue gets every part, also those where they are silent, and a
part starts with the narrators' turns of earlier parts, which set its scene.

Defined cases: null texts are empty turns; turns without a speaker are from the user
``unknown``, who is never the assistant; turns without a number form a part of their own
(null), which all narrators' turns open, and those of narrators in it open the other parts; a row without a conversation is a dialogue of one turn; rows repeated in full count
once; turns with one number are ordered by speaker and text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS_PER_PART = 512
# Speakers that set the scene: shown as they are, and nobody's perspective.
NARRATORS = ("system",)


def _plain(text: Column) -> Column:
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def perspectives(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role", text_col: str = "text",
                 narrators: tuple[str, ...] = NARRATORS) -> DataFrame:
    """``conversation``, ``part``, ``assistant`` (the participant), ``text``, ``n_turns`` and
    ``loss``: character spans (start, end) of the assistant's words and end marks."""
    conv, turn, speaker, text = (F.col(c) for c in (conv_col, turn_col, speaker_col, text_col))
    alone = F.when(conv.isNull(), F.xxhash64(turn, speaker, text))
    narrates = speaker.isin(*narrators)
    said = F.struct(
        F.coalesce(turn.cast("bigint"), F.lit(0).cast("bigint")).alias("turn"), F.coalesce(speaker, F.lit("")).alias("speaker"),
        speaker.isNull().alias("unnamed"), F.concat(F.lit("\n"), _plain(text), F.lit("<|end|>\n")).alias("said"))
    rows = turns.select(conv.alias("conversation"), alone.alias("alone"), F.floor(turn / TURNS_PER_PART).alias("part"), said.alias("own"),
                        F.when(~narrates, speaker).alias("name"), F.when(narrates, said).alias("scene"))
    # Dialogues of several parts: who takes part and what narrators say, for each part. These few
    # rows join the turns in one grouping, so the texts are shuffled once.
    shared = rows.groupBy("conversation", "alone").agg(
        F.collect_set(F.struct("part")).alias("parts"), F.collect_set("name").alias("cast"),
        F.collect_set(F.when(F.col("scene").isNotNull(), F.struct("part", "scene"))).alias("scenes")).where(F.size("parts") > 1)
    per_part = shared.select("conversation", "alone", F.explode("parts.part").alias("part"), "cast", "scenes")
    groups = rows.select("conversation", "alone", "part", "own").unionByName(per_part, allowMissingColumns=True).groupBy("conversation", "alone", "part").agg(
        F.array_sort(F.collect_set("own")).alias("turns"), F.first("cast", ignorenulls=True).alias("cast"), F.first("scenes", ignorenulls=True).alias("scenes"))
    part = F.col("part")
    before = F.filter("scenes", lambda s: ~s["part"].eqNullSafe(part) & (part.isNull() | s["part"].isNull() | (s["part"] < part)))
    opening = F.transform(F.array_sort(before), lambda s: s["scene"])
    present = F.array_distinct(F.transform(F.filter("turns", lambda t: ~t["unnamed"] & ~t["speaker"].isin(*narrators)), lambda t: t["speaker"]))
    groups = groups.select("conversation", "part", F.when(F.col("scenes").isNull(), F.col("turns")).otherwise(F.concat(opening, "turns")).alias("turns"),
                           F.coalesce("cast", present).alias("cast"))
    views = groups.select("conversation", "part", "turns", F.explode("cast").alias("assistant"))

    own = lambda t: ~t["unnamed"] & (t["speaker"] == F.col("assistant"))
    tag = lambda t: (F.when(own(t), F.lit("<|assistant|>"))
                     .when(~t["unnamed"] & t["speaker"].isin(*narrators), F.concat(F.lit("<|"), t["speaker"], F.lit("|>")))
                     .otherwise(F.concat(F.lit("<|user:"), F.when(t["unnamed"], F.lit("unknown")).otherwise(_plain(t["speaker"])), F.lit("|>"))))
    pieces = F.transform("turns", lambda t: F.struct(tag(t).alias("tag"), t["said"].alias("said"), own(t).alias("own")))
    shown = views.select("conversation", "part", "assistant", pieces.alias("pieces"))
    # The loss covers what follows the tag and its line break, up to the end mark.
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("loss"))

    def step(done, piece):
        begin = done["at"] + F.length(piece["tag"]) + 1
        end = done["at"] + F.length(piece["tag"]) + F.length(piece["said"])
        span = F.array(F.named_struct(F.lit("start"), begin, F.lit("end"), end - 1))
        return F.named_struct(F.lit("at"), end, F.lit("loss"), F.when(piece["own"], F.concat(done["loss"], span)).otherwise(done["loss"]))

    return shown.select(
        "conversation", "part", "assistant", F.array_join(F.transform("pieces", lambda p: F.concat(p["tag"], p["said"])), "").alias("text"),
        F.size("pieces").alias("n_turns"), F.aggregate("pieces", start, step, lambda done: done["loss"]).alias("loss"))
