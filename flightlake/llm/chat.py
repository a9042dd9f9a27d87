"""One training example per participant of a dialogue.

A dialogue with several speakers can teach a model each of their parts. For
every participant, the dialogue is rendered with that speaker as the assistant
and all others as named users. The mask covers only what the assistant says.

What people write can't pass for a turn of its own: a backslash goes into every
marker within their words, and ``plain_text`` takes it out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS_PER_PART = 512
CONTEXT_TURNS = 32    # turns of the part before that a later part repeats
SYSTEM = "system"
UNNAMED = "unknown"


def escaped(text: Column) -> Column:
    """``text`` without anything that reads as the begin or end of a marker."""
    return F.regexp_replace(F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|"), r"\|(\\*)>", r"|\\$1>")


def plain_text(text: Column) -> Column:
    """What was given to ``escaped``."""
    return F.regexp_replace(F.regexp_replace(text, r"\|\\(\\*)>", "|$1>"), r"<\\(\\*)\|", "<$1|")


def _heading(turn: Column, speaker: Column) -> Column:
    name = turn["role"]
    return (F.when(name == speaker, F.lit("<|assistant|>\n"))
            .when(name == SYSTEM, F.lit("<|system|>\n"))
            .otherwise(F.concat(F.lit("<|user name="), escaped(name), F.lit("|>\n"))))


def _in_parts(turns: DataFrame, turns_per_part: int, context_turns: int) -> DataFrame:
    """Every turn in its own part, and as ``carried`` in later ones that need it."""
    part = F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(0)).cast("long")
    rows = turns.select(
        "conv_id", part.alias("part"), "turn",
        F.coalesce(F.trim("role"), F.lit(UNNAMED)).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    own = F.struct("part", F.lit(False).alias("carried"))
    following = F.struct((F.col("part") + 1).alias("part"), F.lit(True).alias("carried"))
    last = F.pmod("turn", F.lit(turns_per_part)) >= turns_per_part - context_turns
    placed = rows.select("conv_id", "turn", "role", "text",
                         F.inline(F.when(last, F.array(own, following)).otherwise(F.array(own))))

    parts = rows.select("conv_id", "part").distinct()
    long_ones = (parts.groupBy(F.col("conv_id").alias("long_id")).agg(F.min("part").alias("opening"), F.max("part").alias("end"))
                 .filter("opening < end"))
    later = (parts.join(long_ones, F.col("conv_id").eqNullSafe(F.col("long_id"))).filter("part > opening")
             .select("long_id", "opening", F.col("part").alias("later")))
    system = (rows.filter(F.col("role") == SYSTEM)
              .join(later, F.col("conv_id").eqNullSafe(F.col("long_id")) & (F.col("part") == F.col("opening")))
              .select("conv_id", "turn", "role", "text", F.col("later").alias("part"), F.lit(True).alias("carried")))
    return placed.unionByName(system)


def perspectives(turns: DataFrame, turns_per_part: int = TURNS_PER_PART,
                 context_turns: int = CONTEXT_TURNS) -> DataFrame:
    """Render each dialogue once for each of its participants.

    ``turns`` has conv_id, turn, role (the speaker's name) and text. Result:
    conv_id, part, speaker, n_turns, ``text`` and ``mask``, the [start, end) code
    point ranges of ``text`` to train on, each with its end mark.

    Turns come in the order of their number; equal or missing numbers are
    ordered by role and text, missing ones first. An exact repeat of a turn
    counts once. System turns stay what they are and are nobody's perspective; a
    missing role is a participant named "unknown", a missing text is empty. A
    dialogue of only system turns gives no example.

    A dialogue with turn numbers beyond ``turns_per_part`` continues in further
    parts, each with examples for those who speak in it, so that no single row
    or task has to hold an endless dialogue. A further part begins with the
    system turns of the first one and the last ``context_turns`` turn numbers
    before it; they are counted in ``n_turns`` and never trained on again.
    """
    parts = _in_parts(turns, turns_per_part, context_turns).groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_set(F.struct("turn", "role", "text", "carried"))).alias("turns"))
    speakers = F.array_distinct(F.transform(
        F.filter("turns", lambda t: ~t["carried"] & (t["role"] != SYSTEM)), lambda t: t["role"]))
    rotated = parts.select("conv_id", "part", "turns", F.explode(speakers).alias("speaker"))
    speaker = F.col("speaker")
    pieces = rotated.withColumn("pieces", F.transform("turns", lambda t: F.struct(
        _heading(t, speaker).alias("head"),
        F.concat(escaped(t["text"]), F.lit("<|end|>\n")).alias("body"),
        ((t["role"] == speaker) & ~t["carried"]).alias("trained"))))
    # Where each turn ends in the text: a running sum of the turns' lengths.
    ends = F.aggregate(
        "pieces", F.array(F.lit(0)),
        lambda sums, p: F.concat(sums, F.array(
            F.element_at(sums, -1) + F.length(p["head"]) + F.length(p["body"]))))
    mask = F.filter(
        F.transform("pieces", lambda p, i: F.when(p["trained"], F.struct(
            (F.get(F.col("ends"), i) + F.length(p["head"])).alias("start"),
            F.get(F.col("ends"), i + 1).alias("end")))),
        lambda span: span.isNotNull())
    return pieces.withColumn("ends", ends).select(
        "conv_id", "part", "speaker", F.size("turns").alias("n_turns"),
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "").alias("text"),
        mask.alias("mask"))
