"""Exact duplicates by merging sorted runs of digests as a tree.

Every document is reduced to a digest of its text without white space. The
documents are dealt into runs. Each run is sorted by digest and keeps one entry
per text: the best document so far and the number of copies. Then groups of
``FAN_IN`` runs are merged, and groups of those, until one run is left. A text
that a third of the corpus repeats thus never meets in one place as rows: a
merge sees at most ``FAN_IN`` entries of it.

Only DataFrame functions are used. Spark sorts each aggregation's input by
digest and merges the equal entries, within tasks first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.llm.storage import stored

FAN_IN = 16
LEVELS = 3
WHITE_SPACE = " \t\n\v\f\r"
TEXT_KEY = ["digest", "check"]


def without_space(text: Column) -> Column:
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, length in code points, and two independent hashes of the text.

    SHA-256 tells texts apart; a 64-bit hash by another function verifies it, so
    a flaw in either alone never merges two texts.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return (docs.select(F.col(id_col).alias("id"), F.length(text).alias("n_chars"),
                        without_space(text).alias("text"))
            .select("id", "n_chars", F.unhex(F.sha2("text", 256)).alias("digest"),
                    F.xxhash64("text").alias("check")))


def merged_runs(entries: DataFrame) -> DataFrame:
    """One row per text: digest, check, ``best`` document and number of ``rows``."""
    best = F.struct((-F.col("n_chars")).alias("less"), "id")
    runs = (entries.withColumn("run", F.pmod(F.xxhash64("id", "n_chars"), F.lit(FAN_IN ** LEVELS)))
            .groupBy(*TEXT_KEY, "run").agg(F.min(best).alias("best"), F.count(F.lit(1)).alias("rows")))
    for _ in range(LEVELS):
        runs = (runs.groupBy(*TEXT_KEY, F.floor(F.col("run") / FAN_IN).alias("run"))
                .agg(F.min("best").alias("best"), F.sum("rows").alias("rows")))
    return runs.drop("run")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal if they are the same without white space; a null is an
    empty text. Of equal texts the longest as written stays, then the one with
    the smallest id. Repeated rows with one id count as rows of the group and are
    all marked as kept if their id is. A null id sorts before any other.
    """
    entries = stored(digests(docs, id_col, text_col), "digests")
    groups = merged_runs(entries)
    return entries.join(groups, TEXT_KEY).select(
        F.col("id").alias(id_col),
        F.col("best.id").alias("keep_id"),
        F.col("rows").alias("group_size"),
        F.col("id").eqNullSafe(F.col("best.id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
