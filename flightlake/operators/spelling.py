"""Nearest known spelling of a name, through an index of deletions.

Two texts that are at most two edits apart become equal when at most two
characters are deleted from each. So both sides are joined on what is left after
deletions, and only those pairs are measured. Unknown spellings are never compared
with every name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2


def plain_spelling(text: str) -> Column:
    """Lower case, without white space at either end."""
    return F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))


def _one_less(text: Column) -> Column:
    """``text`` without one of its characters, for each of them."""
    size = F.length(text)
    return F.when(size > 0, F.transform(F.sequence(F.lit(1), size), lambda i: F.concat(
        F.substring(text, 1, i - 1), F.substring(text, i + 1, size)))).otherwise(F.array().cast("array<string>"))


def deletions(text: str) -> Column:
    """Everything that is left of ``text`` after at most two deletions."""
    one = _one_less(F.col(text))
    return F.array_distinct(F.concat(F.array(text), one, F.flatten(F.transform(one, _one_less))))


def spelling_suggestions(unknown: DataFrame, names: DataFrame) -> DataFrame:
    """Per ``country`` text in ``unknown``, the name with the fewest edits, if there is one within two.

    ``names`` has country and alpha2. Texts longer than any name by more than that can't
    be near one, and are left out before deletions are made.
    """
    standard = names.select(F.col("country").alias("suggestion"), "alpha2", plain_spelling("country").alias("name"))
    longest = standard.select(F.max(F.length("name"))).scalar()
    spelled = (unknown.select("country", plain_spelling("country").alias("spelling"))
               .filter(F.length("spelling") <= longest + MOST_EDITS))
    pairs = (spelled.withColumn("rest", F.explode(deletions("spelling")))
             .join(standard.withColumn("rest", F.explode(deletions("name"))), "rest")
             .select("country", "spelling", "suggestion", "alpha2", "name").distinct())
    edits = F.levenshtein("spelling", "name").alias("edits")
    return (pairs.select("country", F.struct(edits, "suggestion", "alpha2").alias("near"))
            .filter(F.col("near.edits") <= MOST_EDITS).groupBy("country").agg(F.min("near").alias("near"))
            .select("country", "near.suggestion", "near.alpha2", "near.edits"))
