"""From raw documents to packed training sequences.

Each stage takes what the one before kept. All but the last return documents
with their columns unchanged. ``run`` writes the result of every stage as
Parquet below the session's checkpoint folder and goes on from there, so a lost
executor never sets it back by more than a stage.

In every stage a null text counts as empty. A row without ``doc_id`` can be
rejected for its text, but never as a copy, since no decision could name it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.llm import decontaminate, exact_dedup, near_dedup, packing, quality
from flightlake.llm.queries import table
from flightlake.llm.storage import stored

LEAST_QUALITY = 0.5


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that most of their nearest labelled neighbours speak for."""
    voters = quality.train(table(spark, root, "documents"), table(spark, root, "labels"))
    return docs.filter(quality.score(voters, docs.sparkSession)("text") >= LEAST_QUALITY)


def _row() -> Column:
    """What a decision on copies names: an id together with its text, since texts can share an id."""
    return F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("text")))


def _key(row: str) -> Column:
    return F.xxhash64(f"{row}.doc_id", f"{row}.text")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each text that is the same but for white space; one row of each document."""
    found = exact_dedup.exact_duplicates(docs.select(_row().alias("row"), "text"), id_col="row")
    copies = stored(found.filter("row IS NOT NULL").groupBy(_key("row").alias("key"))
                    .agg(F.count(F.lit(1)).alias("times"), F.bool_or("kept").alias("kept"))
                    .filter("times > 1 OR NOT kept").select("key", "kept"), "exact-copies")
    rows = docs.withColumn("key", F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", F.xxhash64("text"))))
    repeated = rows.join(copies.filter("kept"), "key", "left_semi").dropDuplicates(["key"])
    return rows.join(copies, "key", "left_anti").unionByName(repeated.select(rows.columns)).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    found = near_dedup.near_duplicates(docs.select(_row().alias("row"), "text"), id_col="row")
    copies = found.filter("NOT kept AND row IS NOT NULL").select(_key("row").alias("key"))
    rows = docs.withColumn("key", F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", F.xxhash64("text"))))
    return rows.join(copies, "key", "left_anti").select(docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of test items; those that mostly consist of them go."""
    return decontaminate.without_benchmark(docs, table(spark, root, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training sequences of bytes that hold all documents, with the boundaries between them."""
    return packing.pack(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table of one folder."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return docs
