"""Read the feed tables with their declared schemas.

Each table is one Parquet dataset named ``<name>.parquet`` below a root
folder. Reading with a declared schema keeps the scan free of inference and
lets Catalyst push filters and column pruning into the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from flightlake import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One feed table below ``root``, read with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


FEED_FORMATS = ("parquet", "json", "csv")


def read_feed(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Landed feed files of table ``name`` at ``path`` in Parquet, JSON lines or headed CSV.

    The declared schema is always applied, so no format infers types. JSON
    and CSV timestamps are read as ISO-8601 text with an offset; CSV reads
    an empty field as NULL, so ``''`` codes do not survive a CSV landing.
    Malformed rows fail the read instead of being dropped silently.
    """
    if fmt not in FEED_FORMATS:
        raise ValueError(f"unknown feed format {fmt!r}; use one of {FEED_FORMATS}")
    reader = spark.read.schema(schemas.TABLES[name])
    if fmt == "json":
        return reader.option("mode", "FAILFAST").json(path)
    if fmt == "csv":
        return reader.option("header", True).option("mode", "FAILFAST").csv(path)
    return reader.parquet(path)


@dataclass(frozen=True)
class Tables:
    """Lazy handles on every feed table below one root folder."""

    spark: SparkSession
    root: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def register_views(self) -> None:
        """Expose every table as a temporary view under its own name."""
        for name in schemas.TABLES:
            read_table(self.spark, self.root, name).createOrReplaceTempView(name)


def load_tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)
