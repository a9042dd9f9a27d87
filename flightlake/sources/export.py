"""Export report results as headed CSV, one folder per report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _csv_ready(df: DataFrame) -> DataFrame:
    """Timestamps as UTC ISO text and arrays as JSON, so every column fits CSV."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.TimestampType):
            c = F.date_format(F.to_utc_timestamp(c, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
        elif isinstance(field.dataType, (T.ArrayType, T.StructType, T.MapType)):
            c = F.to_json(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """One report as headed CSV files in its own, new folder (an existing one is an error).

    Values keep their edge spaces (Spark's CSV writer trims them by default,
    and listing names carry meaningful ones).
    """
    (_csv_ready(df).write.mode("errorifexists").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read back an exported report (all columns as text)."""
    return spark.read.option("header", True).csv(path)
