"""Which fetches came late, from the first arrival of each."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlake import schemas

LATE_FETCHES = schemas.struct(
    ("snapshot_ts", schemas.TS), ("arrived_at", schemas.TS), ("rows", schemas.L),
    ("newer_landed", schemas.TS), ("late_minutes", schemas.D))


def late_fetches(arrivals: DataFrame) -> DataFrame:
    """Fetches that a newer one preceded; ``arrivals`` has snapshot_ts, arrival and rows.

    The window is over one row per fetch, a few dozen a day. ``newer_landed`` is
    the newest fetch that was there before, ``late_minutes`` how far ahead it was.
    """
    earlier = Window.orderBy("arrival").rowsBetween(Window.unboundedPreceding, -1)
    minutes = (F.unix_micros("newer_landed") - F.unix_micros("snapshot_ts")) / 6.0e7
    return (arrivals.withColumn("newer_landed", F.max("snapshot_ts").over(earlier))
            .filter(F.col("newer_landed") > F.col("snapshot_ts"))
            .select("snapshot_ts", F.col("arrival.time").alias("arrived_at"), "rows", "newer_landed",
                    minutes.alias("late_minutes")))
