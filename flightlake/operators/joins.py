"""Dimension joins whose broadcast is decided by a size check.

The listings (airports, airlines, countries, aircraft types) keep a fixed
size while ``flights`` grows, so joining them is a map-side hash join with
no shuffle of the fact table. The decision is not taken on faith: Spark knows
the size of the files behind a listing when it is read, and only a listing
under ``max_bytes`` gets the broadcast hint. A larger one is left to the
planner, which picks a shuffled join, with adaptive skew splitting for hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.session import shuffle_partitions

# Bytes of files a listing may be read from and still be broadcast. In memory
# that is a few hundred megabytes at most.
BROADCAST_MAX_BYTES = 32 << 20
# Bytes of source files for one task of costly work on their rows.
PARTITION_BYTES = 8 << 20
# Spark gives sources of unknown size more than this.
UNKNOWN_BYTES = 1 << 60


def source_bytes(df: DataFrame) -> int:
    """Size of all sources that ``df`` is computed from, as Spark's statistics have it."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def sized_partitions(df: DataFrame, each: int = PARTITION_BYTES) -> int:
    """Partitions for costly work on all of ``df``: no fewer than the session's, and more for larger sources."""
    size = source_bytes(df)
    return max(shuffle_partitions(df.sparkSession), -(-size // each) if size < UNKNOWN_BYTES else 1)


def broadcast_checked(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``df`` with a broadcast hint if its sources hold at most ``max_bytes``."""
    return F.broadcast(df) if source_bytes(df) <= max_bytes else df
