"""Intermediate tables in the folder that all machines share, and compressed texts for shuffles."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.llm.words import slices
from flightlake.session import scratch_path

BITMAP_BITS = 1 << 26


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the session's checkpoint folder and read back.

    Later stages then start from files that survive a lost executor, and the
    work above isn't done again for each of them.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def among(docs: DataFrame, some: DataFrame) -> DataFrame:
    """The rows of ``docs`` with an id of ``some``, and a few others; none of them is shuffled.

    The ids are marked in a bitmap of at most 8 MB, which every task gets. One row in
    a hundred of the others passes with 670,000 ids, more with more of them.
    """
    def place(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(BITMAP_BITS)) + 1     # the functions below count from 1

    marked = (some.select(place("id").alias("place")).groupBy(F.bitmap_bucket_number("place").alias("_part"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("_bits")))
    at = F.bitmap_bit_position(place("id")).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (docs.withColumn("_part", F.bitmap_bucket_number(place("id"))).join(F.broadcast(marked), "_part")
            .filter(F.getbit(byte, (at % 8).cast("int")) == 1).select(*docs.columns))


def compressed(text: bytes, codec: pa.Codec) -> bytes:
    return len(text).to_bytes(8) + codec.compress(text, asbytes=True)


def packed(docs: DataFrame) -> DataFrame:
    """``docs`` with the text compressed, for the shuffles that carry it."""
    @F.arrow_udf("binary")
    def pack(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = pa.Codec("zstd", 3)
        for texts in batches:
            yield pa.array([compressed(text, codec) for _, part in slices(texts) for text in part], pa.binary())

    return docs.select("id", pack("text").alias("text"))


def unpacked(text: bytes) -> bytes:
    size = int.from_bytes(text[:8])
    return pa.Codec("zstd").decompress(text[8:], size, asbytes=True) if size else b""
