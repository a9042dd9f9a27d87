"""Links between texts that share most of their word n-grams.

The join is exact. A text is the set of its distinct four-word shingles. The
hash range is cut into parts, one more than two linked sets can differ in
tokens, so at least one part is the same in both: the content of each part is a
key. Sets with a key in common are then compared group by group (``set_links``),
through a matrix of tokens and groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.llm.set_links import linked_sets, shared_keys
from flightlake.llm.storage import among, compressed, stored, unpacked
from flightlake.llm.words import SPACED_BYTES, Words, mix, slices, split_words, word_slices

SHINGLE = 4
SIMILARITY = 0.85
FACTORS = mix(np.arange(101, 109, dtype=np.uint64)) | np.uint64(1)
SPARE_PARTS = 16   # one part in so many may stay empty


def token_sets(words: Words) -> list[np.ndarray]:
    """Per row, the hashes of its distinct shingles in order; all words as one if there are fewer than four."""
    found = []
    runs = np.zeros(max(0, len(words.hash) - SHINGLE + 1), np.uint64)
    for i in range(SHINGLE):
        runs += words.hash[i:i + len(runs)] * FACTORS[i]
    runs = mix(runs)
    for first, last in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if last - first >= SHINGLE:
            found.append(np.unique(runs[first:last - SHINGLE + 1]))
        else:
            own = words.hash[first:last] * FACTORS[SHINGLE:SHINGLE + last - first]
            found.append(mix(own.sum(dtype=np.uint64, keepdims=True)) if len(own) else own)
    return found


@lru_cache(maxsize=1 << 16)
def partitions(size: int, share: Fraction) -> tuple[tuple[int, int], ...]:
    """How a set of ``size`` tokens is cut: number of parts and how many of them may be empty.

    Sizes are in classes, each cut alike. A set is also cut like a class of larger
    sets if one of those can be linked with it.
    """
    first, found = 1, []
    while first * share <= size:     # else no set of this class is linked with it
        last = int(first / share ** 2) + 1     # the next class starts here
        differing = int((1 - share) / (1 + share) * 2 * (last - 1))
        if last > size and differing:     # without a difference only equal sets are linked
            found.append((differing + 1 + differing // SPARE_PARTS, differing // SPARE_PARTS))
        first = last
    return tuple(found)


def part_keys(tokens: np.ndarray, share: Fraction) -> np.ndarray:
    """Keys of a set, one of which every set linked with it has too, unless it is equal.

    Equal parts without tokens would prove nothing. So the set is dealt into
    parts in another way as well, until few enough are empty.
    """
    keys = []
    for parts, spare in partitions(len(tokens), share):
        for deal in count():
            values = tokens if not deal else np.sort(mix(tokens + FACTORS[:1] * np.uint64(deal)))
            part = ((values >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            label = part[first] * FACTORS[1] + (np.array([parts, deal], np.uint64) * FACTORS[2:4]).sum(dtype=np.uint64)
            keys.append(mix(np.add.reduceat(values * FACTORS[4], first) ^ mix(label)))
            if len(first) >= parts - spare:
                break
    return np.concatenate([np.zeros(0, np.uint64), *keys])


def _digest(tokens: np.ndarray) -> int | None:
    return xxhash.xxh3_64_intdigest(tokens.tobytes()) - (1 << 63) if len(tokens) else None


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                    pa.array(np.concatenate([np.zeros(0, np.uint64), *values]).view(np.int64)))


def shingle_digests(docs: DataFrame, kind: str) -> DataFrame:
    """Per row of ``docs`` (id, text): the number of its shingles and a digest of their set, null without any."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch.column("text"), SPACED_BYTES):
                sets = token_sets(words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(words.rows.start, len(words.rows)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([_digest(s) for s in sets], pa.int64())], ["id", "size", "digest"])

    return docs.mapInArrow(describe, f"id {kind}, size long, digest long")


def keyed_sets(docs: DataFrame, share: Fraction) -> DataFrame:
    """Per row of ``docs`` (text) with keys: the digest of its set, as id, and the keys."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch.column("text"), SPACED_BYTES):
                sets = token_sets(words)
                yield pa.RecordBatch.from_arrays([pa.array([_digest(s) for s in sets], pa.int64()),
                                                  _lists([part_keys(s, share) for s in sets])], ["id", "keys"])

    return docs.select("text").mapInArrow(describe, "id long, keys array<long>")


def packed_sets(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (text): the digest of its set, as id, its number of shingles, and the text compressed.

    A compressed text takes a fraction of the bytes of its shingles' hashes.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", 3)
        for batch in batches:
            for rows, texts in slices(batch.column("text")):
                sets = token_sets(split_words(rows, texts, SPACED_BYTES))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_digest(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([compressed(text, codec) for text in texts], pa.binary())], ["id", "total", "tokens"])

    return docs.select("text").mapInArrow(describe, "id long, total long, tokens binary")


def read_tokens(texts: pa.ChunkedArray) -> pa.Array:
    """The hashes of the shingles of each compressed text."""
    whole = pa.array([unpacked(text.as_py()) for text in texts], pa.binary())
    return _lists([tokens for words in word_slices(whole, SPACED_BYTES) for tokens in token_sets(words)])


def linked_texts(docs: DataFrame, similarity: float = SIMILARITY,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_shingles`` and ``component_id``.

    Texts are linked if their sets of shingles have at least ``similarity`` of
    their union in common; a component is what chains of links join, named by its
    smallest id. Words are what stands between white space, A to Z in lower case. A
    null or a text without words has no shingles and is its own component. Repeated
    rows with one id share its component. Rows without an id can be placed in a
    component, but never name or link one.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    share = Fraction(similarity).limit_denominator(1000)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = stored(shingle_digests(source, kind), "shingle-digests")
    distinct = stored(found.filter("digest IS NOT NULL").groupBy("digest").agg(F.min("id").alias("id")), "distinct-sets")
    shared = stored(shared_keys(keyed_sets(source.filter("id IS NOT NULL"), share)), "shared-keys")
    involved = distinct.join(shared.select(F.col("id").alias("digest")).distinct(), "digest").select("id")
    involved = stored(involved, "involved-texts")
    sets = packed_sets(among(source, involved)).join(shared.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
    least = linked_sets(shared, stored(sets, "shingle-sets"), similarity, read_tokens=read_tokens).select(F.col("id").alias("digest"), "least")
    classes = distinct.join(least, "digest", "left").withColumn("class", F.coalesce("least", "digest"))
    components = classes.select("digest", "class").join(
        classes.groupBy("class").agg(F.min("id").alias("component_id")), "class").drop("class")
    return (found.join(components, "digest", "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id")))
