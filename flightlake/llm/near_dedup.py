"""Near-duplicate documents by consistent weighted sampling.

A document is the set of its five-word shingles, each weighted by how often it
occurs in the document and by how rare its words are in the corpus. Improved
consistent weighted sampling draws shingles so that two documents draw the same
one about as often as their weighted sets overlap. Each occurrence of a shingle
takes part in one of ``BANDS * ROWS`` draws, picked by its hash, so one that is
repeated often weighs in many; a draw that nothing fell into borrows the result
of another. Documents that agree on all draws of a band are compared by their
exact weighted Jaccard similarity. Chains of similar documents form a class.

Equal texts are one document in all of this and join its class at the end. All
documents of a band that no chain joins yet are compared, group by group
(``set_links``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.llm.set_links import linked_sets, shared_keys
from flightlake.llm.storage import packed, stored, unpacked
from flightlake.llm.words import Words, mix, word_slices

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 25, 5
WORD_BUCKETS = 1 << 16   # words are counted by hash, so the table of weights never grows
WEIGHT_STEPS = 64        # precision of a weight
WEIGHT_MASK = (1 << 12) - 1
FACTORS = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(48)).astype(np.int64)


def word_weights(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Inverse document frequency of every word bucket, counted over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(WORD_BUCKETS, np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for words in word_slices(batch.column(0)):
                row = np.repeat(np.arange(len(words.rows)), np.diff(words.first))
                seen += np.bincount(np.unique(row * WORD_BUCKETS + _bucket(words.hash)) % WORD_BUCKETS,
                                    minlength=WORD_BUCKETS)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(seen[used], rows))],
                                         ["bucket", "documents"])

    counts = (docs.select(text_col).mapInArrow(count, "bucket long, documents long")
              .groupBy("bucket").agg(F.sum("documents").alias("documents")).toArrow())
    found = dict(zip(counts["bucket"].to_pylist(), counts["documents"].to_pylist(), strict=True))
    total = found.pop(-1, 0)
    frequency = np.zeros(WORD_BUCKETS)
    frequency[list(found)] = list(found.values())
    return 1 + np.log((1 + total) / (1 + frequency))


def shingles(words: Words, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each row: row, hash, number of occurrences, weight of one.

    Sorted by row, then by hash. A text of fewer than five words is one shingle.
    """
    sizes = np.diff(words.first)
    weight = weights[_bucket(words.hash)]
    row = np.repeat(np.arange(len(sizes)), np.maximum(0, sizes - SHINGLE + 1))
    first = np.cumsum(np.maximum(0, sizes - SHINGLE + 1))
    at = np.arange(len(row)) + np.repeat(words.first[:-1] - np.append(0, first[:-1]), np.maximum(0, sizes - SHINGLE + 1))
    hashes, mean = np.zeros(len(row), np.uint64), np.zeros(len(row))
    for i in range(SHINGLE):
        hashes += words.hash[at + i] * FACTORS[i]
        mean += weight[at + i] / SHINGLE
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE))
    for r in short.tolist():
        own = slice(words.first[r], words.first[r + 1])
        row, mean = np.append(row, r), np.append(mean, weight[own].mean())
        hashes = np.append(hashes, (words.hash[own] * FACTORS[:sizes[r]]).sum(dtype=np.uint64))
    hashes = mix(hashes)
    bits = np.uint64(max(1, len(sizes).bit_length()))
    order = np.argsort((row.astype(np.uint64) << (np.uint64(64) - bits)) | (hashes >> bits))
    row, hashes, mean = row[order], hashes[order], mean[order]
    new = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1]))) if len(row) else row
    return row[new], hashes[new], np.diff(np.append(new, len(row))), mean[new]


def occurrences(hashes: np.ndarray, times: np.ndarray) -> np.ndarray:
    """A number for each occurrence of each shingle: the n-th has the same one in every text."""
    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    return mix(np.repeat(hashes, times) + nth.astype(np.uint64) * FACTORS[7])


def _uniform(hashes: np.ndarray, draw: int) -> np.ndarray:
    return ((mix(hashes + FACTORS[draw + 8]) >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53


def draws(row: np.ndarray, hashes: np.ndarray, weight: np.ndarray, rows: int) -> np.ndarray:
    """The drawn shingle, with its quantised weight, for each row and draw."""
    count = BANDS * ROWS
    drawn = np.zeros(rows * count, np.uint64)
    if len(row):
        r = -np.log(_uniform(hashes, 0) * _uniform(hashes, 1))
        c = -np.log(_uniform(hashes, 2) * _uniform(hashes, 3))
        beta = _uniform(hashes, 4)
        level = np.floor(np.log(weight) / r + beta)
        rank = np.log(c) - r * (level + 1 - beta)
        code = mix(hashes ^ (level.astype(np.int64).astype(np.uint64) * FACTORS[0])) | np.uint64(1)
        cell = row * count + (((hashes >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(cell)
        cell, rank, code = cell[order], rank[order], code[order]
        start = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
        least = np.repeat(np.minimum.reduceat(rank, start), np.diff(np.append(start, len(cell))))
        drawn[cell[start]] = np.maximum.reduceat(np.where(rank == least, code, np.uint64(0)), start)
    drawn = drawn.reshape(rows, count)
    own = drawn.copy()
    r, c = np.nonzero((drawn == 0) & own.any(1)[:, None])
    step = np.zeros(1, np.uint64)
    while len(r):   # a row with any draw lends it in the end
        step += FACTORS[6]
        lender = (mix(c.astype(np.uint64) * FACTORS[5] + step) % np.uint64(count)).astype(np.int64)
        drawn[r, c] = own[r, lender]
        left = drawn[r, c] == 0
        r, c = r[left], c[left]
    return drawn


def band_keys(drawn: np.ndarray) -> np.ndarray:
    parts = drawn.reshape(len(drawn), BANDS, ROWS) * FACTORS[:ROWS]
    return mix(parts.sum(2, dtype=np.uint64) + FACTORS[20:20 + BANDS]).view(np.int64)


def words_digests(words: Words) -> pa.Array:
    """A number for the words of each row, equal for texts with the same words; null without any."""
    return pa.array([xxhash.xxh3_64_intdigest(words.hash[a:b].tobytes()) - (1 << 63) if b > a else None
                     for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)], pa.int64())


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values))


def sketches(docs: DataFrame, weights: np.ndarray, kind: str) -> DataFrame:
    """Per row of ``docs`` (id, text): a digest of its words, null without any, and its band keys."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch.column("text")):
                row, hashes, times, weight = shingles(words, shared.value)
                keys = band_keys(draws(np.repeat(row, times), occurrences(hashes, times), np.repeat(weight, times),
                                       len(words.rows)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(words.rows.start, len(words.rows)), words_digests(words),
                     _lists(keys.ravel(), np.full(len(keys), BANDS))], ["id", "words", "bands"])

    return docs.mapInArrow(sketch, f"id {kind}, words long, bands array<long>")


def weighted_sets(docs: DataFrame, weights: np.ndarray, kind: str) -> DataFrame:
    """Per row of ``docs`` (id, packed text) its weighted shingles as a set of numbers.

    The lowest bits of a number are the weight. A shingle that occurs n times
    gives n numbers, so that common numbers add up to the common weight.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    mask = np.uint64(WEIGHT_MASK)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(pa.array([unpacked(text.as_py()) for text in batch.column("text")], pa.binary())):
                row, hashes, times, weight = shingles(words, shared.value)
                steps = np.repeat(np.rint(weight * WEIGHT_STEPS).astype(np.uint64), times)
                values = (occurrences(hashes, times) & ~mask) | steps
                sizes = np.bincount(np.repeat(row, times), minlength=len(words.rows))
                total = np.bincount(np.repeat(row, times), steps.astype(np.float64), len(words.rows)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(words.rows.start, len(words.rows)), words_digests(words), pa.array(total),
                     _lists(values.view(np.int64), sizes)], ["id", "words", "total", "tokens"])

    return docs.mapInArrow(describe, f"id {kind}, words long, total long, tokens array<long>")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``class_id`` (smallest id of its class) and ``kept``.

    Texts with the same words are always of one class. A text without words, or
    null, is a class of its own. One document of each class is kept, the one that
    names it. Repeated rows with one id share its class, but different texts with one
    id are told apart. Rows without an id can join a class but never name or link one.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    weights = word_weights(source)
    found = stored(sketches(source, weights, kind), "sketches")
    distinct = stored(found.filter("words IS NOT NULL AND id IS NOT NULL").groupBy("words")
                      .agg(F.min("id").alias("id"), F.first("bands").alias("keys")), "distinct-texts")
    shared = stored(shared_keys(distinct.select(F.col("words").alias("id"), "keys")), "shared-bands")
    involved = distinct.join(shared.select(F.col("id").alias("words")).distinct(), "words").select("id")
    sets = weighted_sets(packed(source).join(involved, "id"), weights, kind).select(F.col("words").alias("id"), "total", "tokens")
    links = linked_sets(shared, stored(sets.dropDuplicates(["id"]), "weighted-sets"), similarity, WEIGHT_MASK)
    placed = distinct.select("words", "id").join(links.withColumnRenamed("id", "words"), "words", "left").select(
        "words", "id", F.coalesce("least", "words").alias("class"))
    classes = placed.select("words", "class").join(placed.groupBy("class").agg(F.min("id").alias("class_id")), "class")
    return (found.select("id", "words").join(classes.drop("class"), "words", "left")
            .select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("class_id"))))
