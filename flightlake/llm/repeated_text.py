"""Passages that repeat anywhere in a corpus, found by sorting suffixes.

A string of ``LENGTH`` bytes is a repeat if it also starts earlier: in a document
with a smaller id, or further up in the same one. All bytes that repeats cover go.

Sorting a suffix for every byte would move the corpus many times over. Instead,
each text is marked at anchors, which its own content picks so that every string
of the full length holds one, at the same place wherever the string occurs. Only
anchors that occur more than once matter further:

1. Where all that lies within reach of an anchor was seen before, all of it repeats.
2. The rest are edges, where a repeated passage begins or ends. Their surroundings
   are sorted as suffixes, onwards from the anchor and backwards from it. How far
   neighbours in the two orders agree tells which strings around the anchor are equal.

An anchor with a very large number of different surroundings would be too much
for one task; its strings are compared by hash in a shuffle of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.llm.storage import packed, stored, unpacked
from flightlake.llm.suffix_sort import Suffixes
from flightlake.llm.words import BYTE_VALUES, joined, mix, powers, slices

LENGTH = 100
GROUP = 16_384    # surroundings that one task sorts together
NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
PLACE = 1 << 8    # a place is the offset of an anchor times this, plus the bytes in reach behind it


def _sliding(values: np.ndarray, width: int, better: np.ufunc) -> np.ndarray:
    """The best of every ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = better(values[:-step], values[step:])
        done += step
    return values


def anchors(texts: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Anchors of all texts: row, hash of the anchor, hash of what is in reach, place.

    An anchor is a short string with the least hash among all in some string of
    ``length`` bytes. In reach is what such a string with this anchor can cover.
    """
    short = length // 4
    data, text_at = joined(texts)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    if len(data) < length + 2:
        return (np.zeros(0, np.int64),) * 4
    row = np.append(0, np.repeat(np.arange(len(texts)), sizes + 1))
    end = (text_at + sizes)[row]
    at = np.arange(len(data))
    sums = np.append(np.uint64(0), np.cumsum(BYTE_VALUES[data] * powers(len(data)), dtype=np.uint64))
    scale = powers(len(data), -1)
    hashes = mix((sums[short:] - sums[:-short]) * scale[:len(data) - short + 1])
    hashes[at[:len(hashes)] + short > end[:len(hashes)]] = NONE
    hashes[0] = NONE
    width = length - short + 1
    least = _sliding(hashes, width, np.minimum)
    inside = at[:len(least)] + length <= end[:len(least)]
    inside[0] = False
    least[~inside] = 0
    edge = np.zeros(width - 1, np.uint64)
    picked = np.flatnonzero((_sliding(np.concatenate([edge, least, edge]), width, np.maximum) == hashes)
                            & (hashes != NONE))
    row = row[picked]
    first = np.maximum(text_at[row], picked - (length - short))
    last = np.minimum(end[picked], picked + length)
    reach = mix((sums[last] - sums[first]) * scale[first] + (picked - first).astype(np.uint64))
    return row, hashes[picked], reach, (picked - text_at[row]) * PLACE + last - picked


def _anchor_rows(docs: DataFrame, kind: str, length: int) -> DataFrame:
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch.column("text")):
                row, anchor, reach, place = anchors(texts, length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(reach.view(np.int64)),
                     batch.column("id").take(pa.array(row + rows.start)), pa.array(place)],
                    ["anchor", "reach", "id", "place"])

    return docs.mapInArrow(mark, f"anchor long, reach long, id {kind}, place long")


def _surroundings(docs: DataFrame, edges: DataFrame, kind: str, length: int) -> DataFrame:
    """The text in reach of each edge: ``text``, of which ``ahead`` bytes precede the anchor."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (doc_id, text, edges) in enumerate(zip(*map(batch.column, ("id", "text", "edges")), strict=True)):
                text, edges = unpacked(text.as_py()), edges.as_py()
                at = [(e["place"] // PLACE, e["place"] % PLACE) for e in edges]
                ahead = [min(a, length - length // 4) for a, _ in at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([e["anchor"] for e in edges], pa.int64()), batch.column("id").take(pa.array([i] * len(at))),
                     pa.array([a for a, _ in at], pa.int64()), pa.array(ahead, pa.int32()),
                     pa.array([text[a - b:a + c] for (a, c), b in zip(at, ahead, strict=True)], pa.binary())],
                    ["anchor", "id", "at", "ahead", "text"])

    by_text = edges.groupBy("id").agg(F.collect_set(F.struct("anchor", "place")).alias("edges"))
    return (packed(docs).dropDuplicates(["id"]).join(by_text, "id").select("id", "text", "edges")
            .mapInArrow(cut, f"anchor long, id {kind}, at long, ahead int, text binary"))


def repeats_around(texts: list[bytes], ahead: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Repeated strings of ``length`` bytes over the anchors: number of the text, bytes before its anchor.

    The texts come in the order of their documents; the first with a string keeps it.
    """
    data, start = joined(texts)
    size = np.fromiter(map(len, texts), np.int64, len(texts))
    onwards, backwards = size - ahead, ahead
    right, same_right = Suffixes(data, start + ahead, onwards).sort()
    left, same_left = Suffixes(data[::-1].copy(), len(data) - start - ahead, backwards).sort()
    # What a text shares with the neighbour most like it: with less, its string is the only one of its kind.
    most_left, most_right = np.zeros((2, len(texts)), np.int64)
    most_left[left] = np.maximum(same_left, np.append(same_left[1:], 0))
    most_right[right] = np.maximum(same_right, np.append(same_right[1:], 0))
    rows, offsets = [], []
    group = np.zeros((2, len(texts)), np.int64)
    for before in range(int(ahead.max(initial=0)) + 1):
        group[0, left] = np.cumsum(same_left < before)
        group[1, right] = np.cumsum(same_right < length - before)
        whole = np.flatnonzero((most_left >= before) & (most_right >= length - before))
        _, first = np.unique(group[0, whole] * (len(texts) + 1) + group[1, whole], return_index=True)
        again = np.delete(whole, first)
        rows.append(again)
        offsets.append(np.full(len(again), before))
    return np.concatenate(rows), np.concatenate(offsets)


def _sorted_repeats(contexts: DataFrame, kind: str, length: int) -> DataFrame:
    """Repeated strings at edges, anchors dealt into groups of about ``GROUP`` surroundings."""
    def sort(table: pa.Table) -> pa.Table:
        table = table.take(pc.sort_indices(table, [("id", "ascending"), ("at", "ascending")]))
        row, before = repeats_around(table["text"].to_pylist(), table["ahead"].to_numpy().astype(np.int64), length)
        start = table["at"].to_numpy()[row] - before
        found = pa.table({"id": table["id"].take(pa.array(row)), "start": start, "end": start + length})
        return found.group_by(["id", "start", "end"]).aggregate([])

    groups = max(1, -(-contexts.count() // GROUP))
    return (contexts.groupBy(F.pmod("anchor", F.lit(groups)).alias("part"))
            .applyInArrow(sort, f"id {kind}, start long, end long"))


def _hashed_repeats(contexts: DataFrame, kind: str, length: int) -> DataFrame:
    """The same for anchors with more surroundings than one task should hold."""
    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, start, digest = [], [], []
            for i, (at, ahead, text) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("at", "ahead", "text")),
                                                      strict=True)):
                for first in range(len(text) - length + 1):
                    row.append(i)
                    start.append(at - ahead + first)
                    digest.append(xxhash.xxh3_128_digest(text[first:first + length]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(digest, pa.binary()), batch.column("id").take(pa.array(row, pa.int64())),
                 pa.array(start, pa.int64())], ["string", "id", "start"])

    found = contexts.mapInArrow(strings, f"string binary, id {kind}, start long")
    first = found.groupBy("string").agg(F.min(F.struct("id", "start")).alias("first"), F.count(F.lit(1)).alias("times"))
    return (found.join(first.filter("times > 1"), "string").filter(F.struct("id", "start") != F.col("first"))
            .select("id", "start", (F.col("start") + length).alias("end")))


def repeated_spans(docs: DataFrame, kind: str, length: int = LENGTH) -> DataFrame:
    """Stretches (id, start, end) of the texts that repeats cover; they may overlap."""
    marks = _anchor_rows(docs, kind, length)
    shared = (marks.groupBy("anchor").agg(F.count(F.lit(1)).alias("times"), F.min("reach").alias("low"),
                                          F.max("reach").alias("high"))
              .filter("times > 1").select("anchor", (F.col("low") != F.col("high")).alias("edge")))
    again = stored(marks.join(shared, "anchor"), "repeated-anchors")
    first = again.groupBy("anchor", "reach").agg(F.min(F.struct("id", "place")).alias("first"))
    marked = stored(again.join(first, ["anchor", "reach"]).select(
        "anchor", "id", "place", "edge", (F.struct("id", "place") != F.col("first")).alias("seen")), "seen-anchors")
    at = F.floor(F.col("place") / PLACE)
    whole = marked.filter("seen").select("id", F.greatest(F.lit(0), at - (length - length // 4)).alias("start"),
                                         (at + F.col("place") % PLACE).alias("end"))
    contexts = stored(_surroundings(docs, marked.filter("edge AND NOT seen"), kind, length), "anchor-surroundings")
    large = contexts.groupBy("anchor").count().filter(F.col("count") > GROUP).select("anchor")
    return (whole.unionByName(_sorted_repeats(contexts.join(large, "anchor", "left_anti"), kind, length))
            .unionByName(_hashed_repeats(contexts.join(large, "anchor", "left_semi"), kind, length)))


def without_spans(text: bytes, start: np.ndarray, end: np.ndarray) -> tuple[bytes, list[dict[str, int]]]:
    """What is left of ``text``, and the spans joined where they touch or overlap."""
    order = np.argsort(start, kind="stable")
    start, reached = start[order], np.maximum.accumulate(end[order])
    new = np.flatnonzero(np.append(True, start[1:] > reached[:-1])) if len(start) else start
    start, end = start[new].tolist(), reached[np.append(new[1:] - 1, len(reached) - 1)].tolist() if len(new) else []
    kept = b"".join(text[a:b] for a, b in zip([0, *end], [*start, len(text)], strict=True))
    return kept, [{"start": a, "end": b} for a, b in zip(start, end, strict=True)]


def without_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_bytes``, ``removed`` (spans of bytes) and ``kept`` (the bytes left).

    Texts are judged as UTF-8 bytes and as they came in, not by what is left. A
    cut may split a character, so ``kept`` is binary. A null text counts as
    empty; texts shorter than ``length`` stay whole. Rows that share an id are
    taken for one document. Rows without an id stay whole and repeat nothing.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    spans = (repeated_spans(source.filter("id IS NOT NULL"), kind, length)
             .groupBy("id").agg(F.collect_list("start").alias("start"), F.collect_list("end").alias("end")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for i in range(batch.num_rows):
                text = unpacked(batch["text"][i].as_py())
                kept, removed = without_spans(text, *(np.array(batch[c][i].as_py() or [], np.int64) for c in ("start", "end")))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(i, 1), pa.array([len(text)]), pa.array([removed], span), pa.array([kept], pa.binary())],
                    ["id", "n_bytes", "removed", "kept"])

    return (packed(source).join(spans, "id", "left").mapInArrow(
        cut, f"id {kind}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
        .withColumnRenamed("id", id_col))
