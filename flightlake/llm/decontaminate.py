"""Benchmark passages in training text, found with a suffix automaton.

The automaton is built from the words of all test items. It reads a document
word by word and always knows the longest passage, ending at the current word,
that some item contains. Where that is as long as a window, the words are hit.
Words that no item uses reset it, so only runs of known words are walked at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.llm.storage import stored
from flightlake.llm.words import Words, slices, split_words, word_slices

WINDOW = 10
BLOCK_BYTES = 16 << 20   # of item text in one automaton
MATCHES = ("id {id}, n_words long, hits array<struct<first: int, last: int>>, items array<string>")


class Automaton:
    """Generalised suffix automaton of word sequences, with the items behind each window."""

    def __init__(self, items: list[tuple[str | None, list[int]]], window: int = WINDOW) -> None:
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self._name_windows(items)

    def _state(self, moves: dict[int, int], link: int, length: int) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state for ``state`` + ``word`` alone, taken out of ``target`` if that also holds longer passages."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(dict(self.next[target]), self.link[target], self.length[state] + 1)
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new = self._state({}, 0, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word, self.next[last][word])
        return new

    def _name_windows(self, items: list[tuple[str | None, list[int]]]) -> None:
        """For the state of each window its items; ``above``: the nearest such state on each state's path up."""
        self.items: dict[int, dict[int, set[str]]] = {}
        for name, words in items:
            size = min(self.window, len(words))
            for at, (state, length) in enumerate(self.walk(words)):
                if at + 1 >= size > 0:
                    while self.length[self.link[state]] >= size:
                        state = self.link[state]
                    self.items.setdefault(state, {}).setdefault(size, set()).update([name] if name is not None else [])
        self.above = [-1] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.above[state] = state if state in self.items else self.above[self.link[state]]

    def walk(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """After each word: the state, and the length of the longest passage that ends here."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length

    def windows(self, words: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """Occurrences of windows: index of the last word, number of words, items."""
        for at, (state, length) in enumerate(self.walk(words)):
            state = self.above[state]
            while state > 0:
                for size, names in self.items[state].items():
                    if size <= length:
                        yield at, size, names
                state = self.above[self.link[state]]


class Matcher:
    """The automaton with the word hashes it knows; made once, sent to all tasks."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW) -> None:
        texts = [(text or "").encode() for _, text in items]
        words = split_words(range(len(texts)), texts)
        self.vocabulary, ids = np.unique(words.hash, return_inverse=True)
        self.known = np.zeros(1 << 20, bool)
        self.known[self.vocabulary >> np.uint64(44)] = True
        sizes = np.diff(words.first)
        self.shortest = int(min([window, *sizes[sizes > 0]]))
        self.automaton = Automaton([(name, ids[a:b].tolist()) for (name, _), a, b in zip(
            items, words.first[:-1], words.first[1:], strict=True)], window)

    def runs(self, words: Words) -> Iterator[tuple[int, int]]:
        """Ranges of words in one row that all occur in items, long enough for a window."""
        if not len(self.vocabulary):
            return
        at = np.flatnonzero(self.known[words.hash >> np.uint64(44)])
        near = np.searchsorted(self.vocabulary, words.hash[at]).clip(max=len(self.vocabulary) - 1)
        at = at[self.vocabulary[near] == words.hash[at]]
        if not len(at):
            return
        row = np.searchsorted(words.first, at, side="right")
        breaks = np.flatnonzero((np.diff(at) != 1) | (np.diff(row) != 0)) + 1
        first, last = at[np.append(0, breaks)], at[np.append(breaks - 1, len(at) - 1)]
        long = last - first + 1 >= self.shortest
        yield from zip(first[long].tolist(), (last[long] + 1).tolist(), strict=True)

    def match(self, words: Words) -> dict[int, tuple[list[list[int]], set[str]]]:
        """By row of the slice: ranges [first, last] of hit words, not overlapping, and items."""
        found: dict[int, tuple[list[list[int]], set[str]]] = {}
        for first, end in self.runs(words):
            row = int(np.searchsorted(words.first, first, side="right")) - 1
            ids = np.searchsorted(self.vocabulary, words.hash[first:end]).tolist()
            for at, size, names in self.automaton.windows(ids):
                hits, items = found.setdefault(row, ([], set()))
                items |= names
                last = first + at - int(words.first[row])
                start = last - size + 1
                while hits and hits[-1][1] >= start - 1:
                    start = min(start, hits.pop()[0])
                hits.append([start, last])
        return found


def matchers(benchmark: DataFrame, window: int = WINDOW, id_col: str = "item_id",
             text_col: str = "text") -> Iterator[Matcher]:
    """Automata of the whole benchmark, each of about ``BLOCK_BYTES`` of item text.

    Test sets are small: one is the rule. A larger one is read block by block, so
    that neither this process nor a task ever holds more.
    """
    items = benchmark.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")).distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES) or 1
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        yield Matcher([(row["id"], row["text"]) for row in rows], window)


def _block_matches(source: DataFrame, shared: Broadcast) -> DataFrame:
    """The matches of one automaton in each row of ``source`` (id, text)."""
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hit = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
        for batch in batches:
            sizes, hits, items = [], [], []
            for words in word_slices(batch.column("text")):
                found = shared.value.match(words)
                sizes += np.diff(words.first).tolist()
                for row in range(len(words.rows)):
                    spans, names = found.get(row, ((), ()))
                    hits.append([{"first": a, "last": b} for a, b in spans])
                    items.append(sorted(names))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(hits, hit),
                 pa.array(items, pa.list_(pa.string()))], ["id", "n_words", "hits", "items"])

    return source.mapInArrow(match, MATCHES.format(id=source.schema["id"].dataType.simpleString()))


def _digest(text_col: str) -> Column:
    return F.md5(F.coalesce(F.col(text_col), F.lit("")))


def _text_matches(texts: DataFrame, blocks: list[Broadcast]) -> DataFrame:
    """The matches of all automata, one row for each different text. ``texts`` has its digest as id."""
    @F.udf("array<struct<first: int, last: int>>")
    def joined(hits: list) -> list:
        spans: list[list[int]] = []
        for first, last in sorted(hits):
            if spans and first <= spans[-1][1] + 1:
                spans[-1][1] = max(last, spans[-1][1])
            else:
                spans.append([first, last])
        return [tuple(span) for span in spans]

    parts = [_block_matches(texts, block).dropDuplicates(["id"]) for block in blocks]
    return reduce(DataFrame.unionByName, parts).groupBy("id").agg(
        F.max("n_words").alias("n_words"), F.flatten(F.collect_list("hits")).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")).withColumn("hits", joined("hits"))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: id, n_words, ``hits`` (ranges of words that benchmark
    windows cover, both ends included) and ``items`` (their ids as sorted text).

    A window is ``window`` consecutive words of an item; an item with fewer words
    is one window, one without words has none. A null text has no words. An item
    without id hits words but isn't named. Repeated items count once.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    blocks = [docs.sparkSession.sparkContext.broadcast(m) for m in matchers(benchmark, window)]
    if len(blocks) == 1:
        result = _block_matches(source, blocks[0])
    else:   # matches belong to a text, so rows keep apart whatever their ids are
        found = _text_matches(source.select(_digest("text").alias("id"), "text"), blocks)
        result = (source.select("id", _digest("text").alias("digest")).join(found.withColumnRenamed("id", "digest"), "digest")
                  .select("id", "n_words", "hits", "items"))
    return result.withColumnRenamed("id", id_col)


def cut_hits(text: bytes, start: np.ndarray, end: np.ndarray, hits: list[list[int]]) -> bytes:
    """``text`` without the hit words and what stands between them."""
    kept, at = [], 0
    for first, last in hits:
        kept.append(text[at:start[first]])
        at = end[last]
    return b"".join([*kept, text[at:]])


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                      max_coverage: float = 0.5, text_col: str = "text",
                      length_col: str | None = "n_chars") -> DataFrame:
    """``docs`` with benchmark passages cut out of the text, all columns as they were.

    A passage goes if it is at least one window long. A document of which more
    than ``max_coverage`` of the words are hit goes as a whole, since what is left
    would be scraps around test items. Other documents stay as they are.
    ``length_col`` is set anew where a text was cut. Texts are judged and cut once,
    by the hits of the whole benchmark.
    """
    changed = {text_col, length_col}
    blocks = [docs.sparkSession.sparkContext.broadcast(m) for m in matchers(benchmark, window)]
    shared = blocks[0] if len(blocks) == 1 else None
    source = docs
    if shared is None:
        texts = docs.select(_digest(text_col).alias("id"), F.col(text_col).alias("text"))
        found = stored(_text_matches(texts, blocks).filter("size(hits) > 0").select("id", "hits"), "benchmark-hits")
        source = (docs.alias("d").join(found.alias("f"), _digest(f"d.{text_col}") == F.col("f.id"), "left")
                  .select("d.*", F.col("f.hits").alias("benchmark_hits")))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if shared is None:
                known = batch.column(batch.num_columns - 1).to_pylist()
                batch = batch.select(range(batch.num_columns - 1))
            texts = batch.column(text_col)
            keep, new = np.ones(len(texts), bool), {}
            for rows, part in slices(texts):
                words = split_words(rows, part)
                found = ({row: hits for row, (hits, _) in shared.value.match(words).items()} if shared else
                         {i: [[hit["first"], hit["last"]] for hit in known[row]] for i, row in enumerate(rows) if known[row]})
                for row, hits in found.items():
                    own = slice(words.first[row], words.first[row + 1])
                    hit = sum(last - first + 1 for first, last in hits)
                    keep[rows[row]] = hit <= max_coverage * (own.stop - own.start)
                    new[rows[row]] = cut_hits(part[row], words.start[own], words.end[own], hits).decode()
            if new:
                cut = [new.get(i, x) for i, x in enumerate(texts.to_pylist())]
                columns = [pa.array(cut, texts.type) if name == text_col
                           else pa.array([len(new[i]) if i in new else x for i, x in enumerate(column.to_pylist())],
                                         column.type) if name in changed else column
                           for name, column in zip(batch.schema.names, batch.columns, strict=True)]
                batch = pa.RecordBatch.from_arrays(columns, schema=batch.schema).filter(pa.array(keep))
            yield batch

    return source.mapInArrow(clean, docs.schema)
