"""Text quality by the vote of the most similar labelled documents.

A text is described by how often pairs of neighbouring characters occur in it
and by how often a word directly repeats. These terms are weighted by their
rarity and reduced to a few latent dimensions (a truncated singular value
decomposition). Every document is compared with every labelled one, and its
nearest neighbours vote, each with the weight of its similarity.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.llm.words import joined, slices, split_words

LABELLED = 4_096     # most labelled documents to fit on and to vote
DIMENSIONS = 32
NEIGHBOURS = 15
SHARPNESS = 4        # power of the similarity that a vote counts with


def _symbols() -> np.ndarray:
    """Characters that count as one: capitals, digits, white space, and all outside ASCII."""
    groups = [*string.ascii_lowercase, string.ascii_uppercase, string.digits, " ", "\t\n\v\f\r", *string.punctuation]
    table = np.full(256, len(groups), np.int64)
    for number, group in enumerate(groups):
        table[list(group.encode())] = number
    table[0] = len(groups) + 1
    return table


SYMBOLS = _symbols()
KINDS = int(SYMBOLS.max()) + 1
TERMS = KINDS * KINDS + 1


def term_shares(texts: list[bytes]) -> np.ndarray:
    """A row for each text: square roots of the shares of its terms. An empty text is all zero."""
    data, text_at = joined(texts)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    symbols = SYMBOLS[data]
    pairs = (symbols[:-1] * KINDS + symbols[1:])[text_at[0] - 1:] if len(texts) else symbols[:0]
    row = np.repeat(np.arange(len(texts)), sizes + 1)
    counts = np.bincount(row * (TERMS - 1) + pairs[:len(row)], minlength=len(texts) * (TERMS - 1))
    shares = np.zeros((len(texts), TERMS), np.float32)
    shares[:, :-1] = counts.reshape(len(texts), -1) / (sizes + 1)[:, None]
    words = split_words(range(len(texts)), texts)
    repeats = np.zeros(len(words.hash) + 1, np.int64)
    repeats[2:] = np.cumsum(words.hash[1:] == words.hash[:-1])[:len(repeats) - 2] if len(repeats) > 2 else 0
    inside = repeats[words.first[1:]] - repeats[np.minimum(words.first[:-1] + 1, words.first[1:])]
    shares[:, -1] = inside / np.maximum(1, np.diff(words.first))
    shares[sizes == 0] = 0
    return np.sqrt(shares)


class Voters(NamedTuple):
    """What a task needs to score texts; its size is bounded by the two limits above."""

    projection: np.ndarray   # terms x dimensions, rarity included
    vectors: np.ndarray      # labelled documents x dimensions, of length 1
    labels: np.ndarray
    usual: float             # score of a text that resembles none


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def fit(shares: np.ndarray, labels: np.ndarray) -> Voters:
    """Latent dimensions of the labelled documents, by subspace iteration; ``shares`` are weighted in place."""
    if not len(labels):
        return Voters(np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), labels, 0.5)
    rarity = (1 + np.log((1 + len(labels)) / (1 + np.count_nonzero(shares, 0)))).astype(np.float32)
    weighted = np.multiply(shares, rarity, out=shares)
    weighted /= np.maximum(np.sqrt(np.einsum("ij,ij->i", weighted, weighted)), np.float32(1e-12))[:, None]
    basis = np.random.default_rng(7).standard_normal((TERMS, min(DIMENSIONS, len(labels)))).astype(np.float32)
    for _ in range(8):
        basis = np.linalg.qr(weighted.T @ (weighted @ basis))[0]
    return Voters((rarity[:, None] * basis).astype(np.float32), _unit(weighted @ basis), labels, float(labels.mean()))


def vote(voters: Voters, shares: np.ndarray) -> np.ndarray:
    """Scores from 0 to 1: the share of the neighbours' votes that label 1 gets."""
    scores = np.full(len(shares), voters.usual)
    if not len(voters.labels) or not len(shares):
        return scores
    nearness = np.maximum(_unit(shares @ voters.projection) @ voters.vectors.T, 0)
    count = min(NEIGHBOURS, len(voters.labels))
    nearest = np.argpartition(-nearness, count - 1, axis=1)[:, :count]
    weights = np.take_along_axis(nearness, nearest, 1).astype(np.float64) ** SHARPNESS
    total = weights.sum(1)
    known = total > 0
    scores[known] = ((weights * voters.labels[nearest]).sum(1)[known] / total[known]).clip(0, 1)
    return scores


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document's label is kept for testing: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality") -> Voters:
    """Fit on at most ``LABELLED`` labelled documents, picked by a hash of the id.

    Held-out labels are never read. Several labels of one document are averaged;
    missing ones don't count. Fewer than two votes are no problem: without any
    label each text scores 0.5.
    """
    picked = (labels.filter(~held_out(id_col) & F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.avg(label_col).alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(LABELLED))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch.column("text")):
                part = batch.slice(rows.start, len(rows))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("label"),
                     pa.array([row.tobytes() for row in term_shares(texts).astype(np.float16)])],
                    ["id", "label", "terms"])

    kind = labels.schema[id_col].dataType.simpleString()
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .join(F.broadcast(picked), "id").select("id", "label", "text")
            .mapInArrow(describe, f"id {kind}, label double, terms binary")
            .dropDuplicates(["id"]).orderBy("id").toArrow())
    values = rows.column("label").to_numpy()
    shares = np.zeros((len(rows), TERMS), np.float32)
    for row, terms in zip(shares, rows.column("terms"), strict=True):
        row[:] = np.frombuffer(terms.as_buffer(), np.float16)
    del rows
    pa.default_memory_pool().release_unused()
    return fit(shares, values)


def score(voters: Voters, spark: SparkSession) -> Callable[[str], Column]:
    """A function of a text column that gives its score."""
    shared = spark.sparkContext.broadcast(voters)

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [vote(shared.value, term_shares(texts)) for _, texts in slices(batch)]
            yield pa.array(np.concatenate([np.zeros(0), *parts]))

    return scores


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality") -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1, higher for better text.

    Only the text decides. A null text counts as empty; empty texts resemble no
    document and get the mean label.
    """
    voters = train(docs, labels, id_col, text_col, label_col)
    return docs.withColumn("score", score(voters, docs.sparkSession)(text_col))
