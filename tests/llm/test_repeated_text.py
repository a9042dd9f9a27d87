"""Repeated passages against a version that looks up every string of the length."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flightlake.llm import repeated_text
from flightlake.llm.suffix_sort import Suffixes


def plain_repeats(texts, length):
    seen, kept = set(), []
    for text in texts:
        hit = np.zeros(len(text), bool)
        for at in range(len(text) - length + 1):
            string = text[at:at + length]
            hit[at:at + length] |= string in seen
            seen.add(string)
        runs = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]]))).reshape(-1, 2)
        kept.append((len(text), runs.tolist(), bytes(np.frombuffer(text, np.uint8)[~hit])))
    return kept


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text("ab", max_size=40), min_size=1, max_size=12))
def test_suffixes_sort_like_strings(texts):
    parts = [t.encode() for t in texts]
    size = np.array([len(p) for p in parts])
    order, same = Suffixes(np.frombuffer(b"".join(parts), np.uint8), np.cumsum(size) - size, size).sort()
    assert order.tolist() == sorted(range(len(parts)), key=lambda i: (parts[i], i))
    for i in range(1, len(order)):
        a, b = parts[order[i - 1]], parts[order[i]]
        assert same[i] == next((k for k in range(min(len(a), len(b))) if a[k] != b[k]), min(len(a), len(b)))


@pytest.mark.parametrize(("length", "group"), [(100, 16_384), (100, 5), (24, 16_384), (24, 3)])
def test_repeats_like_the_plain_version(spark, monkeypatch, length, group):
    # Texts made up from a few passages, so that they share long and short stretches.
    monkeypatch.setattr(repeated_text, "GROUP", group)
    rng = np.random.default_rng(length)
    words = ["río", "stone", "quiet", "garden", "of", "the", "and", "letter", "🙂", "morning", "x"]
    passages = [" ".join(rng.choice(words, rng.integers(3, 60))) for _ in range(12)]
    texts = [" ".join([*rng.choice(passages, rng.integers(0, 5)), str(i), *rng.choice(words, rng.integers(0, 30))])
             for i in range(60)]
    texts += ["", "a" * 400, "a" * 300, "ab" * 200, texts[3], texts[4], "b" * length, "b" * length, passages[0]]
    rows = [*enumerate(texts), (len(texts), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS id", "2 AS anchor", "3 AS start")
    got = {r["doc_id"]: r for r in repeated_text.without_repeats(docs.repartition(5), length).collect()}
    assert len(got) == len(rows)
    for i, (size, spans, kept) in enumerate(plain_repeats([t.encode() for t in texts] + [b""], length)):
        assert (got[i]["n_bytes"], [list(s) for s in got[i]["removed"]], bytes(got[i]["kept"])) == (size, spans, kept)


def test_rows_without_id_or_repeated(spark):
    text = "one passage that is long enough to be found again " * 4
    docs = spark.createDataFrame([(None, text), (7, text), (7, text), (8, text)], "doc_id long, text string")
    docs = docs.withColumn("text", docs.text.substr(1, 140))
    got = sorted((str(r["doc_id"]), len(r["kept"])) for r in repeated_text.without_repeats(docs).collect())
    assert got[:1] + got[-1:] == [("7", got[0][1]), ("None", 140)] and ("8", 0) in got
    assert repeated_text.without_repeats(docs.limit(0)).count() == 0
