"""Exact links between made-up texts, against a comparison of every pair."""

import re
from fractions import Fraction

import numpy as np

from flightlake.llm import ngram_join, set_links


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def components(texts):
    """By brute force: smallest id reachable by links, for a dict of id and text."""
    sets = {i: shingles(text) for i, text in texts.items()}
    least = {i: i for i in texts}
    links = [(a, b) for a in sets for b in sets
             if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    while True:
        before = dict(least)
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
        if before == least:
            return {i: (len(sets[i]), least[i]) for i in texts}


def edited(rng, words, times):
    words = list(words)
    for at in rng.choice(len(words), times, replace=False):
        words[at] = f"new{rng.integers(10 ** 9)}"
    return words


def test_links_are_those_of_a_comparison_of_every_pair(spark):
    rng = np.random.default_rng(11)
    texts = []
    for group in range(30):      # copies around the limit, of short and long texts
        base = [f"w{i}" for i in rng.integers(0, 4000, int(rng.integers(4, 400)))]
        for _ in range(6):
            copy = edited(rng, base, min(len(base), int(rng.integers(0, 2 + len(base) // 30))))
            texts.append(" ".join(copy[int(rng.integers(0, 1 + len(base) // 12)):]))
    original = [f"v{i}" for i in range(500)]      # many copies, less like each other than like the original
    texts += [" ".join(edited(rng, original, 8 if copy else 0)) for copy in range(80)]
    texts += ["", None, " \t\n", "one", "ONE", "one two three", "One  two\vthree\n", "a b c d", "a b c d e", "é É", "é é",
              "x\0y z", "x\x01y z", texts[0].upper(), "more " + texts[-1]]
    ids = rng.permutation(len(texts)).tolist()
    docs = spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id long, text string")
    docs = docs.selectExpr("*", "1 AS id", "2 AS keys", "3 AS digest", "4 AS size", "5 AS component_id").repartition(5)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.linked_texts(docs).collect()}
    assert got == components(dict(zip(ids, texts, strict=True)))
    assert ngram_join.linked_texts(docs.limit(0)).count() == 0


def test_small_blocks_find_the_same_links(spark, monkeypatch):
    monkeypatch.setattr(set_links, "BLOCK_SETS", 7)
    rng = np.random.default_rng(13)
    base = [f"w{i}" for i in range(300)]
    texts = {i: " ".join(edited(rng, base, int(rng.integers(2, 9)))) for i in range(60)}
    got = ngram_join.linked_texts(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got.collect()} == components(texts)


def test_shared_keys_take_one_shuffle(spark, monkeypatch):
    monkeypatch.setattr(set_links, "KEYS_AT_ONCE", 50)
    rng = np.random.default_rng(19)
    pool = rng.integers(-1 << 63, 1 << 63, 300)
    rows = [(int(i), [int(k) for k in rng.choice(pool, 5, replace=False)]) for i in rng.integers(0, 60, 90)] + [(99, []), (98, None)]
    found = set_links.shared_keys(spark.createDataFrame(rows, "id long, keys array<long>").repartition(3).cache())
    assert found._jdf.queryExecution().sparkPlan().toString().count("Join") == 0
    assert found._jdf.queryExecution().executedPlan().toString().split("InMemoryTableScan")[0].count("Exchange") == 1
    met = {key: [i for i, keys in rows if key in (keys or [])] for key in pool.tolist()}
    got = {}
    for row in found.collect():
        got.setdefault(row["key"], []).append((row["id"], row["members"]))
    assert sorted(sorted(ids) for ids in got.values()) == sorted(
        [(i, len(ids)) for i in sorted(set(ids))] for ids in met.values() if len(set(ids)) > 1)


def test_repeated_rows_and_missing_ids(spark):
    text = "a few words that are the same in every one of these rows"
    rows = [(5, text), (5, text), (None, text), (None, "alone in here"), (9, text + " " + text), (2, None)]
    got = sorted(map(tuple, ngram_join.linked_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()), key=str)
    assert got == [(2, 0, 2), (5, 10, 5), (5, 10, 5), (9, 13, 9), (None, 1, None), (None, 10, 5)]


def test_linked_sets_have_a_key_in_common():
    rng = np.random.default_rng(17)
    share = Fraction(85, 100)
    for _ in range(3000):
        size = int(rng.integers(6, 120))
        a = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        b = set(a.tolist())
        while True:      # change one token after the other, as long as the sets are linked
            after = set(b)
            if rng.random() < 0.5:
                after.discard(int(rng.choice(sorted(after))))
            if rng.random() < 0.5:
                after.add(int(rng.integers(1 << 63)))
            if len(after & set(a.tolist())) < share * len(after | set(a.tolist())):
                break
            b = after
        if b != set(a.tolist()):
            other = np.array(sorted(b), np.uint64)
            assert set(ngram_join.part_keys(a, share)) & set(ngram_join.part_keys(other, share))
