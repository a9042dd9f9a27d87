"""Near-duplicates among made-up texts whose similarity is known."""

import numpy as np

from flightlake.llm import near_dedup, set_links


def edited(rng, words, times, vocabulary):
    words = list(words)
    for at in rng.choice(len(words), times, replace=False):
        words[at] = str(rng.choice(vocabulary))
    return words


def components(pairs, nodes):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in pairs:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {n: root(n) for n in nodes}


def test_copies_with_few_edits_form_classes(spark):
    rng = np.random.default_rng(3)
    vocabulary = [f"word{i}" for i in range(3000)]
    texts, groups = [], []
    for group in range(40):
        base = [str(w) for w in rng.choice(vocabulary, 400)]
        for copy in range(1 + group % 7):
            texts.append(" ".join(edited(rng, base, 2 if copy else 0, vocabulary)))   # similarity above 0.9
            groups.append(group)
        texts.append(" ".join(edited(rng, base, 60, vocabulary)))                      # about 0.3
        groups.append(100 + group)
    odd = [None, "", "?!", "three short words", "Three, short words!", "other", texts[0].upper()]
    groups += [200, 201, 202, 203, 203, 204, 0]
    ids = rng.permutation(len(groups)).tolist()
    docs = spark.createDataFrame(list(zip(ids, texts + odd, strict=True)), "doc_id long, text string")
    docs = docs.selectExpr("*", "1 AS id", "2 AS words", "3 AS band", "4 AS class_id").repartition(6)
    got = {r["doc_id"]: (r["class_id"], r["kept"]) for r in near_dedup.near_duplicates(docs).collect()}
    least = {}
    for doc_id, group in zip(ids, groups, strict=True):
        least[group] = min(doc_id, least.get(group, doc_id))
    assert got == {doc_id: (least[g], doc_id == least[g]) for doc_id, g in zip(ids, groups, strict=True)}
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_chains_of_links_end_at_the_smallest_id(spark):
    rng = np.random.default_rng(5)
    chain = [(i, i + 1) for i in range(40)]
    pairs = [*chain, *((100, 100 + i) for i in range(1, 30)), *map(tuple, rng.integers(200, 260, (25, 2)).tolist())]
    pairs = [(min(p), max(p)) for p in pairs if p[0] != p[1]]
    got = dict(map(tuple, set_links.connected(spark.createDataFrame(pairs, "a long, b long")).collect()))
    expected = components(pairs, {n for p in pairs for n in p})
    assert got == {n: least for n, least in expected.items() if n != least}


def test_repeated_rows_and_missing_ids(spark):
    text = "a few words that are the same in every one of these rows"
    docs = spark.createDataFrame([(5, text), (5, text), (None, text), (None, "alone in here"), (9, text + " " + text)],
                                 "doc_id long, text string")
    got = sorted(map(tuple, near_dedup.near_duplicates(docs).collect()), key=str)
    assert got == [(5, 5, True), (5, 5, True), (9, 9, True), (None, 5, False), (None, None, True)]


def test_copies_that_are_similar_only_to_their_original(spark):
    # Made-up: each copy has other words changed, so two copies differ twice as much as one and the original.
    rng = np.random.default_rng(7)
    vocabulary = [f"word{i}" for i in range(3000)]
    base = [str(w) for w in rng.choice(vocabulary, 1000)]
    texts = [" ".join(edited(rng, base, 13 if copy else 0, vocabulary)) for copy in range(150)]
    ids = rng.permutation(len(texts)).tolist()
    docs = spark.createDataFrame(list(zip(ids, texts, strict=True)), "id long, text string")
    sets = near_dedup.weighted_sets(near_dedup.packed(docs), near_dedup.word_weights(docs), "bigint").collect()
    parts = {r["id"]: (r["total"], set(r["tokens"])) for r in sets}
    similar = []
    for a in parts:
        for b in parts:
            if a < b:
                common = sum(p & 4095 for p in parts[a][1] & parts[b][1])
                if common >= 0.8 * (parts[a][0] + parts[b][0] - common):
                    similar.append((a, b))
    assert 100 < len(similar) < 2000
    got = near_dedup.near_duplicates(docs.withColumnRenamed("id", "doc_id")).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == components(similar, ids)


def test_a_much_repeated_line_weighs_as_often_as_it_occurs(spark):
    # Made-up: one line 200 times, then 40 words that no other text has.
    line = "one line of ten words that all these texts repeat "
    texts = [line * 200 + " ".join(f"own{i}x{j}" for j in range(40)) for i in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["class_id"] for r in near_dedup.near_duplicates(docs).collect()} == {0}
