"""The whole way from documents to sequences on made-up texts."""

import numpy as np
import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    # Made-up: plain prose, shouting, copies, a test item inside a text, empty and repeated rows.
    rng = np.random.default_rng(11)
    words = [a + b for a in ("ri", "sto", "qui", "gar", "let", "win", "mor") for b in ("ver", "ne", "et", "den", "ter", "ning")]
    texts = [" ".join(rng.choice(words, 120)) for _ in range(150)]
    item = " ".join(rng.choice(words, 14))
    texts += [" ".join(w.upper() + "!!1" for w in rng.choice(words, 120)) for _ in range(75)]
    texts += [texts[0], texts[1] + " \n", " ".join([*texts[2].split()[:-1], "changed"]), f"{texts[3][::-1]} {item} {texts[4]}", item]
    rows = [(i, t, "en", "made-up", len(t)) for i, t in enumerate(texts)]
    rows += [(5, texts[5], "en", "made-up", len(texts[5])), (None, texts[6] + " more", None, None, None), (900, None, None, None, None)]
    folder = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, int(i < 150), 0) for i in range(225)], "doc_id long, quality int, toxic int"),
        "benchmark": ([("t1", item), ("t2", None)], "item_id string, text string"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_every_stage_decides(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == columns
        kept.append(sorted(r["doc_id"] for r in docs.collect() if r["doc_id"] is not None))
    good, exact, near, clean = kept
    assert set(good) - {900} == {*range(150), 225, 226, 227, 228, 229} and good.count(5) == 2
    assert set(good) - set(exact) == {1, 225} and exact.count(5) == 1
    assert set(exact) - set(near) == {227}
    assert set(near) - set(clean) == {229}
    texts = {r["doc_id"]: r["text"] or "" for r in docs.filter("doc_id IS NOT NULL").collect()}
    packed = [(i, r["content"][sum(r["lengths"][:n]):sum(r["lengths"][:n + 1])].decode())
              for r in corpus_pipeline.run(spark, root).collect() for n, i in enumerate(r["doc_ids"])]
    assert sorted(p for p in packed if p[0] is not None) == sorted(texts.items())
    assert {i for i, _ in packed} == {*clean, None}


def test_empty_tables(spark, root, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{root}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_texts_that_share_an_id_are_decided_apart(spark, root):
    # Made-up: id 1 has a text of its own, an exact copy of a longer text, and a near copy.
    texts = [f"{name} " + " ".join(f"{name}{i}" for i in range(200)) for name in ("own", "other", "third")]
    rows = [(1, texts[0]), (1, texts[1]), (0, texts[1] + " "), (1, texts[2] + " end"), (0, texts[2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    exact = corpus_pipeline.drop_exact_copies(spark, docs, root)
    assert sorted(map(tuple, exact.collect())) == sorted(rows[:1] + rows[2:])
    near = corpus_pipeline.drop_near_copies(spark, exact, root)
    assert sorted(map(tuple, near.collect())) == sorted([rows[0], rows[2], rows[4]])
