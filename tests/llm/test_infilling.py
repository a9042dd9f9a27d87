"""Fill-in-the-middle forms against a plain version, and the way back."""

import hashlib
import re
import tracemalloc

import pytest

from flightlake.llm import infilling


def plain(doc_id, text):
    text = text or ""
    tokens = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h[3] % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("run", [5, 1 << 20])
def test_forms_and_way_back(spark, monkeypatch, run):
    monkeypatch.setattr(infilling, "RUN_BYTES", run)
    texts = ["", None, " ", "word", " two  words ", "é ü\tñ 漢字 🙂\n end", "with <P> marker", "<S", "a <", "\0 b\x1c c", "x" * 3000,
             "  leading", "trailing \n", "many words " * 200]
    rows = [(i, texts[i % len(texts)]) for i in range(30 * len(texts))] + [(None, "no id"), (7, "again"), (7, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS n", "2 AS output", "3 AS form")
    found = infilling.fill_in_middle(docs.repartition(3))
    got = found.withColumn("text", infilling.original_text()).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(((i, *plain(i, t), t or "") for i, t in rows), key=repr)
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0


def test_moving_bytes_takes_little_memory():
    text = b"some words " * 100_000
    tracemalloc.start()
    (_, form, *_), = (found := infilling.infilled([text], [(30_000, 90_000)], ["psm"]))[0]
    restored = infilling.rebuilt(found[1], [form])
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert restored == [text]
    assert peak < 10 * len(text)
