"""The reports on whole tables: their counts and digests against plain versions."""

import hashlib
import re
import zlib

from flightlake.llm import queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SECRETS = {
    "assign": (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 6),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile("([0-9a-f]+)"), 24),
}


def sha256(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def tables(spark, folder, **rows):
    """Write each table, given as its schema and rows, and return the folder."""
    for name, (schema, values) in rows.items():
        spark.createDataFrame(values, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_repeated_passages(spark, tmp_path):
    # One made-up passage that comes back, in whole or in part, at several places.
    passage = " ".join(f"stone{n} río" for n in range(30))
    texts = ["first " + passage, None, "", passage[5:180] + " own words " + passage[100:260], "short", passage + passage]
    root = tables(spark, tmp_path, documents=("doc_id long, text string", list(enumerate(texts))))
    got = {row["doc_id"]: row for row in queries.repeated_passages(spark, root).collect()}
    seen = set()
    for doc_id, text in enumerate((t or "").encode() for t in texts):
        hit = bytearray(len(text))
        for at in range(len(text) - 99):
            if text[at:at + 100] in seen:
                hit[at:at + 100] = b"\1" * 100
            seen.add(text[at:at + 100])
        kept = bytes(byte for byte, gone in zip(text, hit, strict=True) if not gone)
        assert tuple(got[doc_id]) == (doc_id, len(text), sum(hit), len(re.findall(b"\1+", bytes(hit))), sha256(kept))
    assert sum(row["n_removed"] for row in got.values()) > 500


def test_benchmark_overlap(spark, tmp_path):
    # Made-up test items: one long, one short, one without words.
    long_item = " ".join(f"w{n}" for n in range(14))
    items = [("b10", long_item), ("b9", "Short item"), ("b1", "?!"), ("b2", None)]
    texts = [f"x {long_item.upper()}! y", "a short, ITEM; w0 w1 w2", None, "",
             "z w3 w4 w5 w6 w7 w8 w9 w10 w11 w12 short item", "short items"]
    root = tables(spark, tmp_path, documents=("doc_id long, text string", list(enumerate(texts))),
                  benchmark=("item_id string, text string", items))
    got = {row["doc_id"]: row for row in queries.benchmark_overlap(spark, root).collect()}
    for doc_id, text in enumerate(texts):
        words, hit, found = WORD.findall((text or "").lower()), set(), set()
        for item_id, item in items:
            parts = WORD.findall((item or "").lower())
            size = min(10, len(parts))
            windows = {tuple(parts[at:at + size]) for at in range(len(parts) - size + 1)} if size else set()
            for at in range(len(words) - size + 1):
                if tuple(words[at:at + size]) in windows:
                    hit.update(range(at, at + size))
                    found.add(item_id)
        assert tuple(got[doc_id]) == (doc_id, len(words), len(hit), len(found), sha256(",".join(sorted(found))), bool(hit))


def test_document_secrets(spark, tmp_path):
    # Credentials made up for the test.
    texts = ["password = 'hunter22' and API_KEY: abc", "AKIA" + "Q7" * 8 + " AKIASHORT", None, "", "é🙂 token=" + "0a" * 16,
             "secret:" + "AKIA" + "0" * 30 + " " + "f" * 23]
    root = tables(spark, tmp_path, documents=("doc_id long, text string", list(enumerate(texts))))
    got = {row["doc_id"]: row for row in queries.document_secrets(spark, root).collect()}
    for doc_id, text in enumerate(texts):
        spans = [(m.start(), at, m.end(), kind) for at, (kind, (pattern, least)) in enumerate(SECRETS.items())
                 for m in pattern.finditer(text or "") if len(m[1]) >= least]
        base = [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)]
        counts = tuple(sum(span[3] == kind for span in spans) for kind in SECRETS)
        assert tuple(got[doc_id])[:5] == (doc_id, *counts, sha256(",".join(base)))
        assert set(base) <= set(got[doc_id]["spans"].split(","))


def test_quality_votes(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = queries.quality_votes(spark, root).collect()
    assert len(got) == queries.table(spark, root, "documents").count()
    for row in got:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        assert 0 <= row["score"] <= 1 and row["predicted"] == int(row["score"] >= 0.5)
