"""Secrets in every version of every text, scanned once per distinct content.

Versions are addressed by the hash of their content. A ledger keeps, for each
pair of content and rule version that was ever scanned, what was found. A run
scans only the pairs that the ledger lacks, then joins the findings back to all
paths that hold the content. After a new version of one rule, only that rule runs again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.llm.storage import stored


class Rule(NamedTuple):
    """A kind of secret. Matches are dropped if ``group`` has fewer than ``least`` characters."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1
    flags: int = 0

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = (
    Rule("assign", 1, r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, least=6, flags=re.IGNORECASE),
    Rule("access", 1, r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", 1, r"[0-9a-f]+", least=24),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", 1, r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", least=40),
)
FOUND = "array<struct<rule: string, spans: array<struct<start: int, end: int>>>>"


def find_spans(rule: Rule, text: str) -> list[dict[str, int]]:
    """Leftmost matches that don't overlap, in code points, end exclusive."""
    pattern = re.compile(rule.pattern, rule.flags | re.ASCII)
    return [{"start": m.start(), "end": m.end()} for m in pattern.finditer(text)
            if m.end(rule.group) - m.start(rule.group) >= rule.least]


def blobs(versions: DataFrame, text_col: str = "text") -> DataFrame:
    """``versions`` with ``blob``, the SHA-256 of the text; a null text counts as empty."""
    return versions.withColumn("blob", F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)))


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None,
                rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """New ledger rows: each distinct content scanned with the rules it hasn't met.

    ``ledger`` holds the rows of earlier runs (blob, rule, spans). A pair without
    findings gets a row too, so that it isn't scanned again.
    """
    by_key = {rule.key: rule for rule in rules}
    distinct = (blobs(versions.select(F.col(text_col).alias("text")), "text")
                .dropDuplicates(["blob"]))
    wanted = F.array(*map(F.lit, by_key))
    if ledger is None:
        todo = distinct.withColumn("todo", wanted)
    else:
        seen = ledger.groupBy("blob").agg(F.collect_set("rule").alias("seen"))
        todo = (distinct.join(seen, "blob", "left")
                .withColumn("todo", F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>"))))
                .filter(F.size("todo") > 0))

    @F.arrow_udf(FOUND)
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("rule", pa.string()), ("spans", pa.list_(
            pa.struct([("start", pa.int32()), ("end", pa.int32())])))]))
        for texts, keys in batches:
            yield pa.array([[{"rule": key, "spans": find_spans(by_key[key], text.as_py() or "")}
                             for key in todo.as_py()] for text, todo in zip(texts, keys, strict=True)], kind)

    return (todo.select("blob", scan("text", "todo").alias("found"))
            .select("blob", F.explode("found").alias("found"))
            .select("blob", "found.rule", "found.spans"))


def findings_by_path(versions: DataFrame, ledger: DataFrame, path_cols: list[str],
                     rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """Per row of ``versions``: its path columns and ``findings``, an array of
    (start, order of the rule, kind, end) sorted by start and then by rule."""
    order = F.create_map(*[F.lit(x) for i, rule in enumerate(rules) for x in (rule.key, i)])
    found = (ledger.filter(F.col("rule").isin([rule.key for rule in rules]) & (F.size("spans") > 0))
             .select("blob", F.transform("spans", lambda s: F.struct(
                 s["start"].alias("start"), order[F.col("rule")].alias("rank"),
                 F.substring_index("rule", "@", 1).alias("kind"), s["end"].alias("end"))).alias("spans"))
             .groupBy("blob").agg(F.sort_array(F.flatten(F.collect_list("spans"))).alias("findings")))
    none = F.array().cast(found.schema["findings"].dataType)
    return (blobs(versions, text_col).select(*path_cols, "blob").join(found, "blob", "left")
            .select(*path_cols, F.coalesce("findings", none).alias("findings")))


def scan_secrets(versions: DataFrame, path_cols: list[str], ledger: DataFrame | None = None,
                 rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Scan what is new; return the findings of every path and the new ledger rows.

    The caller appends the new rows to its ledger. They are stored before they
    are joined, so no content is scanned twice within the run either.
    """
    fresh = stored(scan_unseen(versions, ledger, rules, text_col), "secret-ledger")
    known = fresh if ledger is None else ledger.select("blob", "rule", "spans").unionByName(fresh)
    return findings_by_path(versions, known, path_cols, rules, text_col), fresh
