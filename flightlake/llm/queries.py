"""The operators applied to the tables of one folder, each over all rows."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.llm import chat, decontaminate, exact_dedup, infilling, near_dedup, ngram_join, page_text
from flightlake.llm import quality, repeated_text, secrets, whitening
from flightlake.llm import token_counts as tokens

TOKENIZER = "piece_bpe_32k.model"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document, what is left once passages that appear earlier in the corpus are cut out."""
    found = repeated_text.without_repeats(table(spark, root, "documents"))
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", size.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many of its words lie in passages of benchmark items, and in which."""
    found = decontaminate.benchmark_matches(table(spark, root, "documents"), table(spark, root, "benchmark"))
    hit = F.size(F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h["first"], h["last"])))))
    return found.select(
        "doc_id", "n_words", hit.cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        _sha256(F.array_join("items", ",")).alias("items_sha256"), (hit > 0).alias("contaminated"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the spans of secrets by kind, each distinct text scanned once."""
    found, _ = secrets.scan_secrets(table(spark, root, "documents"), ["doc_id"])
    base = [rule.kind for rule in secrets.BASE_RULES]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, base),
                        _sha256(listed(F.filter("findings", lambda s: s["kind"].isin(base)))).alias("base_sha256"),
                        listed(F.col("findings")).alias("spans"))


def quality_votes(spark: SparkSession, root: str) -> DataFrame:
    """Per document, a quality score learned from labelled documents, and the decision."""
    scored = quality.quality_scores(table(spark, root, "documents").select("doc_id", "text"),
                                    table(spark, root, "labels"))
    return scored.select("doc_id", quality.held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def chat_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation rendered once for each participant, with that one as the assistant."""
    return chat.perspectives(table(spark, root, "conversations"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Per document, which of its equal texts stays and how many there are."""
    return exact_dedup.exact_duplicates(table(spark, root, "documents"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its size in bytes and in tokens of the 32k piece vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return tokens.token_counts(table(spark, root, "documents"), path)


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """Per web page, its main text without the furniture around it."""
    return page_text.page_texts(table(spark, root, "pages"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the class of near-duplicates it belongs to and whether it stays."""
    return near_dedup.near_duplicates(table(spark, root, "documents"))


def linked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many word shingles it has and which documents it is linked with by common ones."""
    return ngram_join.linked_texts(table(spark, root, "documents"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Per embedding, its first eight whitened components, with how well they are whitened."""
    found = whitening.whitened(table(spark, root, "embeddings"))
    return found.withColumn("deviation", F.expr("try_cast(deviation AS BIGINT)"))


def infilled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its fill-in-the-middle form, with digests of the output and of the text rebuilt from it."""
    filled = infilling.fill_in_middle(table(spark, root, "documents"))
    return filled.select("doc_id", "n", "form", "prefix_chars", "middle_chars", _sha256(F.col("output")).alias("output_sha256"),
                         _sha256(infilling.original_text()).alias("restored_sha256"))
