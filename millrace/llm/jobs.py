"""Each corpus operator applied to the tables of a data folder.

A job is a function of the session and the folder that holds ``documents.parquet``, ``pages.parquet``,
``benchmark.parquet`` and ``labels.parquet``. Jobs that tokenize also take the tokenizer's file; by
default it lies in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from millrace.llm import byte_bpe, decontamination, fingerprints, line_dedup, main_text, secrets, simhash, token_counts, token_records, toxicity, warc
from millrace.session import fresh_dir
from millrace.sources.tables import read_table

SHINGLE_WORDS, FINGERPRINT_BITS = 3, 3
HELD_OUT_FOLDS = 5


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(id: str = "doc_id"):
    """True for the fifth of the documents whose labels are kept for evaluation."""
    return F.crc32(F.col(id).cast("string")) % HELD_OUT_FOLDS == 0


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Toxicity:
    """Fitted on the labelled documents that are not held out."""
    known = labels.where(~held_out()).select("doc_id", "toxic")
    return toxicity.fit(docs.select("doc_id", "text").join(known, "doc_id"), id="doc_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic, with the decision at one half."""
    docs = read_table(spark, folder, "documents")
    rated = toxicity.rate_toxicity(docs.select("doc_id", "text"), toxicity_model(docs, read_table(spark, folder, "labels")))
    return rated.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", main_text.extract_main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), SHINGLE_WORDS, FINGERPRINT_BITS)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is covered by passages of benchmark items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    marked = decontamination.mark_benchmark_passages(docs, read_table(spark, folder, "benchmark"))
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def indexed_lines(docs: DataFrame, batches: int = 4, fan_in: int = 2) -> line_dedup.LineRuns:
    """The lines of all documents, indexed in batches of ascending ids."""
    runs = line_dedup.LineRuns(docs.sparkSession, fresh_dir(docs.sparkSession, "line-runs"), fan_in)
    for batch in line_dedup.id_batches(docs, batches):
        runs.absorb(batch)
    return runs


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier document already has."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    kept = line_dedup.drop_seen_lines(docs, indexed_lines(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def byte_bpe_round_trip(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Every document's token ids and what they decode to, as digests."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return byte_bpe.token_digests(docs, ranks or tokenizer_file("byte_bpe_50k.tiktoken")).drop("text")


def piece_token_counts(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Every document's length in bytes and tokens, and how much of it fits into 4,096 tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, model or tokenizer_file("piece_bpe_32k.model")).drop("text")


def token_record_files(spark: SparkSession, folder: str, tokenizer: str | None = None, out: str | None = None) -> DataFrame:
    """Writes every document's token ids as binary records and reads them back."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    index = token_records.write_records(docs, tokenizer or tokenizer_file("byte_bpe_50k.json"), out or fresh_dir(spark, "token-records"))
    records = token_records.read_records(index).withColumn("ids_crc32", F.crc32("ids"))
    return token_records.with_starts(records).select("doc_id", "start", "n_tokens", "ids_crc32")


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's order-sensitive fingerprint, held against an edited copy and the next document."""
    found = fingerprints.edit_likeness(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def page_archives(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes every web page to WARC archives and reads them back."""
    archives = warc.write_archives(read_table(spark, folder, "pages"), out or fresh_dir(spark, "archives"))
    return warc.resolved_pages(archives)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document: those in plain sight counted and digested, and the spans of all."""
    spans = read_table(spark, folder, "documents").select("doc_id", secrets.find_secrets(F.col("text")).alias("spans"))
    plain = spans.withColumn("plain", F.filter("spans", lambda s: (s.layers == "") & s.kind.isin(*secrets.KINDS)))
    counts = [F.size(F.array_remove(F.transform("plain", lambda s: s.kind == F.lit(kind)), False)).cast("long").alias(f"n_{kind}") for kind in secrets.KINDS]
    return plain.select("doc_id", *counts, F.sha2(secrets.span_list(F.col("plain")), 256).alias("base_sha256"), secrets.span_list(F.col("spans")).alias("spans"))
