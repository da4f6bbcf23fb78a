"""A corpus of raw documents made ready for training, stage by stage.

Each stage is a function of the session, the documents its predecessor kept and the folder that
holds the labels and the benchmark. Its result is written as Parquet and read again as the
next stage's input, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from millrace.llm import byte_bpe, decontamination, jobs, line_dedup, simhash, toxicity
from millrace.llm.columns import free_names
from millrace.session import fresh_dir
from millrace.sources.tables import read_table


def with_own_columns(docs: DataFrame, step: Callable[[DataFrame], DataFrame], *results: str) -> DataFrame:
    """``step(docs)`` with the columns of ``docs`` only, also those named like one of the step's ``results``."""
    own = [c for c in docs.columns if c.lower() in results]
    aside = dict(zip(own, free_names(docs, *own)))
    return step(docs.withColumnsRenamed(aside)).select(*(F.col(aside.get(c, c)).alias(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    model = jobs.toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return with_own_columns(docs, lambda rows: toxicity.rate_toxicity(rows, model).where("score < 0.5"), "score", "passages")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier one has."""
    runs = jobs.indexed_lines(docs)
    return with_own_columns(docs, lambda rows: line_dedup.drop_seen_lines(rows, runs), "n_lines", "n_dropped")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return simhash.one_of_each_group(docs, jobs.SHINGLE_WORDS, jobs.FINGERPRINT_BITS)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    return decontamination.without_benchmark_documents(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids as packed unsigned 32-bit integers, and the SHA-256 of what they decode to."""
    ranks = jobs.tokenizer_file("byte_bpe_50k.tiktoken")
    return docs.select("doc_id", byte_bpe.encoded_and_decoded(docs["text"], ranks).alias("made")).select("doc_id", "made.*")


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop repeated lines", drop_repeated_lines),
    ("drop near duplicates", drop_near_duplicates),
    ("drop benchmark documents", drop_benchmark_documents),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the encoded corpus."""
    docs, out = read_table(spark, sf_dir, "documents"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/stage-{number}")
        docs = spark.read.parquet(f"{out}/stage-{number}")
    return docs
