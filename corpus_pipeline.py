"""Corpus preparation: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is written as Parquet and read
again as the next stage's ``docs``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.config import read_input
from matchlake.llm import decontamination, near_documents, packing, personal_data, toxicity
from matchlake.llm.staging import stage

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def _documents(docs: DataFrame) -> DataFrame:
    """The columns of ``documents``, exchanged with Python 1,000 rows at a time.

    Spark's default of 10,000 documents takes some hundred megabytes of each executor. Another setting of the session stays.
    """
    conf = docs.sparkSession.conf
    if conf.get(BATCH_ROWS) == "10000":
        conf.set(BATCH_ROWS, "1000")
    return docs.select(COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject. Rows without ``doc_id`` are judged too."""
    labels = read_input(spark, sf_dir, "labels")
    return toxicity.keep_harmless(_documents(docs), labels)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id.

    Texts count as near-duplicates when they share four fifths of their word 5-grams.
    Rows that repeat a ``doc_id`` count as one document, the one with the smallest text; rows without one all stay.
    """
    docs = _documents(docs)
    groups = near_documents.link_near_duplicates(docs, words=5, percent=80)
    extra = groups.where("not kept").select("doc_id").distinct()
    left = docs.join(extra, "doc_id", "left_anti")
    first = F.min(F.struct(*[c for c in COLUMNS if c != "doc_id"])).alias("row")
    named = left.where("doc_id is not null").groupBy("doc_id").agg(first).select("doc_id", "row.*").select(COLUMNS)
    return named.unionByName(left.where("doc_id is null")).select(COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark. Rows without ``doc_id`` stay."""
    docs = _documents(docs)
    found = decontamination.find_benchmark_passages(docs, read_input(spark, sf_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(COLUMNS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; ``n_chars`` follows the new text."""
    masked = personal_data.mask(personal_data.find_personal_data(_documents(docs)))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in pieces, placed in training sequences."""
    return packing.pack_documents(_documents(docs), os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_input(spark, sf_dir, "documents")
    for _, function in STAGES:
        docs = stage(function(spark, docs, sf_dir))
    return docs
