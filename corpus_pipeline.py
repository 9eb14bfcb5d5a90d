"""From raw documents to packed training sequences, one stored stage after another.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; all but the last return
the columns of the documents. ``run`` writes every stage to the session's shared checkpoint
folder and reads it back as the next one's input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm import queries as q
from campusflow.llm.common import table
from campusflow.llm.mixing import document_rates, mixed
from campusflow.llm.packing import pack
from campusflow.llm.quality_classifier import fit_quality
from campusflow.llm.quality_rules import passes, with_ledger
from campusflow.llm.simhash import near_duplicates
from campusflow.session import ensure_checkpoint_dir

TEXTS_AT_ONCE = 1000
KNOWN_WORDS = 100_000  # fewer than packing alone remembers, as workers still hold memory of earlier stages


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts.

    Python gets few texts at a time from here on: its workers stay alive and keep memory
    that the next stages need.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_AT_ONCE)
    model = fit_quality(docs, table(spark, folder, "labels"))
    return docs.where(model.score("text") >= q.ACCEPT)


def rules_passed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that fail no rule of the policy."""
    ledger = "quality_ledger"
    return with_ledger(docs, into=ledger).where(passes(q.POLICY, ledger)).drop(ledger)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near-duplicates: the one with the smallest id.

    Every row is a document of its own, also where ids repeat or are missing. Rows are
    numbered in a stored table, so a number means the same row in every later read.
    """
    stored = f"{ensure_checkpoint_dir(spark).rstrip('/')}/numbered-{uuid.uuid4().hex}"
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).write.parquet(stored)
    rows = spark.read.parquet(stored)
    key = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "row")
    groups = near_duplicates(
        rows.select(key.alias("key"), "doc.text"), id_col="key", shingle=q.SHINGLE_WORDS, max_distance=q.MAX_DISTANCE
    )
    kept = groups.where(F.col("key.row") == F.col("component_id.row")).select("key.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def languages_balanced(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated so that the languages have their target shares of the words."""
    return mixed(document_rates(docs, docs.select("doc_id", "lang"), q.LANGUAGE_TARGETS))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents in training sequences, with their token ids."""
    return pack(docs, q.tokenizer_path(), q.END_ID, known_words=KNOWN_WORDS)


STAGES = [
    ("quality_classifier", good_quality),
    ("quality_rules", rules_passed),
    ("near_duplicates", one_of_each_group),
    ("language_mix", languages_balanced),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result."""
    stored = f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{stored}/{name}")
        docs = spark.read.parquet(f"{stored}/{name}")
    return docs
