"""The corpus operators applied to whole tables of a corpus folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.bpe import decoded, encoded
from campusflow.llm.common import id_fold, table
from campusflow.llm.html_text import extract_text
from campusflow.llm.manifest import fold, leaf_hash, siblings_hash, with_proofs
from campusflow.llm.mixing import document_rates
from campusflow.llm.packing import pack
from campusflow.llm.quality_classifier import fit_quality
from campusflow.llm.quality_rules import passes, with_ledger
from campusflow.llm.sharding import place
from campusflow.llm.simhash import near_duplicates
from campusflow.llm.spelling import dropped_letter, spelling_forms, word_counts
from campusflow.llm.toxicity import fit_toxicity
from campusflow.llm.vector_search import nearest_neighbours

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
POLICY = "v1"
ACCEPT = 0.3  # scores from here on count as positive
QUALITY_FOLDS, TOXICITY_FOLDS, TOXICITY_HELD = 5, 4, 2
SHARDS = tuple(f"shard-{i:03d}" for i in range(128))
LANGUAGE_TARGETS = {"de": 0.2, "en": 0.5, "es": 0.1, "fr": 0.2}
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
TAMPERED_SHARE = 5  # one document in five is changed to show that proofs notice
WORD_LENGTH, WORD_COUNT, SLIP_SHARE = 6, 5, 199


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    ledger = with_ledger(table(spark, folder, "documents").select("doc_id", "text"), into="m")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return ledger.select(
        "doc_id", *[f"m.{c}" for c in counts], (~passes("base", "m")).alias("base_failed"),
        (passes("base", "m") & passes(POLICY, "m")).alias("kept"), F.col("m.failed").alias("failed_rules"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return pack(table(spark, folder, "documents"), tokenizer_path(), END_ID, with_ids=False)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    return near_duplicates(table(spark, folder, "documents"), shingle=SHINGLE_WORDS, max_distance=MAX_DISTANCE)


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty nearest vectors of every vector whose id is divisible by 20."""
    vectors = table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of every document."""
    return place(table(spark, folder, "documents"), SHARDS)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned without the labels of one fold in five."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = fit_quality(docs, labels.where(id_fold("doc_id", QUALITY_FOLDS) != 0))
    return _scored(docs, id_fold("doc_id", QUALITY_FOLDS) == 0, model)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned without the labels of one fold in four."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held = id_fold("doc_id", TOXICITY_FOLDS) == TOXICITY_HELD
    return _scored(docs, held, fit_toxicity(docs, labels.where(~held)))


def _scored(docs: DataFrame, held_out, model) -> DataFrame:
    scores = docs.select("doc_id", held_out.alias("held_out"), model.score("text").alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Rate and copies of every document that bring the languages to their target shares."""
    docs = table(spark, folder, "documents")
    rated = document_rates(docs, docs.select("doc_id", "lang"), LANGUAGE_TARGETS)
    shares = [F.col("mix.shares")[i].alias(f"share_{name}") for i, name in enumerate(sorted(LANGUAGE_TARGETS))]
    return rated.select("doc_id", "mix.tokens", *shares, "mix.rate", "mix.copies")


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Proof of every document in the dataset's Merkle tree, tried with one text in five lower-cased."""
    docs = table(spark, folder, "documents")
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    capitals = "".join(map(chr, range(65, 91)))
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % TAMPERED_SHARE == 0
    changed = F.when(tampered, leaf_hash(*others, F.translate("text", capitals, capitals.lower())))
    rows = docs.select("doc_id", "source", leaf_hash(*others, F.col("text")).alias("leaf"), changed.alias("changed"))
    folded = with_proofs(rows, "leaf").withColumn("folded_root", fold(F.coalesce("changed", "leaf"), F.col("proof.path")))
    return folded.select(
        "doc_id", "leaf", "proof.subroot", "proof.root", siblings_hash(F.col("proof.path")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("proof.root")).alias("verified"),
    )


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent words with the usual form they are a variant of; a few words lose a letter first."""
    words = word_counts(table(spark, folder, "documents"), WORD_LENGTH, WORD_COUNT, dropped_letter(SLIP_SHARE))
    return spelling_forms(words).select("word", "form", "root", "n", "n_near", "form_n")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    path = tokenizer_path(BYTE_TOKENIZER_FILE)
    tokens = table(spark, folder, "documents").select("doc_id", encoded(F.col("text"), path).alias("ids"))
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2(decoded(F.col("ids"), path), 256).alias("decoded_sha256"),
    )
