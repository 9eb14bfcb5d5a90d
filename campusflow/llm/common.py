"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.session import ensure_checkpoint_dir

# ASCII white space, the only characters that separate words, as a regular expression.
SPACES = r"[\x20\x09-\x0D]+"


def table(spark, folder: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def settled(df: DataFrame) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder and read from there.

    Later jobs reuse the stored rows instead of computing them again, also after an
    executor is lost.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def id_fold(id_col: str, folds: int) -> Column:
    """A row's fold: the CRC-32 of its id as text, modulo ``folds``; 0 for a null id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(0))


SMALL_ROWS = 2_000_000  # labels up to here, under 100 MB, are sent to every executor


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int | None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, text, label)`` of at most ``max_rows`` labelled documents, or of all for ``None``.

    With a bound, the rows are those whose ids hash lowest, so the choice is the same in every run and
    spread evenly over the ids. The chosen ids are few by construction, which is why they
    are broadcast and the texts never shuffled. All labels are broadcast too if they are no more
    than ``SMALL_ROWS``; beyond that, texts and labels are shuffled to meet. An id labelled more than once counts as
    positive if any of its labels is; rows without id or label are left out.
    """
    chosen = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        .groupBy(F.col(id_col).alias("labelled_id"))
        .agg(F.max(F.col(label_col).cast("int")).alias("label"))
    )
    if max_rows is not None:
        chosen = F.broadcast(chosen.orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(max_rows))
    elif labels.count() <= SMALL_ROWS:
        chosen = F.broadcast(chosen)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.join(chosen, F.col("id") == F.col("labelled_id")).select("id", "text", "label")
