"""Spelling variants: groups words that differ by one character and names the usual form.

Every word gets an end mark, and all rotations of it are sorted. Two words that differ in
one character have rotations that end with that character and are equal before it, so they
meet under the same prefix. A word with one character less meets them with a whole
rotation. Under one prefix stand at most as many words as there are characters to add,
however large the vocabulary is.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow.llm.common import settled

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
END = "\x00"
WORDS_AT_ONCE = 200_000  # distinct words that a task counts before it passes them on

Change = Callable[[int | None, str], str]


def unchanged(doc_id: int | None, word: str) -> str:
    return word


def dropped_letter(every: int) -> Change:
    """Slips of the pen: one word in ``every``, chosen by document and word, loses a character."""

    def change(doc_id: int | None, word: str) -> str:
        chosen = zlib.crc32(f"{doc_id}:{word}".encode())
        if chosen % every:
            return word
        at = chosen % len(word)
        return word[:at] + word[at + 1 :]

    return change


def word_counts(
    docs: DataFrame, min_length: int, min_count: int, change: Change = unchanged, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(word, n)`` of the words of whole texts that are long and frequent enough.

    Words are runs of Latin letters; only A-Z are lower-cased. ``change`` may alter a
    document's words before they are counted. A null text has no words, and rows that
    repeat an id are documents of their own.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                lower = str(text.as_py().encode().lower(), "utf-8")  # of bytes, only A-Z have a lower case
                for word, n in Counter(LETTERS.findall(lower)).items():
                    total[change(doc_id.as_py(), word)] += n
                if len(total) > WORDS_AT_ONCE:
                    yield pa.record_batch([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])
                    total.clear()
        yield pa.record_batch([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])

    counted = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return (
        counted.mapInArrow(count, "word string, n long")
        .where(F.length("word") >= min_length)
        .groupBy("word").agg(F.sum("n").alias("n"))
        .where(F.col("n") >= min_count)
    )


def rotations(words: DataFrame) -> DataFrame:
    """Rotations of ``(word, n)`` by prefix, with how the word continues there.

    ``skips`` is true where the prefix leaves out one character of the word, and false where
    it is the whole word. ``once`` marks one of the characters of a run such as 'll', since
    leaving out either gives the same word.
    """
    ring = F.concat("word", F.lit(END), "word")
    length = F.length("word")
    at = F.explode(F.sequence(F.lit(1), length + 1)).alias("at")
    turned = words.select("word", "n", ring.alias("ring"), length.alias("length"), at)
    whole = turned.select(
        "word", "n", F.substring(F.col("ring"), F.col("at"), F.col("length") + 1).alias("prefix"),
        F.lit(False).alias("skips"), F.lit(True).alias("once"),
    )
    letter, following = (F.substring(F.col("ring"), F.col("at") + i, F.lit(1)) for i in (0, 1))
    skipping = turned.where("at <= length").select(
        "word", "n", F.substring(F.col("ring"), F.col("at") + 1, F.col("length")).alias("prefix"),
        F.lit(True).alias("skips"), (letter != following).alias("once"),
    )
    return whole.unionByName(skipping)


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, n_near, nearest)`` for words with others one character away.

    ``nearest`` is the most frequent of those, as ``(n, word)``; ties go to the first in
    code-point order. One sorted pass looks at each prefix's words.
    """
    group = Window.partitionBy("prefix")
    ranked = group.orderBy(F.desc("n"), "word")
    this = F.struct("n", "word")
    others = (
        F.when(F.col("skips"), F.sum(F.col("skips").cast("long")).over(group) - 1 + F.when(F.col("once"), F.sum((~F.col("skips")).cast("long")).over(group)).otherwise(0))
        .otherwise(F.sum((F.col("skips") & F.col("once")).cast("long")).over(group))
    )
    met = rotations(words).select(
        "word", "n", others.alias("others"),
        F.when(F.row_number().over(ranked) == 1, F.lead(this).over(ranked)).otherwise(F.first(this).over(ranked)).alias("best"),
    ).where("best IS NOT NULL")
    first = F.min(F.struct((-F.col("best.n")).alias("less"), F.col("best.word").alias("word")))
    return met.groupBy("word", "n").agg(F.sum("others").alias("n_near"), first.alias("first")).select(
        "word", "n", "n_near", F.struct((-F.col("first.less")).alias("n"), "first.word").alias("nearest")
    )


def spelling_forms(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Each word of ``(word, n)`` with the form it is a variant of, and the last form of that chain.

    A word's form is its most frequent neighbour if that occurs at least ``ratio`` times as
    often, otherwise null. ``root`` follows the forms to the end; a word without a form is
    its own root. Words must be distinct. An empty table gives an empty result.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, or forms could run in circles")
    words = settled(words.select("word", "n"))
    usual = F.col("nearest.n") >= ratio * F.col("n")
    found = settled(
        near_words(words).select(
            "word", "n_near", F.when(usual, F.col("nearest.word")).alias("form"), F.when(usual, F.col("nearest.n")).alias("form_n")
        )
    )
    links = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:  # every step doubles how far a link reaches, and no chain is longer than log(n)
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = settled(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        links = stepped.drop("moved")
        if stepped.where("moved").isEmpty():
            break
    return (
        words.join(found, "word", "left").join(links, "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
    )
