"""Quality rules kept in a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements and one
integer whose bits name the rules that failed. A policy is a versioned set of rules, so
changing what is kept, or asking what each rule costs, needs the ledger but not the texts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.llm.common import SPACES

# Name and failure condition of every rule, over the fields of the measurements. A rule's
# position is its bit: append new rules, never reorder.
RULES: tuple[tuple[str, Callable[[Column], Column]], ...] = (
    ("few_words", lambda m: m["n_words"] < 50),
    ("repeated_words", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
    ("symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    ("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    ("short_words", lambda m: m["word_chars"] < 2 * m["n_words"]),
    ("long_words", lambda m: m["word_chars"] > 15 * m["n_words"]),
)

# Rules of each policy version.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols", "repeated_lines", "short_words", "long_words"),
}


def policy_bits(policy: str) -> int:
    """The failure bits that a policy looks at."""
    positions = {name: i for i, (name, _) in enumerate(RULES)}
    return sum(1 << positions[name] for name in POLICIES[policy])


def _covered(places: Column) -> Column:
    """Words in three-word windows that start at the given places, each counted once."""
    return F.aggregate(
        F.sort_array(places),
        F.struct(F.lit(0).alias("covered"), F.lit(-3).alias("last")),
        lambda so_far, at: F.struct(
            (so_far["covered"] + F.least(F.lit(3), at - so_far["last"])).alias("covered"), at.alias("last")
        ),
        lambda so_far: so_far["covered"],
    )


def with_ledger(docs: DataFrame, text_col: str = "text", into: str = "quality_ledger") -> DataFrame:
    """``docs`` with a struct column of measurements and ``failed``, the bits of failed rules.

    Words are separated by ASCII white space. A null text is measured as one without words;
    such a text fails ``few_words`` alone. A column already named ``into`` is replaced.

    Repeated three-word windows are found by their hashes. Only texts that have any pay for
    sorting them. Intermediate results are columns of their own, named after ``into``, so
    that Spark computes each once.
    """
    words, lines, windows, ordered = (f"{into} {part}" for part in ("words", "lines", "windows", "ordered"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    after = F.slice(F.col(words), F.lit(2), F.size(words)), F.slice(F.col(words), F.lit(3), F.size(words))
    repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    equal_neighbours = F.zip_with(
        F.col(ordered), F.slice(F.col(ordered), F.lit(2), F.size(ordered)),
        lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"])),
    )
    measured = (
        docs.withColumn(words, F.array_remove(F.split(text, SPACES), ""))
        .withColumn(lines, F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
        .withColumn(windows, F.transform(F.arrays_zip(words, *after), lambda window: F.xxhash64(window)))
        .withColumn(windows, F.slice(F.col(windows), F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))))
        .withColumn(
            ordered,
            F.when(repeats, F.sort_array(F.transform(windows, lambda h, at: F.struct(h.alias("hash"), at.alias("at"))))),
        )
        .withColumn(
            into,
            F.struct(
                # A value Spark may not compute twice: filters on the ledger then read it instead of repeating it.
                F.monotonically_increasing_id().alias("row"),
                F.size(words).cast("long").alias("n_words"),
                F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                (F.size(F.split(text, r"[#*$%&|<>]")) - 1).cast("long").alias("n_symbols"),
                F.size(lines).cast("long").alias("n_lines"),
                (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
                F.coalesce(_covered(F.array_distinct(F.flatten(F.array_compact(equal_neighbours)))), F.lit(0))
                .cast("long").alias("n_repeat_words"),
            ),
        )
        .drop(words, lines, windows, ordered)
    )
    part = F.col(into)
    bits = [F.when(fails(part), F.lit(1 << i)).otherwise(0) for i, (_, fails) in enumerate(RULES)]
    return measured.withColumn(into, part.withField("failed", reduce(lambda a, b: a.bitwiseOR(b), bits)))


def passes(policy: str, ledger: str = "quality_ledger") -> Column:
    """Whether a document fails none of the policy's rules."""
    return F.col(ledger)["failed"].bitwiseAND(F.lit(policy_bits(policy))) == 0


def ablation(ledger: DataFrame, policy: str, column: str = "quality_ledger") -> DataFrame:
    """``(rule, rejected, rejected_alone)`` for every rule of a policy.

    ``rejected_alone`` counts the documents that would be kept without the rule. The ledger
    is folded to one row per combination of failed rules first, at most 2^rules rows.
    """
    combos = ledger.groupBy(F.col(column)["failed"].bitwiseAND(F.lit(policy_bits(policy))).alias("failed")).count()
    rules = F.array(
        *[F.struct(F.lit(name).alias("rule"), F.lit(1 << i).alias("bit")) for i, (name, _) in enumerate(RULES) if name in POLICIES[policy]]
    )
    return (
        combos.select("failed", "count", F.explode(rules).alias("r"))
        .groupBy("r.rule")
        .agg(
            F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("rejected"),
            F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("rejected_alone"),
        )
    )
