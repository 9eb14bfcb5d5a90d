"""A Merkle tree over a dataset's rows, with a proof for every row.

The leaves of a group, such as a source, stand in the order of their ids. No leaf is sorted
for that. The ids of each group are merged into compressed bitmaps: words of 64 bits, of
which only those with a bit are kept. A directory of bit counts tells how many ids lie
before each word, so a row's place is a lookup and the number of bits below its own. From
the place follow the run and the slot in it; each level gathers its hashes in arrays by slot
and leaves one hash for a run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campusflow.llm.common import settled

FANOUT = 16
BLOCK_BITS = 10  # a block of the directory covers 2^10 words


def leaf_hash(*values: Column) -> Column:
    """SHA-256 over a row's values, each with its length in bytes so that none runs into the next."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def running_totals(df: DataFrame, order: list[str], amount: str, into: str) -> DataFrame:
    """``df`` with the sum of ``amount`` over all rows before it in ``order``.

    Rows are dealt by range. Each task sums its own, and only one total for each task
    reaches the driver.
    """

    def within_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, task = 0, TaskContext.get().partitionId()
        for batch in batches:
            values = batch.column(amount).to_numpy()
            before = total + np.cumsum(values) - values
            total += int(values.sum())
            columns = [*batch.columns, pa.array(before, pa.int64()), pa.array(np.full(len(values), task), pa.int32())]
            yield pa.record_batch(columns, [*batch.schema.names, into, "task"])

    schema = T.StructType([*df.schema.fields, T.StructField(into, T.LongType()), T.StructField("task", T.IntegerType())])
    parts = settled(df.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(within_task, schema))
    totals = sorted(parts.groupBy("task").agg(F.max(F.col(into) + F.col(amount))).collect())
    starts = np.cumsum([0, *[total for _, total in totals]]).tolist()
    if not totals:
        return parts.drop("task")
    start = F.element_at(F.create_map(*[F.lit(x) for (task, _), at in zip(totals, starts) for x in (task, at)]), F.col("task"))
    return parts.withColumn(into, F.col(into) + start).drop("task")


def positions(leaves: DataFrame) -> DataFrame:
    """``leaves`` (``group``, ``id``, ...) with ``at``, the number of the group's ids below theirs.

    A null id comes before all others. Equal ids of a group share a place.
    """
    placed = leaves.withColumns(
        {
            "word": F.coalesce(F.shiftright("id", 6), F.lit(-(1 << 58))),
            "bit": F.coalesce(F.col("id").bitwiseAND(63), F.lit(0)).cast("int"),
        }
    )
    bitmaps = placed.groupBy("group", "word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    bitmaps = settled(bitmaps.withColumns({"block": F.shiftright("word", BLOCK_BITS), "size": F.bit_count("bits").cast("long")}))
    blocks = running_totals(bitmaps.groupBy("group", "block").agg(F.sum("size").alias("size")), ["group", "block"], "size", "before")
    starts = blocks.groupBy("group").agg(F.min("before").alias("start"))
    directory = blocks.join(starts, "group").select("group", "block", (F.col("before") - F.col("start")).alias("before"))
    in_block = Window.partitionBy("group", "block").orderBy("word")
    ranks = bitmaps.withColumn("earlier", F.sum("size").over(in_block) - F.col("size")).join(directory, ["group", "block"])
    ranks = ranks.select("group", "word", "bits", (F.col("before") + F.col("earlier")).alias("before"))
    below = F.bit_count(F.expr("bits & ~shiftleft(-1L, bit)"))
    return placed.join(ranks, ["group", "word"]).withColumn("at", F.col("before") + below).drop("word", "bit", "bits", "before")


def levels(nodes: DataFrame) -> list[DataFrame]:
    """Runs of a tree for each group of ``nodes`` (``group``, ``at``, ``hash``), from the leaves up.

    A run has its number, its hashes by slot, and ``top`` where its only node is the group's
    last. Where several nodes claim a slot, the one with the least hash gets it.
    """
    slots = F.array_compact(F.array(*[F.min(F.when(F.col("slot") == i, F.col("hash"))) for i in range(FANOUT)]))
    found = []
    while not found or not nodes.isEmpty():
        numbered = nodes.select("group", F.shiftright("at", 4).alias("run"), F.col("at").bitwiseAND(FANOUT - 1).alias("slot"), "hash")
        runs = numbered.groupBy("group", "run").agg(slots.alias("slots"))
        runs = settled(runs.withColumn("top", (F.col("run") == 0) & (F.size("slots") == 1)))
        found.append(runs)
        nodes = runs.where("NOT top").select("group", F.col("run").alias("at"), F.sha2(F.array_join("slots", ""), 256).alias("hash"))
    return found


def tops(runs: list[DataFrame]) -> DataFrame:
    """``(group, hash)`` of the last node of each group."""
    return reduce(DataFrame.unionByName, [r.where("top").select("group", F.col("slots")[0].alias("hash")) for r in runs])


def path_from(slot: Column) -> Column:
    """Siblings of a run's node before and after it, and those of all levels above."""
    before, after = F.slice("slots", F.lit(1), slot), F.slice("slots", slot + 2, F.lit(FANOUT))
    here = F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))
    return F.when(F.col("top"), F.col("above")).otherwise(F.concat(F.array(here), F.col("above")))


def with_paths(runs: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest runs with the path ``above`` each, given the paths above the groups' last nodes."""
    parents = None
    for level in reversed(runs):
        opened = level.where("top").join(above, "group")
        if parents is not None:
            opened = opened.unionByName(level.where("NOT top").join(parents, ["group", "run"]))
        slot = F.posexplode("slots").alias("slot", "hash")
        nodes = opened.select("*", slot).select("group", (F.col("run") * FANOUT + F.col("slot")).alias("run"), path_from(F.col("slot")).alias("above"))
        parents = nodes
    return opened


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to by the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def siblings_hash(path: Column) -> Column:
    """One hash over all siblings on a path, from the leaf's to those below the root."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def with_proofs(rows: DataFrame, leaf_col: str, id_col: str = "doc_id", group_col: str = "source", into: str = "proof") -> DataFrame:
    """``rows`` with ``into``: the ``subroot`` of their group, the ``root`` of all, and the ``path`` between.

    Groups are text and stand under the root in byte order, null first. A row is proved if
    ``fold`` of its leaf and path gives the root. Of different rows that share group and id
    only the one with the least leaf hash is in the tree, and the others are not proved;
    copies are. An empty table gives an empty result.
    """
    group = F.when(F.col(group_col).isNull(), "").otherwise(F.concat(F.lit("="), group_col))
    leaves = settled(rows.select(group.alias("group"), F.col(id_col).cast("long").alias("id"), F.col(leaf_col).alias("hash"), F.struct("*").alias("row")))
    placed = settled(positions(leaves))
    lower = levels(placed)
    subroots = settled(tops(lower))
    ordered = settled(running_totals(subroots.withColumn("one", F.lit(1).cast("long")), ["group"], "one", "at"))
    upper = levels(ordered.select(F.lit("").alias("group"), "at", "hash"))
    root = tops(upper).first()
    nothing = F.expr("CAST(array() AS array<struct<before: string, after: string>>)")
    paths = with_paths(upper, tops(upper).select("group", nothing.alias("above")))
    paths = paths.select("*", F.posexplode("slots").alias("slot", "hash")).select((F.col("run") * FANOUT + F.col("slot")).alias("at"), path_from(F.col("slot")).alias("above"))
    above = settled(ordered.join(paths, "at").select("group", F.col("hash").alias("subroot"), "above"))
    opened = with_paths(lower, above.select("group", "above")).join(above.select("group", "subroot"), "group")
    placed = placed.select("group", F.shiftright("at", 4).alias("run"), F.col("at").bitwiseAND(FANOUT - 1).cast("int").alias("slot"), "row")
    proof = F.struct("subroot", F.lit(root["hash"] if root else None).cast("string").alias("root"), path_from(F.col("slot")).alias("path"))
    return placed.join(opened, ["group", "run"]).select("row.*", proof.alias(into))
