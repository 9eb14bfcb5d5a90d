"""Near-duplicate texts by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; a bit is set when it is set in more than half of the hashes of
the text's word shingles, so similar texts differ in few bits. Equal fingerprints are
folded first. To find the others that differ in few bits, each half of a fingerprint is
filed under its own value and the values that differ from it in one bit. Two halves that
differ in up to two bits then share a value, and two fingerprints within the distance
agree that closely in at least one half. Fingerprints that share a value are compared in
full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.common import settled

HASH_SEED = 42
HALF = 32
CROWD = 4096  # fingerprints under one value that are compared in one piece
SHORT_RUN = 16
HASHES_AT_ONCE = 1 << 18


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of a text as an unsigned 64-bit integer; 0 for a text without words.

    A-Z are lower-cased, words are separated by ASCII white space, and a text with fewer
    words than a shingle counts as one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle, len(words))
    starts, ends = starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), HASHES_AT_ONCE):
        part = slice(at, at + HASHES_AT_ONCE)
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts[part], ends[part])], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(starts)).view(">u8")[0])


def _filed(max_distance: int) -> DataFrame:
    """Expressions for the values a fingerprint ``fp`` is filed under.

    With the values one bit away, halves up to two bits apart meet. A distance of five or
    less leaves one half with at most two differing bits.
    """
    if not 0 <= max_distance <= 5:
        raise ValueError("max_distance must be between 0 and 5")
    low = F.col("fp").bitwiseAND(F.lit((1 << HALF) - 1))
    high = F.shiftrightunsigned("fp", HALF)
    flips = [0] + [1 << bit for bit in range(HALF)]
    first = [low.bitwiseXOR(F.lit(flip)) for flip in flips]
    # Up to four bits: either the low halves differ in two at most, or the high halves in one.
    # For one bit it is enough that the half without the bit looks up the value with it.
    second = [high] + [
        F.when(high.bitwiseAND(F.lit(flip)) == 0, high.bitwiseXOR(F.lit(flip))) for flip in flips[1:]
    ]
    if max_distance == 5:
        second = [high.bitwiseXOR(F.lit(flip)) for flip in flips]
    return F.array(*first, *[value.bitwiseOR(F.lit(1 << HALF)) for value in second])


def _spanning_links(prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what pairs within the distance connect, at most one per fingerprint."""
    left, ends_a, ends_b = prints, [], []
    while len(left) > 1:
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            node = frontier.pop()
            near = np.bitwise_count(left ^ node) <= max_distance
            if near.any():
                found = left[near]
                ends_a.append(np.full(len(found), node)), ends_b.append(found)
                frontier.extend(found)
                left = left[~near]
    if not ends_a:
        return prints[:0], prints[:0]
    return np.concatenate(ends_a), np.concatenate(ends_b)


def _links(values: np.ndarray, prints: np.ndarray, max_distance: int) -> pd.DataFrame:
    """Links between fingerprints of the same value; ``values`` is sorted."""
    edges = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))
    sizes = np.diff(edges)
    ends_a, ends_b = [], []
    for start, size in zip(edges[:-1][sizes > SHORT_RUN], sizes[sizes > SHORT_RUN]):
        a, b = _spanning_links(np.unique(prints[start : start + size]), max_distance)
        ends_a.append(a), ends_b.append(b)
    short = np.repeat((sizes > 1) & (sizes <= SHORT_RUN), sizes)
    values, prints = values[short], prints[short]
    for step in range(1, SHORT_RUN):
        a, b = prints[:-step], prints[step:]
        near = (values[:-step] == values[step:]) & (np.bitwise_count(a ^ b) <= max_distance) & (a != b)
        ends_a.append(a[near]), ends_b.append(b[near])
        if len(prints) <= step + 1:
            break
    a, b = np.concatenate(ends_a).view(np.int64), np.concatenate(ends_b).view(np.int64)
    return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)}).drop_duplicates()


def _link_runs(max_distance: int):
    """Function for ``mapInPandas`` over rows sorted by ``(value, part)``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            last = (batch["value"] == batch["value"].iloc[-1]) & (batch["part"] == batch["part"].iloc[-1])
            if last.all() and waiting and waiting[-1][["value", "part"]].iloc[-1].equals(batch[["value", "part"]].iloc[-1]):
                waiting.append(batch)
                continue
            yield from linked(pd.concat([*waiting, batch[~last]]))
            waiting = [batch[last]]
        if waiting:
            yield from linked(pd.concat(waiting))

    def linked(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        if len(rows) > 1:
            runs = (rows["value"].diff().ne(0) | rows["part"].diff().ne(0)).cumsum().to_numpy()
            yield _links(runs, rows["fp"].to_numpy(np.int64).view(np.uint64), max_distance)

    return run


def close_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints ``fp`` that differ in few bits.

    Every pair within the distance is connected by the links, directly or through others;
    groups in which all are close yield one link per member instead of all pairs. A value
    with very many fingerprints is divided: its blocks are compared two by two in tasks of
    bounded size.
    """
    filed = prints.select(F.explode(_filed(max_distance)).alias("value"), "fp").where(F.col("value").isNotNull())
    crowded = settled(
        filed.groupBy("value").count().where(F.col("count") > CROWD)
        .select("value", F.ceil(F.col("count") / (CROWD // 2)).alias("blocks"))
    )
    parts = filed.withColumn("part", F.lit(0).cast("long"))
    if not crowded.isEmpty():
        block = F.pmod(F.xxhash64("fp"), F.col("blocks"))
        other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
        parts = (
            filed.join(crowded, "value", "left_anti").withColumn("part", F.lit(0).cast("long"))
        ).unionByName(
            filed.join(crowded, "value")
            .select("value", "fp", "blocks", block.alias("own"), other.alias("other"))
            .select("value", "fp", (F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")).alias("part"))
        )
    return (
        parts.repartition("value", "part")
        .sortWithinPartitions("value", "part")
        .mapInPandas(_link_runs(max_distance), "a long, b long")
        .distinct()
    )


def connected(links: DataFrame) -> DataFrame:
    """``(node, root)``: the smallest node of the component of every node in links ``(a, b)``.

    Each round gives a node the smallest root among its neighbours and then that root's own
    root. Rounds go on until no root changes; each is stored, so a lost executor costs one
    round at most.
    """
    both = settled(
        links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")),
                                       F.struct("a", F.col("a").alias("b")), F.struct(F.col("b").alias("a"), "b"))).alias("link"))
        .select("link.a", "link.b").distinct()
    )
    roots = settled(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")))
    total = None
    while True:
        offered = both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("offer"))
        above = roots.select(F.col("node").alias("offer"), "root")
        roots = settled(offered.join(above, "offer").select(F.col("a").alias("node"), "root"))
        now = roots.agg(F.sum(F.col("root").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return roots
        total = now


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_distance: int = 4
) -> DataFrame:
    """``(id, fingerprint, component_id)``: one row per document with its group of near-duplicates.

    Two texts are linked when their fingerprints differ in at most ``max_distance`` bits; a
    group is everything reachable over links, named by its smallest id. Texts without words
    share fingerprint zero and are linked like any other. Rows with a null id take part but
    never name a group, unless it has no other id. Only ids and fingerprints are shuffled.
    """

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    marked = settled(docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col)).alias("fp")))
    prints = settled(marked.groupBy("fp").agg(F.min("id").alias("first_id")))
    roots = connected(close_fingerprints(prints.select("fp"), max_distance))
    rooted = prints.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(names, "root").select("fp", "component_id")
    return marked.join(groups, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
