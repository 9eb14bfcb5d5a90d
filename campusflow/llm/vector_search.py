"""Nearest neighbours by inner product through multi-index hashing.

Vectors get binary codes: the signs after rotations learned to lose little by taking
signs. A code is split into substrings, each with its own sorted index. If two codes
differ in few bits, some substring differs in at most one, so looking up each substring
and its one-bit variants retrieves every code within ``SURE`` bits (the pigeonhole
principle). Retrieved vectors are ranked by their exact inner product.

Whether that radius was wide enough follows from the similarity of the k-th neighbour
found, as the share of differing bits grows with the angle. Queries without k neighbours
that close are run again with the radius their neighbours call for. Such balls hold more
keys than there are codes, so all codes are compared instead of looked up.

Inner products become angles by giving every vector one more coordinate that lifts it to
the length of the longest.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow.llm.common import settled

BITS = 256
PIECE = 16
PIECES = BITS // PIECE
SURE = 2 * PIECES - 1  # bits within which one-bit variants of the substrings find every code
MARGIN = 1.65  # standard deviations of the bit distance that the radius allows for
LEARN_ROWS = 8192
BLOCK_ROWS = 8192
BLOCK_QUERIES = 4096
SLICE = 128
PAIRS_AT_ONCE = 1 << 16


def learn_rotations(sample: np.ndarray, seed: int = 11) -> np.ndarray:
    """``BITS`` directions, from as many rotations as needed, each fitted to its own signs."""
    rng = np.random.default_rng(seed)
    width, found = sample.shape[1], []
    while sum(r.shape[1] for r in found) < BITS:
        rotation = np.linalg.qr(rng.normal(size=(width, width)))[0]
        for _ in range(25 if len(sample) else 0):
            left, _, right = np.linalg.svd(sample.T @ np.sign(sample @ rotation))
            rotation = left @ right
        found.append(rotation)
    return np.concatenate(found, axis=1)[:, :BITS]


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more coordinate that brings each to length ``longest``."""
    rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))
    return np.column_stack([vectors, rest]) / longest


def _codes(points: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    return np.packbits(points @ rotations > 0, axis=1)


def _radius(cosine: np.ndarray) -> np.ndarray:
    """Bits within which neighbours at least this similar lie, but for rare exceptions."""
    share = np.arccos(np.clip(cosine, -1, 1)) / math.pi
    return BITS * share + MARGIN * np.sqrt(BITS * share * (1 - share))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a.view(np.uint64) ^ b.view(np.uint64)).sum(-1, dtype=np.int16)


class _Block:
    """The vectors of one block with an index per code substring."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray):
        self.ids, self.vectors, self.codes = ids, vectors, codes
        pieces = codes.view(np.uint16)
        self.order = np.argsort(pieces, axis=0, kind="stable")
        self.keys = np.take_along_axis(pieces, self.order, axis=0)

    def look_up(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, row) of all codes within ``SURE`` bits."""
        flips = np.array([0] + [1 << bit for bit in range(PIECE)], np.uint16)
        found = []
        for piece in range(PIECES):
            keys = self.keys[:, piece]
            wanted = (codes.view(np.uint16)[:, piece, None] ^ flips).ravel()
            first, end = np.searchsorted(keys, wanted, "left"), np.searchsorted(keys, wanted, "right")
            size = end - first
            at = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
            query = np.repeat(np.arange(len(wanted)) // len(flips), size)
            found.append(query * len(self.ids) + self.order[at, piece])
        query, row = np.divmod(np.unique(np.concatenate(found)), len(self.ids))
        near = _distances(codes[query], self.codes[row]) <= SURE
        return query[near], row[near]

    def best(
        self, query: np.ndarray, row: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int, least: np.ndarray | None = None
    ) -> pd.DataFrame:
        """The ``k`` best of the pairs per query by exact inner product, leaving out a query's own row.

        ``least`` is a score per query that ``k`` pairs are known to reach.
        """
        other = self.ids[row] != ids[query]
        query, row = query[other], row[other]
        score = np.concatenate(
            [np.zeros(0)]
            + [
                np.einsum("ij,ij->i", vectors[query[i : i + PAIRS_AT_ONCE]], self.vectors[row[i : i + PAIRS_AT_ONCE]])
                for i in range(0, len(row), PAIRS_AT_ONCE)
            ]
        )
        if least is not None:
            high = score >= least[query]
            query, row, score = query[high], row[high], score[high]
        order = np.lexsort((self.ids[row], -score, query))
        query, row, score = query[order], row[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        top = rank < k
        return pd.DataFrame({"at": query[top], "query_id": ids[query[top]], "vec_id": self.ids[row[top]], "score": score[top]})

    def scan(self, codes: np.ndarray, ids: np.ndarray, vectors: np.ndarray, longest: float, k: int) -> pd.DataFrame:
        """The ``k`` best of all codes within the radius that the nearest codes call for."""
        away = _distances(codes[:, None], self.codes[None])
        ahead = min(k + 1, len(self.ids))
        nearest = np.argpartition(away, ahead - 1, axis=1)[:, :ahead]
        first = self.best(np.repeat(np.arange(len(ids)), ahead), nearest.ravel(), ids, vectors, k)
        worst = first.groupby("at")["score"].min().reindex(range(len(ids)), fill_value=-np.inf).to_numpy()
        full = first.groupby("at").size().reindex(range(len(ids)), fill_value=0).to_numpy() >= k
        lengths = np.linalg.norm(vectors, axis=1) * longest
        radius = np.where(full, _radius(np.where(full, worst, 0) / lengths), BITS)
        query, row = np.nonzero(away <= radius[:, None])
        return self.best(query, row, ids, vectors, k, np.where(full, worst, -np.inf))


def nearest_neighbours(
    rows: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows of largest inner product per query.

    ``rows`` are all candidates and ``queries`` the rows to search for; a query never finds
    its own id. Ties go to the smaller id. Vectors that are null or zero, hold a null or
    non-finite component, or differ in length from most others take no part. Of rows with
    the same id the smallest vector counts. Rotations are learned from ``LEARN_ROWS`` rows;
    every row is indexed. Rows and queries meet in blocks of bounded size.
    """
    spark = rows.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        fine = F.forall(F.col("v"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (
            df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
            .where(F.col("id").isNotNull() & fine & F.exists("v", lambda x: x != 0))
            .groupBy("id").agg(F.min("v").alias("v"))
        )

    found_type = "query_id long, vec_id long, score double"
    index = settled(usable(rows))
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    shape = (
        index.groupBy(F.size("v").alias("width"))
        .agg(F.count("*").alias("n"), F.sqrt(F.max(square)).alias("longest"))
        .orderBy(F.desc("n"), "width").first()
    )
    if shape is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width, longest = shape["width"], shape["longest"]
    index = index.where(F.size("v") == width)
    asked = settled(usable(queries).where(F.size("v") == width))
    learned = index.orderBy(F.xxhash64("id"), "id").limit(LEARN_ROWS).select("v").toPandas()
    rotations = learn_rotations(_lifted(np.stack(learned["v"].to_numpy()), longest))
    blocks = -(-shape["n"] // BLOCK_ROWS)

    def search(wanted: DataFrame, near_only: bool) -> DataFrame:
        groups = max(1, -(-wanted.count() // BLOCK_QUERIES))

        def meet(stored: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
            if not len(stored) or not len(asking):
                return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
            vectors = np.stack(stored["v"].to_numpy())
            block = _Block(stored["id"].to_numpy(), vectors, _codes(_lifted(vectors, longest), rotations))
            ids, sought = asking["id"].to_numpy(), np.stack(asking["v"].to_numpy())
            lengths = np.linalg.norm(sought, axis=1, keepdims=True)
            codes = _codes(np.column_stack([sought / lengths, np.zeros(len(ids))]), rotations)
            found = []
            for i in range(0, len(ids), SLICE):
                part = slice(i, i + SLICE)
                if near_only:
                    found.append(block.best(*block.look_up(codes[part]), ids[part], sought[part], k))
                else:
                    found.append(block.scan(codes[part], ids[part], sought[part], longest, k))
            return pd.concat(found)[["query_id", "vec_id", "score"]]

        def spread(df: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
            return df.select(
                "id", "v", F.pmod(F.xxhash64("id"), F.lit(own_count)).alias(own),
                F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_count - 1).cast("long"))).alias(other),
            )

        stored = spread(index, "block", blocks, "asking", groups).groupBy("block", "asking")
        asking = spread(wanted, "asking", groups, "block", blocks).groupBy("block", "asking")
        return stored.cogroup(asking).applyInPandas(meet, found_type)

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def ranked(df: DataFrame) -> DataFrame:
        return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    close = settled(ranked(search(asked, near_only=True)))
    share = F.acos(F.least(F.lit(1.0), F.col("score") / F.col("reach"))) / math.pi
    done = (
        close.where(F.col("rank") == k).join(asked.select(F.col("id").alias("query_id"), (F.sqrt(square) * longest).alias("reach")), "query_id")
        .where(BITS * share + MARGIN * F.sqrt(BITS * share * (1 - share)) <= SURE)
        .select("query_id")
    )
    done = settled(done)
    rest = settled(asked.join(done, F.col("id") == F.col("query_id"), "left_anti"))
    far = ranked(search(rest, near_only=False))
    return close.join(done, "query_id", "left_semi").unionByName(far).select("query_id", "rank", "vec_id", "score")
