"""Text-quality scores from document statistics.

A text is described by a dozen statistics (lengths, character classes, repetition). Random
Fourier features of these approximate a Gaussian kernel, a ridge regression on them is
fitted from normal equations that tasks sum over their rows, and an isotonic curve turns
the regression's output into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.llm.common import labelled_texts, settled

STATISTICS = (
    "log_words", "log_chars", "word_length", "symbols", "exclamations", "uppercase", "digits",
    "punctuation", "non_ascii", "distinct_words", "echoed_words", "repeated_windows", "repeated_lines",
)
FEATURES = 200
RIDGE = 1e-3
ROWS_AT_ONCE = 500
BINS = 400
CALIBRATION_FOLDS = 4


def _byte_classes() -> np.ndarray:
    """One row per byte value, one column per class: symbol, !, upper case, digit, punctuation, non-ASCII."""
    table = np.zeros((256, 6))
    for column, members in enumerate((b"#*$%&|<>@^~{}[]\\=+_", b"!", range(65, 91), range(48, 58), b".,;:?", range(128, 256))):
        table[list(members), column] = 1
    return table


_CLASSES = _byte_classes()


def statistics(text: str | None) -> list[float]:
    """The values named in ``STATISTICS``; all zero for a null text or one without words."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(STATISTICS)
    n = len(words)
    raw = text.encode("utf-8", "surrogatepass")
    classes = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _CLASSES
    letters = sum(map(len, words))
    lines = [line for line in text.split("\n") if line.strip()]
    windows = max(n - 2, 1)
    return [
        math.log1p(n),
        math.log1p(len(text)),
        min(letters / n, 50.0),
        min(classes[0] / n, 5.0),
        min(classes[1] / n, 5.0),
        classes[2] / letters,
        classes[3] / letters,
        min(classes[4] / n, 5.0),
        classes[5] / len(raw),
        len(set(words)) / n,
        sum(map(eq, words, words[1:])) / n,
        1 - len(set(zip(words, words[1:], words[2:]))) / windows if n > 2 else 0.0,
        1 - len(set(lines)) / len(lines),
    ]


class QualityModel:
    """Standardisation, random features, ridge weights and calibration curve."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = mean, scale
        self.directions = rng.normal(size=(len(mean), FEATURES)) / math.sqrt(len(mean))
        self.phases = rng.uniform(0, 2 * math.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)
        self.knots, self.levels = np.array([0.0]), np.array([0.5])

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Random Fourier features of rows of statistics, with a constant column."""
        z = np.clip((stats - self.mean) / self.scale, -8, 8)
        cosines = np.cos(z @ self.directions + self.phases) * math.sqrt(2 / FEATURES)
        return np.column_stack([cosines, np.ones(len(z))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        """Uncalibrated scores, a few rows at a time because features take far more room than statistics."""
        parts = [self.features(stats[i : i + ROWS_AT_ONCE]) @ self.weights for i in range(0, len(stats), ROWS_AT_ONCE)]
        return np.concatenate(parts) if parts else np.zeros(0)

    def probabilities(self, texts: pd.Series) -> pd.Series:
        """Calibrated probability that each text is of good quality."""
        if not len(texts):
            return pd.Series([], dtype=float)
        stats = np.array([statistics(t) for t in texts])
        return pd.Series(np.clip(np.interp(self.raw(stats), self.knots, self.levels), 0, 1))

    def score(self, text_col: str) -> Column:
        """Column of quality probabilities of a text column."""

        @F.pandas_udf("double")
        def quality(texts: pd.Series) -> pd.Series:
            return self.probabilities(texts)

        return quality(F.col(text_col))


def isotonic(totals: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Non-decreasing means closest to ``totals / weights``: neighbours that fall are pooled."""
    blocks: list[list[float]] = []
    for total, weight in zip(totals, weights):
        blocks.append([total, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, weight, size = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + weight, blocks[-1][2] + size]
    return np.concatenate([np.full(int(size), total / weight) for total, weight, size in blocks])


def fit_quality(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", max_labelled: int = 20_000, id_col: str = "doc_id"
) -> QualityModel:
    """Train on at most ``max_labelled`` labelled texts; a quarter of them fix the calibration.

    Each task sums its rows' share of the normal equations, so the driver receives a few
    matrices of fixed size and never a text or a row of statistics. Without labelled texts
    every score is one half.
    """

    @F.pandas_udf("array<double>")
    def describe(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts])

    texts = labelled_texts(docs, labels, label_col, max_labelled, id_col)
    rows = settled(
        texts.select(
            describe("text").alias("stats"), "label", (F.pmod(F.xxhash64("id"), F.lit(CALIBRATION_FOLDS)) == 0).alias("held")
        )
    )
    width = len(STATISTICS)
    moments = rows.select(
        *[F.avg(F.col("stats")[i]).alias(f"m{i}") for i in range(width)],
        *[F.stddev_pop(F.col("stats")[i]).alias(f"s{i}") for i in range(width)],
    ).first()
    if moments["m0"] is None:
        return QualityModel(np.zeros(width), np.ones(width))
    spread = np.array([moments[f"s{i}"] for i in range(width)])
    model = QualityModel(np.array([moments[f"m{i}"] for i in range(width)]), np.where(spread > 1e-6, spread, 1.0))

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gram, target = np.zeros((FEATURES + 1, FEATURES + 1)), np.zeros(FEATURES + 1)
        for batch in batches:
            for i in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.iloc[i : i + ROWS_AT_ONCE]
                x = model.features(np.stack(part["stats"].to_numpy()))
                gram += x.T @ x
                target += x.T @ part["label"].to_numpy(float)
        yield pd.DataFrame({"sums": [np.append(gram.ravel(), target)]})

    fitted = rows.where(~F.col("held")).select("stats", "label").coalesce(8)  # few small rows, and a matrix for each task
    parts = fitted.mapInPandas(equations, "sums array<double>").collect()
    sums = np.sum([p["sums"] for p in parts], axis=0)
    gram, target = sums[: -(FEATURES + 1)].reshape(FEATURES + 1, -1), sums[-(FEATURES + 1) :]
    count = max(gram[-1, -1], 1.0)
    model.weights = np.linalg.solve(gram + RIDGE * count * np.eye(FEATURES + 1), target)

    @F.pandas_udf("double")
    def regression(stats: pd.Series) -> pd.Series:
        return pd.Series(model.raw(np.stack(stats.to_numpy())) if len(stats) else [], dtype=float)

    step = 2.0 / BINS
    bins = (
        rows.where("held")
        .groupBy(F.floor(F.least(F.greatest(regression("stats"), F.lit(-0.5)), F.lit(1.5)) / step).alias("bin"))
        .agg(F.count("*").alias("n"), F.sum("label").alias("good"))
        .orderBy("bin")
        .toPandas()
    )
    if len(bins):
        model.knots = (bins["bin"].to_numpy(float) + 0.5) * step
        model.levels = isotonic(bins["good"].to_numpy(float), bins["n"].to_numpy(float))
    else:
        model.knots, model.levels = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return model
