"""Toxicity scores from class-conditional Kneser-Ney language models.

Two pairs of models are trained, each with one model of texts labelled toxic and one of
ordinary texts. One pair predicts letters from the three characters before them, which
recognises an insult in forms never seen before. The other predicts whole words, which
tells apart expressions made of ordinary syllables. Rare letter sequences and words back
off to counts that both classes share, which keeps them from counting as evidence for
either side.

A text is judged by its most suspicious passage: log-likelihoods under both models of a
pair are compared over windows of fixed length, six characters or one word, divided by that
length. A few insults in a long text therefore weigh as much as in a short one.

Letters are mapped to 31 codes and everything else to a word boundary, so the letter models
are a table of 32^4 numbers however large the corpus is. Words are counted by a 63-bit hash.
Spark adds up their counts and works out their ratios. The model takes only the words that
speak clearly for a toxic text, since all others count as no evidence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.llm.common import labelled_texts, settled

CODES = 32
ORDER = 4
CELLS = CODES**ORDER
DISCOUNT = 1.5  # taken off every count, or the whole count where it is less
WINDOW = 6
RARE = 3  # discount on the number of texts with a word
CLEAR = 1.0  # least log-likelihood ratio of a word that counts as evidence
CALIBRATION_FOLDS = 4
WORDS_AT_ONCE = 1 << 18
SLICE = 1 << 22  # characters handled at once, which bounds memory for very long texts
_WORD = re.compile(r"[^\W\d_]+")


@cache
def _letter_codes() -> np.ndarray:
    """Code per character below U+10000: 0 for non-letters, a-z as 1-26, others 27-31."""
    codes = np.zeros(1 << 16, np.uint8)
    for point in range(1 << 16):
        char = chr(point)
        if char.isalpha():
            low = ord(char.lower()[0])
            codes[point] = low - 96 if 97 <= low <= 122 else 27 + low % 5
    return codes


def _grams(text: str) -> Iterator[np.ndarray]:
    """Numbers of the text's four-character sequences, in slices; runs of non-letters are one boundary."""
    tail = np.zeros(ORDER - 1, np.int32)
    for start in range(0, len(text) + 1, SLICE):
        points = np.frombuffer(text[start : start + SLICE].encode("utf-32-le", "surrogatepass"), "<u4")
        codes = _letter_codes()[np.minimum(points, (1 << 16) - 1)].astype(np.int32)
        if start + SLICE > len(text):
            codes = np.append(codes, 0)
        before = np.concatenate([tail[-1:], codes[:-1]])
        codes = np.concatenate([tail, codes[(codes > 0) | (before > 0)]]).astype(np.int32)
        if len(codes) >= ORDER:
            yield ((codes[:-3] * CODES + codes[1:-2]) * CODES + codes[2:-1]) * CODES + codes[3:]
        tail = codes[-(ORDER - 1) :]


def _passage_score(ratios: np.ndarray, text: str) -> float:
    """Highest mean log-likelihood ratio, per character, over windows of ``WINDOW`` characters."""
    best, carried = -np.inf, np.zeros(0)
    for grams in _grams(text):
        values = np.concatenate([carried, ratios[grams]])
        sums = np.concatenate([[0.0], np.cumsum(values)])
        if len(values) >= WINDOW:
            best = max(best, float((sums[WINDOW:] - sums[:-WINDOW]).max()))
        carried = values[-(WINDOW - 1) :]
    if best == -np.inf:
        best = float(carried.sum())
    return best / WINDOW


def _smoothed(counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Kneser-Ney estimate of the last character given those before it, interpolated with ``lower``."""
    total = counts.sum(-1, keepdims=True)
    discounts = np.minimum(counts, DISCOUNT)
    estimate = (counts - discounts + discounts.sum(-1, keepdims=True) * lower) / np.maximum(total, 1)
    return np.where(total > 0, estimate, lower)


def likelihood_ratios(counts: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio toxic : ordinary of every four-character sequence.

    ``counts`` holds the sequences' counts in ordinary texts (row 0) and toxic texts
    (row 1). Without texts of one class all ratios are zero.
    """
    if (counts.sum(1) == 0).any():
        return np.zeros(CELLS)
    by_class = counts.reshape(2, *[CODES] * ORDER)
    shared_three = (by_class.sum(0) > 0).sum(0)
    shared_two = (shared_three > 0).sum(0)
    shared_one = (shared_two > 0).sum(0)
    backoff = _smoothed(shared_two, (shared_one + 1) / (shared_one.sum() + CODES))
    logs = [np.log(_smoothed(c, _smoothed((c > 0).sum(0), backoff))) for c in by_class]
    return (logs[1] - logs[0]).reshape(-1)


def _word_keys(text: str) -> list[int]:
    """Negative hashes of the text's distinct words; letter sequences have numbers from 0 on."""
    words = set(_WORD.findall(text.lower()))
    return [-(xxhash.xxh64_intdigest(w.encode("utf-8", "surrogatepass")) >> 1) - 1 for w in words]


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts by class of letter sequences, and numbers of texts by class with each word."""
    letters = np.zeros((2, CELLS), np.int64)
    words: tuple[Counter[int], Counter[int]] = (Counter(), Counter())

    def word_rows() -> pd.DataFrame:
        keys = list(words[0].keys() | words[1].keys())
        rows = pd.DataFrame({"key": keys, "ordinary": [words[0][k] for k in keys], "toxic": [words[1][k] for k in keys]})
        for counts in words:
            counts.clear()
        return rows.astype("int64")

    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            for grams in _grams(text):
                np.add.at(letters[label], grams, 1)
            words[label].update(_word_keys(text))
            if len(words[0]) + len(words[1]) > WORDS_AT_ONCE:
                yield word_rows()
    yield word_rows()
    seen = np.flatnonzero(letters.any(0))
    yield pd.DataFrame({"key": seen, "ordinary": letters[0, seen], "toxic": letters[1, seen]})


class WordRatios:
    """Log-likelihood ratios toxic : ordinary of the words that speak clearly for a toxic text."""

    def __init__(self, keys: np.ndarray, ratios: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.ratios = np.append(keys[order], 0), np.append(ratios[order], 0).astype(np.float32)

    def highest(self, text: str) -> float:
        """Highest ratio of a word in the text, or 0 if none is clear."""
        keys = np.array(_word_keys(text), np.int64)
        at = np.searchsorted(self.keys, keys)
        return float(np.where(self.keys[at] == keys, self.ratios[at], 0).max(initial=0))


def word_ratios(counts: DataFrame) -> WordRatios:
    """Ratios of words in more than ``RARE`` texts, from ``(key, ordinary, toxic)``.

    Both classes give up to ``RARE`` of every word's count to a shared backoff, which deals
    it out again by the words' counts in all texts.
    """
    sums = counts.agg(*[F.coalesce(F.sum(e), F.lit(0)).cast("double") for c in ("ordinary", "toxic") for e in (F.col(c), F.least(F.col(c), F.lit(RARE)))])
    ordinary, ordinary_backoff, toxic, toxic_backoff = sums.first()
    if not ordinary or not toxic:
        return WordRatios(np.zeros(0, np.int64), np.zeros(0))
    shared = (F.col("ordinary") + F.col("toxic")) / (ordinary + toxic)

    def likelihood(column: str, backoff: float, total: float) -> Column:
        return (F.greatest(F.col(column) - RARE, F.lit(0)) + backoff * shared) / total

    ratio = F.log(likelihood("toxic", toxic_backoff, toxic) / likelihood("ordinary", ordinary_backoff, ordinary))
    clear = counts.where(F.col("ordinary") + F.col("toxic") > RARE).select("key", ratio.cast("float").alias("ratio")).where(F.col("ratio") >= CLEAR)
    found = clear.toPandas()
    return WordRatios(found["key"].to_numpy(), found["ratio"].to_numpy())


class ToxicityModel:
    """Likelihood ratios of letter sequences and words, and the logistic curve over passage scores."""

    def __init__(self, letters: np.ndarray, words: WordRatios):
        self.letters, self.words = letters.astype(np.float32), words
        self.curve = np.zeros(3)

    def evidence(self, text: str | None) -> tuple[float, float]:
        """Highest mean ratio over passages of letters, and over single words."""
        text = text or ""
        return _passage_score(self.letters, text), self.words.highest(text)

    def probabilities(self, texts: pd.Series) -> pd.Series:
        """Probability that each text is toxic; null and empty texts are scored as empty."""
        found = np.array([(*self.evidence(t), 1.0) for t in texts]).reshape(-1, 3)
        return pd.Series(1 / (1 + np.exp(-np.clip(found @ self.curve, -30, 30))))

    def score(self, text_col: str) -> Column:
        """Column of toxicity probabilities of a text column."""

        @F.pandas_udf("double")
        def toxicity(texts: pd.Series) -> pd.Series:
            return self.probabilities(texts)

        return toxicity(F.col(text_col))


def _logistic(evidence: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a logistic fit with a constant, lightly regularised.

    Targets are softened by the classes' counts, so separable evidence gives finite weights.
    """
    design = np.column_stack([evidence, np.ones(len(evidence))])
    beta = np.zeros(design.shape[1])
    positive, negative = labels.sum(), (1 - labels).sum()
    if not positive or not negative:
        beta[-1] = np.log((positive + 1) / (negative + 1))
        return beta
    target = np.where(labels == 1, (positive + 1) / (positive + 2), 1 / (negative + 2))
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (p - target) / len(design) + 1e-4 * beta
        hessian = (design * (p * (1 - p))[:, None]).T @ design / len(design) + 1e-4 * np.eye(len(beta))
        step = np.linalg.solve(hessian, gradient)
        beta -= step * min(1.0, 5.0 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return beta


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, label_col: str = "toxic", max_labelled: int = 20_000, id_col: str = "doc_id"
) -> ToxicityModel:
    """Train the language models on all labelled texts but those that fix the probability curve.

    The models know the counted texts too well to fix the curve. It takes a quarter of the
    texts, chosen by id, or about ``max_labelled`` where a quarter is more. Tasks send
    counts, never texts, and Spark sums them. With no labelled texts every score is one half.
    """
    labelled = labels.where(F.col(label_col).isNotNull()).agg(F.countDistinct(id_col)).first()[0]
    folds = max(CALIBRATION_FOLDS, -(-labelled // max_labelled))
    in_curve = F.pmod(F.xxhash64(id_col), F.lit(folds)) == 0
    counted = labelled_texts(docs, labels.where(~in_curve), label_col, None, id_col).select("text", "label")
    counts = settled(
        counted.mapInPandas(_count, "key long, ordinary long, toxic long")
        .groupBy("key").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
    )
    seen = counts.where("key >= 0").toPandas()
    letters = np.zeros((2, CELLS))
    letters[:, seen["key"]] = seen[["ordinary", "toxic"]].to_numpy().T
    model = ToxicityModel(likelihood_ratios(letters), word_ratios(counts.where("key < 0")))

    @F.pandas_udf("array<double>")
    def evidence(part: pd.Series) -> pd.Series:
        return pd.Series([list(model.evidence(t)) for t in part], dtype=object)

    held = labelled_texts(docs, labels.where(in_curve), label_col, None, id_col).select(evidence("text").alias("found"), "label").toPandas()
    if len(held):
        model.curve = _logistic(np.stack(held["found"].to_numpy()), held["label"].to_numpy(float))
    return model
