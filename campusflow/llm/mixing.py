"""Mixing documents so that each domain contributes a target share of the tokens.

A text need not belong to one domain: a classifier trained on labelled rows gives every
document a share in each. Document rates, the times a document should appear, are then
fitted by projected-gradient least squares: none is negative, expected domain totals match
the targets, and rates stay as close to one as that allows. Rates follow from a document's
shares and the history of residuals, a few numbers per round, so each round is one sum over
the documents and no rates are stored in between.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.llm.common import labelled_texts, settled

BYTE_VALUES = 256
RIDGE = 1e-4
FIT_ROUNDS = 200
SETTLED = 1e-4  # part of the wanted tokens that may be misplaced
PROGRESS = 0.95  # rounds end when one leaves more than this part of the error


def letter_shares(text: str | None) -> np.ndarray:
    """Square roots of the shares of byte values in the lower-cased text; zeros for an empty one."""
    raw = np.frombuffer((text or "").lower().encode("utf-8", "surrogatepass"), np.uint8)
    return np.sqrt(np.bincount(raw, minlength=BYTE_VALUES) / max(len(raw), 1))


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


class DomainModel:
    """Multinomial logistic regression from letter shares to domains."""

    def __init__(self, domains: list[str], weights: np.ndarray):
        self.domains, self.weights = domains, weights

    def posteriors(self, texts: pd.Series) -> np.ndarray:
        rows = np.array([letter_shares(t) for t in texts]).reshape(-1, BYTE_VALUES)
        return _softmax(np.column_stack([rows, np.ones(len(rows))]) @ self.weights)

    def shares(self, text_col: str) -> Column:
        """Array column of a text's share in each domain."""

        @F.pandas_udf("array<double>")
        def domain_shares(texts: pd.Series) -> pd.Series:
            return pd.Series(list(self.posteriors(texts)), dtype=object)

        # Not to be repeated for every use of the shares.
        return domain_shares.asNondeterministic()(F.col(text_col))


def fit_domains(
    docs: DataFrame, labelled: DataFrame, domains: list[str], domain_col: str = "lang", max_labelled: int = 10_000, id_col: str = "doc_id"
) -> DomainModel:
    """Train on at most ``max_labelled`` rows of ``labelled``, which names documents' domains.

    Rows of other domains are left out. Without any row all domains are equally likely.
    """
    numbered = labelled.select(
        id_col, F.array_position(F.array(*[F.lit(d) for d in domains]), F.col(domain_col)).cast("int").alias("domain")
    ).where("domain > 0")

    @F.pandas_udf("array<double>")
    def letters(texts: pd.Series) -> pd.Series:
        return pd.Series([letter_shares(t) for t in texts], dtype=object)

    rows = labelled_texts(docs, numbered, "domain", max_labelled, id_col).select(letters("text").alias("x"), "label").toPandas()
    weights = np.zeros((BYTE_VALUES + 1, len(domains)))
    if len(rows):
        x = np.column_stack([np.stack(rows["x"].to_numpy()), np.ones(len(rows))])
        target = np.eye(len(domains))[rows["label"].to_numpy(int) - 1]
        # Half the Gram matrix bounds the curvature everywhere, so these steps never overshoot.
        step = np.linalg.inv(x.T @ x / 2 + RIDGE * len(rows) * np.eye(x.shape[1]))
        for _ in range(FIT_ROUNDS):
            weights += step @ (x.T @ (target - _softmax(x @ weights)) - RIDGE * weights)
    return DomainModel(domains, weights)


class Rates:
    """Document rates as a function of domain shares: one projected step per stored residual.

    No rate falls below ``least``.
    """

    def __init__(self, least: float) -> None:
        self.least = least
        self.steps: list[np.ndarray] = []

    def of(self, shares: np.ndarray) -> np.ndarray:
        rates = np.ones(len(shares))
        for step in self.steps:
            rates = np.maximum(rates + shares @ step, self.least)
        return rates

    def column(self, shares: Column) -> Column:
        """Column of rates of an array column of shares."""

        @F.pandas_udf("double")
        def rate(rows: pd.Series) -> pd.Series:
            return pd.Series(self.of(np.stack(rows.to_numpy())) if len(rows) else [], dtype=float)

        return rate.asNondeterministic()(shares)


def fit_rates(weighed: DataFrame, targets: np.ndarray, total: float | None = None) -> Rates:
    """Rates at which the expected domain totals of ``weighed`` (``tokens``, ``shares``) match ``targets``.

    ``total`` is the wanted number of tokens. By default it is the least at which no domain
    has to shrink; rates then stay at one or more, so documents are repeated, never dropped.
    A domain without tokens
    cannot reach its target; the others still do.
    """
    rates, count = Rates(1.0 if total is None else 0.0), len(targets)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals, products = np.zeros(count), np.zeros((count, count))
        for batch in batches:
            if len(batch):
                shares, tokens = np.stack(batch["shares"].to_numpy()), batch["tokens"].to_numpy(float)
                totals += (tokens * rates.of(shares)) @ shares
                products += (shares * tokens[:, None]).T @ shares
        cells = np.concatenate([totals, products.ravel()])
        yield pd.DataFrame({"cell": np.arange(len(cells)), "amount": cells})

    def measured() -> np.ndarray:
        found = weighed.mapInPandas(sums, "cell int, amount double").groupBy("cell").agg(F.sum("amount").alias("amount")).toPandas()
        cells = np.zeros(count + count * count)
        cells[found["cell"]] = found["amount"]
        return cells

    cells = measured()
    current, scale = cells[:count], np.linalg.pinv(cells[count:].reshape(count, count), rcond=1e-9, hermitian=True)
    if not current.sum():
        return rates
    wanted = targets / targets.sum()
    present = (wanted > 0) & (current > 0)
    wanted = wanted * (total or (current[present] / wanted[present]).max())
    before = np.inf
    while True:
        missing = np.where(current > 0, wanted - current, 0)
        error = np.abs(missing).sum() / wanted.sum()
        if error < SETTLED or error > before * PROGRESS:
            return rates
        before = error
        rates.steps.append(scale @ missing)
        current = measured()[:count]


def document_rates(
    docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], domain_col: str = "lang",
    total: float | None = None, id_col: str = "doc_id", text_col: str = "text", into: str = "mix",
) -> DataFrame:
    """``docs`` with a struct column ``into``: ``tokens``, ``shares`` by domain, ``rate`` and ``copies``.

    Tokens are words separated by white space. ``copies`` rounds the rate up or down by the
    id's hash, so that expected totals hold; a null id counts as one id. Null and empty texts
    have no tokens and follow the typical text's shares. A column named ``into`` is replaced.
    """
    domains = sorted(targets)
    model = fit_domains(docs, labelled, domains, domain_col, id_col=id_col)
    tokens = F.size(F.array_remove(F.split(F.coalesce(F.col(text_col), F.lit("")), r"\s+"), ""))
    weighed = settled(docs.select(tokens.cast("long").alias("tokens"), model.shares(text_col).alias("shares")))
    rates = fit_rates(weighed, np.array([targets[d] for d in domains], float), total)
    described = docs.withColumn(into, F.struct(tokens.cast("long").alias("tokens"), model.shares(text_col).alias("shares")))
    chance = F.pmod(F.xxhash64(F.lit("copies"), F.col(id_col)), F.lit(1 << 20)) / (1 << 20)
    rate = F.round(rates.column(F.col(into)["shares"]), 6)
    described = described.withColumn(into, F.col(into).withField("rate", rate))
    return described.withColumn(
        into, F.col(into).withField("copies", (F.floor(F.col(into)["rate"] + chance)).cast("int"))
    )


def mixed(rated: DataFrame, column: str = "mix") -> DataFrame:
    """Every document as often as its ``copies`` say, without the column of rates."""
    names = [name for name in rated.columns if name != column]
    return rated.select(*names, F.explode(F.array_repeat(F.lit(0), F.col(column)["copies"])).alias(column)).drop(column)
