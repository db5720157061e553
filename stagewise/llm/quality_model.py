"""A quality score learnt from trusted good texts and unlabelled ones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagewise.llm.arrays import Texts, chunks
from stagewise.llm.quality_rules import text_counts

#: Shares of a text's bytes that serve as features, besides its counts.
CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" ", b"\n", b".", b",", b"!", b"?",
           b"|", b"#*$%&", b"<>/=", b"\"'()[]{}", b"@:;+-_", bytes(range(128, 256))]


def features(texts: Texts) -> np.ndarray:
    """One row per text; a text without words has zeros."""
    n_words, letters, symbols, dup_lines, repeats = (x.astype(float) for x in text_counts(texts))
    words, size = np.maximum(n_words, 1), np.maximum(np.diff(texts.at), 1)
    columns = [np.log1p(n_words) / 5, letters / words / 5, np.minimum(symbols / words, 2), np.log1p(dup_lines), repeats / words]
    for chars in CLASSES:
        columns.append(np.sqrt(texts.total(np.isin(texts.data, list(chars))) / size))
    return np.stack(columns, 1)


class PositiveUnlabelled:
    """One hidden layer that minimises the non-negative unbiased risk of positive and unlabelled rows."""

    def __init__(self, hidden: int = 24, steps: int = 500, rate: float = 0.02, seed: int = 7):
        self.hidden, self.steps, self.rate, self.seed = hidden, steps, rate, seed

    def margin(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.mean) / self.spread @ self.w1 + self.b1) @ self.w2 + self.b2

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(x), -30, 30)))

    def fit(self, good: np.ndarray, unlabelled: np.ndarray, prior: float) -> PositiveUnlabelled:
        """Steps follow the risk unless its estimate for bad texts falls below zero; then they undo that part."""
        random, both = np.random.default_rng(self.seed), np.concatenate([good, unlabelled])
        self.mean, self.spread = unlabelled.mean(0), unlabelled.std(0) + 1e-3
        self.w1 = random.normal(0, both.shape[1] ** -0.5, (both.shape[1], self.hidden))
        self.b1, self.w2, self.b2 = np.zeros(self.hidden), random.normal(0, self.hidden**-0.5, self.hidden), np.zeros(1)
        x, n = (both - self.mean) / self.spread, len(good)
        first = [np.zeros_like(w) for w in (self.w1, self.b1, self.w2, self.b2)]
        second = [np.zeros_like(w) for w in first]
        for step in range(1, self.steps + 1):
            layer = np.tanh(x @ self.w1 + self.b1)
            chance = 1 / (1 + np.exp(-np.clip(layer @ self.w2 + self.b2, -30, 30)))
            loss = -np.log(np.maximum(1 - chance, 1e-9))
            bad = loss[n:].mean() - prior * loss[:n].mean()
            slope = np.concatenate([-prior * chance[:n] / n, chance[n:] / (len(x) - n)])
            slope = slope - np.concatenate([prior * (1 - chance[:n]) / n, np.zeros(len(x) - n)]) if bad >= 0 else -slope
            inner = np.outer(slope, self.w2) * (1 - layer**2)
            slopes = [x.T @ inner + 1e-4 * self.w1, inner.sum(0), layer.T @ slope + 1e-4 * self.w2, np.array([slope.sum()])]
            for w, g, m, v in zip((self.w1, self.b1, self.w2, self.b2), slopes, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= self.rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        return self


def estimated_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good rows among the unlabelled, from their scores.

    Above any bound, at most all unlabelled rows are good: their share over the
    good rows' share there bounds the prior. The least bound holds, with room for
    the error of small counts.
    """
    bounds = np.quantile(good, np.linspace(0, 0.9, 91))
    over_good = np.array([(good >= b).mean() for b in bounds])
    over_all = np.array([(unlabelled >= b).mean() for b in bounds])
    error = np.sqrt(1 / len(good)) + np.sqrt(1 / len(unlabelled))
    at = np.argmin((over_all + error) / over_good)
    return float(np.clip(over_all[at] / over_good[at], 0.05, 0.98))


def learn(docs: DataFrame, labels: DataFrame, usable: Column, most: int = 20_000, key: str = "doc_id", text: str = "text",
          label: str = "quality") -> PositiveUnlabelled | None:
    """Fits on trusted positives and unlabelled texts, at most `most` of each, drawn by a hash of their key.

    Rows labelled 1 are the trusted positives. The unlabelled texts come from all
    documents, so the prior holds for the whole corpus; other labels are never
    read. Both are limited to keys that are `usable`. None if there is no
    positive row.
    """
    def drawn(rows: DataFrame, trusted: bool) -> DataFrame:
        keys = rows.where(usable & F.col(key).isNotNull()).select(F.col(key).alias("_key")).distinct()
        return keys.orderBy(F.xxhash64("_key"), "_key").limit(most).withColumn("_good", F.lit(trusted))

    picked = drawn(labels.where(F.col(label) == 1), True).unionByName(drawn(docs, False))

    def measure(column: pa.Array) -> pa.Array:
        return pa.array([row for _, _, texts in chunks(column) for row in features(texts)], pa.list_(pa.float64()))

    rows = docs.join(F.broadcast(picked), F.col(key) == F.col("_key")).select(
        "_good", F.arrow_udf(measure, "array<double>")(F.col(text)).alias("x")).limit(2 * most).toPandas()
    x, good = np.array(rows["x"].tolist()), rows["_good"].to_numpy(bool)
    if not good.any() or good.all():
        return None
    trusted, unlabelled = x[good], x[~good]
    trial = PositiveUnlabelled().fit(trusted, unlabelled, 0.5)
    return PositiveUnlabelled().fit(trusted, unlabelled, estimated_prior(trial.score(trusted), trial.score(unlabelled)))


def scored(docs: DataFrame, model: PositiveUnlabelled | None, text: str = "text", into: str = "score") -> DataFrame:
    """Adds the chance that a text is good; 0.5 without a model. A null text counts as empty."""
    def score(column: pa.Array) -> pa.Array:
        parts = [model.score(features(texts)) for _, _, texts in chunks(column)]
        return pa.array(np.concatenate(parts or [np.zeros(0)]))

    return docs.withColumn(into, F.lit(0.5) if model is None else F.arrow_udf(score, "double")(F.col(text)))
