"""Text quality learned from good examples and unlabelled text.

Good examples are trusted; what other text is worth isn't known. Its loss as
bad text also counts the good text hidden in it, whose share is the class
prior, so that part is taken off again. The remainder is a risk and can't be
negative; where it is, the model has begun to learn its sample by heart, and a
step leads back.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicetrends.llm.text_features import hashed_share, on_texts, trigram_profile
from devicetrends.llm.tables import in_small_batches

BITS = 11


@dataclass
class QualityModel:
    weights: np.ndarray
    offset: float


def quality_features(text: str | None) -> np.ndarray:
    """What a whole text is judged by: its trigrams, and shares of capitals, symbols, digits and repeated words."""
    text = text or ""
    words = Counter(text.split())
    n, codes = max(sum(words.values()), 1), np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    kinds = np.bincount(codes, minlength=256) / max(len(codes), 1)
    capitals, digits, letters = kinds[65:91].sum(), kinds[48:58].sum(), kinds[65:91].sum() + kinds[97:123].sum() + kinds[128:].sum()
    symbols = 1 - letters - digits - kinds[32] - kinds[10] if len(codes) else 0
    most = max(words.values(), default=0) / n
    shape = [capitals, digits, symbols, most, len(words) / n, min(n, 100) / 100, min(len(codes) / n, 20) / 20]
    return np.concatenate([trigram_profile(text, BITS), shape]).astype(np.float32)


def fit_quality(
    good: DataFrame, unlabelled: DataFrame, prior: float, id_col: str = "doc_id", text_col: str = "text", sample: int = 3000
) -> QualityModel:
    """Fit on documents known to be good and on documents of unknown quality.

    ``prior`` is the estimated share of good documents among the unlabelled. At
    most about ``sample`` documents of either kind are used, chosen by a hash
    of their ids. Without any of one kind, every text scores ``prior``.
    """
    p, u = (_sampled(df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), sample) for df in (good, unlabelled))
    if not len(p) or not len(u):
        prior = min(max(prior, 1e-6), 1 - 1e-6)
        return QualityModel(np.zeros((1 << BITS) + 7, np.float32), float(np.log(prior / (1 - prior))))
    return non_negative_risk(p, u, prior)


def _sampled(docs: DataFrame, size: int) -> np.ndarray:
    n = docs.count()
    rows = hashed_share(in_small_batches(docs), "id", min(1.0, size / max(n, 1))).select(on_texts(lambda t: quality_features(t).tobytes(), "text").alias("features"))
    found = sorted(bytes(r.features) for r in rows.toLocalIterator())
    return np.stack([np.frombuffer(b, np.float32) for b in found]) if found else np.zeros((0, 0), np.float32)


def non_negative_risk(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05, ridge: float = 1e-5) -> QualityModel:
    """Minimise the non-negative risk of a logistic model, with Adam's steps."""
    x = np.concatenate([good, unlabelled])
    x = np.column_stack([x, np.ones(len(x), np.float32)])
    n, w = len(good), np.zeros(x.shape[1], np.float32)
    mean, spread = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        z = x @ w
        chance, as_bad = 1 / (1 + np.exp(-z)), np.logaddexp(0, z)
        pull = np.empty_like(z)  # of each row's z on the risk
        hidden_bad = as_bad[n:].mean() - prior * as_bad[:n].mean()
        pull[n:] = chance[n:] / (len(x) - n)
        pull[:n] = -prior * chance[:n] / n
        if hidden_bad < 0:
            pull = -pull
        else:
            pull[:n] -= prior * (1 - chance[:n]) / n
        slope = x.T @ pull.astype(np.float32) + ridge * w
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
        w = w - rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return QualityModel(w[:-1], float(w[-1]))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, which replaces a column of this name: from 0 to 1, higher for better text; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            z = np.array([quality_features(t) @ model.weights + model.offset for t in batch], np.float64)
            yield pd.Series(1 / (1 + np.exp(-z)))

    return in_small_batches(docs).withColumn("score", score(text_col))
