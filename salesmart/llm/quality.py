"""Text quality from trusted good texts and unlabelled ones (positive-unlabelled learning).

Only texts known to be good are used as labels. Everything else is an
unlabelled mixture of good and bad. The share of good texts in that mixture
(the class prior) is estimated from the data, and a logistic model minimises
the non-negative unbiased risk: the loss of calling good texts bad, plus the
loss of the unlabelled texts as bad ones less the part that good texts among
them must have caused. That part cannot push the second term below zero.

The model is fitted on a bounded sample (``SAMPLE`` texts of either kind); every
text is scored as a whole, where it lies, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.workers import send_package

#: Texts of either kind that the model is fitted on, at most about so many.
SAMPLE = 12_000
_STEPS = 400
#: Words of a block in which distinct ones are counted: longer texts repeat more words anyway.
_BLOCK = 2000
#: Place of the share of distinct words among the features.
DISTINCT_SHARE = 257


def text_features(text: bytes) -> np.ndarray:
    """How a text is written: shares of bytes, and how much its words and lines repeat."""
    words, lines = text.split(), text.split(b"\n")
    count = max(len(words), 1)
    again = sum(x == y for x, y in zip(words, words[1:], strict=False)) / count
    distinct = sum(len(set(words[i : i + _BLOCK])) for i in range(0, len(words), _BLOCK)) / count
    shape = [again, distinct, np.log1p(len(words)) / 10, min(len(text) / count, 40) / 40, len(set(lines)) / len(lines)]
    return np.concatenate([np.sqrt(np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(len(text), 1)), shape]).astype(np.float32)


def class_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Largest share of good texts that the scores of both samples allow.

    Above any threshold, the unlabelled sample holds at least its good texts'
    part, so the ratio of both tails bounds the prior; a margin for chance keeps
    thin tails from deciding.
    """
    levels = np.quantile(positive, np.linspace(0, 0.9, 91))
    above_p = np.array([(positive >= x).mean() for x in levels])
    above_u = np.array([(unlabelled >= x).mean() for x in levels])
    margin = 1 / np.sqrt(len(unlabelled)) + 1 / np.sqrt(len(positive))
    return float(np.clip(np.min((above_u + margin) / above_p), 0.05, 0.98))


class QualityModel:
    """Logistic model of ``text_features``."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, weights: np.ndarray, prior: float):
        self.mean, self.scale, self.weights, self.prior = mean, scale, weights, prior

    def _logits(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale, -8, 8) @ self.weights[1:] + self.weights[0]

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self._logits(features)))

    @classmethod
    def fit(cls, positive: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
        """Fit once with an even prior to estimate the true one, then with that."""
        mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
        model = cls(mean, scale, np.zeros(positive.shape[1] + 1), 0.5)
        model._descend(positive, unlabelled)
        model.prior = class_prior(model._logits(positive), model._logits(unlabelled))
        model.weights[:] = 0
        model._descend(positive, unlabelled)
        return model

    def _descend(self, positive: np.ndarray, unlabelled: np.ndarray) -> None:
        p, u = (np.c_[np.ones(len(x)), np.clip((x - self.mean) / self.scale, -8, 8)] for x in (positive, unlabelled))
        momentum, square = np.zeros_like(self.weights), np.zeros_like(self.weights)
        for step in range(1, _STEPS + 1):
            at_p, at_u = (1 / (1 + np.exp(-x @ self.weights)) for x in (p, u))
            # Mean of log(1 + exp(g)), the loss as a bad text, over both samples.
            bad = -np.log1p(-np.minimum(at_u, 1 - 1e-9)).mean() + self.prior * np.log1p(-np.minimum(at_p, 1 - 1e-9)).mean()
            slope_bad = u.T @ at_u / len(u) - self.prior * (p.T @ at_p) / len(p)
            slope = self.prior * (p.T @ (at_p - 1)) / len(p) + (slope_bad if bad >= 0 else 0)
            slope[1:] += 1e-3 * self.weights[1:]
            momentum, square = 0.9 * momentum + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            self.weights -= 0.05 * (1 - step / (_STEPS + 1)) * (momentum / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [text_features((text or "").encode()).tobytes() for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_pydict({"good": batch.column("good"), "features": pa.array(found, pa.binary())})


def _sample(rows: DataFrame, count: int) -> np.ndarray:
    chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(1_000_000 * min(1, SAMPLE / max(count, 1))))
    found = chosen.select("good", "text").mapInArrow(_features, "good boolean, features binary").select("features").toArrow()
    return np.array([np.frombuffer(x, np.float32) for x in found["features"].to_pylist()])


def fit_quality(docs: DataFrame, good: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> QualityModel | None:
    """Model from the texts whose id is in ``good`` and from all others, where ``learn`` holds.

    ``learn`` is a condition on the id. None if either kind has no text.
    """
    send_package(docs.sparkSession)
    rows = docs.where(learn).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ids = good.select(F.col(id_col).alias("id")).distinct()
    trusted = rows.join(ids, "id", "left_semi").withColumn("good", F.lit(True))
    counts = ids.count(), rows.select("id").count()
    positive, unlabelled = _sample(trusted, counts[0]), _sample(rows.withColumn("good", F.lit(False)), counts[1])
    return QualityModel.fit(positive, unlabelled) if len(positive) and len(unlabelled) else None


def score_quality(docs: DataFrame, model: QualityModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that a text is good (replaces a column of that name).

    Null texts count as empty. Without a model every text scores 0.5.
    """
    send_package(docs.sparkSession)
    rows = docs.drop("score").select(F.struct("*").alias("row"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("row").field(text_col).to_pylist()
            scores = np.full(len(texts), 0.5)
            if model is not None and texts:
                scores = model.score(np.stack([text_features((text or "").encode()) for text in texts]))
            yield pa.RecordBatch.from_pydict({"row": batch.column("row"), "score": scores})

    schema = T.StructType([rows.schema["row"], T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(score, schema).select("row.*", "score")
