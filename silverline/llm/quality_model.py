"""A quality classifier: kernel regression on document statistics.

Random Fourier features turn a Gaussian kernel over a few text statistics into
a linear model.  Each partition sums its share of the normal equations, and
only these sums travel.  Isotonic regression on other documents then maps the
linear scores to probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from ..session import stored
from .samples import labelled_sample
from .text import utf8

FEATURES = 200
RIDGE = 1e-3
MAX_SAMPLE = 40_000
MAX_TEXT_BYTES = 200_000
# Partitions that sum the normal equations of the sample.
PARTITIONS = 12
CALIBRATION_PARTS = 4

_CLASSES = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:", b"!?", b"#*$%&|<>", b"\"'()[]{}_=+~^@/\\-`", b"\n",
]
_OF_CLASS = np.zeros((256, len(_CLASSES) + 1))
for _i, _members in enumerate(_CLASSES):
    _OF_CLASS[list(_members), _i] = 1
_OF_CLASS[128:, -1] = 1


def document_statistics(text: bytes) -> np.ndarray:
    """Lengths, shares of character classes and repetition of a whole text; all zero without a word."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    if not words:
        return np.zeros(len(_CLASSES) + 9)
    n = len(words)
    classes = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _OF_CLASS
    return np.concatenate([np.sqrt(classes / len(text)), [
        np.log1p(n),
        np.log1p(len(text) / n),
        len(set(words)) / n,
        len(set(words)) / n**0.8,
        len(set(zip(words, words[1:], strict=False))) / max(1, n - 1),
        len(set(lines)) / len(lines),
        np.log1p(n / len(lines)),
        sum(map(bytes.isupper, words)) / n,
    ]])


@dataclass
class QualityModel:
    """Standardisation, random features, ridge weights and the steps of the calibration."""

    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        standard = np.clip((statistics - self.centre) / self.scale, -5, 5)
        waves = np.cos(standard @ self.directions + self.phases)
        return np.concatenate([waves, np.ones((len(waves), 1))], axis=1)

    def linear(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Calibrated probabilities; between two steps they rise evenly, so few documents tie."""
        return np.interp(self.linear(statistics), self.raw, self.calibrated)


def isotonic_steps(raw: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing least-squares fit of labels to raw scores: mean raw score and value per step."""
    order = np.argsort(raw, kind="stable")
    steps: list[list[float]] = []
    for x, y in zip(raw[order], labels[order], strict=True):
        steps.append([float(x), float(y), 1.0])
        while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
            last = steps.pop()
            steps[-1] = [a + b for a, b in zip(steps[-1], last, strict=True)]
    sums = np.array(steps)
    return sums[:, 0] / sums[:, 2], sums[:, 1] / sums[:, 2]


def _normal_equations(sample: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """X'X and X'y over the sample; every partition sends one row of sums."""
    size = FEATURES + 1

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            if len(batch):
                x = model.features(np.stack(batch["statistics"].to_numpy()))
                total += x.T @ np.column_stack([x, batch["label"].to_numpy(float)])
        yield pd.DataFrame({"sums": [total.ravel()]})

    rows = sample.mapInPandas(summed, "sums array<double>").collect()
    total = np.sum([np.array(r.sums) for r in rows], axis=0).reshape(size, size + 1)
    return total[:, :-1], total[:, -1]


@F.pandas_udf(ArrayType(DoubleType()))
def _statistics(texts: pd.Series) -> pd.Series:
    return pd.Series([document_statistics(t) for t in texts], dtype=object)


def fit_quality(
    docs: DataFrame, labels: DataFrame, usable: Column, max_rows: int = MAX_SAMPLE, max_text_bytes: int = MAX_TEXT_BYTES
) -> QualityModel | None:
    """Fit to a sample of about ``max_rows`` labelled documents (``doc_id``, ``quality``) of up to ``max_text_bytes`` each.

    Only labels for which ``usable`` holds are read.  None without labels of both kinds.
    """
    sample = labelled_sample(docs, labels, "quality", usable, max_rows, max_text_bytes)
    part = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(CALIBRATION_PARTS))
    table = stored(
        sample.select("label", part.alias("part"), _statistics(utf8(F.col("text"))).alias("statistics")).repartition(PARTITIONS),
        "quality-sample",
    )
    width = len(document_statistics(b""))
    columns = [F.get("statistics", F.lit(i)) for i in range(width)]
    moments = table.agg(*[F.mean(c) for c in columns], *[F.stddev_pop(c) for c in columns], F.count_distinct("label")).first()
    if moments[-1] < 2:
        return None
    random = np.random.default_rng(0)
    model = QualityModel(
        np.array(moments[:width]), np.maximum(np.array(moments[width:-1]), 1e-3),
        random.normal(0, 1 / np.sqrt(width), (width, FEATURES)), random.uniform(0, 2 * np.pi, FEATURES),
        np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1),
    )
    left, right = _normal_equations(table.where("part > 0"), model)
    model.weights = np.linalg.solve(left + RIDGE * left[-1, -1] * np.eye(len(left)) / 10, right)
    held = table.where("part = 0").toPandas()
    if held.empty:  # a handful of labels
        held = table.toPandas()
    model.raw, model.calibrated = isotonic_steps(
        model.linear(np.stack(held["statistics"].to_numpy())), held["label"].to_numpy(float)
    )
    return model


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add ``quality``, the probability (0 to 1) that a document is good; all rows and columns are kept.

    Only the text enters the score; NULL and empty texts have all-zero
    statistics.  Without a model every score is 0.5.
    """

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            statistics = np.array([document_statistics(t) for t in texts]).reshape(len(texts), -1)
            yield pd.Series(model.score(statistics) if len(texts) else [], dtype="float64")

    return docs.drop("quality").withColumn("quality", F.lit(0.5) if model is None else scores(utf8(F.col("text"))))
