"""A quality classifier: kernel ridge regression over statistics of a text.

Random Fourier features stand in for a Gaussian kernel, so the fit needs only sums over
the labelled rows: each task adds up its part of the normal equations. Isotonic
calibration turns the ridge scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.calibration import fit_isotonic
from tarmac.llm.sums import sum_over_tasks

CLASSES = (b"#*$%&|<>", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:!?", b"\n", b"{}[]()=/\\@_~^")
N_STATISTICS = 7 + len(CLASSES)


def statistics(text: str | None) -> list[float]:
    """What a text looks like, whatever it says: sizes, repetition and shares of kinds of characters."""
    raw = (text or "").encode()
    words, lines = (text or "").split(), [line for line in (text or "").split("\n") if line.strip()]
    n = max(len(words), 1)
    kinds = set(words)
    return [
        np.log1p(len(words)),
        len("".join(words)) / n / 10,
        len(kinds) / n,
        len(kinds) / n**0.7,
        np.log1p(len(raw) / max(len(lines), 1)),
        1 - len(set(lines)) / max(len(lines), 1),
        sum(map(str.isalpha, words)) / n,
        *[(len(raw) - len(raw.translate(None, kind))) / max(len(raw), 1) * 5 for kind in CLASSES],
    ]


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    scores: np.ndarray
    chances: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        waves = np.cos(((x - self.mean) / self.scale) @ self.directions + self.phases)
        return np.hstack([waves * np.sqrt(2 / len(self.phases)), np.ones((len(x), 1))])


def text_statistics(docs: DataFrame, text: str = "text", into: str = "statistics") -> DataFrame:
    """All columns of `docs` but the text, and the statistics; a null text counts as empty."""

    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(t) for t in texts.to_pylist()], pa.list_(pa.float64()))

    return docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in (text, into)], measure(F.col(text)).alias(into))


def fit(rows: DataFrame, label: str, waves: int = 200, width: float = 4.0, ridge: float = 1e-3, seed: int = 5) -> QualityModel:
    """Fit rows of `statistics` and a label of 0 or 1; rows with a null label are passed over.

    Without rows every text scores 0.5. `width` is the kernel's, in standard deviations.
    """
    rows = rows.where(F.col(label).isNotNull()).select("statistics", F.col(label).cast("double").alias("label"))
    size = N_STATISTICS

    def moments(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(2 * size + 1)
        for x, _ in _matrices(batches):
            total += np.concatenate([x.sum(0), (x * x).sum(0), [len(x)]])
        return total

    sums = sum_over_tasks(rows, moments, 2 * size + 1)
    n = max(sums[-1], 1)
    mean = sums[:size] / n
    rng = np.random.default_rng(seed)
    blank = QualityModel(
        mean, np.sqrt(np.maximum(sums[size:-1] / n - mean**2, 1e-6)), rng.normal(size=(size, waves)) / width,
        rng.uniform(0, 2 * np.pi, waves), np.zeros(waves + 1), np.zeros(1), np.full(1, 0.5),
    )

    def equations(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((waves + 1, waves + 2))
        for x, y in _matrices(batches):
            z = blank.features(x)
            total += z.T @ np.hstack([z, y[:, None]])
        return total.ravel()

    both = sum_over_tasks(rows, equations, (waves + 1) * (waves + 2)).reshape(waves + 1, waves + 2)
    weights = np.linalg.solve(both[:, :-1] + ridge * n / waves * np.eye(waves + 1), both[:, -1]) if sums[-1] else blank.weights
    model = QualityModel(blank.mean, blank.scale, blank.directions, blank.phases, weights, blank.scores, blank.chances)
    return QualityModel(*list(vars(model).values())[:5], *fit_isotonic(_ridge_scores(rows, model), "score", "label"))


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        if len(batch):
            yield batch["statistics"].flatten().to_numpy().reshape(len(batch), -1), batch["label"].to_numpy()


def _ridge_scores(rows: DataFrame, model: QualityModel, calibrated: bool = False, into: str = "score") -> DataFrame:
    sent = rows.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def apply(values: pa.Array) -> pa.Array:
        found = sent.value
        ridge = found.features(values.flatten().to_numpy().reshape(len(values), -1)) @ found.weights if len(values) else np.empty(0)
        return pa.array(np.interp(ridge, found.scores, found.chances) if calibrated else ridge)

    return rows.withColumn(into, apply("statistics"))


def score(rows: DataFrame, model: QualityModel, into: str = "score") -> DataFrame:
    """`rows` of `statistics` with the probability of label 1."""
    return _ridge_scores(rows, model, True, into)
