"""Isotonic calibration: turn scores into probabilities that never fall as the score rises."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 1000


def fit_isotonic(scored: DataFrame, score: str, label: str) -> tuple[np.ndarray, np.ndarray]:
    """Scores and their probabilities, from the share of label 1 in narrow bins of the score."""
    low, high = scored.agg(F.min(score), F.max(score)).first()
    if low is None:
        return np.array([0.0]), np.array([0.5])
    width = max(high - low, 1e-9) / BINS
    rows = scored.groupBy(F.floor((F.col(score) - low) / width).alias("bin")).agg(
        F.avg(score).alias("at"), F.sum(label).alias("ones"), F.count("*").alias("n")
    ).orderBy("bin").collect()
    blocks: list[list[float]] = []
    for r in rows:
        blocks.append([float(r.ones), float(r.n), r.at, r.at])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            ones, n, _, end = blocks.pop()
            blocks[-1] = [blocks[-1][0] + ones, blocks[-1][1] + n, blocks[-1][2], end]
    at = np.array([x for b in blocks for x in b[2:]])
    return at, np.repeat([(b[0] + 0.1) / (b[1] + 0.2) for b in blocks], 2)


def held_out(key: Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that nothing is learned from."""
    return F.crc32(key.cast("string").cast("binary")) % folds == fold
