"""Training data sampling and probability calibration for document classifiers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.llm.batches import select_id_and_text


def sample_labelled_documents(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` documents as ``text``, ``label`` (0 or 1) and a deterministic hash ``draw``.

    Null labels and ids are ignored. Texts are deduplicated, keeping the maximum label, so that duplicates
    neither outweigh other documents nor leak across a train/test split.
    """
    binary_df = labels_df.select(
        F.col("doc_id").cast("long"),
        (F.col(label_col).cast("int") != 0).cast("int").alias("label"),
    )
    ordered_df = (
        binary_df.dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"))
    )
    # The broadcast is bounded by the sample size.
    sample_df = select_id_and_text(docs_df).join(
        F.broadcast(ordered_df.limit(sample_size)), "doc_id"
    )
    return (
        sample_df.groupBy("text")
        .agg(F.max("label").alias("label"))
        .withColumn("draw", F.xxhash64("text"))
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class PlattScaling:
    """Probability calibration with a logistic curve (Platt, 1999)."""

    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> PlattScaling:
        """Fit on held-out margins, regularizing toward slope 1 and intercept 0. This prior dominates small samples."""
        design = np.column_stack([margins, np.ones(len(margins))])
        prior = np.array([1.0, 0.0])

        def loss(coefs: np.ndarray) -> float:
            return (
                np.logaddexp(0, (1 - 2 * labels) * (design @ coefs)).sum()
                + 0.5 * ((coefs - prior) ** 2).sum()
            )

        coefs = prior
        for _ in range(25):
            probabilities = sigmoid(design @ coefs)
            hessian = design.T * (
                probabilities * (1 - probabilities)
            ) @ design + np.eye(2)
            newton_step = np.linalg.solve(
                hessian, design.T @ (labels - probabilities) + prior - coefs
            )
            coefs = min(
                (coefs + newton_step * step_size for step_size in (1, 0.3, 0.1, 0.01)),
                key=loss,
            )
        return cls(*coefs.tolist())

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * margins + self.intercept)


@dataclass(frozen=True)
class IsotonicCalibration:
    """Probability calibration by isotonic regression, with linear interpolation between steps."""

    margins: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> IsotonicCalibration:
        """Fit on held-out margins by pooling adjacent violators (PAVA). With no data, all probabilities are 0."""
        unique_margins, group_ids, counts = np.unique(
            margins, return_inverse=True, return_counts=True
        )
        pools: list[tuple[float, float, float, int]] = []
        for margin, positives, count in zip(
            unique_margins, np.bincount(group_ids, labels), counts
        ):
            min_margin = margin
            while pools and pools[-1][2] / pools[-1][3] >= positives / count:
                min_margin, _, prev_positives, prev_count = pools.pop()
                positives = positives + prev_positives
                count = count + prev_count
            pools.append((min_margin, margin, positives, count))
        steps = np.array(pools or [(0.0, 0.0, 0.0, 1)])
        return cls(steps[:, :2].ravel(), np.repeat(steps[:, 2] / steps[:, 3], 2))

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.chances)
