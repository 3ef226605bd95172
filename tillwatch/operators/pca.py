"""Principal component analysis of low-dimensional vectors in a single aggregation pass."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PrincipalComponents:
    """The mean, unit components in descending variance order, and explained variance ratios."""

    mean: np.ndarray
    directions: np.ndarray
    explained: np.ndarray

    def coordinate(self, embedding_col: str, component: int) -> Column:
        """Project the mean-centred embedding onto one principal component."""
        terms = (
            f"({embedding_col}[{axis}] - {axis_mean:.17e}) * {weight:.17e}"
            for axis, (axis_mean, weight) in enumerate(
                zip(self.mean, self.directions[component])
            )
        )
        return F.expr(" + ".join(terms))


def fit_components(
    df: DataFrame, embedding_col: str, dimensions: int
) -> PrincipalComponents:
    """Fit the principal components, each signed so its largest-magnitude weight is positive."""
    upper_indices = np.triu_indices(dimensions)
    sums = [f"sum({embedding_col}[{axis}])" for axis in range(dimensions)]
    products = [
        f"sum({embedding_col}[{i}] * {embedding_col}[{j}])"
        for i, j in zip(*upper_indices)
    ]
    count, totals = df.selectExpr(
        "count(*)", f"array({', '.join(sums + products)})"
    ).first()
    moments = np.array(totals) / count if count else np.zeros(len(totals))

    mean = moments[:dimensions]
    second_moments = np.zeros((dimensions, dimensions))
    second_moments[upper_indices] = moments[dimensions:]
    variances, eigenvectors = np.linalg.eigh(
        second_moments - np.outer(mean, mean), UPLO="U"
    )
    variances = np.maximum(variances[::-1], 0)
    directions = eigenvectors.T[::-1]
    largest_weights = np.take_along_axis(
        directions, np.abs(directions).argmax(axis=1)[:, None], axis=1
    )
    variance_ratios = variances / (variances.sum() or 1)
    return PrincipalComponents(
        mean, directions * np.sign(largest_weights), variance_ratios
    )
