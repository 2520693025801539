"""Linear and logistic models fitted from a single aggregation.

Spark reduces any number of examples to sufficient statistics: exact sums or counts whose number
depends only on the features. Exact sums are independent of partitioning, so training is
deterministic, which an iterative optimiser over floating-point sums does not guarantee.
"""

import itertools
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_NEWTON_ITERATIONS = 30


def deterministic_sum(value: Column) -> Column:
    """Sum doubles rounded to nine decimal places, so the result is independent of row order."""
    return (
        F.sum(F.rint(value * 1e9).cast("bigint").cast("decimal(19,0)")).cast("double")
        / 1e9
    )


def _weighted_sum(features: Sequence[Column], weights: np.ndarray) -> Column:
    return sum(
        term.cast("double") * weight for term, weight in zip(features, weights.tolist())
    )


def fit_linear(
    examples: DataFrame, features: Sequence[Column], target: Column, penalty: float
) -> Column:
    """Fit a ridge regression of `target` on `features` and return the prediction expression."""
    terms = [*features, target]
    pairs = list(itertools.combinations_with_replacement(range(len(terms)), 2))
    projected = examples.select(
        *[term.cast("double").alias(f"x{i}") for i, term in enumerate(terms)]
    )
    sums = projected.agg(
        *[deterministic_sum(F.expr(f"x{i} * x{j}")) for i, j in pairs]
    ).first()
    products = np.zeros((len(terms), len(terms)))
    for (i, j), value in zip(pairs, sums):
        products[i, j] = products[j, i] = value or 0.0
    gram = products[:-1, :-1] + penalty * np.eye(len(features))
    return _weighted_sum(features, np.linalg.solve(gram, products[:-1, -1]))


def fit_logistic(
    examples: DataFrame, features: Sequence[Column], label: Column, penalty: float
) -> Column:
    """Fit a logistic regression of `label` on `features` and return the probability expression.

    Examples are counted per combination of feature values, so features must have low cardinality.
    """
    names = [f"x{i}" for i in range(len(features))]
    grouped_counts = (
        examples.groupBy(
            *[
                feature.cast("double").alias(name)
                for feature, name in zip(features, names)
            ]
        )
        .agg(F.count("*"), F.count_if(label))
        .collect()
    )
    table = np.array(sorted(grouped_counts), dtype=float).reshape(-1, len(features) + 2)
    design_matrix = table[:, :-2]
    counts = table[:, -2]
    positives = table[:, -1]
    weights = np.zeros(len(features))
    for _ in range(_MAX_NEWTON_ITERATIONS):
        probabilities = 1 / (1 + np.exp(-design_matrix @ weights))
        gradient = (
            design_matrix.T @ (positives - counts * probabilities) - penalty * weights
        )
        variances = counts * probabilities * (1 - probabilities)
        hessian = (design_matrix.T * variances) @ design_matrix + penalty * np.eye(
            len(weights)
        )
        weights += np.linalg.solve(hessian, gradient)
    return 1 / (1 + F.exp(-_weighted_sum(features, weights)))
