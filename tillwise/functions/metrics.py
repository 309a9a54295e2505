"""Aggregate metrics for evaluating predictions, and supporting statistical functions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.arrays import argmax

# Clip probabilities to [epsilon, 1 - epsilon] so that a confident wrong prediction has a finite loss.
PROBABILITY_EPSILON = 1e-7

# Applications with a probability of default above this cutoff are declined.
APPROVAL_CUTOFF = 0.12


def negative_log_probability(probability: Column) -> Column:
    """Return the negative natural logarithm of the clipped probability."""
    return -F.log(
        F.when(probability < PROBABILITY_EPSILON, PROBABILITY_EPSILON)
        .when(probability > 1 - PROBABILITY_EPSILON, 1 - PROBABILITY_EPSILON)
        .otherwise(probability)
    )


def binary_cross_entropy(label: Column, score: Column) -> Column:
    """Compute the mean cross-entropy, where `score` is the predicted probability that `label` is 1."""
    return F.avg(
        negative_log_probability(F.when(label == 1, score).otherwise(1 - score))
    )


def binary_accuracy(
    label: Column, score: Column, cutoff: float = APPROVAL_CUTOFF
) -> Column:
    """Compute accuracy, treating a score above `cutoff` as a prediction of label 1."""
    return F.avg(((label == 1) == (score > cutoff)).cast("double"))


def categorical_cross_entropy(label: Column, probabilities: Column) -> Column:
    """Compute the mean cross-entropy of per-class probabilities against zero-based labels."""
    return F.avg(negative_log_probability(F.get(probabilities, label)))


def categorical_accuracy(label: Column, probabilities: Column) -> Column:
    """Compute the fraction of rows whose most probable class matches the label."""
    return F.avg((argmax(probabilities) == label).cast("double"))


def kolmogorov_tail(statistic: Column) -> Column:
    """Evaluate the survival function of the Kolmogorov distribution, P(K > `statistic`).

    The standard alternating series converges slowly near 0, so the equivalent theta-function series is
    used below 1. Five terms of either series are enough for double precision.
    """
    squared = statistic * statistic
    terms = range(1, 6)
    alternating_series = 2 * sum(
        (-1) ** (k - 1) * F.exp(-2 * k * k * squared) for k in terms
    )
    theta_series = sum(
        F.exp(-(((2 * k - 1) * math.pi) ** 2) / (8 * squared)) for k in terms
    )
    return (
        F.when(squared == 0, 1.0)
        .when(statistic < 1, 1 - math.sqrt(2 * math.pi) / statistic * theta_series)
        .otherwise(alternating_series)
    )
