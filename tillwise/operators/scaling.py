"""Centring and scaling of numeric columns. Fitting takes one scan; applying the scales is a projection."""

from collections.abc import Iterable, Sequence
from typing import Literal, NamedTuple, get_args

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import (
    array_literal,
    numeric_columns,
    present,
    assemble_nullable_vector,
)
from tillwise.operators.aggregates import elementwise_statistics

ScalingMethod = Literal["none", "zscore", "minmax"]


class Scale(NamedTuple):
    """Maps x to (x - centre) / spread. A spread of 0 marks a constant column, which maps to 0."""

    centre: float = 0.0
    spread: float = 0.0

    def apply(self, value: Column) -> Column:
        """Return the scaled value, preserving nulls."""
        return (
            (value - self.centre) / self.spread
            if self.spread
            else F.when(value.isNotNull(), 0.0)
        )


IDENTITY_SCALE = Scale(0.0, 1.0)


def fit_element_scales(
    df: DataFrame, vector: Column, vector_size: int
) -> dict[ScalingMethod, list[Scale]]:
    """Fit a scale per array element for each method: identity, z-score (sample standard deviation) and min-max."""
    scales = {
        "none": [IDENTITY_SCALE] * vector_size,
        "zscore": [Scale()] * vector_size,
        "minmax": [Scale()] * vector_size,
    }
    for stats in (
        elementwise_statistics(df, vector)
        .filter(F.col("least") < F.col("greatest"))
        .collect()
    ):
        scales["zscore"][stats.place] = Scale(stats.mean, stats.deviation)
        scales["minmax"][stats.place] = Scale(stats.least, stats.greatest - stats.least)
    return scales


def scale_element(value: Column, index: Column, scales: Sequence[Scale]) -> Column:
    """Scale an array element using the scale for its `index`."""
    centre, spread = (
        F.get(array_literal(params), index)
        for params in np.array(scales, float).reshape(-1, 2).T
    )
    return F.when(spread != 0, (value - centre) / spread).when(value.isNotNull(), 0.0)


def learn_scales(
    df: DataFrame, columns: Sequence[str], method: ScalingMethod = "zscore"
) -> dict[str, Scale]:
    """Fit a scale for each column using `method`."""
    if method not in get_args(ScalingMethod):
        raise ValueError(f"unknown scaling method {method!r}")
    return dict(
        zip(
            columns,
            fit_element_scales(df, assemble_nullable_vector(df, columns), len(columns))[
                method
            ],
        )
    )


def normalize(
    df: DataFrame,
    columns: Sequence[str],
    method: ScalingMethod = "zscore",
    fit_on: DataFrame | None = None,
) -> DataFrame:
    """Scale `columns` using statistics from `df`, or from `fit_on` if given. Missing values become null."""
    scales = learn_scales(df if fit_on is None else fit_on, columns, method)
    return df.withColumns(
        {name: scale.apply(present(df, name)) for name, scale in scales.items()}
    )


def find_constant_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the numeric columns with fewer than two distinct non-missing values, ignoring those in `exclude`."""
    excluded_cols = set(exclude)
    scales = learn_scales(
        df,
        [name for name in numeric_columns(df) if name not in excluded_cols],
        "minmax",
    )
    return [name for name, scale in scales.items() if not scale.spread]
