"""Weighted ridge regression for many groups at once.

A single aggregation builds every group's normal equations using map-side partial aggregation, so it scales to
both a few very large groups and many small ones.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairsky.forecasting.arrays import to_lists, to_matrix


def fit_linear_models(
    df: DataFrame,
    group_columns: Sequence[str],
    features: Sequence[str],
    target: str,
    weight: str = "1",
    penalty: float = 1e-4,
) -> DataFrame:
    """Fit one model per group and return its `coefficients` (intercept first), `n_rows` and weighted target `mean`.

    Features, target and weight must be non-null SQL expressions. Features should have roughly unit scale,
    since the same `penalty` applies to every coefficient except the intercept.
    """
    terms = ["1D", *features, target]
    n_terms = len(terms)
    upper_indices = np.triu_indices(n_terms)

    def solve_normal_equations(sums: pa.Array) -> pa.Array:
        moments = np.zeros((len(sums), n_terms, n_terms))
        moments[:, upper_indices[0], upper_indices[1]] = moments[
            :, upper_indices[1], upper_indices[0]
        ] = to_matrix(sums)
        moments /= moments[:, :1, :1]
        means = moments[:, 0, 1:]
        covariances = moments[:, 1:-1, 1:] - means[:, :-1, None] * means[:, None, :]
        slopes = np.linalg.solve(
            covariances[:, :, :-1] + penalty * np.eye(n_terms - 2),
            covariances[:, :, -1:],
        )[:, :, 0]
        return to_lists(
            np.column_stack(
                [means[:, -1] - (slopes * means[:, :-1]).sum(axis=1), slopes]
            )
        )

    cross_products = ", ".join(
        f"sum(weight * term_{i} * term_{j})" for i, j in zip(*upper_indices)
    )
    return (
        df.selectExpr(
            *group_columns,
            f"{weight} AS weight",
            *(f"{term} AS term_{i}" for i, term in enumerate(terms)),
        )
        .groupBy(*group_columns)
        .agg(
            F.expr(f"array({cross_products}) AS sums"),
            F.expr("count(*) AS n_rows"),
            F.expr(f"sum(weight * term_{n_terms - 1}) / sum(weight) AS mean"),
        )
        .withColumn(
            "coefficients", F.arrow_udf(solve_normal_equations, "array<double>")("sums")
        )
        .drop("sums")
    )


def linear_prediction(features: Sequence[str]) -> Column:
    """Build the prediction expression for rows already joined with their model's `coefficients`."""
    terms = (
        f"coefficients[{index}] * ({feature})"
        for index, feature in enumerate(features, start=1)
    )
    return F.expr(" + ".join(["coefficients[0]", *terms]))
