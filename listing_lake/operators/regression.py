"""Grouped ordinary least squares regression."""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_lake.functions.columns import evaluate_once

# Features are treated as collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-11


def fit_least_squares(
    df: DataFrame,
    keys: Sequence[str],
    target: str,
    features: Sequence[str],
    min_rows: int = 1,
) -> DataFrame:
    """Fit a model per key and return ``n``, ``r_squared`` and ``coefficients`` (intercept first).

    A single aggregation reduces each group to its means and covariances, so groups can be of any
    size. Groups with a constant target or collinear features are omitted.
    """
    columns = [*features, target]
    covariances = [
        f"covar_pop({columns[min(i, j)]}, {columns[max(i, j)]})"
        for i in range(len(columns))
        for j in range(len(columns))
    ]
    has_variance = " AND ".join(f"min({name}) < max({name})" for name in columns)
    moments = df.groupBy(*keys).agg(
        F.expr("count(1) AS n"),
        F.expr(f"{has_variance} AS varies"),
        F.expr(f"array({', '.join(f'avg({name})' for name in columns)}) AS means"),
        F.expr(f"array({', '.join(covariances)}) AS covariances"),
    )

    @F.arrow_udf("coefficients array<double>, r_squared double")
    def solve(means: pa.Array, covariances: pa.Array) -> pa.Array:
        fits = [
            _solve_normal_equations(*group)
            for group in zip(means.to_pylist(), covariances.to_pylist())
        ]
        fields = [("coefficients", pa.list_(pa.float64())), ("r_squared", pa.float64())]
        return pa.array(fits, pa.struct(fields))

    return (
        moments.filter(f"varies AND n >= {min_rows}")
        .withColumn("fit", evaluate_once(solve("means", "covariances")))
        .filter("fit.r_squared IS NOT NULL")
        .select(*keys, "n", "fit.*")
    )


def compute_gram_matrices(
    df: DataFrame, group_col: str, n_groups: int, features: Sequence[str]
) -> np.ndarray:
    """Compute the Gram matrix of ``features``, which must be non-null, per zero-based group.

    With many features, a matrix product per batch is far cheaper than an aggregate for each pair.
    Each task emits one partial matrix per group, and only the totals are collected to the driver.
    """
    cells = np.arange(len(features) ** 2)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for batch in batches:
            group_ids, *columns = (column.to_numpy() for column in batch.columns)
            matrix = np.column_stack(columns)
            for group_id in np.unique(group_ids).tolist():
                group_matrix = matrix[group_ids == group_id]
                totals[group_id] += group_matrix.T @ group_matrix
        for group_id, total in totals.items():
            yield pa.record_batch(
                {"cell": group_id * len(cells) + cells, "part": total.ravel()}
            )

    features_df = df.selectExpr(
        group_col, *(f"double({name}) AS _{i}" for i, name in enumerate(features))
    )
    partial_sums = features_df.mapInArrow(aggregate_partition, "cell long, part double")
    gram_matrices = np.zeros((n_groups, len(features), len(features)))
    for cell, total in partial_sums.groupBy("cell").sum("part").collect():
        gram_matrices.flat[cell] = total
    return gram_matrices


def _solve_normal_equations(
    means: list[float], covariances: list[float]
) -> dict | None:
    covariance = np.reshape(covariances, (len(means), len(means)))
    std = np.sqrt(np.diag(covariance))
    correlation = covariance / np.outer(std, std)
    feature_corr = correlation[:-1, :-1]
    target_corr = correlation[:-1, -1]
    if np.linalg.eigvalsh(feature_corr)[0] < _COLLINEARITY_TOLERANCE:
        return None
    standardized_slopes = np.linalg.solve(feature_corr, target_corr)
    slopes = standardized_slopes * std[-1] / std[:-1]
    intercept = means[-1] - slopes @ means[:-1]
    return {
        "coefficients": [intercept, *slopes],
        "r_squared": standardized_slopes @ target_corr,
    }
