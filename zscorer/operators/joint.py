"""Distance of a row from the average over all its features together.

Each score of a row may look ordinary while their combination is not, as where
two features that always rise together part. The fit is one aggregate of means
and covariances. Rows are then measured where they lie, in Arrow batches: those
that know the same features share one inverse.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zscorer.functions.columns import column
from zscorer.operators.stats import check_features, feature_mean


def _fit_together(df: DataFrame, cols: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Means, sample deviations and correlations of the rows that know every feature."""
    complete = df.select(*[column(c).cast("double").alias(f"x{i}") for i, c in enumerate(cols)])
    for name in complete.columns:
        complete = complete.where(F.col(name).isNotNull())
    k = len(cols)
    pairs = [(i, j) for i in range(k) for j in range(i + 1)]
    found = complete.agg(
        *[feature_mean(f"x{i}").alias(f"m{i}") for i in range(k)], *[F.covar_samp(f"x{i}", f"x{j}") for i, j in pairs]
    ).first()
    moments = np.array([np.nan if v is None else v for v in found], float)
    covariance = np.zeros((k, k))
    for (i, j), value in zip(pairs, moments[k:]):
        covariance[i, j] = covariance[j, i] = value
    deviations = np.sqrt(np.diag(covariance))
    if not np.isfinite(moments).all() or not deviations.all():
        raise ValueError("the features' covariance matrix has no inverse: too few complete rows, or a constant feature")
    correlations = covariance / np.outer(deviations, deviations)
    if np.linalg.eigvalsh(correlations)[0] < 1e-12 * k:
        raise ValueError("the features' covariance matrix has no inverse: some features determine another")
    return moments[:k], deviations, correlations


def joint_scores(df: DataFrame, fit_on: DataFrame, cols: Sequence[str], keep: Sequence[str] = ("id",)) -> DataFrame:
    """Each row's ``keep`` columns, known, joint_distance and largest_score.

    ``known`` counts the row's non-NULL features. ``joint_distance`` is its
    Mahalanobis distance from the mean over these, by the covariances of the
    rows of ``fit_on`` in which no feature is NULL; ``largest_score`` is the
    greatest of its absolute z-scores by the same rows, and never above the
    distance. Both are NULL where nothing is known and NaN where a known value
    is NaN or infinite. Features that are constant or determine each other
    fail the job.
    """
    for table, name in ((fit_on, "fit table"), (df, "apply table")):
        check_features(table, cols, name)
    means, deviations, correlations = _fit_together(fit_on, cols)

    @F.pandas_udf("joint_distance double, largest_score double")
    def measured(pattern: pd.Series, *values: pd.Series) -> pd.DataFrame:
        scores = (np.column_stack([v.to_numpy(float) for v in values]) - means) / deviations
        out = np.full((len(pattern), 2), np.nan)
        for known, rows in pattern.groupby(pattern).indices.items():
            at = np.flatnonzero([flag == "1" for flag in known])
            z = scores[np.ix_(rows, at)]
            usable = np.isfinite(z).all(axis=1)
            z = z[usable]
            squares = (z * np.linalg.solve(correlations[np.ix_(at, at)], z.T).T).sum(axis=1)
            largest = np.abs(z).max(axis=1, initial=0)
            out[rows[usable]] = np.column_stack([np.maximum(np.sqrt(np.maximum(squares, 0)), largest), largest])
        return pd.DataFrame(out, columns=["joint_distance", "largest_score"])

    pattern = F.concat(*[F.when(column(c).isNull(), "0").otherwise("1") for c in cols])
    found = df.select(
        F.struct(*[column(c) for c in keep]).alias("kept"), pattern.alias("pattern"),
        measured(pattern, *[column(c).cast("double") for c in cols]).alias("m"),
    )
    known = F.length(F.replace("pattern", F.lit("0"), F.lit("")))

    def result(name: str):
        # Arrow batches carry NaN as NULL.
        value = F.coalesce(F.col(f"m.{name}"), F.lit(float("nan")))
        return F.when(known > 0, value).alias(name)

    return found.select("kept.*", known.alias("known"), result("joint_distance"), result("largest_score"))
