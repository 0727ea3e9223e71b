"""Comparison of each feature's distribution in two tables, before one is scored by the other's statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zscorer.functions.columns import column
from zscorer.operators.running import running_totals
from zscorer.operators.stats import check_features


def _finite(name: str) -> Column:
    """The value as a double; NULL for NaN and infinities."""
    x = column(name).cast("double")
    return F.when(~F.isnan(x) & (F.abs(x) < float("inf")), x)


def _summary(df: DataFrame, cols: Sequence[str], side: str) -> DataFrame:
    """One row per feature: the share of NULLs, and the mean and sample deviation of the finite values."""
    cells = []
    for c in cols:
        x = _finite(c)
        constant = (F.count(x) > 1) & (F.min(x) == F.max(x))
        cells.append(F.struct(
            F.lit(c).alias("feature"),
            F.try_divide(F.count_if(column(c).isNull()), F.count(F.lit(1))).alias(f"{side}_null_share"),
            F.avg(x).alias(f"{side}_mean"),
            F.when(constant, F.lit(0.0)).otherwise(F.stddev_samp(x)).alias(f"{side}_stddev"),
        ))
    return df.agg(F.array(*cells).alias("cells")).select(F.inline("cells"))


def _value_counts(df: DataFrame, cols: Sequence[str], in_fit: int) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), _finite(c).alias("value")) for c in cols])
    return df.select(F.inline(cells)).where("value is not null").select(
        "feature", "value", F.lit(in_fit).alias("fit"), F.lit(1 - in_fit).alias("apply")
    )


def distribution_distances(fit_df: DataFrame, apply_df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(feature, distance): the greatest difference of the two tables' shares of values up to any number.

    This is the two-sample Kolmogorov-Smirnov statistic, exact, over finite
    values. Equal values are counted before they are shuffled. A feature that
    has no value in one of the tables is left out.
    """
    both = _value_counts(fit_df, cols, 1).union(_value_counts(apply_df, cols, 0))
    counts = both.groupBy("feature", "value").agg(F.sum("fit").alias("fit"), F.sum("apply").alias("apply"))
    running = running_totals(counts, ["value"], ["fit", "apply"], group=["feature"])
    # Totals only grow, so the greatest are those of the whole tables.
    sizes = running.groupBy("feature").agg(F.max("fit").alias("all_fit"), F.max("apply").alias("all_apply"))
    sizes = sizes.where("all_fit > 0 and all_apply > 0")
    gap = F.abs(F.col("fit") / F.col("all_fit") - F.col("apply") / F.col("all_apply"))
    return running.join(F.broadcast(sizes), "feature").groupBy("feature").agg(F.max(gap).alias("distance"))


def drift_report(fit_df: DataFrame, apply_df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per feature: NULL shares, means, sample deviations and the distance of the two distributions.

    Means, deviations and the distance leave out NULL, NaN and infinities. A
    mean without values, a deviation of fewer than two and a distance without
    values on one side are NULL, as is the NULL share of an empty table.
    """
    check_features(fit_df, cols, "fit table")
    check_features(apply_df, cols, "apply table")
    found = _summary(fit_df, cols, "fit").join(_summary(apply_df, cols, "apply"), "feature")
    return found.join(distribution_distances(fit_df, apply_df, cols), "feature", "left").select(
        "feature", "fit_null_share", "apply_null_share", "fit_mean", "apply_mean", "fit_stddev", "apply_stddev", "distance"
    )
