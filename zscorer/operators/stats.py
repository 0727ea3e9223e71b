"""Fitting: count, mean and sample standard deviation of many features in one pass.

All features are aggregated by one ``agg`` over one scan: Spark plans it as a
partial ``HashAggregate`` in every task and a final one after a single-partition
exchange that carries one buffer row per task, so the fit is one job whatever
the number of features and whatever the skew of the data. The deviation is
``stddev_samp`` (divisor n - 1), whose merge of running moments stays accurate
for values with a large offset, where a sum-of-squares formula would cancel.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zscorer.functions.columns import check_distinct, check_present, column

NUMERIC_TYPES = (
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DecimalType,
)

def is_numeric(data_type: T.DataType) -> bool:
    return isinstance(data_type, NUMERIC_TYPES)


def check_features(df: DataFrame, cols: Sequence[str], table: str = "table") -> None:
    """Refuse repeated, missing or non-numeric features before any job runs."""
    check_distinct(list(cols), "feature")
    check_present(df, cols, table)
    types = {f.name: f.dataType for f in df.schema.fields}
    bad = [f"{c} ({types[c].simpleString()})" for c in cols if not is_numeric(types[c])]
    if bad:
        raise TypeError(f"{table} has non-numeric features: {', '.join(bad)}")


def _as_double(name: str) -> Column:
    return column(name).cast("double")


def feature_count(name: str) -> Column:
    return F.count(column(name))


def feature_mean(name: str) -> Column:
    """The mean, correct to the last digits of a double also for large values of small spread.

    A plain sum rounds at every row once it has outgrown its values. Here each
    value is cut into its leading 24 bits, of which half a billion add up
    without rounding, and a small rest. The mean is then taken around a pivot
    of 24 bits, so that only the last addition rounds.
    """
    x = _as_double(name)
    lead = x.cast("float").cast("double")
    lead = F.when(F.abs(lead) < float("inf"), lead).otherwise(x)
    n = F.count(x)
    total, rest = F.sum(lead), F.sum(F.when(lead == x, 0.0).otherwise(x - lead))
    plain = F.when(n > 0, total / n)
    pivot = plain.cast("float").cast("double")
    return F.when(F.abs(pivot) < float("inf"), pivot + ((total - n * pivot) + rest) / n).otherwise(plain)


def feature_stddev(name: str) -> Column:
    """The sample deviation; exactly 0 for a constant, which rounding of partial means would hide."""
    x = _as_double(name)
    constant = (F.count(x) > 1) & (F.min(x) == F.max(x)) & (F.abs(F.max(x)) < float("inf"))
    return F.when(constant, F.lit(0.0)).otherwise(F.stddev_samp(x))


def column_means(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: the mean of each feature's non-NULL values, as FLOAT under the feature's name."""
    check_features(df, cols)
    return df.agg(*[feature_mean(c).cast("float").alias(c) for c in cols])


def column_stddevs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: the sample standard deviation of each feature, as FLOAT; NULL below two values."""
    check_features(df, cols)
    return df.agg(*[feature_stddev(c).cast("float").alias(c) for c in cols])


def stats_cells(df: DataFrame, cols: Sequence[str]) -> Column:
    """An aggregate expression: one struct ``feature, position, n, mean, stddev`` per feature."""
    positions = {name: i for i, name in enumerate(df.columns)}
    return F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.lit(positions[c]).cast("int").alias("position"),
                feature_count(c).alias("n"),
                feature_mean(c).alias("mean"),
                feature_stddev(c).alias("stddev"),
            )
            for c in cols
        ]
    )


def stats_row(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row holding ``stats``: an array with one struct per feature (see ``stats_table``)."""
    check_features(df, cols)
    return df.agg(stats_cells(df, cols).alias("stats"))


def stats_table(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per feature: ``feature, position, n, mean, stddev`` (doubles, not rounded).

    ``position`` is the feature's 0-based place in ``df``'s schema. ``mean`` is
    NULL when ``n`` is 0 and ``stddev`` when ``n`` is below 2. The aggregate is
    one row of structs, exploded after the final aggregation.
    """
    check_features(df, cols)
    if not cols:
        schema = "feature string, position int, n bigint, mean double, stddev double"
        return df.sparkSession.createDataFrame([], schema)
    return stats_row(df, cols).select(F.inline("stats"))


@dataclass(frozen=True)
class FeatureStats:
    n: int
    mean: float | None
    stddev: float | None
    position: int | None = None

    @property
    def degenerate_reason(self) -> str | None:
        """Why this feature cannot be scaled, or None when it can."""
        if self.n == 0:
            return "no_values"
        if self.n == 1:
            return "one_value"
        if self.stddev is None or self.stddev == 0.0:
            return "zero_deviation"
        return None


class FittedStats(Mapping[str, FeatureStats]):
    """Immutable mapping from feature name to its fitted statistics, in feature order."""

    def __init__(self, items: Sequence[tuple[str, FeatureStats]]):
        self._items = dict(items)

    def __getitem__(self, key: str) -> FeatureStats:
        return self._items[key]

    def __iter__(self) -> Iterator[str]:
        return iter(self._items)

    def __len__(self) -> int:
        return len(self._items)

    def __repr__(self) -> str:
        return f"FittedStats({self._items!r})"

    def degenerate(self) -> dict[str, str]:
        """Features that cannot be scaled, with the reason."""
        return {
            name: s.degenerate_reason for name, s in self._items.items() if s.degenerate_reason
        }

    def check(self) -> None:
        """Raise ``ValueError`` naming every feature that cannot be scaled."""
        bad = self.degenerate()
        if bad:
            listed = ", ".join(f"{name} ({reason})" for name, reason in bad.items())
            raise ValueError(f"cannot standardize features: {listed}")

    @classmethod
    def from_rows(cls, rows) -> FittedStats:
        rows = sorted(rows, key=lambda r: (r["position"] is None, r["position"], r["feature"]))
        return cls(
            [
                (r["feature"], FeatureStats(int(r["n"]), r["mean"], r["stddev"], r["position"]))
                for r in rows
            ]
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> FittedStats:
        """Load statistics from a ``stats_table``-shaped DataFrame.

        The table has one row per feature, so its size is bounded by the width
        of the fitted schema; collecting it is the only data the driver sees.
        """
        return cls.from_rows(table.select("feature", "position", "n", "mean", "stddev").collect())


def fit(df: DataFrame, cols: Sequence[str], on_degenerate: str = "error") -> FittedStats:
    """Fit every feature in one Spark action and return the statistics.

    The driver receives exactly one row: an array with one struct per feature.

    With ``on_degenerate="error"`` a feature with fewer than two non-NULL values
    or a zero deviation raises ``ValueError`` naming it; with ``"null"`` it is
    kept and scored as NULL. Fitting is eager, so later changes to the fit data
    do not alter frames scored with the result.
    """
    if on_degenerate not in ("error", "null"):
        raise ValueError("on_degenerate must be 'error' or 'null'")
    check_features(df, cols, "fit table")
    if not cols:
        return FittedStats([])
    stats = FittedStats.from_rows(stats_row(df, cols).first()["stats"])
    if on_degenerate == "error":
        stats.check()
    return stats


def attach_stats(
    df: DataFrame, fit_on: DataFrame, cols: Sequence[str], keep: Sequence[str] = ("id",)
) -> DataFrame:
    """Give every row of ``df`` the fit table's mean and deviation of each feature.

    Each statistic is an uncorrelated scalar subquery (``DataFrame.scalar``), so
    the result stays lazy. Catalyst merges all of them into one aggregate over
    one scan of ``fit_on`` and binds the result as a constant: no join and no
    shuffle of ``df``. Output: ``keep`` columns, then ``f_mean`` and
    ``f_stddev`` as FLOAT for each feature.
    """
    check_features(fit_on, cols, "fit table")
    check_present(df, keep)
    exprs = []
    for i, c in enumerate(cols):
        exprs += [feature_mean(c).alias(f"m{i}"), feature_stddev(c).alias(f"s{i}")]
    stats = fit_on.agg(*exprs)
    attached = []
    for i, c in enumerate(cols):
        attached.append(stats.select(f"m{i}").scalar().cast("float").alias(f"{c}_mean"))
        attached.append(stats.select(f"s{i}").scalar().cast("float").alias(f"{c}_stddev"))
    return df.select(*[column(k) for k in keep], *attached)


def degenerate_features(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Features of a fit table that cannot be standardized: ``feature, n, reason``.

    ``n`` counts non-NULL values (NaN counts as a value). Reasons: ``no_values``
    (n = 0), ``one_value`` (n = 1), ``zero_deviation`` (sample deviation 0).
    """
    reason = (
        F.when(F.col("n") == 0, "no_values")
        .when(F.col("n") == 1, "one_value")
        .when(F.col("stddev") == 0.0, "zero_deviation")
    )
    return (
        stats_table(df, cols)
        .select("feature", "n", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
