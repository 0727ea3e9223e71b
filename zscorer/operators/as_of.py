"""Scores as they would have been given on the day: each row by the fit rows known when it arrived.

A fit row counts from its arrival until a newer version of it arrives, so every
version is one change that adds it and one that takes it back. Counts, sums and
sums of squares of whole numbers are exact, so taking back leaves no trace, and
their running totals over time give every moment's statistics. Apply rows then
need one join by arrival time, however many fit rows there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zscorer.functions.columns import column
from zscorer.operators.joins import broadcast_if_small
from zscorer.operators.running import running_totals
from zscorer.operators.stats import check_features

_WHOLE = "decimal(19,0)"


def _moments_known(fit_df: DataFrame, times: DataFrame, cols: Sequence[str], key: str, at: str, newest: Sequence[str]) -> DataFrame:
    """For each of ``times`` the number of fit rows that arrived before, and per feature i their n_i, sum_i and squares_i."""
    version = F.max(F.struct(*[column(c) for c in newest], *[column(c).cast(_WHOLE).alias(f"x_{i}") for i, c in enumerate(cols)]))
    versions = fit_df.groupBy(column(key).alias("key"), column(at).alias("at")).agg(version.alias("v"))
    replaced = F.lead("at").over(Window.partitionBy("key").orderBy("at"))
    changes = versions.select("v", F.col("at").alias("from"), replaced.alias("until")).select("v", F.inline(F.array(
        F.struct(F.col("from").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("sign"))
    ))).where("at is not null")
    sums = {"fit_rows": F.sum("sign")}
    for i in range(len(cols)):
        x = F.col(f"v.x_{i}")
        sums[f"n_{i}"] = F.sum(F.when(x.isNotNull(), F.col("sign")))
        sums[f"sum_{i}"] = F.sum(F.col("sign") * x)
        sums[f"squares_{i}"] = F.sum(F.col("sign") * (x * x).cast("decimal(38,0)"))
    # At equal times the question comes first: known is only what arrived before.
    changes = changes.groupBy("at").agg(*[
        F.coalesce(s, F.lit(0)).cast("long" if name[0] in "fn" else "decimal(38,0)").alias(name) for name, s in sums.items()
    ]).withColumn("turn", F.lit(1))
    asked = times.select(F.col("at"), *[F.lit(0).cast(changes.schema[n].dataType).alias(n) for n in sums], F.lit(0).alias("turn"))
    return running_totals(changes.union(asked), ["at", "turn"], list(sums)).where("turn = 0").drop("turn")


def as_of_scores(
    apply_df: DataFrame,
    fit_df: DataFrame,
    cols: Sequence[str],
    keep: Sequence[str],
    suffix: str = "_stand",
    key: str = "id",
    at: str = "received_at",
    newest: Sequence[str] = ("file", "line_no"),
) -> DataFrame:
    """Each row of ``apply_df`` scored with the fit rows received before it: ``keep``, fit_rows and the scores.

    Of fit rows that share a ``key`` only the latest received by then counts;
    of those received together, the greatest by the ``newest`` columns.
    ``fit_rows`` is how many that makes. Rows received at the same time or
    later never change a score. A score is NULL where the value is, where
    fewer than two fit values are known, and where these are all equal.
    Features are whole numbers; others are refused, since their sums are not exact.
    """
    for df, name in ((fit_df, "fit table"), (apply_df, "apply table")):
        check_features(df, cols, name)
        whole = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
        broken = [c for c in cols if not isinstance(df.schema[c].dataType, whole)]
        if broken:
            raise TypeError(f"{name} has features that are not whole numbers: {', '.join(broken)}")
    times = apply_df.select(column(at).alias("at")).where("at is not null").distinct()
    known = _moments_known(fit_df, times, cols, key, at, newest)
    scores = []
    for i, c in enumerate(cols):
        n, total = F.col(f"known_.n_{i}"), F.col(f"known_.sum_{i}")
        # n squared times (n - 1) / n of the variance, in exact whole numbers.
        spread = n.cast(_WHOLE) * F.col(f"known_.squares_{i}") - total * total
        deviation = F.when((n > 1) & (spread > 0), F.sqrt(spread.cast("double") / n.cast("double") / (n - 1).cast("double")))
        mean = F.when(n > 0, total.cast("double") / n.cast("double"))
        scores.append(((column(c).cast("double") - mean) / deviation).cast("float").alias(f"{c}{suffix}"))
    small = broadcast_if_small(known.select(F.col("at").alias("at_"), F.struct("*").alias("known_")), 64 + 64 * len(cols))
    return apply_df.join(small, column(at) == F.col("at_"), "left").select(
        *[column(c) for c in keep], F.coalesce("known_.fit_rows", F.lit(0)).cast("long").alias("fit_rows"), *scores
    )
