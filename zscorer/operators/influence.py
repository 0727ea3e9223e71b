"""Which part of a fit table distorts the statistics: each part against all the others.

Counts, sums and sums of squares of whole numbers are exact, so a part is taken
out of the whole by subtraction and leaves no trace, without reading the other
parts again for each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zscorer.functions.columns import column
from zscorer.operators.stats import check_features
from zscorer.sources.workspace import job_dir


def influence_report(df: DataFrame, part: str, cols: Sequence[str]) -> DataFrame:
    """One row per value of ``part`` and feature: ``part``, feature, n, file_mean, mean_without, stddev_without, file_score.

    ``n`` and ``file_mean`` are of the part's own non-NULL values;
    ``mean_without`` and ``stddev_without`` (n - 1) of those of all other
    parts, and ``file_score`` places the former by the latter. A mean of no
    values, a deviation of fewer than two, and a score by a deviation of 0 are
    NULL. Features are whole numbers; others are refused, since their sums are
    not exact. The parts' sums are written once and both sides read from there.
    """
    check_features(df, cols, "fit table")
    broken = [c for c in cols if not isinstance(df.schema[c].dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))]
    if broken:
        raise TypeError(f"fit table has features that are not whole numbers: {', '.join(broken)}")
    cells = []
    for c in cols:
        x = column(c).cast("decimal(19,0)")
        sums = {"total": F.sum(x), "squares": F.sum((x * x).cast("decimal(38,0)"))}
        cells.append(F.struct(
            F.lit(c).alias("feature"), F.count(x).alias("n"),
            *[F.coalesce(s, F.lit(0)).cast("decimal(38,0)").alias(name) for name, s in sums.items()],
        ))
    path = job_dir(df.sparkSession, "part-sums")
    df.groupBy(column(part).alias("part")).agg(F.array(*cells).alias("cells")).select("part", F.inline("cells")).write.parquet(path)
    parts = df.sparkSession.read.parquet(path)
    whole = parts.groupBy("feature").agg(*[F.sum(c).cast("decimal(38,0)").alias(f"all_{c}") for c in ("n", "total", "squares")])
    n, total, squares = (
        (F.col(f"all_{c}") - F.col(c)).cast("decimal(38,0)") for c in ("n", "total", "squares")
    )
    others = parts.join(F.broadcast(whole), "feature").select(
        "part", "feature", "n", "total", n.cast("decimal(19,0)").alias("n_"), total.alias("total_"), squares.alias("squares_")
    )
    many = F.col("n_").cast("double")
    # n squared times (n - 1) / n of the variance, in exact whole numbers.
    spread = F.expr("n_ * squares_ - total_ * total_").cast("double")
    found = others.select(
        F.col("part").alias(part), "feature", "n",
        F.when(F.col("n") > 0, F.col("total").cast("double") / F.col("n")).alias("file_mean"),
        F.when(many > 0, F.col("total_").cast("double") / many).alias("mean_without"),
        F.when(many > 1, F.sqrt(spread / many / (many - 1))).alias("stddev_without"),
    )
    deviation = F.col("stddev_without")
    score = F.when(deviation > 0, (F.col("file_mean") - F.col("mean_without")) / deviation)
    return found.withColumn("file_score", score)
