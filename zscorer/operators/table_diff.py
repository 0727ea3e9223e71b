"""Exact comparison of two tables as collections of rows, where repeats count and order does not."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zscorer.functions.columns import column


def _exact(df: DataFrame, name: str) -> Column:
    """Fractions as text, which tells 0.0 from -0.0; equal text means equal bits, and NaN equals NaN."""
    fraction = isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType))
    return (column(name).cast("string") if fraction else column(name)).alias(name)


def one_sided_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Whole rows that one table has more often than the other: all columns, side ('left' or 'right') and copies."""
    if left.columns != right.columns:
        raise ValueError("the tables have different columns")
    both = left.select(*[_exact(left, c) for c in left.columns], F.lit(1).alias("side_")).union(
        right.select(*[_exact(right, c) for c in right.columns], F.lit(-1).alias("side_"))
    )
    counts = both.groupBy(*[column(c) for c in left.columns]).agg(F.sum("side_").alias("more_")).where("more_ <> 0")
    back = [column(c).cast(left.schema[c].dataType).alias(c) for c in left.columns]
    return counts.select(*back, F.when(F.col("more_") > 0, "left").otherwise("right").alias("side"), F.abs("more_").alias("copies"))


def column_differences(rows: DataFrame, key: str) -> DataFrame:
    """(column_name, lost, added) for the columns in which ``one_sided_rows`` differ.

    ``lost`` counts the (key, value) pairs that the left table has more often,
    ``added`` those that the right one has more often. Rows that both tables
    have change neither, so only the others are looked at.
    """
    names = [c for c in rows.columns if c not in ("side", "copies")]
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), column(c).cast("string").alias("value")) for c in names])
    more = F.when(F.col("side") == "left", F.col("copies")).otherwise(-F.col("copies"))
    pairs = rows.select(column(key).alias("key_"), more.alias("more_"), F.inline(cells))
    pairs = pairs.groupBy("column_name", "key_", "value").agg(F.sum("more_").alias("more_"))
    return pairs.groupBy("column_name").agg(
        F.sum(F.greatest("more_", F.lit(0))).alias("lost"), F.sum(F.greatest(-F.col("more_"), F.lit(0))).alias("added")
    )
