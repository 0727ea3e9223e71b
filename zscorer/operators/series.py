"""Chart data and previews, computed on Spark and returned as DataFrames.

Instead of collecting a scored table into local memory to draw it, these
reshape it into long rows a plotting front end can page through: ``unpivot``
is a per-row ``Expand`` with no shuffle, and previews are top-n selections
planned as ``TakeOrderedAndProject`` (a bounded heap per task, then one merge).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zscorer.functions.columns import check_present, column


def _unpivot(df: DataFrame, ids: Sequence[str], cols: Sequence[str], name: str, value: str):
    check_present(df, list(ids) + list(cols))
    return df.select(*[column(i) for i in ids], *[column(c) for c in cols]).unpivot(
        list(ids), list(cols), name, value
    )


def scatter_series(df: DataFrame, x: str, cols: Sequence[str]) -> DataFrame:
    """One point set per column against a shared x: rows ``(series, x, y)``.

    One row per (row, column), repeats and NULL values kept; order is free.
    """
    return _unpivot(df, [x], cols, "series", "y").select(
        "series", F.col(x).alias("x"), "y"
    )


def line_series(
    df: DataFrame, x: str, cols: Sequence[str], order_by: str | None = None
) -> DataFrame:
    """One line per column: rows ``(series, seq, x, y)`` sorted by series, then seq.

    ``seq`` is the value of ``order_by`` (default ``x``), the order in which a
    line's points are joined. The sort is a distributed range-partitioned sort.
    """
    order_by = order_by or x
    ids = [order_by] if order_by == x else [order_by, x]
    long = _unpivot(df, ids, cols, "series", "y")
    # Rows with equal series and seq may come in any order; a per-row
    # tiebreaker lets the range partitioner split a heavily repeated key
    # across tasks instead of sending all its rows to one.
    return (
        long.select("series", F.col(order_by).alias("seq"), F.col(x).alias("x"), "y")
        .withColumn("tie_", F.monotonically_increasing_id())
        .orderBy("series", "seq", "tie_")
        .drop("tie_")
    )


def density_series(df: DataFrame, x: str, cols: Sequence[str], x_bins: int = 100, y_bins_per_unit: int = 2) -> DataFrame:
    """A scatter chart of any number of points: how many lie in each grid cell, ``(series, x_bin, y_bin, points)``.

    ``x``, a whole number, is cut into ``x_bins`` equal columns over its range
    in ``df``. Cells are ``1 / y_bins_per_unit`` high, and cell 0 is centred on
    0. NULLs are not points. Points are counted in each task before a shuffle,
    which carries no more than the grid.
    """
    check_present(df, [x, *cols])
    ends = df.agg(F.min(column(x)).cast("decimal(20,0)").alias("least"), F.max(column(x)).cast("decimal(20,0)").alias("most"))
    least, most = ends.select("least").scalar(), ends.select("most").scalar()
    place = F.lit(x_bins) * (F.col("x").cast("decimal(20,0)") - least) / (most - least + 1)
    points = scatter_series(df, x, cols).where("x is not null and y is not null")
    return points.groupBy(
        "series", F.floor(place).cast("int").alias("x_bin"),
        F.floor(y_bins_per_unit * F.col("y").cast("double") + 0.5).cast("long").alias("y_bin"),
    ).agg(F.count(F.lit(1)).alias("points"))


def pair_points(df: DataFrame, x: str, y: str) -> DataFrame:
    """The values of one column against another: rows ``(x, y)``, duplicates and NULLs kept."""
    check_present(df, [x, y])
    return df.select(column(x).alias("x"), column(y).alias("y"))


def preview(df: DataFrame, order_by: Sequence[str] | str, n: int = 20) -> DataFrame:
    """The first ``n`` rows of ``df`` under an explicit order, with all columns."""
    keys = [order_by] if isinstance(order_by, str) else list(order_by)
    check_present(df, keys)
    return df.orderBy(*[column(k).asc() for k in keys]).limit(n)


def top_abs_scores(
    df: DataFrame,
    cols: Sequence[str],
    keep: Sequence[str] = ("id", "id_job"),
    n: int = 20,
) -> DataFrame:
    """The ``n`` score cells farthest from the mean: ``rank, *keep, series, z``.

    Cells are (row, score column) pairs with a non-NULL, non-NaN score; cells
    of identical repeated rows count once. Ranking is by ``|z|`` descending,
    then the first ``keep`` column ascending, then ``series`` ascending.

    Deduplicating every cell would shuffle all of them, so only cells at or
    above a threshold are deduplicated. The threshold is exact-safe: cells
    are grouped by series and a hash bucket of the first ``keep`` column, and
    the best ``|z|`` of each group is taken (different groups never hold the
    same cell); the ``n``-th best of those winners is reached by ``n``
    distinct cells, so no cell of the answer lies below it. Winners and the
    threshold are a tiny aggregate bound as a scalar subquery; the
    deduplication combines copies in each task before its shuffle, so a row
    repeated very many times costs one record per task.
    """
    check_present(df, list(keep) + list(cols))
    key = column(keep[0])
    cells = _unpivot(df, keep, cols, "series", "z").where(
        F.col("z").isNotNull() & ~F.isnan(F.col("z"))
    )
    size = F.abs(F.col("z"))
    buckets = max(4 * n, 64)
    winners = cells.groupBy(
        "series", F.pmod(F.xxhash64(key), F.lit(buckets)).alias("bucket")
    ).agg(F.max(size).alias("best"))
    top_winners = winners.orderBy(F.col("best").desc()).limit(n)
    threshold = top_winners.agg(
        F.when(F.count(F.lit(1)) >= n, F.min("best")).otherwise(F.lit(float("-inf"))).alias("t")
    ).scalar()
    order: list[Column] = [size.desc(), key.asc(), F.col("series").asc()]
    candidates = cells.where(size >= threshold).dropDuplicates()
    ranked = candidates.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return ranked.select(rank.alias("rank"), *[column(c) for c in keep], "series", "z")
