"""Running totals over a whole table in order, spread over many tasks.

A window over all rows runs in one task. Here rows are cut into ranges of their
order; each range is summed on its own, and starts from the totals of the
ranges before it, a table of one row per range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zscorer.operators.joins import broadcast_if_small
from zscorer.sources.workspace import job_dir


def running_totals(rows: DataFrame, order: Sequence[str], sums: Sequence[str], group: Sequence[str] = ()) -> DataFrame:
    """``rows`` with each column of ``sums`` replaced by its total up to and including the row.

    Totals run within each combination of the ``group`` columns, which are
    never NULL. No two rows of a group may be equal in all ``order`` columns.
    """
    path = job_dir(rows.sparkSession, "ranges")
    rows.repartitionByRange(*group, *order).withColumn("range_", F.spark_partition_id()).write.parquet(path)
    ranges = rows.sparkSession.read.parquet(path)
    within = Window.partitionBy(*group).orderBy("range_").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.groupBy(*group, "range_").agg(*[F.sum(c).alias(c) for c in sums]).select(
        *group, "range_", *[F.coalesce(F.sum(c).over(within), F.lit(0)).alias(f"{c}_before_") for c in sums]
    )
    own = Window.partitionBy(*group, "range_").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    others = [c for c in rows.columns if c not in sums]
    joined = ranges.join(broadcast_if_small(before, 64 + 32 * len(sums), list(group)), [*group, "range_"])
    return joined.select(*others, *[(F.sum(c).over(own) + F.col(f"{c}_before_")).alias(c) for c in sums])
