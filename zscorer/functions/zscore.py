"""The z-score as a native Spark expression.

Scoring stays inside whole-stage codegen: it is arithmetic on doubles and one
cast, with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from zscorer.functions.columns import column

Operand = Column | str | int | float


def _operand(value: Operand) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return column(value)
    return F.lit(float(value))


def zscore(x: Operand, mean: Operand, stddev: Operand) -> Column:
    """``FLOAT((x - mean) / stddev)``, computed in double.

    Each argument is a column, a column name or a number. NULL in any operand
    gives NULL; NaN and infinities follow IEEE arithmetic. A deviation of zero
    is an error rather than an infinity: a literal zero is refused here, and a
    zero read from a column fails the query when that row is scored.
    """
    if isinstance(stddev, (int, float)) and not isinstance(stddev, bool):
        if float(stddev) == 0.0:
            raise ValueError("standard deviation is zero; the z-score is undefined")
        sd = F.lit(float(stddev))
        guarded = sd
    else:
        sd = _operand(stddev).cast("double")
        guarded = F.when(
            sd == 0.0, F.raise_error(F.lit("standard deviation is zero; the z-score is undefined"))
        ).otherwise(sd)
    x_d = _operand(x).cast("double")
    mean_d = _operand(mean).cast("double")
    return ((x_d - mean_d) / guarded).cast("float")

