"""Data checks to run before and after standardizing.

Each check is one aggregate per table (never one job per feature) whose
single result row is unpivoted into one row per feature, or a grouped
aggregate whose partial step runs in every task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zscorer.functions.columns import check_present, column
from zscorer.operators.joins import broadcast_if_small
from zscorer.operators.standardize import score
from zscorer.operators.stats import check_features, fit, is_numeric
from zscorer.sources.workspace import job_dir

SELF_CHECK_TOLERANCE = 1e-5


def feature_schema_check(
    spark: SparkSession, fit_on: DataFrame, apply_to: DataFrame, names: Sequence[str]
) -> DataFrame:
    """For each requested feature: presence and type in both tables, and whether it is usable.

    ``usable`` is true when the column exists in both tables with an integer,
    floating or decimal type. Only schemas are read.
    """
    fit_types = {f.name: f.dataType for f in fit_on.schema.fields}
    apply_types = {f.name: f.dataType for f in apply_to.schema.fields}
    rows = []
    for name in names:
        ft, at = fit_types.get(name), apply_types.get(name)
        rows.append(
            (
                name,
                ft is not None,
                at is not None,
                ft.simpleString() if ft is not None else None,
                at.simpleString() if at is not None else None,
                ft is not None and at is not None and is_numeric(ft) and is_numeric(at),
            )
        )
    schema = T.StructType(
        [
            T.StructField("feature", T.StringType()),
            T.StructField("in_fit", T.BooleanType()),
            T.StructField("in_apply", T.BooleanType()),
            T.StructField("fit_type", T.StringType()),
            T.StructField("apply_type", T.StringType()),
            T.StructField("usable", T.BooleanType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def _profile_cells(table_name: str, df: DataFrame, cols: Sequence[str]) -> Column:
    cells = []
    for c in cols:
        x = column(c).cast("double")
        infinite = x.isin(float("inf"), float("-inf"))
        finite = x.isNotNull() & ~F.isnan(x) & ~infinite
        cells.append(
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(c).alias("feature"),
                F.count(F.lit(1)).alias("n_rows"),
                F.count_if(x.isNull()).alias("n_null"),
                F.count_if(F.isnan(x)).alias("n_nan"),
                F.count_if(infinite).alias("n_inf"),
                F.min(F.when(finite, x)).alias("min_value"),
                F.max(F.when(finite, x)).alias("max_value"),
            )
        )
    return F.array(*cells)


def feature_value_profile(tables: Mapping[str, DataFrame], cols: Sequence[str]) -> DataFrame:
    """Per (table, feature): row count, NULLs, NaNs, infinities and the finite range.

    One aggregate per table covers every feature; the tables are unioned.
    """
    parts = []
    for name, df in tables.items():
        check_features(df, cols, name)
        parts.append(df.agg(_profile_cells(name, df, cols).alias("p")).select(F.inline("p")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fit_self_check(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Score the fit table with its own statistics; each score column must have mean 0, deviation 1.

    Rows: ``feature, n, score_mean, score_stddev, ok``, the moments taken in
    double over the FLOAT scores, ``ok`` within 1e-5 of 0 and 1.
    """
    stats = fit(df, cols)
    scored = score(df, stats)
    cells = [
        F.struct(
            F.lit(c).alias("feature"),
            F.count(column(c)).alias("n"),
            F.avg(column(c).cast("double")).alias("score_mean"),
            F.stddev_samp(column(c).cast("double")).alias("score_stddev"),
        )
        for c in cols
    ]
    moments = scored.agg(F.array(*cells).alias("m")).select(F.inline("m"))
    ok = (F.abs(F.col("score_mean")) <= SELF_CHECK_TOLERANCE) & (
        F.abs(F.col("score_stddev") - 1.0) <= SELF_CHECK_TOLERANCE
    )
    return moments.withColumn("ok", F.coalesce(ok, F.lit(False)))


def repeated_rows_report(
    tables: Mapping[str, DataFrame], key: str = "id", max_broadcast_bytes: int | None = None
) -> DataFrame:
    """Keys delivered more than once per table: ``table_name, key, copies, identical``.

    ``identical`` compares whole rows with NULL equal to NULL and NaN equal to
    NaN: the rows of a key are all equal exactly when the smallest and the
    largest row (as structs) are equal.

    Plan: rows per key are counted once (a hash aggregate of the key alone,
    partial in each task) and the repeated keys written under the session's
    checkpoint folder; they are then joined back to pick out
    their rows — broadcast when measured small, so the table is not
    shuffled — and only those rows are compared. ``min``/``max`` combine
    partially in each task, so a key with very many copies never lands whole
    in one task.
    """
    parts = []
    for name, df in tables.items():
        check_present(df, [key])
        counts = (
            df.groupBy(column(key).alias(key))
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
        )
        path = job_dir(df.sparkSession, "repeated-keys")
        counts.write.parquet(path)
        counts = df.sparkSession.read.schema(counts.schema).parquet(path)
        repeated = df.join(broadcast_if_small(counts, 32, (), max_broadcast_bytes), key)
        rest = F.struct(*[column(c) for c in df.columns if c != key])
        grouped = repeated.groupBy(key).agg(
            F.max("copies").alias("copies"), F.min(rest).alias("lo"), F.max(rest).alias("hi")
        )
        parts.append(
            grouped.select(
                F.lit(name).alias("table_name"),
                F.col(key),
                "copies",
                F.col("lo").eqNullSafe(F.col("hi")).alias("identical"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
