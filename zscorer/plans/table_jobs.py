"""Jobs over the feature tables stored as Parquet in one folder.

Each function takes a session and the folder holding ``feature_train`` (the
fit table) and ``feature_test`` (the apply table) and returns a DataFrame. The
parameters of the standardization job are fixed here: the family of features
whose names start with ``feature_type_1_``, scored into ``<name>_stand``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zscorer.functions.columns import (
    column,
    columns_with_prefix,
    rename_columns,
    replace_columns,
    select_by_prefix,
    suffix_rule,
)
from zscorer.functions.zscore import zscore
from zscorer.operators import checks, series
from zscorer.operators.drift import drift_report
from zscorer.operators.joint import joint_scores
from zscorer.operators.standardize import restore_values, score, standardize, standardize_distinct
from zscorer.operators.stats import (
    FittedStats,
    attach_stats,
    column_means,
    column_stddevs,
    degenerate_features,
    stats_table,
)
from zscorer.operators.table_diff import column_differences, one_sided_rows
from zscorer.plans.csv_jobs import standardize_report
from zscorer.sources.csv_files import read_csv, write_csv
from zscorer.sources.workspace import job_dir

FIT_TABLE = "feature_train"
APPLY_TABLE = "feature_test"
FEATURE_PREFIX = "feature_type_1_"
ALL_FEATURES_PREFIX = "feature_type_"
SCORE_SUFFIX = "_stand"
X_COLUMN = "id"
PREVIEW_ROWS = 20


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in the folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def fit_and_apply(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """The fit table and the apply table in ``base``."""
    return read_table(spark, base, FIT_TABLE), read_table(spark, base, APPLY_TABLE)


def standardize_job(spark: SparkSession, base: str) -> DataFrame:
    """The apply table with its ``feature_type_1_`` features replaced by ``_stand`` z-scores."""
    fit_df, apply_df = fit_and_apply(spark, base)
    return standardize(
        apply_df, fit_on=fit_df, prefix=FEATURE_PREFIX, rename=suffix_rule(SCORE_SUFFIX)
    )


def score_columns(df: DataFrame) -> list[str]:
    """The score columns of a standardized table (their names keep the feature prefix)."""
    return columns_with_prefix(df, FEATURE_PREFIX)


def column_mean_job(spark: SparkSession, base: str) -> DataFrame:
    """The fit table's mean of each ``feature_type_1_`` feature, as one FLOAT row."""
    fit_df = read_table(spark, base, FIT_TABLE)
    return column_means(fit_df, columns_with_prefix(fit_df, FEATURE_PREFIX))


def column_stddev_job(spark: SparkSession, base: str) -> DataFrame:
    """The fit table's sample standard deviation of each ``feature_type_1_`` feature, as one FLOAT row."""
    fit_df = read_table(spark, base, FIT_TABLE)
    return column_stddevs(fit_df, columns_with_prefix(fit_df, FEATURE_PREFIX))


def attach_stats_job(spark: SparkSession, base: str) -> DataFrame:
    """Every apply row's id with the fit table's mean and deviation of each feature."""
    fit_df, apply_df = fit_and_apply(spark, base)
    return attach_stats(apply_df, fit_df, columns_with_prefix(apply_df, FEATURE_PREFIX), keep=["id"])


# A fixed mean and deviation, given as literals, for scoring one column.
LITERAL_MEAN = 420.0
LITERAL_STDDEV = 95.0


def zscore_literal_job(spark: SparkSession, base: str) -> DataFrame:
    """``feature_type_1_0`` of the apply table scored against a fixed mean and deviation."""
    apply_df = read_table(spark, base, APPLY_TABLE)
    return apply_df.select(
        "id", zscore("feature_type_1_0", LITERAL_MEAN, LITERAL_STDDEV).alias("z")
    )


def select_by_prefix_job(spark: SparkSession, base: str) -> DataFrame:
    """The apply table's ``feature_type_1_`` columns only, in schema order."""
    return select_by_prefix(read_table(spark, base, APPLY_TABLE), FEATURE_PREFIX)


def replace_columns_job(spark: SparkSession, base: str) -> DataFrame:
    """The apply table with its ``feature_type_1_`` columns replaced in place by their FLOAT value."""
    apply_df = read_table(spark, base, APPLY_TABLE)
    return replace_columns(
        apply_df, columns_with_prefix(apply_df, FEATURE_PREFIX), lambda c, _: c.cast("float")
    )


def rename_columns_job(spark: SparkSession, base: str) -> DataFrame:
    """The apply table with its ``feature_type_1_`` columns renamed with the ``_stand`` suffix."""
    apply_df = read_table(spark, base, APPLY_TABLE)
    return rename_columns(
        apply_df, columns_with_prefix(apply_df, FEATURE_PREFIX), suffix_rule(SCORE_SUFFIX)
    )


def scatter_series_job(spark: SparkSession, base: str) -> DataFrame:
    """Chart rows of every score column of the standardized table against id."""
    scored = standardize_job(spark, base)
    return series.scatter_series(scored, X_COLUMN, score_columns(scored))


def line_series_job(spark: SparkSession, base: str) -> DataFrame:
    """Chart lines of every score column, points in id order, against ``feature_type_10_0``."""
    scored = standardize_job(spark, base)
    return series.line_series(scored, "feature_type_10_0", score_columns(scored), order_by=X_COLUMN)


def pair_points_job(spark: SparkSession, base: str) -> DataFrame:
    """The first score column against the second, as points."""
    scored = standardize_job(spark, base)
    return series.pair_points(scored, "feature_type_1_0_stand", "feature_type_1_1_stand")


def preview_job(spark: SparkSession, base: str) -> DataFrame:
    """The 20 standardized rows with the smallest id."""
    return series.preview(standardize_job(spark, base), X_COLUMN, PREVIEW_ROWS)


def top_abs_scores_job(spark: SparkSession, base: str) -> DataFrame:
    """The 20 score cells of the standardized table farthest from the mean."""
    scored = standardize_job(spark, base)
    return series.top_abs_scores(scored, score_columns(scored), keep=("id", "id_job"), n=20)


def standardize_null_degenerate_job(spark: SparkSession, base: str) -> DataFrame:
    """Every ``feature_type_`` feature scored at once; unscalable ones give NULL scores."""
    fit_df, apply_df = fit_and_apply(spark, base)
    return standardize(
        apply_df,
        fit_on=fit_df,
        prefix=ALL_FEATURES_PREFIX,
        rename=suffix_rule(SCORE_SUFFIX),
        on_degenerate="null",
    )


def standardize_distinct_rows_job(spark: SparkSession, base: str) -> DataFrame:
    """Standardize after removing exactly repeated rows from both tables."""
    fit_df, apply_df = fit_and_apply(spark, base)
    return standardize_distinct(
        apply_df, fit_on=fit_df, prefix=FEATURE_PREFIX, rename=suffix_rule(SCORE_SUFFIX)
    )


def write_fit_stats(fit_df: DataFrame, cols: list[str], path: str) -> None:
    """Fit once and store one row per feature (``stats_table``) as a new Parquet table at ``path``."""
    stats_table(fit_df, cols).coalesce(1).write.parquet(path)


def fit_stats_table_job(spark: SparkSession, base: str) -> DataFrame:
    """Fit the ``feature_type_1_`` family and return the statistics table it wrote."""
    fit_df = read_table(spark, base, FIT_TABLE)
    path = job_dir(spark, "fit-stats")
    write_fit_stats(fit_df, columns_with_prefix(fit_df, FEATURE_PREFIX), path)
    return spark.read.parquet(path)


def score_with_stats_table(apply_df: DataFrame, stats: DataFrame) -> DataFrame:
    """Score ``apply_df`` with a stored statistics table instead of the fit rows.

    Every listed feature must be in the apply table and have a non-NULL,
    non-zero deviation; otherwise the job fails naming it.
    """
    fitted = FittedStats.from_table(stats)
    missing = [f for f in fitted if f not in apply_df.columns]
    if missing:
        raise ValueError(f"apply table has no column named: {', '.join(missing)}")
    fitted.check()
    return score(apply_df, fitted, suffix_rule(SCORE_SUFFIX))


def score_with_fitted_stats_job(spark: SparkSession, base: str) -> DataFrame:
    """Fit once into a statistics table, then score the apply table from that table alone."""
    fit_df, apply_df = fit_and_apply(spark, base)
    path = job_dir(spark, "fit-stats")
    write_fit_stats(fit_df, columns_with_prefix(fit_df, FEATURE_PREFIX), path)
    return score_with_stats_table(apply_df, spark.read.parquet(path))


# The names the schema check is asked about: every feature of the tables and
# one that they lack.
SCHEMA_CHECK_NAMES = (
    [f"feature_type_1_{i}" for i in range(10)]
    + [f"feature_type_2_{i}" for i in range(5)]
    + ["feature_type_10_0", "feature_type_3_0"]
)


def feature_schema_check_job(spark: SparkSession, base: str) -> DataFrame:
    """Presence, type and usability of every requested feature in both tables."""
    fit_df, apply_df = fit_and_apply(spark, base)
    return checks.feature_schema_check(spark, fit_df, apply_df, SCHEMA_CHECK_NAMES)


def degenerate_features_job(spark: SparkSession, base: str) -> DataFrame:
    """Fit-table features that cannot be standardized, with the reason."""
    fit_df = read_table(spark, base, FIT_TABLE)
    return degenerate_features(fit_df, columns_with_prefix(fit_df, ALL_FEATURES_PREFIX))


def feature_value_profile_job(spark: SparkSession, base: str) -> DataFrame:
    """NULLs, NaNs, infinities and the finite range of every feature of both tables."""
    fit_df, apply_df = fit_and_apply(spark, base)
    cols = columns_with_prefix(fit_df, ALL_FEATURES_PREFIX)
    return checks.feature_value_profile({FIT_TABLE: fit_df, APPLY_TABLE: apply_df}, cols)


def fit_self_check_job(spark: SparkSession, base: str) -> DataFrame:
    """The fit table scored with its own statistics must give mean 0 and deviation 1 per feature."""
    fit_df = read_table(spark, base, FIT_TABLE)
    return checks.fit_self_check(fit_df, columns_with_prefix(fit_df, FEATURE_PREFIX))


def repeated_rows_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Ids found more than once in either table, and whether their copies agree."""
    fit_df, apply_df = fit_and_apply(spark, base)
    return checks.repeated_rows_report({FIT_TABLE: fit_df, APPLY_TABLE: apply_df}, key="id")


def csv_sink_single_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the standardized table as a folder with one CSV part file and read it back."""
    scored = standardize_job(spark, base)
    path = job_dir(spark, "scored-single")
    write_csv(scored, path, single_file=True)
    return read_csv(spark, path, scored.schema)


def csv_sink_parallel_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the standardized table as CSV part files in parallel and read the folder back."""
    scored = standardize_job(spark, base)
    path = job_dir(spark, "scored-parts")
    write_csv(scored, path)
    return read_csv(spark, path, scored.schema)


def standardize_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Score, write the table and its preview, and return chart series of every score against id."""
    return standardize_report(
        spark,
        standardize_job(spark, base),
        output_path=job_dir(spark, "report"),
        x=X_COLUMN,
        prefix=FEATURE_PREFIX,
        preview_rows=PREVIEW_ROWS,
    )



def job_score_profile_job(spark: SparkSession, base: str) -> DataFrame:
    """Per job posting, how far its extracts lie from the average, and its most extreme score.

    Copies of a row count once, and rows without an id_job belong to no
    posting. Equally extreme scores go to the smallest id, then the first
    column name.
    """
    scored = standardize_job(spark, base).dropDuplicates(["id"]).where("id_job is not null")
    cells = [
        F.when(column(c).isNotNull(), F.struct(
            (-F.abs(column(c))).alias("nearness"), "id", F.lit(c).alias("series"), column(c).alias("score")
        ))
        for c in scored.columns if c.startswith(FEATURE_PREFIX)
    ]
    known = F.filter(F.array(*cells), lambda c: c.isNotNull())
    sizes = F.aggregate("cells", F.lit(0.0), lambda total, c: total - c["nearness"].cast("double"))
    profile = scored.select("id_job", known.alias("cells")).groupBy("id_job").agg(
        F.count(F.lit(1)).alias("extracts"),
        F.sum(F.size("cells")).alias("scores"),
        F.sum(sizes).alias("total"),
        F.min(F.array_min("cells")).alias("farthest"),
    )
    return profile.select(
        "id_job", "extracts", "scores",
        F.when(F.col("scores") > 0, F.col("total") / F.col("scores")).alias("mean_abs_score"),
        F.col("farthest.score").alias("farthest_score"),
        F.col("farthest.id").alias("farthest_id"),
        F.col("farthest.series").alias("farthest_series"),
    )


def feature_drift_report_job(spark: SparkSession, base: str) -> DataFrame:
    """How far each feature of the apply table has moved from the fit table, to see if its statistics still suit."""
    fit_df, apply_df = fit_and_apply(spark, base)
    return drift_report(fit_df, apply_df, columns_with_prefix(fit_df, ALL_FEATURES_PREFIX))


def score_density_chart_job(spark: SparkSession, base: str) -> DataFrame:
    """The chart of all scores against id as points per grid cell, for tables too large to draw point by point."""
    scored = standardize_job(spark, base)
    return series.density_series(scored, X_COLUMN, score_columns(scored))


def reload_check(spark: SparkSession, scored: DataFrame, folder: str, differences_path: str) -> DataFrame:
    """Compare a table with the CSV folder that should hold it; one row per column.

    Returns column_name, table_rows, folder_rows, lost and added (see
    ``column_differences``); all are 0 for an exact copy. Whole rows found
    on one side only are written as a new table to ``differences_path``.
    """
    texts = any(isinstance(f.dataType, T.StringType) for f in scored.schema)
    reloaded = read_csv(spark, folder, scored.schema, exact_text=texts)
    one_sided_rows(scored, reloaded).write.parquet(differences_path)
    differences = column_differences(spark.read.parquet(differences_path), X_COLUMN)
    rows = scored.agg(F.count(F.lit(1)).alias("table_rows")).crossJoin(reloaded.agg(F.count("*").alias("folder_rows")))
    names = F.explode(F.array(*[F.lit(c) for c in scored.columns])).alias("column_name")
    return rows.select(names, "table_rows", "folder_rows").join(differences, "column_name", "left").na.fill(0, ["lost", "added"])


def scored_output_reload_check_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the standardized table as CSV and prove that reading it back gives the same table."""
    scored = standardize_job(spark, base)
    folder = job_dir(spark, "scored-check")
    write_csv(scored, folder)
    return reload_check(spark, scored, folder, job_dir(spark, "reload-differences"))


def joint_outlier_scores_job(spark: SparkSession, base: str) -> DataFrame:
    """How unusual each apply row's features are in combination, where each score alone may look ordinary."""
    fit_df, apply_df = fit_and_apply(spark, base)
    return joint_scores(apply_df, fit_df, columns_with_prefix(apply_df, FEATURE_PREFIX), keep=["id", "id_job"])


def restore_feature_values_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the scored table as CSV, then get the features back from that folder and the stored statistics alone."""
    fit_df = read_table(spark, base, FIT_TABLE)
    stats, folder = job_dir(spark, "fit-stats"), job_dir(spark, "scored-parts")
    write_fit_stats(fit_df, columns_with_prefix(fit_df, FEATURE_PREFIX), stats)
    scored = standardize_job(spark, base)
    write_csv(scored, folder)
    return restore_values(read_csv(spark, folder, scored.schema), FittedStats.from_table(spark.read.parquet(stats)), SCORE_SUFFIX)
