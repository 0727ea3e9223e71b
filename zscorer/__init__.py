"""Z-score standardization of wide feature tables on Spark.

Learn each feature's mean and sample standard deviation from a fit table in one
aggregate, turn another table's features into float32 z-scores with built-in
expressions, and load, check, reshape and write the tables around that step.
"""

from zscorer.functions import (
    column,
    columns_with_prefix,
    rename_columns,
    replace_columns,
    select_by_prefix,
    suffix_rule,
    zscore,
)
from zscorer.operators.series import line_series, pair_points, preview, scatter_series, top_abs_scores
from zscorer.operators.standardize import score, standardize, standardize_distinct
from zscorer.operators.stats import (
    FeatureStats,
    FittedStats,
    attach_stats,
    column_means,
    column_stddevs,
    degenerate_features,
    fit,
    stats_table,
)
from zscorer.sources.csv_files import read_csv, read_csv_dir, write_csv
from zscorer.sources.raw_lines import classify_lines, parse_lines, quarantine_lines

__all__ = [
    "classify_lines",
    "line_series",
    "pair_points",
    "parse_lines",
    "preview",
    "quarantine_lines",
    "read_csv",
    "read_csv_dir",
    "scatter_series",
    "top_abs_scores",
    "write_csv",
    "FeatureStats",
    "FittedStats",
    "attach_stats",
    "column",
    "column_means",
    "column_stddevs",
    "columns_with_prefix",
    "degenerate_features",
    "fit",
    "rename_columns",
    "replace_columns",
    "score",
    "select_by_prefix",
    "standardize",
    "standardize_distinct",
    "stats_table",
    "suffix_rule",
    "zscore",
]
