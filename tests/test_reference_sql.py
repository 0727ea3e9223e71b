"""Every library job against its reference SQL, on the sf0.01 tables."""

import pytest
from zscorer.plans import delivery_jobs, table_jobs

CASES = [
    (table_jobs.standardize_job, "standardized_scores", False),
    (table_jobs.column_mean_job, "feature_means", False),
    (table_jobs.column_stddev_job, "feature_stddevs", False),
    (table_jobs.attach_stats_job, "attached_stats", False),
    (table_jobs.zscore_literal_job, "literal_zscores", False),
    (table_jobs.select_by_prefix_job, "family_one_columns", False),
    (table_jobs.replace_columns_job, "family_one_as_float", False),
    (table_jobs.rename_columns_job, "family_one_renamed", False),
    (table_jobs.scatter_series_job, "score_scatter_series", False),
    (table_jobs.line_series_job, "score_line_series", True),
    (table_jobs.pair_points_job, "score_pairs", False),
    (table_jobs.preview_job, "score_preview", True),
    (table_jobs.top_abs_scores_job, "top_abs_score_cells", True),
    (table_jobs.standardize_null_degenerate_job, "standardized_all_families", False),
    (table_jobs.standardize_distinct_rows_job, "standardized_distinct_scores", False),
    (table_jobs.fit_stats_table_job, "fit_statistics", False),
    (table_jobs.score_with_fitted_stats_job, "standardized_scores", False),
    (table_jobs.degenerate_features_job, "degenerate_fit_features", False),
    (table_jobs.feature_value_profile_job, "feature_profiles", False),
    (table_jobs.fit_self_check_job, "fit_self_scores", False),
    (table_jobs.repeated_rows_report_job, "repeated_ids", False),
    (table_jobs.csv_sink_single_job, "standardized_scores", False),
    (table_jobs.csv_sink_parallel_job, "standardized_scores", False),
    (table_jobs.standardize_report_job, "score_scatter_series", False),
    (delivery_jobs.csv_lines_parse_job, "parsed_csv_lines", False),
    (delivery_jobs.csv_line_quarantine_job, "quarantined_csv_lines", False),
    (delivery_jobs.file_load_summary_job, "file_load_counts", False),
    (delivery_jobs.csv_header_check_job, "csv_header_report", False),
    (delivery_jobs.late_files_job, "late_deliveries", False),
    (delivery_jobs.duplicate_deliveries_job, "repeated_deliveries", False),
    (delivery_jobs.latest_rows_by_id_job, "latest_csv_rows", False),
    (delivery_jobs.raw_csv_standardize_job, "raw_line_scores", False),
]


def test_schema_check(spark, sf_dir):
    rows = {r["feature"]: r for r in table_jobs.feature_schema_check_job(spark, sf_dir).collect()}
    assert rows["feature_type_1_0"]["fit_type"] == "int" and rows["feature_type_1_0"]["usable"]
    assert rows["feature_type_2_4"]["apply_type"] == "double"
    absent = rows["feature_type_3_0"]
    assert not absent["in_fit"] and not absent["in_apply"] and absent["fit_type"] is None
    assert not absent["usable"]
    assert len(rows) == 17
