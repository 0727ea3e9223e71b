"""Physical plan checks: the shapes that keep the jobs cheap at scale."""

from zscorer import standardize
from zscorer.plans import table_jobs
from zscorer.sources import raw_lines


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_has_no_python_and_no_shuffle(spark, sf_dir):
    scored = table_jobs.standardize_job(spark, sf_dir)
    plan = plan_text(scored)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Exchange" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def _jobs_to_fit(spark, train, test, cols, group):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup(group, group)
    try:
        standardize(test, fit_on=train, cols=cols, on_degenerate="null")
    finally:
        spark.sparkContext.setJobGroup("other", "other")
    return len(tracker.getJobIdsForGroup(group))


def test_fit_is_one_action_whatever_the_number_of_features(spark, sf_dir):
    train = spark.read.parquet(f"{sf_dir}/feature_train.parquet")
    test = spark.read.parquet(f"{sf_dir}/feature_test.parquet")
    cols = [c for c in test.columns if c.startswith("feature_type_")]
    one = _jobs_to_fit(spark, train, test, cols[:1], "fit-one")
    many = _jobs_to_fit(spark, train, test, cols, "fit-many")
    assert one == many and many <= 2


def test_scan_reads_only_needed_columns(spark, sf_dir):
    means = table_jobs.column_mean_job(spark, sf_dir)
    plan = plan_text(means)
    assert "feature_type_2_0" not in plan and "id_job" not in plan


def test_raw_lines_join_broadcasts_small_header_table(spark, sf_dir):
    lines = spark.read.parquet(f"{sf_dir}/feature_csv_lines.parquet")
    parsed = raw_lines.parse_lines(lines)
    parsed.count()
    plan = plan_text(parsed)
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_raw_lines_fall_back_to_shuffle_join_beyond_bound(spark, sf_dir):
    lines = spark.read.parquet(f"{sf_dir}/feature_csv_lines.parquet")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        switched_off = raw_lines.parse_lines(lines)
        capped = raw_lines.parse_lines(lines, max_broadcast_bytes=0)
        assert "BroadcastHashJoin" not in plan_text(capped)
        assert "BroadcastHashJoin" not in plan_text(switched_off)
        expected = raw_lines.parse_lines(lines, max_broadcast_bytes=1 << 30)
        assert "BroadcastHashJoin" in plan_text(expected)
        assert expected.exceptAll(capped).count() == 0 and capped.exceptAll(expected).count() == 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _jobs_while(spark, group, build):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup(group, group)
    try:
        build()
    finally:
        spark.sparkContext.setJobGroup("other", "other")
    return len(tracker.getJobIdsForGroup(group))


def test_top_cells_and_attached_stats_are_lazy(spark, sf_dir):
    from zscorer.operators.series import top_abs_scores
    from zscorer.operators.stats import attach_stats

    train = spark.read.parquet(f"{sf_dir}/feature_train.parquet")
    test = spark.read.parquet(f"{sf_dir}/feature_test.parquet")
    cols = [c for c in test.columns if c.startswith("feature_type_1_")]
    assert _jobs_while(spark, "lazy-top", lambda: top_abs_scores(test, cols, keep=("id", "id_job"))) == 0
    assert _jobs_while(spark, "lazy-attach", lambda: attach_stats(test, train, cols)) == 0
