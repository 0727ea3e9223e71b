from zscorer.plans.table_jobs import job_score_profile_job, standardize_job


def test_profiles_equal_a_loop_over_all_scores(spark, sf_dir):
    postings = {}
    for row in {r["id"]: r for r in standardize_job(spark, sf_dir).collect()}.values():
        if row["id_job"] is not None:
            cells = [(-abs(v), row["id"], k, v) for k, v in row.asDict().items() if k.startswith("feature_type_1_") and v is not None]
            count, known = postings.get(row["id_job"], (0, []))
            postings[row["id_job"]] = (count + 1, known + cells)
    profiles = job_score_profile_job(spark, sf_dir).collect()
    assert len(profiles) == len(postings)
    for p in profiles:
        count, cells = postings[p["id_job"]]
        assert (p["extracts"], p["scores"]) == (count, len(cells))
        if cells:
            _, row_id, series, score = min(cells)
            assert (p["farthest_score"], p["farthest_id"], p["farthest_series"]) == (score, row_id, series)
            assert abs(p["mean_abs_score"] + sum(c[0] for c in cells) / len(cells)) < 1e-9
