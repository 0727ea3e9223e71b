"""Drift report, scores as of their day, density chart and reload check against plain Python."""

import collections
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from zscorer.operators.drift import drift_report
from zscorer.operators.running import running_totals
from zscorer.plans import delivery_jobs, table_jobs
from zscorer.sources.csv_files import write_csv

SCALES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])


def distance(a, b):
    """The greatest gap of two cumulative distributions, by a sorted merge."""
    if not len(a) or not len(b):
        return None
    at = np.unique(np.concatenate([a, b]))
    return np.abs(np.searchsorted(np.sort(a), at, "right") / len(a) - np.searchsorted(np.sort(b), at, "right") / len(b)).max()


def same(a, b):
    return a is None and b is None or a is not None and b is not None and math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-12)


@SCALES
def test_drift_report_equals_a_sorted_merge(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    sides = {"fit": "feature_train", "apply": "feature_test"}
    rows = {side: table_jobs.read_table(spark, base, name).collect() for side, name in sides.items()}
    out = table_jobs.feature_drift_report_job(spark, base).collect()
    assert len(out) == 16
    for r in out:
        values = {}
        for side, own in rows.items():
            cells = [row[r["feature"]] for row in own]
            values[side] = v = np.array([float(c) for c in cells if c is not None and math.isfinite(c)])
            assert same(r[f"{side}_null_share"], sum(c is None for c in cells) / len(cells))
            assert same(r[f"{side}_mean"], float(v.mean()) if len(v) else None)
            assert same(r[f"{side}_stddev"], float(v.std(ddof=1)) if len(v) > 1 else None)
        assert same(r["distance"], distance(values["fit"], values["apply"]))


def test_drift_laws(spark):
    one = spark.range(500).select((F.col("id") % 97).cast("double").alias("f"))
    two = one.select((F.col("f") * 1.5 + 20).alias("f"))
    found = [drift_report(a, b, ["f"]).first()["distance"] for a, b in (
        (one, one), (one, one.select((F.col("f") + 100).alias("f"))), (one, two), (one.select(F.exp("f").alias("f")), two.select(F.exp("f").alias("f"))), (one, one.limit(0))
    )]
    assert found[0] == 0 and found[1] == 1 and 0 < found[2] == found[3] < 1 and found[4] is None


def test_running_totals_cross_ranges(spark):
    rows = spark.range(1000).selectExpr("id % 3 as g", "id as at", "id * 2 as v")
    got = {(r["g"], r["at"]): r["v"] for r in running_totals(rows, ["at"], ["v"], ["g"]).collect()}
    assert got == {(i % 3, i): 2 * sum(range(i % 3, i + 1, 3)) for i in range(1000)}


@SCALES
def test_scores_as_of_their_day(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    good = delivery_jobs.csv_lines_parse_job(spark, base).collect()
    fit = sorted((r for r in good if r["source"] == "train"), key=lambda r: (r["received_at"], r["file"], r["line_no"]))
    out = {(r["file"], r["line_no"]): r for r in delivery_jobs.as_of_standardize_job(spark, base).collect()}
    apply_rows = sorted((r for r in good if r["source"] == "test"), key=lambda r: r["received_at"])
    assert len(out) == len(apply_rows) > 0
    known, at, seen, stats = {}, 0, None, {}
    for row in apply_rows:
        while at < len(fit) and fit[at]["received_at"] < row["received_at"]:
            known[fit[at]["id"]] = fit[at]
            at += 1
        if row["received_at"] != seen:
            seen = row["received_at"]
            for c in delivery_jobs.FAMILY_ONE:
                v = np.array([r[c] for r in known.values() if r[c] is not None], float)
                stats[c] = (v.mean(), v.std(ddof=1)) if len(v) > 1 and v.min() < v.max() else None
        got = out[row["file"], row["line_no"]]
        assert got["fit_rows"] == len(known) and got["id_job"] == row["id_job"]
        for c, s in stats.items():
            want = None if row[c] is None or s is None else float((row[c] - s[0]) / s[1])
            score = got[f"{c}_stand"]
            assert (score is None) == (want is None) and (want is None or math.isclose(score, want, rel_tol=1e-6, abs_tol=1e-6))


def test_density_counts_every_score_once(spark, sf_dir):
    scored = table_jobs.standardize_job(spark, sf_dir)
    rows = scored.collect()
    least, most = min(r["id"] for r in rows), max(r["id"] for r in rows)
    want = collections.Counter(
        (c, 100 * (r["id"] - least) // (most - least + 1), math.floor(2 * r[c] + 0.5))
        for r in rows for c in table_jobs.score_columns(scored) if r[c] is not None
    )
    assert {tuple(r)[:3]: r["points"] for r in table_jobs.score_density_chart_job(spark, sf_dir).collect()} == want


def test_reload_check_finds_one_changed_score(spark, sf_dir, scratch):
    exact = table_jobs.scored_output_reload_check_job(spark, sf_dir).collect()
    assert len(exact) == 18 and all(r["table_rows"] == r["folder_rows"] > 0 and r["lost"] == r["added"] == 0 for r in exact)
    scored = table_jobs.standardize_job(spark, sf_dir)
    name = "feature_type_1_3_stand"
    one = scored.groupBy("id").count().where("count = 1").join(scored.where(f"{name} is not null"), "id").agg(F.min("id")).first()[0]
    changed = scored.withColumn(name, F.when(F.col("id") == one, F.col(name) + 1).otherwise(F.col(name)).cast("float"))
    write_csv(changed, f"{scratch}/scored")
    out = {r["column_name"]: (r["lost"], r["added"]) for r in table_jobs.reload_check(spark, scored, f"{scratch}/scored", f"{scratch}/rows").collect()}
    assert out.pop(name) == (1, 1) and set(out.values()) == {(0, 0)}
    assert {r["side"] for r in spark.read.parquet(f"{scratch}/rows").collect()} == {"left", "right"}
