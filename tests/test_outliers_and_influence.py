"""Joint outlier scores, influence of files and restored values against plain Python."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from zscorer.operators.joint import joint_scores
from zscorer.operators.standardize import restore_values
from zscorer.operators.stats import FeatureStats
from zscorer.plans import delivery_jobs, table_jobs

SCALES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])
FEATURES = delivery_jobs.FAMILY_ONE


def near(a, b):
    return a is None and b is None or a is not None and b is not None and math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-9)


@SCALES
def test_joint_distance_of_every_row(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    fit, rows = (table_jobs.read_table(spark, base, t).collect() for t in ("feature_train", "feature_test"))
    complete = np.array([v for v in ([r[c] for c in FEATURES] for r in fit) if None not in v], float)
    mean, cov = complete.mean(axis=0), np.cov(complete.T)
    want = Counter()
    for r in rows:
        at = [i for i, c in enumerate(FEATURES) if r[c] is not None]
        d = np.array([r[FEATURES[i]] for i in at], float) - mean[at]
        far = (float(d @ np.linalg.inv(cov[np.ix_(at, at)]) @ d) ** 0.5, float((abs(d) / np.diag(cov)[at] ** 0.5).max())) if at else ()
        want[(r["id"], r["id_job"], len(at), *(f"{v:.6g}" for v in far))] += 1
    got = table_jobs.joint_outlier_scores_job(spark, base).collect()
    assert Counter((*r[:3], *(f"{v:.6g}" for v in r[3:] if v is not None)) for r in got) == want
    assert all(r["joint_distance"] is None or r["joint_distance"] >= r["largest_score"] for r in got)


def test_joint_distance_of_odd_values(spark):
    fit = spark.range(50).select("id", F.sin("id").alias("a"), F.cos(F.col("id") * 2).alias("b"), (F.sin("id") * 2 + 1).alias("c"))
    odd = spark.createDataFrame([(1, None, None), (2, float("nan"), 1.0), (3, None, 0.5)], "id int, a double, b double")
    out = {r["id"]: r for r in joint_scores(odd, fit, ["a", "b"]).collect()}
    assert (out[1]["known"], out[1]["joint_distance"], out[1]["largest_score"]) == (0, None, None)
    assert out[2]["known"] == 2 and math.isnan(out[2]["joint_distance"])
    assert out[3]["known"] == 1 and near(out[3]["joint_distance"], out[3]["largest_score"])
    for bad, rows in ((["a", "c"], fit), (["a", "b"], fit.limit(1)), (["a", "b"], fit.withColumn("a", F.lit(1.0)))):
        with pytest.raises(ValueError, match="no inverse"):
            joint_scores(fit, rows, bad)


@SCALES
def test_influence_of_each_file(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    good = [r for r in delivery_jobs.csv_lines_parse_job(spark, base).collect() if r["source"] == "train"]
    files = defaultdict(list)
    for r in good:
        files[r["file"]].append(r)
    got = {(r["file"], r["feature"]): r for r in delivery_jobs.file_influence_report_job(spark, base).collect()}
    assert set(got) == {(f, c) for f in files for c in FEATURES}
    for (file, c), r in got.items():
        own = [x[c] for x in files[file] if x[c] is not None]
        rest = np.array([x[c] for f, xs in files.items() if f != file for x in xs if x[c] is not None], float)
        mean = sum(own) / len(own) if own else None
        without = (float(rest.mean()) if len(rest) else None, float(rest.std(ddof=1)) if len(rest) > 1 else None)
        score = (mean - without[0]) / without[1] if mean is not None and without[1] else None
        assert r["n"] == len(own) and near(r["file_mean"], mean) and near(r["file_score"], score)
        assert near(r["mean_without"], without[0]) and near(r["stddev_without"], without[1])


@SCALES
def test_scores_give_the_values_back(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    original = table_jobs.read_table(spark, base, "feature_test")
    back = table_jobs.restore_feature_values_job(spark, base)
    assert back.dtypes == original.dtypes
    assert back.exceptAll(original).isEmpty() and original.exceptAll(back).isEmpty()


def test_restoring_needs_statistics_and_stays_within_int(spark):
    scored = spark.createDataFrame([(1e9,), (-1e9,), (None,)], "f_stand float")
    values = restore_values(scored, {"f": FeatureStats(9, 5.0, 100.0)}, "_stand").collect()
    assert [r["f"] for r in values] == [2**31 - 1, -(2**31), None]
    with pytest.raises(ValueError, match="f"):
        restore_values(scored, {"f": FeatureStats(1, 5.0, None)}, "_stand")
