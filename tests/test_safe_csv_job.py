"""The CSV job leaves its input and old output alone when it refuses to run, and copies text as it is."""

import os

import pytest
from pyspark.sql import functions as F

from zscorer.operators.stats import degenerate_features
from zscorer.plans.csv_jobs import main, standardize_csv
from zscorer.sources.csv_files import read_csv


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as file:
        file.write(text)


def job(spark, scratch, apply_path, output="out", **more):
    write(f"{scratch}/fit/a.csv", "id,f_0\n1,1\n2,3\n")
    return standardize_csv(
        spark, fit_path=f"{scratch}/fit", apply_path=f"{scratch}/{apply_path}",
        output_path=f"{scratch}/{output}", prefix="f_", **more,
    )


def test_output_inside_a_pattern_is_refused_with_the_input_intact(spark, scratch):
    write(f"{scratch}/runs/1/a.csv", "id,f_0\n1,2\n")
    write(f"{scratch}/runs/2/a.csv", "id,f_0\n2,2\n")
    with pytest.raises(ValueError, match="overlaps"):
        job(spark, scratch, "runs/*", output="runs/2")
    assert os.path.exists(f"{scratch}/runs/2/a.csv")


def test_bad_text_is_found_before_the_old_output_is_replaced(spark, scratch):
    write(f"{scratch}/apply/a.csv", "id,f_0\n1,many\n")
    write(f"{scratch}/out/old.csv", "kept\n")
    with pytest.raises(ValueError, match="f_0"):
        job(spark, scratch, "apply")
    assert os.path.exists(f"{scratch}/out/old.csv")


def test_other_columns_stay_text_and_names_follow_the_rule(spark, scratch):
    write(f"{scratch}/apply/a.csv", "id,f_0\n007,2\n")
    scored = job(spark, scratch, "apply", rename=lambda name: name.replace("f_", "score_"))
    assert [tuple(r) for r in scored.collect()] == [("007", 0.0)]
    assert scored.columns == ["id", "score_0"]


def test_one_command_writes_scores_preview_and_chart_rows(spark, scratch):
    write(f"{scratch}/fit/a.csv", "id,f_0\n1,1\n2,3\n")
    write(f"{scratch}/apply/a.csv", "id,note,f_0\n10,' a ,2\n9,,2\n")
    main(["--fit", f"{scratch}/fit", "--apply", f"{scratch}/apply", "--output", f"{scratch}/out",
          "--prefix", "f_", "--infix", "stand_", "--report"])
    top = read_csv(spark, f"{scratch}/out/preview")
    assert top.columns == ["id", "note", "f_stand_0"]
    assert [tuple(r) for r in top.collect()] == [(9, None, 0.0), (10, "' a ", 0.0)]
    series = spark.read.parquet(f"{scratch}/out/series")
    assert sorted(map(tuple, series.collect())) == [("f_stand_0", 9, 0.0), ("f_stand_0", 10, 0.0)]


def test_files_with_columns_in_another_order_fail(spark, scratch):
    write(f"{scratch}/mixed/a.csv", "a,b\n1,2\n")
    write(f"{scratch}/mixed/b.csv", "b,a\n2,1\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_csv(spark, f"{scratch}/mixed").collect()


@pytest.mark.parametrize(("value", "rows", "parts"), [("1", 98, 2), ("0.1D", 1000, 3)])
def test_constant_features_have_no_deviation_over_several_partitions(spark, value, rows, parts):
    df = spark.range(0, rows, 1, parts).select(F.expr(value).alias("f"))
    assert [r["feature"] for r in degenerate_features(df, ["f"]).collect()] == ["f"]
