"""Headers, texts and means that must be exact, not nearly so."""

import os
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import types as T

from zscorer import standardize
from zscorer.operators.stats import stats_table
from zscorer.sources.csv_files import read_csv, write_csv

TWO_NUMBERS = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("b", T.IntegerType())])


def put(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write(text)
    return folder


@pytest.mark.parametrize("header", ["ID,b", "b,id", "id,b,c", "id", "id, b"])
def test_any_other_header_fails_even_a_count(spark, scratch, header):
    folder = put(f"{scratch}/a folder 100%", "a.csv", "id,b\n1,2\n")
    assert read_csv(spark, folder, TWO_NUMBERS).count() == 1
    put(folder, "b.csv", f"{header}\n3,4\n")
    with pytest.raises(ValueError, match="b.csv"):
        read_csv(spark, folder, TWO_NUMBERS).count()


def test_header_after_byte_order_mark_and_files_without_lines(spark, scratch):
    folder = put(f"{scratch}/in", "a.csv", "﻿id,b\n1,2\n")
    put(folder, "empty.csv", "")
    assert [tuple(r) for r in read_csv(spark, folder, TWO_NUMBERS).collect()] == [(1, 2)]


def test_every_text_survives_csv(spark, scratch):
    texts = ["", " ", 'a"b', "a\\", '\\"', "a\nb", "a\r\nb", ",", '"', None, '\\",x', ' "q" ', "\n", "NULL"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    write_csv(df, f"{scratch}/texts")
    back = read_csv(spark, f"{scratch}/texts", df.schema, exact_text=True).collect()
    assert {r["id"]: r["text"] for r in back} == dict(enumerate(texts))


def test_scores_of_large_values_equal_those_from_exact_sums(spark):
    values = 1e9 + np.random.default_rng(5).normal(0, 2.5, 40_000)
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    mean = sum(map(Fraction, values.tolist())) / len(values)
    variance = sum((Fraction(v) - mean) ** 2 for v in values.tolist()) / (len(values) - 1)
    assert stats_table(df, ["x"]).first()["mean"] == float(mean)
    want = ((values - float(mean)) / float(variance) ** 0.5).astype(np.float32)
    got = np.array([r["x"] for r in standardize(df, fit_on=df, cols=["x"]).collect()], np.float32)
    # The mean is exact; the deviation's last digits may turn the rounding of a score by one unit.
    assert (np.abs(got - want) <= np.spacing(np.abs(want))).all()


@pytest.mark.parametrize("values,mean", [
    ([1e300, 1e300, None], 1e300), ([float("inf"), 1.0], float("inf")), ([None, None], None),
    ([0.1], 0.1), ([-5e-324, 0.0, 3.0], 1.0), ([float("inf"), float("-inf")], "nan"), ([float("nan"), 1.0], "nan"),
])
def test_means_of_extreme_values(spark, values, mean):
    got = stats_table(spark.createDataFrame([(v,) for v in values], "x double"), ["x"]).first()["mean"]
    assert got != got if mean == "nan" else got == mean
