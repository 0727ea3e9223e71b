import math

import pytest
from pyspark.sql import functions as F

from zscorer import (
    attach_stats,
    column_means,
    column_stddevs,
    fit,
    rename_columns,
    replace_columns,
    select_by_prefix,
    standardize,
    suffix_rule,
    zscore,
)

# A hand-checkable example made up for the tests: fit means 2, 20, 5 and sample
# deviations 1, 10, sqrt(13); apply means 2, 20, 5 and deviations 2, sqrt(325), 5.
TRAIN = [(1, 11, 1, 10, 2, 7), (2, -12, 2, 20, 4, 8), (3, 13, 3, 30, 9, 9)]
TEST = [
    (101, 90000000000000000001, 2, 40, 5, 1),
    (102, -90000000000000000002, 4, 5, 0, 2),
    (103, 23, 0, 15, 10, 3),
]
SCHEMA = (
    "id int, id_job decimal(20,0), feature_type_1_0 int, feature_type_1_1 int, "
    "feature_type_1_2 int, feature_type_10_0 int"
)


def frames(spark):
    import decimal

    def rows(data):
        return [(r[0], decimal.Decimal(r[1]), *r[2:]) for r in data]

    return spark.createDataFrame(rows(TRAIN), SCHEMA), spark.createDataFrame(rows(TEST), SCHEMA)


def scored_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[0])


def test_hand_example_fit_on_train(spark):
    train, test = frames(spark)
    out = standardize(test, fit_on=train, prefix="feature_type_1_", rename=suffix_rule("_stand"))
    assert out.columns == [
        "id", "id_job", "feature_type_1_0_stand", "feature_type_1_1_stand",
        "feature_type_1_2_stand", "feature_type_10_0",
    ]
    assert dict(out.dtypes)["feature_type_1_0_stand"] == "float"
    rows = scored_rows(out)
    assert [r[1] for r in rows] == [90000000000000000001, -90000000000000000002, 23]
    expected = [(0.0, 2.0, 0.0), (2.0, -1.5, -1.3867505), (-2.0, -0.5, 1.3867505)]
    for r, e in zip(rows, expected):
        assert r[2:5] == pytest.approx(e, rel=1e-6)
    assert [r[5] for r in rows] == [1, 2, 3]


def test_hand_example_swapped_roles(spark):
    train, test = frames(spark)
    out = standardize(train, fit_on=test, prefix="feature_type_1_", rename=suffix_rule("_stand"))
    expected = [(-0.5, -0.5547002, -0.6), (0.0, 0.0, -0.2), (0.5, 0.5547002, 0.8)]
    for r, e in zip(scored_rows(out), expected):
        assert r[2:5] == pytest.approx(e, rel=1e-6)


def one_feature(spark, fit_values, apply_values, dtype="double", name="f"):
    fit_df = spark.createDataFrame([(i, v) for i, v in enumerate(fit_values)], f"id int, `{name}` {dtype}")
    app_df = spark.createDataFrame([(i, v) for i, v in enumerate(apply_values)], f"id int, `{name}` {dtype}")
    return fit_df, app_df


def single_score(spark, fit_values, apply_values, **kw):
    fit_df, app_df = one_feature(spark, fit_values, apply_values, **kw)
    name = kw.get("name", "f")
    return [r[1] for r in standardize(app_df, fit_on=fit_df, cols=[name]).orderBy("id").collect()]


def test_null_in_fit_is_skipped(spark):
    assert single_score(spark, [1.0, 2.0, 3.0, None], [4.0]) == [2.0]


def test_null_in_apply_gives_null(spark):
    assert single_score(spark, [1.0, 2.0, 3.0], [None]) == [None]


@pytest.mark.parametrize("values", [[5.0, 5.0, 5.0], [1.0], [None, None], []])
def test_unscalable_feature_fails_or_gives_null(spark, values):
    fit_df, app_df = one_feature(spark, values, [5.0, 6.0])
    with pytest.raises(ValueError, match="f"):
        standardize(app_df, fit_on=fit_df, cols=["f"])
    out = standardize(app_df, fit_on=fit_df, cols=["f"], on_degenerate="null")
    assert [r[1] for r in out.collect()] == [None, None]


@pytest.mark.parametrize("bad", [float("nan"), float("inf")])
def test_nan_or_infinity_in_fit_gives_nan(spark, bad):
    assert math.isnan(single_score(spark, [1.0, bad], [1.0])[0])


def test_no_features_returns_table_unchanged(spark):
    train, test = frames(spark)
    assert standardize(test, fit_on=train, cols=[]) is test


def test_empty_apply_table(spark):
    fit_df, app_df = one_feature(spark, [1.0, 2.0, 3.0], [])
    out = standardize(app_df, fit_on=fit_df, cols=["f"])
    assert out.count() == 0 and dict(out.dtypes)["f"] == "float"


def test_missing_feature(spark):
    fit_df, app_df = one_feature(spark, [1.0, 2.0, 3.0], [1.0])
    with pytest.raises(ValueError, match="g"):
        standardize(app_df.withColumnRenamed("f", "g"), fit_on=fit_df, cols=["g"])


def test_decimal_feature(spark):
    import decimal

    d = decimal.Decimal
    assert single_score(spark, [d("1.00"), d("2.00"), d("3.00")], [d("2.50")], dtype="decimal(5,2)") == [0.5]


def test_text_feature_is_refused(spark):
    fit_df, app_df = one_feature(spark, ["a", "b"], ["a"], dtype="string")
    with pytest.raises(TypeError):
        standardize(app_df, fit_on=fit_df, cols=["f"])


def test_feature_listed_twice(spark):
    fit_df, app_df = one_feature(spark, [1.0, 2.0, 3.0], [4.0])
    with pytest.raises(ValueError):
        standardize(app_df, fit_on=fit_df, cols=["f", "f"])


def test_new_name_already_taken(spark):
    fit_df, app_df = one_feature(spark, [1.0, 2.0, 3.0], [4.0])
    with pytest.raises(ValueError):
        standardize(app_df, fit_on=fit_df, cols=["f"], rename=lambda _: "id")


def test_dot_in_name(spark):
    assert single_score(spark, [1.0, 2.0, 3.0], [4.0], name="f.x") == [2.0]


def test_outlier_is_not_clipped(spark):
    assert single_score(spark, [1.0, 2.0, 3.0], [1002.0]) == [1000.0]


def test_large_offset_keeps_precision(spark):
    assert single_score(spark, [1e9 + 1, 1e9 + 2, 1e9 + 3], [1e9 + 4]) == [2.0]


def test_fit_table_scores_to_mean_zero_deviation_one(spark, sf_dir):
    train = spark.read.parquet(f"{sf_dir}/feature_train.parquet")
    cols = [c for c in train.columns if c.startswith("feature_type_1_")]
    out = standardize(train, fit_on=train, cols=cols)
    moments = out.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                      *[F.stddev_samp(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    for i in range(len(cols)):
        assert abs(moments[f"m{i}"]) < 1e-5 and abs(moments[f"s{i}"] - 1) < 1e-5


def test_affine_change_of_both_tables_leaves_scores(spark, sf_dir):
    train = spark.read.parquet(f"{sf_dir}/feature_train.parquet").select("id", "feature_type_1_0")
    test = spark.read.parquet(f"{sf_dir}/feature_test.parquet").select("id", "feature_type_1_0")
    base = standardize(test, fit_on=train, cols=["feature_type_1_0"])

    def shift(df):
        return df.select("id", (F.col("feature_type_1_0") * 3.5 + 1000.0).alias("feature_type_1_0"))

    moved = standardize(shift(test), fit_on=shift(train), cols=["feature_type_1_0"])
    a = dict((r[0], r[1]) for r in base.collect())
    b = dict((r[0], r[1]) for r in moved.collect())
    assert a.keys() == b.keys()
    for k in a:
        assert (a[k] is None and b[k] is None) or a[k] == pytest.approx(b[k], rel=1e-5, abs=1e-6)


def test_repartitioning_does_not_change_scores(spark, sf_dir):
    train = spark.read.parquet(f"{sf_dir}/feature_train.parquet")
    test = spark.read.parquet(f"{sf_dir}/feature_test.parquet")
    cols = [c for c in test.columns if c.startswith("feature_type_1_")]
    a = standardize(test, fit_on=train, cols=cols)
    b = standardize(test.repartition(7), fit_on=train.repartition(5), cols=cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_agrees_with_mllib_scaler_on_clean_data(spark, sf_dir):
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    train = spark.read.parquet(f"{sf_dir}/feature_train.parquet").select("id", "feature_type_1_0", "feature_type_1_1").dropna()
    ours = standardize(train, fit_on=train, cols=["feature_type_1_0", "feature_type_1_1"])
    vec = VectorAssembler(inputCols=["feature_type_1_0", "feature_type_1_1"], outputCol="v").transform(train)
    model = StandardScaler(inputCol="v", outputCol="z", withMean=True, withStd=True).fit(vec)
    theirs = {r["id"]: r["z"].toArray() for r in model.transform(vec).select("id", "z").collect()}
    for r in ours.collect():
        assert r[1] == pytest.approx(theirs[r[0]][0], rel=1e-5, abs=1e-6)
        assert r[2] == pytest.approx(theirs[r[0]][1], rel=1e-5, abs=1e-6)


def test_zscore_literals_and_columns(spark):
    df = spark.createDataFrame([(5.0, 1.0, 2.0), (None, 1.0, 2.0), (5.0, None, 2.0)], "x double, m double, s double")
    assert [r[0] for r in df.select(zscore("x", 1.0, 2.0)).collect()] == [2.0, None, 2.0]
    assert [r[0] for r in df.select(zscore("x", "m", "s")).collect()] == [2.0, None, None]
    with pytest.raises(ValueError):
        zscore("x", 1.0, 0.0)
    zero = spark.createDataFrame([(5.0, 1.0, 0.0)], "x double, m double, s double")
    with pytest.raises(Exception, match="zero"):
        zero.select(zscore("x", "m", "s")).collect()


def test_column_rules(spark):
    train, test = frames(spark)
    assert select_by_prefix(test, "feature_type_1_").columns == [
        "feature_type_1_0", "feature_type_1_1", "feature_type_1_2"]
    assert select_by_prefix(test, "feature_type_1.").columns == []
    assert select_by_prefix(test, "nothing").count() == 3
    replaced = replace_columns(test, ["feature_type_1_0"], lambda c, _: c.cast("float"))
    assert replaced.columns == test.columns and dict(replaced.dtypes)["feature_type_1_0"] == "float"
    with pytest.raises(ValueError):
        replace_columns(test, ["nope"], lambda c, _: c)
    renamed = rename_columns(test, ["feature_type_1_0"], suffix_rule("_stand"))
    assert renamed.columns[2] == "feature_type_1_0_stand"
    assert rename_columns(test, ["feature_type_1_0"]) is test
    with pytest.raises(ValueError):
        rename_columns(test, ["feature_type_1_0", "feature_type_1_1"], lambda _: "same")


def test_statistics_are_sample_not_population(spark):
    fit_df, _ = one_feature(spark, [1.0, 2.0, 3.0, 4.0], [])
    s = fit(fit_df, ["f"])["f"]
    assert s.mean == 2.5 and s.stddev == pytest.approx(math.sqrt(5 / 3))
    assert column_means(fit_df, ["f"]).first()[0] == 2.5
    assert column_stddevs(fit_df, ["f"]).first()[0] == pytest.approx(math.sqrt(5 / 3), rel=1e-6)
    one, _ = one_feature(spark, [1.0], [])
    assert column_stddevs(one, ["f"]).first()[0] is None


def test_attach_stats_is_one_lazy_scalar_aggregate(spark):
    train, test = frames(spark)
    out = attach_stats(test, train, ["feature_type_1_0", "feature_type_1_1"])
    rows = out.collect()
    assert len(rows) == 3 and all(r["feature_type_1_0_mean"] == 2.0 for r in rows)
    assert all(r["feature_type_1_1_stddev"] == 10.0 for r in rows)


def test_results_and_errors_do_not_depend_on_ansi_mode(spark, sf_dir):
    train = spark.read.parquet(f"{sf_dir}/feature_train.parquet")
    test = spark.read.parquet(f"{sf_dir}/feature_test.parquet")
    cols = [c for c in test.columns if c.startswith("feature_type_1_")]
    strict = standardize(test, fit_on=train, cols=cols).collect()
    zero = spark.createDataFrame([(5.0, 1.0, 0.0)], "x double, m double, s double")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        lenient = standardize(test, fit_on=train, cols=cols).collect()
        with pytest.raises(Exception, match="zero"):
            zero.select(zscore("x", "m", "s")).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    def rows(collected):
        return sorted(
            (tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in collected),
            key=str,
        )

    assert rows(strict) == rows(lenient)
