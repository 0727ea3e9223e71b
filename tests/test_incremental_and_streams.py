"""Loads that rerun and streams that restart: nothing lost, nothing twice."""

from pyspark.sql import functions as F

from zscorer import fit, standardize, suffix_rule
from zscorer.operators.stats import stats_table
from zscorer.plans import incremental
from zscorer.sources import committed, raw_lines
from zscorer.streaming import jobs


def _by_arrival(lines):
    cut = lines.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    return [lines.where(F.col("received_at") <= cut), lines.where(F.col("received_at") > cut)]


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_reruns_and_restarts_add_nothing_twice(spark, sf_dir, scratch):
    lines = spark.read.parquet(f"{sf_dir}/feature_csv_lines.parquet")
    first, second = _by_arrival(lines)
    paths = dict(loads=f"{scratch}/loads", loaded=f"{scratch}/loaded")
    assert incremental.ingest_new_files(spark, first, **paths) > 0
    assert incremental.ingest_new_files(spark, first, **paths) == 0
    # A run stopped after writing its rows but before recording its files.
    incremental.load_batch(raw_lines.classify_lines(second), loads=paths["loads"], batch=1)
    assert committed.committed_parts(spark, paths["loaded"], "batch") == [0]
    incremental.ingest_new_files(spark, lines, **paths)
    assert _same(incremental.read_loaded(spark, paths["loads"], paths["loaded"]), raw_lines.parse_lines(lines))
    quarantined = incremental.read_quarantined(spark, paths["loads"], paths["loaded"])
    assert _same(quarantined, raw_lines.quarantine_lines(lines))


def test_merge_latest_is_idempotent_and_order_free(spark, sf_dir, scratch):
    lines = spark.read.parquet(f"{sf_dir}/feature_csv_lines.parquet")
    first, second = _by_arrival(lines)
    target = f"{scratch}/latest"
    incremental.merge_latest(spark, raw_lines.parse_lines(second), target=target)
    incremental.merge_latest(spark, raw_lines.parse_lines(first), target=target)
    once = incremental.read_latest(spark, target)
    incremental.merge_latest(spark, raw_lines.parse_lines(first), target=target)
    again = incremental.read_latest(spark, target)
    from zscorer.sources.deliveries import latest_rows

    expected = latest_rows(raw_lines.parse_lines(lines))
    assert _same(once, expected) and _same(again, expected)


def _land(df, path):
    df.repartition(2).write.parquet(path)


def test_score_stream_restart(spark, sf_dir, scratch):
    train = spark.read.parquet(f"{sf_dir}/feature_train.parquet")
    test = spark.read.parquet(f"{sf_dir}/feature_test.parquet")
    cols = [c for c in test.columns if c.startswith("feature_type_1_")]
    stats = fit(train, cols)
    for i, part in enumerate(test.randomSplit([0.5, 0.5], seed=3)):
        _land(part, f"{scratch}/in/{i}")
        src = spark.readStream.schema(test.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in/*")
        q = jobs.score_stream(src, stats, output=f"{scratch}/out", checkpoint=f"{scratch}/ck",
                              rename=suffix_rule("_stand"), available_now=True)
        q.awaitTermination()
    expected = standardize(test, fit_on=train, cols=cols, rename=suffix_rule("_stand"))
    assert _same(spark.read.parquet(f"{scratch}/out"), expected)


def test_fit_stream_matches_batch_statistics(spark, sf_dir, scratch):
    train = spark.read.parquet(f"{sf_dir}/feature_train.parquet")
    cols = [c for c in train.columns if c.startswith("feature_type_1_")]
    for i, part in enumerate(train.randomSplit([0.3, 0.7], seed=5)):
        _land(part, f"{scratch}/in/{i}")
        src = spark.readStream.schema(train.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in/*")
        jobs.fit_stream(src, cols, stats_table=f"{scratch}/stats", checkpoint=f"{scratch}/ck",
                        available_now=True).awaitTermination()
    got = {r["feature"]: r for r in jobs.read_stats(spark, f"{scratch}/stats").collect()}
    for r in stats_table(train, cols).collect():
        g = got[r["feature"]]
        assert g["n"] == r["n"] and g["position"] == r["position"]
        assert abs(g["mean"] - r["mean"]) <= 1e-9 * abs(r["mean"])
        assert abs(g["stddev"] - r["stddev"]) <= 1e-9 * abs(r["stddev"])


def test_ingest_and_latest_streams_restart(spark, sf_dir, scratch):
    lines = spark.read.parquet(f"{sf_dir}/feature_csv_lines.parquet")
    for i, part in enumerate(_by_arrival(lines)):
        part.repartition(3, "file").write.parquet(f"{scratch}/in/{i}")
        for name, start in (
            ("ingest", lambda s: jobs.ingest_stream(s, loads=f"{scratch}/loads",
                                                    checkpoint=f"{scratch}/ck-ingest", available_now=True)),
            ("latest", lambda s: jobs.latest_stream(s, target=f"{scratch}/latest",
                                                    checkpoint=f"{scratch}/ck-latest", available_now=True)),
        ):
            src = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 2).parquet(f"{scratch}/in/*")
            start(src).awaitTermination()
    assert _same(incremental.read_loaded(spark, f"{scratch}/loads"), raw_lines.parse_lines(lines))
    assert _same(incremental.read_quarantined(spark, f"{scratch}/loads"), raw_lines.quarantine_lines(lines))
    from zscorer.sources.deliveries import latest_rows

    assert _same(incremental.read_latest(spark, f"{scratch}/latest"), latest_rows(raw_lines.parse_lines(lines)))


def test_streams_with_their_own_checkpoints_fill_one_table(spark, sf_dir, scratch):
    lines = spark.read.parquet(f"{sf_dir}/feature_csv_lines.parquet")
    for i, part in enumerate(_by_arrival(lines)):
        part.repartition(1).write.parquet(f"{scratch}/in/{i}")
        src = spark.readStream.schema(lines.schema).parquet(f"{scratch}/in/{i}")
        jobs.ingest_stream(src, loads=f"{scratch}/loads", checkpoint=f"{scratch}/a{i}", available_now=True).awaitTermination()
        jobs.latest_stream(src, target=f"{scratch}/latest", checkpoint=f"{scratch}/b{i}", available_now=True).awaitTermination()
    parsed = raw_lines.parse_lines(lines)
    assert _same(incremental.read_loaded(spark, f"{scratch}/loads"), parsed)
    from zscorer.sources.deliveries import latest_rows

    assert _same(incremental.read_latest(spark, f"{scratch}/latest"), latest_rows(parsed))


def test_merge_matches_keys_whose_source_is_null(spark, scratch):
    import datetime as dt

    # Made-up parsed rows: files at the top level have no kind segment, so their source is NULL.
    def rows(file, hour, value):
        return [(None, file, 2, dt.datetime(2026, 3, 3, hour), 7, None, *([value] * 10), *([0.5] * 5), 1)]

    first = spark.createDataFrame(rows("a.csv", 1, 1), raw_lines.PARSED_SCHEMA)
    second = spark.createDataFrame(rows("b.csv", 2, 2), raw_lines.PARSED_SCHEMA)
    target = f"{scratch}/latest"
    incremental.merge_latest(spark, first, target=target)
    incremental.merge_latest(spark, second, target=target)
    got = incremental.read_latest(spark, target).collect()
    assert [(r["file"], r["feature_type_1_0"]) for r in got] == [("b.csv", 2)]
