import glob
import os

import pytest
from pyspark.sql import types as T

from zscorer.plans.csv_jobs import reload_chart, standardize_csv
from zscorer.plans.table_jobs import csv_sink_single_job, standardize_job
from zscorer.sources.csv_files import check_output_path, read_csv, read_csv_dir, write_csv
from zscorer.sources.joined_files import blocks_of, join_files

# Small CSV files made up for the tests.
TRAIN = "id,id_job,feature_type_1_0,feature_type_1_1,feature_type_10_0\n1,11,1,10,7\n2,-12,2,20,8\n3,13,3,30,9\n"
TEST = "id,id_job,feature_type_1_0,feature_type_1_1,feature_type_10_0\n101,90000000000000000001,2,40,1\n102,23,4,,2\n"


def put(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write(text)
    return folder


def test_job_scores_and_keeps_every_digit(spark, scratch):
    fit = put(f"{scratch}/train", "a.csv", TRAIN)
    app = put(f"{scratch}/test", "a.csv", TEST)
    out = standardize_csv(spark, fit_path=fit, apply_path=app, output_path=f"{scratch}/out",
                          prefix="feature_type_1_")
    rows = sorted(out.collect(), key=lambda r: r["id"])
    assert out.columns == ["id", "id_job", "feature_type_1_0_stand", "feature_type_1_1_stand", "feature_type_10_0"]
    assert int(rows[0]["id_job"]) == 90000000000000000001
    assert rows[0]["feature_type_1_0_stand"] == 0.0 and rows[0]["feature_type_1_1_stand"] == 2.0
    assert rows[1]["feature_type_1_1_stand"] is None


def test_single_file_written_twice_keeps_only_second(spark, scratch):
    a = spark.createDataFrame([(1, 1.5)], "id int, x double")
    b = spark.createDataFrame([(2, 2.5), (3, None)], "id int, x double")
    write_csv(a, f"{scratch}/o", single_file=True)
    write_csv(b.repartition(3), f"{scratch}/o", single_file=True)
    parts = glob.glob(f"{scratch}/o/*.csv")
    assert len(parts) == 1
    text = open(parts[0]).read().splitlines()
    assert text[0] == "id,x" and sorted(text[1:]) == ["2,2.5", "3,"]


def test_single_file_is_written_without_gathering_the_rows(spark, scratch, monkeypatch):
    df = spark.range(0, 1000, 1, 7).where("id < 300 or id > 500").selectExpr("id", "if(id % 3 = 0, null, 'a,\"b') AS text")
    for gather in ("repartition", "coalesce"):
        monkeypatch.setattr(type(spark.range(1)), gather, lambda *_: pytest.fail("all rows go to one task"))
    write_csv(df, f"{scratch}/o", single_file=True)
    [part] = glob.glob(f"{scratch}/o/part-*.csv")
    assert {n for n in os.listdir(f"{scratch}/o") if not n.startswith(".")} == {os.path.basename(part), "_SUCCESS"}
    lines = open(part).read().splitlines()
    assert lines[0] == "id,text" and [int(x.split(",")[0]) for x in lines[1:]] == [*range(300), *range(501, 1000)]
    assert sorted(read_csv(spark, f"{scratch}/o", df.schema).collect()) == sorted(df.collect())


def test_single_file_of_the_scored_table_has_many_writers(spark, scratch, monkeypatch):
    values = "id", "cast(id AS decimal(20, 0)) AS id_job", "if(id % 5 = 0, null, id * 0.5D) AS feature_type_1_0"
    for table, first in (("feature_train", 0), ("feature_test", 100)):
        spark.range(first, first + 90, 1, 3).selectExpr(*values).write.parquet(f"{scratch}/{table}.parquet")
    for gather in ("repartition", "coalesce"):
        monkeypatch.setattr(type(spark.range(1)), gather, lambda *_: pytest.fail("all rows go to one task"))
    back = csv_sink_single_job(spark, scratch)
    assert len(back.inputFiles()) == 1
    assert sorted(back.collect(), key=lambda r: r["id"]) == sorted(standardize_job(spark, scratch).collect(), key=lambda r: r["id"])


def test_single_file_that_fails_leaves_no_part_and_no_marker(spark, scratch):
    bad = spark.range(0, 20, 1, 4).selectExpr("if(id = 17, raise_error('bad row'), id) AS x")
    with pytest.raises(Exception, match="bad row"):
        write_csv(bad, f"{scratch}/o", single_file=True)
    assert [n for n in os.listdir(f"{scratch}/o") if not n.startswith(".")] == []


def test_files_are_joined_in_blocks_of_one_size(spark, scratch):
    texts = [b"head", b"", b"x" * 25, b"yz", b"0123456789" * 3]
    files = []
    for i, text in enumerate(texts):
        with open(f"{scratch}/{i}", "wb") as f:
            f.write(text)
        files.append((f"{scratch}/{i}", len(text)))
    assert list(join_files(spark, files, f"{scratch}/joined", block_bytes=10)) == [path for path, _ in files]
    assert open(f"{scratch}/joined", "rb").read() == b"".join(texts)
    assert [sum(piece[-1] for piece in block) for block in blocks_of([n for _, n in files], 10)] == [10] * 6 + [1]


def test_joined_files_are_given_back_only_when_read_to_the_end(spark, scratch):
    text = bytes(range(97, 123)) * 4
    files = [(f"{scratch}/{i}", len(text)) for i in range(9)]
    for path, _ in files:
        with open(path, "wb") as f:
            f.write(text)
    given = []
    for path in join_files(spark, files, f"{scratch}/joined", block_bytes=10):
        given.append((path, os.path.getsize(f"{scratch}/joined")))
        os.remove(path)
    assert open(f"{scratch}/joined", "rb").read() == text * 9
    assert [path for path, _ in given] == [path for path, _ in files] and given[0][1] < len(text) * 3


def test_folder_of_parts_with_marker_and_stray_file(spark, scratch):
    df = spark.range(30).selectExpr("id", "id * 0.5 AS x")
    write_csv(df.repartition(3), f"{scratch}/parts")
    put(f"{scratch}/parts", "notes.txt", "id,x\nnot,data\n")
    assert os.path.exists(f"{scratch}/parts/_SUCCESS")
    back = read_csv_dir(spark, f"{scratch}/parts", T.StructType.fromJson(df.schema.jsonValue()))
    assert back.count() == 30 and sorted(r[0] for r in back.collect()) == list(range(30))


def test_header_only_apply_file_gives_no_rows_with_output_header(spark, scratch):
    fit = put(f"{scratch}/train", "a.csv", TRAIN)
    app = put(f"{scratch}/test", "a.csv", TEST.splitlines()[0] + "\n")
    out = standardize_csv(spark, fit_path=fit, apply_path=app, output_path=f"{scratch}/out",
                          prefix="feature_type_1_")
    assert out.count() == 0
    assert "feature_type_1_0_stand" in out.columns


def test_feature_empty_in_every_apply_row_scores_null(spark, scratch):
    fit = put(f"{scratch}/train", "a.csv", TRAIN)
    app = put(f"{scratch}/test", "a.csv", "id,id_job,feature_type_1_0,feature_type_1_1,feature_type_10_0\n5,1,,10,1\n6,2,,20,2\n")
    out = standardize_csv(spark, fit_path=fit, apply_path=app, output_path=f"{scratch}/out",
                          prefix="feature_type_1_")
    assert [r["feature_type_1_0_stand"] for r in out.collect()] == [None, None]


def test_declared_schema_in_another_order_fails(spark, scratch):
    folder = put(f"{scratch}/in", "a.csv", "b,a\n1,2\n")
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.IntegerType())])
    with pytest.raises(Exception):
        read_csv(spark, folder, schema).collect()


def test_output_overlapping_an_input_is_refused_and_input_kept(spark, scratch):
    fit = put(f"{scratch}/train", "a.csv", TRAIN)
    app = put(f"{scratch}/test", "a.csv", TEST)
    for out in (fit, scratch):
        with pytest.raises(ValueError):
            standardize_csv(spark, fit_path=fit, apply_path=app, output_path=out, prefix="feature_type_1_")
    assert open(f"{fit}/a.csv").read() == TRAIN
    with pytest.raises(ValueError):
        check_output_path(spark, f"{fit}/sub", [fit])


def test_unscalable_feature_fails_before_writing(spark, scratch):
    fit = put(f"{scratch}/train", "a.csv", "id,feature_type_1_0\n1,5\n2,5\n")
    app = put(f"{scratch}/test", "a.csv", "id,feature_type_1_0\n3,5\n")
    with pytest.raises(ValueError, match="feature_type_1_0"):
        standardize_csv(spark, fit_path=fit, apply_path=app, output_path=f"{scratch}/out",
                        prefix="feature_type_1_")
    assert not os.path.exists(f"{scratch}/out")


def test_reload_reads_every_part_as_float(spark, scratch):
    fit = put(f"{scratch}/train", "a.csv", TRAIN)
    app = put(f"{scratch}/test", "a.csv", TEST)
    out = standardize_csv(spark, fit_path=fit, apply_path=app, output_path=f"{scratch}/out",
                          prefix="feature_type_1_")
    chart = reload_chart(spark, f"{scratch}/out", "feature_type_1_")
    assert chart.columns == ["series", "x", "y"] and dict(chart.dtypes)["y"] == "float"
    assert chart.count() == 2 * out.count()


def test_text_in_a_feature_fails_the_job(spark, scratch):
    # Made-up malformed value in a feature column.
    fit = put(f"{scratch}/train", "a.csv", "id,feature_type_1_0\n1,5\n2,oops\n3,7\n")
    app = put(f"{scratch}/test", "a.csv", "id,feature_type_1_0\n4,6\n")
    with pytest.raises(Exception, match="feature_type_1_0"):
        standardize_csv(spark, fit_path=fit, apply_path=app, output_path=f"{scratch}/out",
                        prefix="feature_type_1_")


def test_command_line_job(spark, scratch):
    from zscorer.plans.csv_jobs import main

    fit = put(f"{scratch}/train", "a.csv", TRAIN)
    app = put(f"{scratch}/test", "a.csv", TEST)
    main(["--fit", fit, "--apply", app, "--output", f"{scratch}/out", "--prefix", "feature_type_1_", "--single-file"])
    parts = glob.glob(f"{scratch}/out/*.csv")
    assert len(parts) == 1
    header = open(parts[0]).readline().strip()
    assert header == "id,id_job,feature_type_1_0_stand,feature_type_1_1_stand,feature_type_10_0"
