import datetime as dt

from zscorer.sources import deliveries, raw_lines

HEADER = ",".join(raw_lines.EXPECTED_COLUMNS)
T0 = dt.datetime(2026, 3, 3, 5, 0, 0)


def row(values):
    return ",".join(values)


GOOD = ["7", "-123456789012345678901"[:21], *["1"] * 10, "0.5", "1e9", "nan", "0.0", "", "3"]


def lines_df(spark, files):
    data = []
    for name, (received, lines) in files.items():
        for i, text in enumerate(lines, start=1):
            data.append((name, i, text, received))
    return spark.createDataFrame(data, "file string, line_no bigint, line string, received_at timestamp")


def classify(spark, files):
    out = raw_lines.classify_lines(lines_df(spark, files))
    return {(r["file"], r["line_no"]): r for r in out.collect()}


def test_rules_line_by_line(spark):
    # Made-up delivered files for the test, one per header variant.
    swapped = HEADER.replace("feature_type_1_3,feature_type_1_4", "feature_type_1_4,feature_type_1_3")
    good = row(GOOD)
    swapped_row = row(GOOD[:5] + ["4", "3"] + GOOD[7:])
    files = {
        "exports/train/2026-03-03/a.csv": (T0, [
            "\ufeff" + HEADER + "\r",
            good + "\r",
            "",
            HEADER,
            row(GOOD[:17]),
            good + ",",
            row(["8", "1"] + [' "2" '] * 10 + GOOD[12:]),
            row(["9", "1", "NA"] + GOOD[3:]),
            row(["10", "1", "2147483648"] + GOOD[3:]),
            row(["11", "1", "1.0"] + GOOD[3:]),
            row(["12", "1"] + GOOD[2:14] + ["-INF"] + GOOD[15:]),
            row(["", "1"] + GOOD[2:]),
            row(["13", "123456789012345678901"] + GOOD[2:]),
            row(["14", "1"] + GOOD[2:12] + ["1e-3", "-.5", "Inf", "+2.", "", "-7"]),
            "é" * 300,
            good + "\r\r",
        ]),
        "exports/test/2026-03-04/b.csv": (T0, [swapped, swapped_row]),
        "exports/test/2026-03-04/c.csv": (T0, [HEADER.upper(), good]),
        "exports/test/2026-03-04/d.csv": (T0, [HEADER + ",extra", good]),
    }
    got = classify(spark, files)
    a = "exports/train/2026-03-03/a.csv"
    status = {k[1]: (v["status"], v["reason"]) for k, v in got.items() if k[0] == a}
    assert status == {
        1: ("header", None), 2: ("good", None), 3: ("skipped", None), 4: ("skipped", None),
        5: ("rejected", "field_count"), 6: ("rejected", "field_count"), 7: ("good", None),
        8: ("rejected", "bad_value"), 9: ("rejected", "bad_value"), 10: ("rejected", "bad_value"),
        11: ("good", None), 12: ("rejected", "bad_value"), 13: ("rejected", "bad_value"),
        14: ("good", None), 15: ("rejected", "field_count"), 16: ("rejected", "bad_value"),
    }
    first = got[(a, 2)]
    assert first["source"] == "train" and first["id"] == 7 and first["feature_type_2_4"] is None
    assert first["feature_type_2_2"] != first["feature_type_2_2"]
    assert got[(a, 7)]["feature_type_1_0"] == 2
    assert got[(a, 11)]["feature_type_2_2"] == float("-inf")
    assert got[(a, 14)]["feature_type_2_3"] == 2.0 and got[(a, 14)]["feature_type_10_0"] == -7
    b = got[("exports/test/2026-03-04/b.csv", 2)]
    assert b["status"] == "good" and b["feature_type_1_3"] == 3 and b["feature_type_1_4"] == 4
    for name in ("c", "d"):
        for n in (1, 2):
            r = got[(f"exports/test/2026-03-04/{name}.csv", n)]
            assert (r["status"], r["reason"]) == ("rejected", "bad_header")


def test_every_line_is_exactly_one_kind(spark, sf_dir):
    lines = spark.read.parquet(f"{sf_dir}/feature_csv_lines.parquet")
    summary = raw_lines.file_load_summary(raw_lines.classify_lines(lines))
    total = lines.count()
    sums = summary.groupBy().sum("total_lines", "good_lines", "rejected_lines", "skipped_lines").first()
    assert sums[0] == total
    headers = summary.where("rejected_lines < total_lines").count()
    assert sums[1] + sums[2] + sums[3] + headers == total


def test_header_check_reports_names(spark):
    files = {
        "exports/test/2026-03-04/x.csv": (T0, ["\ufeff" + HEADER.replace("id_job", "ID_JOB") + "\r"]),
        "exports/test/2026-03-04/y.csv": (T0, [HEADER]),
    }
    got = {r["file"]: r for r in raw_lines.header_check(lines_df(spark, files)).collect()}
    x = got["exports/test/2026-03-04/x.csv"]
    assert x["has_bom"] and x["missing"] == ["id_job"] and x["extra"] == ["ID_JOB"]
    assert not x["valid"] and not x["same_order"]
    y = got["exports/test/2026-03-04/y.csv"]
    assert y["valid"] and y["same_order"] and y["missing"] == [] and not y["has_bom"]


def test_late_files_use_the_utc_date(spark):
    late = dt.datetime(2026, 3, 5, 0, 30)
    files = {
        "exports/test/2026-03-03/on-time.csv": (dt.datetime(2026, 3, 3, 23, 59), [HEADER]),
        "exports/test/2026-03-03/late.csv": (late, [HEADER, "x"]),
    }
    rows = deliveries.late_files(lines_df(spark, files)).collect()
    assert [(r["file"], r["days_late"]) for r in rows] == [("exports/test/2026-03-03/late.csv", 2)]


def test_duplicate_deliveries_against_brute_force(spark):
    t = [dt.datetime(2026, 3, 3, h) for h in range(1, 8)]
    body = [HEADER, "1,2", "3,4"]
    files = {
        "f/a.csv": (t[0], body),
        "f/a-retry.csv": (t[2], body),
        "f/b.csv": (t[1], body),
        "f/c.csv": (t[3], body[:2]),
        "f/d.csv": (t[4], [HEADER, "3,4", "1,2"]),
        "f/e.csv": (t[4], [HEADER, "3,4", "1,2"]),
    }
    got = {(r["file"], r["original"]) for r in deliveries.duplicate_deliveries(lines_df(spark, files)).collect()}
    order = sorted(files, key=lambda f: (files[f][0], f))
    expected = set()
    for i, f in enumerate(order):
        for g in order[:i]:
            if files[g][1] == files[f][1]:
                expected.add((f, g))
                break
    assert got == expected


def test_latest_rows_equal_upserts_in_arrival_order(spark, sf_dir):
    lines = spark.read.parquet(f"{sf_dir}/feature_csv_lines.parquet")
    parsed = raw_lines.parse_lines(lines)
    latest = {(r["source"], r["id"]): (r["file"], r["line_no"]) for r in deliveries.latest_rows(parsed).collect()}
    table = {}
    for r in sorted(parsed.collect(), key=lambda r: (r["received_at"], r["file"].encode(), r["line_no"])):
        table[(r["source"], r["id"])] = (r["file"], r["line_no"])
    assert latest == table


def test_late_files_do_not_depend_on_the_session_time_zone(spark, sf_dir):
    lines = spark.read.parquet(f"{sf_dir}/feature_csv_lines.parquet")
    utc = sorted(tuple(r) for r in deliveries.late_files(lines).select("file", "days_late").collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        west = sorted(tuple(r) for r in deliveries.late_files(lines).select("file", "days_late").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == west and utc
