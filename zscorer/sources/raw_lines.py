"""Parse delivered CSV files that arrive as a table of raw lines.

The input has one row per physical line: ``file, line_no, line, received_at``.
Every line is classified as exactly one of:

* ``header``   line 1 of a file whose header names the 18 expected columns once each;
* ``skipped``  a later line that is empty or repeats the header;
* ``good``     a line of 18 fields that all parse, aligned by the file's header;
* ``rejected`` with reason ``bad_header`` (every line of a file with an invalid
  or missing header), ``field_count`` (not 18 fields) or ``bad_value``.

Plan: line 1 of each file is parsed into a small table holding, per file, a
validity flag and the 1-based position of each expected column. That table is
joined to all lines on ``file``; it is broadcast when its measured size is
under a bound, so the lines are never shuffled, and shuffle-joined otherwise
(adaptive execution then splits a file holding a large share of the lines).
All parsing is built-in string and cast expressions in one projection.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zscorer.operators.joins import broadcast_if_small

# The 18 columns every delivered file must name, in the order of the typed tables.
EXPECTED_COLUMNS = (
    ["id", "id_job"]
    + [f"feature_type_1_{i}" for i in range(10)]
    + [f"feature_type_2_{i}" for i in range(5)]
    + ["feature_type_10_0"]
)

BOM = "\ufeff"

# Accepted text of one value, before the optional enclosing quotes and spaces:
# an optionally signed integer, id_job's optionally signed 1 to 20 digits, and
# a decimal number with an optional exponent or nan, inf, -inf in any case.
# Quantifiers are possessive and alternatives atomic: a field never holds a
# comma and its forms cannot overlap, so nothing is gained by backtracking.
INT_VALUE = r"[+-]?+[0-9]++"
ID_JOB_VALUE = r"[+-]?+[0-9]{1,20}+"
DOUBLE_VALUE = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+|(?i:nan|inf|-inf)"


def field_pattern(value: str, required: bool) -> str:
    """A raw field: spaces, then the value bare or in one pair of double quotes, then spaces.

    An optional value may be empty (NULL), bare or quoted.
    """
    body = f"(?:{value})" if required else f"(?:{value})?+"
    return f' *+(?>"{body}"|{body}) *+'


# Per-row size of the header table apart from the file name, for the broadcast check.
HEADER_ROW_BYTES = 8 * (len(EXPECTED_COLUMNS) + 4)


def column_kind(name: str) -> str:
    if name == "id":
        return "id"
    if name == "id_job":
        return "id_job"
    if name.startswith("feature_type_2_"):
        return "double"
    return "int"


def _value_text(kind: str) -> str:
    return {"id": INT_VALUE, "id_job": ID_JOB_VALUE, "int": INT_VALUE, "double": DOUBLE_VALUE}[kind]


# One pattern for a whole line once its fields are put in expected column order.
# It is anchored at the very end (\z): "$" would also accept a stray final
# carriage return.
LINE_PATTERN = (
    "^"
    + ",".join(field_pattern(_value_text(column_kind(c)), c == "id") for c in EXPECTED_COLUMNS)
    + r"\z"
)


SPARK_TYPES = {
    "id": T.LongType(),
    "id_job": T.DecimalType(20, 0),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
}

TYPED_SCHEMA = T.StructType(
    [T.StructField(c, SPARK_TYPES[column_kind(c)]) for c in EXPECTED_COLUMNS]
)

PARSED_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        *TYPED_SCHEMA.fields,
    ]
)

PARSED_COLUMNS = [f.name for f in PARSED_SCHEMA.fields]
QUARANTINE_COLUMNS = ["source", "file", "line_no", "line", "reason"]


def strip_one_cr(text: Column) -> Column:
    """Drop a single trailing carriage return."""
    return F.when(text.endswith("\r"), text.substr(F.lit(1), F.length(text) - 1)).otherwise(text)


def path_segment(path: Column, index: int) -> Column:
    """The ``index``-th (0-based) ``/``-separated segment of a path, NULL when there is none."""
    return F.try_element_at(F.split(path, "/"), F.lit(index + 1))


def source_of(file: Column) -> Column:
    """The kind of a delivered file: the path's second segment (``train`` or ``test``)."""
    return path_segment(file, 1)


def _header_fields(lines: DataFrame) -> DataFrame:
    text = strip_one_cr(F.col("line"))
    with_text = lines.where(F.col("line_no") == 1).select("file", text.alias("text_"))
    has_bom = F.col("text_").startswith(BOM)
    names = F.split(
        F.when(has_bom, F.expr("substring(text_, 2)")).otherwise(F.col("text_")), ",", -1
    )
    return with_text.select("file", has_bom.alias("has_bom"), names.alias("names"))


def _expected() -> Column:
    return F.array(*[F.lit(c) for c in EXPECTED_COLUMNS])


def _names_valid(names: Column) -> Column:
    """Every expected column named exactly once, and nothing else."""
    n = len(EXPECTED_COLUMNS)
    return (
        (F.size(names) == n)
        & (F.size(F.array_distinct(names)) == n)
        & (F.size(F.array_except(_expected(), names)) == 0)
    )


def header_check(lines: DataFrame) -> DataFrame:
    """One row per file: ``file, source, has_bom, missing, extra, valid, same_order``.

    Names are compared exactly and case-sensitively after removing one
    trailing carriage return and a leading byte order mark. ``missing`` and
    ``extra`` are sorted ascending; ``valid`` means every expected name once
    and nothing else; ``same_order`` means the names are the expected list.
    """
    expected = _expected()
    h = _header_fields(lines)
    return h.select(
        "file",
        source_of(F.col("file")).alias("source"),
        "has_bom",
        F.array_sort(F.array_except(expected, F.col("names"))).alias("missing"),
        F.array_sort(F.array_except(F.col("names"), expected)).alias("extra"),
        _names_valid(F.col("names")).alias("valid"),
        (F.col("names") == expected).alias("same_order"),
    )


def file_headers(lines: DataFrame) -> DataFrame:
    """Per file with a line 1: ``file, header_ok`` and ``p_<i>``, the position of expected column i."""
    h = _header_fields(lines)
    positions = [
        F.nullif(F.array_position(F.col("names"), c).cast("int"), F.lit(0)).alias(f"p_{i}")
        for i, c in enumerate(EXPECTED_COLUMNS)
    ]
    return h.select("file", _names_valid(F.col("names")).alias("header_ok"), *positions)


def join_per_file(
    lines: DataFrame, per_file: DataFrame, row_bytes: int, max_bytes: int | None = None
) -> DataFrame:
    """Left-join a one-row-per-file table to the lines, broadcasting it only when it is measured small.

    The size check counts the per-file rows and their file-name bytes (a scan
    of two narrow columns). Within ``max_bytes`` (default 256 MB) the table is
    broadcast and the lines stay where they are; beyond it both sides are
    shuffled on ``file``. A session that turns broadcast joins off
    (``spark.sql.autoBroadcastJoinThreshold`` of -1) gets no broadcast unless
    ``max_bytes`` is given.
    """
    small = broadcast_if_small(per_file, row_bytes, ["file"], max_bytes)
    return lines.join(small, "file", "left")


def _unquoted(raw: Column) -> Column:
    """A raw field without its double quotes (most fields have none, so they are left as they are)."""
    return F.when(raw.contains('"'), F.translate(raw, '"', "")).otherwise(raw)


def _value(raw: Column, kind: str) -> Column:
    """The typed value of a raw field that passed the line pattern; NULL if empty or out of range.

    The cast itself drops the surrounding spaces.
    """
    return _unquoted(raw).try_cast(SPARK_TYPES[kind])


def classify_lines(lines: DataFrame, max_broadcast_bytes: int | None = None) -> DataFrame:
    """Classify every line; see the module notes for the rules.

    Columns: ``source, file, line_no, received_at, line, status, reason`` and
    the 18 typed columns (meaningful where ``status`` is ``good``).

    Each line is split once; its fields are put in expected column order and
    the whole line is checked by one precompiled pattern, then each field is
    cast once. Integers must also fit their type: an INT field that is not
    empty must cast to a value.
    """
    n = len(EXPECTED_COLUMNS)
    headers = file_headers(lines)
    joined = join_per_file(
        lines.select("file", "line_no", "line", "received_at"),
        headers,
        HEADER_ROW_BYTES,
        max_broadcast_bytes,
    )
    split = joined.select(
        "*", strip_one_cr(F.col("line")).alias("text_")
    ).select("*", F.split("text_", ",", -1).alias("fields_"))

    raw = [F.try_element_at(F.col("fields_"), F.col(f"p_{i}")) for i in range(n)]
    kinds = [column_kind(c) for c in EXPECTED_COLUMNS]
    typed = split.select(
        "file",
        "line_no",
        "received_at",
        "line",
        "header_ok",
        "text_",
        F.size("fields_").alias("n_fields_"),
        F.concat_ws(",", *raw).alias("aligned_"),
        reduce(lambda a, b: a & b, [r == F.lit(c) for r, c in zip(raw, EXPECTED_COLUMNS)]).alias(
            "repeats_header_"
        ),
        *[
            (F.trim(_unquoted(r)) == "").alias(f"empty_{i}")
            for i, (r, k) in enumerate(zip(raw, kinds))
            if k == "int"
        ],
        *[_value(r, k).alias(c) for r, k, c in zip(raw, kinds, EXPECTED_COLUMNS)],
    )

    fits = [
        F.col(c).isNotNull() | F.col(f"empty_{i}")
        for i, (k, c) in enumerate(zip(kinds, EXPECTED_COLUMNS))
        if k == "int"
    ]
    all_ok = reduce(
        lambda a, b: a & b, [F.col("aligned_").rlike(LINE_PATTERN), F.col("id").isNotNull(), *fits]
    )
    header_ok = F.coalesce(F.col("header_ok"), F.lit(False))
    right_count = F.col("n_fields_") == n
    status = (
        F.when(~header_ok, "rejected")
        .when(F.col("line_no") == 1, "header")
        .when(F.col("text_") == "", "skipped")
        .when(right_count & F.col("repeats_header_"), "skipped")
        .when(right_count & all_ok, "good")
        .otherwise("rejected")
    )
    reason = (
        F.when(~header_ok, "bad_header")
        .when(~right_count, "field_count")
        .otherwise("bad_value")
    )
    # The verdict is a generated row per line. A filter on the status (as
    # every consumer applies) stays above the generator instead of being
    # rewritten into the parse expressions, so each line is parsed once.
    verdict = F.struct(status.alias("status"), reason.alias("reason_"))
    return typed.select("*", F.inline(F.array(verdict))).select(
        source_of(F.col("file")).alias("source"),
        "file",
        "line_no",
        "received_at",
        "line",
        "status",
        F.when(F.col("status") == "rejected", F.col("reason_")).alias("reason"),
        *EXPECTED_COLUMNS,
    )


def good_rows(classified: DataFrame) -> DataFrame:
    """The typed rows of good lines: ``source, file, line_no, received_at`` and the 18 columns."""
    return classified.where(F.col("status") == "good").select(*PARSED_COLUMNS)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Quarantine rows: ``source, file, line_no, line, reason`` of every rejected line."""
    return classified.where(F.col("status") == "rejected").select(*QUARANTINE_COLUMNS)


def parse_lines(lines: DataFrame, max_broadcast_bytes: int | None = None) -> DataFrame:
    """Typed rows of every line that parses fully, aligned by its file's header."""
    return good_rows(classify_lines(lines, max_broadcast_bytes))


def quarantine_lines(lines: DataFrame, max_broadcast_bytes: int | None = None) -> DataFrame:
    """Every line that cannot be loaded, with the reason."""
    return rejected_lines(classify_lines(lines, max_broadcast_bytes))


def file_load_summary(classified: DataFrame) -> DataFrame:
    """Per file: ``file, source, received_at, total_lines, good_lines, rejected_lines, skipped_lines``.

    A grouped count whose partial step runs in every task, so a file holding
    many lines is summed in parallel before the shuffle.
    """
    status = F.col("status")
    return classified.groupBy("file").agg(
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(status == "good").alias("good_lines"),
        F.count_if(status == "rejected").alias("rejected_lines"),
        F.count_if(status == "skipped").alias("skipped_lines"),
    ).select(
        "file",
        source_of(F.col("file")).alias("source"),
        "received_at",
        "total_lines",
        "good_lines",
        "rejected_lines",
        "skipped_lines",
    )
