"""Secrets in texts: known forms, and strings too random to be text.

Known forms are credentials assigned to a telling name, cloud access keys and
long hexadecimal strings. Beside them, every long unbroken string is put
through a battery of randomness tests over the alphabet it appears to be
encoded in: how uniform its characters are (chi-squared), how often the kind
of character changes (runs), and whether each character predicts the next
(serial correlation). The first two say how unlikely the string is as text;
strings are reported as far down this list as keeps the expected share of
false reports within a limit, for each range of lengths on its own, since a
short string proves less than a long one. All steps are built-in DataFrame
functions, and each text is read once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zscorer.llm.tables import written

ASSIGNED = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEXADECIMAL = r"[0-9a-f]{24,}"
LONG_STRING = r"[A-Za-z0-9+/_=-]{20,}"
#: Expected share of false reports among the random strings reported.
FALSE_SHARE = 0.01
KINDS = ("assign", "access", "hex", "random")

#: Alphabets by encoding: the pattern of a whole string, its characters, and how far from uniform text in it is
#: (sum of squared character shares times the alphabet's size, less 1).
ENCODINGS = (
    ("^[0-9]+$", "0123456789", 1.0),
    ("^[0-9a-fA-F]+$", "0123456789abcdef", 1.5),
    ("^[a-zA-Z]+$", "abcdefghijklmnopqrstuvwxyz", 0.7),
    ("^[A-Z2-7=]+$", "abcdefghijklmnopqrstuvwxyz234567", 1.2),
    ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_", 3.2),
)
#: How often the kind of character (lower, upper, digit, other) changes from one to the next in text.
_TEXT_CHANGES = 0.08
_CHARACTER_KINDS = r"[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"


def _matches(pattern: str, value_group: int = 0) -> Column:
    """Leftmost matches that don't overlap: array of (start, end, value), in characters."""
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all("text", F.lit(pattern), F.lit(value_group))
    between = F.split("text", pattern, -1)
    parts = F.arrays_zip(found.alias("f"), values.alias("v"), F.slice(between, F.lit(1), F.size(found)).alias("b"))
    empty = F.array().cast("array<struct<start: int, end: int, value: string>>")

    def place(done: Column, part: Column) -> Column:
        start = F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0)) + F.length(part["b"])
        one = F.struct(start.alias("start"), (start + F.length(part["f"])).alias("end"), part["v"].alias("value"))
        return F.concat(done, F.array(one))

    return F.when(F.col("text").rlike(pattern), F.aggregate(parts, empty, place)).otherwise(empty)


def _evidence(value: Column) -> Column:
    """By how many standard deviations a string is more random than text; -99 if its characters predict each other."""
    n = F.length(value).cast("double")
    kind = F.struct(*[F.lit(x) for x in ENCODINGS[-1][1:]])
    for pattern, *rest in reversed(ENCODINGS[:-1]):
        kind = F.when(value.rlike(pattern), F.struct(*[F.lit(x) for x in rest])).otherwise(kind)
    alphabet, excess = kind["col1"], kind["col2"]
    size = F.length(alphabet).cast("double")
    string = F.when(size > 36, value).otherwise(F.lower(value))
    counts = F.transform(F.split(alphabet, ""), lambda c: n - F.length(F.replace(string, c, F.lit(""))))
    squares = F.aggregate(counts, F.lit(0.0), lambda total, c: total + c * c)
    chi_squared = squares * size / n - n
    uniform = (n * excess + size - 1 - chi_squared) / F.sqrt(2 * (size - 1) + 4 * n * excess)
    changes = F.regexp_count(value, F.lit(_CHARACTER_KINDS)) - 1
    runs = (changes - (n - 1) * _TEXT_CHANGES) / F.sqrt((n - 1) * _TEXT_CHANGES * (1 - _TEXT_CHANGES))
    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c).cast("double"))
    mean = F.aggregate(codes, F.lit(0.0), lambda total, x: total + x) / n
    off = F.transform(codes, lambda x: x - mean)
    following = F.slice(off, F.lit(2), F.size(off))
    product = F.aggregate(F.zip_with(off, following, lambda x, y: x * F.coalesce(y, F.lit(0.0))), F.lit(0.0), lambda t, x: t + x)
    spread = F.aggregate(off, F.lit(0.0), lambda total, x: total + x * x)
    serial = F.abs(product / F.greatest(spread, F.lit(1e-9))) * F.sqrt(n)
    return F.when((serial > 4) | (spread == 0), F.lit(-99.0)).otherwise((uniform + runs) / 2**0.5)


def _length_range(length: Column) -> Column:
    return F.floor(2 * F.log2(length)).cast("int")


def _cuts(strings: DataFrame, false_share: float) -> dict[int, float]:
    """For each range of lengths the least evidence to report.

    The chance that text shows the evidence or more (a normal tail), times the
    number of strings tested, over the number reported, must stay within
    ``false_share``. Strings are counted by evidence in steps of 0.05, so only
    these counts are gathered.
    """
    step = F.floor(F.least(F.greatest("s.evidence", F.lit(-1.0)), F.lit(38.0)) * 20)
    counts = strings.select(_length_range(F.length("s.value")).alias("range"), step.alias("step"))
    cuts: dict[int, float] = {}
    tested: dict[int, int] = {}
    rows = counts.groupBy("range", "step").count().collect()
    for row in rows:
        tested[row["range"]] = tested.get(row["range"], 0) + row["count"]
    reported = dict.fromkeys(tested, 0)
    for row in sorted(rows, key=lambda r: -r["step"]):
        reported[row["range"]] += row["count"]
        tail = math.erfc(row["step"] / 20 / 2**0.5) / 2
        if tail * tested[row["range"]] <= false_share * reported[row["range"]]:
            cuts[row["range"]] = row["step"] / 20
    return cuts


def find_secrets(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """The secrets of every text: doc_id and secrets, an array of (kind, start, end, value).

    Places count characters, ``end`` is exclusive. Kinds: ``assign``, a value
    of 6 or more characters given to a password, passwd, secret, token or API
    key; ``access``, an access key id of 20 or more; ``hex``, 24 or more
    hexadecimal digits; ``random``, another string too random to be text (see
    the module). Matches of one kind don't overlap; they are in order of start,
    then kind.

    A null or empty text has none. Repeated rows are returned each; other
    columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    assigned = F.filter(_matches(ASSIGNED, 2), lambda m: F.length(m["value"]) >= 6)
    strings = F.transform(
        _matches(LONG_STRING),
        lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value"), _evidence(m["value"]).alias("evidence")),
    )
    found = written(
        docs.select("doc_id", text).select(
            "doc_id", assigned.alias("assign"), _matches(ACCESS_KEY).alias("access"),
            _matches(HEXADECIMAL).alias("hex"), strings.alias("random"),
        ),
        "secret-candidates",
    )
    cuts = _cuts(found.select(F.explode("random").alias("s")), false_share)
    limits = F.create_map(*[F.lit(x) for pair in cuts.items() for x in pair]) if cuts else None

    def reported(s: Column) -> Column:
        return F.lit(False) if limits is None else s["evidence"] >= limits[_length_range(F.length(s["value"]))]

    def labelled(number: int, kind: str) -> Column:
        of_kind = F.filter(kind, reported) if kind == "random" else F.col(kind)
        return F.transform(of_kind, lambda m: F.struct(m["start"].alias("start"), F.lit(number).alias("order"), m["end"].alias("end"), m["value"].alias("value")))

    in_order = F.array_sort(F.concat(*[labelled(i, k) for i, k in enumerate(KINDS)]))
    names = F.array(*[F.lit(k) for k in KINDS])
    return found.select("doc_id", F.transform(in_order, lambda m: F.struct(
        F.get(names, m["order"]).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value")
    )).alias("secrets"))
