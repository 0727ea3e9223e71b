"""Delivery monitoring over the raw-lines table: late files, re-deliveries, latest versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zscorer.sources.raw_lines import PARSED_COLUMNS, join_per_file, path_segment, source_of
from zscorer.sources.workspace import ensure_checkpoint_dir

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def export_date(file: Column) -> Column:
    """The export date named by a delivered file's path (third segment, ``YYYY-MM-DD``)."""
    return F.try_to_timestamp(path_segment(file, 2), F.lit("yyyy-MM-dd")).cast("date")


def late_files(lines: DataFrame) -> DataFrame:
    """Files received after their export date (UTC): ``file, source, export_date, received_at, days_late``."""
    per_file = lines.groupBy("file").agg(F.max("received_at").alias("received_at"))
    dated = per_file.select(
        "file",
        source_of(F.col("file")).alias("source"),
        export_date(F.col("file")).alias("export_date"),
        "received_at",
    )
    days = F.datediff(utc_date(F.col("received_at")), F.col("export_date")).cast("int")
    return dated.select("*", days.alias("days_late")).where(F.col("days_late") > 0)


def _content_fingerprints(lines: DataFrame) -> DataFrame:
    """Per file: line count, arrival time and two order-independent sums of line hashes.

    The sums combine partially in every task, so a very large file is
    fingerprinted in parallel; each line's hash covers its number and text.
    """

    def line_hash(seed: str) -> Column:
        return F.xxhash64(F.lit(seed), F.col("line_no"), F.col("line")).cast("decimal(20,0)")

    return lines.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max("received_at").alias("received_at"),
        F.sum(line_hash("a")).alias("h1"),
        F.sum(line_hash("b")).alias("h2"),
    )


def duplicate_deliveries(lines: DataFrame, max_broadcast_bytes: int | None = None) -> DataFrame:
    """Files identical to an earlier file: ``file, original, received_at``.

    Identical means the same number of lines and byte-equal text at every
    line number; earlier means smaller ``(received_at, file)``. Files are
    grouped by a content fingerprint; in each group the earliest file is the
    candidate original, and every other file is verified against it line by
    line with a join on ``(original, line_no)``, so the answer is exact
    without pairing all files of a group. Files that fail verification (a
    fingerprint collision) are settled by the same steps among themselves.

    The per-file tables (fingerprints, files that failed) are small and are
    checkpointed, so each pass over the lines runs once.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    fp = _content_fingerprints(lines).checkpoint()
    key = ["n_lines", "h1", "h2"]
    earliest = fp.groupBy(*key).agg(
        F.min(F.struct("received_at", "file")).getField("file").alias("original")
    )
    candidates = fp.join(earliest, key).where(F.col("file") != F.col("original")).select(
        "file", "original", "received_at"
    )
    return _verified(lines, candidates, max_broadcast_bytes)


def _verified(lines: DataFrame, candidates: DataFrame, max_broadcast_bytes: int | None) -> DataFrame:
    pairs = candidates.select("file", "original")
    copy_lines = join_per_file(
        lines.select("file", "line_no", "line"), pairs, 64, max_broadcast_bytes
    ).where(F.col("original").isNotNull())
    originals = pairs.select(F.col("original").alias("file")).distinct().withColumn("keep_", F.lit(True))
    original_lines = (
        join_per_file(lines.select("file", "line_no", "line"), originals, 32, max_broadcast_bytes)
        .where(F.col("keep_"))
        .select(F.col("file").alias("original"), "line_no", F.col("line").alias("original_line"))
    )
    compared = copy_lines.join(original_lines, ["original", "line_no"], "left")
    mismatched = (
        compared.where(~F.col("line").eqNullSafe(F.col("original_line")))
        .select("file")
        .distinct()
        .checkpoint()
    )
    confirmed = candidates.join(mismatched, "file", "left_anti")
    if mismatched.isEmpty():
        return confirmed
    retry_lines = lines.join(mismatched, "file", "left_semi")
    return confirmed.unionByName(duplicate_deliveries(retry_lines, max_broadcast_bytes))


def latest_rows(parsed: DataFrame) -> DataFrame:
    """One row per ``(source, id)``: the version with the greatest ``(received_at, file, line_no)``.

    ``max`` over a struct that starts with the ordering fields keeps the whole
    winning row; it combines partially in each task, so an id delivered many
    times is reduced before the shuffle.
    """
    rest = [c for c in PARSED_COLUMNS if c not in ("source", "id", "received_at", "file", "line_no")]
    best = F.max(F.struct("received_at", "file", "line_no", *rest)).alias("v")
    return parsed.groupBy("source", "id").agg(best).select(
        *[
            F.col(c) if c in ("source", "id") else F.col("v").getField(c).alias(c)
            for c in PARSED_COLUMNS
        ]
    )
