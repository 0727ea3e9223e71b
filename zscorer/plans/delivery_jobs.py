"""Jobs over ``feature_csv_lines``, the delivered CSV files as a table of raw lines.

Each function takes a session and the folder holding the table and returns a
DataFrame. Jobs that must leave tables behind write them under a fresh folder
of the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zscorer.functions.columns import suffix_rule
from zscorer.operators.as_of import as_of_scores
from zscorer.operators.influence import influence_report
from zscorer.operators.standardize import score
from zscorer.operators.stats import fit
from zscorer.plans import incremental
from zscorer.plans.table_jobs import FEATURE_PREFIX, SCORE_SUFFIX, read_table
from zscorer.sources import deliveries, raw_lines
from zscorer.sources.raw_lines import EXPECTED_COLUMNS
from zscorer.sources.workspace import job_dir

LINES_TABLE = "feature_csv_lines"


def read_lines(spark: SparkSession, base: str) -> DataFrame:
    """The raw-lines table in ``base``."""
    return read_table(spark, base, LINES_TABLE)


def csv_lines_parse_job(spark: SparkSession, base: str) -> DataFrame:
    """Typed rows of every delivered line that parses fully."""
    return raw_lines.parse_lines(read_lines(spark, base))


def csv_line_quarantine_job(spark: SparkSession, base: str) -> DataFrame:
    """Write every delivered line that cannot be loaded, with the reason, to a new table; return that table."""
    path = job_dir(spark, "quarantine")
    raw_lines.quarantine_lines(read_lines(spark, base)).write.parquet(path)
    return spark.read.parquet(path)


def file_load_summary_job(spark: SparkSession, base: str) -> DataFrame:
    """Per delivered file: lines loaded, rejected and skipped."""
    return raw_lines.file_load_summary(raw_lines.classify_lines(read_lines(spark, base)))


def csv_header_check_job(spark: SparkSession, base: str) -> DataFrame:
    """Each delivered file's header checked against the expected columns."""
    return raw_lines.header_check(read_lines(spark, base))


def late_files_job(spark: SparkSession, base: str) -> DataFrame:
    """Delivered files received after their export date."""
    return deliveries.late_files(read_lines(spark, base))


def duplicate_deliveries_job(spark: SparkSession, base: str) -> DataFrame:
    """Delivered files identical to an earlier one, with the earliest such file."""
    return deliveries.duplicate_deliveries(read_lines(spark, base))


def latest_rows_by_id_job(spark: SparkSession, base: str) -> DataFrame:
    """Merge every good row into an empty keyed table, then read the table back."""
    target = job_dir(spark, "latest-rows")
    incremental.merge_latest(spark, raw_lines.parse_lines(read_lines(spark, base)), target=target)
    return incremental.read_latest(spark, target)


FAMILY_ONE = [c for c in EXPECTED_COLUMNS if c.startswith(FEATURE_PREFIX)]


def standardize_raw_lines(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse raw lines once, quarantine bad ones, fit on good ``train`` rows, score good ``test`` rows.

    Writes under ``out_dir``, which must not hold these tables yet: ``lines/``
    (good rows and rejected lines of one parse, partitioned by status), whose
    ``status=rejected`` part is the quarantine, and ``scores/``, the scored
    rows. Returns the scores read back: ``file, line_no, id, id_job`` and one
    ``_stand`` column per family-1 feature.
    """
    incremental.write_classified(raw_lines.classify_lines(lines), f"{out_dir}/lines")
    parsed = incremental.good_part(spark.read.schema(incremental.LOADS_SCHEMA).parquet(f"{out_dir}/lines"))
    stats = fit(parsed.where(F.col("source") == "train"), FAMILY_ONE)
    apply_rows = parsed.where(F.col("source") == "test").select(
        "file", "line_no", "id", "id_job", *FAMILY_ONE
    )
    score(apply_rows, stats, suffix_rule(SCORE_SUFFIX)).write.parquet(f"{out_dir}/scores")
    return spark.read.parquet(f"{out_dir}/scores")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantined lines a ``standardize_raw_lines`` run wrote under ``out_dir``."""
    return incremental.rejected_part(spark.read.schema(incremental.LOADS_SCHEMA).parquet(f"{out_dir}/lines"))


def raw_csv_standardize_job(spark: SparkSession, base: str) -> DataFrame:
    """Standardize straight from the delivered lines: parse, quarantine, fit on train, score test."""
    return standardize_raw_lines(spark, read_lines(spark, base), job_dir(spark, "raw-standardize"))


def as_of_standardize_job(spark: SparkSession, base: str) -> DataFrame:
    """Score every delivered apply row with the fit rows known when it arrived; write the scores and return them.

    The lines are parsed once, into a table that both sides are read from.
    """
    rows, scores = job_dir(spark, "good-rows"), job_dir(spark, "as-of-scores")
    parsed = raw_lines.parse_lines(read_lines(spark, base))
    parsed.select("source", "file", "line_no", "received_at", "id", "id_job", *FAMILY_ONE).write.parquet(rows)
    good = spark.read.parquet(rows)
    keep = ["file", "line_no", "received_at", "id", "id_job"]
    as_of_scores(good.where("source = 'test'"), good.where("source = 'train'"), FAMILY_ONE, keep).write.parquet(scores)
    return spark.read.parquet(scores)


def file_influence_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Each delivered fit file's means against the statistics that all other fit files give, to find distorting files."""
    good = raw_lines.parse_lines(read_lines(spark, base)).where("source = 'train'")
    return influence_report(good, "file", FAMILY_ONE)
