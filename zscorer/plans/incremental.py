"""Loads that run again and again: append new files once, merge new versions by key.

Both keep their bookkeeping in committed tables (see ``sources.committed``):
a load that stops midway leaves no visible trace, and the next run writes a
new attempt beside it; nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zscorer.operators.joins import broadcast_if_small
from zscorer.sources import committed
from zscorer.sources.workspace import ensure_checkpoint_dir
from zscorer.sources.deliveries import latest_rows
from zscorer.sources.raw_lines import PARSED_SCHEMA, TYPED_SCHEMA, classify_lines, join_per_file

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
LOADED_SCHEMA = T.StructType([T.StructField("file", T.StringType())])

# One parse of a batch: typed values on good rows, text and reason on rejected
# lines, and the status as the partition column.
LOADS_SCHEMA = T.StructType(
    [
        *PARSED_SCHEMA.fields,
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)
TYPED_COLUMNS = [f.name for f in TYPED_SCHEMA.fields]


def write_classified(classified: DataFrame, path: str) -> None:
    """Write the good rows and rejected lines of one parse to a new folder, in one pass.

    The folder is partitioned by ``status``: ``status=good`` holds the typed
    rows, ``status=rejected`` the quarantined lines with their text and
    reason. Lines that are headers or skipped are not written.
    """
    good = F.col("status") == "good"
    kept = classified.where(F.col("status").isin("good", "rejected"))
    staged = kept.select(
        *[
            F.when(good, F.col(c)).alias(c) if c in TYPED_COLUMNS
            else F.when(~good, F.col(c)).alias(c) if c in ("line", "reason")
            else F.col(c)
            for c in LOADS_SCHEMA.fieldNames()
        ]
    )
    staged.write.mode("errorifexists").partitionBy("status").parquet(path)


def good_part(loads: DataFrame) -> DataFrame:
    return loads.where(F.col("status") == "good").select(*PARSED_SCHEMA.fieldNames())


def rejected_part(loads: DataFrame) -> DataFrame:
    return loads.where(F.col("status") == "rejected").select(*QUARANTINE_SCHEMA.fieldNames())


def load_batch(classified: DataFrame, *, loads: str, batch: int, attempt: str | None = None) -> str:
    """Write one batch's classified lines as a new attempt of batch ``batch``; return the attempt id.

    Good rows and rejected lines come from one parse and one write (see
    ``write_classified``).
    """
    attempt = attempt or committed.new_attempt()
    write_classified(classified, committed.attempt_path(loads, "batch", batch, attempt))
    return attempt


def ingest_new_files(
    spark: SparkSession,
    offered: DataFrame,
    *,
    loads: str,
    loaded: str,
    max_broadcast_bytes: int | None = None,
) -> int:
    """Load every offered file whose name is not yet recorded; return the number of new files.

    ``offered`` holds whole files as raw lines (``file, line_no, line,
    received_at``). Each run appends one batch to ``loads`` — its good rows
    and its quarantined lines, from one parse — and then records the names of
    the files it loaded in ``loaded``, under the same attempt id, as the
    commit of the run. Readers take only the attempts the record names, so a
    run stopped before its commit is invisible and its rerun loads those
    files again in a new attempt: no line is lost or loaded twice. A file
    name, including a ``-retry.csv`` one, is loaded once.
    """
    done = committed.committed_parts(spark, loaded, "batch")
    batch = (done[-1] + 1) if done else 0
    seen = committed.read_batches(spark, loaded, LOADED_SCHEMA).withColumn("seen_", F.lit(True))
    fresh = join_per_file(offered, seen, 16, max_broadcast_bytes).where(F.col("seen_").isNull()).drop("seen_")
    ensure_checkpoint_dir(spark)
    names = fresh.select("file").distinct().checkpoint()
    count = names.count()
    if count == 0:
        return 0
    attempt = load_batch(classify_lines(fresh, max_broadcast_bytes), loads=loads, batch=batch)
    committed.append_batch(names, loaded, batch, attempt)
    return count


def _recorded(spark: SparkSession, loaded: str) -> dict[int, str]:
    return {n: a[0] for n, a in committed.committed_attempts(spark, loaded, "batch").items()}


def read_loads(spark: SparkSession, loads: str, loaded: str | None = None) -> DataFrame:
    """Every committed batch of a loads table: those the record ``loaded`` names, or one attempt each."""
    chosen = _recorded(spark, loaded) if loaded is not None else None
    return committed.read_batches(spark, loads, LOADS_SCHEMA, chosen)


def read_loaded(spark: SparkSession, loads: str, loaded: str | None = None) -> DataFrame:
    """The parsed rows of every committed load."""
    return good_part(read_loads(spark, loads, loaded))


def read_quarantined(spark: SparkSession, loads: str, loaded: str | None = None) -> DataFrame:
    """The quarantined lines of every committed load."""
    return rejected_part(read_loads(spark, loads, loaded))


def merge_latest(
    spark: SparkSession,
    updates: DataFrame,
    *,
    target: str,
    version: int | None = None,
    max_broadcast_bytes: int | None = None,
) -> int:
    """Upsert parsed rows into a snapshot table keyed by ``(source, id)``; newest version wins.

    The new snapshot is the previous one plus ``updates``, reduced to the row
    with the greatest ``(received_at, file, line_no)`` per key, written as the
    next version. Only keys present in ``updates`` can change: the updates
    are computed once and written beside the table (``_updates/``), their
    keys mark the previous snapshot through a join (broadcast when measured
    small), the other rows are copied as they are, and only the marked rows
    and the updates are reduced. The reduction is idempotent, so rerunning a
    merge gives the same table. ``version`` pins the number written (streams
    pass their batch id so that a replayed batch rebuilds the same version
    from the one before).
    """
    if version is None:
        last = committed.latest_version(spark, target)
        version = 0 if last is None else last + 1
        base_version = last
    else:
        base_version = committed.latest_version(spark, target, below=version)
    new_rows = updates.select(*PARSED_SCHEMA.fieldNames())
    if base_version is None:
        merged = latest_rows(new_rows)
    else:
        staged = committed.write_part(new_rows, f"{target.rstrip('/')}/_updates", "version", version)
        new_rows = spark.read.schema(PARSED_SCHEMA).parquet(
            committed.attempt_path(f"{target.rstrip('/')}/_updates", "version", version, staged)
        )
        base = committed.read_version(spark, target, base_version, PARSED_SCHEMA)
        keys = new_rows.select(
            F.col("source").alias("k_source"), F.col("id").alias("k_id")
        ).distinct()
        keys = broadcast_if_small(keys, 24, ["k_source"], max_broadcast_bytes)
        match = base["source"].eqNullSafe(keys["k_source"]) & (base["id"] == keys["k_id"])
        marked = base.join(keys, match, "left").withColumn("touched_", F.col("k_id").isNotNull())
        kept = marked.where(~F.col("touched_")).select(*PARSED_SCHEMA.fieldNames())
        touched = marked.where(F.col("touched_")).select(*PARSED_SCHEMA.fieldNames())
        merged = kept.unionByName(latest_rows(touched.unionByName(new_rows)))
    committed.write_part(merged, target, "version", version)
    return version


def read_latest(spark: SparkSession, target: str) -> DataFrame:
    return committed.read_current(spark, target, PARSED_SCHEMA)
