"""Structured Streaming versions of scoring, fitting and loading.

Every query keeps its progress in a checkpoint folder, so a stopped query
restarted on the same checkpoint neither loses nor repeats input:

* ``score_stream``   scores arriving apply rows with statistics fitted before
  it starts and appends them through the file sink, whose commit log makes
  each batch visible exactly once.
* ``fit_stream``     keeps a running count, mean and sample deviation per
  feature in Spark's state store and replaces a statistics table each batch.
* ``ingest_stream``  parses arriving delivered files and appends their good rows
  and quarantined lines, one ``batch=N`` part per micro-batch.
* ``latest_stream``  merges arriving good rows into a keyed snapshot table.

Appends are keyed by the stream's id and the micro-batch id: a batch replayed
after a failure writes the same rows as a second attempt of the same part,
and readers take one attempt per stream and part, so nothing is added twice.
Snapshot tables get a new version with each batch.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from zscorer.operators.standardize import score
from zscorer.operators.stats import FeatureStats, check_features, stats_cells
from zscorer.plans.incremental import load_batch, merge_latest
from zscorer.sources import committed
from zscorer.sources.raw_lines import classify_lines, good_rows

STATS_COLUMNS = ["feature", "position", "n", "mean", "stddev"]
STATS_SCHEMA = T.StructType(
    [
        T.StructField("feature", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("n", T.LongType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("stddev", T.DoubleType()),
    ]
)


def _start(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark keeps for a stream in its checkpoint folder, without dashes."""
    return json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"].replace("-", "")


def score_stream(
    apply_stream: DataFrame,
    stats: Mapping[str, FeatureStats],
    *,
    output: str,
    checkpoint: str,
    rename: Callable[[str], str] | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Score each arriving apply row once and append it to the Parquet table ``output``.

    ``stats`` are fixed before the stream starts (see ``fit``); scoring is the
    same projection as in batch, so each micro-batch is a map-only stage.
    """
    scored = score(apply_stream, stats, rename)
    writer = (
        scored.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _start(writer, available_now)


def fit_stream(
    fit_rows: DataFrame,
    cols: Sequence[str],
    *,
    stats_table: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Keep each feature's count, mean and sample deviation current as fit rows arrive.

    A global streaming aggregate holds one row of running moments in the state
    store; moments merge exactly, so the result does not depend on how rows
    split into batches. After each batch the statistics table (``feature,
    position, n, mean, stddev``) is written as the next version of
    ``stats_table``; readers take the newest committed one.
    """
    check_features(fit_rows, cols, "fit stream")
    running = fit_rows.agg(stats_cells(fit_rows, cols).alias("stats"))

    def replace_table(batch: DataFrame, batch_id: int) -> None:
        table = batch.select(F.inline("stats")).select(*STATS_COLUMNS)
        version = committed.next_version(batch.sparkSession, stats_table)
        committed.write_part(table.coalesce(1), stats_table, "version", version)

    writer = (
        running.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(replace_table)
    )
    return _start(writer, available_now)


def read_stats(spark: SparkSession, stats_table: str) -> DataFrame:
    """The newest statistics table a ``fit_stream`` committed."""
    version = committed.latest_version(spark, stats_table)
    if version is None:
        raise ValueError(f"no statistics committed under {stats_table}")
    return committed.read_version(spark, stats_table, version, STATS_SCHEMA)


def ingest_stream(
    lines_stream: DataFrame,
    *,
    loads: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Parse arriving delivered files; append their good rows and quarantined lines to ``loads``.

    Each micro-batch must hold whole files (one source file per delivered
    file gives that). Batch N is written, from one parse, as part
    ``batch=N`` of ``loads``, under the stream's own id, so that several
    streams, or one restarted on a new checkpoint, can fill one table; ``read_loaded`` and ``read_quarantined`` of
    ``plans.incremental`` read its two halves.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        attempt = committed.new_attempt(stream_id(batch.sparkSession, checkpoint))
        load_batch(classify_lines(batch), loads=loads, batch=batch_id, attempt=attempt)

    writer = lines_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load)
    return _start(writer, available_now)


def latest_stream(
    lines_stream: DataFrame,
    *,
    target: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Merge the good rows of arriving files into a snapshot table keyed by ``(source, id)``.

    A row replaces the stored one only if its ``(received_at, file, line_no)``
    is greater, so files processed out of arrival order never override a
    newer version. Each batch writes the next version from the newest one; a
    replayed batch merges the same rows again, which changes nothing. Only one
    stream may write to ``target`` at a time.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        parsed = good_rows(classify_lines(batch))
        merge_latest(batch.sparkSession, parsed, target=target)

    writer = lines_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _start(writer, available_now)
