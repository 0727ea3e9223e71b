"""Tables that survive a stopped job: appends by batch and snapshots by version.

A table is a folder of Parquet sub-folders ``batch=N`` (append tables) or
``version=N`` (snapshot tables). Each write of a part goes to a new folder
``<kind>=N/attempt=<id>``, and an attempt counts only once Spark's job commit
has written its ``_SUCCESS`` marker. Nothing is ever deleted: an attempt
stopped midway stays invisible, and the rerun writes a new attempt beside it.
Streams number their batches from 0, so their attempts are named
``<stream>-<id>``: of the attempts that one stream committed for a part (a
micro-batch replayed after a failure) the first is read, as they hold the same
rows, while parts of other streams count beside it. Loads that record which
attempt they committed read exactly that one.
Folders are listed through the Hadoop file system of the path, so the same
code runs on local disk, HDFS or an object store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _subfolders(fs, path, prefix: str) -> list:
    if not fs.exists(path):
        return []
    return [
        s.getPath()
        for s in fs.listStatus(path)
        if s.isDirectory() and s.getPath().getName().startswith(prefix)
    ]


def committed_attempts(spark: SparkSession, table: str, kind: str) -> dict[int, list[str]]:
    """For each part number, the names of its committed attempts, sorted."""
    jvm, root, fs = _fs(spark, table)
    found: dict[int, list[str]] = {}
    for part in _subfolders(fs, root, kind + "="):
        number = int(part.getName().split("=", 1)[1])
        for attempt in _subfolders(fs, part, "attempt="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(attempt, "_SUCCESS")):
                found.setdefault(number, []).append(attempt.getName().split("=", 1)[1])
    return {n: sorted(a) for n, a in sorted(found.items())}


def committed_parts(spark: SparkSession, table: str, kind: str) -> list[int]:
    """Numbers of the parts of ``table`` that have a committed attempt, ascending."""
    return list(committed_attempts(spark, table, kind))


def attempt_path(table: str, kind: str, number: int, attempt: str) -> str:
    return f"{table.rstrip('/')}/{kind}={number}/attempt={attempt}"


def new_attempt(stream: str | None = None) -> str:
    return f"{stream}-{uuid.uuid4().hex}" if stream else uuid.uuid4().hex


def one_per_stream(attempts: list[str]) -> list[str]:
    """The first attempt of each stream; those without a stream's name are of one writer."""
    first = {a.rpartition("-")[0]: a for a in sorted(attempts, reverse=True)}
    return sorted(first.values())


def write_part(df: DataFrame, table: str, kind: str, number: int, attempt: str | None = None) -> str:
    """Write ``df`` as a new attempt of part ``kind=number``; return the attempt id."""
    attempt = attempt or new_attempt()
    df.write.mode("errorifexists").parquet(attempt_path(table, kind, number, attempt))
    return attempt


def read_parts(
    spark: SparkSession, table: str, kind: str, schema: T.StructType, chosen: dict[int, str] | None = None
) -> DataFrame:
    """The union of one committed attempt per part and stream (or the attempts in ``chosen``)."""
    if chosen is None:
        found = committed_attempts(spark, table, kind)
        parts = [(n, a) for n, attempts in found.items() for a in one_per_stream(attempts)]
    else:
        parts = sorted(chosen.items())
    if not parts:
        return spark.createDataFrame([], schema)
    paths = [attempt_path(table, kind, n, a) for n, a in parts]
    read = spark.read.schema(schema).option("basePath", table.rstrip("/")).parquet(*paths)
    return read.select(*schema.fieldNames())


def append_batch(df: DataFrame, table: str, batch: int, attempt: str | None = None) -> str:
    return write_part(df, table, "batch", batch, attempt)


def read_batches(spark: SparkSession, table: str, schema: T.StructType, chosen=None) -> DataFrame:
    """Every committed batch of an append table (one attempt each)."""
    return read_parts(spark, table, "batch", schema, chosen)


def latest_version(spark: SparkSession, table: str, below: int | None = None) -> int | None:
    """The newest committed version of a snapshot table (below ``below`` if given)."""
    versions = [v for v in committed_parts(spark, table, "version") if below is None or v < below]
    return versions[-1] if versions else None


def next_version(spark: SparkSession, table: str) -> int:
    """A version above every committed one."""
    last = latest_version(spark, table)
    return 0 if last is None else last + 1


def read_version(spark: SparkSession, table: str, version: int | None, schema: T.StructType) -> DataFrame:
    if version is None:
        return spark.createDataFrame([], schema)
    attempt = committed_attempts(spark, table, "version")[version][0]
    return spark.read.schema(schema).parquet(attempt_path(table, "version", version, attempt))


def read_current(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The newest committed snapshot of ``table`` (empty when there is none)."""
    return read_version(spark, table, latest_version(spark, table), schema)
