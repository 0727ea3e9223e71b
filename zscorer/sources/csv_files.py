"""CSV folders in and out.

Reads take a whole folder (every part file, header lines never data) and can
either infer types, which costs one extra pass over the files, or take a
declared schema, which skips that pass and checks each file's header against
the schema. Writes replace the folder and run in parallel, also when one file
is asked for: its parts are written first and then joined block by block.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from zscorer.sources.joined_files import join_files


# Texts that CSV tells apart only by quotes: NULL is an empty field, an empty text a quoted one.
# The reader takes this character, which no text holds, for NULL instead of every empty text.
_EXACT_TEXT = {"nullValue": "\u0001", "multiLine": True, "lineSep": "\n"}
_HEADER_READERS = 32


def _header(spark: SparkSession, file: str) -> list[str] | None:
    """The column names in the first line of ``file`` that is not blank; None where there is none."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
    stream = path.getFileSystem(conf).open(path)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
        content = codec.createInputStream(stream) if codec else stream
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(content, "UTF-8"))
        line = reader.readLine()
        while line is not None and not line.strip("\ufeff \t"):
            line = reader.readLine()
    finally:
        stream.close()
    return None if line is None else next(csv.reader([line.removeprefix("\ufeff")]))


def check_headers(df: DataFrame, names: Sequence[str]) -> None:
    """Refuse CSV files whose header is not exactly ``names``, letter case and order included.

    Spark checks headers while it reads, but without regard to letter case and
    only for the columns that a query uses. This opens each file once, many at
    a time, and reads its first line alone.
    """
    files = df.inputFiles()
    with ThreadPoolExecutor(_HEADER_READERS) as pool:
        for file, header in zip(files, pool.map(lambda f: _header(df.sparkSession, f), files)):
            if header is not None and header != list(names):
                raise ValueError(f"{file} has the header {header}, not {list(names)}")


def _read(spark: SparkSession, path: str, schema: T.StructType | None, infer: bool, **options) -> DataFrame:
    reader = spark.read.options(header=True, mode="FAILFAST", enforceSchema=False, **options)
    df = (reader.schema(schema) if schema else reader.option("inferSchema", infer)).csv(path)
    check_headers(df, df.columns)
    return df


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | None = None, exact_text: bool = False
) -> DataFrame:
    """Read CSV files with a header line; names come from the header.

    Without ``schema`` the types are inferred from the values (an extra pass);
    a value beyond 64 bits gives a DECIMAL column, and a column empty on every
    line is a STRING of NULLs. Every file's header must name the same columns
    in the same order (those of ``schema``, if given), or the read fails: a
    value never lands in another column.

    An empty text reads as NULL. With ``exact_text`` a quoted empty field is an
    empty text, and texts may hold line breaks, as ``write_csv`` writes them;
    each file is then read by one task, and numbers must not be quoted and empty.
    """
    return _read(spark, path, schema, infer=True, **(_EXACT_TEXT if exact_text else {}))


def read_csv_dir(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    header_only: bool = False,
) -> DataFrame:
    """Read every ``*.csv`` part of a result folder; markers and other files are ignored.

    With ``header_only`` the columns are named from the header and typed as
    text, which needs no pass over the data.
    """
    return _read(spark, path, None if header_only else schema, infer=not header_only, pathGlobFilter="*.csv")


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as a fully qualified URI of its file system, without a trailing slash."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString().rstrip("/")


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header line, every column as the text it is; headers must agree."""
    return _read(spark, path, None, infer=False)


def resolved(spark: SparkSession, path: str) -> list[str]:
    """The qualified paths that ``path`` names, which may be a pattern."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
    return [f.getPath().toString().rstrip("/") for f in found or []]


def check_output_path(spark: SparkSession, output: str, inputs: Iterable[str]) -> None:
    """Refuse an output folder that is, contains or lies inside one of the inputs.

    Overwriting such a folder would delete the input before it is read.
    """
    out = qualified(spark, output)
    for src in inputs:
        for inp in {qualified(spark, src), *resolved(spark, src)}:
            if out == inp or inp.startswith(out + "/") or out.startswith(inp + "/"):
                raise ValueError(f"output path {output!r} overlaps input path {src!r}")


def _write_one_file(df: DataFrame, path: str, mode: str, **options) -> None:
    """Write the folder ``path``, on a disk that all executors mount, with one part file.

    The part file appears when it is whole, and the success marker after it.
    """
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(qualified(spark, path))
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def parts(at) -> list:
        found = [f for f in fs.listStatus(at) if f.getPath().getName().startswith("part-")]
        return sorted(found, key=lambda f: (len(f.getPath().getName()), f.getPath().getName()))

    def child(parent, name: str):
        return jvm.org.apache.hadoop.fs.Path(parent, name)

    # A table without rows replaces the folder and gives the header line.
    no_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    df.limit(0).write.mode(mode).options(header=True, **no_marker, **options).csv(path)
    [header] = parts(folder)
    name = header.getPath().getName()
    work = child(folder, "_parts")
    fs.mkdirs(work)
    try:
        fs.rename(header.getPath(), child(work, name))
        rows = child(work, "rows")
        df.write.options(header=False, **options).csv(rows.toString())
        files = [(f.getPath().toUri().getPath(), f.getLen()) for f in parts(work) + parts(rows)]
        joined = child(work, "joined")
        for part in join_files(spark, files, joined.toUri().getPath()):
            fs.delete(child(work, part), False)
        fs.rename(joined, child(folder, name))
        if fs.exists(child(rows, "_SUCCESS")):
            fs.rename(child(rows, "_SUCCESS"), child(folder, "_SUCCESS"))
    finally:
        fs.delete(work, True)


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "overwrite") -> None:
    """Write ``df`` to the folder ``path`` as CSV part files with a header line.

    By default the folder is replaced, as a job that reruns into the same
    output folder needs; pass ``mode="errorifexists"`` to refuse existing
    data instead. NULL is written as an empty field, an empty text as a quoted
    one, and spaces around a text are kept. With ``single_file`` the
    folder holds exactly one ``.csv`` part. On a disk that all executors mount
    (``file:``) many tasks write it; other file systems take a file from one
    writer only, so there one task writes all rows.
    """
    options = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    if single_file and mode in ("overwrite", "errorifexists") and qualified(df.sparkSession, path).startswith("file:"):
        _write_one_file(df, path, mode, **options)
    else:
        out = df.repartition(1) if single_file else df
        out.write.mode(mode).options(header=True, **options).csv(path)
