"""Batch jobs between CSV folders: standardize, report and reload.

Run the standardization job from a shell with::

    python -m zscorer.plans.csv_jobs --fit train/ --apply test/ \\
        --output scored/ --prefix feature_type_1_ --suffix _stand

or pass this file to ``spark-submit`` with the same arguments.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zscorer.functions.columns import column, columns_with_prefix, columns_with_prefix_names, suffix_rule
from zscorer.operators import series
from zscorer.operators.standardize import score
from zscorer.operators.stats import check_features, fit
from zscorer.sources.csv_files import check_output_path, read_csv, read_csv_dir, read_csv_text, write_csv


def _strict_double(c: Column, name: str) -> Column:
    value = c.try_cast("double")
    bad = c.isNotNull() & value.isNull()
    return F.when(bad, F.raise_error(F.lit(f"non-numeric text in feature {name}"))).otherwise(value)


def numeric_text_features(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Turn features that CSV inference left as STRING (empty or header-only files) into DOUBLE.

    Text that is not a number fails the job naming the feature.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    text = {c for c in cols if isinstance(types.get(c), T.StringType)}
    if not text:
        return df
    return df.select(
        *[_strict_double(column(c), c).alias(c) if c in text else column(c) for c in df.columns]
    )


def check_number_text(df: DataFrame, cols: Sequence[str], table: str) -> None:
    """Refuse text features holding text that is not a number, naming them; one aggregate over ``df``."""
    types = {f.name: f.dataType for f in df.schema.fields}
    text = [c for c in cols if isinstance(types.get(c), T.StringType)]
    if not text:
        return
    bad = df.agg(*[F.count_if(column(c).isNotNull() & column(c).try_cast("double").isNull()) for c in text]).first()
    named = [c for c, count in zip(text, bad) if count]
    if named:
        raise ValueError(f"{table} has non-numeric text in feature {', '.join(named)}")


def result_schema(apply_df: DataFrame, cols: Sequence[str], rename: Callable[[str], str]) -> T.StructType:
    chosen = set(cols)
    return T.StructType(
        [
            T.StructField(rename(f.name), T.FloatType()) if f.name in chosen else f
            for f in apply_df.schema.fields
        ]
    )


def standardize_csv(
    spark: SparkSession,
    *,
    fit_path: str,
    apply_path: str,
    output_path: str,
    prefix: str,
    suffix: str = "_stand",
    fit_schema: T.StructType | None = None,
    apply_schema: T.StructType | None = None,
    single_file: bool = False,
    rename: Callable[[str], str] | None = None,
    mode: str = "overwrite",
) -> DataFrame:
    """Read fit and apply CSV folders, write the apply rows' float32 z-scores as a CSV folder.

    Features are the apply columns starting with ``prefix``; each is fitted on
    the fit folder (mean and sample deviation of its non-NULL values) and
    replaced in place by ``<name><suffix>``, or the name that ``rename`` gives.
    Without a schema all other columns are copied as the text they are. Everything is checked before the
    write: an output path overlapping an input, a feature missing from the
    fit table, non-numeric, or with under two values or zero deviation fails
    the job naming it. The output folder is overwritten, so a rerun after a
    stop leaves the same folder; ``mode="errorifexists"`` refuses one that
    exists. Returns the written folder read back.
    """
    check_output_path(spark, output_path, [fit_path, apply_path])
    rename = rename or suffix_rule(suffix)
    fit_df = read_csv(spark, fit_path, fit_schema) if fit_schema else read_csv_text(spark, fit_path)
    apply_df = read_csv(spark, apply_path, apply_schema) if apply_schema else read_csv_text(spark, apply_path)
    cols = columns_with_prefix(apply_df, prefix)
    missing = [c for c in cols if c not in fit_df.columns]
    if missing:
        raise ValueError(f"fit table has no column named: {', '.join(missing)}")
    check_number_text(fit_df, cols, "fit table")
    check_number_text(apply_df, cols, "apply table")
    fit_df = numeric_text_features(fit_df, cols)
    apply_df = numeric_text_features(apply_df, cols)
    check_features(fit_df, cols, "fit table")
    check_features(apply_df, cols, "apply table")
    stats = fit(fit_df, cols)
    scored = score(apply_df, stats, rename)
    write_csv(scored, output_path, single_file=single_file, mode=mode)
    return read_csv(spark, output_path, result_schema(apply_df, cols, rename))


def standardize_report(
    spark: SparkSession,
    scored: DataFrame,
    *,
    output_path: str,
    x: str = "id",
    prefix: str = "feature_type_1_",
    preview_rows: int = 20,
) -> DataFrame:
    """Deliver a scored table the way a report needs it, without collecting it.

    Writes, into a folder that must not hold them yet, ``scored/`` (the
    table as CSV with a header), ``preview/`` (the ``preview_rows`` rows with
    the smallest ``x``, as CSV) and ``series/`` (chart rows ``series, x, y``
    of every score column against ``x``, as Parquet), and returns the series.
    Scoring is a map-only projection of the apply table, so the preview and
    the series recompute it from the columnar input rather than parse the
    written CSV back; float32 scores survive the CSV text exactly, so both
    hold the written values.
    """
    cols = columns_with_prefix(scored, prefix)
    write_csv(scored, f"{output_path}/scored", mode="errorifexists")
    top = series.preview(scored, x, preview_rows)
    write_csv(top, f"{output_path}/preview", single_file=True, mode="errorifexists")
    series.scatter_series(scored, x, cols).write.parquet(f"{output_path}/series")
    return spark.read.parquet(f"{output_path}/series")


def standardize_csv_report(
    spark: SparkSession,
    *,
    output_path: str,
    prefix: str,
    x: str = "id",
    x_type: T.DataType = T.LongType(),
    preview_rows: int = 20,
    **job,
) -> DataFrame:
    """From CSV folders to a full report in one call: scores, preview and chart rows.

    Takes the arguments of ``standardize_csv`` and writes, into a folder that
    must not hold them yet, what ``standardize_report`` does: ``scored/``,
    ``preview/`` and ``series/``. Both smaller results are made from the written
    scores, so the features are scored once. ``x`` is read as ``x_type``, so
    that the preview is in its order. Returns the chart rows.
    """
    check_output_path(spark, output_path, [job["fit_path"], job["apply_path"]])
    scored = standardize_csv(spark, output_path=f"{output_path}/scored", prefix=prefix, mode="errorifexists", **job)
    scores = [f.name for f, source in zip(scored.schema, read_csv_text(spark, job["apply_path"]).columns) if source.startswith(prefix)]
    scored = scored.withColumn(x, column(x).cast(x_type))
    write_csv(series.preview(scored, x, preview_rows), f"{output_path}/preview", single_file=True, mode="errorifexists")
    series.scatter_series(scored, x, scores).write.parquet(f"{output_path}/series")
    return spark.read.parquet(f"{output_path}/series")


def reload_chart(
    spark: SparkSession, folder: str, prefix: str, x: str = "id", x_type: T.DataType = T.LongType()
) -> DataFrame:
    """Load every CSV part of a scored output folder; chart rows of its ``prefix`` columns against ``x``.

    Column names come from the header alone (no type-inference pass over the
    data); the chosen columns are read as FLOAT, so a float32 score comes back
    exactly rather than via a double, ``x`` as ``x_type`` and the rest as text.
    One scan reads every part.
    """
    names = read_csv_dir(spark, folder, header_only=True).columns
    cols = columns_with_prefix_names(names, prefix)
    schema = T.StructType(
        [
            T.StructField(n, T.FloatType() if n in cols else x_type if n == x else T.StringType())
            for n in names
        ]
    )
    return series.scatter_series(read_csv_dir(spark, folder, schema), x, cols)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Standardize the features of a CSV folder.")
    parser.add_argument("--fit", required=True, help="CSV folder the statistics are fitted on")
    parser.add_argument("--apply", required=True, help="CSV folder whose rows are scored")
    parser.add_argument("--output", required=True, help="CSV folder to write, replaced")
    parser.add_argument("--prefix", required=True, help="literal prefix of the feature names")
    parser.add_argument("--suffix", default="_stand", help="appended to each scored feature")
    parser.add_argument("--infix", help="instead of the suffix: put after the prefix of each scored feature")
    parser.add_argument("--single-file", action="store_true", help="write one part file")
    parser.add_argument("--report", action="store_true", help="write scored/, preview/ and series/ into a new output folder")
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName("standardize-csv")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    run = standardize_csv_report if args.report else standardize_csv
    run(
        spark,
        fit_path=args.fit,
        apply_path=args.apply,
        output_path=args.output,
        prefix=args.prefix,
        suffix=args.suffix,
        single_file=args.single_file,
        rename=args.infix and (lambda name: args.prefix + args.infix + name.removeprefix(args.prefix)),
    )


if __name__ == "__main__":
    main()
