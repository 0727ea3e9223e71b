"""Standardization: fit on one table, score another with built-in expressions.

The fit is one aggregate (see ``stats``); the scores are one projection of the
apply table with the statistics bound as literals. Scoring therefore has no
join, no shuffle and no Python: it runs in the same whole-stage-codegen stage
as the scan of the apply table, in as many tasks as that scan has.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zscorer.functions.columns import column, columns_with_prefix, new_names
from zscorer.functions.zscore import zscore
from zscorer.operators.stats import FeatureStats, check_features, fit


def score(
    df: DataFrame,
    stats: Mapping[str, FeatureStats],
    rename: Callable[[str], str] | None = None,
) -> DataFrame:
    """Replace each fitted feature of ``df`` in place by its FLOAT z-score.

    Features whose statistics cannot scale (fewer than two values, zero or
    missing deviation) are scored as NULL; use ``FittedStats.check`` first to
    make them an error instead. ``rename`` names the score columns.
    """
    cols = list(stats)
    check_features(df, cols, "apply table")
    mapping = new_names(df, cols, rename)
    out = []
    for c in df.columns:
        if c not in stats:
            out.append(column(c))
            continue
        s = stats[c]
        if s.degenerate_reason is None:
            expr = zscore(column(c), s.mean, s.stddev)
        else:
            expr = F.lit(None).cast("float")
        out.append(expr.alias(mapping[c]))
    return df.select(*out)


def standardize(
    df: DataFrame,
    *,
    fit_on: DataFrame,
    cols: Sequence[str] | None = None,
    prefix: str | None = None,
    rename: Callable[[str], str] | None = None,
    on_degenerate: str = "error",
) -> DataFrame:
    """Fit each feature's mean and sample deviation on ``fit_on``; score ``df``.

    Features are ``cols``, or the columns of ``df`` starting with ``prefix``.
    Returns ``df`` with every feature replaced in place by
    ``FLOAT((x - mean) / stddev)``, renamed by ``rename``; NULL stays NULL,
    nothing is clipped, other columns and all rows are unchanged. A feature
    that cannot be scaled raises ``ValueError`` naming it, or scores as NULL
    with ``on_degenerate="null"``. With no features, ``df`` is returned as is.
    """
    if cols is None:
        if prefix is None:
            raise ValueError("give the features as cols or as a prefix")
        cols = columns_with_prefix(df, prefix)
    cols = list(cols)
    if not cols:
        return df
    check_features(df, cols, "apply table")
    new_names(df, cols, rename)
    stats = fit(fit_on, cols, on_degenerate=on_degenerate)
    return score(df, stats, rename)


def standardize_distinct(
    df: DataFrame,
    *,
    fit_on: DataFrame,
    cols: Sequence[str] | None = None,
    prefix: str | None = None,
    rename: Callable[[str], str] | None = None,
    on_degenerate: str = "error",
) -> DataFrame:
    """``standardize`` after removing exactly repeated rows from both tables.

    Rows equal in every column count once (NULL equals NULL, NaN equals NaN),
    so re-delivered rows neither weigh on the statistics nor appear twice.
    Each ``dropDuplicates`` is one hash aggregate whose partial step removes
    copies inside each task before the shuffle, so a heavily repeated row
    costs one shuffled record per task, not one per copy.
    """
    return standardize(
        df.dropDuplicates(),
        fit_on=fit_on.dropDuplicates(),
        cols=cols,
        prefix=prefix,
        rename=rename,
        on_degenerate=on_degenerate,
    )


def restore_values(scored: DataFrame, stats: Mapping[str, FeatureStats], suffix: str) -> DataFrame:
    """Turn the scores of whole-number features back into the features' values.

    Each column ``<feature><suffix>`` is replaced in place by the whole number
    nearest to ``mean + stddev * score``, an INT under the feature's name;
    NULL stays NULL. FLOAT scores tell whole numbers apart up to about four
    million away from the mean. A score column whose feature has no mean or
    deviation in ``stats`` fails, naming it.
    """
    out, unknown = [], []
    for c in scored.columns:
        if not c.endswith(suffix):
            out.append(column(c))
            continue
        name = c.removesuffix(suffix)
        s = stats.get(name)
        if s is None or s.mean is None or s.stddev is None:
            unknown.append(name)
            continue
        value = F.rint(F.lit(s.mean) + F.lit(s.stddev) * column(c).cast("double"))
        limited = F.when(value.isNotNull(), F.greatest(F.least(value, F.lit(2.0**31 - 1)), F.lit(-(2.0**31))))
        out.append(limited.cast("int").alias(name))
    if unknown:
        raise ValueError(f"no mean or deviation is known for: {', '.join(unknown)}")
    return scored.select(*out)
