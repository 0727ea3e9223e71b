"""Column selection and renaming by rule.

Every function here only rewrites the projection: none of them reads data or
starts a Spark job, and each builds a single ``select`` so that Catalyst sees
one ``Project`` however many columns are touched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Backtick-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """A reference to the top-level column ``name``, never a struct field access."""
    return F.col(quote(name))


def columns_with_prefix_names(names: Sequence[str], prefix: str) -> list[str]:
    """The ``names`` that start with ``prefix``, compared literally and case-sensitively."""
    return [name for name in names if name.startswith(prefix)]


def columns_with_prefix(df: DataFrame, prefix: str) -> list[str]:
    """Names of ``df`` that start with ``prefix``, compared literally and case-sensitively.

    The prefix is plain text, not a pattern; the result keeps schema order.
    """
    return columns_with_prefix_names(df.columns, prefix)


def select_by_prefix(df: DataFrame, prefix: str) -> DataFrame:
    """Keep only the columns whose names start with ``prefix``, in schema order.

    A prefix that matches nothing keeps every row and no columns.
    """
    return df.select(*[column(c) for c in columns_with_prefix(df, prefix)])


def check_distinct(names: Sequence[str], what: str = "column") -> None:
    seen: set[str] = set()
    repeated = sorted({n for n in names if n in seen or seen.add(n)})
    if repeated:
        raise ValueError(f"{what} listed more than once: {', '.join(repeated)}")


def check_present(df: DataFrame, names: Iterable[str], table: str = "table") -> None:
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise ValueError(f"{table} has no column named: {', '.join(missing)}")


def replace_columns(
    df: DataFrame, cols: Sequence[str], fn: Callable[[Column, str], Column]
) -> DataFrame:
    """Overwrite ``cols`` in place with ``fn(column, name)``.

    Every other column, every position and every row stays; choosing a column
    twice or naming a missing one is a ``ValueError``.
    """
    cols = list(cols)
    check_distinct(cols)
    check_present(df, cols)
    chosen = set(cols)
    return df.select(
        *[fn(column(c), c).alias(c) if c in chosen else column(c) for c in df.columns]
    )


def suffix_rule(suffix: str) -> Callable[[str], str]:
    """A naming rule that appends ``suffix``; the standardization job uses ``_stand``."""
    return lambda name: name + suffix


def new_names(
    df: DataFrame, cols: Sequence[str], rename: Callable[[str], str] | None
) -> dict[str, str]:
    """Map each chosen column to its new name, checking that no two columns clash."""
    cols = list(cols)
    check_distinct(cols)
    check_present(df, cols)
    mapping = {c: (rename(c) if rename is not None else c) for c in cols}
    check_distinct(list(mapping.values()), "new column name")
    kept = set(df.columns) - set(cols)
    taken = sorted(n for n in mapping.values() if n in kept)
    if taken:
        raise ValueError(f"new name already held by another column: {', '.join(taken)}")
    return mapping


def rename_columns(
    df: DataFrame, cols: Sequence[str], rename: Callable[[str], str] | None = None
) -> DataFrame:
    """Rename ``cols`` by ``rename`` (identity by default), keeping values, types and positions."""
    mapping = new_names(df, cols, rename)
    if all(old == new for old, new in mapping.items()):
        return df
    return df.select(*[column(c).alias(mapping.get(c, c)) for c in df.columns])
