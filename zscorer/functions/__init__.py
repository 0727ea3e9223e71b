"""Column-level building blocks: selection and renaming rules, and the z-score expression."""

from zscorer.functions.columns import (
    column,
    columns_with_prefix,
    quote,
    rename_columns,
    replace_columns,
    select_by_prefix,
    suffix_rule,
)
from zscorer.functions.zscore import zscore

__all__ = [
    "column",
    "columns_with_prefix",
    "quote",
    "rename_columns",
    "replace_columns",
    "select_by_prefix",
    "suffix_rule",
    "zscore",
]
