"""Tables that a job writes between its steps, so that lost executors cost no more than one step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zscorer.operators.joins import broadcast_limit
from zscorer.sources.workspace import job_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written to a new folder under the shared checkpoint folder and read back."""
    path = job_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one where ``df`` has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def broadcast_measured(small: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """``small`` with a broadcast hint when its rows, arrays included, are measured within the bound."""
    limit = broadcast_limit(small, max_bytes)
    if limit < 0:
        return small
    size = F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in small.columns]))) + 100
    return F.broadcast(small) if 2 * (small.agg(F.sum(size)).first()[0] or 0) <= limit else small
