"""Quality of documents from their text and from the site they come from.

A classifier judges each text by its form. How good the labelled documents of
a host are, and of each part of it (the first step of the path), is estimated
by hierarchical empirical Bayes: a path is drawn toward its host and a host
toward the average of all, the more so the fewer labels it has and the less
hosts differ from each other. The odds of both are then combined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zscorer.llm.linear import fit_logistic, logistic
from zscorer.llm.words import LETTERS, text_buffer, text_chunks, word_hashes
from zscorer.operators.joins import broadcast_if_small

#: Labelled texts on which the classifier is fitted; the expected number of a uniform sample.
FITTED_TEXTS = 20_000
_BYTES = np.arange(256)
_KINDS = np.stack(
    [LETTERS, (_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 48) & (_BYTES <= 57), _BYTES == 10, np.isin(_BYTES, list(b".,;:?'\"-()")),
     np.isin(_BYTES, list(b"#$%&*@^~!|<>{}[]\\=+_/"))]
)
FEATURES = len(_KINDS) + 4


def form(texts: pa.Array) -> np.ndarray:
    """For each text: shares of kinds of characters, word length, repetition within it, and its size."""
    data, bounds = text_buffer(texts)
    length = np.diff(bounds)
    shares = []
    for kind in _KINDS:
        sums = np.append(0, np.cumsum(kind[data]))
        shares.append(np.diff(sums[bounds]) / np.maximum(length, 1))
    words, first = word_hashes(data, bounds)
    count = np.diff(first)
    owner = np.repeat(np.arange(len(texts)), count)
    again = np.append(False, (words[1:] == words[:-1]) & (owner[1:] == owner[:-1]))[: len(words)]
    order = np.lexsort((words, owner))
    new = np.append(True, (words[order][1:] != words[order][:-1]) | (owner[order][1:] != owner[order][:-1]))[: len(words)]
    distinct = np.bincount(owner[order][new], minlength=len(texts))
    total = np.maximum(count, 1)
    return np.column_stack(
        [*shares, length / total / 10, np.bincount(owner[again], minlength=len(texts)) / total, np.log1p(distinct) / np.log1p(total), np.log1p(count) / 10]
    )


def _shrunk(good: Column, known: Column, toward: Column, strength: float) -> Column:
    return (good + strength * toward) / (known + strength)


def _strength(rows: DataFrame, rate: str) -> float:
    """How many labels the level above is worth, from how much more groups differ than chance alone makes them."""
    p = F.col(rate)
    chance = p * (1 - p)
    off = (F.col("good") - F.col("known") * p) ** 2
    pairs = F.col("known") * (F.col("known") - 1)
    sums = rows.where("known > 1").agg(F.sum(off - F.col("known") * chance), F.sum(pairs * chance)).first()
    if not sums[1]:
        return 10.0
    alike = min(max((sums[0] or 0) / sums[1], 1e-3), 0.9)
    return (1 - alike) / alike


def quality_scores(docs: DataFrame, labels: DataFrame, learn: Column) -> DataFrame:
    """(doc_id, text_quality, site_quality, quality): probabilities that a person would label the document good.

    ``docs`` has doc_id, text, host and path; ``labels`` doc_id and quality (0
    or 1; others are ignored), used where ``learn`` is true. ``text_quality``
    is the classifier's, ``site_quality`` the posterior mean of the path's
    share of good documents, ``quality`` both combined.

    A null host or path is a group of its own that tells nothing: such
    documents take the level above. Null and empty texts are judged by their
    empty form. Repeated rows are judged each. Without labels all are 0.5.
    """
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("double").alias("good"))
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    labelled = docs.where(learn).select("doc_id", text, "host", "path").join(broadcast_if_small(known, 24), "doc_id")
    sites = labelled.groupBy("host", "path").agg(F.sum("good").alias("good"), F.count(F.lit(1)).alias("known"))
    good, count = sites.agg(F.sum("good"), F.sum("known")).first()
    count = count or 0
    prior = ((good or 0) + 1) / (count + 2)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            yield pa.record_batch([pa.array(list(form(chunk.column("text"))), pa.list_(pa.float64())), chunk.column("good")], ["x", "good"])

    deal = F.pmod(F.xxhash64(F.lit("fit"), "doc_id"), F.lit(1 << 20)) / (1 << 20)
    sample = labelled.where(deal < FITTED_TEXTS / max(count, 1)).select("text", "good")
    rows = sample.mapInArrow(features, "x array<double>, good double").toPandas()
    weights, base = np.zeros(FEATURES), float(np.log(prior / (1 - prior)))
    if rows.good.nunique() > 1:
        weights, base = fit_logistic(np.vstack(rows.x), rows.good.to_numpy(), np.ones(len(rows)), penalty=0.1)

    hosts = sites.where("host is not null").groupBy("host").agg(F.sum("good").alias("good"), F.sum("known").alias("known"))
    hosts = hosts.withColumn("rate", F.lit(prior))
    host_rate = _shrunk(F.col("good"), F.col("known"), F.lit(prior), _strength(hosts, "rate"))
    hosts = hosts.select("host", host_rate.alias("host_rate"))
    paths = sites.where("path is not null").join(hosts, "host")
    path_rate = _shrunk(F.col("good"), F.col("known"), F.col("host_rate"), _strength(paths, "host_rate"))
    paths = paths.select("host", "path", path_rate.alias("path_rate"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            score = logistic(form(chunk.column("text")) @ weights + base)
            yield chunk.drop_columns(["text"]).append_column("text_quality", pa.array(score))

    judged = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text, "host", "path").mapInArrow(
        judge, "doc_id long, host string, path string, text_quality double"
    )
    judged = judged.join(broadcast_if_small(hosts, 64, ["host"]), "host", "left")
    judged = judged.join(broadcast_if_small(paths, 64, ["host", "path"]), ["host", "path"], "left")

    def odds(p: Column) -> Column:
        return F.log(p / (1 - p))

    site = F.coalesce("path_rate", "host_rate", F.lit(prior))
    inside = F.least(F.greatest("text_quality", F.lit(1e-9)), F.lit(1 - 1e-9))
    both = 1 / (1 + F.exp(-(odds(inside) + odds(site) - odds(F.lit(prior)))))
    return judged.select("doc_id", "text_quality", site.alias("site_quality"), both.alias("quality"))
