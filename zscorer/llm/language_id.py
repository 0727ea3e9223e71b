"""Language of texts by the nearest of several centroids per language.

A text is a vector of the two- and three-byte sequences of its letters,
weighted by how few texts have each (TF-IDF) and scaled to length 1. Each
language's texts are clustered, since they may be of several kinds, and a text
takes the language of the centroid at the smallest angle. It is marked as
rejected if it is farther away than nearly all of that cluster's own texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zscorer.llm.words import FOLDED, LETTERS, text_buffer, text_chunks

#: Slots that the sequences share.
SLOTS = 4_096
#: Texts per language, in expectation, on which its centroids are fitted.
FITTED_TEXTS = 500
CLUSTERS = 4
#: A cluster rejects texts farther away than all but this share of its own.
OUTSIDE = 0.01
UNKNOWN = "und"
_CODES = (FOLDED >> np.uint64(20)).astype(np.uint32)
_CODES[~LETTERS] = 0


def sequence_counts(texts: pa.Array) -> np.ndarray:
    """For each text how often each slot's two- and three-byte sequences occur; a run of other characters is one space."""
    data, bounds = text_buffer(texts)
    letter = LETTERS[data]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    owner = np.repeat(np.arange(len(texts), dtype=np.int64), np.diff(bounds))[keep]
    codes = _CODES[data[keep]]
    counts = np.zeros(len(texts) * SLOTS, np.int64)
    for size in (2, 3):
        if len(codes) < size:
            break
        mixed = np.zeros(len(codes) - size + 1, np.uint32)
        for k in range(size):
            mixed = mixed * np.uint32(0x01000193) + codes[k : len(codes) - size + 1 + k]
        slot = (mixed * np.uint32(0x9E3779B1) >> np.uint32(20)).astype(np.int64)
        same = owner[: len(slot)] == owner[size - 1 :]
        counts += np.bincount((owner[: len(slot)] * SLOTS + slot)[same], minlength=len(counts))
    # A text of a single letter has no sequence; the letter itself stands for it.
    alone = np.flatnonzero(np.bincount(owner, letter[keep], minlength=len(texts)) == 1)
    if len(alone):
        first = np.flatnonzero(letter[keep])
        at = first[np.searchsorted(owner[first], alone)]
        counts[alone * SLOTS + codes[at] % SLOTS] += 1
    return counts.reshape(len(texts), SLOTS)


def _vectors(texts: pa.Array, rarity: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """TF-IDF vectors of length 1 (0 for a text without letters), some hundred texts at a time."""
    for start in range(0, len(texts), 512):
        part = slice(start, min(start + 512, len(texts)))
        x = np.log1p(sequence_counts(texts.slice(start, part.stop - start))).astype(np.float32) * rarity
        yield part, x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def cluster(x: np.ndarray, clusters: int, turns: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means: unit centroids, and the least similarity at which each accepts a vector.

    The first centre is the mean; each next one is the vector farthest from
    those before, so equal input gives equal clusters.
    """
    centres = x.mean(axis=0, keepdims=True)
    centres /= max(np.linalg.norm(centres), 1e-9)
    while len(centres) < min(clusters, len(x)):
        centres = np.vstack([centres, x[np.argmin((x @ centres.T).max(axis=1))]])
    for _ in range(turns):
        nearest = (x @ centres.T).argmax(axis=1)
        for k in range(len(centres)):
            if (nearest == k).any():
                centre = x[nearest == k].mean(axis=0)
                centres[k] = centre / max(np.linalg.norm(centre), 1e-9)
    similarity = x @ centres.T
    nearest = similarity.argmax(axis=1)
    limits = [np.quantile(similarity[nearest == k, k], OUTSIDE) if (nearest == k).any() else 1.0 for k in range(len(centres))]
    return centres, np.array(limits)


def detect_language(docs: DataFrame, learn: Column) -> DataFrame:
    """(doc_id, lang_pred, similarity, rejected) for every text.

    Learns from ``text`` and ``lang`` of the rows for which ``learn`` is true
    and lang is known. ``similarity`` is the cosine to the nearest centroid,
    from 0 to 1; ``rejected`` marks texts that are far even from that one.
    How rare each sequence is comes from all these texts, the centroids from a
    uniform sample of about ``FITTED_TEXTS`` per language.

    Null texts and texts without a letter get the language ``und``, as do all
    texts if there is nothing to learn from. Repeated rows are judged each.
    """
    # Outside ASCII only Spark's patterns tell letters from digits and signs.
    text = F.when(F.col("text").cast("string").rlike(r"\p{L}"), F.col("text").cast("string")).otherwise("")
    known = docs.where(learn & F.col("lang").isNotNull()).select("doc_id", text.alias("text"), "lang")
    deal = F.pmod(F.xxhash64(F.lit("fit"), "doc_id"), F.lit(1 << 20)) / (1 << 20)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS + 1, np.int64)
        for chunk in text_chunks(batches):
            texts = chunk.column("text")
            for start in range(0, len(texts), 512):
                counts = sequence_counts(texts.slice(start, 512))
                total[:-1] += (counts > 0).sum(axis=0)
                total[-1] += len(counts)
        yield pa.record_batch([pa.array(np.arange(SLOTS + 1)), pa.array(total)], ["slot", "texts"])

    rows = known.select("text").mapInArrow(spread, "slot long, texts long").groupBy("slot").agg(F.sum("texts").alias("texts"))
    texts = np.zeros(SLOTS + 1)
    for slot, count in rows.collect():
        texts[slot] = count
    rarity = np.log((1 + texts[-1]) / (1 + texts[:-1])).astype(np.float32) + 1

    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for lang, count in sizes.items():
        share = F.when(F.col("lang") == lang, F.lit(FITTED_TEXTS / count)).otherwise(share)

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        x = np.vstack([v for _, v in _vectors(table.column("text").combine_chunks(), rarity)])
        x = x[x.any(axis=1)]
        centres, limits = cluster(x, CLUSTERS) if len(x) else (np.zeros((0, SLOTS), np.float32), np.zeros(0))
        lang = pa.array([table.column("lang")[0].as_py()] * len(centres), pa.string())
        return pa.table([lang, pa.array([c.astype(np.float32).tobytes() for c in centres], pa.binary()), pa.array(limits.astype(np.float64))], ["lang", "centre", "limit"])

    sample = known.where(deal < share)
    fitted = sample.groupBy("lang").applyInArrow(fit, "lang string, centre binary, limit double").collect()
    fitted.sort(key=lambda r: (r["lang"], bytes(r["centre"])))
    names = np.array([r["lang"] for r in fitted] or [UNKNOWN], object)
    centres = np.array([np.frombuffer(r["centre"], np.float32) for r in fitted] or [np.zeros(SLOTS, np.float32)])
    limits = np.array([r["limit"] for r in fitted] or [1.0])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            for part, x in _vectors(chunk.column("text"), rarity):
                similarity = x @ centres.T
                nearest = similarity.argmax(axis=1)
                best = similarity[np.arange(len(x)), nearest].clip(0, 1).astype(float)
                lang = np.where(x.any(axis=1), names[nearest], UNKNOWN)
                yield pa.record_batch(
                    [chunk.column("doc_id").slice(part.start, len(x)), pa.array(lang, pa.string()), pa.array(best), pa.array(best < limits[nearest])],
                    ["doc_id", "lang_pred", "similarity", "rejected"],
                )

    schema = "doc_id long, lang_pred string, similarity double, rejected boolean"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).mapInArrow(judge, schema)
