"""Corpus-wide key counts, with one and with two steps from chunks to buckets."""

import collections

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from zscorer.llm.key_totals import Buckets, bucket_order, buckets_of, joined_chunks, key_totals, sent_keys
from zscorer.llm.words import text_buffer, word_hashes


def describing(buckets, weighted=False):
    def describe(chunk):
        words, first = word_hashes(*text_buffer(chunk.column("text")))
        order = bucket_order(words, buckets)[0]
        owners = np.repeat(chunk.column("doc_id").to_numpy(), np.diff(first))[order]
        weights = np.stack([np.ones(len(words)), np.full(len(words), 3)], axis=1).astype(np.uint32) if weighted else None
        return words, weights, owners.tobytes()

    def finish(rest, totals):
        for row in totals:
            yield pa.record_batch([pa.array(np.frombuffer(rest, np.int64)), pa.array(row.astype(np.int64))], ["doc_id", "total"])

    return describe, finish


@pytest.fixture(scope="module")
def docs(spark):
    words = F.transform(F.sequence(F.lit(1), F.lit(40)), lambda i: (F.xxhash64("id", i) % 300).cast("string"))
    return spark.range(0, 2_000, 1, 4).select(F.col("id").alias("doc_id"), F.concat_ws(" ", words).alias("text"))


@pytest.mark.parametrize("buckets", [Buckets(9), Buckets(4, 7, 4)])
@pytest.mark.parametrize("key_bytes, weighted", [(8, False), (6, True), (5, False)])
def test_every_document_gets_the_totals_of_its_words(docs, buckets, key_bytes, weighted):
    rows = docs.collect()
    counts = collections.Counter(w for r in rows for w in r["text"].split())
    want = collections.Counter((r["doc_id"], counts[w]) for r in rows for w in r["text"].split())
    if weighted:
        want += collections.Counter({(i, 3 * n): times for (i, n), times in want.items()})
    totals = key_totals(docs, *describing(buckets, weighted), "doc_id long, total long", buckets, 1 + weighted, key_bytes=key_bytes, chunk_bytes=9_000)
    assert collections.Counter(tuple(r) for r in totals.collect()) == want


def test_rows_sent_grow_with_the_corpus(docs):
    """Twice the text, and so twice the buckets, gives twice the rows in both steps; to send all to all would give four times."""

    def rows(docs, count):
        buckets = buckets_of(count, fan_out=32)
        asks = sent_keys(docs, describing(buckets)[0], buckets, "text", 8, 3_000)
        return asks.count(), joined_chunks(asks, buckets, 1, 6, 8).count()

    once, twice = rows(docs.where("doc_id % 2 = 0"), 64), rows(docs, 128)
    assert all(1.8 * a < b < 2.2 * a for a, b in zip(once, twice))
