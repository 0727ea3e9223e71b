"""Exact join of texts on the Jaccard similarity of their word shingles.

Only pairs of texts that can reach the threshold are compared, each by its
two whole shingle sets:

1. Texts with equal shingle sets are one row.
2. A row stays only if enough of its shingles occur in other rows: a partner
   shares at least ``threshold`` of them. Most texts end here.
3. Of the rest, each row keeps its rarest shingles, just so many that two
   similar rows must have one of them in common.
4. Rows are compared by full overlap with one pivot of each common shingle,
   then the rows that are still apart with each other. The pivot is the row
   with the fewest rare shingles, as an original has among its edited copies.
   Rows known to be connected are not compared again, so a group of many near
   copies costs about one comparison per member, and no link that joins two
   groups is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zscorer.llm.components import components
from zscorer.llm.key_totals import bucket_count, bucket_order, from_planes, key_totals, planes
from zscorer.llm.tables import written
from zscorer.llm.words import mix, shingle_sets, text_buffer, text_chunks, word_hashes
from zscorer.operators.joins import broadcast_if_small

SHINGLE_WORDS = 5
#: The least similarity of a link, in hundredths.
SIMILARITY = 75
#: Turns in which groups are joined through pivots (the plainest member, then the oddest) before the rest is compared pair by pair.
PIVOT_TURNS = 1


def _sets(chunk: pa.RecordBatch, size: int) -> list[np.ndarray]:
    return shingle_sets(*word_hashes(*text_buffer(chunk.column("text"))), size)


def _set_id(shingles: np.ndarray) -> int:
    """A 64-bit hash of a set; as a signed number, since Spark has no other."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64)])).view(np.int64)[0]) if len(shingles) else 0


def _describe_sets(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, n_shingles, set_id, n_shared) per row; n_shared counts the shingles that other rows hold too."""
    buckets = bucket_count(docs)

    def describe(chunk):
        sets = _sets(chunk, size)
        keys = np.concatenate([*sets, np.zeros(0, np.uint64)])
        owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        # Whose each key is, in the order of the answers, as runs: a row's keys for one bucket lie together.
        owners = owners[bucket_order(keys, buckets)[0]]
        new = np.flatnonzero(np.diff(owners, prepend=-1))
        runs = np.stack([owners[new], np.diff(np.append(new, len(owners)))]).astype(np.uint32)
        rows = pa.table(
            {
                "doc_id": chunk.column("doc_id").cast(pa.int64()),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_id": pa.array([_set_id(s) for s in sets], pa.int64()),
            }
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema) as out:
            out.write_table(rows)
        return keys, None, planes(runs.reshape(-1)) + sink.getvalue().to_pybytes() + runs.nbytes.to_bytes(8, "little")

    def finish(rest, totals):
        size_of_runs = int.from_bytes(rest[-8:], "little")
        rows = pa.ipc.open_stream(rest[size_of_runs:-8]).read_all()
        owners = np.repeat(*from_planes(rest[:size_of_runs], np.uint32).reshape(2, -1))
        shared = np.bincount(owners[totals[0] > 1], minlength=rows.num_rows)
        return rows.append_column("n_shared", pa.array(shared, pa.int64())).to_batches()

    return key_totals(
        docs, describe, finish, "doc_id long, n_shingles long, set_id long, n_shared long", buckets, key_bytes=4
    )


def _rarest_first(docs: DataFrame, size: int, similarity: int) -> DataFrame:
    """(set_id, n, oddity, shingles, prefix) for each set.

    ``prefix`` has those of its shingles, rarest first, of which a partner must
    have one; ``oddity`` is the mean of one over the frequency of its shingles.
    """
    buckets = bucket_count(docs)

    def describe(chunk):
        sets = _sets(chunk, size)
        keys = np.concatenate([*sets, np.zeros(0, np.uint64)])
        lengths = np.array([len(s) for s in sets], np.int64)
        return keys, None, len(sets).to_bytes(8, "little") + lengths.tobytes() + keys.tobytes()

    def finish(rest, totals):
        count = int.from_bytes(rest[:8], "little")
        ends = np.cumsum(np.frombuffer(rest, np.int64, count, 8))
        keys = np.frombuffer(rest, np.uint64, -1, 8 + 8 * count)
        frequency = np.empty(len(keys), np.uint64)
        frequency[bucket_order(keys, buckets)[0]] = totals[0]
        rows = []
        for part, often in zip(np.split(keys, ends)[:-1], np.split(frequency, ends)[:-1]):
            keep = len(part) - -(-similarity * len(part) // 100) + 1
            prefix = part[np.lexsort((part, often))[:keep]] if len(part) else part
            oddity = float((1 / often).mean()) if len(part) else 1.0
            rows.append((_set_id(part), len(part), oddity, part.view(np.int64), prefix.view(np.int64)))
        names = ("set_id", "n", "oddity", "shingles", "prefix")
        types = (pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.int64()), pa.list_(pa.int64()))
        return [pa.record_batch([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names)]

    schema = "set_id long, n long, oddity double, shingles array<long>, prefix array<long>"
    return key_totals(docs, describe, finish, schema, buckets).dropDuplicates(["set_id"])


def _verified(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs (a, b) of sets whose similarity reaches the threshold."""
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - both
    return pairs.join(left, "a").join(right, "b").where(100 * both >= similarity * union).select("a", "b")


def _set_links(sets: DataFrame, similarity: int) -> DataFrame:
    """Links between different sets, enough to connect all that are connected: (a, b)."""
    posts = written(sets.select("set_id", "n", "oddity", F.posexplode("prefix").alias("at", "shingle")), "shingle-posts")
    links = None
    for turn in range(PIVOT_TURNS + 1):
        if links is None:
            now = posts.withColumn("root", F.col("set_id"))
        else:
            roots = components(links).withColumnsRenamed({"node": "set_id"})
            now = posts.join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
        apart = now.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high"))
        now = now.join(apart.where("low < high").select("shingle"), "shingle")
        member = F.struct("oddity", "set_id", "n", "at", "root")
        if turn < PIVOT_TURNS:
            pivots = now.groupBy("shingle").agg((F.min if turn == 0 else F.max)(member).alias("p"))
        else:
            pivots = now.select("shingle", member.alias("p"))
        pairs = now.join(pivots, "shingle").where(
            (F.col("root") != F.col("p.root"))
            & (100 * F.least("n", "p.n") >= similarity * F.greatest("n", "p.n"))
            # Were this the first shingle in common, enough would have to follow it in both.
            & ((100 + similarity) * F.least(F.col("n") - F.col("at"), F.col("p.n") - F.col("p.at")) >= similarity * (F.col("n") + F.col("p.n")))
            & (F.lit(turn < PIVOT_TURNS) | (F.col("set_id") < F.col("p.set_id")))
        )
        pairs = pairs.select(F.col("set_id").alias("a"), F.col("p.set_id").alias("b")).distinct()
        found = written(_verified(pairs, sets, similarity), "links")
        links = found if links is None else links.union(found)
    return links


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: int = SIMILARITY
) -> DataFrame:
    """The group of near duplicates of each document: (doc_id, n_shingles, component_id).

    Words are runs without white space, A-Z counting as a-z. Two documents
    are linked when the Jaccard similarity of their sets of
    ``shingle_words``-word shingles is at least ``similarity`` hundredths; a
    shorter text's only shingle is all its words. ``component_id`` is the
    smallest doc_id reachable over links, the document's own included.

    Null and blank texts have no shingles and no links. Rows that repeat a
    doc_id are compared each on its own and each returned. Rows with a null
    doc_id join groups by equal shingle sets only. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = written(_describe_sets(docs, shingle_words), "shingle-sets")
    distinct = rows.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.max(F.expr(f"100 * n_shared >= {similarity} * n_shingles")).alias("open")
    )
    candidates = distinct.where("open and doc_id is not null").select("doc_id")
    texts = docs.join(broadcast_if_small(candidates, 16), "doc_id", "left_semi")
    sets = written(_rarest_first(texts, shingle_words, similarity), "rare-shingles")
    roots = components(_set_links(sets, similarity)).withColumnsRenamed({"node": "set_id"})
    grouped = distinct.select("set_id", "doc_id").join(roots, "set_id", "left")
    grouped = grouped.withColumn("root", F.coalesce("root", "set_id"))
    least = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    of_set = grouped.join(least, "root").select("set_id", "component_id")
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return rows.join(of_set, "set_id", "left").select("doc_id", "n_shingles", alone.alias("component_id"))
