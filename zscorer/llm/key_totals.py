"""Corpus-wide totals of a very large number of keys, returned to where the keys came from.

Counting hundreds of keys per document (word pairs, shingles, line variants)
row by row would shuffle far more than the texts themselves. Here each task
merges the keys of a chunk of documents, and sends every bucket of the key
space one packed array per chunk. A bucket adds up its keys over all chunks
and answers each chunk with the totals, in the order asked. A key therefore
costs its bare bytes, and a very frequent key reaches its bucket once per
chunk, however many rows hold it.

Were every chunk to write to every bucket, the packed arrays would multiply
with the square of the corpus and shrink to nothing. So beyond ``FAN_OUT``
buckets keys travel in two steps: first to a range of buckets, where the arrays
of many chunks are joined into one as large as a chunk, then on to the buckets;
the totals return the same way. The number of arrays then grows with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zscorer.llm.words import CHUNK_BYTES, mix, text_chunks

#: Text bytes whose keys one bucket receives; bounds a bucket task's memory.
BUCKET_BYTES = 16 << 20
#: The most packed arrays that a chunk sends.
FAN_OUT = 4_096

_ZSTD = pa.Codec("zstd", compression_level=3)
_PACKED = pa.schema(
    [("bucket", pa.int32()), ("chunk", pa.int64()), ("keys", pa.binary()), ("weights", pa.binary())]
)
_PACKED_DDL = "bucket int, chunk long, keys binary, weights binary"


class Buckets(NamedTuple):
    """``first`` ranges of the key space, each cut into ``second`` buckets; between the two, chunks are joined into ``groups``."""

    first: int
    second: int = 1
    groups: int = 1


def bucket_count(docs: DataFrame, column: str = "text", columns: int = 1) -> Buckets:
    """Buckets that keep within their size; never fewer than the session's shuffle partitions.

    Keys with several columns of weights need that many times the memory.
    """
    size = (docs.agg(F.sum(F.octet_length(column))).first()[0] or 0) * columns
    return buckets_of(max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / BUCKET_BYTES)))


def buckets_of(count: int, fan_out: int = FAN_OUT) -> Buckets:
    """``count`` buckets at least. The rows that a chunk sends in either step don't grow with ``count`` (until it is ``fan_out`` squared over 8)."""
    if count <= fan_out:
        return Buckets(count)
    return Buckets(fan_out, max(math.ceil(count / fan_out), fan_out // 8), math.ceil(count * BUCKET_BYTES / CHUNK_BYTES / fan_out))


def bucket_order(keys: np.ndarray, buckets: Buckets) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts keys range by range (else as they come), and where each range begins in it."""
    return _split(keys, buckets.first)


def _split(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    bucket = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(
        np.uint16 if parts <= 65536 else np.uint32
    )
    ends = np.cumsum(np.bincount(bucket, minlength=parts))
    return np.argsort(bucket, kind="stable"), np.append(0, ends)


def packed(bucket: int, chunk: int, keys: bytes, weights: bytes | None) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([v], t) for v, t in zip((bucket, chunk, keys, weights), _PACKED.types)], schema=_PACKED
    )


def planes(values: np.ndarray) -> bytes:
    """The bytes of an array, all first bytes first, so that equal high bytes compress."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def from_planes(data: bytes, dtype: type) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    turned = np.frombuffer(data, np.uint8).reshape(size, len(data) // size).T
    return np.ascontiguousarray(turned).reshape(-1).view(dtype)


def squeezed(data: bytes) -> bytes:
    """``data`` compressed more tightly than Spark compresses what it shuffles, after its length."""
    return len(data).to_bytes(8, "little") + _ZSTD.compress(data, asbytes=True)


def restored(data: bytes) -> bytes:
    return _ZSTD.decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True)


def _asked(bucket: int, chunk: int, keys: np.ndarray, weights: np.ndarray | None, key_bytes: int) -> pa.RecordBatch:
    """The low bytes of a chunk's keys for one bucket, with their weights."""
    own = None if weights is None else squeezed(planes(np.ascontiguousarray(weights.T).reshape(-1)))
    unsent = 8 - key_bytes
    steps = np.diff(keys << np.uint64(8 * unsent), prepend=np.uint64(0))
    return packed(bucket, chunk, squeezed(planes(steps)[unsent * len(steps) :]), own)


def _received(row: dict, columns: int, key_bytes: int) -> tuple[np.ndarray, np.ndarray | None]:
    """The keys of ``_asked``, their low bytes now the highest, and the weights, a row for each column."""
    sent = restored(row["keys"])
    steps = from_planes(bytes(len(sent) // key_bytes * (8 - key_bytes)) + sent, np.uint64)
    weights = row["weights"] and from_planes(restored(row["weights"]), np.uint32).reshape(columns, -1)
    return np.cumsum(steps, dtype=np.uint64), weights


def _answers(table: pa.Table, columns: int) -> tuple[bytes, np.ndarray]:
    """A chunk's own notes, and its totals, bucket by bucket."""
    rest, answers = b"", []
    for row in table.to_pylist():
        if row["bucket"] < 0:
            rest = restored(row["keys"])
        else:
            answers.append((row["bucket"], from_planes(restored(row["keys"]), np.uint64).reshape(columns, -1)))
    answers.sort(key=lambda a: a[0])
    return rest, np.concatenate([a[1] for a in answers], axis=1) if answers else np.zeros((columns, 0), np.uint64)


def sent_keys(
    docs: DataFrame,
    describe: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray | None, bytes]],
    buckets: Buckets,
    column: str,
    key_bytes: int,
    chunk_bytes: int,
) -> DataFrame:
    """The keys of every chunk of ``docs``, one row for each range of buckets: (bucket, chunk, keys, weights)."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for number, chunk in enumerate(text_chunks(batches, column, chunk_bytes)):
            keys, weights, rest = describe(chunk)
            order, starts = bucket_order(keys, buckets)
            keys = keys[order]
            weights = weights if weights is None else weights[order]
            # The chunk's own notes travel through some bucket and come out with the answers.
            yield packed((task + number) % buckets.first, ~(task + number), squeezed(rest), None)
            for k in np.flatnonzero(np.diff(starts)).tolist():
                part = slice(starts[k], starts[k + 1])
                yield _asked(k, task + number, keys[part], None if weights is None else weights[part], key_bytes)

    return docs.mapInArrow(send, _PACKED_DDL)


def joined_chunks(asks: DataFrame, buckets: Buckets, columns: int, key_bytes: int, sent_bytes: int) -> DataFrame:
    """The second step's rows: within a range of buckets, groups of chunks in place of single ones."""

    def join(key: tuple, table: pa.Table) -> pa.Table:
        first, joined = key[0].as_py(), key[0].as_py() * buckets.groups + key[1].as_py()
        asked, notes, out = [], [], []
        for row in table.to_pylist():
            if row["chunk"] < 0:
                notes.append({"chunk": ~row["chunk"], "length": -1, "data": row["keys"]})
            else:
                asked.append(_received(row, columns, sent_bytes))
                notes.append({"chunk": row["chunk"], "length": len(asked[-1][0]), "data": b""})
        keys = np.concatenate([np.zeros(0, np.uint64), *(a[0] for a in asked)])
        weights = None if not asked or asked[0][1] is None else np.concatenate([a[1] for a in asked], axis=1).T
        order, starts = _split(mix(keys), buckets.second)
        # What is left of a key beside its bucket are the low bytes.
        low = keys[order] >> np.uint64(8 * (8 - sent_bytes))
        notes.append({"chunk": first, "length": -2, "data": order.astype(np.uint32).tobytes()})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, _NOTES) as stream:
            stream.write_table(pa.Table.from_pylist(notes, schema=_NOTES))
        out.append(packed(first * buckets.second, ~joined, squeezed(sink.getvalue().to_pybytes()), None))
        for k in np.flatnonzero(np.diff(starts)).tolist():
            part = slice(starts[k], starts[k + 1])
            out.append(_asked(first * buckets.second + k, joined, low[part], None if weights is None else weights[order[part]], key_bytes))
        return pa.Table.from_batches(out)

    group = F.pmod(F.xxhash64(F.greatest("chunk", -1 - F.col("chunk"))), F.lit(buckets.groups)).alias("group")
    return asks.groupBy("bucket", group).applyInArrow(join, _PACKED_DDL)


_NOTES = pa.schema([("chunk", pa.int64()), ("length", pa.int64()), ("data", pa.binary())])


def _parted_answers(answered: DataFrame, columns: int) -> DataFrame:
    """The way back of ``joined_chunks``: the answers to each chunk's own rows."""

    def part(table: pa.Table) -> pa.Table:
        rest, totals = _answers(table, columns)
        notes = pa.ipc.open_stream(rest).read_all().to_pylist()
        order, first = np.frombuffer(notes[-1]["data"], np.uint32), notes[-1]["chunk"]
        own = np.empty_like(totals)
        own[:, order] = totals
        out, at = [pa.RecordBatch.from_pylist([], schema=_PACKED)], 0
        for note in notes[:-1]:
            if note["length"] < 0:
                out.append(packed(-1, note["chunk"], note["data"], None))
                continue
            values = np.ascontiguousarray(own[:, at : at + note["length"]]).reshape(-1)
            out.append(packed(first, note["chunk"], squeezed(planes(values)), None))
            at += note["length"]
        return pa.Table.from_batches(out)

    return answered.groupBy("chunk").applyInArrow(part, _PACKED_DDL)


def key_totals(
    docs: DataFrame,
    describe: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray | None, bytes]],
    finish: Callable[[bytes, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
    buckets: Buckets,
    columns: int = 1,
    column: str = "text",
    key_bytes: int = 8,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Totals over all of ``docs``, given back chunk by chunk.

    ``describe(chunk)`` returns the chunk's 64-bit keys, their weights (an
    array of ``columns`` columns, or None for 1 each) and whatever ``finish``
    needs. ``finish(that, totals)`` gets an array of ``columns`` rows: the
    totals of the same keys, in ``bucket_order`` (sorted keys keep their
    order), and returns rows of ``schema``. Only the ``key_bytes``
    low bytes of a key travel beside its bucket: with fewer than 8, totals are
    upper bounds, exceeded for few keys (with 4, for one in thousands; with 5,
    for a few in a million; with 6, in a billion) at any size of the corpus.
    Keys that ascend by these bytes travel as short steps. ``docs`` should be
    read from files, so that a repeated task sees the same chunks.
    """

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked: dict[int, list[tuple[int, np.ndarray, np.ndarray | None]]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["chunk"] < 0:
                    yield packed(-1, ~row["chunk"], row["keys"], None)
                    continue
                asked.setdefault(row["bucket"], []).append((row["chunk"], *_received(row, columns, key_bytes)))
        for bucket, rows in asked.items():
            keys = np.concatenate([r[1] for r in rows])
            order = np.argsort(keys)
            keys = keys[order]
            new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            length = np.diff(np.append(new, len(keys)))
            sums = np.empty((columns, len(keys)), np.uint64)
            if rows[0][2] is None:
                sums[0, order] = np.repeat(length, length)
            else:
                weights = np.concatenate([r[2] for r in rows], axis=1)
                for c in range(columns):
                    sums[c, order] = np.repeat(np.add.reduceat(weights[c][order].astype(np.int64), new), length)
            del keys, order
            at = 0
            for chunk, own, _ in rows:
                part = np.ascontiguousarray(sums[:, at : at + len(own)]).reshape(-1)
                yield packed(bucket, chunk, squeezed(planes(part)), None)
                at += len(own)

    def collect(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches(finish(*_answers(table, columns)))

    if buckets.second == 1:
        asks = sent_keys(docs, describe, buckets, column, key_bytes, chunk_bytes)
        answered = asks.repartitionById(buckets.first, F.col("bucket")).mapInArrow(total, _PACKED_DDL)
    else:
        # A range has many times the keys of a bucket; two more bytes keep them as well apart.
        sent_bytes = min(8, key_bytes + 2)
        asks = sent_keys(docs, describe, buckets, column, sent_bytes, chunk_bytes)
        asks = joined_chunks(asks, buckets, columns, key_bytes, sent_bytes)
        whole = asks.groupBy("bucket").applyInArrow(lambda t: pa.Table.from_batches(total(t.to_batches()), _PACKED), _PACKED_DDL)
        answered = _parted_answers(whole, columns)
    return answered.groupBy("chunk").applyInArrow(collect, schema)
