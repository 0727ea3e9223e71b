"""Removal of lines that repeat, exactly or within one word, an earlier line of the corpus.

Two lines are one word edit apart (a word changed, added or removed) just when
leaving out at most one word of each gives the same words, at the same place
if both lost one. So every line stands for its deletion neighbourhood: a hash
of itself and of each variant without one word. Lines that share no hash with
any other are set aside first, by corpus-wide counts of the hashes; the
neighbourhoods of the rest are joined, and the place decides the match.

Short lines repeat by chance, so they are compared together with a neighbour:
a copied passage goes with its short lines, a lone "Yes." stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zscorer.llm.key_totals import bucket_count, bucket_order, from_planes, key_totals, planes
from zscorer.llm.tables import broadcast_measured, free_name, written
from zscorer.llm.words import mix, powers, shingle_sets, text_buffer, text_chunks, word_hashes
from zscorer.operators.joins import broadcast_if_small

#: Shorter lines ("Yes.", "Chapter 2") repeat by chance and only go where a neighbouring line repeats with them.
MIN_WORDS = 5
_NEWLINE = 10
_BASE = 0xE7037ED1A0B428DB


def _lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, the word index at which each line begins (plus the total), and each line's text and number."""
    data, bounds = text_buffer(texts)
    breaks = np.flatnonzero(data == _NEWLINE)
    # A line begins where its text does or after a line break; a text of n breaks has n + 1 lines.
    row = np.searchsorted(bounds[1:], breaks, side="right")
    counts = np.bincount(row, minlength=len(bounds) - 1) + 1
    owner = np.repeat(np.arange(len(counts)), counts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    begins = np.empty(len(owner) + 1, np.int64)
    begins[-1] = len(data)
    begins[:-1][number == 0] = bounds[:-1]
    begins[:-1][number > 0] = breaks + 1
    words, first = word_hashes(data, begins)
    return words, first, owner, number


def neighbourhoods(words: np.ndarray, first: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each of ``lines``: hash of the line, and of it without each word in turn.

    Returns the hashes, whose line each is (its place in ``lines``), and the
    number of the word left out, from 1; 0 is the whole line.
    """
    up, down = powers(_BASE, len(words) + 1), powers(pow(_BASE, -1, 2**64), len(words) + 2)
    sums = np.append(np.zeros(1, np.uint64), np.cumsum(words * up[: len(words)], dtype=np.uint64))
    begin, end = first[lines], first[lines + 1]
    whole = (sums[end] - sums[begin]) * down[begin]
    length = end - begin
    line = np.repeat(np.arange(len(lines)), length)
    place = np.arange(len(line)) - np.repeat(np.cumsum(length) - length, length)
    at = begin[line] + place
    before = (sums[at] - sums[begin[line]]) * down[begin[line]]
    after = (sums[end[line]] - sums[at + 1]) * down[begin[line] + 1]
    return (
        mix(np.append(whole, before + after)),
        np.append(np.arange(len(lines)), line),
        np.append(np.zeros(len(lines), np.int64), place + 1),
    )


def short_lines(words: np.ndarray, first: np.ndarray, owner: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Lines of fewer than ``min_words`` words, each with the line before it and with the line after it.

    Returns hashes of both lines' words and of which of them is meant, and the
    index of the line meant. Blank lines don't count as neighbours. A text's
    only line stands alone.
    """
    up, down = powers(_BASE, len(words) + 1), powers(pow(_BASE, -1, 2**64), len(words) + 1)
    sums = np.append(np.zeros(1, np.uint64), np.cumsum(words * up[: len(words)], dtype=np.uint64))
    length = np.diff(first)
    filled = np.flatnonzero(length)
    follows = owner[filled[1:]] == owner[filled[:-1]]
    alone = filled[~np.append(False, follows) & ~np.append(follows, False)] if len(filled) else filled
    upper, lower = filled[:-1][follows], filled[1:][follows]
    hashes, lines = [], []
    for role, (a, b, meant) in enumerate(((upper, lower, upper), (upper, lower, lower), (alone, alone, alone))):
        short = length[meant] < min_words
        a, b = a[short], b[short]
        both = mix((sums[first[b + 1]] - sums[first[a]]) * down[first[a]])
        hashes.append(mix(both + (3 * length[a] + role).astype(np.uint64)))
        lines.append(meant[short])
    return np.concatenate(hashes), np.concatenate(lines)


def _open_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """(line, doc_id, line_no, most) of every line whose neighbourhood meets another's.

    ``line`` is a hash of its words, ``most`` the greatest number of lines that share one of its hashes.
    Short lines that repeat with a neighbour are there by the hash of both; their ``most`` is 0.
    """
    buckets = bucket_count(docs)

    def describe(chunk):
        words, first, owner, number = _lines(chunk.column("text"))
        lines = np.flatnonzero(np.diff(first) >= min_words)
        hashes, line, place = neighbourhoods(words, first, lines)
        whole = hashes[: len(lines)].copy()
        # Leaving out either of two equal neighbours gives one variant; it counts once.
        at = first[lines][line] + place - 1
        twin = (place > 0) & (place < np.diff(first)[lines][line])
        twin[twin] = words[at[twin]] == words[at[twin] + 1]
        by_line = np.argsort(line[~twin], kind="stable")
        hashes, line = hashes[~twin][by_line], line[~twin][by_line]
        with_neighbour, short = short_lines(words, first, owner, min_words)
        hashes, line = np.append(hashes, with_neighbour), np.append(line, len(lines) + np.arange(len(short)))
        whole, lines = np.append(whole, with_neighbour), np.append(lines, short)
        # The line of each hash, in the order of the answers: within a bucket lines ascend in small steps.
        steps = np.diff(line[bucket_order(hashes, buckets)[0]], prepend=0).astype(np.int32)
        ids, version = (chunk.column(c).to_numpy()[owner[lines]] for c in ("doc_id", "version"))
        table = np.stack([whole.view(np.int64), ids, number[lines] + version])
        sizes = np.array([len(lines), len(lines) - len(short)])
        return hashes, None, sizes.tobytes() + table.tobytes() + planes(steps)

    def finish(rest, totals):
        count, long = np.frombuffer(rest, np.int64, 2).tolist()
        table = np.frombuffer(rest, np.int64, 3 * count, 16).reshape(3, count)
        line = np.cumsum(from_planes(rest[16 + table.nbytes :], np.int32), dtype=np.int64)
        most = np.zeros(count, np.int64)
        np.maximum.at(most, line, totals[0].astype(np.int64))
        met = most > 1
        most[long:] = 0
        return [pa.record_batch([pa.array(c[met]) for c in (*table, most)], ["line", "doc_id", "line_no", "most"])]

    return key_totals(docs, describe, finish, "line long, doc_id long, line_no long, most long", buckets, key_bytes=5)


def _variants(texts: DataFrame) -> DataFrame:
    """(variant, place, doc_id, line_no) for the lines listed in the column ``wanted`` of each text."""

    def expand(batches):
        for batch in batches:
            for chunk in text_chunks([batch]):
                words, first, owner, number = _lines(chunk.column("text"))
                wanted = chunk.column("wanted")
                starts = np.searchsorted(owner, np.arange(chunk.num_rows))
                rows = np.repeat(np.arange(chunk.num_rows), wanted.value_lengths().to_numpy(zero_copy_only=False))
                version = chunk.column("version").to_numpy()
                lines = np.sort(starts[rows] + wanted.flatten().to_numpy() - version[rows])
                hashes, line, place = neighbourhoods(words, first, lines)
                ids = chunk.column("doc_id").to_numpy()[owner[lines]]
                columns = (hashes.view(np.int64), place, ids[line], (number[lines] + version[owner[lines]])[line])
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["variant", "place", "doc_id", "line_no"])

    return texts.select("doc_id", "version", "text", "wanted").mapInArrow(
        expand, "variant long, place long, doc_id long, line_no long"
    )


def _versions(docs: DataFrame) -> DataFrame:
    """(doc_id, version, text) for rows with an id; ``version`` tells apart texts that share an id, and is 0 if none do.

    It is added to line numbers, which are far smaller.
    """
    docs = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
    )
    repeated = not docs.groupBy("doc_id").count().where("count > 1").isEmpty()
    version = F.shiftleft(F.pmod(F.xxhash64("text"), F.lit(1 << 30)), 32) if repeated else F.lit(0).cast("long")
    return docs.select("doc_id", version.alias("version"), "text")


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The lines to remove: (doc_id, version, line_no, exact, earlier). ``line_no`` counts from 0.

    A line goes if an earlier one (smaller doc_id, then line number) has the
    same words or is one word edit away; ``earlier`` is the doc_id of that one.
    A line of fewer than ``min_words`` words goes if an earlier one has the same
    words and so has the line before it, or the line after it; blank lines don't
    count. A short line that is all of its text goes if it is all of an earlier
    text. Rows that repeat a doc_id and its text count as one document; where
    texts share a doc_id, ``version`` tells them apart.
    """
    docs = _versions(docs)
    rows = written(_open_lines(docs, min_words), "open-lines")
    at = F.struct("doc_id", "line_no")
    earliest = written(rows.groupBy("line").agg(
        F.min(at).alias("first"), (F.max("most") > F.count(F.lit(1))).alias("open")
    ), "earliest-lines")
    # Where no hash is shared by more lines than there are copies, only copies share them.
    version = F.shiftleft(F.shiftright("first.line_no", 32), 32).alias("version")
    wanted = earliest.where("open").groupBy("first.doc_id", version).agg(F.sort_array(F.collect_set("first.line_no")).alias("wanted"))
    texts = docs.join(broadcast_measured(wanted), ["doc_id", "version"])
    # Repeated rows repeat their variants, which have the same place and so change nothing.
    variants = written(_variants(texts), "line-variants")
    shared = variants.groupBy("variant").agg(F.min(at).alias("low"), F.max(at).alias("high")).where("low < high")
    near = written(variants.join(shared.select("variant"), "variant"), "shared-variants")
    by_place = near.groupBy("variant", "place").agg(F.min(at).alias("least"))
    # What a member may match: the same word left out, or one whole line and one with a word left out.
    whole = F.when(F.col("place") == 0, F.col("least"))
    cut = F.when(F.col("place") > 0, F.col("least"))
    by_variant = by_place.groupBy("variant").agg(F.min(whole).alias("whole"), F.min(cut).alias("cut"))
    limit = F.least("least", F.when(F.col("place") == 0, F.col("cut")).otherwise(F.col("whole")))
    limits = by_place.join(by_variant, "variant").select("variant", "place", limit.alias("limit"))
    late = near.join(limits, ["variant", "place"]).where(at > F.col("limit")).groupBy(at.alias("first")).agg(F.min("limit.doc_id").alias("near"))
    late = earliest.join(late, "first").select("line", "near")
    copies = rows.join(earliest, "line").join(late, "line", "left")
    exact = at > F.col("first")
    number = F.col("line_no").bitwiseAND(F.lit((1 << 32) - 1)).cast("int")
    return copies.where(exact | F.col("near").isNotNull()).select(
        "doc_id", (F.col("line_no") - number).alias("version"), number.alias("line_no"), exact.alias("exact"),
        F.when(exact, F.col("first.doc_id")).otherwise(F.col("near")).alias("earlier"),
    ).distinct()


def without_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """``docs`` without ``lines`` (see ``repeated_lines``), with n_removed, the number of lines taken out."""
    gone = lines.groupBy("doc_id", "version").agg(F.collect_set("line_no").alias("gone"))
    work, joined = free_name(docs, "work"), free_name(docs, "joined")
    shared = not gone.where("version <> 0").isEmpty()
    version = F.shiftleft(F.pmod(F.xxhash64(F.col("text").cast("string")), F.lit(1 << 30)), 32) if shared else F.lit(0).cast("long")
    gone = gone.select(F.struct("doc_id", "version").alias(joined), F.col("gone").alias(work))
    own = F.struct(F.col("doc_id").cast("long").alias("doc_id"), version.alias("version"))
    marked = docs.join(broadcast_measured(gone), own == F.col(joined), "left")
    kept = F.filter(F.split("text", "\n", -1), lambda _, i: ~F.array_contains(work, i))
    text = F.when(F.col(work).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    columns = [text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns if c != "n_removed"]
    return marked.select(*columns, F.when(F.col(work).isNull(), F.lit(0)).otherwise(F.size(work)).cast("long").alias("n_removed"))


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one, with n_removed, the number of lines taken out.

    See ``repeated_lines`` for what repeats. Blank lines, and all columns but
    ``text``, stay as they are. A text that loses all its lines is empty; null
    and empty texts and rows without a doc_id are returned unchanged.
    """
    return without_lines(docs, repeated_lines(docs, min_words))


def edited_copies(docs: DataFrame, lines: DataFrame, similarity: int = 75) -> DataFrame:
    """(doc_id) of documents that repeat, as a whole and with some edits, the earlier one that has most of their ``lines``.

    A document edited in many places keeps the lines with several edits once the
    others are removed; what is left says nothing new, yet no longer looks like
    its original. So the two whole texts are compared: they are copies if the
    Jaccard similarity of their five-word shingles is at least ``similarity``
    hundredths. Texts of which one is over twice as long as the other are not
    compared, nor are documents that lose all their lines.
    """
    texts = _versions(docs).drop("version")
    shared = lines.groupBy("doc_id", "earlier").count()
    most = shared.groupBy("doc_id").agg(F.sum("count").alias("gone"), F.max(F.when(F.col("earlier") != F.col("doc_id"), F.struct("count", -F.col("earlier")))).alias("most"))
    most = most.select("doc_id", "gone", (-F.col("most.col2")).alias("earlier")).where("earlier is not null")
    sizes = texts.select("doc_id", F.length("text").alias("size"), F.regexp_count("text", F.lit(r"\S.*")).alias("filled"))
    # Of a document that loses every line nothing is left to judge.
    pairs = most.join(sizes, "doc_id").where("gone < filled")
    pairs = pairs.join(sizes.select(F.col("doc_id").alias("earlier"), F.col("size").alias("of")), "earlier")
    pairs = written(pairs.where("size <= 2 * of and of <= 2 * size").select("doc_id", "earlier").distinct(), "document-pairs")
    both = texts.join(broadcast_if_small(pairs, 24), "doc_id")
    originals = texts.withColumnsRenamed({"doc_id": "earlier", "text": "original"})
    originals = originals.join(broadcast_if_small(pairs.select("earlier").distinct(), 16), "earlier", "left_semi")
    both = both.join(originals, "earlier")

    def compare(batches):
        for batch in batches:
            for chunk in text_chunks([batch]):
                one, other = (shingle_sets(*word_hashes(*text_buffer(chunk.column(c))), 5) for c in ("text", "original"))
                common = np.array([len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(one, other)])
                total = np.array([len(a) + len(b) for a, b in zip(one, other)]) - common
                alike = 100 * common >= similarity * np.maximum(total, 1)
                yield pa.record_batch([chunk.column("doc_id").filter(pa.array(alike))], ["doc_id"])

    return both.select("doc_id", "text", "original").mapInArrow(compare, "doc_id long").distinct()
