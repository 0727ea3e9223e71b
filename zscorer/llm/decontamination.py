"""Benchmark passages inside documents, found by an exact prefix-filtered join.

An item stands for its windows of consecutive words. A document that holds a
window holds its rarest word, so that word is the only one of a window that
needs joining with the documents' words (for full containment the necessary
prefix of the words, ordered by rarity, is one word long). The word's place in
the window then tells where the window would begin; it must fit into the
document, and its words are compared one by one. Everything is built-in
DataFrame functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zscorer.llm.tables import broadcast_measured, free_name, written
from zscorer.operators.joins import broadcast_if_small

WINDOW_WORDS = 13
#: A document is contaminated when at least one in so many of its words lies in a benchmark window.
HIT_SHARE = 20
#: What separates words, after A-Z became a-z: every ASCII character but letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BROADCAST_BYTES = 64 << 20
#: The places where windows may be grow with the documents, so only those of a small corpus are broadcast.
_PLACES_BYTES = 8 << 20


def words_of(text: str | Column) -> Column:
    text = F.col(text) if isinstance(text, str) else text
    lower = F.translate(text.cast("string"), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), BETWEEN_WORDS), "")


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """Distinct windows with the items that hold each: (window, items)."""
    words = items.select("item_id", words_of("text").alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    windows = words.select("item_id", "words", F.explode(starts).alias("at")).select(
        "item_id", F.slice("words", F.col("at"), F.lit(size)).alias("window")
    )
    return windows.groupBy("window").agg(F.collect_set("item_id").alias("items"))


def _by_rarest_word(windows: DataFrame, words: DataFrame) -> DataFrame:
    """(word, place, window, items): each window with the rarest of its words in the documents."""
    each = windows.select("window", F.explode(F.array_distinct("window")).alias("word"))
    vocabulary = broadcast_if_small(each.select("word").distinct(), 32, ["word"], _BROADCAST_BYTES)
    counts = words.select(F.explode("words").alias("word")).join(vocabulary, "word").groupBy("word").count()
    # A word that no document has rules its windows out.
    ranked = each.join(counts, "word", "left").groupBy("window").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word")).alias("rarest")
    )
    return windows.join(ranked.where("rarest.count > 0"), "window").select(
        F.col("rarest.word").alias("word"),
        (F.array_position("window", F.col("rarest.word")) - 1).cast("int").alias("place"),
        "window", "items",
    )


def benchmark_overlap(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """How much of each document lies in windows of benchmark items.

    Returns all columns of ``docs`` (but for those of the same names) with
    n_words, n_hit (words inside any occurrence of a window), hit_items (the
    ids of items with occurring windows, sorted as strings) and contaminated
    (at least one word in ``HIT_SHARE`` is hit).

    ``items`` has item_id and text. A window is ``window_words`` consecutive
    words of an item, or all words of a shorter one. Null and blank texts have
    no words and no windows, and are clean. Rows with a repeated or null
    doc_id are each judged by their own text; items with a null id hit words
    but are not listed.
    """
    words = docs.select("doc_id", words_of("text").alias("words"))
    windows = written(_by_rarest_word(item_windows(items, window_words), words), "benchmark-windows")
    placed = words.select("doc_id", F.size("words").alias("n_words"), F.posexplode("words").alias("at", "word"))
    shown = broadcast_measured(windows, _BROADCAST_BYTES)
    if shown is windows:
        # Too many windows to broadcast: their rarest words alone still keep most words from being shuffled.
        placed = placed.join(broadcast_if_small(windows.select("word").distinct(), 32, ["word"], _BROADCAST_BYTES), "word", "left_semi")
    start = F.col("at") - F.col("place")
    found = placed.join(shown, "word").where((start >= 0) & (start + F.size("window") <= F.col("n_words")))
    per_doc = found.groupBy("doc_id").agg(F.collect_set(F.struct(start.alias("start"), "window", "items")).alias("maybe"))

    own = [c for c in docs.columns if c not in ("n_words", "n_hit", "hit_items", "contaminated")]
    kept = [F.col(f"`{c}`") for c in own]
    own_words, same, maybe, maybe_id = (free_name(docs, name) for name in ("own words", "same", "maybe", "maybe id"))
    per_doc = written(per_doc.select(F.col("doc_id").alias("id"), "maybe"), "window-places")
    shown = broadcast_measured(per_doc, _PLACES_BYTES)
    # Its files are far smaller than its rows, so Spark would broadcast it by their size.
    per_doc = (per_doc.hint("merge") if shown is per_doc else shown).withColumnsRenamed({"id": maybe_id, "maybe": maybe})
    judged = docs.select(*kept, words_of("text").alias(own_words))
    judged = judged.join(per_doc, F.col("doc_id").eqNullSafe(F.col(maybe_id)), "left")
    matching = F.filter(maybe, lambda m: F.slice(own_words, m.start + 1, F.size(m.window)) == m.window)
    judged = judged.select(*kept, F.size(own_words).alias("n_words"), matching.alias(same))
    places = F.transform(same, lambda m: F.sequence(m.start, m.start + F.size(m.window) - 1))
    ids = F.transform(F.flatten(F.transform(same, lambda m: m["items"])), lambda i: i.cast("string"))
    n_hit = F.coalesce(F.size(F.array_distinct(F.flatten(places))), F.lit(0))
    judged = judged.select(
        *kept,
        F.col("n_words").cast("long").alias("n_words"),
        F.when(F.col(same).isNull(), F.lit(0)).otherwise(n_hit).cast("long").alias("n_hit"),
        F.coalesce(F.array_sort(F.array_distinct(ids)), F.array().cast("array<string>")).alias("hit_items"),
    )
    return judged.withColumn("contaminated", F.expr(f"n_hit > 0 and {HIT_SHARE} * n_hit >= n_words"))
