"""Groups of spelling variants: words one letter apart, and the frequent form each is probably meant to be.

Letters are mapped to a few symbols. Two words that differ by one inserted,
deleted or replaced letter then differ by at most one symbol, so it is enough
to join each reduced word's neighbourhood (all strings one edit away over the
few symbols, and itself) with the reduced vocabulary, and to compare the few
words that meet letter by letter. The neighbourhood of a word of n letters has
about n times the number of symbols members, not n times the alphabet.

Of two neighbours one finds the other: the longer one by leaving out a symbol,
and of equally long ones that whose symbol is the smaller, by raising it.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zscorer.llm.tables import written
from zscorer.llm.words import CHUNK_ROWS, mix, powers, text_chunks

#: Runs of ASCII letters and of those from À to ÿ.
LETTER = r"[A-Za-zÀ-ÿ]"
#: Symbols that stand for all letters.
SYMBOLS = 8
#: Letters up to which a word travels with each of its neighbours; longer ones are looked up once two have met.
CARRIED_LETTERS = 40
#: A neighbour so many times as frequent is taken for the right form.
RATIO = 10
_CHUNK_BYTES = 1 << 18
_BASE = 0x9FB21C651E98DF25


def letter_runs(text: Column | str, least: int) -> Column:
    """The maximal runs of at least ``least`` letters of a text, A-Z as a-z, in order."""
    runs = F.regexp_extract_all(text, F.lit(f"({LETTER}{{{least},}})"), F.lit(1))
    return F.transform(runs, lambda r: F.translate(r, string.ascii_uppercase, string.ascii_lowercase))


def reduced_neighbours(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words' reduced forms, then of their neighbours, and whose each is.

    Neighbours are those that a word finds (see above), each once.
    """
    letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    size = pc.utf8_length(words).to_numpy().astype(np.int64)
    ends = np.cumsum(size)
    begins = ends - size
    owner = np.repeat(np.arange(len(size)), size)
    symbol = (letters % SYMBOLS).astype(np.uint64)
    place = np.arange(len(letters)) - begins[owner]
    up = powers(_BASE, int(size.max(initial=0)) + 1)
    terms = (symbol + np.uint64(1)) * up[place]
    sums = np.append(np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64))
    whole = sums[ends] - sums[begins]
    # Leaving out a symbol moves those after it one place down; of equal symbols in a row one stands for all.
    after = sums[ends[owner]] - sums[1:]
    without = whole[owner] - terms - after + after * np.uint64(pow(_BASE, -1, 2**64))
    new = np.append(True, symbol[1:] != symbol[:-1])[: len(symbol)] | (place == 0)
    hashes, owners = [whole, without[new]], [np.arange(len(size)), owner[new]]
    for step in range(1, SYMBOLS):
        raised = symbol + np.uint64(step) < SYMBOLS
        hashes.append(whole[owner[raised]] + np.uint64(step) * up[place[raised]])
        owners.append(owner[raised])
    return mix(np.concatenate(hashes)), np.concatenate(owners)


def _meetings(words: DataFrame) -> DataFrame:
    """Pairs (a, b) of ``name`` for words (name, word) of which one's reduced form is, or neighbours, the other's."""
    kind = words.schema["name"].dataType.simpleString()

    def forms(neighbours: bool) -> DataFrame:
        def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in text_chunks(batches, "word", _CHUNK_BYTES):
                hashes, owner = reduced_neighbours(part.column("word"))
                if not neighbours:
                    hashes, owner = hashes[: part.num_rows], owner[: part.num_rows]
                for i in range(0, len(hashes), CHUNK_ROWS):
                    names = part.column("name").take(pa.array(owner[i : i + CHUNK_ROWS]))
                    yield pa.record_batch([pa.array(hashes[i : i + CHUNK_ROWS].view(np.int64)), names], ["form", "name"])

        return words.mapInArrow(expand, f"form long, name {kind}")

    met = forms(True).withColumnRenamed("name", "a").join(forms(False).withColumnRenamed("name", "b"), "form")
    return met.where("a <> b").select("a", "b")


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (a, b) of distinct words that differ by one inserted, deleted or replaced letter, each in both orders."""
    size = F.length("word")
    short = _meetings(words.where(size <= CARRIED_LETTERS + 1).select(F.col("word").alias("name"), "word"))
    named = words.where(size > CARRIED_LETTERS).select(F.xxhash64("word").alias("name"), "word")
    long = _meetings(named).join(named.select(F.col("name").alias("a"), F.col("word").alias("of_a")), "a")
    long = long.join(named.select(F.col("name").alias("b"), F.col("word").alias("of_b")), "b").select("of_a", "of_b")
    met = short.union(long.where(F.greatest(F.length("of_a"), F.length("of_b")) > CARRIED_LETTERS + 1))
    near = met.where(F.levenshtein("a", "b", 1) == 1)
    both = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    # Words with equal reduced forms meet from both sides.
    return near.select(F.inline(both)).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for links (word, form): the last word reached. Links lead to ever more frequent words, so they end."""
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = written(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "word-roots")
        if longer.where("next is not null").isEmpty():
            return longer.select("word", "root")
        reached = longer.drop("next")


def spelling_variants(counts: DataFrame) -> DataFrame:
    """For each word the frequent word that it probably is a misspelling of.

    ``counts`` has each word once, with n, its number of occurrences. Returns
    word, n, n_near (words one letter apart), form (the most frequent of them,
    if it is ``RATIO`` times as frequent as the word, else null; ties go to the
    first in code-point order), form_n and root (the last word on the way from
    form to form; the word itself if it has none). Null words are left out;
    other columns are ignored.
    """
    words = written(counts.where("word is not null").select("word", F.col("n").cast("long").alias("n")), "words")
    near = near_words(words.select("word")).withColumnRenamed("a", "word")
    near = near.join(words.select(F.col("word").alias("b"), F.col("n").alias("b_n")), "b")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("b_n"), "b")).alias("best"))
    form_n = -F.col("best.col1")
    chosen = form_n >= RATIO * F.col("n")
    found = written(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(chosen, F.col("best.b")).alias("form"), F.when(chosen, form_n).alias("form_n"),
    ), "word-forms")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
