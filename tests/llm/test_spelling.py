"""Spelling variants against a comparison of all words in Python."""

import collections
import itertools
import random
import re
import zlib

import pytest

from zscorer.llm import queries
from zscorer.llm.spelling import CARRIED_LETTERS, near_words, spelling_variants


def one_letter_apart(a, b):
    a, b = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i:] == b[i + 1 :] or len(a) == len(b) and a[i + 1 :] == b[i + 1 :])


def test_near_words_equal_all_pairs(spark):
    rng = random.Random(1)
    words = {"".join(rng.choices("abéz", k=rng.randint(1, 6))) for _ in range(400)}
    long = ["".join(rng.choices("abcdef", k=CARRIED_LETTERS + k)) for k in range(4)]
    words |= {w[:9] + c + w[9 + cut :] for w in long for c in ("", "x", "é") for cut in (0, 1)}
    got = {tuple(r) for r in near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert got == {(a, b) for a, b in itertools.product(words, words) if one_letter_apart(a, b)}


def test_variants_lead_to_the_last_frequent_form(spark):
    rows = [("variant", 2000), ("varant", 100), ("varnt", 10), ("vrnt", 1), ("other", 5), ("othel", 50), ("othed", 50), (None, 9)]
    out = spelling_variants(spark.createDataFrame(rows, "word string, n int")).select("word", "form", "root", "n_near")
    assert {r[0]: tuple(r)[1:] for r in out.collect()} == {
        "variant": (None, "variant", 1), "varant": ("variant", "variant", 2), "varnt": ("varant", "variant", 2),
        "vrnt": ("varnt", "variant", 1), "other": ("othed", "othed", 2), "othel": (None, "othel", 2), "othed": (None, "othed", 2),
    }


@pytest.mark.parametrize("texts", [[], ["Straßenbahn straßenbahn", None, "", "x" * 50_000, "x" * 50_000] + ["Übergröße naïveté; ÜBERGRÖßE repeated"] * 70])
def test_words_of_whole_texts(spark, scratch, texts):
    rows = list(enumerate(texts))
    spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as n", "2 as word").write.parquet(f"{scratch}/documents.parquet")
    counts = collections.Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            place = zlib.crc32(f"{doc_id}:{run}".encode())
            at = place % len(run)
            counts[run if place % 31 else run[:at] + run[at + 1 :]] += 1
    want = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    got = {r["word"]: r for r in queries.spelling_groups(spark, scratch).collect()}
    assert {w: r["n"] for w, r in got.items()} == want
    assert {w: r["n_near"] for w, r in got.items()} == {w: sum(one_letter_apart(w, v) for v in want) for w in want}
