"""Clashing column names, repeated ids, texts without letters and rich vocabularies, in made-up tables."""

import random

import numpy as np
from pyspark.sql import functions as F

from zscorer.llm.decontamination import benchmark_overlap
from zscorer.llm.language_id import detect_language
from zscorer.llm.line_dedup import drop_repeated_lines, edited_copies, repeated_lines
from zscorer.llm.linear import fit_logistic, fit_logistic_of_sets
from zscorer.llm.toxicity import toxicity_scores

LINE = "seven words are in this long line"


def test_columns_of_any_name_are_kept(spark):
    df = spark.createDataFrame([(1, LINE), (2, LINE + "\nother")], "doc_id long, text string")
    for name in ("work", "joined", "same", "maybe", "gone", "version", "words", "window", "items"):
        df = df.withColumn(name, F.lit(name))
    items = spark.createDataFrame([(7, LINE)], "item_id long, text string")
    lines = drop_repeated_lines(df).orderBy("doc_id").collect()
    assert [r["text"] for r in lines] == [LINE, "other"] and all(r["work"] == "work" for r in lines)
    hits = benchmark_overlap(df, items).collect()
    assert [r["n_hit"] for r in hits] == [7, 7] and all(r["same"] == "same" and r["joined"] == "joined" for r in hits)


def test_texts_that_share_an_id_each_lose_their_own_lines(spark):
    texts = ["a line that nobody else has here\n" + LINE, LINE, "something new is said in this one\nand a second time it is new", None]
    df = spark.createDataFrame([(0, LINE)] + [(5, t) for t in texts], "doc_id long, text string")
    got = {r["text"] for r in drop_repeated_lines(df).where("doc_id = 5").collect()}
    assert got == {"a line that nobody else has here", "", texts[2], None}


def test_documents_edited_in_many_places_are_copies(spark):
    rng = random.Random(3)
    lines = [[rng.choice("abcdefgh") * rng.randint(1, 6) for _ in range(60)] for _ in range(6)]
    edited = [line[:] for line in lines]
    for line in edited[1:4]:
        line[10], line[40] = "new", "newer"
    quoting = lines[:1] + [[rng.choice("ijklmnop") * rng.randint(1, 6) for _ in range(60)] for _ in range(5)]
    rows = [(i, "\n".join(map(" ".join, text))) for i, text in enumerate((lines, edited, quoting))]
    df = spark.createDataFrame([*rows, (9, None), (10, "")], "doc_id long, text string")
    assert [r["doc_id"] for r in edited_copies(df, repeated_lines(df)).collect()] == [1]


def test_texts_without_a_letter_have_no_language(spark):
    texts = ["the cat sat on the mat", "el gato se sienta en la alfombra", "“…” — 😀", "١٢٣", "，。！", "€ 100", "é"]
    df = spark.createDataFrame([(i, t, "es" if i == 1 else "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    got = {r["doc_id"]: r["lang_pred"] for r in detect_language(df, F.col("doc_id") < 2).collect()}
    assert {i for i, lang in got.items() if lang == "und"} == {2, 3, 4, 5}


def test_rare_terms_of_a_rich_vocabulary_count(spark):
    rng = random.Random(8)
    letters = "bcdfghklmnprstvz"
    # Each word is a term, and so are its beginnings: over 2,000 terms in all.
    bad = ["q" + "".join(rng.choice(letters) for _ in range(6)) for _ in range(900)]
    plain = ["".join(rng.choice("aeiou" + letters) for _ in range(5)) for _ in range(200)]
    rare = bad[:100]
    dealt = bad * 18 + bad[100:] * 6
    rng.shuffle(dealt)
    # Half of the toxic texts have one of the words, half have five.
    single = len(dealt) // 6
    groups = [[word] for word in dealt[:single]] + [dealt[i : i + 5] for i in range(single, len(dealt), 5)]
    rows = [(i, " ".join(rng.choices(plain, k=8) + group), 1) for i, group in enumerate(groups)]
    rows += [(20_000 + i, " ".join(rng.choices(plain, k=15)), 0) for i in range(9_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    new = spark.createDataFrame([(30_000 + i, " ".join([*rng.choices(plain, k=8), word])) for i, word in enumerate(rare)], "doc_id long, text string")
    scored = toxicity_scores(df.select("doc_id", "text").union(new), df.select("doc_id", "toxic"), F.lit(True))
    found = scored.where("doc_id >= 30000 and toxicity > 0.5").count()
    assert found > 0.9 * len(rare)
    assert scored.where("doc_id between 20000 and 29999 and toxicity > 0.5").count() < 30


def test_both_fits_agree():
    rng = np.random.default_rng(1)
    dense = rng.random((300, 12)) < 0.3
    target = (rng.random(300) < 0.2 + 0.5 * dense[:, 0]).astype(float)
    one, other = fit_logistic(dense, target, np.ones(300)), fit_logistic_of_sets([np.flatnonzero(r) for r in dense], 12, target, np.ones(300))
    assert np.allclose(one[0], other[0], atol=1e-3) and abs(one[1] - other[1]) < 1e-3
