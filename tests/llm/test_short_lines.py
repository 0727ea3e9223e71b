"""Short lines go with the passage they are copied in, and stay where they repeat by chance."""

from corpus_pipeline import without_repeated_lines
from zscorer.llm.line_dedup import drop_repeated_lines


def test_copied_documents_disappear_whole(spark):
    # Made-up texts; 2, 5 and 7 are copies.
    texts = {
        1: "Chapter one\n\nit was a dark and stormy night\nYes.\nThe end",
        2: "Chapter one\n\nit was a dark and stormy night\nYes.\nThe end",
        3: "nobody else has ever written this line\nYes.\nnor has anybody written this other line",
        4: "Yes.",
        5: "yes.",
        6: "red\nblue\ngreen",
        7: "red\nblue\ngreen",
        8: "blue\nred green",
    }
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in texts.items()], "doc_id long, text string, n_chars long")
    out = {r["doc_id"]: (r["text"], r["n_removed"]) for r in drop_repeated_lines(docs).collect()}
    assert out == {i: (t, 0) for i, t in texts.items()} | {2: ("", 4), 5: ("", 1), 7: ("", 3)}, out
    assert {r["doc_id"] for r in without_repeated_lines(spark, docs, "").collect()} == {1, 3, 4, 6, 8}
