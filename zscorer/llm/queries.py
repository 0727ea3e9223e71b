"""Each corpus operator applied to its whole table, with the settings used in production.

Every function takes a session and the folder holding the tables. Rows held
out for judging a model are chosen by a checksum of their id.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zscorer.llm import (
    decontamination,
    graph_search,
    language_id,
    language_model,
    line_dedup,
    merkle,
    near_duplicates,
    packing,
    quality,
    secrets,
    spelling,
    toxicity,
    vector_search,
)
from zscorer.operators.joins import broadcast_if_small


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_remainder(divisor: int) -> Column:
    """The checksum of doc_id, as text, modulo ``divisor``; -1 for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor, F.lit(-1))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors of highest inner product for one vector in 20."""
    return vector_search.top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of each document under a language model of six in seven of them."""
    scores = language_model.language_model_scores(table(spark, folder, "documents"), id_remainder(7) != 2)
    return scores.select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, without the lines that repeat an earlier one."""
    return line_dedup.drop_repeated_lines(table(spark, folder, "documents"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates each document belongs to."""
    return near_duplicates.near_duplicate_groups(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack(table(spark, folder, "documents"))


def secret_places(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets each document has, and where, without showing them."""
    found = secrets.find_secrets(table(spark, folder, "documents"))

    def listed(of: Column) -> Column:
        return F.array_join(F.transform(of, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"] == kind)

    known = F.filter("secrets", lambda s: s["kind"] != "random")
    counts = [F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items."""
    judged = decontamination.benchmark_overlap(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    items = F.col("hit_items")
    return judged.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), "contaminated",
    )


def toxicity_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, learned from four in five of the labelled ones."""
    docs, labels = (table(spark, folder, name) for name in ("documents", "labels"))
    scored = toxicity.toxicity_scores(docs.select("doc_id", "text"), labels, id_remainder(5) != 0)
    score = F.col("toxicity")
    return scored.select(
        "doc_id", (id_remainder(5) == 0).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three in four of them."""
    found = language_id.detect_language(table(spark, folder, "documents"), id_remainder(4) != 2)
    return found.select(
        "doc_id", (id_remainder(4) == 2).alias("held_out"), "lang_pred", F.col("similarity").alias("score"), "rejected"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document is, by its text and its site, learned from four in five of the labelled ones.

    A document's site is the host of the web page with its id and the first
    step of that page's path; documents without a page have their source as host.
    """
    docs, pages, labels = (table(spark, folder, name) for name in ("documents", "pages", "labels"))
    url = F.col("url")
    sites = pages.groupBy(F.col("page_id").alias("doc_id")).agg(F.min("url").alias("url")).select(
        "doc_id", F.regexp_extract(url, r"^\w+://([^/?#]+)", 1).alias("page_host"),
        F.regexp_extract(url, r"^\w+://[^/?#]+(/[^/?#]*)", 1).alias("path"),
    )
    placed = docs.select("doc_id", "text", "source").join(broadcast_if_small(sites, 64, ["page_host", "path"]), "doc_id", "left")
    host = F.coalesce("page_host", "source").alias("host")
    scores = quality.quality_scores(placed.select("doc_id", "text", host, "path"), labels, id_remainder(5) != 0)
    return scores.select(
        "doc_id", (id_remainder(5) == 0).alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= 0.5).cast("int").alias("predicted"), "text_quality", "site_quality",
    )


def row_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's hash and proof under the corpus's root, and whether the copy at hand still fits.

    One copy in five, chosen by a checksum of the id, has its text in lower
    case: the manifest must find just those that this changed.
    """
    docs = table(spark, folder, "documents")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    altered = F.when(id_remainder(5) == 0, merkle.record_hash(*[F.col(c) for c in columns[:-1]], lower))
    proofs = merkle.row_proofs(docs, merkle.record_hash(*[F.col(c) for c in columns]), "source", "doc_id", altered=altered)
    siblings = F.flatten(F.transform("siblings", lambda s: F.array(s["before"], s["after"])))
    folded = merkle.root_from(F.coalesce("altered", "leaf"), F.col("siblings"))
    out = proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"), folded.alias("folded_root"))
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))


def spelling_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The words of the corpus with the frequent form that each is a variant of.

    One occurrence in 31, chosen by a checksum, loses a letter, so that there
    are variants whose right form is known. Words have 7 letters and occur twice at least.
    """
    least = 7
    runs = table(spark, folder, "documents").select("doc_id", F.explode(spelling.letter_runs("text", least)).alias("run"))
    place = F.crc32(F.concat_ws(":", F.col("doc_id").cast("string"), "run").cast("binary"))
    at = (place % F.length("run")).cast("int")
    short = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))
    word = F.when(place % 31 == 0, short).otherwise(F.col("run"))
    counts = runs.groupBy(word.alias("word")).agg(F.count(F.lit(1)).alias("n"))
    return spelling.spelling_variants(counts.where((F.col("n") >= 2) & (F.length("word") >= least)))


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """About the 20 vectors of highest inner product for one vector in 20, found by way of an index."""
    return graph_search.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
