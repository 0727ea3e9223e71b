"""From raw documents to training sequences: filter, deduplicate, decontaminate, pack.

Each stage is a function of (spark, docs, folder); ``folder`` holds the other
tables it needs. A stage's result is written before the next one reads it, so
a lost executor never sets the job back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zscorer.llm.decontamination import benchmark_overlap
from zscorer.llm.line_dedup import edited_copies, repeated_lines, without_lines
from zscorer.llm.near_duplicates import near_duplicate_groups
from zscorer.llm.packing import pack
from zscorer.llm.queries import table
from zscorer.llm.tables import written
from zscorer.llm.toxicity import toxicity_scores
from zscorer.operators.joins import broadcast_if_small


def without_toxic_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a person would hardly label toxic; all labels are learned from.

    Null and empty texts stay, and each row is judged by its own text.
    """
    scored = toxicity_scores(docs, table(spark, folder, "labels"), F.lit(True))
    return scored.where("toxicity < 0.5").select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that an earlier one has.

    Those of which nothing is left are dropped, and so are edited copies of a
    whole earlier document: once the unedited lines are gone, the next stage
    could not recognise them. Null and empty texts stay.
    """
    lines = written(repeated_lines(docs), "repeated-lines")
    copies = edited_copies(docs, lines)
    kept = without_lines(docs, lines).where(r"n_removed = 0 or text rlike r'\S'")
    length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    kept = kept.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return kept.join(broadcast_if_small(copies, 16), "doc_id", "left_anti").select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document of the smallest id of each group of near duplicates.

    Of rows that repeat an id and its text one stays. Null and empty texts, and
    rows without an id whose text no other document has, stay.
    """
    copies = near_duplicate_groups(docs).where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(broadcast_if_small(copies, 16), "doc_id", "left_anti").select(*docs.columns)
    repeated = not docs.groupBy("doc_id").count().where("count > 1").isEmpty()
    return kept.dropDuplicates(["doc_id", "text"]) if repeated else kept


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth repeats benchmark items; null and empty texts stay."""
    judged = benchmark_overlap(docs, table(spark, folder, "benchmark"))
    return judged.where("not contaminated").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each remaining document lies in the training sequences."""
    return pack(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line dedup", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_passages),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn, from the table ``documents`` in ``folder`` to packed sequences."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
