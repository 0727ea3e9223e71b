"""Toxicity of texts, learned by weak supervision.

Abusive terms are found by how much more often labelled toxic texts use them:
whole words, and word beginnings, which also catch forms never labelled. They
are dealt to a few lexicons, each a voter; the share of symbols and of
capitals are two more, and the human label, which may be wrong, is another.
A generative model of the votes estimates how right each voter is and how much
voters repeat each other, and so gives every labelled text a probability. On
these a linear classifier over all terms is trained, which scores any text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zscorer.llm.linear import fit_logistic_of_sets, logistic
from zscorer.llm.words import LETTERS, mix, span_hashes, text_buffer, text_chunks, word_spans
from zscorer.operators.joins import broadcast_if_small

#: Bytes of a word's beginnings that are terms of their own, beside the whole word (0).
BEGINNINGS = (0, 4, 5, 6)
#: A term counts if at least this share, and this number, of the toxic texts have it.
LEAST_SHARE, LEAST_TEXTS = 0.002, 3
#: And if it is so many times as frequent in toxic texts as in others.
LEAST_RATIO = 15.0
#: Labelled texts with any term on which the classifier is fitted; the expected number of a uniform sample.
FITTED_TEXTS = 20_000
LEXICONS = 3
_SYMBOLS = np.isin(np.arange(256), list(b"#$%&*@^~!|"))
_CAPITALS = (np.arange(256) >= 65) & (np.arange(256) <= 90)


class TermFinder:
    """Finds which of a set of terms each text has."""

    def __init__(self, terms: np.ndarray | None = None):
        self.terms = terms
        if terms is not None:
            # Most words differ from every term already in these bits.
            self.maybe = np.zeros(1 << 20, bool)
            self.maybe[(terms & np.uint64((1 << 20) - 1)).astype(np.int64)] = True

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Distinct pairs of a text and a term (its number, or its hash if there is no set)."""
        data, bounds = text_buffer(texts)
        starts, ends, first = word_spans(data, bounds, LETTERS)
        owner = np.repeat(np.arange(len(texts)), np.diff(first))
        found = []
        for size in BEGINNINGS:
            long = np.flatnonzero(ends - starts > size) if size else np.arange(len(starts))
            stop = starts[long] + size if size else ends
            terms = mix(span_hashes(data, starts[long], stop) + np.uint64(size))
            own = owner[long]
            if self.terms is not None:
                near = self.maybe[(terms & np.uint64((1 << 20) - 1)).astype(np.int64)]
                terms, own = terms[near], own[near]
                at = np.minimum(np.searchsorted(self.terms, terms), max(len(self.terms) - 1, 0))
                same = self.terms[at] == terms if len(self.terms) else np.zeros(len(terms), bool)
                terms, own = at[same].astype(np.uint64), own[same]
            found.append((own, terms))
        own, terms = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((terms, own))
        own, terms = own[order], terms[order]
        new = np.append(True, (own[1:] != own[:-1]) | (terms[1:] != terms[:-1]))[: len(own)]
        return own[new], terms[new]


def _loud(texts: pa.Array) -> np.ndarray:
    """Two votes for each text: many symbols, many capitals."""
    data, bounds = text_buffer(texts)
    length = np.maximum(np.diff(bounds), 1)
    votes = []
    for table, share in ((_SYMBOLS, 0.05), (_CAPITALS, 0.3)):
        sums = np.append(0, np.cumsum(table[data]))
        votes.append(np.diff(sums[bounds]) / length > share)
    return np.stack(votes, axis=1)


def _term_counts(texts: DataFrame, terms: np.ndarray | None) -> DataFrame:
    """(term, texts): in how many texts each term is."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = TermFinder(terms)
        for chunk in text_chunks(batches):
            found, often = np.unique(find(chunk.column("text"))[1], return_counts=True)
            yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(often)], ["term", "texts"])

    return texts.select("text").mapInArrow(count, "term long, texts long").groupBy("term").agg(F.sum("texts").alias("texts"))


def label_model(votes: np.ndarray, count: np.ndarray, label: int, turns: int = 50) -> np.ndarray:
    """The probability of class 1 for each combination of 0/1 votes, by expectation-maximisation.

    ``count`` texts share each combination; column ``label`` is the voter that
    is right more often than not, from which the classes take their meaning. A
    voter correlated with others within a class weighs less, by one over the
    sum of its correlations, so that voters repeating each other count about once.
    """
    probability = np.where(votes[:, label] > 0, 0.95, 0.05)
    for _ in range(turns):
        odds = np.zeros(len(votes))
        classes = []
        repeats = np.zeros((votes.shape[1], votes.shape[1]))
        for p in (probability, 1 - probability):
            own = count * p
            rate = (own @ votes + 0.5) / (own.sum() + 1)
            off = votes - rate
            covariance = (off * own[:, None]).T @ off / max(own.sum(), 1e-9)
            spread = np.sqrt(rate * (1 - rate))
            repeats += np.abs(covariance / np.outer(spread, spread)) * own.sum() / count.sum()
            classes.append((own.sum() + 0.5, rate))
        np.fill_diagonal(repeats, 1)
        weight = 1 / repeats.sum(axis=1)
        (n1, r1), (n0, r0) = classes
        odds = np.log(n1 / n0) + votes @ (weight * np.log(r1 / r0)) + (1 - votes) @ (weight * np.log((1 - r1) / (1 - r0)))
        new = logistic(odds)
        if np.abs(new - probability).max() < 1e-6:
            break
        probability = new
    return probability


def _fit(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Terms (sorted hashes), their coefficients and the intercept."""
    n_toxic, n_clean = labelled.agg(F.expr("count_if(toxic = 1)"), F.expr("count_if(toxic = 0)")).first()
    none = np.zeros(0, np.uint64), np.zeros(0), float(np.log((n_toxic + 0.5) / (n_toxic + n_clean + 10.0)))
    if not n_toxic:
        return none
    least = max(LEAST_TEXTS, LEAST_SHARE * n_toxic)
    # At most the mean number of terms in a text over LEAST_SHARE can pass, however many texts there are.
    toxic = _term_counts(labelled.where("toxic = 1"), None).where(F.col("texts") >= least).toPandas().sort_values("term")
    terms = np.sort(toxic.term.to_numpy(np.int64).view(np.uint64))
    in_toxic = dict(zip(toxic.term.to_numpy(np.int64).view(np.uint64).tolist(), toxic.texts))
    clean = _term_counts(labelled.where("toxic = 0"), terms).toPandas()
    in_clean = np.zeros(len(terms))
    in_clean[clean.term.to_numpy(np.int64)] = clean.texts
    share = np.array([in_toxic[t] for t in terms.tolist()]) / n_toxic
    telling = share / ((in_clean + 0.5) / (n_clean + 1)) >= LEAST_RATIO
    terms = terms[telling]
    if not len(terms):
        return none
    lexicon = (mix(terms) % np.uint64(LEXICONS)).astype(np.int64)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = TermFinder(terms)
        for chunk in text_chunks(batches):
            own, found = find(chunk.column("text"))
            found = found.astype(np.int64)
            votes = np.zeros((chunk.num_rows, LEXICONS + 3), np.int64)
            votes[own, lexicon[found]] = 1
            votes[:, LEXICONS:-1] = _loud(chunk.column("text"))
            votes[:, -1] = chunk.column("toxic").to_numpy()
            lists = np.split(found.astype(np.int32), np.searchsorted(own, np.arange(1, chunk.num_rows)))
            code = votes @ (1 << np.arange(votes.shape[1]))
            yield pa.record_batch(
                [pa.array(code), pa.array(lists, pa.list_(pa.int32())), chunk.column("deal")], ["votes", "terms", "deal"]
            )

    voted = labelled.select("text", "toxic", "deal").mapInArrow(vote, "votes long, terms array<int>, deal double")
    fitted = voted.withColumn("terms", F.expr(f"if(deal < {FITTED_TEXTS / (n_toxic + n_clean)}, terms, null)"))
    rows = fitted.where("terms is not null").groupBy("votes", "terms").count().toPandas()
    codes, at = np.unique(rows.votes.to_numpy(np.int64), return_inverse=True)
    votes = (codes[:, None] >> np.arange(LEXICONS + 3)) & 1
    count = np.bincount(at, rows["count"].to_numpy(float))
    target = label_model(votes.astype(float), count, LEXICONS + 2)[at]
    weights, base = fit_logistic_of_sets(rows.terms.tolist(), len(terms), target, rows["count"].to_numpy(float))
    return terms, weights, base


def toxicity_scores(docs: DataFrame, labels: DataFrame, learn: Column) -> DataFrame:
    """``docs`` with toxicity, the probability from 0 to 1 that a person would label the text toxic.

    ``labels`` has doc_id and toxic (0 or 1; others are ignored). Only labels
    of rows of ``docs`` for which ``learn`` is true are learned from. Term
    counts cover all of these; the classifier is fitted on a uniform sample of
    about ``FITTED_TEXTS`` of them. Only ``text`` is used for the score.

    Null and empty texts get the score of a text without any abusive term, as
    does every text if no toxic label is known. Repeated rows are scored each.
    """
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    texts = docs.where(learn).select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    deal = (F.pmod(F.xxhash64(F.lit("fit"), "doc_id"), F.lit(1 << 20)) / (1 << 20)).alias("deal")
    terms, weights, base = _fit(texts.join(broadcast_if_small(known, 24), "doc_id").select("text", "toxic", deal))
    schema = docs.drop("toxicity").schema.add("toxicity", "double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = TermFinder(terms)
        for chunk in text_chunks(batches):
            own, found = find(chunk.column("text"))
            total = base + np.bincount(own, weights[found.astype(np.int64)], minlength=chunk.num_rows)
            yield chunk.append_column("toxicity", pa.array(logistic(total)))

    return docs.drop("toxicity").mapInArrow(score, schema)
