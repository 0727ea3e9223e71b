"""Scores of texts under a word bigram model smoothed by deleted interpolation.

The probability of a word mixes its share after the word before it with its
share in all training text. How far to trust the first depends on how often
the word before was seen: each range of that frequency has a weight of its
own, learned by expectation-maximisation on a part of the training documents
whose counts are left out for this ("deleted"). All training documents then
give the counts that score every text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zscorer.llm.key_totals import bucket_count, bucket_order, from_planes, key_totals, planes, restored, squeezed
from zscorer.llm.tables import written
from zscorer.llm.words import mix, text_buffer, word_hashes

#: One in so many training documents is left out of the counts on which the weights are learned.
DELETED_SHARE = 10
#: Steps of a factor of two in which gains are counted for learning the weights.
_STEPS = 16
_UNSEEN = -(1 << 30)
_END = mix(np.array([0x0E0F], np.uint64))[0]


def _pair_keys(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0xA0761D6478BD642F) + token)


def _context(tokens: np.ndarray, begins: np.ndarray, start: int) -> np.ndarray:
    """The value of the token before each; ``start`` where a text begins."""
    before = np.append(np.array([start], tokens.dtype), tokens[:-1])
    before[begins] = start
    return before


def _frequency_range(count: np.ndarray) -> np.ndarray:
    """0 for a count of 0, else one more than its binary logarithm, rounded down."""
    return np.frexp(count.astype(np.float64))[1]


def _keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words, then word pairs; which of them each token is, and forms with the one before; where texts begin."""
    words, first = word_hashes(*text_buffer(texts))
    tokens = np.insert(words, first[1:], _END)
    bounds = first + np.arange(len(first))
    vocabulary, word = np.unique(tokens, return_inverse=True)
    pairs, pair = np.unique(_pair_keys(_context(tokens, bounds[:-1], _END), tokens), return_inverse=True)
    keys = np.append(vocabulary, pairs)
    # Turned by two bytes, so that they ascend by the six that are sent.
    return keys >> np.uint64(16) | keys << np.uint64(48), word, len(vocabulary) + pair, bounds


def _counted(docs: DataFrame) -> DataFrame:
    """One row per chunk of documents: the corpus counts behind each token, and the gains of its deleted part."""
    buckets = bucket_count(docs, columns=3)

    def describe(chunk):
        keys, word, pair, bounds = _keys(chunk.column("text"))
        learn = chunk.column("learn").to_numpy(zero_copy_only=False)
        deleted = learn & chunk.column("deleted").to_numpy(zero_copy_only=False)
        weights = np.zeros((len(keys), 3), np.uint32)
        for column, part in enumerate((learn, deleted)):
            own = np.repeat(part, np.diff(bounds))
            weights[:, column] = np.bincount(np.append(word[own], pair[own]), minlength=len(keys))
        words = int(pair.min())
        weights[:words, 2] = weights[:words, 0] > 0
        # The texts are smaller than the numbers of their words.
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, chunk.schema) as out:
            out.write_batch(chunk)
        return keys, weights, sink.getvalue().to_pybytes()

    def finish(rest, totals):
        chunk = pa.ipc.open_stream(rest).read_next_batch()
        keys, word, pair, bounds = _keys(chunk.column("text"))
        order = bucket_order(keys, buckets)[0]
        if len(order) != totals.shape[1]:
            raise RuntimeError("a chunk of documents changed between two reads; read them from files")
        counts = np.empty_like(totals)
        counts[:, order] = totals
        begins, lengths = bounds[:-1], np.diff(bounds)
        learn = chunk.column("learn").to_numpy(zero_copy_only=False)
        deleted = learn & chunk.column("deleted").to_numpy(zero_copy_only=False)
        ids = chunk.column("doc_id")
        known_id = ids.is_valid().to_numpy(zero_copy_only=False)
        table = np.stack([ids.fill_null(0).to_numpy(), known_id, learn, lengths]).astype(np.int64)
        of_word, of_pair = counts[0, word], counts[0, pair]
        # Without the deleted part's own counts, for the tokens of that part.
        own = np.repeat(deleted, lengths)
        rest_word = (counts[0] - counts[1])[word]
        rest_context = _context(rest_word, begins, int(rest_word[bounds[1] - 1]))[own]
        rest_pair = (counts[0] - counts[1])[pair][own]
        rest_word = rest_word[own]
        gain = np.full(len(rest_word), _UNSEEN, np.int64)
        seen = rest_pair > 0
        ratio = rest_pair[seen] / rest_context[seen] / (rest_word[seen] + 1.0)
        gain[seen] = np.rint(np.log2(ratio) * _STEPS).astype(np.int64)
        kinds, tally = np.unique(np.stack([_frequency_range(rest_context), gain]), axis=1, return_counts=True)
        gains = [{"seen": int(a), "gain": int(b), "tokens": int(n)} for a, b, n in zip(*kinds, tally)]
        # Each word counts one in all: every chunk that learned it adds its share.
        learned_here = np.unique(word[np.repeat(learn, lengths)])
        shares = float((1 / counts[2, learned_here]).sum())
        yield pa.record_batch(
            [
                pa.array([table.tobytes()], pa.binary()),
                pa.array([squeezed(planes(of_word))], pa.binary()),
                pa.array([squeezed(planes(of_pair))], pa.binary()),
                pa.array([shares], pa.float64()),
                pa.array([int(lengths[learn].sum())], pa.int64()),
                pa.array([int(lengths[learn & ~deleted].sum())], pa.int64()),
                pa.array([gains], pa.list_(pa.struct([("seen", pa.int32()), ("gain", pa.int32()), ("tokens", pa.int64())]))),
            ],
            ["docs", "of_word", "of_pair", "words", "tokens", "kept_tokens", "gains"],
        )

    schema = (
        "docs binary, of_word binary, of_pair binary, words double, tokens long, kept_tokens long, "
        "gains array<struct<seen: int, gain: int, tokens: long>>"
    )
    return key_totals(docs, describe, finish, schema, buckets, columns=3, key_bytes=6, chunk_bytes=8 << 20)


def learn_weights(seen: np.ndarray, gain: np.ndarray, tokens: np.ndarray, turns: int = 100) -> np.ndarray:
    """The weight of the pair estimate for each frequency range, by expectation-maximisation.

    ``gain`` is how many times likelier a token was by its pair than alone
    (0: the pair was never seen), ``tokens`` how many tokens had that gain.
    """
    weights = np.full(66, 0.5)
    total = np.bincount(seen, tokens, 66)
    for _ in range(turns):
        own = weights[seen]
        share = own * gain / (own * gain + 1 - own)
        weights = np.divide(np.bincount(seen, tokens * share, 66), total, out=weights.copy(), where=total > 0)
        weights = np.minimum(weights, 0.999)
    # Ranges without any held-out token take the weight of the next lower one.
    for k in range(1, 66):
        if not total[k]:
            weights[k] = weights[k - 1] if k > 1 else 0.0
    weights[0] = 0.0
    return weights


def language_model_scores(docs: DataFrame, learn: Column, deleted_share: int = DELETED_SHARE) -> DataFrame:
    """The log10 probability of every whole text, by a model of the texts for which ``learn`` is true.

    Columns: doc_id, learned, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (log10 probability by word counts alone, plus one
    each) and score. Words are runs without white space, A-Z counting as a-z;
    each text ends with an end token, also an empty or null one, which has no
    other. ``learn`` being null counts as true. Repeated rows count and are
    returned each; other columns are ignored. The corpus counts cover every
    training text, with no cut of the vocabulary.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        F.coalesce(learn, F.lit(True)).alias("learn"),
        (F.pmod(F.xxhash64(F.lit("deleted"), "doc_id"), F.lit(deleted_share)) == 0).alias("deleted"),
    )
    chunks = written(_counted(rows), "token-counts")
    tokens, kept, words = chunks.agg(F.sum("tokens"), F.sum("kept_tokens"), F.sum("words")).first()
    tokens, kept, words = tokens or 0, kept or 0, round(words or 0)
    gains = chunks.select(F.explode("gains").alias("g")).groupBy("g.seen", "g.gain").agg(F.sum("g.tokens").alias("tokens"))
    table = np.array([tuple(r) for r in gains.collect()], np.int64).reshape(-1, 3)
    gain = np.where(table[:, 1] == _UNSEEN, 0.0, np.exp2(np.maximum(table[:, 1], -4096) / _STEPS) * (kept + words + 1))
    weights = learn_weights(table[:, 0], gain, table[:, 2])

    def score(batches):
        for batch in batches:
            for row in batch.to_pylist():
                doc_id, known_id, learn, lengths = np.frombuffer(row["docs"], np.int64).reshape(4, -1)
                of_word = from_planes(restored(row["of_word"]), np.uint64).astype(np.float64)
                of_pair = from_planes(restored(row["of_pair"]), np.uint64)
                ends = np.cumsum(lengths)
                begins = ends - lengths
                before = _context(of_word, begins, of_word[ends[0] - 1])
                alone = (of_word + 1) / (tokens + words + 1)
                weight = weights[_frequency_range(before)]
                mixed = weight * of_pair / np.maximum(before, 1) + (1 - weight) * alone
                sums = [np.add.reduceat(x, begins) for x in ((of_word > 0).astype(np.int64), np.log10(alone), np.log10(mixed))]
                columns = [
                    pa.array(doc_id, mask=known_id == 0), pa.array(learn > 0), pa.array(lengths),
                    pa.array(sums[0]), pa.array(np.full(len(doc_id), tokens, np.int64)), pa.array(sums[1]), pa.array(sums[2]),
                ]
                names = ["doc_id", "learned", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
                yield pa.record_batch(columns, names)

    schema = (
        "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
    return chunks.select("docs", "of_word", "of_pair").mapInArrow(score, schema)
