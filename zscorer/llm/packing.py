"""Packing of documents into training sequences of a fixed number of tokens.

Every text is encoded once. A document longer than a sequence is cut into
full sequences and one rest; the rests are packed online by the
sum-of-squares rule: put the next piece where it leaves the counts of
partly filled sequences, squared and summed over all fill levels, smallest.
The rule only needs the number of open sequences per fill level, and keeps
levels that later pieces can complete. Pieces are dealt to lanes of bounded
size, each packed on its own, so the work spreads and at most a few
sequences per lane stay partly filled.
"""

from __future__ import annotations

import base64
import json
import math
import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zscorer.llm.tables import written
from zscorer.llm.words import EXACT, NOT_SPACE, span_hashes, text_buffer, text_chunks

SEQUENCE_TOKENS = 2048
END_ID = 1
#: Pieces that one lane packs.
LANE_PIECES = 40_000
#: Bytes of text encoded at once; a task's arrays take many times as much.
ENCODED_BYTES = 1 << 20
#: Distinct stretches of text, and ids of them in all, at which a task forgets what it remembers.
REMEMBERED = 1_000_000
REMEMBERED_IDS = 8_000_000
#: How the vocabulary's byte-level BPE cuts a text into words; no token crosses a cut.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class StretchEncoder:
    """Token ids of a buffer of texts, encoding each distinct stretch of text once.

    A stretch begins at white space that follows a character other than white
    space. ``WORD_PATTERN`` always cuts there and looks at nothing before a
    cut, so the ids of a text are those of its stretches in turn. ``added``
    tokens, such as an end-of-text marker, have ids of their own wherever a
    text spells them out; they hold no white space.
    """

    def __init__(self, ranks: bytes, added: dict[str, int]):
        pairs = (line.split() for line in ranks.splitlines() if line)
        vocabulary = {base64.b64decode(token): int(rank) for token, rank in pairs}
        encoding = tiktoken.Encoding(
            "byte-bpe", pat_str=WORD_PATTERN, mergeable_ranks=vocabulary, special_tokens=added
        )
        self.encode = partial(encoding.encode, allowed_special="all")
        self.forget()

    def forget(self) -> None:
        self.hashes, self.starts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def full(self) -> bool:
        return len(self.hashes) > REMEMBERED or len(self.ids) > REMEMBERED_IDS

    def learn(self, hashes: np.ndarray, stretches: Iterable[bytes]) -> None:
        """Remember the ids of new stretches, given in the order of their hashes."""
        new, ends = array("I"), array("q", [0])
        for stretch in stretches:
            new.extend(self.encode(stretch.decode("utf-8", "replace")))
            ends.append(len(new))
        ends = np.array(ends, np.int64)
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.starts = np.insert(self.starts, at, len(self.ids) + ends[:-1])
        self.lengths = np.insert(self.lengths, at, np.diff(ends))
        self.ids = np.append(self.ids, np.array(new, np.uint32))

    def __call__(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in turn, and where each text's begin in them (plus the total)."""
        solid = NOT_SPACE[data]
        before = solid.copy()
        # A two-byte character is no white space if its first byte is C3 or more; of longer ones, none is trusted.
        before[data >= 0x80] = False
        before[1:] |= (data[1:] >= 0x80) & (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
        cut = np.zeros(len(data), bool)
        cut[1:] = ~solid[1:] & before[:-1]
        cut[bounds[:-1][bounds[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        hashes, first, which = np.unique(
            span_hashes(data, starts, ends, EXACT), return_index=True, return_inverse=True
        )
        if self.full():
            self.forget()
        at = np.searchsorted(self.hashes, hashes)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == hashes[known]
        if not known.all():
            new = first[~known]
            text = data.tobytes()
            self.learn(hashes[~known], (text[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist())))
            at = np.searchsorted(self.hashes, hashes)
        at = at[which]
        lengths = self.lengths[at]
        total = np.append(0, np.cumsum(lengths))
        ids = self.ids[np.repeat(self.starts[at] - total[:-1], lengths) + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, bounds)]


def added_tokens(tokenizer_path: str) -> dict[str, int]:
    """The tokens that a vocabulary has beside its ranks, from the JSON file of the same name."""
    with open(os.path.splitext(tokenizer_path)[0] + ".json", encoding="utf-8") as file:
        tokens = json.load(file)["added_tokens"]
    for token in tokens:
        if re.search(r"\s", token["content"]) or any(token[k] for k in ("single_word", "lstrip", "rstrip", "normalized")):
            raise ValueError(f"added token {token['content']!r} is not matched as plain text without white space")
    return {token["content"]: token["id"] for token in tokens}


def token_pieces(docs: DataFrame, tokenizer_path: str, sequence_tokens: int, end_id: int) -> DataFrame:
    """Every document's ids cut at multiples of ``sequence_tokens``: (doc_id, start, length, ids_crc32, doc_tokens)."""
    with open(tokenizer_path, "rb") as file:
        ranks = file.read()
    added = added_tokens(tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = StretchEncoder(ranks, added)
        end = np.array([end_id], "<u4")
        for chunk in text_chunks(batches, size=ENCODED_BYTES):
            rows = []
            all_ids, first = encoder(*text_buffer(chunk.column("text")))
            for doc_id, a, b in zip(chunk.column("doc_id").to_pylist(), first[:-1].tolist(), first[1:].tolist()):
                ids = np.append(all_ids[a:b], end).astype("<u4")
                for start in range(0, len(ids), sequence_tokens):
                    piece = ids[start : start + sequence_tokens]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
            names = ("doc_id", "start", "length", "ids_crc32", "doc_tokens")
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def sum_of_squares_places(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, placed one after another.

    ``open_at[h]`` counts the sequences filled up to ``h``. Moving one from
    ``h`` to ``h + n`` changes the sum of squares by
    ``2 * (open_at[h + n] - open_at[h]) + 2``; a new sequence starts at level
    0, a completed one counts no more. Ties go to the fullest sequence.
    """
    open_at = np.zeros(size + 1, np.int64)
    holders: list[list[int]] = [[] for _ in range(size + 1)]
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    made = 0
    none = np.iinfo(np.int64).max
    for i, n in enumerate(lengths.tolist()):
        last = size - n
        change = 2 * (open_at[n : size + 1] - open_at[: last + 1]) + 2
        change[last] = 1 - 2 * open_at[last] if last else 0
        change[open_at[: last + 1] == 0] = none
        change[0] = 2 * open_at[n] + 1 if last else 0
        level = last - int(np.argmin(change[::-1]))
        if level:
            number = holders[level].pop()
            open_at[level] -= 1
        else:
            number, made = made, made + 1
        if level + n < size:
            holders[level + n].append(number)
            open_at[level + n] += 1
        sequence[i], offset[i] = number, level
    return sequence, offset


def pack(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    lane_pieces: int = LANE_PIECES,
) -> DataFrame:
    """Documents laid out in sequences of at most ``sequence_tokens`` tokens, one row per piece.

    Columns: doc_id; start (the document's tokens before the piece), length,
    ids_crc32 (checksum of the piece's ids as little-endian 32-bit numbers);
    doc_tokens (with the end id that follows each document); sequence_id and
    offset, where the piece lies. Each token lies in one piece, and a
    sequence's pieces follow each other without gaps from offset 0.

    ``tokenizer_path`` is a byte-level BPE vocabulary as ranks, by default
    ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR`` names. The JSON
    file of the same name beside it lists the added tokens, and the ids are
    those of that file. A null or empty text is one piece, the end id.
    Repeated rows are packed each; no other column is used.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = written(token_pieces(docs, tokenizer_path, sequence_tokens, end_id), "token-pieces")
    lanes = max(1, math.ceil(pieces.count() / lane_pieces))

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("mixed", "doc_id", "start")])
        lane = table.column("lane")[0].as_py()
        sequence, offset = sum_of_squares_places(table.column("length").to_numpy(), sequence_tokens)
        table = table.drop_columns(["lane", "mixed"])
        table = table.append_column("sequence_id", pa.array(sequence * lanes + lane))
        return table.append_column("offset", pa.array(offset))

    mixed = F.xxhash64("doc_id", "start")
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    dealt = pieces.withColumns({"mixed": mixed, "lane": F.pmod(mixed, F.lit(lanes))})
    return dealt.groupBy("lane").applyInArrow(place, schema)
