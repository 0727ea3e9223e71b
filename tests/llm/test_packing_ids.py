"""Token ids of packed documents against those of the vocabulary's own tokenizer."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from zscorer.llm import packing
from zscorer.llm.packing import END_ID, StretchEncoder, added_tokens, pack


def test_ids_of_texts_that_spell_out_an_added_token(spark):
    # Made-up texts, with the marker alone, inside words and between white space.
    marker = "<|endoftext|>"
    texts = [marker, f"one{marker}two", f"one  {marker}  two\n\n{marker}\n", f"{marker}{marker} <|endoftext |>", "none"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = {}
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, END_ID]
        want[i] = (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
    pieces = pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {p["doc_id"]: (p["doc_tokens"], p["ids_crc32"]) for p in pieces} == want


def test_what_an_encoder_remembers_is_bounded_by_its_ids(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_IDS", 5_000)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    with open(ranks, "rb") as file:
        encoder = StretchEncoder(file.read(), added_tokens(ranks))
    for turn in range(12):
        # Made-up texts: long runs of digits without white space, and a few words that come back.
        text = "the same words " + "-".join(str(n * n + turn) for n in range(500))
        ids, _ = encoder(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert len(encoder.ids) <= 5_000 + len(ids)
