"""Packing: the ids come back whole, sequences are gapless and hardly more than the least possible."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from sparkfold.llm.packing import pack, packed_digests, plan, tokenize
from tests.llm.conftest import sentence

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_documents_come_back_from_their_pieces(table, odd_rows):
    texts = ["a  b   c ", " lead", "tab\t end", "x   y", "  z", "a\n\n b\r\n c", "it's 12 345's", "<|endoftext|> in a text", "é" * 3000, "a" + " " * 2_000_000 + "b"]
    rows = odd_rows + [(100 + i, t) for i, t in enumerate(texts)]
    pieces = tokenize(table(rows), PATH).toPandas()
    tokenizer = Tokenizer.from_file(PATH)
    found = defaultdict(list)
    for doc, part in pieces.sort_values(["doc_id", "piece"]).groupby("doc_id"):
        if sum(d == doc for d, _ in rows) == 1:
            ids = np.frombuffer(b"".join(part["tokens"]), "<u4").tolist()
            text = next(t for d, t in rows if d == doc)
            assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], doc
            assert part["start"].tolist() == np.cumsum([0, *part["length"]])[:-1].tolist()
            assert (part["length"][1:] == 2048).all()
            found[doc] = ids
    assert len(found) == len({d for d, _ in rows if d is not None}) - 1
    assert pieces["doc_id"].isna().sum() == 2


def test_sequences_are_gapless_and_full(table):
    draw = random.Random(5)
    rows = [(i, sentence(draw, int(2 ** draw.uniform(0, 11)))) for i in range(400)] + [(500 + i, "same text") for i in range(300)]
    found = packed_digests(table(rows), PATH).toPandas()
    assert not found.duplicated(["doc_id", "piece"]).any()
    for _, part in found.sort_values("offset").groupby("sequence_id"):
        assert part["offset"].tolist() == np.cumsum([0, *part["length"]])[:-1].tolist()
        assert part["length"].sum() <= 2048
    assert found["sequence_id"].nunique() <= np.ceil(found["length"].sum() / 2048 * 1.01) + 1
    one = found[found["doc_id"] == 500].iloc[0]
    ids = Tokenizer.from_file(PATH).encode("same text", add_special_tokens=False).ids
    assert one["ids_crc32"] == zlib.crc32(np.array([*ids, 0], "<u4").tobytes())


def test_plan_places_every_piece_once():
    counts = np.random.default_rng(1).integers(0, 50, 257)
    counts[0] = 0
    places = plan(counts)
    sizes = (places["high"] - places["low"]).groupby(places["length"]).sum()
    assert all(sizes.get(n, 0) == counts[n] for n in range(1, 257))
    sequences = (places["sequence"] + places["high"] - places["low"]).max()
    # no two pieces of more than half a sequence fit together
    assert sequences <= 1.02 * max((counts * np.arange(257)).sum() / 256, counts[129:].sum()) + 1


def test_no_rows(table):
    assert packed_digests(table([]), PATH).count() == 0


def test_other_columns_of_pieces_stay(spark):
    pieces = spark.createDataFrame([(1, 0, 5, "x"), (2, 0, 7, None)], "doc_id long, piece int, length long, note string")
    assert {(r.doc_id, r.note, r.sequence_id) for r in pack(pieces, 12).collect()} == {(1, "x", 0), (2, None, 0)}
