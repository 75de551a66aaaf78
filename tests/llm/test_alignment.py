"""Token groups and links against a plain version that compares all pairs of tokens."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sparkfold.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def letters() -> dict[str, int]:
    plain = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xAD)]
    return {**{chr(b): b for b in plain}, **{chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}}


def spans(tokens: list[bytes]) -> list[tuple[int, int]]:
    ends = np.cumsum([len(t) for t in tokens]).tolist()
    return list(zip([0, *ends], ends))


def plain_tokens(text: str | None) -> tuple[list[int], list[int], list[bytes], list[bytes]]:
    a, b, byte = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1]), letters()
    a.encode_special_tokens = True
    code = a.encode(" " + (text or ""), add_special_tokens=False)
    ids = b.encode(text or "")
    first = [bytes(byte[c] for c in t) for t in code.tokens]
    second = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids, map(b.id_to_piece, ids))]
    whole = (" " + (text or "")).encode()
    return (code.ids, ids, first, second) if text and b"".join(first) == b"".join(second) == whole else ([], [], [], [])


def test_same_as_all_pairs_of_tokens(table, odd_rows, monkeypatch):
    rows = [r for r in odd_rows if len(r[1] or "") < 100_000] + [
        (50, "<|endoftext|> <s> </s> <unk> <0x41>"), (51, "a▁b"), (52, "  two  spaces \n\n"), (53, "naïve 日本語テキスト 😀😀 \x00"),
        (54, "internationalisation of tokenizers " * 20), (55, "1234567890 3.14159"), (56, "▁")]
    links, plain = Counter(), []
    for doc, text in rows:
        a, b, first, second = plain_tokens(text)
        sa, sb = spans(first), spans(second)
        pairs = [(a[i], b[j]) for i, (s, e) in enumerate(sa) for j, (t, f) in enumerate(sb) if s < f and t < e]
        links.update(pairs)
        groups, i, j = [], 0, 0
        for end in sorted({e for _, e in sa} & {e for _, e in sb}):
            k, m = sum(e <= end for _, e in sa), sum(e <= end for _, e in sb)
            groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])))
            i, j = k, m
        plain.append((doc, len(a), len(b), len(groups), pairs, ";".join(groups)))
    most = Counter()
    for (_, b), n in links.items():
        most[b] = max(most[b], n)
    expected = [(doc, a, b, g, len(pairs), sum(links[p] == most[p[1]] for p in pairs), sum(links[p] for p in pairs),
                 hashlib.sha256(text.encode()).hexdigest() if text else "") for doc, a, b, g, pairs, text in plain]
    for common in (alignment.COMMON, 50, 1):  # all links are held by tasks, some are, none is
        monkeypatch.setattr(alignment.with_link_counts, "__defaults__", (common,))
        found = alignment.alignment_digests(table(rows), *FILES).collect()
        assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_no_rows(table):
    assert alignment.alignment_digests(table([]), *FILES).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)))
def test_links_are_the_overlapping_pairs(a, b):
    a, b = sorted(a | {61}), sorted(b | {61})
    pairs = [(i, j) for i, (s, e) in enumerate(zip([0, *a], a)) for j, (t, f) in enumerate(zip([0, *b], b)) if s < f and t < e]
    assert list(zip(*(x.tolist() for x in alignment.links_of(np.array(a), np.array(b))))) == pairs
    cut_a, cut_b = alignment.common_ends(np.array(a), np.array(b))
    assert [a[i - 1] for i in cut_a] == [b[i - 1] for i in cut_b] == sorted(set(a) & set(b))
