"""Match the tokens that two tokenizers make of the same texts."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sparkfold.llm.packing import Encoder
from sparkfold.llm.text import slices
from sparkfold.session import scratch_path
from sparkfold.sources import read_table

#: Links that make up at least one in so many of all are common: there can be no
#: more of them than that, so tasks can hold them.  The others are joined.
COMMON = 1 << 20


@dataclass
class Vocabulary:
    """A tokenizer of whole texts, and the bytes that each of its ids stands for."""

    encode: Callable[[list[str]], list[np.ndarray]]
    tokens: list[bytes]


def byte_level(path: str) -> Vocabulary:
    """A byte-level BPE file of the tokenizers library; special tokens in a text are ordinary text."""
    encoder = Encoder(path)
    encoder.tokenizer.encode_special_tokens = True

    def one(text: str) -> np.ndarray:
        try:
            return encoder.fast.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            return np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    tokens = [encoder.fast.decode_single_token_bytes(i) for i in range(encoder.tokenizer.get_vocab_size())]
    return Vocabulary(lambda texts: [one(text) for text in texts], tokens)


def piece_level(path: str) -> Vocabulary:
    """A SentencePiece model; it takes the space before the text for granted."""
    model = SentencePieceProcessor(model_file=path)
    pieces = model.id_to_piece(list(range(model.get_piece_size())))
    tokens = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    return Vocabulary(lambda texts: [np.array(ids, np.uint32) for ids in model.encode([t[1:] for t in texts], num_threads=1)], tokens)


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[list[int], list[int]]:
    """After how many tokens of either side both sides have read the same bytes.

    ``a`` and ``b`` are the byte offsets at which the tokens end.
    """
    at_a, at_b = dict(zip(a.tolist(), range(1, len(a) + 1))), dict(zip(b.tolist(), range(1, len(b) + 1)))
    ends = sorted(at_a.keys() & at_b.keys())
    return list(map(at_a.__getitem__, ends)), list(map(at_b.__getitem__, ends))


def links_of(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of all tokens of both sides that overlap, in the order of the text.

    Between one end, of either side, and the next lies one token of each side,
    and two tokens share no more than one such stretch.
    """
    ends = np.sort(np.concatenate([a, b]), kind="stable")
    ends = ends[np.diff(ends, append=-1) != 0]
    return np.searchsorted(a, ends), np.searchsorted(b, ends)


_DIGITS = np.frombuffer("".join(f"{i:>6}" for i in range(100_000)).encode(), np.uint8).reshape(-1, 6)


def group_text(a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Groups of ids as text, ``a1,a2|b1;a3|b2,b3;`` and so on, and where each group's text ends.

    Group g has the ids of ``a`` from ``cut_a[g - 1]`` up to ``cut_a[g]``, and likewise of ``b``.
    """
    n_a, n_b = np.diff(cut_a, prepend=0), np.diff(cut_b, prepend=0)
    place_a = np.arange(len(a)) + np.repeat(cut_b - n_b, n_a)
    place_b = np.arange(len(b)) + np.repeat(cut_a, n_b)
    out = np.empty((len(a) + len(b), 7), np.uint8)
    out[place_a, :6], out[place_b, :6] = _DIGITS[a], _DIGITS[b]
    out[:, 6] = ord(",")
    out[place_a[cut_a - 1], 6] = ord("|")
    out[place_b[cut_b - 1], 6] = ord(";")
    used = out != 0x20
    size = np.cumsum(used.sum(axis=1))
    return out[used], size[cut_a + cut_b - 1]


def _align(byte_bpe: str, piece_bpe: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = [byte_level(byte_bpe), piece_level(piece_bpe)]
        lengths = [np.array([len(t) for t in side.tokens]) for side in sides]
        for batch in slices(batches):
            texts = [" " + (text or "") for text in batch["text"].to_pylist()]
            ids = [side.encode(texts) for side in sides]
            whole = [text.encode() for text in texts]
            same = [len(w) > 1 and all(b"".join(map(side.tokens.__getitem__, x[i].tolist())) == w for side, x in zip(sides, ids))
                    for i, w in enumerate(whole)]
            none = np.zeros(0, np.uint32)
            (a, b), (n_a, n_b) = zip(*((x, np.array([len(i) for i in x])) for x in ([i if ok else none for i, ok in zip(side, same)] for side in ids)))
            a, b = np.concatenate(a), np.concatenate(b)
            # ends count through all texts of the slice, so that links and groups are cut for all at once
            ends = [np.cumsum(length[x]) for length, x in zip(lengths, (a, b))]
            first_a, first_b = np.append(0, np.cumsum(n_a)), np.append(0, np.cumsum(n_b))
            cuts = [common_ends(ends[0][i:j], ends[1][k:m]) for i, j, k, m in zip(first_a[:-1], first_a[1:], first_b[:-1], first_b[1:])]
            n_groups = np.array([len(x) for x, _ in cuts])
            cut_a = np.concatenate([np.array(x, np.int64) for x, _ in cuts]) + np.repeat(first_a[:-1], n_groups)
            cut_b = np.concatenate([np.array(x, np.int64) for _, x in cuts]) + np.repeat(first_b[:-1], n_groups)
            data, until = group_text(a, b, cut_a, cut_b)
            bounds = np.append(0, until)[np.append(0, np.cumsum(n_groups))]
            link_a, link_b = links_of(*ends)
            n_links = n_a + n_b - n_groups
            links = a[link_a].astype(np.int64) * len(sides[1].tokens) + b[link_b]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_a), pa.array(n_b), pa.array(n_groups), pa.array(n_links),
                 pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]),
                 pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_links)).astype(np.int32)), pa.array(links))],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])
    return run


def align(docs: DataFrame, byte_bpe: str, piece_bpe: str) -> DataFrame:
    """Groups of tokens of a byte-level BPE (side a) and a SentencePiece model (side b) that cover the same bytes.

    Both read a space and the text.  Wherever a token of either side ends at the
    same byte, a group ends.  Returns doc_id; n_a and n_b, the tokens; n_groups;
    n_links, the pairs of tokens that overlap; ``groups``, the ids as text: those
    of a group as ``a1,a2|b1``, each group closed by ``;``; and ``links``, for
    each overlapping pair the id of a times the size of b's vocabulary plus the
    id of b.

    A text has no tokens and no groups if it is null or empty, or if either
    side's tokens don't give back its bytes.  Repeated rows stay repeated; other
    columns are not read.  The files must be on every machine.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _align(byte_bpe, piece_bpe), "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links array<long>")


def count_links(rows: DataFrame, size_b: int) -> DataFrame:
    """(link, n, best) of each different link in the lists ``rows.links``: how often it stands there in all rows, and
    whether no other link of the same token of b, of which there are ``size_b``, stands there more often."""
    counts = rows.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n"))
    path = scratch_path(rows.sparkSession, "links")
    counts.write.parquet(path)
    counts = rows.sparkSession.read.schema("link long, n long").parquet(path).withColumn("b", F.col("link") % size_b)
    most = counts.groupBy("b").agg(F.max("n").alias("most"))  # one row for each token of b at most
    return counts.join(F.broadcast(most), "b").select("link", "n", (F.col("n") == F.col("most")).alias("best"))


def with_link_counts(rows: DataFrame, size_b: int, common: int = COMMON) -> DataFrame:
    """Replace ``links`` by n_best, how many of a row's links are their b token's most frequent one, and count_sum,
    the sum of the links' counts in all rows.

    ``rows`` is read several times, so it should be a written table; ``row``
    tells its rows apart.  Links that make up at least one in ``common`` of all
    are looked up where the lists are; only the others are dealt out by link.
    That changes no result.
    """
    counts = count_links(rows, size_b)
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    often = F.col("n") * common >= total
    links = rows.select("row", F.explode("links").alias("link"))
    near = links.join(F.broadcast(counts.where(often)), "link")
    far = links.join(F.broadcast(counts.where(often).select("link")), "link", "left_anti").join(counts.where(~often), "link")
    sums = [part.groupBy("row").agg(F.count_if("best").alias("n_best"), F.sum("n").alias("count_sum")) for part in (near, far)]
    sums = sums[0].unionByName(sums[1]).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    found = rows.drop("links").join(sums, "row", "left").drop("row")
    return found.fillna(0, ["n_best", "count_sum"])


def alignment_digests(docs: DataFrame, byte_bpe: str, piece_bpe: str) -> DataFrame:
    """Numbers of tokens, groups and links of every document, how common its links are, and a checksum of its groups."""
    groups = F.expr("if(groups = '', '', sha2(left(groups, length(groups) - 1), 256))")
    path = scratch_path(docs.sparkSession, "alignment")
    aligned = align(docs, byte_bpe, piece_bpe).withColumn("groups_sha256", groups).drop("groups").withColumn("row", F.monotonically_increasing_id())
    aligned.write.option("compression", "zstd").parquet(path)
    rows = docs.sparkSession.read.schema(aligned.schema).parquet(path)
    size_b = SentencePieceProcessor(model_file=piece_bpe).get_piece_size()
    return with_link_counts(rows, size_b).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_alignment(spark: SparkSession, base: str) -> DataFrame:
    """Alignment of all documents by the two vocabularies in TOKENIZER_DIR."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment_digests(read_table(spark, base, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
