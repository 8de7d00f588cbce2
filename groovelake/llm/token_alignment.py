"""Alignment of two tokenizers' tokens over the bytes of the same texts.

Tokenizer A splits bytes (byte-level BPE), tokenizer B splits pieces
(SentencePiece). Tokens are linked where their byte ranges overlap. Equal texts
are brought together by a shuffle of the full text and aligned once; their
links count as often as the text occurs.

Links lie between neighbouring token ends: every stretch between two ends of
either side belongs to one token of A and one of B, and each linked pair of
tokens has exactly one such stretch. A whole chunk of texts is therefore
aligned by merging two sorted arrays of ends.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from groovelake.session import materialize

# Texts are aligned together up to about this many bytes.
CHUNK_BYTES = 2 << 20
# How byte-level BPE files of this kind split texts before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Texts in which both libraries see the same letters, numbers and spaces. Newer
# letters can be unknown to one of them; those texts go through the tokenizer file itself.
_COMMON = re.compile("[\x00-\x1b\x20-\x84\x86-ȳΆ-ώЀ-ҁҊ-ԧ‐-‧€ぁ-ゖァ-ヺ一-龥]*")
_SPACE = "▁"
_MEASURES = ("n_a", "n_b", "n_groups", "n_links")
_CHUNK = ("chunk long, a array<int>, b array<int>, weight array<long>, keys array<string>, "
          + ", ".join(f"{m} array<int>" for m in _MEASURES) + ", groups_sha256 array<string>, links binary")


class ByteTokens:
    """Byte-level BPE with a tokenizer file."""

    def __init__(self, path: str):
        self._whole = Tokenizer.from_file(path)
        self._whole.encode_special_tokens = True
        vocabulary = self._whole.get_vocab(with_added_tokens=False)
        special = {t.content for t in self._whole.get_added_tokens_decoder().values()}
        # Printable bytes stand for themselves, the others for the letters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
        self.bytes = [b""] * (1 + max(vocabulary.values()))
        for token, i in vocabulary.items():
            self.bytes[i] = token.encode() if token in special else bytes(map(letters.__getitem__, token))
        ranks = {self.bytes[i]: i for token, i in vocabulary.items() if token not in special}
        self._fast = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self._fast.encode_to_numpy(t, disallowed_special=()) if _COMMON.fullmatch(t)
                else np.array(self._whole.encode(t, add_special_tokens=False).ids, np.uint32) for t in texts]


class PieceTokens:
    """SentencePiece with a model file; the model adds the leading space."""

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self.bytes = [bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else p.replace(_SPACE, " ").encode() for i, p in enumerate(pieces)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.uint32) for ids in self._model.encode(texts, num_threads=1)]


class Aligner:
    """Aligns chunks of texts with both tokenizers."""

    def __init__(self, byte_path: str, piece_path: str):
        self._sides = ByteTokens(byte_path), PieceTokens(piece_path)
        self._sizes = [np.array([len(b) for b in s.bytes]) for s in self._sides]
        n = self._span = max(len(s.bytes) for s in self._sides)
        # An id with what follows it: next token, other side, next group.
        self._parts = [f"{i}{mark}" for mark in ",|;" for i in range(n)]

    def align(self, texts: list[str]) -> dict[str, np.ndarray | list[str]]:
        """Measures per text, and all links: ids a and b, ordered by text."""
        whole = [f" {t}" for t in texts]
        found = [side.encode(t) for side, t in zip(self._sides, (whole, texts))]
        for k, text in enumerate(whole):
            raw = text.encode()
            if any(b"".join(map(side.bytes.__getitem__, ids[k].tolist())) != raw for side, ids in zip(self._sides, found)):
                for ids in found:
                    ids[k] = ids[k][:0]
        counts = [np.array([len(i) for i in ids], np.int64) for ids in found]
        a, b = (np.concatenate([np.zeros(0, np.uint32), *ids]).astype(np.int64) for ids in found)
        ends_a, ends_b = np.cumsum(self._sizes[0][a]), np.cumsum(self._sizes[1][b])
        ends = np.union1d(ends_a, ends_b)
        of_a, of_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        common = np.intersect1d(ends_a, ends_b, assume_unique=True)
        last_a, last_b = np.searchsorted(ends_a, common), np.searchsorted(ends_b, common)
        stops = [np.cumsum(c) for c in counts]
        bounds = np.concatenate([[0], ends_a])[stops[0]]
        groups, links = np.searchsorted(common, bounds, side="right"), np.searchsorted(ends, bounds, side="right")
        # Both sides' ids in the order in which the groups are written.
        out = np.empty(len(a) + len(b), np.int64)
        mark_a, mark_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        mark_a[last_a], mark_b[last_b] = 1, 2
        width_a, width_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        out[np.arange(len(a)) + np.repeat(np.cumsum(width_b) - width_b, width_a)] = a + mark_a * self._span
        out[np.arange(len(b)) + np.repeat(np.cumsum(width_a), width_b)] = b + mark_b * self._span
        written = list(map(self._parts.__getitem__, out.tolist()))
        cuts = [0, *(stops[0] + stops[1]).tolist()]
        digests = [sha256("".join(written[i:j])[:-1].encode()).hexdigest() if j > i else "" for i, j in zip(cuts, cuts[1:])]
        return {"n_a": counts[0], "n_b": counts[1], "n_groups": np.diff(groups, prepend=0), "n_links": np.diff(links, prepend=0),
                "groups_sha256": digests, "a": a[of_a], "b": b[of_b]}


@cache
def _aligner(byte_path: str, piece_path: str) -> Aligner:
    return Aligner(byte_path, piece_path)


def _chunks(byte_path: str, piece_path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per chunk of texts: its distinct id pairs with their weights,
        its texts' measures, and each link as the number of its pair."""
        chunk = TaskContext.get().partitionId() << 32
        align = _aligner(byte_path, piece_path).align
        for batch in batches:
            texts, at = batch.column("text").to_pylist(), 0
            sizes = np.cumsum([0, *map(len, texts)])
            while at < len(texts):
                end = max(at + 1, int(np.searchsorted(sizes, sizes[at] + CHUNK_BYTES)) - 1)
                found = align(texts[at:end])
                pairs, link = np.unique(found.pop("a") << 32 | found.pop("b"), return_inverse=True)
                copies = np.repeat(batch.column("copies").to_numpy()[at:end], found["n_links"])
                weight = np.bincount(link, copies, len(pairs)).astype(np.int64)
                row = {"chunk": chunk, "a": pairs >> 32, "b": pairs & 0xFFFFFFFF, "weight": weight,
                       "keys": batch.column("key").slice(at, end - at).to_pylist(), **found,
                       "links": zlib.compress(link.astype("<u4").tobytes(), 1)}
                yield pa.RecordBatch.from_arrays([_cell(row[n], kind) for n, kind in _fields(_CHUNK)], names=[n for n, _ in _fields(_CHUNK)])
                chunk, at = chunk + 1, end

    return run


_KINDS = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}


def _fields(schema: str) -> list[tuple[str, str]]:
    return [tuple(f.split()) for f in schema.split(", ")]


def _cell(value, kind: str) -> pa.Array:
    """A column with one row."""
    if not kind.startswith("array"):
        return pa.array([value], _KINDS[kind])
    items = pa.array(value, _KINDS[kind[6:-1]])
    return pa.ListArray.from_arrays(pa.array([0, len(items)], pa.int32()), items)


def _measured(chunk: pa.Table, pairs: pa.Table) -> pa.Table:
    """Sum up what the corpus-wide counts say about each text's links."""
    row = chunk.drop_columns(["links"]).to_pydict()
    keys, sizes = row["keys"][0], np.array(row["n_links"][0], np.int64)
    count, best = np.zeros(pairs.num_rows, np.int64), np.zeros(pairs.num_rows, np.int64)
    place = pairs["place"].to_numpy()
    count[place], best[place] = pairs["count"].to_numpy(), pairs["best"].to_numpy()
    link = np.frombuffer(zlib.decompress(chunk["links"][0].as_py()), "<u4")
    ends = np.cumsum([0, *sizes])
    total = lambda x: np.diff(np.concatenate([[0], np.cumsum(x[link])])[ends])
    return pa.table({"key": pa.array(keys, pa.string()), **{m: pa.array(row[m][0], pa.int64()) for m in _MEASURES},
                     "n_best": total(best), "count_sum": total(count), "groups_sha256": pa.array(row["groups_sha256"][0], pa.string())})


def align_tokenizers(docs: DataFrame, byte_path: str, piece_path: str) -> tuple[DataFrame, DataFrame]:
    """Align every text's tokens and count linked id pairs over all rows.

    `docs` needs doc_id and text; other columns are ignored. Tokenizer A gets
    the text with a space before it, as B adds one. Returns two frames:

    * one row per input row: doc_id, n_a, n_b (tokens), n_groups (stretches
      between common token ends), n_links (overlapping token pairs), n_best
      (links whose pair is their B id's most frequent, ties included),
      count_sum (of the links' pair counts), groups_sha256. Null and empty
      texts, and texts whose tokens don't give the text back, have zeros and ''.
    * one row per linked id pair: a, b, count, best (most frequent of its b).
    """
    key = F.sha2("text", 256)
    distinct = docs.where("text != ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    chunks = materialize(distinct.select(key.alias("key"), "text", "copies").mapInArrow(_chunks(byte_path, piece_path), _CHUNK), "aligned")
    own = chunks.select("chunk", F.posexplode(F.arrays_zip("a", "b", "weight")).alias("place", "pair")).select("chunk", "place", "pair.*")
    counts = own.groupBy("a", "b").agg(F.sum("weight").alias("count"))
    counts = materialize(counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b"))), "pairs")
    priced = own.join(counts, ["a", "b"]).select(F.col("chunk").alias("home"), "place", "count", F.col("best").cast("long").alias("best"))
    measured = chunks.select("chunk", "keys", *_MEASURES, "groups_sha256", "links").groupBy("chunk").cogroup(
        priced.groupBy("home")).applyInArrow(_measured, "key string, " + ", ".join(f"{m} long" for m in _MEASURES)
                                              + ", n_best long, count_sum long, groups_sha256 string")
    numbers = [F.coalesce(m, F.lit(0)).cast("long").alias(m) for m in (*_MEASURES, "n_best", "count_sum")]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), key.alias("key")).join(measured, "key", "left")
    return rows.select("doc_id", *numbers, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")), counts


def aligned_documents(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers align in each document."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return align_tokenizers(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))[0]
