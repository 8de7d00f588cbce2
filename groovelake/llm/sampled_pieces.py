"""Sampled SentencePiece segmentations by forward filtering, backward sampling.

White space begins a piece, so a text's lattice falls apart into one lattice
per word. For every distinct word, the forward pass sums the weights of all
segmentations up to each position; the backward pass then draws the last piece,
the one before it, and so on, for all words of many documents at once. Draws
depend only on the row key, the position and the seed, so results repeat on any
cluster. Characters without a piece fall back to byte pieces, which makes
decoding lossless.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.llm.shingles import mix

SPACE = "▁"
# Weight of a piece: its score's rank, to this power below zero. Larger values
# favour frequent pieces more; the penalty below one favours few pieces.
SHARPNESS, PIECE_PENALTY = 0.25, 0.3
# Factor per character that keeps long words' weights within range.
SCALE = 8.0
MEMORY_WORDS = 100_000
_BATCH_DOCS = 250
# A space or line end begins a word; a word without white space is cut after this many characters.
_WORD = re.compile(r"[ \n]?[^ \n]{1,32}|[ \n]")


def _extend(hashes: np.ndarray, characters: np.ndarray) -> np.ndarray:
    """Hashes of strings made longer by one character each."""
    return mix(hashes * np.uint64(31) + characters.astype(np.uint64) + np.uint64(1))


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """What each id stands for in a text; nothing for control ids."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i)
            else b"" if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
            else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]


class PieceSampler:
    """Encodes texts with the pieces of a SentencePiece model file."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        known = piece_bytes(model)
        byte_ids = {known[i][0]: i for i in range(size) if model.is_byte(i)}
        self._pieces = {b.decode(): i for i, b in enumerate(known) if b and not model.is_byte(i)}
        self._byte_ids = [byte_ids[b] for b in range(256)]
        self._weights = PIECE_PENALTY / (1.0 + np.arange(size)) ** SHARPNESS
        self._longest = max(map(len, self._pieces))
        names = sorted(self._pieces, key=len, reverse=True)
        hashes = np.zeros(len(names), np.uint64)
        for k in range(self._longest):
            longer = [ord(n[k]) for n in names if len(n) > k]
            hashes[:len(longer)] = _extend(hashes[:len(longer)], np.array(longer))
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._hash_ids = np.array([self._pieces[n] for n in names], np.int64)[order]
        # Most substrings are no pieces; a look at 20 bits of the hash tells.
        self._marks = np.zeros(1 << 20, bool)
        self._marks[(self._hashes >> np.uint64(44)).astype(np.int64)] = True
        self._reset()

    def _reset(self) -> None:
        # A state is a position in a distinct word. Its draws are the entries
        # first[s] .. first[s + 1] - 1: running probability + s, previous state, piece.
        self._words: dict[str, int] = {}
        self._first, self._sums = np.zeros(1, np.int64), np.zeros(0)
        self._back, self._ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _edges(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """All pieces in all words: end state, start state, piece and weight,
        ordered by end state. Word k has states from its first character's
        index plus k on."""
        text = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        word = np.repeat(np.arange(len(words)), sizes)
        left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(text))
        start = np.arange(len(text)) + word
        known = np.zeros(len(text), bool)
        hashes, found = np.zeros(len(text), np.uint64), []
        at = np.arange(len(text))
        for size in range(1, self._longest + 1):
            at = at[left[at] >= size]
            if not len(at):
                break
            hashes[at] = _extend(hashes[at], text[at + size - 1])
            may = at[self._marks[(hashes[at] >> np.uint64(44)).astype(np.int64)]]
            place = np.minimum(np.searchsorted(self._hashes, hashes[may]), len(self._hashes) - 1)
            hit = self._hashes[place] == hashes[may]
            piece, may = self._hash_ids[place[hit]], may[hit]
            found.append((start[may] + size, start[may], piece, self._weights[piece] * SCALE**size))
            if size == 1:
                known[may] = True
        lone = np.flatnonzero(~known)
        found.append((start[lone] + 1, start[lone], -1 - text[lone], np.full(len(lone), 1e-6 * SCALE)))
        end, back, piece, weight = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(end, kind="stable")
        return end[order], back[order], piece[order], weight[order]

    def _learn(self, words: list[str]) -> None:
        """Forward pass over new words, all of them one position at a time."""
        end, back, piece, weight = self._edges(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        firsts = np.cumsum(sizes + 1) - sizes - 1
        states = int(sizes.sum()) + len(words)
        position = np.arange(states) - np.repeat(firsts, sizes + 1)
        totals = (position == 0).astype(np.float64)
        turn = np.argsort(position[end], kind="stable")
        cuts = np.searchsorted(position[end][turn], np.arange(1, sizes.max() + 2))
        for a, b in zip(cuts[:-1], cuts[1:]):
            e = turn[a:b]
            weight[e] *= totals[back[e]]
            heads = np.flatnonzero(np.concatenate([[True], end[e][1:] != end[e][:-1]]))
            totals[end[e][heads]] = np.add.reduceat(weight[e], heads)
        counts = np.bincount(end, minlength=states)
        begins = np.cumsum(counts) - counts
        share = np.cumsum(weight / totals[end])
        before = np.concatenate([[0.0], share])[begins]
        base = len(self._first) - 1
        sums = base + end + np.clip(share - before[end], 0.0, 1.0)
        last = (begins + counts - 1)[counts > 0]
        sums[last] = base + end[last] + 1.0
        self._first = np.concatenate([self._first, len(self._sums) + np.cumsum(counts)])
        self._sums, self._ids = np.concatenate([self._sums, sums]), np.concatenate([self._ids, piece])
        self._back = np.concatenate([self._back, base + back])
        self._words.update(zip(words, (base + firsts + sizes).tolist()))

    def encode(self, texts: list[str], keys: np.ndarray, seed: int) -> list[np.ndarray]:
        """One sampled segmentation per text, as piece ids."""
        if len(self._words) > MEMORY_WORDS:
            self._reset()
        words = [_WORD.findall(text) for text in texts]
        owner = np.array([len(w) for w in words])
        new = set(chain.from_iterable(words)).difference(self._words)
        if new:
            self._learn(sorted(new))
        state = np.fromiter(map(self._words.__getitem__, chain.from_iterable(words)), np.int64, owner.sum())
        doc = np.repeat(np.arange(len(texts)), owner)
        place = np.arange(len(state)) - np.repeat(np.cumsum(owner) - owner, owner)
        random = mix(mix(keys.astype(np.uint64) + np.uint64(seed))[doc] + place.astype(np.uint64))
        sums, back, ids, first = self._sums, self._back, self._ids, self._first
        at, drawn, counts = np.arange(len(state)), [], np.zeros(len(state), np.int64)
        while len(at):
            random = mix(random + np.uint64(0x9E3779B97F4A7C15))
            point, chosen = state + (random >> np.uint64(11)) / 2.0**53, first[state]
            # A state has few draws, so stepping through them beats a search.
            open_ = np.flatnonzero(sums[chosen] <= point)
            while len(open_):
                chosen[open_] += 1
                open_ = open_[sums[chosen[open_]] <= point[open_]]
            drawn.append((at, ids[chosen]))
            counts[at] += 1
            state = back[chosen]
            more = first[state + 1] > first[state]
            state, at, random = state[more], at[more], random[more]
        # A word's pieces were drawn from its last to its first.
        ends = np.concatenate([[0], np.cumsum(counts)])
        flat = np.empty(ends[-1], np.int64)
        for step, (at, pieces) in enumerate(drawn):
            flat[ends[at + 1] - 1 - step] = pieces
        parts = np.split(flat, ends[np.cumsum(owner)[:-1]])
        return [self._with_bytes(p) if len(p) and p.min() < 0 else p for p in parts]

    def _with_bytes(self, ids: np.ndarray) -> np.ndarray:
        out: list[int] = []
        for i in ids.tolist():
            out += [i] if i >= 0 else [self._byte_ids[b] for b in chr(-1 - i).encode()]
        return np.array(out, dtype=np.int64)


@cache
def _sampler(path: str) -> PieceSampler:
    return PieceSampler(path)


@cache
def _known_bytes(path: str) -> list[bytes]:
    return piece_bytes(sentencepiece.SentencePieceProcessor(model_file=path))


def decode_ids(ids: np.ndarray, path: str) -> str:
    """The text of a segmentation by the model file at `path`."""
    return b"".join(map(_known_bytes(path).__getitem__, ids.tolist())).decode()


def sample_pieces(docs: DataFrame, model: str, seed: int = 0) -> DataFrame:
    """Encode each text (null: empty) as one sampled segmentation.

    `docs` needs doc_id and text; other columns are ignored. Returns doc_id and
    ids (little-endian unsigned 32-bit). The draw depends on doc_id (null
    counts as 0) and `seed`, so equal rows get equal ids.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _sampler(model).encode
        for batch in batches:
            for at in range(0, batch.num_rows, _BATCH_DOCS):
                rows = batch.slice(at, _BATCH_DOCS)
                keys = np.array([k or 0 for k in rows.column("doc_id").to_pylist()], dtype=np.int64)
                ids = encode([t or "" for t in rows.column("text").to_pylist()], keys, seed)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary())],
                    names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids binary")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """Add `text`, the decoded ids, to the rows of `sample_pieces`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [decode_ids(np.frombuffer(i, "<u4"), model) for i in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.select(["doc_id", "ids"]).columns, pa.array(texts, pa.string())],
                                             names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")


def sampled_documents(spark: SparkSession, sf_dir: str, model: str | None = None) -> DataFrame:
    """Sample a segmentation of every document and decode it again: doc_id,
    n_pieces, ids_crc32, text_sha256 of the decoded text."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = sample_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet"), model)
    return decode_pieces(encoded, model).select(
        "doc_id", F.expr("length(ids) div 4").alias("n_pieces"), F.crc32("ids").alias("ids_crc32"),
        F.sha2("text", 256).alias("text_sha256"))
