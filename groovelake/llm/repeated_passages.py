"""Removal of repeated passages, located by phrase automata.

A window of `width` consecutive words is repeated if the same words also start
earlier: in a smaller doc_id, or further up in the same document. Every word
that a repeated window covers is removed; the first occurrence stays.

1. Each window is represented by one phrase of it, the one with the least hash,
   so equal windows have equal phrases. Phrases that occur only once in the
   corpus can't lie in a repeated window and are dropped.
2. Documents are dealt into shards of bounded size. Each shard compiles the
   recurring phrases that it holds into an Aho-Corasick automaton, in which a
   word is two letters, and streams its documents through it. This locates every
   occurrence, and with it every window that can be repeated.
3. Windows are compared by 96-bit hashes, first within their shard, where all
   but the first are settled at once, then across shards. A passage that many
   documents share therefore costs one row per shard.
"""

from __future__ import annotations

from itertools import compress
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groovelake.llm.shingles import CHUNK_BYTES, mix, word_hashes
from groovelake.session import materialize

WIDTH, PHRASE = 20, 8
SHARD_BYTES = 8 << 20
_U = np.uint64
_AS_IS = np.arange(256, dtype=np.uint8)
_BASES = (_U(0xD6E8FEB86659FD93), _U(0xA0761D6478BD642F))
_PHRASES = "phrase long, shard int, at int, again boolean"
_WINDOWS = "window long, rest int, doc_id long, shard int, at int, length int"


def _shards(docs: DataFrame) -> DataFrame:
    """doc_id, text (null: empty) and the shard of each document."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return docs.withColumn("shard", F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 + size // SHARD_BYTES)).cast("int"))


def _ordered(shard: pa.Table) -> pa.Table:
    """A shard's documents in the order in which occurrences count as earlier."""
    return shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, and each text's first word (with the end as last entry)."""
    coded = [t.encode() for t in texts]
    raw = np.frombuffer(b"\n".join([*coded, b""]), np.uint8)
    starts = np.cumsum([0, *(len(c) + 1 for c in coded)])
    spaces = np.flatnonzero((raw == 0x20) | (raw - np.uint8(9) < 5))
    hashes, firsts, at, known = [], [], 0, 0
    while at < len(raw):
        end = int(spaces[min(np.searchsorted(spaces, at + CHUNK_BYTES - 4096), len(spaces) - 1)]) + 1
        inside = starts[np.searchsorted(starts, at):np.searchsorted(starts, end)] - at
        found, first = word_hashes(raw[at:end], np.concatenate([[0], inside, [end - at]]), _AS_IS)
        hashes.append(found)
        firsts.append(first[1:-1] + known)
        at, known = end, known + len(found)
    return np.concatenate([np.zeros(0, _U), *hashes]), np.concatenate([np.zeros(0, np.int64), *firsts, [known]])


def _runs(words: np.ndarray, length: int, base: np.uint64) -> np.ndarray:
    """A hash of the `length` words from each place on, put together from runs
    of 1, 2, 4, ... words."""
    if len(words) < length:
        return np.zeros(0, _U)
    out, done, power, factor, size = words, 0, words, base, 1
    while True:
        if length & size:
            count = len(words) - done - size + 1
            out = out[:count] * factor + power[done:done + count] if done else power[:count]
            done += size
        if done == length:
            return mix(out)
        power, factor, size = power[:-size] * factor + power[size:], factor * factor, 2 * size


def _least(x: np.ndarray, width: int) -> np.ndarray:
    """The least of `width` entries from each place on."""
    size = 1
    while 2 * size <= width:
        x = np.minimum(x[:-size], x[size:])
        size *= 2
    return np.minimum(x[:len(x) - width + size], x[width - size:]) if width > size else x


def _window_starts(firsts: np.ndarray, width: int) -> np.ndarray:
    """For each word, whether a window of its document begins there."""
    last = np.repeat(firsts[1:], np.diff(firsts))
    return np.arange(len(last)) + width <= last


def _empty(schema: str) -> pa.Table:
    kinds = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_()}
    return pa.table({n: pa.array([], kinds[k]) for n, k in (f.split() for f in schema.split(", "))})


def _phrases(width: int, phrase: int):
    def run(key: tuple, docs: pa.Table) -> pa.Table:
        """The representing phrases of a shard's windows, each once, with its
        first place and whether it occurs again in the shard."""
        words, firsts = _words(_ordered(docs)["text"].to_pylist())
        starts = np.flatnonzero(_window_starts(firsts, width))
        if not len(starts):
            return _empty(_PHRASES)
        hashes, inner = _runs(words, phrase, _BASES[0]), width - phrase + 1
        least = _least(hashes, inner)[starts]
        begins = np.concatenate([[True], (least[1:] != least[:-1]) | (starts[1:] != starts[:-1] + 1)])
        ends = np.concatenate([begins[1:], [True]])
        value, spread = least[begins], np.arange(inner)
        first = starts[begins] + np.argmax(hashes[starts[begins][:, None] + spread] == value[:, None], axis=1)
        final = starts[ends] + inner - 1 - np.argmax(hashes[starts[ends][:, None] + spread[::-1]] == value[:, None], axis=1)
        unique, at, count = np.unique(value, return_index=True, return_counts=True)
        again = count > 1
        again[np.searchsorted(unique, value[first != final])] = True
        return pa.table({"phrase": unique.view(np.int64), "shard": np.full(len(unique), key[0].as_py(), np.int32),
                         "at": first[at].astype(np.int32), "again": again})

    return run


def _spelled(words: np.ndarray, letters: np.ndarray) -> str:
    """`words` with two letters for each, so that no state of an automaton has
    more than about the square root of all words to choose from. First and second
    letters differ, and words outside `letters` (sorted) share one spelling."""
    code = np.searchsorted(letters, words)
    code[letters[np.minimum(code, len(letters) - 1)] != words] = len(letters)
    base = int(len(letters) ** 0.5) + 1
    pairs = np.stack([code // base + 1, code % base + base + 2], axis=1)
    return pairs.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")


def _located(words: np.ndarray, at: np.ndarray, phrase: int) -> np.ndarray:
    """Where the phrases that begin at the places `at` occur, by one automaton."""
    text = _spelled(words, np.unique(words[at[:, None] + np.arange(phrase)]))
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for a in (2 * at).tolist():
        automaton.add_word(text[a:a + 2 * phrase], 1)
    automaton.make_automaton()
    return np.fromiter(map(itemgetter(0), automaton.iter(text)), np.int64) // 2 - (phrase - 1)


def _windows(width: int, phrase: int):
    def run(key: tuple, docs: pa.Table, phrases: pa.Table) -> pa.Table:
        """Windows with a recurring phrase: one row for the first of each in the
        shard, and runs of the others, which are repeated."""
        if not phrases.num_rows or not docs.num_rows:
            return _empty(_WINDOWS)
        docs = _ordered(docs)
        words, firsts = _words(docs["text"].to_pylist())
        found = _located(words, phrases["at"].to_numpy().astype(np.int64), phrase)
        edges = np.bincount(np.maximum(found - (width - phrase), 0), minlength=len(words) + 1)
        edges -= np.bincount(found + 1, minlength=len(edges))[:len(edges)]
        starts = np.flatnonzero((np.cumsum(edges)[:len(words)] > 0) & _window_starts(firsts, width))
        one, two = (_runs(words, width, b)[starts] for b in _BASES)
        order = np.argsort(one, kind="stable")
        same = np.zeros(len(starts), bool)
        same[order[1:]] = (one[order[1:]] == one[order[:-1]]) & (two[order[1:]] == two[order[:-1]])
        new, old = np.flatnonzero(~same), starts[same]
        heads = np.flatnonzero(np.concatenate([[True], old[1:] != old[:-1] + 1])) if len(old) else np.zeros(0, np.int64)
        lengths = np.diff([*heads, len(old)]) if len(old) else heads
        docs_of = np.searchsorted(firsts, starts[new], side="right") - 1
        blank = pa.nulls(len(heads))
        join = lambda a, b, kind: pa.concat_arrays([a.cast(kind), b.cast(kind)])
        return pa.table({
            "window": join(pa.array(one[new].view(np.int64)), blank, pa.int64()),
            "rest": join(pa.array((two[new] >> _U(32)).astype(np.uint32).view(np.int32)), blank, pa.int32()),
            "doc_id": join(docs["doc_id"].combine_chunks().take(pa.array(docs_of)), blank, pa.int64()),
            "shard": np.full(len(new) + len(heads), key[0].as_py(), np.int32),
            "at": np.concatenate([starts[new], old[heads]]).astype(np.int32),
            "length": np.concatenate([np.ones(len(new)), lengths]).astype(np.int32)})

    return run


def _cut(width: int):
    def run(key: tuple, docs: pa.Table, repeated: pa.Table) -> pa.Table:
        """A shard's documents without the words that repeated windows cover."""
        docs = _ordered(docs)
        words = [t.encode().split() for t in docs["text"].to_pylist()]
        ends = np.cumsum([0, *map(len, words)])
        at, length = (repeated[c].to_numpy().astype(np.int64) for c in ("at", "length"))
        edges = np.bincount(at, minlength=ends[-1] + 1) - np.bincount(at + length + width - 1, minlength=ends[-1] + 1)
        kept = np.cumsum(edges)[:ends[-1]] == 0
        left = np.concatenate([[0], np.cumsum(kept)])[ends]
        texts = [b" ".join(compress(w, kept[a:b].tolist())).decode() for w, a, b in zip(words, ends[:-1], ends[1:])]
        return pa.table({"doc_id": docs["doc_id"], "text": pa.array(texts, pa.string()), "n_words": np.diff(ends),
                         "n_removed": np.diff(ends) - np.diff(left)})

    return run


def remove_repeated_passages(docs: DataFrame, width: int = WIDTH, phrase: int = PHRASE) -> DataFrame:
    """Remove every word covered by `width` words that also start earlier.

    `docs` needs doc_id and text; other columns are ignored. Words are runs of
    characters other than space and the control characters from tab to carriage
    return. Returns one row per input row: doc_id, text (kept words joined by one
    space), n_words, n_removed. Null texts count as empty. Rows without an id
    come after all others; rows that share an id are ordered by a hash of id and
    text, so of equal rows one stays whole.
    """
    docs = _shards(docs)
    phrases = docs.groupBy("shard").applyInArrow(_phrases(width, phrase), _PHRASES)
    everywhere = Window.partitionBy("phrase")
    recurring = (phrases.withColumn("shards", F.count(F.lit(1)).over(everywhere)).withColumn("more", F.max("again").over(everywhere))
                 .where("shards > 1 or more").select("shard", "at"))
    found = materialize(docs.groupBy("shard").cogroup(recurring.groupBy("shard")).applyInArrow(_windows(width, phrase), _WINDOWS), "windows")
    earlier = Window.partitionBy("window", "rest").orderBy(F.col("doc_id").asc_nulls_last(), "shard", "at")
    later = found.where("window is not null").withColumn("n", F.row_number().over(earlier)).where("n > 1")
    repeated = later.select("shard", "at", "length").union(found.where("window is null").select("shard", "at", "length"))
    return docs.groupBy("shard").cogroup(repeated.groupBy("shard")).applyInArrow(
        _cut(width), "doc_id long, text string, n_words long, n_removed long")


def repeats_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without repeated passages: doc_id, n_words, n_removed, kept_sha256."""
    found = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
