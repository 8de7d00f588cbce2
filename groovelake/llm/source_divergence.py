"""How far the vocabulary of each source departs from other sources of its language.

Terms are counted per (lang, source) group. The divergence of two groups is a
sum over all kept terms of the language. To price it without visiting every
term for every pair of groups, the counts of a block of terms form a segment
tree per group. Trees are hash-consed: equal subtrees of counts, of any group,
are one node. Two trees are traversed together, and each pair of nodes is
expanded once, however often it occurs; only distinct pairs of counts are priced.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groovelake.session import materialize

SCALE = 1_000_000_000
LEAST_DOCUMENTS = 3
TOP_TERMS = 200
# Counts (terms times sources) per block of terms.
BLOCK_COUNTS = 1 << 20
# Terms that a task counts before it hands them on.
HELD_TERMS = 200_000
# Terms are runs of ASCII letters, taken as lower case, and all bytes of other characters.
_LETTERS = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(256))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (counts, documents) in held.items():
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(counts), pa.string()), "source": pa.array([source] * len(counts), pa.string()),
                "term": pa.array([t.decode() for t in counts], pa.string()),
                "count": pa.array(counts.values(), pa.int64()), "documents": pa.array(map(documents.__getitem__, counts), pa.int64())})
        held.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
            terms = text.encode().translate(_LETTERS).split()
            counts, documents = held.setdefault((lang, source), (Counter(), Counter()))
            counts.update(terms)
            documents.update(set(terms))
        if sum(len(c) for c, _ in held.values()) > HELD_TERMS:
            yield from rows()
    yield from rows()


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences and documents of every term per lang and source."""
    parts = docs.mapInArrow(_count, "lang string, source string, term string, count long, documents long")
    return parts.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))


def _share(count: str, total: str, terms: str) -> Column:
    """Smoothed share of a term in billionths, from 1 on, exact for counts of any size."""
    return F.expr(f"1 + ({SCALE}BD * ({count} + 1)) div ({total} + {terms})")


def _shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    return np.array([1 + SCALE * (c + 1) // (total + terms) for c in counts.tolist()], np.int64)


class CountTrees:
    """Hash-consed segment trees over the columns of `counts` (terms x groups)."""

    def __init__(self, counts: np.ndarray):
        # Equal rows lie side by side, which makes more subtrees equal.
        counts = counts[np.lexsort(counts.T)]
        padded = np.full((1 << max(0, len(counts) - 1).bit_length(), counts.shape[1]), -1, np.int64)
        padded[:len(counts)] = counts
        self.leaves, nodes = np.unique(padded, return_inverse=True)
        nodes = nodes.reshape(padded.shape)
        self.levels: list[np.ndarray] = []
        while len(nodes) > 1:
            children = nodes[0::2] << 32 | nodes[1::2]
            found, nodes = np.unique(children, return_inverse=True)
            nodes = nodes.reshape(children.shape)
            self.levels.append(found)
        self.roots = nodes[0]

    def count_pairs(self, a: int, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct pairs of counts that groups a and b have for one term, and their number of terms."""
        left, right, times = self.roots[a:a + 1], self.roots[b:b + 1], np.ones(1, np.int64)
        for found in reversed(self.levels):
            pairs = np.concatenate([found[left] >> 32 << 32 | found[right] >> 32,
                                    (found[left] & 0xFFFFFFFF) << 32 | found[right] & 0xFFFFFFFF])
            pairs, place = np.unique(pairs, return_inverse=True)
            times = np.bincount(place, np.tile(times, 2), len(pairs)).astype(np.int64)
            left, right = pairs >> 32, pairs & 0xFFFFFFFF
        x, y = self.leaves[left], self.leaves[right]
        return x[x >= 0], y[x >= 0], times[x >= 0]


def _price_block(key: tuple, terms: pa.Table, groups: pa.Table) -> pa.Table:
    """Divergence of all pairs of a language's sources over one block of terms."""
    names, totals = groups["source"].to_pylist(), groups["total"].to_pylist()
    kept = groups["terms"][0].as_py() if len(names) else 0
    place = {name: i for i, name in enumerate(names)}
    counts = np.zeros((terms.num_rows, len(names)), np.int64)
    for i, sources in enumerate(terms["sources"].to_pylist()):
        for s in sources:
            counts[i, place[s["source"]]] = s["count"]
    trees = CountTrees(counts) if len(counts) else None
    out: dict[str, list] = {"lang": [], "source": [], "item": [], "value": []}
    for a in range(len(names)):
        for b in range(a):
            values = [0, 0]
            if trees:
                x, y, times = trees.count_pairs(a, b)
                p, q = _shares(x, totals[a], kept), _shares(y, totals[b], kept)
                values = [int(((p - q) ** 2 // of * times).sum()) for of in (q, p)]
            for source, item, value in ((a, b, values[0]), (b, a, values[1])):
                for column, cell in zip(out.values(), (key[0].as_py(), names[source], names[item], value)):
                    column.append(cell)
    return pa.table(out, pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())]))


def source_divergence(docs: DataFrame) -> DataFrame:
    """Compare every source's term frequencies with its language's and with the other sources'.

    `docs` needs text, lang and source (nulls count as ''); other columns are
    ignored. A language keeps the terms of at least 3 of its documents. With
    count occurrences of a term, N of all kept terms and V kept terms, its share
    is p = 1 + floor(10^9 (count + 1) / (N + V)), and its divergence from a share
    q is floor((p - q)^2 / q). Returns lang, source, part, item, value, rank:

    * part `pair`: for each other source of the language (item), the summed
      divergence from its shares, 0 without kept terms.
    * part `term`: the source's 200 terms (item) that diverge most upwards from
      the language as a whole.

    Ranks run by falling value, then by item. An empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    group, language = ["lang", "source"], ["lang"]
    by_term = count_terms(docs).groupBy("lang", "term").agg(
        F.sum("count").alias("all"), F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "count")).alias("sources"))
    kept = materialize(by_term.where(F.col("documents") >= LEAST_DOCUMENTS).drop("documents"), "terms")
    counts = kept.select("lang", "term", "all", F.explode("sources").alias("s")).select("lang", "term", "all", "s.*")
    totals = counts.groupBy(*group).agg(F.sum("count").alias("total"))
    languages = kept.groupBy(*language).agg(F.count(F.lit(1)).alias("terms"), F.sum("all").alias("everything"))
    groups = docs.groupBy(*group).count().drop("count").join(totals, group, "left").join(languages, language, "left").fillna(0)
    blocks = F.expr(f"1 + terms * number div {BLOCK_COUNTS}")
    groups = materialize(groups.withColumn("number", F.count(F.lit(1)).over(Window.partitionBy("lang"))).withColumn("blocks", blocks), "groups")

    placed = kept.join(groups.groupBy("lang").agg(F.max("blocks").alias("blocks")), "lang").select(
        "lang", F.expr("pmod(xxhash64(term), blocks)").alias("block"), "sources")
    spread = groups.select(F.col("lang").alias("language"), "source", "total", "terms", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("part"))
    pairs = placed.groupBy("lang", "block").cogroup(spread.groupBy("language", "part")).applyInArrow(
        _price_block, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair"))

    shares = counts.join(groups, group).select(*group, F.col("term").alias("item"), _share("count", "total", "terms").alias("p"),
                                               _share("all", "everything", "terms").alias("q"))
    terms = shares.where("p > q").select(*group, "item", F.expr("(p - q) * (p - q) div q").alias("value"), F.lit("term").alias("part"))
    order = Window.partitionBy(*group).orderBy(F.col("value").desc(), "item")
    ranked = [part.withColumn("rank", F.row_number().over(order)).select(*group, "part", "item", "value", "rank")
              for part in (pairs, terms)]
    return ranked[0].union(ranked[1].where(F.col("rank") <= TOP_TERMS))


def document_source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Divergence of all sources of the documents table."""
    return source_divergence(spark.read.parquet(f"{sf_dir}/documents.parquet"))
