"""K-d tree partitioning of documents into shards of near equal bytes, in
DataFrame expressions only.

Documents are points in a space of metadata: text length, letter mix and
content hash. The tree splits a node at the weighted median along the dimension
in which the node is widest, until every leaf holds its target bytes. Medians
come from two rounds of distributed histograms for all nodes of a level at
once, so the driver sees a bounded number of counts. All dimensions derive from
the text, so equal texts stay together, except where one such group is large
enough to unbalance the shards; then it is split by doc_id.

A document too long for an even cut is dealt out before the tree is built. There
are few of them at any input size, and each leaf's target is what its shard then
still lacks, so shards come out even whatever the lengths.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groovelake.session import Scratch, materialize

BINS = 1024
# A coordinate has 40 bits: 12 of the dimension itself, then 28 of the text's hash.
VALUE_BITS, HASH_BITS = 12, 28
DIMENSIONS = ("by_length", "by_letters", "by_hash")
# Share of a shard's target that a group of equal texts may be off before it is split.
TOLERANCE = 0.002
# Longer documents, as a share of a shard's target, are dealt out first. A cut
# beside a shorter one errs by half of it at most, which is the tolerance.
LONG = 2 * TOLERANCE
SLOT_PARTS = 64


@dataclass(frozen=True)
class Split:
    """Rows of `node` go left below `cut` in `dimension`; of those at the cut,
    the given share by doc_id."""

    node: int
    dimension: str
    cut: int
    share: float


def _points(docs: DataFrame, size: Column) -> DataFrame:
    """The narrow rows that the tree is built from."""
    text = F.coalesce("text", F.lit(""))
    content = F.xxhash64(text)
    low = content.bitwiseAND(F.lit((1 << HASH_BITS) - 1))
    value = lambda x: F.least(F.greatest(x, F.lit(0)), F.lit((1 << VALUE_BITS) - 1)).cast("long") * (1 << HASH_BITS) + low
    letters = F.length(F.translate(text, "aeiou", "")) / F.greatest(F.length(text), F.lit(1))
    return docs.select(
        F.col("doc_id"), size.cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        value(F.log2(F.length(text) + F.lit(1)) * 128).alias("by_length"), value(letters * 4095).alias("by_letters"),
        value(F.shiftrightunsigned(content, 64 - VALUE_BITS)).alias("by_hash"))


def _child(splits: list[Split]) -> Column:
    """The node of each row one level down; unsplit nodes keep theirs."""
    out = F.col("node")
    for s in splits:
        spread = F.pmod(F.xxhash64("doc_id", F.lit(s.node)), F.lit(1 << 20)) / (1 << 20)
        left = (F.col(s.dimension) < s.cut) | ((F.col(s.dimension) == s.cut) & (spread < s.share))
        out = F.when(F.col("node") == s.node, F.when(left, 2 * s.node).otherwise(2 * s.node + 1)).otherwise(out)
    return out


def _choice(by_node: dict, otherwise) -> Column:
    out = F.lit(otherwise)
    for node, value in by_node.items():
        out = F.when(F.col("node") == node, value).otherwise(out)
    return out


def _find_cuts(rows: DataFrame, goals: dict[int, float], slack: float) -> list[Split]:
    """For each node, the widest dimension and the cut with `goals` bytes left of it."""
    rows = rows.where(F.col("node").isin(list(goals)))
    ends = rows.groupBy("node").agg(*[f(c).alias(f"{n}_{c}") for c in DIMENSIONS for n, f in (("min", F.min), ("max", F.max))])
    dims, low, high, before = {}, {}, {}, {}
    for r in ends.collect():
        dims[r.node] = max(DIMENSIONS, key=lambda c: r[f"max_{c}"] - r[f"min_{c}"])
        low[r.node], high[r.node] = r[f"min_{dims[r.node]}"], r[f"max_{dims[r.node]}"] + 1
        before[r.node] = 0
    at = _choice({n: F.col(d) for n, d in dims.items()}, 0)
    inside: dict[int, int] = {}
    while any(high[n] - low[n] > 1 for n in dims):
        width = {n: -(-(high[n] - low[n]) // BINS) for n in dims}
        place = F.floor((at - _choice(low, 0)) / _choice(width, 1))
        kept = (at >= _choice(low, 0)) & (at < _choice(high, 0))
        bins: dict[int, list] = {n: [] for n in dims}
        for r in rows.where(kept).groupBy("node", place.alias("bin")).agg(F.sum("size").alias("bytes")).collect():
            bins[r.node].append((r.bin, r.bytes))
        for n in dims:
            for place_, size in sorted(bins[n]):
                if before[n] + size >= goals[n]:
                    break
                before[n] += size
            inside[n] = size
            low[n], high[n] = low[n] + place_ * width[n], min(high[n], low[n] + (place_ + 1) * width[n])
    out = []
    for n in dims:
        size = inside.get(n) or goals[n]
        share = max(0.0, min(1.0, (goals[n] - before[n]) / size))
        if share * size <= slack or (1 - share) * size <= slack:
            share = float(round(share))
        out.append(Split(n, dims[n], low[n], share))
    return out


def _deal_long(rows: DataFrame, shards: int, target: float) -> DataFrame:
    """Shards for documents longer than LONG * target, each time the largest to
    the emptiest shard. Their sizes fit in the driver, as at most shards / LONG
    such documents exist. Equal texts are dealt as one, in portions of a quarter
    of the target."""
    same = ["size", "by_hash", "text_crc32"]
    copy = F.row_number().over(Window.partitionBy(*same).orderBy("doc_id")) - 1
    portions = (rows.where(F.col("size") > LONG * target)
                .withColumn("portion", F.floor(copy * F.col("size") / (target / 4)))
                .withColumn("bytes", F.sum("size").over(Window.partitionBy(*same, "portion")))
                .withColumn("turn", F.dense_rank().over(Window.orderBy(F.desc("bytes"), *same, "portion"))))
    emptiest, turns = [(0, i) for i in range(shards)], []
    for r in portions.groupBy("turn").agg(F.first("bytes").alias("bytes")).orderBy("turn").collect():
        filled, shard = emptiest[0]
        turns.append(str(shard))
        heapq.heapreplace(emptiest, (filled + r.bytes, shard))
    shard = F.element_at(F.split(F.lit(" ".join(turns)), " "), F.col("turn")).cast("int")
    return portions.select("doc_id", "size", "text_crc32", shard.alias("shard"))


def assign_shards(docs: DataFrame, shards: int = 40, overhead: int = 16) -> DataFrame:
    """Put every document into one of `shards` shards of near equal bytes.

    `docs` needs doc_id and text; other columns are ignored. A row's size is
    its text's UTF-8 bytes (null: none) plus `overhead`. Returns doc_id, size,
    text_crc32, shard (from 0), slot (gapless from 0 in each shard).
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + overhead
    scratch = Scratch(docs.sparkSession)
    points = scratch.store(_points(docs, size).withColumn("node", F.lit(1)), "points")
    total = points.agg(F.sum("size")).first()[0] or 0
    target = total / shards
    long = scratch.store(_deal_long(points, shards, target), "long-documents")
    filled = {r.shard: r.bytes for r in long.groupBy("shard").agg(F.sum("size").alias("bytes")).collect()}
    room = [max(0.0, target - filled.get(i, 0)) for i in range(shards)]
    rows = points.where(F.col("size") <= LONG * target)
    # Each open node with the first of its shards and their number.
    leaves, level = {}, {1: (0, shards)}
    while level:
        open_nodes = {n: s for n, s in level.items() if s[1] > 1}
        leaves |= {n: s[0] for n, s in level.items() if s[1] == 1}
        sizes = {r.node: r.bytes for r in rows.groupBy("node").agg(F.sum("size").alias("bytes")).collect()}
        goals = {n: sizes[n] * sum(room[first:first + number // 2]) / (sum(room[first:first + number]) or 1)
                 for n, (first, number) in open_nodes.items() if n in sizes}
        splits = _find_cuts(rows, goals, TOLERANCE * target) if goals else []
        if splits:
            above, points = points, scratch.store(rows.withColumn("node", _child(splits)), "points")
            scratch.drop(above)
            rows = points
        level = {}
        for n, (first, number) in open_nodes.items():
            level |= {2 * n: (first, number // 2), 2 * n + 1: (first + number // 2, number - number // 2)}
    placed = rows.select("doc_id", "size", "text_crc32", _choice(leaves, 0).cast("int").alias("shard"))
    placed = placed.unionByName(long).withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(SLOT_PARTS * max(1, total // (1 << 36)))))
    placed = materialize(placed, "shards")
    order = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("rows")).select(
        "shard", "part", F.coalesce(F.sum("rows").over(order), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32"))
    return (placed.withColumn("within", within).join(before, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("within") - 1).alias("slot")))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes."""
    found = assign_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
