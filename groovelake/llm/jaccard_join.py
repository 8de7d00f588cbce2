"""Similarity self-join on word shingles with signature trees.

Documents whose shingle sets have a Jaccard similarity of at least a threshold
are linked, and every document gets its connected component.

1. Each document becomes a signature: set size, set digest, a bitmap of its
   shingles, and block keys. Equal sets are represented once from here on.
2. Documents that share a block key meet in one block. A key combines `ROWS`
   minimum hashes; there are enough keys that a pair exactly at the threshold
   misses all of them with a probability below `MISS`, a rate comparable to
   that of hash collisions.
3. Within every block, each document is first checked against the block's
   smallest member. That links nearly all copies in linear work.
4. What is left inside a block is joined by signature trees: a node holds the
   OR of its documents' bitmaps and their range of set sizes, and two nodes are
   traversed together only while their maximum possible overlap can still reach
   the threshold. Blocks above `TILE_ROWS` are cut into parts that are joined
   pairwise, each pair in its own task; parts already known to be linked
   throughout are not compared.
5. Surviving pairs are verified on the exact sets, and components follow from
   the verified links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from groovelake.llm.shingles import mix, shingle_sets
from groovelake.operators.graph import connected_components
from groovelake.operators.joins import join_dimension
from groovelake.session import materialize

ROWS = 3
MISS = 1e-9
TILE_ROWS = 2048
FANOUT = 4

SIGNATURE = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("n_shingles", T.LongType()),
    T.StructField("digest_a", T.LongType()), T.StructField("digest_b", T.LongType()),
    T.StructField("keys", T.ArrayType(T.LongType())), T.StructField("bitmap", T.BinaryType())])


def n_bands(threshold: float) -> int:
    """Block keys needed for a pair at the threshold to miss them all with
    probability `MISS` at most."""
    return 1 if threshold >= 1 else math.ceil(math.log(MISS) / math.log(1 - threshold**ROWS))


def bitmap_bits(n: int) -> int:
    """Bitmap length for a set of n shingles: a power of two, so that a longer
    bitmap folds onto a shorter one by OR of its halves. At eight bits or more
    per shingle few of them share a bit, which keeps the overlap bound tight."""
    return max(64, 1 << (8 * n - 1).bit_length())


def _signatures(width: int, threshold: float):
    bands = n_bands(threshold)
    rng = np.random.default_rng(11)
    factors = rng.integers(0, 2**63, bands * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    salts = rng.integers(0, 2**63, bands, dtype=np.uint64)

    def keys_of(s: np.ndarray) -> np.ndarray:
        least = np.full(len(factors), 2**64 - 1, dtype=np.uint64)
        for i in range(0, len(s), 512):
            np.minimum(least, (factors[:, None] * s[None, i:i + 512]).min(axis=1), out=least)
        key = salts.copy()
        for row in least.reshape(bands, ROWS).T:
            key = mix(key ^ row)
        return key

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                n, a, b, keys, bitmaps = [], [], [], [], []
                for s in shingle_sets(part.column("text"), width):
                    n.append(len(s))
                    a.append(int(s.sum().view(np.int64)) if len(s) else 0)
                    b.append(int(np.bitwise_xor.reduce(s).view(np.int64)) if len(s) else 0)
                    keys.append(keys_of(s).view(np.int64) if len(s) else np.zeros(0, np.int64))
                    bits = np.zeros(bitmap_bits(len(s)), dtype=np.uint8)
                    bits[(s & np.uint64(len(bits) - 1)).astype(np.int64)] = 1
                    bitmaps.append(np.packbits(bits, bitorder="little").tobytes() if len(s) else b"")
                offsets = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id").cast(pa.int64()), pa.array(n, pa.int64()), pa.array(a, pa.int64()),
                    pa.array(b, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(keys))),
                    pa.array(bitmaps, pa.binary())], names=SIGNATURE.names)

    return run


def shingle_signatures(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """One signature row per document; empty sets have no keys."""
    return docs.select("doc_id", "text").mapInArrow(_signatures(width, threshold), SIGNATURE)


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([s.tobytes() for s in shingle_sets(part.column("text"), width)],
                                                     pa.binary())], names=["id", "shingles"])
    return run


@F.pandas_udf(T.LongType())
def _common(a: pd.Series, b: pd.Series) -> pd.Series:
    """Number of hashes that two sorted sets have in common."""
    out = []
    for x, y in zip(a, b):
        x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        if len(x) > len(y):
            x, y = y, x
        at = np.searchsorted(y, x)
        at[at == len(y)] = 0
        out.append(int((y[at] == x).sum()))
    return pd.Series(out, dtype="int64")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose exact sets reach the threshold."""
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b"))
    union = F.expr("(length(set_a) + length(set_b)) div 8") - F.col("common")
    return (both.withColumn("common", _common("set_a", "set_b"))
            .where(F.lit(100) * F.col("common") >= F.lit(percent) * union).select("a", "b"))


# ------------------------------------------------------- signature trees ----

def fold(bitmap: bytes, bits: int) -> np.ndarray:
    """A bitmap shortened to `bits` by OR of its parts."""
    return np.bitwise_or.reduce(np.frombuffer(bitmap, np.uint64).reshape(-1, bits // 64), axis=0)


class SignatureTree:
    """Levels of nodes over documents sorted by set size, leaves first. A node
    has the OR of its documents' bitmaps, their smallest set size, the most
    shingles that share a bit with another (`excess`), and the documents' group
    where all are known to be linked already (else -1)."""

    def __init__(self, sizes: np.ndarray, bitmaps: np.ndarray, groups: np.ndarray):
        excess = sizes - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
        self.levels = [(bitmaps, sizes, sizes, excess, groups)]
        while len(self.levels[-1][0]) > 1:
            maps, low, high, excess, groups = self.levels[-1]
            at = np.arange(0, len(maps), FANOUT)
            least, most = np.minimum.reduceat(groups, at), np.maximum.reduceat(groups, at)
            self.levels.append((np.bitwise_or.reduceat(maps, at, axis=0), np.minimum.reduceat(low, at),
                                np.maximum.reduceat(high, at), np.maximum.reduceat(excess, at),
                                np.where(least == most, least, -1)))


def tree_join(left: SignatureTree, right: SignatureTree, percent: int, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Leaf pairs of two trees that may reach the threshold and aren't known
    to be linked. Both trees are descended together, level by level."""
    depth = max(len(left.levels), len(right.levels)) - 1
    i = j = np.zeros(1, dtype=np.int64)
    for level in range(depth, -1, -1):
        a, b = left.levels[min(level, len(left.levels) - 1)], right.levels[min(level, len(right.levels) - 1)]
        keep = []
        for at in range(0, len(i), 1 << 15):
            x, y = i[at:at + (1 << 15)], j[at:at + (1 << 15)]
            least = a[1][x] + b[1][y]
            ok = ~((a[4][x] == b[4][y]) & (a[4][x] >= 0))
            ok &= (100 * a[2][x] >= percent * b[1][y]) & (100 * b[2][y] >= percent * a[1][x])
            x, y, least = x[ok], y[ok], least[ok]
            overlap = np.bitwise_count(a[0][x] & b[0][y]).sum(axis=1, dtype=np.int64)
            overlap += np.minimum(a[3][x], b[3][y])
            ok = (100 + percent) * overlap >= percent * least
            keep.append((x[ok], y[ok]))
        i, j = (np.concatenate(k) for k in zip(*keep)) if keep else (i[:0], j[:0])
        if level:
            i, j = _children(i, j, level, left, right)
        if same:
            i, j = i[i <= j], j[i <= j]
    return (i[i < j], j[i < j]) if same else (i, j)


def _children(i, j, level, left, right):
    """All pairs of the children of each node pair."""
    def below(nodes, tree):
        if level > len(tree.levels) - 1:
            return nodes[:, None]
        kids = nodes[:, None] * FANOUT + np.arange(FANOUT)
        return np.where(kids < len(tree.levels[level - 1][0]), kids, -1)
    x, y = below(i, left), below(j, right)
    x, y = np.repeat(x, y.shape[1], axis=1).ravel(), np.tile(y, (1, x.shape[1])).ravel()
    ok = (x >= 0) & (y >= 0)
    return x[ok], y[ok]


def tile_pairs(ids: np.ndarray, sizes: np.ndarray, bitmaps: list[bytes], groups: np.ndarray,
               sides: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Candidate pairs of one tile: within its rows (all of side 0), or
    between its two sides."""
    order = np.lexsort((ids, sizes))
    bits = 8 * min(map(len, bitmaps))
    found = []
    for side in (0, 1):
        rows = order[sides[order] == side]
        if len(rows):
            maps = np.stack([fold(bitmaps[r], bits) for r in rows])
            found.append((ids[rows], SignatureTree(sizes[rows], maps, groups[rows])))
    left, right = found[0], found[-1]
    i, j = tree_join(left[1], right[1], percent, left is right)
    return left[0][i], right[0][j]


def _bundle_pairs(percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["key", "tile"], kind="stable")
        key, tile = rows["key"].to_numpy(), rows["tile"].to_numpy()
        ids, sizes, sides = rows["id"].to_numpy(), rows["n"].to_numpy(), rows["side"].to_numpy()
        groups, maps = pd.factorize(rows["label"])[0], rows["bitmap"].tolist()
        cuts = np.flatnonzero((key[1:] != key[:-1]) | (tile[1:] != tile[:-1])) + 1
        a, b = [ids[:0]], [ids[:0]]
        for x, y in zip([0, *cuts.tolist()], [*cuts.tolist(), len(rows)]):
            i, j = tile_pairs(ids[x:y], sizes[x:y], maps[x:y], groups[x:y], sides[x:y], percent)
            a.append(i)
            b.append(j)
        a, b = np.concatenate(a), np.concatenate(b)
        return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)}).drop_duplicates()

    return run


def _tiles(members: DataFrame) -> DataFrame:
    """Cut each block's rows (key, id, label) into parts of about `TILE_ROWS`
    and pair the parts: rows (key, tile, side, id, label).

    A label with more rows than that has parts of its own, which needn't meet
    each other, as its documents are linked already."""
    groups = members.groupBy("key", "label").agg(F.count(F.lit(1)).alias("rows"))
    small = F.when(F.col("rows") < TILE_ROWS, F.col("rows")).otherwise(0)
    totals = groups.groupBy("key").agg(F.sum(small).alias("small"), F.count(F.lit(1)).alias("labels")).where("labels > 1")
    hot = (groups.where(F.col("rows") >= TILE_ROWS)
           .select("key", "label", F.ceil(F.col("rows") / TILE_ROWS).alias("own")))
    placed = (members.join(totals, "key").join(hot, ["key", "label"], "left")
              .withColumn("part", F.when(F.col("own").isNotNull(), F.pmod(F.xxhash64("id"), "own"))
                          .otherwise(F.pmod(F.xxhash64("label"), F.ceil(F.col("small") / TILE_ROWS))))
              .withColumn("own", F.when(F.col("own").isNotNull(), F.col("label")))
              .select("key", "id", "label", "own", "part"))
    cut = totals.where(F.col("small") > TILE_ROWS).select("key").union(hot.select("key")).distinct()
    whole = placed.join(cut, "key", "left_anti").select(
        "key", F.lit(0).cast("long").alias("tile"), F.lit(0).alias("side"), "id", "label")
    parts = placed.join(cut, "key", "left_semi")
    known = parts.select("key", "own", "part").distinct()
    pairs = (known.alias("x").join(known.alias("y"), "key")
             .where("struct(x.own, x.part) <= struct(y.own, y.part) and not (x.own <=> y.own and x.own is not null)")
             .select("key", F.struct("x.own", "x.part").alias("p"), F.struct("y.own", "y.part").alias("q"))
             .withColumn("tile", F.xxhash64("p", "q")))
    sides = pairs.select("key", "tile", F.lit(0).alias("side"), F.col("p.*")).union(
        pairs.where("not p <=> q").select("key", "tile", F.lit(1).alias("side"), F.col("q.*")))
    cut_rows = (parts.alias("r").join(sides.alias("s"), F.expr("r.key = s.key and r.part = s.part and r.own <=> s.own"))
                .select("r.key", "s.tile", "s.side", "r.id", "r.label"))
    return whole.unionByName(cut_rows)


def jaccard_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Link documents with 100 * intersection >= percent * union.

    `docs` needs doc_id and text; other columns are ignored. Returns one row
    per input row: doc_id, n_shingles, component_id (smallest doc_id that links
    reach, itself included). A document without words has an empty set, no
    links and its own id. A null doc_id links with nothing and has a null
    component; repeated doc_ids get one component.
    """
    signatures = materialize(shingle_signatures(docs, width, percent / 100), "signatures")
    digest = ["digest_a", "digest_b", "n_shingles"]
    classes = (signatures.where("n_shingles > 0 and doc_id is not null")
               .groupBy(*digest).agg(F.min("doc_id").alias("id")))
    members = signatures.join(classes.select("id"), F.col("doc_id") == F.col("id"), "left_semi")
    keys = members.select(F.col("doc_id").alias("id"), F.posexplode("keys").alias("band", "key")).select("key", "id")
    # Blocks with the same members, as copies have them, count once.
    shared = (keys.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last"),
                                      F.count(F.lit(1)).alias("rows"), F.bit_xor(F.xxhash64("id")).alias("members"))
              .where("first < last").groupBy("first", "last", "rows", "members")
              .agg(F.min("key").alias("key"), F.count(F.lit(1)).alias("times")))
    blocks = materialize(keys.join(shared.select("key", "first", "times"), "key"), "blocks")

    wanted = blocks.select("id").distinct()
    sets = materialize(join_dimension(docs.select("doc_id", "text"), wanted.withColumnRenamed("id", "doc_id"), "doc_id")
                       .mapInArrow(_sets(width), "id long, shingles binary").dropDuplicates(["id"]), "shingle-sets")
    nearest = (blocks.where("id != first").groupBy("id", "first").agg(F.sum("times").alias("n"))
               .groupBy("id").agg(F.max_by("first", F.struct("n", -F.col("first"))).alias("b")))
    stars = materialize(_verified(nearest.withColumnRenamed("id", "a"), sets, percent), "star-links")

    centres = stars.select(F.col("b").alias("id"), F.lit(True).alias("centre")).distinct()
    labels = (wanted.join(stars.select(F.col("a").alias("id"), "b"), "id", "left").join(centres, "id", "left")
              .select("id", F.when(F.col("centre"), F.col("id")).otherwise(F.coalesce("b", "id")).alias("label")))
    tiles = materialize(_tiles(blocks.select("key", "id").join(labels, "id")), "tiles")
    maps = members.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "bitmap")
    # Small tiles are handed to Python in bundles of about the size of a large one.
    bundles = F.greatest(F.lit(1), F.lit(tiles.count()) / TILE_ROWS).cast("long")
    candidates = (tiles.join(maps, "id").groupBy(F.pmod(F.xxhash64("key", "tile"), bundles).alias("bundle"))
                  .applyInPandas(_bundle_pairs(percent), "a long, b long").distinct())
    rest = _verified(candidates, sets, percent)
    components = connected_components(stars.unionByName(rest), "a", "b")
    found = (classes.join(components, F.col("id") == F.col("node"), "left")
             .select(*digest, F.coalesce("component", "id").alias("component_id")))
    return (signatures.join(found, digest, "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                    .alias("component_id")))


def linked_documents(spark, sf_dir: str) -> DataFrame:
    """Components of near-equal documents: 5-word shingles, similarity 0.8."""
    return jaccard_components(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def keep_first(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """`docs` with one document of each component kept, that with the smallest
    doc_id. Documents without words or id stay."""
    found = jaccard_components(docs, width, percent)
    dropped = found.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
