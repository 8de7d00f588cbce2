"""Near-duplicate vectors by spherical k-means cells and blocked cosine products.

Equal vectors are represented once. Spherical k-means, fitted on a sample whose
size follows the number of cells, gives each vector a home cell; a vector near
the border also visits neighbouring cells. Inside each cell, cosines come from
matrix products of blocks, each block pair in its own task, and a task returns
link counts and a spanning set of links rather than all pairs. Every reported
link has an exact double-precision cosine of at least the threshold.

The border between two cells covers four standard deviations (`BORDER_SIGMAS`)
of the difference that two vectors at the threshold show towards their centres.
That spread comes from the sample's covariance, so practically all links are
found on uneven vectors too; tests measure recall against brute force.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groovelake.operators.graph import connected_components
from groovelake.session import materialize

BLOCK_ROWS = 1024
BORDER_SIGMAS = 4.0
# Sampled vectors per cell when fitting the cell centres.
FIT_ROWS_PER_CELL = 32
# Sampled vectors, whatever the size of the table, that give the covariance.
COVARIANCE_ROWS = 4096
# Similarities to centres that a task holds at once.
PLACED_AT_ONCE = 1 << 22


def unit_rows(vectors) -> np.ndarray:
    """Vectors scaled to length one in double precision, safe for any magnitude."""
    x = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _fit_centres(vectors: DataFrame, rows: int, seed: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Unit centres of ceil(sqrt(rows)) cells and the covariance of the unit
    vectors, scaled to trace one; None when one block holds all rows."""
    if rows <= BLOCK_ROWS:
        return None
    cells = math.ceil(math.sqrt(rows))
    scale = F.array_max(F.transform("embedding", lambda v: F.abs(v.cast("double"))))
    sample = (vectors.sample(min(1.0, FIT_ROWS_PER_CELL * cells / rows), seed)
              .select(array_to_vector(F.transform("embedding", lambda v: v.cast("double") / scale)).alias("features")))
    model = KMeans(k=cells, distanceMeasure="cosine", initMode="random", maxIter=8, seed=seed).fit(sample)
    spread = vectors.sample(min(1.0, COVARIANCE_ROWS / rows), seed + 1).select("embedding").collect()
    covariance = np.atleast_2d(np.cov(unit_rows([r[0] for r in spread]), rowvar=False))
    return unit_rows(model.clusterCenters()), covariance / np.trace(covariance)


def _visits(x: np.ndarray, centres: np.ndarray, covariance: np.ndarray, threshold: float):
    """Home cell and visited cells of unit vectors, a slice of rows at a time."""
    turned = centres @ covariance
    own = (turned * centres).sum(axis=1)
    step = max(1, PLACED_AT_ONCE // len(centres))
    homes, visits = [], []
    for part in (x[i:i + step] for i in range(0, len(x), step)):
        near = part @ centres.T
        home = near.argmax(axis=1)
        variance = np.maximum(own[home][:, None] + own - 2 * turned[home] @ centres.T, 0)
        border = BORDER_SIGMAS * np.sqrt((1 - threshold) / 2 * variance)
        inside = near >= near.max(axis=1, keepdims=True) - border
        homes.append(home)
        visits += [np.flatnonzero(r).tolist() for r in inside]
    return np.concatenate(homes), visits


def _cells(fitted: tuple[np.ndarray, np.ndarray] | None, threshold: float):
    def run(batches):
        for rows in batches:
            if rows.empty:
                continue
            x = unit_rows(rows["embedding"])
            if fitted is None:
                home, visits = np.zeros(len(x), np.int64), [[0]] * len(x)
            else:
                home, visits = _visits(x, *fitted, threshold)
            yield pd.DataFrame({"id": rows["id"], "copies": rows["copies"], "home": home, "visits": visits,
                                "unit": [r.tobytes() for r in x]})
    return run


def _block_links(threshold: float):
    """Links between the two parts of a tile, or within its only part. A pair
    that meets in both its home cells counts in the smaller one."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        cell, p, q = (int(rows[c].iloc[0]) for c in ("cell", "p", "q"))
        x = np.stack([np.frombuffer(u) for u in rows["unit"]])
        ids, copies, home = (rows[c].to_numpy() for c in ("id", "copies", "home"))
        side = rows["part"].to_numpy()
        left, right = np.flatnonzero(side == p), np.flatnonzero(side == q)
        linked = x[left] @ x[right].T >= threshold
        if p == q:
            np.fill_diagonal(linked, False)
        linked &= (home[left] == cell)[:, None] | (home[right] == cell)[None, :]
        i, j = np.nonzero(linked)
        a, b = left[i], right[j]
        far = np.flatnonzero(home[a] != home[b])
        if len(far):
            visits = rows["visits"].tolist()
            for k in far.tolist():
                host, guest = (a[k], b[k]) if home[a[k]] == cell else (b[k], a[k])
                if home[guest] < cell and home[guest] in visits[host]:
                    linked[i[k], j[k]] = False
        # The smallest id reachable inside the tile, by repeated minimum over the links.
        root, top = ids.copy(), np.iinfo(np.int64).max
        while linked.any():
            new = root.copy()
            new[left] = np.minimum(new[left], np.where(linked, root[right][None, :], top).min(axis=1))
            new[right] = np.minimum(new[right], np.where(linked, new[left][:, None], top).min(axis=0))
            if (new == root).all():
                break
            root = new
        links = np.zeros(len(ids), dtype=np.int64)
        links[left] += linked @ copies[right]
        if p != q:
            links[right] += copies[left] @ linked
        some = links > 0
        return pd.DataFrame({"id": ids[some], "root": root[some], "links": links[some]})
    return run


def _links(vectors: DataFrame, threshold: float, seed: int) -> DataFrame:
    """Rows (id, root, links) for unique vectors of one dimension."""
    rows = vectors.count()
    placed = materialize(vectors.mapInPandas(
        _cells(_fit_centres(vectors, rows, seed), threshold),
        "id long, copies long, home long, visits array<long>, unit binary"), "vector-cells")
    visiting = placed.select("*", F.explode("visits").alias("cell"))
    parts = visiting.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("parts"))
    own = F.pmod(F.xxhash64("id"), F.col("parts"))
    tiles = (visiting.join(parts, "cell").withColumn("part", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .withColumn("p", F.least("part", "other")).withColumn("q", F.greatest("part", "other")))
    return tiles.groupBy("cell", "p", "q").applyInPandas(_block_links(threshold), "id long, root long, links long")


def near_duplicate_vectors(table: DataFrame, threshold: float = 0.9, seed: int = 1) -> DataFrame:
    """Link vectors with a cosine of at least `threshold` and keep one per group.

    `table` needs vec_id and embedding; other columns are ignored. Returns one
    row per input row: vec_id, n_links (other vectors linked directly),
    component_id (smallest vec_id that links reach, itself included), kept
    (vec_id = component_id). Vectors that are null, empty, zero or hold null or
    non-finite components link with nothing, nor do vectors of different
    lengths or those with a null vec_id.
    """
    bad = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = (F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & ~bad
              & F.exists("embedding", lambda v: v != 0))
    table = table.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    unique = materialize(table.where(usable).groupBy("embedding")
                         .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "unique-vectors")
    lengths = [r[0] for r in unique.select(F.size("embedding")).distinct().collect()]
    found = None
    for length in lengths:
        part = _links(unique.where(F.size("embedding") == length), threshold, seed)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return table.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                            F.col("vec_id").isNotNull().alias("kept"))
    found = materialize(found, "vector-links")
    components = connected_components(found, "id", "root")
    degrees = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = (unique.join(degrees, "id", "left").join(components, F.col("id") == F.col("node"), "left")
              .select("embedding", F.coalesce("component", "id").alias("component"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id"))
    return (table.withColumn("key", F.when(usable, F.col("embedding"))).join(
        groups.withColumnRenamed("embedding", "key"), "key", "left")
        .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))


def linked_vectors(spark, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.9."""
    return near_duplicate_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
