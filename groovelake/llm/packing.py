"""Packs documents into fixed-length token sequences with few sequences.

Only the histogram of piece lengths, which has at most `capacity` rows, goes to
the driver. There a plan is made by linear grouping: large lengths are split
into groups of equal cardinality and rounded up to their group's maximum;
configurations of these few sizes are chosen by a subset-sum search; the actual
lengths take the places of the rounded ones; and the small lengths then go by
best fit into the space left. The plan is a short list of runs of equal
sequences, which Spark joins back to the pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groovelake.llm.tokens import default_tokenizer, encoder
from groovelake.operators.joins import join_dimension
from groovelake.session import materialize

GROUPS = 256
# Lengths up to this share of a sequence count as small.
SMALL_SHARE = 1 / 3
_BATCH_DOCS = 128
_PIECES = "doc_id long, piece int, start long, length long, ids binary, part long, nth long"


def _pieces(tokenizer: str, end_id: int, capacity: int):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen, encode = TaskContext.get().partitionId(), Counter(), encoder(tokenizer).encode
        for batch in batches:
            for at in range(0, batch.num_rows, _BATCH_DOCS):
                rows = batch.slice(at, _BATCH_DOCS)
                out = []
                for doc, ids in zip(rows.column("doc_id").to_pylist(), encode(rows.column("text").to_pylist())):
                    ids += end
                    for k, start in enumerate(range(0, len(ids) // 4, capacity)):
                        cut = ids[4 * start:4 * (start + capacity)]
                        out.append((doc, k, start, len(cut) // 4, cut, part, seen[len(cut)]))
                        seen[len(cut)] += 1
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)],
                                                 names=[c.split()[0] for c in _PIECES.split(", ")])

    return run


def _configurations(sizes: list[int], counts: list[int], capacity: int) -> list[tuple[int, list[int]]]:
    """Runs (times, size numbers) that use up all counts. Each configuration
    takes the largest size left and the fullest completion by smaller ones,
    found by a subset-sum search over the sizes still available."""
    left, out = list(counts), []
    while any(left):
        first = next(i for i, n in enumerate(left) if n)
        room = capacity - sizes[first]
        how: list[tuple[int, int] | None] = [None] * (room + 1)
        reach = {0}
        for i in range(first, len(sizes)):
            uses = min(left[i] - (i == first), room // sizes[i])
            for _ in range(uses):
                new = {r + sizes[i] for r in reach if r + sizes[i] <= room} - reach
                if not new:
                    break
                for r in new:
                    how[r] = (i, r - sizes[i])
                reach |= new
        chosen, at = [first], max(reach)
        while at:
            chosen.append(how[at][0])
            at = how[at][1]
        need = Counter(chosen)
        times = min(left[i] // n for i, n in need.items())
        for i, n in need.items():
            left[i] -= n * times
        out.append((times, chosen))
    return out


def plan_sequences(histogram: dict[int, int], capacity: int, groups: int = GROUPS) -> list[tuple]:
    """Rows (length, base, each, times, sequence, offset): the pieces of that
    length with ranks base .. base + each * times - 1 go, `each` to a sequence,
    into `times` sequences from number `sequence`, from `offset` on."""
    small = int(capacity * SMALL_SHARE)
    large = [(n, histogram[n]) for n in sorted(histogram, reverse=True) if n > small]
    per_group = -(-sum(c for _, c in large) // groups) or 1
    sizes, members, room = [], [], 0
    for length, count in large:
        base = 0
        while count:
            if not room:
                sizes.append(length)
                members.append([])
                room = per_group
            take = min(room, count)
            members[-1].append([length, base, take])
            base, count, room = base + take, count - take, room - take
    # Classes of equal sequences: (space left, number, times, contents).
    classes: list[tuple] = []
    number = 0

    def add(space: int, times: int, contents: tuple) -> None:
        nonlocal number
        number += 1
        insort(classes, (space, number, times, contents))

    for times, chosen in _configurations(sizes, [sum(m[2] for m in g) for g in members], capacity):
        while times:
            # One slot may need a second run of its group when two slots share it.
            run = times
            for g, uses in Counter(chosen).items():
                run = min(run, max(1, members[g][0][2] // uses))
            contents = []
            for g in chosen:
                piece = members[g][0]
                if piece[2] < run:
                    run = 1
            for g in chosen:
                piece = members[g][0]
                contents.append((piece[0], piece[1], 1))
                piece[1], piece[2] = piece[1] + run, piece[2] - run
                if not piece[2]:
                    members[g].pop(0)
            add(capacity - sum(c[0] for c in contents), run, tuple(contents))
            times -= run
    for length in sorted((n for n in histogram if n <= small), reverse=True):
        base, count = 0, histogram[length]
        while count:
            at = bisect_left(classes, (length,))
            space, _, times, contents = classes.pop(at) if at < len(classes) else (capacity, 0, count, ())
            each = min(space // length, count)
            run = min(times, count // each)
            if run < times and contents:
                add(space, times - run, tuple((n, b + run * e, e) for n, b, e in contents))
            add(space - each * length, run, (*contents, (length, base, each)))
            base, count = base + each * run, count - each * run
    out, sequence = [], 0
    for _, _, times, contents in classes:
        offset = 0
        for length, base, each in contents:
            out.append((length, base, each, times, sequence, offset))
            offset += each * length
        sequence += times
    return out


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack all documents into sequences of at most `capacity` ids.

    `docs` needs doc_id and text (null: empty); other columns are ignored. Each
    text is encoded and `end_id` appended; only longer ones are cut. Returns a
    row per piece: doc_id, piece, start (the document's ids before it), length,
    ids (little-endian unsigned 32-bit), sequence_id, offset.
    """
    spark = docs.sparkSession
    pieces = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                         .mapInArrow(_pieces(tokenizer, end_id, capacity), _PIECES), "pieces")
    counts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    histogram = {r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("n")).collect()}
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    plan = spark.createDataFrame(plan_sequences(histogram, capacity),
                                 "length long, base long, each long, times long, sequence long, at long")
    rank = F.col("earlier") + F.col("nth") - F.col("base")
    # The plan has a few rows per length, however many documents there are.
    return (join_dimension(pieces, ranks, ["length", "part"])
            .join(F.broadcast(plan), "length").where((rank >= 0) & (rank < F.col("each") * F.col("times")))
            .select("doc_id", "piece", "start", "length", "ids",
                    (F.col("sequence") + F.floor(rank / F.col("each"))).alias("sequence_id"),
                    (F.col("at") + rank % F.col("each") * F.col("length")).alias("offset")))


def packed_digests(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2048 ids; digests stand for the ids."""
    packed = pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer or default_tokenizer())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
