"""Token-id files: a corpus written as compressed ids in document order.

The files are Parquet files whose rows are segments: a run of consecutive
documents with their ids, their numbers of token ids, and one payload of the
adaptive range coder (`id_coder`). Spark's committer makes the writes safe when
executors are lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groovelake.llm.id_coder import decode_ids, encode_ids
from groovelake.llm.tokens import default_tokenizer, encoder
from groovelake.session import scratch_path

# A segment is closed once it holds this many ids.
SEGMENT_IDS = 4_000_000
# Texts are encoded together until they fill this many bytes.
_BATCH_BYTES = 4_000_000
# New words cost most of the time, and later segments repeat those of earlier ones.
_MEMORY_WORDS = 1_000_000
_SEGMENT = "part long, segment long, doc_ids array<long>, lengths array<long>, n_ids long, payload binary"


def _segments(tokenizer: str, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, segment = TaskContext.get().partitionId(), 0
        encode = encoder(tokenizer, _MEMORY_WORDS).encode
        docs: list = []
        coded: list[bytes] = []
        held = 0

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(coded), "<u4")
            return pa.RecordBatch.from_pydict({
                "part": [part], "segment": [segment], "doc_ids": pa.array([docs], pa.list_(pa.int64())),
                "lengths": pa.array([[len(c) // 4 for c in coded]], pa.list_(pa.int64())), "n_ids": [len(ids)],
                "payload": pa.array([encode_ids(ids)], pa.binary())})

        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
            filled = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // _BATCH_BYTES)) + 1
            for at, stop in pairwise([0, *filled.tolist(), batch.num_rows]):
                rows = batch.slice(at, stop - at)
                new = [c + end for c in encode(rows.column("text").to_pylist())]
                docs += rows.column("doc_id").to_pylist()
                coded += new
                held += sum(map(len, new)) // 4
                if held >= SEGMENT_IDS:
                    yield close()
                    docs, coded, held, segment = [], [], 0, segment + 1
        if docs:
            yield close()

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Encode every text (null: empty), append `end_id`, and write the ids to
    `path` in ascending doc_id order (null ids first). `docs` needs doc_id and
    text; other columns are ignored. An empty table writes files without rows."""
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id").mapInArrow(_segments(tokenizer, end_id), _SEGMENT).write.parquet(path))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            raw = decode_ids(row["payload"]).tobytes()
            ends = np.cumsum(row["lengths"])
            for at in range(0, len(ends), 1000):
                stop = ends[at:at + 1000].tolist()
                start = [0 if at == 0 else int(ends[at - 1]), *stop[:-1]]
                yield pa.RecordBatch.from_pydict({
                    "part": [row["part"]] * len(stop), "segment": [row["segment"]] * len(stop),
                    "doc_id": pa.array(row["doc_ids"][at:at + 1000], pa.int64()), "inner": start,
                    "ids": pa.array([raw[4 * a:4 * b] for a, b in zip(start, stop)], pa.binary())})


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it),
    ids (little-endian unsigned 32-bit). Checksums are verified."""
    files = spark.read.parquet(path)
    order = Window.orderBy("part", "segment").rowsBetween(Window.unboundedPreceding, -1)
    # One short row per few million ids is ordered here, not documents.
    offsets = files.select("part", "segment", F.coalesce(F.sum("n_ids").over(order), F.lit(0)).alias("base"))
    return (files.select("part", "segment", "doc_ids", "lengths", "payload")
            .mapInArrow(_documents, "part long, segment long, doc_id long, inner long, ids binary")
            .join(F.broadcast(offsets), ["part", "segment"])
            .select("doc_id", (F.col("base") + F.col("inner")).alias("start"), "ids"))


def token_file_digests(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and digest each
    document's ids: doc_id, start, n_tokens, ids_crc32."""
    path = scratch_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, tokenizer or default_tokenizer())
    return read_token_files(spark, path).select(
        "doc_id", "start", F.expr("length(ids) div 4").cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
