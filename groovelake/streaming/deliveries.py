"""Structured Streaming jobs over arriving delivery files.

Deliveries land in a folder as one Parquet file per delivered CSV file, in
arrival order; the file source picks them up oldest first, as many per
micro-batch as fit a bounded size. A backlog of many small deliveries thus
takes few batches, and no batch reads what all batches before it wrote. Each
job checkpoints its progress under a checkpoint
folder, and every sink write is keyed by the micro-batch id:

* a batch writes to `<table>/batch_id=<n>` with overwrite, so a batch that
  is re-run after a stop replaces its own output instead of adding to it;
* running state (the runs of the current catalogue, merged files, per-day
  counts) is versioned the same way: batch n reads the newest complete
  version below n and writes version n.

Together with Spark's offset and commit logs this gives exactly-once
results: after a stop and restart no record is lost or written twice.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from groovelake.operators import gold, validate, versions
from groovelake.operators.joins import join_dimension
from groovelake.sources.feeds import LOADER_COLUMNS, empty_as_null, string_schema, write_table

# Bytes of delivery files taken into one micro-batch.
BATCH_BYTES = 512 * 1024 ** 2
# So many runs of the same level are merged into one of the next level.
RUNS_PER_LEVEL = 4

_BATCH_DIR = re.compile(r"^batch_id=(\d+)$")


def raw_schema(columns: list[str]) -> T.StructType:
    schema = string_schema(columns)
    for c in LOADER_COLUMNS:
        schema = schema.add(c, T.LongType(), False)
    return schema


def delivery_stream(spark: SparkSession, landing_dir: str, columns: list[str],
                    files_per_batch: int | None = None, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Stream of raw records from delivery files landing in `landing_dir`,
    oldest file first; empty text reads as NULL. A micro-batch takes the files
    that fit `bytes_per_batch`, at least one, or exactly `files_per_batch`."""
    limit = (("maxBytesPerTrigger", bytes_per_batch) if files_per_batch is None
             else ("maxFilesPerTrigger", files_per_batch))
    stream = spark.readStream.schema(raw_schema(columns)).option(*limit).parquet(landing_dir)
    return stream.select(*[empty_as_null(c) for c in columns], *LOADER_COLUMNS)


# ------------------------------------------------------- batch storage ----

def batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _batches(spark: SparkSession, root: str, below: int | None = None) -> Iterator[int]:
    """Batch ids under `root` whose write finished (has a _SUCCESS marker), newest first."""
    fs, hpath, jvm = _fs(spark, root)
    found = [_BATCH_DIR.match(status.getPath().getName()) for status in fs.listStatus(hpath)] if fs.exists(hpath) else []
    for i in sorted((int(m.group(1)) for m in found if m), reverse=True):
        if (below is None or i < below) and fs.exists(jvm.org.apache.hadoop.fs.Path(batch_path(root, i), "_SUCCESS")):
            yield i


def complete_batches(spark: SparkSession, root: str) -> list[int]:
    """Ids of all finished batches under `root`, in order."""
    return sorted(_batches(spark, root))


def latest_version(spark: SparkSession, root: str, below: int | None = None) -> DataFrame | None:
    """The newest complete version under `root` (below batch `below`)."""
    newest = next(_batches(spark, root, below), None)
    return None if newest is None else spark.read.parquet(batch_path(root, newest))


def read_batches(spark: SparkSession, root: str) -> DataFrame | None:
    """Union of all complete batch outputs under `root`."""
    ids = complete_batches(spark, root)
    if not ids:
        return None
    return spark.read.parquet(*[batch_path(root, i) for i in ids])


def _start(stream: DataFrame, fn, checkpoint: str, output_mode: str = "append",
           available_now: bool = True) -> StreamingQuery:
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint).foreachBatch(fn))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# -------------------------------------------------------- silver tracks ----

def silver_stream(stream: DataFrame, out_dir: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Append valid records to `out_dir/silver` and rejected ones (with
    reason) to `out_dir/quarantine`, batch by batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        silver, rejected = validate.clean_tracks(batch)
        write_table(silver, batch_path(os.path.join(out_dir, "silver"), batch_id))
        write_table(rejected, batch_path(os.path.join(out_dir, "quarantine"), batch_id))
    return _start(stream, write, checkpoint, available_now=available_now)


def read_stream_table(spark: SparkSession, out_dir: str, table: str,
                      columns: list[str]) -> DataFrame | None:
    """A table appended by a streaming job, without its batch column."""
    df = read_batches(spark, os.path.join(out_dir, table))
    return None if df is None else df.select(*columns)


# --------------------------------------------------------------- upsert ----

def combine_versions(rows: DataFrame, key: str = "id") -> DataFrame:
    """Merge the winners of several runs: the latest version of a key wins,
    version counts add."""
    order = ["extracted_at", "file_id", "line_no"]
    payload = [c for c in rows.columns if c not in (key, *order, "versions")]
    merged = rows.groupBy(key).agg(F.max(F.struct(*order, *payload)).alias("v"), F.sum("versions").alias("versions"))
    return merged.select(key, "v.*", "versions").select(*rows.columns)


def _runs(spark: SparkSession, out_dir: str, below: int | None = None) -> dict[int, int] | None:
    """The batches whose runs make up the table, with their levels; None before the first batch."""
    layout = latest_version(spark, os.path.join(out_dir, "layout"), below)
    return None if layout is None else {r["version"]: r["level"] for r in layout.collect()}


def _read_runs(spark: SparkSession, out_dir: str, found: list[int]) -> DataFrame:
    return spark.read.parquet(*[batch_path(os.path.join(out_dir, "current"), i) for i in sorted(found)])


def upsert_stream(stream: DataFrame, files: DataFrame, out_dir: str, checkpoint: str,
                  clean=validate.silver_tracks, key: str = "id",
                  available_now: bool = True) -> StreamingQuery:
    """Merge valid records of each batch into the current table keyed by `key`.

    The table is kept as a few runs, each with one row per key, under
    `out_dir/current/batch_id=<n>`. A batch becomes a run of level 0. Once
    RUNS_PER_LEVEL runs share a level, they are merged into one run of the next
    level, so a row is rewritten only as often as there are levels, a number
    that grows with the logarithm of the batches. `out_dir/layout` records the
    runs that make up the table; that record makes a batch visible.
    `current_table` merges what keys the runs still share.

    A file already merged by an earlier batch is skipped, so replaying a
    delivery changes nothing.
    """
    merged_root = os.path.join(out_dir, "merged_files")

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = latest_version(spark, merged_root, below=batch_id)
        fresh = batch if done is None else batch.join(F.broadcast(done), "file_id", "left_anti")
        best = versions.latest_version(clean(fresh), files, key)
        runs = _runs(spark, out_dir, below=batch_id) or {}
        level, old = 0, []
        while len(alike := [v for v, at in runs.items() if at == level]) >= RUNS_PER_LEVEL - 1:
            level, old = level + 1, old + alike
        if old:
            best = combine_versions(_read_runs(spark, out_dir, old).unionByName(best), key)
        write_table(best, batch_path(os.path.join(out_dir, "current"), batch_id))
        seen = fresh.select("file_id").distinct()
        write_table((seen if done is None else seen.unionByName(done)).coalesce(1), batch_path(merged_root, batch_id))
        runs = {v: at for v, at in runs.items() if v not in old} | {batch_id: level}
        write_table(spark.createDataFrame(sorted(runs.items()), "version long, level int").coalesce(1),
                    batch_path(os.path.join(out_dir, "layout"), batch_id))
    return _start(stream, merge, checkpoint, available_now=available_now)


def current_table(spark: SparkSession, out_dir: str, key: str = "id") -> DataFrame | None:
    """The merged table, one row per `key`; None before the first batch."""
    runs = _runs(spark, out_dir)
    if runs is None:
        return None
    rows = _read_runs(spark, out_dir, list(runs))
    return rows if len(runs) == 1 else combine_versions(rows, key)


# ------------------------------------------------------- decade summary ----

def decade_summary_stream(stream: DataFrame, out_dir: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Running per-decade totals in Spark's state store (complete mode);
    every batch rewrites `out_dir/decade_summary` with the current totals."""
    base = gold.gold_base(validate.silver_tracks(stream))
    totals = base.groupBy("decade").agg(F.count(F.lit(1)).alias("total_tracks"),
                                        F.sum("popularity").alias("pop_sum"),
                                        F.count("popularity").alias("pop_n"))
    target = os.path.join(out_dir, "decade_summary")

    def publish(batch: DataFrame, batch_id: int) -> None:
        mean = F.col("pop_sum") / F.col("pop_n")
        write_table(batch.select("decade", "total_tracks",
                                 F.round(F.round(mean, 9), 2).alias("average_popularity"))
                    .orderBy("decade"), target)
    return _start(totals, publish, checkpoint, output_mode="complete", available_now=available_now)


# ---------------------------------------------------- per-day counts ----

def day_counts_stream(stream: DataFrame, files: DataFrame, out_dir: str, checkpoint: str,
                      allowance_hours: int = 72, available_now: bool = True) -> StreamingQuery:
    """Track records per UTC snapshot day in event time (`extracted_at` of
    their file). Records of files delivered more than `allowance_hours`
    after the end of their day are late: they go to `out_dir/late` and are
    counted apart. The arrival clock is the newest `delivered_at` seen; a day
    is emitted to `out_dir/emitted` once the clock passes its allowance.
    Running counts are versioned under `out_dir/state` (one row per day)."""
    state_root = os.path.join(out_dir, "state")
    allowance = F.make_interval(hours=F.lit(allowance_hours))

    def count(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        times = files.select("file_id", "extracted_at", "delivered_at")
        day = F.to_date("extracted_at")
        deadline = F.to_timestamp(F.date_add(day, 1)) + allowance
        recs = (join_dimension(batch, times, "file_id")
                .withColumns({"day": day, "late": F.col("delivered_at") > deadline}))
        write_table(recs.where("late"), batch_path(os.path.join(out_dir, "late"), batch_id))
        partial = recs.groupBy("day").agg(F.count_if(~F.col("late")).alias("on_time_records"),
                                          F.count_if(F.col("late")).alias("late_records"),
                                          F.max("delivered_at").alias("clock"))
        # A day was emitted by the batch that moved the clock past its allowance.
        due = F.to_timestamp(F.date_add("day", 1)) + allowance < F.col("clock")
        partial = partial.withColumn("emitted", F.lit(False))
        prev = latest_version(spark, state_root, below=batch_id)
        both = partial if prev is None else (
            prev.select("day", "on_time_records", "late_records", "clock", due.alias("emitted")).unionByName(partial))
        state = both.groupBy("day").agg(F.sum("on_time_records").alias("on_time_records"),
                                        F.sum("late_records").alias("late_records"),
                                        F.max("clock").alias("clock"), F.max("emitted").alias("emitted"))
        # The state holds one row per day, so a window over all of it is small.
        write_table(state.withColumn("clock", F.max("clock").over(Window.partitionBy())), batch_path(state_root, batch_id))
        state = spark.read.parquet(batch_path(state_root, batch_id))
        write_table(state.where(due & ~F.col("emitted")).select("day", "on_time_records"),
                    batch_path(os.path.join(out_dir, "emitted"), batch_id))
    return _start(stream, count, checkpoint, available_now=available_now)


def day_counts(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """Final per-day counts: the newest state version."""
    df = latest_version(spark, os.path.join(out_dir, "state"))
    return None if df is None else df.select("day", "on_time_records", "late_records")
