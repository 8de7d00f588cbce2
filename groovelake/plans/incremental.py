"""Incremental silver load: validate only delivered files not loaded yet.

Layout under the target folder:

    silver/run_id=<r>/...        valid records written by run r
    quarantine/run_id=<r>/...    rejected records (with reason) of run r
    loaded/run_id=<r>/...        file ids of run r: the run's commit record

A run writes its data first and its commit record last. Readers take only
runs with a commit record (partition pruning on `run_id`), so a run stopped
part-way leaves nothing visible; its files are simply never loaded and are
picked up by the next run under a new run id. Run ids are never reused.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.operators import validate
from groovelake.operators.joins import join_dimension
from groovelake.sources.feeds import write_table


def _paths(target: str) -> dict[str, str]:
    return {k: os.path.join(target, k) for k in ("silver", "quarantine", "loaded")}


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def loaded_files(spark: SparkSession, target: str) -> DataFrame:
    """(run_id, file_id) of every committed run."""
    path = _paths(target)["loaded"]
    if not _exists(spark, path):
        return spark.createDataFrame([], "file_id bigint, run_id string")
    return spark.read.parquet(path)


def pending_files(spark: SparkSession, files: DataFrame, target: str, entity: str = "tracks") -> DataFrame:
    """Delivered files of `entity` with no committed load."""
    done = loaded_files(spark, target).select("file_id")
    return files.where(F.col("entity") == entity).select("file_id").join(done, "file_id", "left_anti")


def load_run(spark: SparkSession, raw_tracks: DataFrame, files: DataFrame, target: str,
             max_files: int | None = None, commit: bool = True) -> int:
    """One incremental run: load up to `max_files` pending files (all when
    None). Returns the number of files committed. With `commit=False` the
    data is written but the run is left uncommitted, as a stopped run would
    leave it."""
    paths = _paths(target)
    todo = pending_files(spark, files, target).orderBy("file_id")
    if max_files is not None:
        todo = todo.limit(max_files)
    todo = todo.checkpoint()
    n = todo.count()
    if n == 0:
        return 0
    run_id = f"r{uuid.uuid4().hex}"
    records = join_dimension(raw_tracks, todo, "file_id", "left_semi")
    silver, rejected = validate.clean_tracks(records)
    write_table(silver, os.path.join(paths["silver"], f"run_id={run_id}"))
    write_table(rejected, os.path.join(paths["quarantine"], f"run_id={run_id}"))
    if not commit:
        return 0
    write_table(todo.select("file_id"), os.path.join(paths["loaded"], f"run_id={run_id}"))
    return n


def load_all(spark: SparkSession, raw_tracks: DataFrame, files: DataFrame, target: str,
             files_per_run: int | None = None) -> int:
    """Run until no pending file is left; returns the runs made.

    Each run scans the raw table once, so a smaller `files_per_run` loses less
    work when a run is stopped but reads more."""
    runs = 0
    while load_run(spark, raw_tracks, files, target, files_per_run) > 0:
        runs += 1
    return runs


def _committed(spark: SparkSession, target: str, table: str) -> DataFrame:
    # The join on the partition column lets Spark skip the folders of other runs.
    runs = loaded_files(spark, target).select("run_id").distinct()
    records = spark.read.parquet(_paths(target)[table])
    return join_dimension(records, runs, "run_id", "left_semi").drop("run_id")


def committed_silver(spark: SparkSession, target: str) -> DataFrame:
    """The silver rows of all committed runs."""
    return _committed(spark, target, "silver").select(*validate.SILVER_TRACK_COLUMNS)


def committed_quarantine(spark: SparkSession, target: str) -> DataFrame:
    return _committed(spark, target, "quarantine")
