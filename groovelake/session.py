"""Session settings and shared-storage helpers.

Jobs take their `SparkSession` from the caller. `build_session` is a
convenience for scripts and tests; on a cluster the launcher's session is used
as it is and only the settings below that are still unset get a value.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps and adaptive query execution
# (partition coalescing and skew-join splitting at run time).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "groovelake",
                  shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """Create or reuse a session with the defaults above."""
    builder = SparkSession.builder.master(master).appName(app)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    # In local mode every task runs inside the driver's heap.
    settings["spark.driver.memory"] = "12g"
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder named by `spark.checkpoint.dir`, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. A local one is created only for
    a single-machine master without a configured folder; on a cluster a
    machine-local folder would lose data, so a missing setting is an error."""
    root = checkpoint_root(spark)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="groovelake-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused path below the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Cut the lineage of `df`: write it once as Parquet under the shared
    checkpoint folder and return a frame reading it back. Unlike
    `DataFrame.checkpoint`, the plan is computed a single time, and the
    stored copy survives the loss of any executor."""
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Scratch:
    """Materialised frames of one job, with the ones no longer read deleted.

    `store` works like `materialize`. `drop` deletes the folder of a frame
    that this object wrote itself, through Spark's own file system client, so
    iterative jobs hold only their current round in the shared folder.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: dict[int, tuple[DataFrame, str]] = {}

    def store(self, df: DataFrame, label: str) -> DataFrame:
        path = scratch_path(self._spark, label)
        df.write.parquet(path)
        stored = self._spark.read.schema(df.schema).parquet(path)
        self._paths[id(stored)] = (stored, path)
        return stored

    def drop(self, stored: DataFrame) -> None:
        entry = self._paths.pop(id(stored), None)
        if entry is None:
            return
        jvm = self._spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(entry[1])
        path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
