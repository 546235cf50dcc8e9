"""Session helpers.

``new_session`` builds a session with the settings the jobs are written for:
UTC session time zone, adaptive query execution with partition coalescing and
skew-join splitting, and Arrow for the few Python crossings.  On a cluster the
session normally comes from the launcher; the jobs only rely on the time zone.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def new_session(master: str | None = None, app: str = "shelfline", shuffle_partitions: int | None = None,
                extra: dict | None = None) -> SparkSession:
    """Return a session configured for the catalog jobs."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints and job state.

    Reads ``spark.checkpoint.dir`` from the session.  Only when it is unset on
    a local master (a laptop or a test) is a fresh private folder created and
    set; a cluster has to name a folder that all its machines share.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if conf_dir:
        return conf_dir
    if spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="shelfline-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def state_path(spark: SparkSession, name: str) -> str:
    """A path for job state (stream progress, snapshots) under the checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), name)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can reach (local, HDFS, object stores)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def last_batch(spark: SparkSession, path: str) -> int | None:
    """The highest ``batch_id=<n>`` folder under ``path``, or None if there is none."""
    if not path_exists(spark, path):
        return None
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    names = [f.getPath().getName() for f in hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)]
    return max((int(n.removeprefix("batch_id=")) for n in names if n.startswith("batch_id=")), default=None)


def stream_reader(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None):
    """A streaming Parquet source over ``path`` (a folder of files, or a single file).

    The file source watches folders; a single-file table is read by watching
    its folder with a file-name filter.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(hpath) and not fs.getFileStatus(hpath).isDirectory():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(str(hpath.getParent()))
    return reader.parquet(path)
