"""Session-level helpers: shared scratch storage and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Upper bound on bytes for a join side that is broadcast; larger sides take a shuffle join.
BROADCAST_BYTES = 200 << 20
# Half of a stored trip is its id in hexadecimal digits, which Spark's default codec leaves at full length.
CODEC = "zstd"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at storage every executor can reach.
    Only a local-mode session without the setting gets a folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running storage jobs on a cluster")
    root = tempfile.mkdtemp(prefix="meterline-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    """The Hadoop file system serving ``path`` (local disk, HDFS or an object store) and the path object."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def path_version(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """(modification time, bytes, files) of a file or folder, to tell when its content changed."""
    fs, hpath = _fs(spark, path)
    summary = fs.getContentSummary(hpath)
    return int(fs.getFileStatus(hpath).getModificationTime()), int(summary.getLength()), int(summary.getFileCount())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (table metadata, progress markers), replacing it if present."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder (empty if it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run (a staging copy)."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


_PINNED = threading.local()


def _pins() -> list[DataFrame]:
    if not hasattr(_PINNED, "frames"):
        _PINNED.frames = []
    return _PINNED.frames


def release_pinned() -> None:
    """Unpersist the small join sides this thread pinned with ``broadcast_if_small``."""
    pins = _pins()
    while pins:
        pins.pop().unpersist()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result that several steps share to a folder of its own and read it from there.

    Spark fits the number of tasks to what is there, which it doesn't for persisted results, and
    a lost executor takes nothing with it.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", CODEC).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Broadcast ``df`` only after counting that its rows take at most ``limit`` bytes (32 a column).

    The side is persisted first so the count and the join share one
    computation. Beyond the limit the plain DataFrame is returned and Spark
    plans a shuffle join (with AQE free to re-plan at run time).
    """
    df = df.persist()
    _pins().append(df)
    if df.count() * 32 * len(df.columns) <= limit:
        return F.broadcast(df)
    return df
