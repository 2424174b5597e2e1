"""Helpers the text operators share: intermediate tables in shared storage and input columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to Parquet under the shared checkpoint folder and read it back.

    The result has no lineage: a lost executor costs a file read, not a new
    computation, and several readers share one computation.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` (a file or a folder) of a table folder."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def id_and_text(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Only the id (long) and the text (NULL read as empty), whatever other columns there are."""
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))


def in_order(rows: DataFrame, *order: str, name: str = "in-order") -> DataFrame:
    """``rows``, stored, with their ``position`` in ascending ``order`` (from 0; NULLs first).

    Each task sorts one range of the keys; only the sizes of the ranges are added up in one place.
    """
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()), name)
    sizes = placed.groupBy(F.shiftright("_at", 33).alias("_range")).agg(F.count("*").alias("_size"))
    before = sizes.select("_range", (F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")).alias("_before"))
    # One row for each task that wrote a range.
    placed = placed.withColumn("_range", F.shiftright("_at", 33)).join(F.broadcast(before), "_range")
    return placed.withColumn("position", F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))).drop("_range", "_at", "_before")


def about(rows: DataFrame, most: int, total: int) -> DataFrame:
    """About ``most`` of ``total`` rows of ``doc_id`` and ``text``, chosen by a hash; all if there are no more.

    Each task keeps its own share, so what is kept does not grow with the number of tasks.
    """
    part = F.pmod(F.xxhash64(F.lit("sample"), "doc_id", "text"), F.lit(1 << 40))
    return rows.filter(part < (most << 40) // total) if total > most else rows


def text_bytes(docs: DataFrame, text: str = "text") -> int:
    """Bytes of all texts, to choose how many parts a job is dealt into."""
    return docs.agg(F.sum(F.octet_length(text))).first()[0] or 0


def host_of(url: Column) -> Column:
    """Lower-case host of an address, empty where there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
