"""From raw documents to training sequences, as stages that each read what the one before kept.

A stage takes ``(spark, docs, folder of tables)`` and returns documents with the
columns they came with; the last one returns packed sequences. Rows are told apart by
``doc_id``; where ids are repeated or NULL, each row is judged under a number of its own.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import leaks, near_copies, packing, personal_data, quality
from meterline.llm.jobs import default_tokenizer
from meterline.llm.tables import in_order, stored, table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _each_row(stage: Stage) -> Stage:
    """Let a stage that names what goes by ``doc_id`` decide on every row, whatever the ids.

    Filled, unique ids are used as they are. Otherwise the rows are numbered in the order of
    their ids, NULLs first, and the stage sees these numbers, the texts and, as ``own_id``, the ids.
    """

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
        if rows == ids:
            return stage(spark, docs, root)
        placed = in_order(docs.select("doc_id", F.struct(*docs.columns).alias("row")), "doc_id", name="numbered")
        return stage(spark, placed.select(F.col("position").alias("doc_id"), "row.text", F.col("doc_id").alias("own_id"), "row"), root).select("row.*")

    return run


def _labels(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Labels under the ids that ``docs`` has."""
    labels = table(spark, root, "labels")
    if docs.columns != ["doc_id", "text", "own_id", "row"]:
        return labels
    return labels.withColumnRenamed("doc_id", "own_id").join(docs.select("doc_id", "own_id"), "own_id").drop("own_id")


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose id is not in ``ids``.

    The written ids have a known size: Spark sends them to the texts while they are
    small and shuffles the texts only beyond its broadcast limit.
    """
    gone = stored(ids.select("doc_id").distinct(), "left-out")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


@_each_row
def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return _without(docs, quality.judge(docs, _labels(spark, docs, root)).filter(~F.col("kept")))


@_each_row
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of near copies, keep the document with the smallest id; a row without an id comes first."""
    return _without(docs, near_copies.near_copies(docs).filter("doc_id != component_id"))


@_each_row
def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return _without(docs, leaks.find_leaks(docs, table(spark, root, "benchmark")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data and secrets by their kind."""
    given = docs.withColumnRenamed("spans", "given_spans")  # the search names its own result so
    others = tuple(c for c in given.columns if c not in ("doc_id", "text", "n_chars"))
    masked = personal_data.find_personal_data(given, carry=others).withColumn("n_chars", F.length("text").cast("long"))
    return masked.drop("spans").withColumnRenamed("given_spans", "spans").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack all that is left into sequences of 1024 tokens."""
    return packing.pack(docs, default_tokenizer())


STAGES = [
    ("quality rules", keep_good_text),
    ("near copies", keep_one_of_each_group),
    ("benchmark leaks", drop_leaks),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of a folder of tables, each written before the next reads it."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
