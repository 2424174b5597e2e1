"""Monthly trip files ingested as a stream into the silver table.

The stream is one of files, not of rows: published files differ in columns and types,
and name their month only in their file name. Each micro-batch reads its new files like a
monthly load (medians from the whole month, latest file month wins per ``trip_id``)
and upserts them into the stored silver table by key inside ``foreachBatch``. A month
may come in several files: when another one arrives, the month is read again whole.
The stream's checkpoint records which files were processed, and the keyed upsert is
idempotent, so a restart neither loses nor doubles a month. Optionally the daily mart
is kept current: after each batch the days it touched are recounted from the stored
silver and replaced by key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.columns import pickup_day
from meterline.model import ServiceSpec
from meterline.operators import marts
from meterline.operators.cleaning import admitted_rows, silver_history
from meterline.operators.marts import Scope
from meterline.sources.trips import published_files, read_trip_files
from meterline.sources.warehouse import Warehouse, silver_table

DAILY_MART = "fct_daily_distribution"


def _apply_batch(warehouse: Warehouse, spec: ServiceSpec, batch: DataFrame, keep_daily: bool) -> None:
    table = silver_table(spec.key)
    if keep_daily:
        # A trip's pickup is part of its key, so the days a batch can change are the
        # pickup days of its own admitted rows. They stay in Spark: zoneless days have no
        # counterpart in Python that every session time zone reads alike.
        days = admitted_rows(batch, spec).where(F.col(spec.pickup_col).isNotNull())
        days = days.select(pickup_day(spec.pickup_col).alias("pickup_day")).distinct()
        months = [r[0] for r in days.select(F.substring(F.col("pickup_day").cast("string"), 1, 7)).distinct().collect()]
    warehouse.replace_by_key(silver_history(batch, spec), table, gathered=True)
    if not keep_daily or not months:
        return
    trips = marts.tag_service(warehouse.read_table(table, months), spec.label)
    counts = marts.daily_distribution(trips, Scope.history()).join(days, "pickup_day", "left_semi")
    warehouse.replace_by_key(counts.select("service_type", "pickup_day", "total_trips"), DAILY_MART)


def trips_of_new_files(spark: SparkSession, landing: str, paths: list[str], spec: ServiceSpec) -> DataFrame:
    """The rows of new files, with those of earlier files of the same months."""
    named = published_files(spark, landing, spec)
    names = {path.rsplit("/", 1)[1]: path for path in paths}
    months = {named[name] for name in names if name in named}
    whole = [f"{landing.rstrip('/')}/{name}" for name, month in named.items() if month in months]
    return read_trip_files(spark, whole + [path for name, path in names.items() if name not in named], spec)


def process_new_files(spark: SparkSession, landing: str, checkpoint: str, apply: Callable[[list[str]], None]) -> None:
    """Call ``apply`` with the paths of all files in ``landing`` that ``checkpoint`` doesn't list yet."""
    files = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
    stream = files.option("pathGlobFilter", "*.parquet").load(landing).select("path")  # contents are not read here

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        paths = sorted(row["path"] for row in batch.collect())
        if paths:
            apply(paths)

    stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def ingest_trip_stream(
    spark: SparkSession,
    landing: str,
    spec: ServiceSpec,
    warehouse_root: str,
    checkpoint: str,
    keep_daily: bool = False,
) -> Warehouse:
    """Process every file in ``landing`` not yet in ``checkpoint`` and return the warehouse.

    Runs with an ``availableNow`` trigger: all files present are processed
    and the query stops. Run it again when new files land.
    """
    warehouse = Warehouse(spark, warehouse_root)
    process_new_files(spark, landing, checkpoint, lambda paths: _apply_batch(warehouse, spec, trips_of_new_files(spark, landing, paths, spec), keep_daily))
    return warehouse
