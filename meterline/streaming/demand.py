"""Trips per hour, kept current while monthly trip files arrive.

A trip counts once, in the first file month that delivers it. Trips of that very month are
live. Late ones and those with a clock error go to a side table, where they can be looked
into. No watermark follows the pickup times: one clock far ahead would make a watermark
drop all that comes after it. What is remembered instead are the trips themselves, stored
by pickup month, so a batch reads only the months it touches.

Every write replaces by key and depends on the files alone. A batch that is repeated after
a stop therefore changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.columns import month_label, pickup_day, surrogate_key
from meterline.model import ServiceSpec
from meterline.session import stored
from meterline.sources.warehouse import Warehouse
from meterline.streaming.ingest import process_new_files, trips_of_new_files

HOURLY = "hourly_demand"
# Rows that one task looks for first deliveries in.
TASK_ROWS = 1_000_000


def first_deliveries(raw: DataFrame, spec: ServiceSpec) -> DataFrame:
    """(trip_id, pickup_datetime, file_month): the first month that delivers each trip with a vendor and a pickup time.

    Rows move once, without their ids, to tasks that hold a stretch of pickup times and a bounded number of
    rows each. So the trips can be stored by month without another shuffle.
    """
    known = raw.where(F.col("VendorID").isNotNull() & F.col(spec.pickup_col).isNotNull())
    identity = ["VendorID", spec.pickup_col, spec.dropoff_col, "PULocationID", "DOLocationID"]
    tasks = max(raw.sparkSession.sparkContext.defaultParallelism, known.count() // TASK_ROWS)
    first = known.select(*identity, "file_month").repartitionByRange(tasks, *identity[1:]).groupBy(*identity).agg(F.min("file_month").alias("file_month"))
    return first.select(surrogate_key(*identity).alias("trip_id"), F.col(spec.pickup_col).alias("pickup_datetime"), "file_month")


def _count_batch(warehouse: Warehouse, spec: ServiceSpec, raw: DataFrame) -> None:
    live, side = f"{spec.key}_live_trips", f"{spec.key}_side_trips"
    first = stored(first_deliveries(raw, spec), "deliveries")
    months = [r[0] for r in first.select(month_label("pickup_datetime")).distinct().collect()]
    known = [table for table in (live, side) if warehouse.exists(table)]
    for table in known:
        seen = warehouse.read_table(table, months).select("trip_id", F.col("file_month").alias("_seen"))
        # The same month again is a repeated batch or another part of the month: count it anew.
        first = first.join(seen, "trip_id", "left").where(F.coalesce(F.col("_seen") == F.col("file_month"), F.lit(True))).drop("_seen")
    if known:
        first = stored(first, "first-deliveries")  # the tables it was read from change below
    hour = pickup_day("pickup_datetime") + F.make_dt_interval(F.lit(0), F.hour("pickup_datetime"))
    counts = first.groupBy(F.lit(spec.label).alias("service_type"), hour.alias("pickup_hour"), "file_month").agg(F.count(F.lit(1)).alias("trips"))
    warehouse.replace_by_key(counts, HOURLY)
    on_time = F.col("file_month") == month_label("pickup_datetime")
    warehouse.replace_by_key(first.where(~on_time), side, gathered=not known)
    warehouse.replace_by_key(first.where(on_time), live, gathered=not known)


def count_trip_stream(spark: SparkSession, landing: str, spec: ServiceSpec, warehouse_root: str, checkpoint: str) -> Warehouse:
    """Count the trips of every file in ``landing`` that ``checkpoint`` doesn't list yet; files come in order of their months."""
    warehouse = Warehouse(spark, warehouse_root)
    process_new_files(spark, landing, checkpoint, lambda paths: _count_batch(warehouse, spec, trips_of_new_files(spark, landing, paths, spec)))
    return warehouse


def hourly_demand(warehouse: Warehouse) -> DataFrame:
    """Per service and pickup hour: trips delivered in their own month, and all others."""
    counts, on_time = warehouse.read_table(HOURLY), F.col("file_month") == month_label("pickup_hour")
    part = lambda condition: F.sum(F.when(condition, F.col("trips")).otherwise(F.lit(0)))
    return counts.groupBy("service_type", "pickup_hour").agg(part(on_time).alias("live_trips"), part(~on_time).alias("side_trips"))
