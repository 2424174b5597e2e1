"""Monthly files arriving as a stream give the same silver table as the one-pass history."""

from pyspark.sql import functions as F

from meterline.model import YELLOW
from meterline.operators.cleaning import silver_history
from meterline.plans.data import TripData
from meterline.streaming.ingest import ingest_trip_stream
from tests.oracle import normalized


def test_stream_of_monthly_files_builds_silver_and_restarts(spark, data_dir, workdir):
    import os

    raw = TripData(spark, os.path.join(data_dir, "sf0.001")).raw(YELLOW)
    months = ["2025-09", "2025-10", "2025-11"]
    landing = f"{workdir}/landing"
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    for m in months[:2]:
        raw.where(F.col("file_month") == m).coalesce(1).write.mode("append").parquet(landing)
    ingest_trip_stream(spark, landing, YELLOW, f"{workdir}/wh", f"{workdir}/ckpt", keep_daily=True)
    raw.where(F.col("file_month") == months[2]).coalesce(1).write.mode("append").parquet(landing)
    wh = ingest_trip_stream(spark, landing, YELLOW, f"{workdir}/wh", f"{workdir}/ckpt", keep_daily=True)
    expected = silver_history(raw.where(F.col("file_month").isin(months)), YELLOW)
    assert normalized(wh.read_table("yellow_silver").collect()) == normalized(expected.collect())
    day = lambda c: F.substring(F.col(c).cast("string"), 1, 10)
    daily = wh.read_table("fct_daily_distribution").select(day("pickup_day"), "total_trips").collect()
    counted = expected.where("pickup_datetime IS NOT NULL").groupBy(day("pickup_datetime")).count().collect()
    spark.conf.set("spark.sql.session.timeZone", before)
    assert sorted(map(tuple, daily)) == sorted(map(tuple, counted))
