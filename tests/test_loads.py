"""Keyed loads into stored tables: reruns, corrections, vanished keys, new columns, resumes."""

import datetime as dt

import glob
import shutil

import pytest
from pyspark.sql import functions as F

from meterline.model import GREEN, YELLOW, Period
from meterline.operators import marts
from meterline.operators.cleaning import silver_batch
from meterline.operators.marts import Scope
from meterline.plans import jobs
from meterline.sources.warehouse import Warehouse
from tests import golden
from tests.oracle import normalized

P = Period(2025, 11)


def _rows(df):
    return normalized([tuple(r) for r in df.collect()])


def test_mart_batch_keeps_absent_keys(spark, workdir):
    trips = marts.union_services(silver_batch(golden.yellow_raw(spark), YELLOW, P), silver_batch(golden.green_raw(spark), GREEN, P))
    daily = marts.daily_distribution(trips, Scope.incremental(P))
    wh = Warehouse(spark, f"{workdir}/wh")
    wh.write_full(daily, "fct_daily_distribution")
    batch = daily.where(F.dayofmonth("pickup_day") != 4).withColumn("total_trips", F.col("total_trips") + 10)
    wh.replace_by_key(batch, "fct_daily_distribution")
    wh.replace_by_key(batch, "fct_daily_distribution")
    got = {(r[0], r[1].day): r[2] for r in wh.read_table("fct_daily_distribution").collect()}
    assert got == {("Yellow", 3): 13, ("Yellow", 4): 1, ("Yellow", 5): 11, ("Green", 3): 11}


def test_batch_without_a_stored_column_keeps_types_and_other_rows(spark, workdir):
    wh = Warehouse(spark, f"{workdir}/wh")
    silver = silver_batch(golden.yellow_raw(spark), YELLOW, P)
    wh.write_full(silver, "yellow_silver")
    batch = silver.where(F.col("pickup_location_id") == 33).drop("extra").withColumn("imputed_passenger_count", F.lit(3))
    wh.replace_by_key(batch, "yellow_silver")
    table = wh.read_table("yellow_silver")
    assert table.dtypes == silver.dtypes and table.count() == 6
    assert {(r.extra, r.imputed_passenger_count) for r in table.where("pickup_location_id = 33").collect()} == {(None, 3.0)}
    # Stored rows that stay are written beside the batch, which is not written again.
    assert _rows(table.where("pickup_location_id <> 33")) == _rows(silver.where("pickup_location_id <> 33"))


def test_new_column_is_appended(spark, workdir):
    wh = Warehouse(spark, f"{workdir}/wh")
    stored = silver_batch(golden.yellow_raw(spark), YELLOW, P)
    wh.write_full(stored.drop("cbd_congestion_fee"), "yellow_silver")
    batch = stored.where(F.col("pickup_location_id") == 31).withColumn("cbd_congestion_fee", F.lit(0.75))
    wh.replace_by_key(batch, "yellow_silver")
    out = wh.read_table("yellow_silver")
    assert out.columns[-1] == "cbd_congestion_fee"
    assert dict(out.dtypes)["trip_distance"] == "decimal(18,3)"
    fees = {r["pickup_location_id"]: r["cbd_congestion_fee"] for r in out.collect()}
    assert fees[31] == 0.75 and fees[33] is None and out.count() == 6


def test_interrupted_overwrite_is_finished_on_recovery(spark, workdir, monkeypatch):
    wh = Warehouse(spark, f"{workdir}/wh")
    silver = silver_batch(golden.yellow_raw(spark), YELLOW, P)
    wh.write_full(silver.where(F.col("pickup_location_id") != 31), "yellow_silver")
    expected = _rows(silver)

    def stop(self, name, source):
        raise RuntimeError("stopped while overwriting partitions")

    monkeypatch.setattr(Warehouse, "_overwrite_partitions", stop)
    try:
        wh.replace_by_key(silver, "yellow_silver")
    except RuntimeError:
        pass
    monkeypatch.undo()
    assert wh.read_table("yellow_silver").count() == 3
    assert len(wh.recover_interrupted()) == 1
    assert _rows(wh.read_table("yellow_silver")) == expected
    assert wh.recover_interrupted() == []


def test_load_after_an_interrupted_one_neither_loses_nor_reverts_trips(spark, workdir, monkeypatch):
    silver = silver_batch(golden.yellow_raw(spark), YELLOW, P)
    newer = silver.withColumn("total_amount", F.lit(999.0))
    for full in (False, True):
        wh = Warehouse(spark, f"{workdir}/wh-{full}")
        wh.write_full(silver, "yellow_silver")

        def stop(self, name, source, wh=wh):
            shutil.rmtree(next(iter(glob.glob(f"{wh.path(name)}/_month=*"))))  # stopped between removing and adding
            raise RuntimeError("stopped")

        monkeypatch.setattr(Warehouse, "_overwrite_partitions", stop)
        with pytest.raises(RuntimeError):
            wh.replace_by_key(silver.limit(1), "yellow_silver")
        monkeypatch.undo()
        if full:
            wh.write_full(newer, "yellow_silver")
        else:
            wh.replace_by_key(newer, "yellow_silver")
        assert wh.recover_interrupted() == []
        assert _rows(wh.read_table("yellow_silver")) == _rows(newer)


def test_mart_jobs_replace_keys_in_a_given_warehouse(spark, workdir):
    src = golden.write_tables(spark, f"{workdir}/src")
    wh = Warehouse(spark, f"{workdir}/marts")
    loaded = _rows(jobs.daily_distribution_mart(spark, src, P, wh.root))
    # A stored day the job does not load, and a wrong count on one that it does.
    table = wh.read_table("fct_daily_distribution")
    wrong = table.limit(1).withColumn("total_trips", F.lit(999).cast("long"))
    other = wrong.withColumn("pickup_day", F.expr("TIMESTAMP_NTZ '2025-10-05 00:00:00'"))
    wh.delete_insert(wrong.union(other), "fct_daily_distribution")
    assert _rows(jobs.daily_distribution_mart(spark, src, P, wh.root)) == loaded
    stored = wh.read_table("fct_daily_distribution")
    assert [r["total_trips"] for r in stored.where("month(pickup_day) = 10").collect()] == [999]
    assert stored.count() == len(loaded) + 1


def test_months_are_gathered_before_a_partitioned_write(spark, workdir):
    src = golden.write_tables(spark, f"{workdir}/src")
    wh = Warehouse(spark, f"{workdir}/marts")
    daily = jobs.daily_distribution_mart(spark, src, P).repartition(8)
    wh.write_full(daily, "fct_daily_distribution")
    assert len(glob.glob(f"{wh.path('fct_daily_distribution')}/_month=2025-11/*.parquet")) == 1
