"""Raw and zone readers: declared types, case-insensitive names, missing fee columns, failures."""

import datetime as dt

import pytest
import glob
import os

from pyspark.sql import functions as F

from meterline.model import YELLOW, Period
from meterline.sources.trips import (
    RawSchemaError,
    assert_unique_zone_ids,
    load_zone_lookup,
    project_zones,
    read_raw_trips,
    scan_monthly_trips,
)
from tests import golden


def test_missing_fee_column_reads_as_null_and_names_match_case_insensitively(spark, workdir):
    raw = golden.yellow_raw(spark).drop("cbd_congestion_fee", "airport_fee").withColumnRenamed("VendorID", "vendorid")
    raw = raw.withColumn("passenger_count", F.col("passenger_count").cast("int"))
    raw.write.parquet(f"{workdir}/y")
    df = read_raw_trips(spark, f"{workdir}/y", YELLOW)
    assert [f.name for f in df.schema.fields] == [f.name for f in YELLOW.raw_schema.fields]
    assert dict(df.dtypes)["passenger_count"] == "bigint"
    rows = df.collect()
    assert all(r["cbd_congestion_fee"] is None and r["airport_fee"] is None for r in rows)
    assert sorted(r["VendorID"] for r in rows if r["VendorID"] is not None) == [1, 1, 1, 2, 2, 6, 7, 9]


def test_incompatible_or_missing_required_column_fails(spark, workdir):
    bad = golden.yellow_raw(spark).withColumn("trip_distance", F.lit("far"))
    bad.write.parquet(f"{workdir}/bad")
    with pytest.raises(RawSchemaError):
        read_raw_trips(spark, f"{workdir}/bad", YELLOW)
    golden.yellow_raw(spark).drop("PULocationID").write.parquet(f"{workdir}/missing")
    with pytest.raises(RawSchemaError):
        read_raw_trips(spark, f"{workdir}/missing", YELLOW)


def test_monthly_scan_reads_one_file_month(spark, workdir):
    nov = golden.yellow_raw(spark)
    dec = golden.yellow_raw(spark, file_month="2025-12")
    nov.unionByName(dec).write.partitionBy("file_month").parquet(f"{workdir}/parted")
    df = scan_monthly_trips(spark, f"{workdir}/parted", YELLOW, Period(2025, 11))
    assert df.count() == len(golden.YELLOW_ROWS)
    assert {r[0] for r in df.select("file_month").distinct().collect()} == {"2025-11"}
    assert df.where(F.col("tpep_pickup_datetime") == dt.datetime(2025, 11, 3, 8)).count() == 2


def test_zone_csv_keeps_text_exactly(spark, workdir):
    path = f"{workdir}/zones.csv"
    # Zones made up for the test: a comma, a slash and an apostrophe in names, a name used twice, and N/A as text.
    text = (
        '"LocationID","Borough","Zone","service_zone"\r\n'
        '12,"Upper Dene","Kiln, Old Side","Edge Zone"\r\n'
        '9,"Saltmarsh","Pilot\'s Row/Wharf","Inner Zone"\r\n'
        '264,"Unknown","N/A","N/A"\r\n'
        '40,"Saltmarsh","Fairground","Inner Zone"\r\n'
        '41,"Upper Dene","Fairground","Edge Zone"\r\n'
    )
    with open(path, "w", newline="") as fh:
        fh.write(text)
    zones = load_zone_lookup(spark, path)
    assert_unique_zone_ids(zones)
    rows = {r["location_id"]: r for r in project_zones(zones).collect()}
    assert {k: r["zone"] for k, r in rows.items()} == {12: "Kiln, Old Side", 9: "Pilot's Row/Wharf", 264: "N/A", 40: "Fairground", 41: "Fairground"}
    assert rows[264]["service_zone"] == "N/A" and rows[41]["borough"] == "Upper Dene"


def test_repeated_zone_id_fails(spark):
    from meterline.model import ZONE_SCHEMA

    zones = spark.createDataFrame([(1, "A", "x", "N/A"), (1, "B", "y", "N/A")], ZONE_SCHEMA)
    with pytest.raises(ValueError):
        assert_unique_zone_ids(zones)


def test_folder_of_published_files_keeps_every_column(spark, workdir):
    from tests import golden

    raw = golden.yellow_raw(spark).drop("file_month")
    folder, early = f"{workdir}/published", raw.drop("cbd_congestion_fee").withColumn("passenger_count", F.col("passenger_count").cast("int"))
    for month, rows in (("2024-11", early), ("2025-11", raw.withColumn("cbd_congestion_fee", F.lit(0.75)))):
        rows.coalesce(1).write.parquet(f"{workdir}/{month}")
        os.makedirs(folder, exist_ok=True)
        os.link(glob.glob(f"{workdir}/{month}/*.parquet")[0], f"{folder}/yellow_tripdata_{month}.parquet")
    got = read_raw_trips(spark, folder, YELLOW).groupBy("file_month").agg(F.count("*"), F.sum("cbd_congestion_fee"), F.sum("passenger_count")).collect()
    count, people = raw.count(), raw.agg(F.sum("passenger_count")).first()[0]
    assert {tuple(r) for r in got} == {("2024-11", count, None, people), ("2025-11", count, 0.75 * count, people)}
