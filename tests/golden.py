"""Hand-built trip rows with hand-derived results.

All rows are made up for the tests. The run period is 2025-11; every row has
extra 2, the other fees 0, cbd_congestion_fee NULL and codes 1 unless stated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from meterline.model import GREEN_RAW_SCHEMA, YELLOW_RAW_SCHEMA


def ts(month: int, day: int, hour: int, minute: int = 0, year: int = 2025) -> dt.datetime:
    return dt.datetime(year, month, day, hour, minute)


# (name, vendor, pickup, dropoff, PU, DO, passengers, distance, fare, tip, total)
YELLOW_ROWS = [
    ("y1", 1, ts(11, 3, 8), ts(11, 3, 8, 20), 31, 32, 1, 10.0, 40.0, 8.0, 50.0),
    ("y2", 1, ts(11, 3, 8), ts(11, 3, 8, 20), 31, 32, 1, 10.0, -40.0, -8.0, -50.0),
    ("y3", 2, ts(11, 3, 8, 30), ts(11, 3, 8, 55), 31, 32, 2, 6.0, 50.0, 0.0, 52.0),
    ("y4", 2, ts(11, 3, 17), ts(11, 3, 17, 30), 31, 32, 0, 0.0, 30.0, 6.0, 38.0),
    ("y5", 6, ts(11, 4, 23), ts(11, 4, 23, 10), 33, 34, None, None, 0.0, 0.0, 2.0),
    ("y6", 9, ts(10, 31, 23, 50), ts(11, 1, 0, 10), 32, 33, 3, 2.0, 10.0, 2.0, 14.0),
    ("y7", None, ts(11, 5, 12), ts(11, 5, 12, 10), 33, 33, 1, 1.0, 5.0, 0.0, 7.0),
    ("y8", 1, ts(9, 1, 12), ts(9, 1, 12, 10), 33, 33, 1, 1.0, 5.0, 0.0, 7.0),
    ("y9", 7, ts(11, 5, 12), ts(11, 5, 12, 10), 999, 33, 11, -1.0, -20.0, 0.0, -22.0),
]
GREEN_ROWS = [
    ("g1", 2, ts(11, 3, 6), ts(11, 3, 6, 10), 35, 35, 1, 0.0, 8.0, 1.0, 11.0),
]

# Invented zones: those the trips above use, a name that two boroughs share, and zones outside the city.
ZONES = [
    (31, "Saltmarsh", "Ropewalk", "Inner Zone"),
    (32, "Saltmarsh", "Chapel Steps", "Inner Zone"),
    (33, "Saltmarsh", "Fairground", "Edge Zone"),
    (34, "Upper Dene", "Fairground", "Edge Zone"),
    (35, "Upper Dene", "Balloon Meadow", "Edge Zone"),
    (264, "Unknown", "N/A", "N/A"),
    (265, "N/A", "Other Towns", "N/A"),
]


def yellow_raw(spark: SparkSession, rows=YELLOW_ROWS, file_month: str = "2025-11"):
    data = [
        (v, pu, do, p, d, 1, "N", a, b, 1, fare, 2.0, 0.0, tip, 0.0, 0.0, total, 0.0, 0.0, None, file_month)
        for (_n, v, pu, do, a, b, p, d, fare, tip, total) in rows
    ]
    return spark.createDataFrame(data, YELLOW_RAW_SCHEMA)


def green_raw(spark: SparkSession, rows=GREEN_ROWS, file_month: str = "2025-11"):
    data = [
        (v, pu, do, "N", 1, a, b, p, d, fare, 2.0, 0.0, tip, 0.0, None, 0.0, total, 1, 1, 0.0, None, file_month)
        for (_n, v, pu, do, a, b, p, d, fare, tip, total) in rows
    ]
    return spark.createDataFrame(data, GREEN_RAW_SCHEMA)


def zones(spark: SparkSession):
    from meterline.model import ZONE_SCHEMA

    return spark.createDataFrame(ZONES, ZONE_SCHEMA)


def write_tables(spark: SparkSession, root: str, yellow=None, green=None) -> str:
    """Write golden raw tables as ``<root>/<table>.parquet`` and return ``root``."""
    (yellow if yellow is not None else yellow_raw(spark)).write.mode("overwrite").parquet(f"{root}/yellow_tripdata.parquet")
    (green if green is not None else green_raw(spark)).write.mode("overwrite").parquet(f"{root}/green_tripdata.parquet")
    zones(spark).write.mode("overwrite").parquet(f"{root}/taxi_zones.parquet")
    return root
