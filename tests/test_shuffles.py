"""What is moved and stored on the way: each row once and in a short form, with the same results. All rows are made up for the tests."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from statistics import median

from pyspark.sql import functions as F

from meterline.functions.columns import surrogate_key
from meterline.model import YELLOW
from meterline.operators.medians import route_median_distance
from meterline.streaming.demand import first_deliveries
from tests.golden import ts


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_route_medians_move_distances_once(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["2025-01", "2025-02"]), rng.choice([1, 2, None]), rng.choice([1, 2]), Decimal(rng.randint(0, 9))) for _ in range(300)]
    table = spark.createDataFrame(rows, "file_month string, pickup_location_id int, dropoff_location_id int, trip_distance decimal(18,3)")
    medians = route_median_distance(table, ["file_month"], tasks=3)
    assert plan(medians).count("Exchange ") == 1
    expected = defaultdict(list)
    for month, start, end, distance in rows:
        if start and distance:
            expected[month, start, end].append(distance)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in medians.collect()} == {k: (median(v), len(v)) for k, v in expected.items()}


def test_first_deliveries_move_rows_without_ids(spark):
    rng = random.Random(5)
    rows = [(rng.choice([1, 2, None]), rng.choice([ts(5, 1, 8), ts(5, 2, 8), None]), rng.choice([ts(5, 2, 9), None]), rng.choice([1, None]), 2, rng.choice(["2025-05", "2025-06", "2025-07"])) for _ in range(60)]
    names = ["VendorID", YELLOW.pickup_col, YELLOW.dropoff_col, "PULocationID", "DOLocationID"]
    table = spark.createDataFrame(rows, f"VendorID int, {names[1]} timestamp_ntz, {names[2]} timestamp_ntz, PULocationID int, DOLocationID int, file_month string")
    first = first_deliveries(table, YELLOW)
    moved = plan(first)
    assert moved.count("Exchange ") == 1 and "md5" not in moved[moved.index("Exchange "):]
    ids = table.select(surrogate_key(*names), F.col(names[1]), "file_month").where(F.col("VendorID").isNotNull() & F.col(names[1]).isNotNull()).collect()
    expected = {}
    for trip, pickup, month in ids:
        expected[trip, pickup] = min(month, expected.get((trip, pickup), month))
    assert Counter(tuple(r) for r in first.collect()) == Counter((*k, v) for k, v in expected.items())
