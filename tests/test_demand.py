"""Routes, trips under way, unusual days and revenue drivers on rows made up for the tests, by brute force or by hand."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from meterline.model import YELLOW
from meterline.operators.demand import route_flow_top, trips_in_progress, unusual_days
from meterline.operators.marts import TRIP_COLUMNS
from meterline.operators.revenue import net_revenue_by_month, revenue_change_drivers
from tests import golden
from tests.golden import ts


def trips_table(spark, rows):
    """Tagged trips from (service, pickup, from, to, distance, total)."""
    table = spark.createDataFrame(rows, "service_type string, pickup_datetime timestamp_ntz, pickup_location_id int, dropoff_location_id int, trip_distance decimal(18,3), total_amount double")
    for column in TRIP_COLUMNS:
        if column not in table.columns:
            table = table.withColumn(column, F.lit("x") if column == "payment_type" else F.lit(1.0))
    return table


def test_busiest_routes_with_ties_and_medians(spark):
    d = Decimal
    rows = [("Yellow", ts(5, 2, 8), 1, 2, d("1.000"), 5.0), ("Yellow", ts(5, 3, 8), 1, 2, d("2.001"), None), ("Yellow", ts(5, 3, 9), 1, 2, d("0.000"), 1.0)]
    rows += [("Yellow", ts(5, 4, 8), 2, 1, d("4.000"), None), ("Yellow", ts(5, 4, 9), 1, 1, None, 3.0), ("Yellow", ts(5, 4, 9), 1, 99, d("1.000"), 3.0)]
    rows += [("Yellow", None, 2, 2, d("1.000"), 3.0), ("Green", ts(5, 4, 9), 2, 2, d("1.000"), 3.0)]
    zones = spark.createDataFrame([(1, "A"), (2, "B")], "location_id int, zone string")
    got = sorted(tuple(r) for r in route_flow_top(trips_table(spark, rows), zones, k=2).collect())
    assert got == [
        ("Green", 2025, 5, 1, 2, "B", 2, "B", 1, d("1.000"), 3.0),
        ("Yellow", 2025, 5, 1, 1, "A", 2, "B", 3, d("1.500"), 6.0),
        ("Yellow", 2025, 5, 2, 1, "A", 1, "A", 1, None, 3.0),
    ]


def test_trips_in_progress_equal_brute_force(spark):
    rng = random.Random(2)
    base, minute = dt.datetime(2025, 3, 8, 20), dt.timedelta(minutes=1)
    rows = []
    for _ in range(300):
        start = base + rng.randint(0, 2000) * minute
        rows.append((rng.choice(["Yellow", "Green"]), start, start + rng.choice([-5, 0, 5, 30, 90, 1500]) * minute))
    rows += [("Green", None, base), ("Green", base, None)]
    got = {(r[0], r[1]): tuple(r)[2:] for r in trips_in_progress(spark.createDataFrame(rows, "service_type string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")).collect()}
    valid = [r for r in rows if r[1] and r[2] and r[2] > r[1]]
    started = Counter((s, a.replace(minute=0)) for s, a, _ in valid)
    assert set(got) == set(started)
    for (service, hour), count in started.items():
        at = [(sum(s == service and a <= t < b for s, a, b in valid), t) for t in (hour + i * minute for i in range(60))]
        peak = max(n for n, _ in at)
        assert got[service, hour] == (count, peak, min(t for n, t in at if n == peak))


def test_only_planted_days_are_unusual(spark):
    first = dt.date(2025, 1, 1)
    days = [(first + dt.timedelta(days=i), 100 + 10 * ((first + dt.timedelta(days=i)).weekday() == 5)) for i in range(120)]
    planted = {dt.date(2025, 2, 12): 10, dt.date(2025, 3, 15): 400}
    daily = [("Yellow", dt.datetime.combine(d, dt.time()), planted.get(d, n)) for d, n in days if d != dt.date(2025, 4, 2)]
    table = spark.createDataFrame(daily, "service_type string, pickup_day timestamp_ntz, total_trips long")
    periods = spark.createDataFrame([("Yellow", "2025-01", "2025-04")], "service_type string, first_month string, last_month string")
    got = {r.pickup_day: (r.total_trips, r.usual_trips, r.usual_spread) for r in unusual_days(table, periods).collect()}
    assert got == {dt.date(2025, 2, 12): (10, 100.0, 10.0), dt.date(2025, 3, 15): (400, 110.0, 110**0.5), dt.date(2025, 4, 2): (0, 100.0, 10.0)}


def test_revenue_drivers_add_up(spark):
    old = [("Yellow", ts(1, 5, 8), 1, 1, None, 10.0), ("Yellow", ts(1, 5, 9), 1, 1, None, 10.0), ("Yellow", ts(1, 5, 9), None, 1, None, 40.0)]
    new = [("Yellow", ts(3, 5, 8), 1, 1, None, 12.0), ("Yellow", ts(3, 5, 8), None, 1, None, 40.0), ("Yellow", ts(3, 5, 8), None, 1, None, None), ("Yellow", ts(3, 5, 8), 7, 1, None, 25.0)]
    (row,) = revenue_change_drivers(trips_table(spark, old + new)).collect()
    # Old prices: zone 1 10, no zone 40, all 20. New trips at old prices: 10 + 40 + 40 + 20 = 110.
    assert tuple(row) == ("Yellow", 2025, 3, 17.0, 20.0, 30.0, -33.0)


def test_net_revenue_leads_back_to_the_newest_batch(spark):
    trip = lambda name, day, total: (name, 1, ts(11, day, 8), ts(11, day, 9), 31, 32, 1, 1.0, total, 0.0, total)
    november = [trip("sent twice and reversed", 3, 20.0), trip("copy", 3, 20.0), trip("reversal", 3, -20.0), trip("refund", 4, -7.0), trip("plain", 5, 9.0), trip("unknown", 6, None)]
    # Sent again a month later, with a dropoff that the later file admits.
    late = ("late", 1, ts(11, 30, 23), ts(12, 1, 0), 31, 32, 1, 1.0, 5.0, 0.0, 5.0)
    raw = golden.yellow_raw(spark, [*november, late]).unionByName(golden.yellow_raw(spark, [(*late[:8], 6.0, 0.0, 6.0)], "2025-12"))
    (row,) = net_revenue_by_month(raw, YELLOW).collect()
    assert tuple(row) == (2025, 11, 5, 42.0, 8.0, 2)
