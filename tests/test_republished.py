"""A month published again, hourly counts from a stream and forecasts; all trips are made up for the tests."""

import datetime as dt
import glob
import os
from collections import Counter

import pytest

from meterline.model import GREEN, YELLOW, Period
from meterline.operators.forecast import known_pickups, zone_demand_forecast
from meterline.streaming.demand import count_trip_stream, hourly_demand
from tests import golden
from tests.golden import ts
from tests.oracle import normalized

NOVEMBER = Period(2025, 11)


def rows(df):
    return normalized(tuple(r) for r in df.collect())


def trip(name, start, end, distance=1.0, total=7.0, passengers=1):
    return (name, 1, start, end, 33, 33, passengers, distance, total - 2, 0.0, total)


def test_hourly_counts_keep_late_trips_apart_and_survive_restarts(spark, workdir):
    future = trip("clock ahead", ts(12, 9, 8, year=2031), ts(11, 1, 9))
    october = [trip("a", ts(10, 5, 8), ts(10, 5, 9)), trip("a", ts(10, 5, 8), ts(10, 5, 9), total=-7.0), trip("early", ts(11, 2, 8), ts(11, 2, 9)), future]
    november = [trip("a", ts(10, 5, 8), ts(10, 5, 9)), trip("late", ts(10, 5, 8, 30), ts(10, 5, 9)), trip("b", ts(11, 2, 8, 1), ts(11, 2, 9)), trip("early", ts(11, 2, 8), ts(11, 2, 9)), trip("none", None, ts(11, 2, 9))]
    second_part = [trip("c", ts(11, 2, 8, 2), ts(11, 2, 9)), future]
    landing = f"{workdir}/landing"
    os.makedirs(landing)
    steps = [("2025-10", october), ("2025-11", november), ("2025-11_part2", second_part)]
    for at, (name, trips) in enumerate(steps):
        golden.yellow_raw(spark, trips).drop("file_month").coalesce(1).write.parquet(f"{workdir}/{name}")
        os.link(glob.glob(f"{workdir}/{name}/*.parquet")[0], f"{landing}/yellow_tripdata_{name}.parquet")
        # The last step starts with a new checkpoint, so that all files are counted again.
        warehouse = count_trip_stream(spark, landing, YELLOW, f"{workdir}/wh", f"{workdir}/checkpoint{at // 2}")
    got = {r.pickup_hour: (r.live_trips, r.side_trips) for r in hourly_demand(warehouse).collect()}
    assert got == {ts(10, 5, 8): (1, 1), ts(11, 2, 8): (2, 1), ts(12, 9, 8, year=2031): (0, 1)}
    assert warehouse.read_table("yellow_side_trips").count() == 3


def test_known_pickups_leave_out_what_came_later(spark):
    sent_twice = trip("x", ts(10, 5, 8), ts(10, 5, 9))
    raw = golden.yellow_raw(spark, [sent_twice, sent_twice, trip("y", ts(11, 1, 0), ts(10, 31, 23))], "2025-10").union(golden.yellow_raw(spark, [trip("z", ts(10, 31, 23), ts(11, 1, 0))]))
    assert [tuple(r) for r in known_pickups(raw, YELLOW, NOVEMBER).collect()] == [("Yellow", 33, dt.date(2025, 10, 5), 1)]
    assert known_pickups(golden.green_raw(spark), GREEN, NOVEMBER).count() == 0


def test_forecast_follows_level_season_and_weekday(spark):
    first, days = dt.date(2025, 11, 1), []
    for back in range(1, 400):
        day = first - dt.timedelta(days=back)
        busy = 2 if (day.year, day.month) == (2024, 11) else 1
        days += [("Yellow", 1, day, busy * (4000 if day.weekday() == 6 else 1000)), ("Yellow", 2, day, busy * 1000), ("Yellow", 77, day, busy * 10)]
    daily = spark.createDataFrame(days, "service_type string, location_id int, pickup_day date, trips long")
    zones = spark.createDataFrame([(1,), (2,), (3,)], "location_id int")
    got = {tuple(r)[:3]: r.predicted_trips for r in zone_demand_forecast(daily, zones, NOVEMBER).collect()}
    assert Counter(key[:2] for key in got) == {(s, z): 30 for s in ("Yellow", "Green") for z in (1, 2, 3)}
    assert got["Yellow", 1, dt.date(2025, 11, 2)] == pytest.approx(8000, rel=0.02)
    assert got["Yellow", 1, dt.date(2025, 11, 3)] == pytest.approx(2000, rel=0.02) == got["Yellow", 2, dt.date(2025, 11, 2)]
    assert {v for k, v in got.items() if k[0] == "Green" or k[1] == 3} == {0.0}
