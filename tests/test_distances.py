"""Quantiles merged from monthly summaries keep their rank error; the trips are made up for the test."""

import bisect
import datetime as dt
import random
from decimal import Decimal

from meterline.operators.medians import SHARES, distance_quantiles, monthly_distance_sketches


def test_rank_error_over_merged_months(spark):
    rng = random.Random(6)
    rows = [("Yellow", dt.datetime(2025, rng.randint(1, 6), 3), 1, 2, Decimal(rng.randint(1, 900) ** 2) / 1000) for _ in range(30_000)]
    rows += [("Yellow", dt.datetime(2025, 1, 3), 2, 1, Decimal(d)) for d in (3, 1, 2, 0, -1)]
    rows += [("Green", dt.datetime(2025, 1, 3), 2, None, Decimal(3)), ("Green", None, 2, 1, Decimal(3)), ("Green", dt.datetime(2025, 1, 3), 2, 1, None)]
    trips = spark.createDataFrame(rows, "service_type string, pickup_datetime timestamp_ntz, pickup_location_id int, dropoff_location_id int, trip_distance decimal(18,3)")
    got = {tuple(r)[1:3]: r for r in distance_quantiles(monthly_distance_sketches(trips)).collect()}
    assert set(got) == {(1, 2), (2, 1)}
    for route, row in got.items():
        values = sorted(r[4] for r in rows if r[0] == "Yellow" and r[2:4] == route and r[4] > 0)
        n = row.positive_trips
        assert n == len(values)
        for name, share in SHARES.items():
            low, high = bisect.bisect_left(values, row[name]) + 1, bisect.bisect_right(values, row[name])
            assert low <= high and low - 0.01 * n - 1 <= share * n <= high + 0.01 * n + 1
