"""Jobs without reference SQL, checked by brute force or an exact round trip."""

import os

from pyspark.sql import functions as F

from meterline.model import GREEN, YELLOW
from meterline.operators.cleaning import batch_rows
from meterline.operators.medians import approx_global_medians
from meterline.plans import jobs
from meterline.plans.data import TripData
from tests.oracle import normalized


def _within_rank(values, answer):
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == answer]
    return bool(ranks) and min(abs(r - n / 2) for r in ranks) <= 0.01 * n + 1


def test_approximate_batch_medians_stay_within_rank_error(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for spec in (YELLOW, GREEN):
        std = batch_rows(TripData(spark, root).raw(spec), spec)
        got = {r["file_month"]: r for r in approx_global_medians(std, ["file_month"]).collect()}
        rows = std.select("file_month", "passenger_count", "trip_distance").collect()
        for month, r in got.items():
            pax = [x["passenger_count"] for x in rows if x["file_month"] == month and (x["passenger_count"] or 0) > 0]
            dist = [float(x["trip_distance"]) for x in rows if x["file_month"] == month and x["trip_distance"] is not None and x["trip_distance"] > 0]
            assert r["positive_passenger_rows"] == len(pax) and r["positive_distance_rows"] == len(dist)
            assert (not pax and r["approx_median_passengers"] is None) or _within_rank(pax, r["approx_median_passengers"])
            assert (not dist and r["approx_median_distance"] is None) or _within_rank(dist, r["approx_median_distance"])


def test_adhoc_sql_equals_the_dataframe_question(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    got = jobs.adhoc_sql(spark, root, args={"since_year": 2024}).collect()
    geo = jobs.geo_distribution_history(spark, root).where(F.col("revenue_year") >= 2024)
    expected = geo.groupBy("borough", "service_type").agg(F.sum("total_trips").alias("total_trips")).collect()
    assert normalized(got) == normalized(expected)
    totals = [r["total_trips"] for r in got]
    assert totals == sorted(totals, reverse=True)
