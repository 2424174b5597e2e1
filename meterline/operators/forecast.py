"""Pickups to expect per zone and day of a coming month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.model import Period, ServiceSpec
from meterline.operators.cleaning import admitted_rows


def known_pickups(raw: DataFrame, spec: ServiceSpec, period: Period) -> DataFrame:
    """Trips per zone and day before ``period``, as far as files of earlier months tell.

    A trip's identity holds its time and zone, so trips sent again are merged by five narrow
    columns, without building silver.
    """
    rows = admitted_rows(raw.where(F.col("file_month") < F.lit(period.label)), spec).select(
        F.col(spec.pickup_col).alias("pickup_datetime"), F.col(spec.dropoff_col).alias("_dropoff"), "VendorID",
        F.col("PULocationID").alias("location_id"), F.col("DOLocationID").alias("_to"))
    first = F.lit(f"{period.label}-01").cast("date")
    # A little over a year: the same month a year ago and the four weeks before it.
    recent = rows.where((F.col("pickup_datetime") < first.cast("timestamp_ntz")) & (F.col("pickup_datetime") >= F.date_sub(first, 400).cast("timestamp_ntz")))
    return recent.distinct().groupBy(F.lit(spec.label).alias("service_type"), "location_id", F.to_date("pickup_datetime").alias("pickup_day")).agg(F.count(F.lit(1)).alias("trips"))


def zone_demand_forecast(daily: DataFrame, zones: DataFrame, period: Period, services: tuple[str, ...] = ("Yellow", "Green"), weeks: int = 26, weight: float = 100.0) -> DataFrame:
    """Expected pickups for every service, zone and day of ``period``.

    ``daily`` has ``service_type``, ``location_id``, ``pickup_day`` and ``trips`` of days before the month. The
    service's level of the last four weeks is moved by what the season did a year ago and
    shared out by each zone's part of the last ``weeks``. A zone's own pattern of weekdays, and the season,
    count as much as the trips behind them: with ``weight`` trips they count half. Zones
    without trips get 0.
    """
    first = F.lit(f"{period.label}-01").cast("date")
    start = F.add_months(first, -12)
    day, trips = F.col("pickup_day"), F.col("trips")
    weekday = F.dayofweek("pickup_day").alias("weekday")
    inside = lambda low, high: F.coalesce(F.sum(F.when((day >= low) & (day < high), trips)), F.lit(0))
    past = daily.where((day >= F.date_sub(first, 7 * weeks)) & (day < first))
    level = daily.groupBy("service_type").agg(
        inside(F.date_sub(first, 7 * weeks), first).alias("all_trips"), (inside(F.date_sub(first, 28), first) / F.lit(28.0)).alias("a_day"),
        inside(start, F.add_months(start, 1)).alias("year_ago"),
        (inside(F.date_sub(start, 28), start) * F.datediff(F.add_months(start, 1), start) / F.lit(28.0)).alias("year_ago_usual"))
    season = F.when((F.col("year_ago") > 0) & (F.col("year_ago_usual") > 0), (F.col("year_ago") + weight) / (F.col("year_ago_usual") + weight)).otherwise(F.lit(1.0))
    by_weekday = past.groupBy("service_type", weekday).agg(F.sum("trips").alias("weekday_trips"))
    by_zone = past.groupBy("service_type", "location_id").agg(F.sum("trips").alias("zone_trips"))
    by_both = past.groupBy("service_type", "location_id", weekday).agg(F.sum("trips").alias("own_trips"))

    days = zones.select("location_id", F.explode(F.array(*map(F.lit, services))).alias("service_type"))
    days = days.select("*", F.explode(F.sequence(first, F.last_day(first))).alias("pickup_day")).withColumn("weekday", weekday)
    sides = [(level, ["service_type"]), (by_weekday, ["service_type", "weekday"]), (by_zone, ["service_type", "location_id"]), (by_both, ["service_type", "location_id", "weekday"])]
    days = reduce(lambda left, side: left.join(side[0], side[1], "left"), sides, days)
    usual = F.col("zone_trips") * F.col("weekday_trips") / F.col("all_trips")  # if the zone's week were like the service's
    own = (F.coalesce("own_trips", F.lit(0)) + weight) / (usual + weight)
    # The service's trips on this weekday times the zone's part in them.
    expected = F.col("a_day") * season * F.lit(7.0) * usual / F.col("all_trips") * own
    return days.select("service_type", "location_id", "pickup_day", F.coalesce(expected, F.lit(0.0)).alias("predicted_trips"))
