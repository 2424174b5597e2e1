"""Where and when cabs are needed: busiest routes, trips under way at once, unusual days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.columns import cents, milli_to_distance, pickup_day, thousandths
from meterline.operators.medians import exact_median

ROUTE = ["service_type", "pickup_year", "pickup_month", "pickup_location_id", "dropoff_location_id"]


def route_flow_top(trips: DataFrame, zones: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` directed routes between known zones with most trips per service and pickup month.

    Ties go to the smaller pickup id, then the smaller dropoff id. Routes are counted
    first, and medians are taken only over trips of the winners: ``k`` a month and service, few enough to broadcast.
    """
    trips = trips.where(F.col("pickup_datetime").isNotNull()).select(
        "service_type", F.year("pickup_datetime").alias("pickup_year"), F.month("pickup_datetime").alias("pickup_month"),
        "pickup_location_id", "dropoff_location_id", "trip_distance", "total_amount")
    counts = trips.groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("total_trips"), (F.sum(cents("total_amount")) / F.lit(100.0)).alias("total_revenue"))
    for end in ("pickup", "dropoff"):
        counts = counts.join(zones.select(F.col("location_id").alias(f"{end}_location_id"), F.col("zone").alias(f"{end}_zone")), f"{end}_location_id")
    order = Window.partitionBy(*ROUTE[:3]).orderBy(F.desc("total_trips"), "pickup_location_id", "dropoff_location_id")
    top = counts.withColumn("route_rank", F.row_number().over(order)).where(F.col("route_rank") <= k)
    distances = trips.where(F.col("trip_distance") > 0).join(F.broadcast(top.select(*ROUTE)), ROUTE, "left_semi").select(*ROUTE, thousandths("trip_distance").alias("_milli"))
    medians = exact_median(distances, ROUTE, "_milli").select(*ROUTE, milli_to_distance(F.floor("_median")).alias("median_distance"))
    return top.join(medians, ROUTE, "left").select(
        *ROUTE[:3], "route_rank", "pickup_location_id", "pickup_zone", "dropoff_location_id", "dropoff_zone", "total_trips", "median_distance", "total_revenue")


def trips_in_progress(trips: DataFrame) -> DataFrame:
    """Per service and hour with a pickup: trips started, the most under way at one instant, and when that was first.

    ``trips`` has ``service_type`` and both times; only trips that end after they start count, up
    to but without the instant they end. Starts and ends are summed by instant, and the
    balance of earlier days is carried into each day, so a day is the most that one task sorts.
    """
    start, end = F.col("pickup_datetime"), F.col("dropoff_datetime")
    event = lambda at, change, started: F.struct(at.alias("at"), F.lit(change).alias("change"), F.lit(started).alias("started"))
    hour = lambda at: pickup_day(at) + F.make_dt_interval(F.lit(0), F.hour(at))
    # The beginning of each hour is an instant of its own: trips from before may be most numerous there.
    events = trips.where(end > start).select("service_type", F.inline(F.array(event(start, 1, 1), event(end, -1, 0), event(hour(start), 0, 0))))
    events = events.groupBy("service_type", "at").agg(F.sum("change").alias("change"), F.sum("started").alias("started")).withColumn("day", F.to_date("at"))
    by_day = events.groupBy("service_type", "day").agg(F.sum("change").alias("net"))
    before = by_day.select("service_type", "day", (F.sum("net").over(Window.partitionBy("service_type").orderBy("day")) - F.col("net")).alias("carried"))
    running = F.sum("change").over(Window.partitionBy("service_type", "day").orderBy("at")) + F.col("carried")
    hours = events.join(before, ["service_type", "day"]).withColumn("running", running).groupBy("service_type", hour(F.col("at")).alias("hour_start")).agg(
        F.sum("started").alias("started_trips"), F.max("running").alias("peak_trips"), F.min_by("at", F.struct(-F.col("running"), F.col("at"))).alias("peak_time"))
    return hours.where(F.col("started_trips") > 0)


def _median(values: Column) -> Column:
    """The median of an array, the mean of the middle two for an even count; NULL if it is empty."""
    ordered, n = F.sort_array(values), F.size(values)
    return F.when(n > 0, (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / F.lit(2.0))


def unusual_days(daily: DataFrame, periods: DataFrame, weeks: int = 4, limit: float = 3.0) -> DataFrame:
    """Days whose trips are far from the same weekday in the ``weeks`` before and after.

    ``daily`` is the daily mart and ``periods`` has each service's ``first_month`` and ``last_month`` (``YYYY-MM``);
    days without trips count as 0. Usual is the median of the neighbours, the spread their median
    distance from it (scaled to a standard deviation), at least the square root of the usual number and 1.
    """
    bounds = periods.select("service_type", F.to_date(F.concat("first_month", F.lit("-01"))).alias("a"), F.last_day(F.to_date(F.concat("last_month", F.lit("-01")))).alias("b"))
    days = bounds.select("service_type", F.explode(F.sequence("a", "b")).alias("pickup_day"))
    counts = daily.select("service_type", F.to_date("pickup_day").alias("pickup_day"), "total_trips")
    days = days.join(counts, ["service_type", "pickup_day"], "left").withColumn("total_trips", F.coalesce("total_trips", F.lit(0)))
    same = Window.partitionBy("service_type", F.dayofweek("pickup_day")).orderBy("pickup_day")
    around = F.concat(F.collect_list("total_trips").over(same.rowsBetween(-weeks, -1)), F.collect_list("total_trips").over(same.rowsBetween(1, weeks)))
    days = days.withColumn("_around", around).withColumn("usual_trips", _median(F.col("_around")))
    away = _median(F.transform("_around", lambda n: F.abs(n - F.col("usual_trips"))))
    days = days.withColumn("usual_spread", F.greatest(F.lit(1.4826) * away, F.sqrt("usual_trips"), F.lit(1.0)))
    return days.where(F.abs(F.col("total_trips") - F.col("usual_trips")) > limit * F.col("usual_spread")).select("service_type", "pickup_day", "total_trips", "usual_trips", "usual_spread")
