"""Exact and approximate medians used to impute missing passengers and distances.

Exact medians count rows per (group, value) first. That count is an ordinary
hash aggregate with a map-side combine, so a hot group (one airport route, one
huge month) shrinks to its distinct values before the shuffle; cumulative
counts over those few rows then locate the middle ranks. Distances are held as whole
thousandths so the middle of an even count is exact and can be truncated to
three places.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.columns import milli_to_distance, month_label, thousandths

ROUTE_KEYS = ("pickup_location_id", "dropoff_location_id")

# Accuracy of approximate medians: rank error at most n / APPROX_ACCURACY.
APPROX_ACCURACY = 1000


def weighted_median(counts: DataFrame, keys: Sequence[str], value: str, freq: str) -> DataFrame:
    """Exact median per group from (value, frequency) rows: the mean of the two middle ranks.

    Values are ordered within each group and counted cumulatively; the rows
    holding ranks ``(n + 1) div 2`` and ``n div 2 + 1`` give the median. Every
    step is a built-in window or aggregate over one partitioning, so a group
    with many distinct values sorts and spills like any other.
    Columns: keys, ``_median`` (double) and ``_count``.
    """
    counts = counts.where(F.col(value).isNotNull())
    by_group = Window.partitionBy(*keys)
    upto = by_group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select(
        *keys,
        F.col(value),
        F.sum(freq).over(upto).alias("_upto"),
        F.col(freq).alias("_freq"),
        F.sum(freq).over(by_group).alias("_n"),
    )
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    before = F.col("_upto") - F.col("_freq")
    return ranked.groupBy(*keys).agg(
        F.max(F.when((before < lo) & (lo <= F.col("_upto")), F.col(value))).alias("_lo"),
        F.max(F.when((before < hi) & (hi <= F.col("_upto")), F.col(value))).alias("_hi"),
        F.max("_n").alias("_count"),
    ).select(*keys, ((F.col("_lo") + F.col("_hi")) / F.lit(2.0)).alias("_median"), "_count")


def exact_median(df: DataFrame, keys: Sequence[str], value: str, tasks: int | None = None) -> DataFrame:
    """Per group of ``keys``: ``_median`` (double; mean of the middle two) and ``_count`` of non-NULL values.

    ``tasks`` is for values that hardly repeat within a group: they move once, to so many tasks, instead of
    being counted where they are read, which would keep nearly every row in memory.
    """
    values = df.where(F.col(value).isNotNull())
    if tasks:
        values = values.repartition(tasks, *keys)
    counts = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_freq"))
    return weighted_median(counts, keys, value, "_freq")


# Kinds of rows in ``value_counts``.
_ROWS, _PASSENGERS, _DISTANCE = 0, 1, 2


def value_counts(std: DataFrame, batch_keys: Sequence[str]) -> DataFrame:
    """One pass over a batch: how many rows carry each positive value, per batch.

    Rows of kind 2 count positive distances (thousandths), kind 1 positive passenger counts,
    kind 0 all rows. The map-side partial aggregate shrinks every batch to its distinct
    values before the shuffle.
    """
    pc, dist = F.col("passenger_count"), F.col("trip_distance")

    def entry(kind: int, value):
        return F.struct(F.lit(kind).alias("_kind"), value.cast("long").alias("_value"))

    stacked = std.select(
        *batch_keys,
        F.inline(F.array(entry(_ROWS, F.lit(None)), entry(_PASSENGERS, F.when(pc > 0, pc)), entry(_DISTANCE, F.when(dist > 0, thousandths(dist))))),
    ).where((F.col("_kind") == _ROWS) | F.col("_value").isNotNull())
    return stacked.groupBy(*batch_keys, "_kind", "_value").agg(F.count(F.lit(1)).alias("_freq"))


def batch_row_total(counts: DataFrame) -> int:
    """The rows of all batches that ``value_counts`` counted."""
    return counts.where(F.col("_kind") == _ROWS).agg(F.sum("_freq")).first()[0] or 0


def global_medians_from_counts(counts: DataFrame, batch_keys: Sequence[str]) -> DataFrame:
    """Batch medians of positive passengers (double) and distances (decimal(18,3)), and batch rows."""
    kind = F.col("_kind")
    rows = counts.where(kind == _ROWS).groupBy(*batch_keys).agg(F.sum("_freq").alias("batch_rows"))
    med = weighted_median(counts.where(kind != _ROWS), [*batch_keys, "_kind"], "_value", "_freq")
    agg = med.groupBy(*batch_keys).agg(
        F.max(F.when(kind == _PASSENGERS, F.col("_median"))).alias("_pax"),
        F.max(F.when(kind == _DISTANCE, F.col("_median"))).alias("_dist"),
    )
    return rows.join(agg, list(batch_keys), "left").select(
        *batch_keys,
        F.col("_pax").cast("double").alias("median_passengers"),
        milli_to_distance(F.floor("_dist")).alias("median_distance"),
        "batch_rows",
    )


def route_median_distance(std: DataFrame, batch_keys: Sequence[str], tasks: int | None = None) -> DataFrame:
    """Exact median of positive distances per batch and directed route with both ids known.

    Columns: batch keys, ``pickup_location_id``, ``dropoff_location_id``,
    ``median_distance`` decimal(18,3) (truncated to 3 places) and ``positive_trips``. ``tasks`` is as for ``exact_median``.
    """
    positive = std.where(
        (F.col("trip_distance") > 0) & F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull()
    ).select(*batch_keys, *ROUTE_KEYS, thousandths("trip_distance").alias("_milli"))
    med = exact_median(positive, [*batch_keys, *ROUTE_KEYS], "_milli", tasks)
    return med.select(
        *batch_keys,
        *ROUTE_KEYS,
        milli_to_distance(F.floor("_median")).alias("median_distance"),
        F.col("_count").alias("positive_trips"),
    )


def global_medians(std: DataFrame, batch_keys: Sequence[str]) -> DataFrame:
    """Per batch: exact medians of positive passenger counts and of positive distances.

    Columns: batch keys, ``median_passengers`` double (may end in .5),
    ``median_distance`` decimal(18,3), ``batch_rows``. Medians are NULL when no
    value is positive.
    """
    return global_medians_from_counts(value_counts(std, batch_keys), batch_keys)


def approx_route_median_distance(std: DataFrame, batch_keys: Sequence[str], accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate median of positive distances per batch and route, with exact counts.

    The result is always one of the route's own distances, with rank error at
    most ``n / accuracy``; memory per group stays bounded however large the batch.
    """
    positive = std.where(
        (F.col("trip_distance") > 0) & F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull()
    )
    return positive.groupBy(*batch_keys, *ROUTE_KEYS).agg(
        F.percentile_approx(F.col("trip_distance").cast("double"), 0.5, accuracy).alias("approx_median"),
        F.count(F.lit(1)).alias("positive_trips"),
    )


def approx_global_medians(std: DataFrame, batch_keys: Sequence[str], accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate batch medians of positive passenger counts and distances, with exact counts."""
    pc = F.col("passenger_count")
    dist = F.col("trip_distance")
    return std.groupBy(*batch_keys).agg(
        F.percentile_approx(F.when(pc > 0, pc.cast("long")), 0.5, accuracy).alias("approx_median_passengers"),
        F.count(F.when(pc > 0, F.lit(1))).alias("positive_passenger_rows"),
        F.percentile_approx(F.when(dist > 0, dist.cast("double")), 0.5, accuracy).alias("approx_median_distance"),
        F.count(F.when(dist > 0, F.lit(1))).alias("positive_distance_rows"),
    )


# Size of a distance sketch: the rank error is about 0.3 %, and none for up to as many distances.
SKETCH_SIZE = 1024
SHARES = {"distance_p10": 0.1, "distance_p50": 0.5, "distance_p90": 0.9}


def monthly_distance_sketches(trips: DataFrame) -> DataFrame:
    """A mergeable summary of positive distances per service, pickup month (``month_id``) and directed route."""
    positive = trips.where((F.col("trip_distance") > 0) & F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull() & F.col("pickup_datetime").isNotNull())
    return positive.groupBy("service_type", month_label("pickup_datetime").alias("month_id"), *ROUTE_KEYS).agg(
        F.count(F.lit(1)).alias("positive_trips"), F.kll_sketch_agg_bigint(thousandths("trip_distance"), SKETCH_SIZE).alias("sketch"))


def distance_quantiles(sketches: DataFrame) -> DataFrame:
    """Typical and extreme distances per service and route over all months given, without reading a trip.

    Each is one of the route's own distances. Merging keeps the rank error of one sketch, however many months there are.
    """
    merged = sketches.groupBy("service_type", *ROUTE_KEYS).agg(F.sum("positive_trips").alias("positive_trips"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
    quantile = lambda share: milli_to_distance(F.kll_sketch_get_quantile_bigint("sketch", F.lit(share)))
    return merged.select("service_type", *ROUTE_KEYS, "positive_trips", *(quantile(share).alias(name) for name, share in SHARES.items()))
