"""Cleaning raw trip files into silver trips.

A *batch* is the rows one monthly file delivers for its own month: rows with a
vendor whose pickup or dropoff lies in the file's month. Each batch is
standardized (renamed, decoded, money made absolute, measures cast), reduced
to one row per trip, and imputed from medians of the same batch taken
before deduplication.

The same functions build one month (``silver_batch``) or the whole history in
one pass (``silver_history``): the file month travels as a column, medians are
keyed by it, and the latest file month wins per ``trip_id``. That equals
loading every month in ascending order with replace-by-key, without a Python
loop over months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.columns import (
    PAYMENT_TYPE_LABELS,
    PAYMENT_TYPE_OTHER,
    RATE_CODE_LABELS,
    RATE_CODE_OTHER,
    TRIP_TYPE_LABELS,
    TRIP_TYPE_OTHER,
    clean_currency,
    decode_payment_type,
    decode_rate_code,
    decode_trip_type,
    decode_vendor,
    distance_as_decimal,
    impute_distance,
    impute_passengers,
    label_number,
    numbered_label,
    passengers_as_int,
    surrogate_key,
)
from meterline.model import Period, ServiceSpec, in_month
from meterline.operators.medians import batch_row_total, global_medians_from_counts, route_median_distance, value_counts
from meterline.session import broadcast_if_small, stored

BATCH_KEY = "file_month"
# What identifies a trip, in the order its ``trip_id`` hashes it.
TRIP_KEY = ("vendor", "pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id")
LABELS = {
    "rate_code": (RATE_CODE_LABELS, RATE_CODE_OTHER),
    "trip_type": (TRIP_TYPE_LABELS, TRIP_TYPE_OTHER),
    "payment_type": (PAYMENT_TYPE_LABELS, PAYMENT_TYPE_OTHER),
}
# Trips that one task sorts and stores: few enough to stay in memory, however many there are in all.
TASK_TRIPS = 300_000
# Distances that one task takes route medians of; they are far shorter than trips.
TASK_DISTANCES = 500_000


def drop_null_vendor(raw: DataFrame) -> DataFrame:
    """Keep rows that carry a vendor id."""
    return raw.where(F.col("VendorID").isNotNull())


def touches_period(raw: DataFrame, spec: ServiceSpec, period: Period) -> DataFrame:
    """Keep rows whose pickup or dropoff lies in the period (not an overlap test)."""
    return raw.where(period.contains(F.col(spec.pickup_col)) | period.contains(F.col(spec.dropoff_col)))


def touches_own_month(raw: DataFrame, spec: ServiceSpec) -> DataFrame:
    """Keep rows whose pickup or dropoff lies in the month of the file that delivered them."""
    fm = F.col(BATCH_KEY)
    return raw.where(in_month(F.col(spec.pickup_col), fm) | in_month(F.col(spec.dropoff_col), fm))


def admitted_rows(raw: DataFrame, spec: ServiceSpec, period: Period | None = None) -> DataFrame:
    """Raw rows a monthly load admits: one period's file, or every file for its own month."""
    raw = drop_null_vendor(raw)
    if period is not None:
        return touches_period(raw.where(F.col(BATCH_KEY) == F.lit(period.label)), spec, period)
    return touches_own_month(raw, spec)


def standardize(raw: DataFrame, spec: ServiceSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename, decode and cast one service's raw rows into silver columns (without imputation).

    ``file_month`` is kept as the batch key, and so are columns named in ``keep``. ``trip_id`` hashes the raw
    vendor id, pickup, dropoff and zone ids, unless the rows carry it already.
    """
    key = F.col("trip_id") if "trip_id" in raw.columns else surrogate_key("VendorID", spec.pickup_col, spec.dropoff_col, "PULocationID", "DOLocationID").alias("trip_id")
    codes: list[Column] = [decode_rate_code("RatecodeID").alias("rate_code")]
    if spec.has_trip_type:
        codes.append(decode_trip_type("trip_type").alias("trip_type"))
    codes.append(decode_payment_type("payment_type").alias("payment_type"))
    return raw.select(
        key,
        decode_vendor("VendorID").alias("vendor"),
        F.col(spec.pickup_col).alias("pickup_datetime"),
        F.col(spec.dropoff_col).alias("dropoff_datetime"),
        passengers_as_int("passenger_count").alias("passenger_count"),
        distance_as_decimal("trip_distance").alias("trip_distance"),
        F.col("PULocationID").alias("pickup_location_id"),
        F.col("DOLocationID").alias("dropoff_location_id"),
        *codes,
        *[clean_currency(c).alias(c) for c in spec.money_columns],
        F.col(BATCH_KEY),
        *keep,
    )


def first_row_order(spec: ServiceSpec) -> list[Column]:
    """The order that decides which of a batch's rows of one trip stays: every other silver column, NULLs last."""
    return [F.col(c).asc_nulls_last() for c in spec.silver_columns if c not in ("trip_id", "imputed_passenger_count", "imputed_trip_distance")]


def compact_rows(admitted: DataFrame, spec: ServiceSpec) -> DataFrame:
    """Silver columns of admitted rows in a short form, for steps that move whole rows.

    ``vendor`` is still the vendor's id and labels are numbers that sort like them. ``trip_id`` is left
    out: it follows from the vendor, times and zones.
    """
    codes = {"rate_code": "RatecodeID", **({"trip_type": "trip_type"} if spec.has_trip_type else {}), "payment_type": "payment_type"}
    return admitted.select(
        F.col("VendorID").alias("vendor"),
        F.col(spec.pickup_col).alias("pickup_datetime"),
        F.col(spec.dropoff_col).alias("dropoff_datetime"),
        passengers_as_int("passenger_count").alias("passenger_count"),
        distance_as_decimal("trip_distance").alias("trip_distance"),
        F.col("PULocationID").alias("pickup_location_id"),
        F.col("DOLocationID").alias("dropoff_location_id"),
        *[label_number(raw, *LABELS[name]).alias(name) for name, raw in codes.items()],
        *[clean_currency(c).alias(c) for c in spec.money_columns],
        F.col(BATCH_KEY),
    )


def full_rows(compact: DataFrame) -> DataFrame:
    """Rows of ``compact_rows`` with their ``trip_id`` and labels."""
    labels = {name: numbered_label(name, *LABELS[name]) for name in LABELS if name in compact.columns}
    return compact.withColumns({"trip_id": surrogate_key(*TRIP_KEY), "vendor": decode_vendor("vendor"), **labels})


def dedupe_trips(compact: DataFrame, spec: ServiceSpec, per_batch: bool = False) -> DataFrame:
    """One row per trip, or per batch and trip: the latest batch, then the first by the other silver columns.

    Ties are broken by every remaining column in silver order, ascending with
    NULLs last, so the survivor is deterministic. Unless the rows are already gathered by
    trip, Spark plans this ``row_number() = 1`` filter with a partial group limit before the
    shuffle, so a heavily repeated key is cut down on the map side.
    """
    w = Window.partitionBy(*([BATCH_KEY] if per_batch else []), *TRIP_KEY).orderBy(F.col(BATCH_KEY).desc(), *first_row_order(spec))
    return compact.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def attach_route_median(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Attach their batch's median for the directed route to trips without a distance; NULL ids never match.

    Route medians grow with the routes the data holds, so the side is broadcast only
    after a row-count check. Beyond it trips are shuffled by route; those that have a
    distance get spread keys that match nothing, so a busy route is no hot key.
    """
    routes = broadcast_if_small(stored(routes.select(
        BATCH_KEY, F.col("pickup_location_id").alias("_from"), F.col("dropoff_location_id").alias("_to"), F.col("median_distance").alias("_route_median")), "route-medians"))
    lacking = F.coalesce(F.col("trip_distance") == 0, F.lit(True))
    spread = F.lit(-1) - F.pmod(F.xxhash64(*TRIP_KEY), F.lit(1 << 20)).cast("int")
    keyed = trips.withColumn("_from", F.when(lacking, F.col("pickup_location_id")).otherwise(spread)).withColumn("_to", F.when(lacking, F.col("dropoff_location_id")).otherwise(-1))
    return keyed.join(routes, [BATCH_KEY, "_from", "_to"], "left").drop("_from", "_to")


def attach_global_medians(trips: DataFrame, overall: DataFrame) -> DataFrame:
    """Attach the batch's overall medians; one row per file month, a bound known in advance."""
    overall = overall.select(
        BATCH_KEY,
        F.col("median_passengers").alias("_median_passengers"),
        F.col("median_distance").alias("_median_distance"),
    )
    return trips.join(F.broadcast(overall), [BATCH_KEY], "left")


def impute(deduped: DataFrame, routes: DataFrame, overall: DataFrame, spec: ServiceSpec) -> DataFrame:
    """Attach batch medians and add the two imputed columns."""
    joined = attach_global_medians(attach_route_median(deduped, routes), overall)
    return joined.select(
        *deduped.columns,
        impute_passengers("passenger_count", F.col("_median_passengers")).alias("imputed_passenger_count"),
        impute_distance("trip_distance", F.col("_route_median"), F.col("_median_distance")).alias("imputed_trip_distance"),
    )


def build_silver(admitted: DataFrame, spec: ServiceSpec, keep_batch_key: bool = False, by_time: bool = False, per_batch: bool = False) -> DataFrame:
    """Take medians over the whole batch, deduplicate and impute.

    ``by_time`` leaves the trips in order of pickup, by task; ``per_batch`` keeps a trip once in every batch that has it.
    """
    rows = compact_rows(admitted, spec)
    counts = stored(value_counts(rows, [BATCH_KEY]), "value-counts")
    total, cores = batch_row_total(counts), rows.sparkSession.sparkContext.defaultParallelism
    routes = route_median_distance(rows, [BATCH_KEY], max(cores, total // TASK_DISTANCES))
    overall = global_medians_from_counts(counts, [BATCH_KEY])
    if by_time:
        # A trip's times and zones are part of its key, so this one shuffle serves the deduplication too.
        # Spark deals few trips out to all cores; many need more tasks than it would take.
        number = [total // TASK_TRIPS] if total // TASK_TRIPS > cores else []
        rows = rows.repartitionByRange(*number, *([BATCH_KEY] if per_batch else []), "pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id")
    silver = full_rows(impute(dedupe_trips(rows, spec, per_batch), routes, overall, spec))
    cols = list(spec.silver_columns) + ([BATCH_KEY] if keep_batch_key else [])
    return silver.select(*cols)


def silver_batch(raw: DataFrame, spec: ServiceSpec, period: Period) -> DataFrame:
    """Silver rows one monthly load of ``period`` produces, one per ``trip_id``."""
    return build_silver(admitted_rows(raw, spec, period), spec)


def silver_history(raw: DataFrame, spec: ServiceSpec, keep_batch_key: bool = False) -> DataFrame:
    """The silver table after loading every file month in ascending order.

    Each ``trip_id`` takes its row from the latest file month whose batch
    holds it, cleaned and imputed with that batch's medians. Each task holds a stretch of
    pickup times, so the trips can be stored by month without another shuffle.
    """
    return build_silver(admitted_rows(raw, spec), spec, keep_batch_key=keep_batch_key, by_time=True)


def silver_batches(raw: DataFrame, spec: ServiceSpec) -> DataFrame:
    """What ``silver_batch`` gives for every monthly file, in one pass, with the ``file_month`` of each row."""
    return build_silver(admitted_rows(raw, spec), spec, keep_batch_key=True, by_time=True, per_batch=True)


def batch_rows(raw: DataFrame, spec: ServiceSpec) -> DataFrame:
    """Admitted and standardized rows of every batch, before deduplication (repeats included)."""
    return standardize(admitted_rows(raw, spec), spec)


def first_per_batch(raw: DataFrame, spec: ServiceSpec) -> DataFrame:
    """Standardized rows, one per (file month, ``trip_id``), chosen as the silver load would."""
    std = batch_rows(raw, spec)
    w = Window.partitionBy(BATCH_KEY, "trip_id").orderBy(*first_row_order(spec))
    return std.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
