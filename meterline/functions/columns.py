"""Scalar column expressions used by the cleaning, mart and report jobs.

Every function returns a native Spark ``Column``: nothing here is a Python UDF,
so all of it runs inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterline.model import DISTANCE_TYPE

# Text written in place of a NULL key part when hashing a trip identity.
NULL_KEY_TEXT = "_dbt_utils_surrogate_key_null_"

# Standard labels of the coded trip columns (code -> label), and the label of any other code or NULL.
VENDOR_LABELS = {
    1: "Creative Mobile Technologies, LLC",
    2: "Curb Mobility, LLC",
    6: "Myle Technologies Inc",
    7: "Helix",
}
VENDOR_OTHER = "Unknown Vendor"

RATE_CODE_LABELS = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
}
RATE_CODE_OTHER = "Unknown Rate Code"

PAYMENT_TYPE_LABELS = {
    0: "Flex Fare trip",
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
PAYMENT_TYPE_OTHER = "Other Payment Type"

TRIP_TYPE_LABELS = {
    1: "Street-hail",
    2: "Dispatch",
}
TRIP_TYPE_OTHER = "Other Trip Type"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the parts' text joined by '-', NULL parts written as a sentinel.

    Integers print in plain decimal and zoneless timestamps as
    ``YYYY-MM-DD HH:MM:SS[.ffffff]`` with trailing zeros dropped, which is
    Spark's cast of those types to string.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_KEY_TEXT)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def decode(c: Column | str, labels: Mapping[int, str | int], other: str | int) -> Column:
    """Map integer codes to labels; any other code and NULL map to ``other``."""
    c = _col(c)
    expr = None
    for code, label in labels.items():
        expr = F.when(c == F.lit(code), F.lit(label)) if expr is None else expr.when(c == F.lit(code), F.lit(label))
    return expr.otherwise(F.lit(other))


def decode_vendor(c: Column | str) -> Column:
    return decode(c, VENDOR_LABELS, VENDOR_OTHER)


def decode_rate_code(c: Column | str) -> Column:
    return decode(c, RATE_CODE_LABELS, RATE_CODE_OTHER)


def decode_payment_type(c: Column | str) -> Column:
    return decode(c, PAYMENT_TYPE_LABELS, PAYMENT_TYPE_OTHER)


def decode_trip_type(c: Column | str) -> Column:
    return decode(c, TRIP_TYPE_LABELS, TRIP_TYPE_OTHER)


def label_number(c: Column | str, labels: Mapping[int, str], other: str) -> Column:
    """The place of a code's label among all labels in order: as good to sort by, and shorter."""
    ordered = sorted({*labels.values(), other})
    return decode(c, {code: ordered.index(label) for code, label in labels.items()}, ordered.index(other))


def numbered_label(c: Column | str, labels: Mapping[int, str], other: str) -> Column:
    """The label at a place that ``label_number`` gave."""
    return decode(c, dict(enumerate(sorted({*labels.values(), other}))), other)


def clean_currency(c: Column | str) -> Column:
    """Absolute value of a money amount; NULL stays NULL (refunds become positive)."""
    return F.abs(_col(c))


def passengers_as_int(c: Column | str) -> Column:
    """Passenger count as int (the raw column is already integral)."""
    return _col(c).cast("int")


def distance_as_decimal(c: Column | str) -> Column:
    """Trip distance as decimal(18,3) miles."""
    return _col(c).cast(DISTANCE_TYPE)


def impute_passengers(c: Column | str, median: Column) -> Column:
    """0 or NULL passengers become the batch median (which may itself be NULL), as double."""
    c = _col(c)
    return F.coalesce(F.nullif(c, F.lit(0)).cast("double"), median.cast("double"))


def impute_distance(c: Column | str, route_median: Column, overall_median: Column) -> Column:
    """0 or NULL distance becomes the route median, else the batch median, else 0."""
    c = _col(c)
    return F.coalesce(
        F.nullif(c, F.lit(0).cast(DISTANCE_TYPE)),
        route_median,
        overall_median,
        F.lit(0).cast(DISTANCE_TYPE),
    ).cast(DISTANCE_TYPE)


def date_parts(ts: Column | str) -> tuple[Column, Column, Column]:
    """Year, month and hour of a timestamp as bigint."""
    ts = _col(ts)
    return F.year(ts).cast("long"), F.month(ts).cast("long"), F.hour(ts).cast("long")


def pickup_day(ts: Column | str) -> Column:
    """Midnight of the timestamp's date, staying zoneless."""
    return _col(ts).cast("date").cast("timestamp_ntz")


def month_label(ts: Column | str) -> Column:
    """``YYYY-MM`` of a zoneless timestamp, built from its year and month (no time zone involved); NULL stays NULL."""
    ts = _col(ts)
    month = F.month(ts)
    return F.concat(F.lpad(F.year(ts).cast("string"), 4, "0"), F.when(month < 10, F.lit("-0")).otherwise(F.lit("-")), month.cast("string"))


def month_start(year: Column | str, month: Column | str) -> Column:
    """First day of the month as a date."""
    return F.make_date(_col(year), _col(month), F.lit(1))


def month_id(year: Column | str, month: Column | str) -> Column:
    """``YYYY-MM`` text with the month zero-padded; NULL stays NULL."""
    return F.concat(_col(year).cast("string"), F.lit("-"), F.lpad(_col(month).cast("string"), 2, "0"))


def time_period(hour: Column | str) -> Column:
    """Inclusive hour bands of the day."""
    h = _col(hour)
    return (
        F.when(h.between(6, 9), F.lit("Morning Rush"))
        .when(h.between(16, 19), F.lit("Evening Rush"))
        .when((h >= 22) | (h <= 3), F.lit("Late Night"))
        .otherwise(F.lit("Off-Peak"))
    )


def round2(c: Column | str) -> Column:
    """Round a double to 2 places: scale by 100 in double, then round half away from zero.

    1.005 is stored as 1.00499..., so it rounds to 1.00; 2.675 scales to exactly
    267.5 and rounds to 2.68.
    """
    return F.round(_col(c).cast("double") * 100) / 100


def safe_ratio(a: Column | str, b: Column | str) -> Column:
    """Floating-point ``a / b``, NULL when ``b`` is 0 or NULL."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def id_text(c: Column | str) -> Column:
    """A numeric id as integer text, without a trailing '.0'."""
    return _col(c).cast("long").cast("string")


def cents(c: Column | str) -> Column:
    """A money amount rounded to whole cents, as a long (exact to sum)."""
    return F.round(_col(c) * 100).cast("long")


def thousandths(c: Column | str) -> Column:
    """A decimal(18,3) distance as a long count of thousandths (exact to sum)."""
    return (_col(c) * 1000).cast("long")


def exact_money_sum(c: Column | str) -> Column:
    """Aggregate: sum of amounts rounded to cents, exact, returned as double; NULL if all NULL."""
    return F.sum(cents(c)) / F.lit(100.0)


def exact_money_avg(c: Column | str) -> Column:
    """Aggregate: exact average of amounts rounded to cents, returned as double."""
    return F.try_divide(F.sum(cents(c)).cast("double"), F.count(_col(c)) * F.lit(100.0))


def exact_distance_avg(c: Column | str) -> Column:
    """Aggregate: exact average of decimal(18,3) distances, returned as double."""
    return F.try_divide(F.sum(thousandths(c)).cast("double"), F.count(_col(c)) * F.lit(1000.0))


def milli_to_distance(c: Column | str) -> Column:
    """Thousandths (a long or a whole double) back to decimal(18,3)."""
    return (_col(c).cast("decimal(20,0)") / F.lit(1000)).cast(DISTANCE_TYPE)
