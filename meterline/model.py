"""Run periods, service descriptions and table schemas.

A *period* is one calendar month of trip data. A *service spec* describes how
one taxi service (Yellow or Green) names its raw columns and which columns its
silver table carries, so one set of cleaning and mart functions serves both.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PERIOD_RE = re.compile(r"^(\d{4})-(\d{2})$")


@dataclass(frozen=True, order=True)
class Period:
    """One calendar month, with half-open zoneless bounds [start, end)."""

    year: int
    month: int

    def __post_init__(self) -> None:
        if not 1 <= self.month <= 12:
            raise ValueError(f"month must be 1..12, got {self.month}")

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse a zero-padded ``YYYY-MM`` label."""
        m = _PERIOD_RE.match(text)
        if not m:
            raise ValueError(f"period must look like YYYY-MM, got {text!r}")
        return cls(int(m.group(1)), int(m.group(2)))

    @property
    def label(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"

    def next(self) -> Period:
        return Period(self.year + (self.month == 12), self.month % 12 + 1)

    @property
    def start_text(self) -> str:
        return f"{self.label}-01 00:00:00"

    @property
    def end_text(self) -> str:
        return f"{self.next().label}-01 00:00:00"

    def start(self) -> Column:
        """The first instant of the month as a zoneless timestamp literal."""
        return F.expr(f"TIMESTAMP_NTZ '{self.start_text}'")

    def end(self) -> Column:
        """The first instant of the next month as a zoneless timestamp literal."""
        return F.expr(f"TIMESTAMP_NTZ '{self.end_text}'")

    def contains(self, ts: Column) -> Column:
        """Half-open range test, which Spark pushes into the Parquet scan."""
        return (ts >= self.start()) & (ts < self.end())


def month_number(month_label: Column) -> Column:
    """``YYYY-MM`` as a count of months (year * 12 + month), cheap to compare per row."""
    return F.substring(month_label, 1, 4).cast("int") * 12 + F.substring(month_label, 6, 2).cast("int")


def in_month(ts: Column, month_label: Column) -> Column:
    """True when ``ts`` lies in the month named by ``month_label`` (NULL-safe: NULL is False).

    Same as the half-open range [first of month, first of next month), compared
    as month numbers so no date text is parsed per row.
    """
    return F.coalesce(F.year(ts) * 12 + F.month(ts) == month_number(month_label), F.lit(False))


# Raw money columns, in the order the trip files deliver them.
_COMMON_MONEY = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
)

# Fee columns that were introduced over the years; a file without one reads it as NULL.
OPTIONAL_RAW_COLUMNS = frozenset({"congestion_surcharge", "airport_fee", "cbd_congestion_fee", "ehail_fee"})

YELLOW_RAW_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.LongType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        *[T.StructField(c, T.DoubleType()) for c in _COMMON_MONEY],
        T.StructField("airport_fee", T.DoubleType()),
        T.StructField("cbd_congestion_fee", T.DoubleType()),
        T.StructField("file_month", T.StringType()),
    ]
)

GREEN_RAW_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("lpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("lpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("RatecodeID", T.LongType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("ehail_fee", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("trip_type", T.LongType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("cbd_congestion_fee", T.DoubleType()),
        T.StructField("file_month", T.StringType()),
    ]
)

ZONE_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.IntegerType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

DISTANCE_TYPE = T.DecimalType(18, 3)

@dataclass(frozen=True)
class ServiceSpec:
    """How one taxi service's raw file maps onto its silver table."""

    label: str  # service_type value in marts: 'Yellow' or 'Green'
    table: str  # raw table name
    ts_prefix: str  # 'tpep' or 'lpep'
    raw_schema: T.StructType
    money_columns: tuple[str, ...]  # silver money columns, in silver order
    has_trip_type: bool

    @property
    def key(self) -> str:
        return self.label.lower()

    @property
    def pickup_col(self) -> str:
        return f"{self.ts_prefix}_pickup_datetime"

    @property
    def dropoff_col(self) -> str:
        return f"{self.ts_prefix}_dropoff_datetime"

    @property
    def silver_columns(self) -> tuple[str, ...]:
        codes = ("rate_code", "trip_type", "payment_type") if self.has_trip_type else ("rate_code", "payment_type")
        return (
            "trip_id",
            "vendor",
            "pickup_datetime",
            "dropoff_datetime",
            "passenger_count",
            "trip_distance",
            "pickup_location_id",
            "dropoff_location_id",
            *codes,
            *self.money_columns,
            "imputed_passenger_count",
            "imputed_trip_distance",
        )


YELLOW = ServiceSpec(
    label="Yellow",
    table="yellow_tripdata",
    ts_prefix="tpep",
    raw_schema=YELLOW_RAW_SCHEMA,
    money_columns=(*_COMMON_MONEY, "airport_fee", "cbd_congestion_fee"),
    has_trip_type=False,
)

GREEN = ServiceSpec(
    label="Green",
    table="green_tripdata",
    ts_prefix="lpep",
    raw_schema=GREEN_RAW_SCHEMA,
    money_columns=(*_COMMON_MONEY, "cbd_congestion_fee"),
    has_trip_type=True,
)

SERVICES = (YELLOW, GREEN)


def service(name: str) -> ServiceSpec:
    for spec in SERVICES:
        if name.lower() in (spec.key, spec.table):
            return spec
    raise ValueError(f"unknown service {name!r}; expected 'yellow' or 'green'")


# The eight fee components of the revenue flow: (flow label, silver column).
FLOW_COMPONENTS = (
    ("Fare Amount", "fare_amount"),
    ("Extra", "extra"),
    ("MTA Tax", "mta_tax"),
    ("Tip Amount", "tip_amount"),
    ("Tolls Amount", "tolls_amount"),
    ("Improvement Surcharge", "improvement_surcharge"),
    ("Congestion Surcharge", "congestion_surcharge"),
    ("CBD Congestion Fee", "cbd_congestion_fee"),
)

ALL_REVENUE = "All Revenue"
