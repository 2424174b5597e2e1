"""Readers for the raw monthly trip files and the zone dimension.

Raw files are read with the service's declared column types. Columns match by
name, case-insensitively; a fee column a file does not carry is read as NULL;
any other missing column, or a column whose stored type cannot widen to the
declared one, fails the load before a task is launched.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.model import OPTIONAL_RAW_COLUMNS, ZONE_SCHEMA, Period, ServiceSpec
from meterline.session import list_names

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


class RawSchemaError(ValueError):
    """A raw file lacks a required column or stores it with an incompatible type."""


def _compatible(stored: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.StringType):
        return isinstance(stored, T.StringType)
    if isinstance(declared, T.TimestampNTZType):
        return isinstance(stored, (T.TimestampNTZType, T.TimestampType))
    if isinstance(declared, _INTEGRAL):
        return isinstance(stored, _INTEGRAL + _FRACTIONAL)
    if isinstance(declared, T.DoubleType):
        return isinstance(stored, _INTEGRAL + _FRACTIONAL)
    return stored == declared


def conform(df: DataFrame, schema: T.StructType, optional: frozenset[str] = OPTIONAL_RAW_COLUMNS) -> DataFrame:
    """Project ``df`` onto ``schema``: match names case-insensitively, cast, fill optional gaps with NULL."""
    stored = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        found = stored.get(field.name.lower())
        if found is None:
            if field.name not in optional:
                raise RawSchemaError(f"required column {field.name} is missing")
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        if not _compatible(found.dataType, field.dataType):
            raise RawSchemaError(f"column {field.name} is stored as {found.dataType.simpleString()}, expected {field.dataType.simpleString()}")
        c = F.col(f"`{found.name}`")
        if isinstance(field.dataType, _INTEGRAL) and isinstance(found.dataType, _FRACTIONAL):
            c = F.bround(c)
        cols.append(c.cast(field.dataType).alias(field.name) if found.dataType != field.dataType else c.alias(field.name))
    return df.select(*cols)


def read_raw_trips(spark: SparkSession, path: str, spec: ServiceSpec) -> DataFrame:
    """All raw rows of one service's trip files (a file or a folder of files), with declared types.

    Files of a folder may differ in columns and types. Where rows carry no
    ``file_month``, it is the ``YYYY-MM`` in the file's name, as monthly files are published.
    """
    try:
        return _conform_files(spark.read.option("mergeSchema", True).parquet(path), spec)
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
    files = spark.read.parquet(path).inputFiles()
    return read_trip_files(spark, files, spec, path if len(files) > 1 else path.rpartition("/")[0])


def read_trip_files(spark: SparkSession, files: Sequence[str], spec: ServiceSpec, base: str | None = None) -> DataFrame:
    """The rows of the named trip files. Files with the same columns and types are one scan, however many there are."""
    reader = lambda: spark.read.option("basePath", base) if base else spark.read
    with ThreadPoolExecutor(16) as pool:  # only footers are read here
        schemas = list(pool.map(lambda f: reader().parquet(f).schema.json(), files))
    alike: dict[str, list[str]] = {}
    for file, schema in zip(files, schemas):
        alike.setdefault(schema, []).append(file)
    return reduce(DataFrame.unionByName, (_conform_files(reader().parquet(*group), spec) for group in alike.values()))


def published_files(spark: SparkSession, folder: str, spec: ServiceSpec) -> dict[str, str]:
    """File name -> month of a service's files in a folder, as published: ``yellow_tripdata_2025-11.parquet``."""
    found = (re.fullmatch(rf"{spec.table}_(\d{{4}}-\d{{2}})(?!\d).*\.parquet", name) for name in list_names(spark, folder))
    return {m[0]: m[1] for m in sorted(filter(None, found), key=lambda m: (m[1], m[0]))}


def _conform_files(raw: DataFrame, spec: ServiceSpec) -> DataFrame:
    if "file_month" not in (c.lower() for c in raw.columns):
        raw = raw.withColumn("file_month", F.regexp_extract(F.col("_metadata.file_name"), r"tripdata_(\d{4}-\d{2})(?!\d)", 1))
    return conform(raw, spec.raw_schema)


def scan_monthly_trips(spark: SparkSession, path: str, spec: ServiceSpec, period: Period) -> DataFrame:
    """The raw rows of one monthly file: rows of the trip table whose ``file_month`` is the period.

    If the table is stored partitioned by ``file_month`` the filter prunes to one folder;
    otherwise it is pushed into the Parquet scan.
    """
    return read_raw_trips(spark, path, spec).where(F.col("file_month") == F.lit(period.label))


def load_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """The zone dimension with its declared four-column schema.

    A ``.csv`` path is read as a headed, quoted CSV (``N/A`` stays text);
    anything else as Parquet. Values are copied exactly.
    """
    if path.lower().endswith(".csv"):
        return (
            spark.read.option("header", True)
            .option("quote", '"')
            .schema(ZONE_SCHEMA)
            .csv(path)
        )
    return conform(spark.read.parquet(path), ZONE_SCHEMA, optional=frozenset())


def project_zones(zones: DataFrame) -> DataFrame:
    """The zone columns the marts use, under their mart names."""
    return zones.select(
        F.col("LocationID").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.col("service_zone").alias("service_zone"),
    )


def assert_unique_zone_ids(zones: DataFrame) -> None:
    """Fail when a LocationID repeats (the dimension must key the zone mart)."""
    dup = zones.groupBy("LocationID").count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"zone LocationID {dup[0]['LocationID']} repeats")
