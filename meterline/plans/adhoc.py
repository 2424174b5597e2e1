"""Ad-hoc SQL over the silver tables, the zone table and the marts.

The question is plain Spark SQL; values are bound as named parameters
(``:name``) rather than spliced into the text. This is not a sandbox: run
only SQL you trust.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Expose each DataFrame as a temporary view under its table name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def adhoc_sql(spark: SparkSession, text: str, tables: Mapping[str, DataFrame], args: Mapping[str, Any] | None = None) -> DataFrame:
    """Register ``tables`` as views and run ``text`` with optional named parameters."""
    register_views(tables)
    return spark.sql(text, args=dict(args) if args else None)
