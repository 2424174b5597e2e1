"""Stored silver, seed and mart tables on plain Parquet, with keyed loads.

Every table is a folder of Parquet files partitioned by month, so a keyed load
reads and rewrites only the months its batch touches:

* silver tables by the pickup month (a ``trip_id`` hashes its pickup time, so
  a key lives in exactly one partition; NULL pickups share the NULL partition);
* marts by the month in their key.

``replace_by_key`` is the delete+insert load: stored rows whose key is in the
batch are replaced, the batch's new keys are added and stored keys the batch
lacks keep their rows. The batch is first written to a staging folder, the
stored rows that stay are written next to it, and only then are the touched
partitions of the table overwritten (dynamic partition overwrite). The load
is idempotent, so a run stopped at any point is repaired by running it again;
the staging folder is removed only after the overwrite succeeded.

Columns a batch brings that the table lacks are appended at the end of the
table's column list (older rows read them as NULL); no column is dropped.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions.columns import month_id, month_label
from meterline.session import CODEC, list_names, path_exists, read_text, release_pinned, remove_own_folder, write_text

PARTITION_COLUMN = "_month"


@dataclass(frozen=True)
class TableSpec:
    name: str
    keys: tuple[str, ...]
    partition: str  # 'pickup', 'day', 'hour', 'hour_month', 'revenue' or 'month' (how the month is derived)

    def month_of(self) -> Column:
        if self.partition == "pickup":
            return month_label("pickup_datetime")
        if self.partition == "day":
            return month_label("pickup_day")
        if self.partition == "hour":
            return month_label("pickup_hour")
        if self.partition == "hour_month":
            return month_id("pickup_year", "pickup_month")
        if self.partition == "revenue":
            return month_id("revenue_year", "revenue_month")
        if self.partition == "month":
            return F.col("month_id")
        return F.lit(None).cast("string")


TABLES = {
    "yellow_silver": TableSpec("yellow_silver", ("trip_id",), "pickup"),
    "green_silver": TableSpec("green_silver", ("trip_id",), "pickup"),
    "fct_daily_distribution": TableSpec("fct_daily_distribution", ("service_type", "pickup_day"), "day"),
    "fct_hourly_distribution": TableSpec(
        "fct_hourly_distribution", ("service_type", "pickup_year", "pickup_month", "pickup_hour"), "hour_month"
    ),
    "fct_monthly_revenue": TableSpec("fct_monthly_revenue", ("service_type", "revenue_year", "revenue_month"), "revenue"),
    "fct_geo_distribution": TableSpec(
        "fct_geo_distribution", ("location_id", "service_type", "revenue_year", "revenue_month"), "revenue"
    ),
    "fct_revenue_flow": TableSpec("fct_revenue_flow", ("source", "target", "revenue_year", "revenue_month"), "revenue"),
    "route_distances": TableSpec("route_distances", ("service_type", "month_id", "pickup_location_id", "dropoff_location_id"), "month"),
    **{name: TableSpec(name, ("trip_id",), "pickup") for name in ("yellow_live_trips", "yellow_side_trips", "green_live_trips", "green_side_trips")},
    "hourly_demand": TableSpec("hourly_demand", ("service_type", "pickup_hour", "file_month"), "hour"),
    "taxi_zone_lookup": TableSpec("taxi_zone_lookup", ("location_id",), "none"),
    "silver_month_checks": TableSpec("silver_month_checks", ("service_type", "month_id", "check_name", "column_name"), "month"),
    "silver_checks": TableSpec("silver_checks", ("service_type", "check_name", "column_name"), "none"),
}


def silver_table(service_key: str) -> str:
    return f"{service_key}_silver"


class Warehouse:
    """Tables under one root folder (a shared file system or object store path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- paths and metadata -------------------------------------------------

    def path(self, name: str) -> str:
        """The folder that holds the table's current rows."""
        return f"{self.root}/{name}/{self._current(name)['folder']}"

    def _current(self, name: str) -> dict:
        return json.loads(read_text(self.spark, self._columns_path(name)))

    def _columns_path(self, name: str) -> str:
        return f"{self.root}/{name}/_current.json"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self._columns_path(name))

    def schema(self, name: str) -> T.StructType:
        """The table's schema: first-written columns, then columns appended by later loads."""
        return T.StructType.fromJson(self._current(name)["schema"])

    def columns(self, name: str) -> list[str]:
        return self.schema(name).fieldNames()

    def _switch(self, name: str, folder: str, schema: T.StructType) -> None:
        write_text(self.spark, self._columns_path(name), json.dumps({"folder": folder, "schema": schema.jsonValue()}))

    def _scan(self, name: str, schema: T.StructType) -> DataFrame:
        """Read the table's files with its recorded schema (no footer merging; older files read new columns as NULL)."""
        with_month = T.StructType([*schema.fields, T.StructField(PARTITION_COLUMN, T.StringType())])
        return self.spark.read.schema(with_month).parquet(self.path(name))

    def _spec(self, name: str) -> TableSpec:
        return TABLES.get(name) or TableSpec(name, (), "none")

    # -- reads --------------------------------------------------------------

    def read_table(self, name: str, months: Sequence[str | None] | None = None) -> DataFrame:
        """A stored table in its column order; ``months`` limits the read to those partitions."""
        schema = self.schema(name)
        df = self._scan(name, schema)
        if months is not None:
            df = df.where(_month_filter(months))
        return df.select(*schema.fieldNames())

    def months(self, name: str) -> list[str | None]:
        """The months a table has rows of."""
        return _partition_values(list_names(self.spark, self.path(name)))

    # -- writes -------------------------------------------------------------

    def write_full(self, df: DataFrame, name: str, gathered: bool = False) -> None:
        """Create or replace the whole table (first build or full refresh).

        ``gathered`` says that each month's rows lie in few tasks already, so they are not shuffled again.

        The rows go to a new folder beside the old one, and a small file then names it as
        the current one: readers see the old table until the new one is whole. Older
        folders stay until whoever keeps the storage removes them.
        """
        spec, folder = self._spec(name), f"rows-{uuid.uuid4().hex[:12]}"
        for staging in self._pending(name):  # what a stopped load left is older than this table
            write_text(self.spark, f"{staging}/_applied", "")
        try:
            if spec.partition == "none":
                df.write.parquet(f"{self.root}/{name}/{folder}")
            else:
                rows = df.withColumn(PARTITION_COLUMN, spec.month_of())
                _write_months(rows if gathered else by_month(rows), f"{self.root}/{name}/{folder}")
            self._switch(name, folder, df.schema)
        finally:
            release_pinned()

    def replace_by_key(self, batch: DataFrame, name: str, keys: Sequence[str] | None = None, gathered: bool = False) -> list[str | None]:
        """Delete stored rows whose key is in ``batch``, then insert the batch (see module notes).

        A load of this table that was stopped while it swapped partitions is finished first.
        ``gathered`` is as for ``write_full``.
        Returns the months whose rows the batch touched.
        """
        self.recover_interrupted(name)
        spec = self._spec(name)
        keys = list(keys or spec.keys)
        if not self.exists(name):
            self.write_full(batch, name, gathered)
            return self.months(name)
        old_schema = self.schema(name)
        old_cols = old_schema.fieldNames()
        added = [f for f in batch.schema.fields if f.name not in old_cols]
        new_schema = T.StructType([*old_schema.fields, *added])
        staging = f"{self.root}/_staging/{name}--{uuid.uuid4().hex[:12]}"
        try:
            known = {f.name: f.dataType for f in new_schema.fields}
            rows = batch.withColumn(PARTITION_COLUMN, spec.month_of())
            rows = rows.select(*((F.col(c) if c in batch.columns else F.lit(None)).cast(t).alias(c) for c, t in known.items()), PARTITION_COLUMN)
            _write_months(rows if gathered else by_month(rows), f"{staging}/merged")
            months = _partition_values(list_names(self.spark, f"{staging}/merged"))
            if not months:
                remove_own_folder(self.spark, staging)
                return []
            # The files are listed here, before those of the rows that stay are put beside them.
            batch_keys = self.spark.read.schema(rows.schema).parquet(f"{staging}/merged").select(*keys)
            stored = self._scan(name, new_schema).where(_month_filter(months))
            cond = reduce(lambda a, b: a & b, [stored[k].eqNullSafe(batch_keys[k]) for k in keys])
            _write_months(by_month(stored.join(batch_keys, cond, "left_anti")), f"{staging}/merged")
            write_text(self.spark, f"{staging}/_ready", new_schema.json())
        except Exception:
            # The table is untouched until the merged copy is ready, so this run's staging can go.
            remove_own_folder(self.spark, staging)
            raise
        finally:
            release_pinned()
        # From here the merged copy is complete; it stays until the overwrite succeeded.
        self._apply_staged(name, staging)
        remove_own_folder(self.spark, staging)
        return months

    def replace_months(self, rows: DataFrame, name: str, months: Sequence[str | None]) -> None:
        """Replace everything a small table holds for ``months`` by ``rows``; its other rows are copied."""
        stored = self.read_table(name) if self.exists(name) else rows.limit(0)
        spec = self._spec(name)
        kept = stored.withColumn(PARTITION_COLUMN, spec.month_of()).where(~F.coalesce(_month_filter(months), F.lit(False))).drop(PARTITION_COLUMN)
        self.write_full(append_new_columns(kept, rows), name)

    def replace_where(self, gone: Column, rows: DataFrame, name: str, months: Sequence[str | None]) -> None:
        """Replace the stored rows for which ``gone`` holds by ``rows``; both lie in ``months``, and only these are written.

        A month that is left without rows has no files to put in place of its old ones, so then
        the table is written whole.
        """
        self.recover_interrupted(name)
        schema, staging = self.schema(name), f"{self.root}/_staging/{name}--{uuid.uuid4().hex[:12]}"
        inside = F.coalesce(_month_filter(months), F.lit(False))
        kept = self._scan(name, schema).where(inside & ~F.coalesce(gone, F.lit(False)))
        merged = kept.unionByName(rows.select(*schema.fieldNames()).withColumn(PARTITION_COLUMN, self._spec(name).month_of()))
        try:
            _write_months(by_month(merged), f"{staging}/merged")
        finally:
            release_pinned()
        if set(_partition_values(list_names(self.spark, f"{staging}/merged"))) == set(months):
            write_text(self.spark, f"{staging}/_ready", schema.json())
            self._apply_staged(name, staging)
        else:
            new = self.spark.read.schema(kept.schema).parquet(f"{staging}/merged")
            self.write_full(self._scan(name, schema).where(~inside).unionByName(new).select(*schema.fieldNames()), name)
        remove_own_folder(self.spark, staging)

    def _overwrite_partitions(self, name: str, source: str) -> None:
        """Replace the table partitions present in ``source`` with its files (dynamic partition overwrite)."""
        (
            self.spark.read.parquet(source)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", CODEC)
            .partitionBy(PARTITION_COLUMN)
            .parquet(self.path(name))
        )

    def _apply_staged(self, name: str, staging: str) -> None:
        schema = T.StructType.fromJson(json.loads(read_text(self.spark, f"{staging}/_ready")))
        self._overwrite_partitions(name, f"{staging}/merged")
        self._switch(name, self._current(name)["folder"], schema)
        write_text(self.spark, f"{staging}/_applied", "")

    def _pending(self, name: str | None = None) -> list[str]:
        """Complete merged copies not yet applied, of one table or of all."""
        root, found = f"{self.root}/_staging", []
        for entry in sorted(list_names(self.spark, root)):
            if "--" in entry and name in (None, entry.split("--", 1)[0]):
                marks = set(list_names(self.spark, f"{root}/{entry}"))
                if "_ready" in marks and "_applied" not in marks:
                    found.append(f"{root}/{entry}")
        return found

    def recover_interrupted(self, name: str | None = None) -> list[str]:
        """Finish keyed loads stopped after their merged copy was complete but before it was applied.

        Re-applying is safe: the copy holds the full new content of the
        partitions it names. Returns the staging folders that were applied.
        """
        done = self._pending(name)
        for staging in done:
            self._apply_staged(staging.rsplit("/", 1)[1].split("--", 1)[0], staging)
        return done

    def upsert_trips(self, batch: DataFrame, name: str, gathered: bool = False) -> list[str | None]:
        """Replace stored silver rows whose ``trip_id`` is in the batch and add the rest; returns the months touched."""
        return self.replace_by_key(batch, name, ["trip_id"], gathered)

    def delete_insert(self, batch: DataFrame, name: str, keys: Sequence[str] | None = None) -> None:
        """Replace a mart's rows by its composite key; stored keys the batch lacks survive."""
        self.replace_by_key(batch, name, keys)

    # -- progress log -------------------------------------------------------

    def record_progress(self, month: str, step: str) -> None:
        """Mark one (month, step) complete in the root's progress log (one small marker file)."""
        self.note("progress", [f"{month}__{step}"])

    def completed(self) -> set[tuple[str, str]]:
        """Every (month, step) marked complete so far."""
        return {tuple(n.split("__", 1)) for n in self.noted("progress") if "__" in n}

    def note(self, log: str, entries: Iterable[str]) -> None:
        """Add entries to a log: one small file each, so that a stopped run repeats at most its last step."""
        for entry in entries:
            write_text(self.spark, f"{self.root}/_log-{log}/{entry}", "")

    def noted(self, log: str) -> set[str]:
        return set(list_names(self.spark, f"{self.root}/_log-{log}"))

    def row_count(self, name: str) -> int:
        return self.read_table(name).count()


_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _partition_values(names: Sequence[str]) -> list[str | None]:
    """Month values of the ``_month=...`` folders Spark wrote (NULL for the default partition)."""
    prefix = f"{PARTITION_COLUMN}="
    out: list[str | None] = []
    for n in names:
        if n.startswith(prefix):
            v = n[len(prefix) :]
            out.append(None if v == _NULL_PARTITION else v)
    return out


def _month_filter(months: Sequence[str | None]) -> Column:
    values = [m for m in months if m is not None]
    cond = F.col(PARTITION_COLUMN).isin(values) if values else F.lit(False)
    if any(m is None for m in months):
        cond = cond | F.col(PARTITION_COLUMN).isNull()
    return cond


def by_month(df: DataFrame) -> DataFrame:
    """Gather each month in few tasks before a partitioned write, so files don't grow with tasks x months.

    Spark splits a month that is too large for one task and merges small ones.
    """
    return df.hint("rebalance", F.col(PARTITION_COLUMN))


def _write_months(df: DataFrame, path: str) -> None:
    df.write.mode("append").option("compression", CODEC).partitionBy(PARTITION_COLUMN).parquet(path)


def append_new_columns(old: DataFrame, new: DataFrame) -> DataFrame:
    """Stack ``new`` under ``old``: old columns first in their order, the batch's new columns appended.

    Rows lacking a column read it as NULL; no column is dropped.
    """
    return old.unionByName(new, allowMissingColumns=True)
