"""Where the raw tables live and the DataFrames derived from them.

``TripData(spark, root)`` reads ``yellow_tripdata``, ``green_tripdata`` and
``taxi_zones`` under ``root`` (each a Parquet file ``<name>.parquet`` or a
folder ``<name>/``) and builds the silver tables and marts over the whole
history. Silver tables and history marts are stored once per application and
version of the raw files; later jobs read them and write nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.model import GREEN, SERVICES, YELLOW, Period, ServiceSpec
from meterline.operators import marts
from meterline.operators.cleaning import BATCH_KEY, silver_history
from meterline.operators.marts import Scope
from meterline.operators.medians import monthly_distance_sketches
from meterline.session import new_work_dir, path_exists, path_version
from meterline.sources.trips import load_zone_lookup, project_zones, read_raw_trips
from meterline.sources.warehouse import Warehouse, silver_table

# Tables already stored by this application, by (application, table, paths and versions of the raw files).
_STORED: dict[tuple, Warehouse] = {}


class TripData:
    """The raw trip tables and zone dimension under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_path(self, name: str) -> str:
        single = f"{self.root}/{name}.parquet"
        return single if path_exists(self.spark, single) else f"{self.root}/{name}"

    def raw(self, spec: ServiceSpec) -> DataFrame:
        """All raw rows of one service, with its declared column types."""
        return read_raw_trips(self.spark, self.table_path(spec.table), spec)

    def zones_raw(self) -> DataFrame:
        return load_zone_lookup(self.spark, self.table_path("taxi_zones"))

    def zones(self) -> DataFrame:
        """The zone dimension under mart column names."""
        return project_zones(self.zones_raw())

    def _key(self, table: str, sources: tuple[str, ...]) -> tuple:
        paths = [self.table_path(name) for name in sources]
        return (self.spark.sparkContext.applicationId, table, *((p, path_version(self.spark, p)) for p in paths))

    def holds_silver(self, spec: ServiceSpec) -> bool:
        """Whether the service's silver table is stored already."""
        return self._key(silver_table(spec.key), (spec.table,)) in _STORED

    def _stored(self, table: str, sources: tuple[str, ...], build: Callable[[], DataFrame], gathered: bool = False) -> Warehouse:
        """The warehouse holding ``table``, built from ``sources`` on first use under the shared checkpoint folder."""
        key = self._key(table, sources)
        if key not in _STORED:
            warehouse = Warehouse(self.spark, new_work_dir(self.spark, table))
            warehouse.write_full(build(), table, gathered)
            _STORED[key] = warehouse
        return _STORED[key]

    def supplied_silver(self, spec: ServiceSpec, period: Period | None = None) -> DataFrame:
        """Silver trips with the ``file_month`` of the batch that supplied each, of all pickup months or one.

        The table is stored by pickup month, so one month is one partition; the lineage is cut,
        so a lost executor never forces the deduplication to run again.
        """
        table = silver_table(spec.key)
        stored = self._stored(table, (spec.table,), lambda: silver_history(self.raw(spec), spec, keep_batch_key=True), gathered=True)
        return stored.read_table(table, [period.label] if period else None)

    def silver(self, spec: ServiceSpec, period: Period | None = None) -> DataFrame:
        """The service's silver table after every monthly file is loaded in order, or one pickup month of it."""
        return self.supplied_silver(spec, period).drop(BATCH_KEY)

    def trips(self, period: Period | None = None) -> DataFrame:
        """Silver trips of both services, tagged with ``service_type``."""
        return marts.union_services(self.silver(YELLOW, period), self.silver(GREEN, period))

    def mart(self, name: str) -> DataFrame:
        """A mart over the whole history, as it stands once every month is loaded and refreshed."""
        sources = (YELLOW.table, GREEN.table, "taxi_zones")
        return self._stored(name, sources, lambda: marts.MARTS[name](self.trips(), self.zones(), Scope.history())).read_table(name)

    def route_distances(self, first: Period, last: Period) -> DataFrame:
        """Stored summaries of distances per route for each pickup month from ``first`` to ``last``."""
        name, months = "route_distances", [first]
        while months[-1] < last:
            months.append(months[-1].next())
        stored = self._stored(name, (YELLOW.table, GREEN.table), lambda: monthly_distance_sketches(self.trips()))
        return stored.read_table(name, [m.label for m in months])

    def per_service(self, build: Callable[[DataFrame, ServiceSpec], DataFrame], source: str = "raw") -> DataFrame:
        """Run ``build`` on each service's raw rows (or silver rows) and stack the results with ``service_type``."""
        out = None
        for spec in SERVICES:
            data = self.raw(spec) if source == "raw" else self.silver(spec)
            part = build(data, spec)
            part = part.select(F.lit(spec.label).alias("service_type"), *part.columns)
            out = part if out is None else out.unionByName(part)
        return out

    def file_months(self) -> DataFrame:
        """Distinct file months present in either trip table."""
        months = None
        for spec in SERVICES:
            m = self.raw(spec).select("file_month")
            months = m if months is None else months.unionByName(m)
        return months.distinct()

    def file_month_labels(self) -> list[str]:
        """Sorted labels of the monthly files (a short list: one entry per month of history)."""
        return sorted(r[0] for r in self.file_months().collect())
