"""Months changed by later files, and files loaded as published; all trips are made up for the test."""

import glob
import os
from meterline.operators.marts import MARTS
from meterline.plans import jobs
from meterline.sources.warehouse import Warehouse
from tests import golden
from tests.golden import ts
from tests.oracle import normalized

LATE = [
    ("late", 1, ts(11, 30, 23, 55), ts(12, 1, 0, 5), 33, 33, 1, 1.0, 5.0, 0.0, 7.0),
    ("own", 1, ts(12, 2, 9), ts(12, 2, 9, 5), 33, 33, 3, 0.0, 5.0, 0.0, 7.0),
    ("clock error", 1, ts(1, 2, 9, year=2009), ts(12, 2, 9, 5), 33, 33, 1, 1.0, 5.0, 0.0, 7.0),
]


def rows(df):
    return normalized(tuple(r) for r in df.collect())


def publish(df, folder, name):
    """One file named as given, without its month as a column."""
    df.drop("file_month").coalesce(1).write.parquet(f"{folder}-{name}")
    os.makedirs(folder, exist_ok=True)
    os.link(glob.glob(f"{folder}-{name}/*.parquet")[0], f"{folder}/{name}")


def test_second_export_replaces_the_first(spark, workdir):
    src = golden.write_tables(spark, f"{workdir}/src")
    for _ in range(2):
        written = {r[0]: r[1] for r in jobs.export_report_datasets(spark, src, f"{workdir}/export").collect()}
    export = Warehouse(spark, f"{workdir}/export")
    assert {name: export.row_count(name) for name in written} == written and len(written) == 5
