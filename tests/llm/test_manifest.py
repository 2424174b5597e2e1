"""Proofs against a tree built in plain Python; all rows are made up for the test."""

import hashlib
import random

from pyspark.sql import functions as F

from meterline.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0]


def proved(spark, rows):
    table = spark.createDataFrame(rows, "id long, lang string, text string, root string")
    return manifest.prove(table.withColumnRenamed("root", "size").withColumn("leaf", manifest.row_digest(F.col("id"), F.col("text"))), "lang", "id")


def check(spark, rows):
    leaf = lambda r: sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], r[2])))
    order = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf(r)))
    groups = {}
    for row in order:
        groups.setdefault(row[1], []).append(leaf(row))
    subroots = {g: root_of(leaves) for g, leaves in groups.items()}
    root = root_of(list(subroots.values()))
    got = proved(spark, rows).withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof"))).withColumn("forged", manifest.fold(F.sha2("leaf", 256), F.col("proof"))).collect()
    assert len(got) == len(rows)
    for row in got:
        assert (row.root, row.subroot, row.folded) == (root, subroots[row.lang], root) and row.forged != root


def test_every_proof_leads_to_the_root(spark):
    rng = random.Random(3)
    rows = [(i, rng.choices(["en", "dé", None, "a/1/0", "="], [700, 65, 9, 8, 1])[0], rng.choice(["", None, "text " * i, "same"]), "x") for i in range(-20, 700)]
    check(spark, rows + rows[:5] + [(None, "en", "no id", None), (None, None, None, None)] + [(1, f"lang {i}", "t", "") for i in range(70)])


def test_small_sets(spark):
    check(spark, [(1, "en", "alone", "")])
    check(spark, [(1, "en", "one of two", ""), (1, "de", "one of two", "")])
    assert proved(spark, []).count() == 0
