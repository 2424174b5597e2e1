"""Digests of invented texts: edits keep them near, other texts are far."""

import random

from pyspark.sql import functions as F

from meterline.llm.digests import add_digests, digest, likeness


def test_edited_texts_are_nearer_than_others(spark):
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("aeioutnsrlmd", k=rng.randint(3, 9))) for _ in range(3000)]
    text = lambda: " ".join(rng.choices(vocabulary, k=rng.randint(80, 400)))
    rows = []
    for i in range(200):
        words = text().split()
        edited = [rng.choice(vocabulary) if rng.random() < 0.1 else w for w in words]
        rows.append((i, " ".join(words), " ".join(edited), text()))
    table = add_digests(spark.createDataFrame(rows, "id long, text string, edited string, other string"), {"text": "a", "edited": "b", "other": "c"})
    got = table.select(likeness(F.col("a"), F.col("b")).alias("near"), likeness(F.col("a"), F.col("c")).alias("far")).collect()
    assert min(r.near for r in got) > max(r.far for r in got) and all(0 <= x <= 1 for r in got for x in r)


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, "é"), (4, "ab " * 700_000), (5, "ab " * 700_000), (None, "x")]
    got = add_digests(spark.createDataFrame(rows, "id long, text string"), {"text": "digest"})
    known = {r.id: r.digest for r in got.collect()}
    assert known[1] == known[2] == digest(b"") and known[4] == known[5] == digest(b"ab " * 700_000) and len(known) == 6
    same = got.select(likeness(F.col("digest"), F.col("digest")).alias("x"), likeness(F.col("digest"), F.lit(None).cast("string")).alias("none")).collect()
    assert {(r.x, r.none) for r in same} == {(1.0, None)}
    assert add_digests(spark.createDataFrame([], "id long, text string"), {"text": "digest"}).count() == 0
