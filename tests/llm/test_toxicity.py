"""Toxicity scores on invented texts: marked words among random ones."""

import random

from meterline.llm.toxicity import score_toxicity


def test_held_out_accuracy(spark):
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("aeioutnsrl", k=rng.randint(2, 8)))
    bad = ["zzgrunt", "vexpoll", "kwibble"]
    text = lambda toxic: " ".join(rng.choice(bad) if toxic and rng.random() < 0.08 else word() for _ in range(rng.randint(60, 200)))
    docs = [(i, text(i % 5 == 0), 1.0) for i in range(1200)] + [(2000, None, 1.0), (2001, "", 1.0), (None, "zzgrunt vexpoll", 1.0), (2002, "la " * 40_000, 1.0)]
    labels = [(i, int(i % 5 == 0), 0) for i in range(900)] + [(5000, 1, 0), (1, None, 0), (None, 1, 0)]
    got = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(docs, "doc_id long, text string, score double"), spark.createDataFrame(labels, "doc_id long, toxic int, text int")).collect()}
    right = sum((got[i] >= 0.3) == (i % 5 == 0) for i in range(900, 1200))
    assert right >= 0.95 * 300 and len(got) == len(docs) and all(0 <= s <= 1 for s in got.values())
    assert got[None] >= 0.3 > max(got[2000], got[2001], got[2002])


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [tuple(r) for r in score_toxicity(docs, none).collect()] == [(1, 0.0)]
    assert score_toxicity(docs.limit(0), none).count() == 0
