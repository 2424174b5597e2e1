"""Every stage on invented documents, with ids that are repeated or missing and columns whose names clash."""

import os
import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, n_chars long, name string, spans string, row int, position int, kept boolean"


def words(rng, n=80):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(n))


def documents(spark, rows):
    """(id, name, text) with further columns that operators also use as names."""
    return spark.createDataFrame([(i, text, "en", len(text or ""), name, "mine", 1, 2, False) for i, name, text in rows], SCHEMA)


def names(df):
    assert df.columns == [part.split()[0] for part in SCHEMA.split(", ")]
    return Counter(r["name"] for r in df.collect())


@pytest.fixture()
def tables(spark, workdir):
    """Labels of junk full of signs, and one benchmark item."""
    rng = random.Random(3)
    passage = words(rng, 30)
    spark.createDataFrame([(i, i % 2, 0) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    return workdir, passage, rng


def labelled(rng):
    """Odd ids are good, even ones hold many signs."""
    return [(i, "good" if i % 2 else "junk", words(rng) if i % 2 else words(rng).replace(" ", " #$ ")) for i in range(200)]


@pytest.mark.parametrize("odd", [False, True])
def test_junk_goes_whatever_its_id(spark, tables, odd):
    root, _, rng = tables
    rows = labelled(rng) + [(900, "good", words(rng)), (901, "junk", words(rng).replace(" ", " #$ ")), (902, "short", "too short"), (903, "none", None)]
    if odd:  # a good and a bad row under one id, and rows without an id
        rows += [(901, "good", words(rng)), (None, "good", words(rng)), (None, "short", "too short")]
    kept = names(pipeline.keep_good_text(spark, documents(spark, rows), root))
    # Junk is told by learned thresholds, which may miss a row at the edge; short texts always go.
    assert kept.pop("junk", 0) <= 2 and kept == {"good": 101 + 2 * odd}


@pytest.mark.parametrize("odd", [False, True])
def test_one_of_each_group_stays(spark, tables, odd):
    root, _, rng = tables
    copied, again = words(rng), words(rng)
    rows = [(5, "first", copied), (9, "copy", copied), (11, "copy", copied.upper()), (12, "alone", words(rng))]
    if odd:
        rows += [(20, "twice", again), (20, "twice", again), (None, "no id", words(rng)), (12, "other", words(rng))]
    want = {"first": 1, "alone": 1} | ({"twice": 1, "no id": 1, "other": 1} if odd else {})
    assert names(pipeline.keep_one_of_each_group(spark, documents(spark, rows), root)) == want


@pytest.mark.parametrize("odd", [False, True])
def test_benchmark_passages_go(spark, tables, odd):
    root, passage, rng = tables
    leak = lambda: f"{words(rng)} {passage} {words(rng)}"
    rows = [(1, "clean", words(rng)), (2, "leak", leak()), (3, "clean", None)]
    if odd:
        rows += [(2, "clean", words(rng)), (None, "leak", leak()), (None, "clean", "")]
    assert names(pipeline.drop_leaks(spark, documents(spark, rows), root)) == {"clean": 2 + 2 * odd}


def test_personal_data_is_masked_in_place(spark, tables):
    # The address is made up for the test.
    docs = documents(spark, [(1, "mail", "write to someone@mail.example now"), (1, "plain", "nothing here"), (None, "none", None)])
    got = {r["name"]: r for r in pipeline.mask_personal_data(spark, docs, tables[0]).select(docs.columns).collect()}
    assert got["mail"].text == "write to <EMAIL> now" and got["mail"].n_chars == 20 and got["mail"].spans == "mine"
    assert got["plain"].text == "nothing here" and got["none"].text == ""


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_all_stages_in_a_row(spark, tables):
    root, passage, rng = tables
    copied = words(rng)
    rows = labelled(rng) + [(900, "copy", copied), (901, "copy", copied), (902, "leak", f"{words(rng)} {passage}")]
    documents(spark, rows).write.parquet(f"{root}/documents.parquet")
    got = {r.doc_id for r in pipeline.run(spark, root).collect()}
    assert got >= {*range(1, 200, 2), 900} and not got & {901, 902} and len(got) <= 103


def test_empty_table(spark, tables):
    docs = documents(spark, [(1, "x", "x")]).limit(0)
    for stage in (pipeline.keep_good_text, pipeline.keep_one_of_each_group, pipeline.drop_leaks, pipeline.mask_personal_data):
        assert not names(stage(spark, docs, tables[0]))
