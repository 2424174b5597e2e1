"""Text measures against plain Python, and rules on labelled rows built here."""

import random
import re
from collections import Counter

from meterline.llm import quality

WORD = r"[^\x20\x09-\x0D]+"


def plain(text):
    words, lines = re.findall(WORD, text or ""), [x for x in (text or "").split("\n") if re.search(WORD, x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)


def test_measures(spark):
    rng = random.Random(6)
    texts = [None, "", "\n\n", "a b", "a b c", "a b c a b c", "x x x x", "é b\r\nc", " lead & trail | \n", "w " * 20_000, "漢字 " * 60]
    texts += ["".join(rng.choices(["a", "b ", "\n", " c", "#", "\t", "the end\n"], k=rng.randint(1, 200))) for _ in range(150)]
    rows = [(i, t, "mine") for i, t in enumerate(texts)] + [(None, "a", "mine"), (3, "a b", "mine")]
    got = quality.measure(spark.createDataFrame(rows, "doc_id long, text string, n_words string")).collect()
    assert sorted((tuple(r)[:6] for r in got), key=repr) == sorted(((i, *plain(t)) for i, t, _ in rows), key=repr)


def test_learned_rules_reject_what_labels_call_bad(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 8)))
    text = lambda kind: " ".join(word() + ("$$$" if kind == 1 else "!!" if kind == 2 else "") for _ in range(rng.randint(60, 200)))
    docs = [(i, text(i % 4)) for i in range(600)] + [(700, "too short"), (701, None), (702, "again and again " * 40)]
    labels = [(i, int(i % 4 not in (1, 2)), "x") for i in range(400)] + [(None, 0, "x"), (5, None, "x"), (9999, 0, "x")]
    got = {r.doc_id: r for r in quality.judge(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, text string")).collect()}
    assert all(got[i].kept == (i % 4 not in (1, 2)) for i in range(600))
    assert all(got[i].base_failed and not got[i].kept for i in (700, 701, 702))


def test_rare_junk_gets_a_rule(spark):
    rng = random.Random(9)
    # Of 3000 documents 1000 shout and 20 hold symbols, fewer than 1 in 48 of all and of the bad ones.
    kind = lambda i: "symbols" if i % 150 == 0 else "shouts" if i % 3 == 1 else "good"
    mark = {"symbols": "#", "shouts": "!", "good": "a"}
    text = lambda i: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) + mark[kind(i)] for _ in range(60))
    docs = spark.createDataFrame([(i, text(i)) for i in range(3000)], "doc_id long, text string")
    got = quality.judge(docs, spark.createDataFrame([(i, int(kind(i) == "good")) for i in range(3000)], "doc_id long, quality int"))
    assert {r.doc_id for r in got.filter("kept").collect()} == {i for i in range(3000) if kind(i) == "good"}


def test_without_labels_only_the_base_counts(spark):
    docs = spark.createDataFrame([(1, " ".join(map(str, range(80)))), (2, "short")], "doc_id long, text string")
    got = quality.judge(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.doc_id: r.kept for r in got.collect()} == {1: True, 2: False}
    assert quality.judge(docs.limit(0), spark.createDataFrame([], "doc_id long, quality int")).count() == 0
