"""Runs against a brute-force search over all stretches; all texts are made up for the test."""

import random

from meterline.llm.loops import without_loops


def brute_force(words):
    runs = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            if words[i] != words[i + q]:
                i += 1
                continue
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            part = words[i : end + q]
            smaller = any(all(part[k] == part[k + d] for k in range(len(part) - d)) for d in range(1, q))
            if len(part) >= max(6, 4 * q) and not smaller:
                runs.append((i, len(part), q))
            i = end + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force(spark):
    rng = random.Random(5)
    texts = {}
    for i in range(400):
        words = []
        for _ in range(rng.randint(0, 6)):
            unit = rng.choices("ab" if i % 2 else "abcdefg", k=rng.randint(1, 12))
            words += (unit * rng.randint(1, 7))[: rng.randint(1, 60)]
        texts[i] = rng.choice([" ", "\n\t ", "  "]).join(words)
    texts |= {900: None, 901: "", 902: " \n", 903: "é é é é é é", 904: "a a a a a a a"}
    rows = [(k, t, "x") for k, t in texts.items()] + [(None, "b b b b b b b", "y"), (903, "é é é é é é", "z")]
    got = without_loops(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    assert len(got) == len(rows)
    for row in got:
        words = [w.decode() for w in ((texts[row.doc_id] if row.doc_id is not None else rows[-2][1]) or "").encode().split()]
        runs = brute_force(words)
        assert [tuple(r) for r in row.runs] == runs and row.n_words == len(words)
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        assert row.text == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_long_loops_stay_fast(spark):
    texts = [("la " * 300_000,), (" ".join(map(str, range(50_000))) + " ",), ((" ".join(map(str, range(30_000))) + " ") * 5,)]
    got = without_loops(spark.createDataFrame([(i, t) for i, (t,) in enumerate(texts)], "doc_id long, text string")).select("doc_id", "n_words", "runs").collect()
    assert {r.doc_id: [tuple(x) for x in r.runs] for r in got} == {0: [(0, 300_000, 1)], 1: [], 2: [(0, 150_000, 30_000)]}


def test_no_documents(spark):
    assert without_loops(spark.createDataFrame([], "doc_id long, text string")).count() == 0
