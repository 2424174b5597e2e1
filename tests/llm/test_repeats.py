"""Repeat removal against a brute-force search over every string."""

import random

import pytest

from meterline.llm.repeats import remove_repeats

SCHEMA = "doc_id long, text string, kept string, part int"


def brute_force(rows, window):
    first = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - window + 1):
            word = data[i : i + window]
            first[word] = min(first.get(word, 1 << 63), 1 << 63 if doc_id is None else doc_id)
    out = []
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if first[data[i : i + window]] < (1 << 63 if doc_id is None else doc_id):
                gone[i : i + window] = b"\1" * window
        out.append((doc_id, len(data), bytes(b for b, g in zip(data, gone) if not g), sum(gone), bytes(gone)))
    return out


@pytest.mark.parametrize("part_bytes", [1 << 20, 6000])
def test_same_as_brute_force(spark, part_bytes):
    rng = random.Random(5)
    words = ["la", "oué", "thion", "be", "x", "ß", "Wort,", "of\n", "  "]
    passages = [" ".join(rng.choices(words, k=rng.randint(5, 60))) for _ in range(12)]
    rows = [(i, "".join(rng.choice(passages) if rng.random() < 0.4 else " ".join(rng.choices(words, k=rng.randint(1, 30)))
                        for _ in range(rng.randint(0, 6)))) for i in range(150)]
    rows += [(200 + i, rows[7][1]) for i in range(30)] + [(300, None), (301, ""), (None, rows[3][1]), (None, "x" * 300), (9, rows[9][1]),
             (9, "y" * 200), (9, "y" * 90), (302, "y" * 45000 + passages[0]), (303, "ab" * 30000), (304, "z" + "ab" * 40), (305, "a" * 50), (306, "a" * 49)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, "-", 1) for r in rows], SCHEMA)
    got = sorted(((r.doc_id, r.n_bytes, bytes(r.kept), sum(s.end - s.start for s in r.removed)) for r in remove_repeats(docs, part_bytes=part_bytes).collect()), key=repr)
    assert got == sorted((r[:4] for r in brute_force(rows, 50)), key=repr)


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
