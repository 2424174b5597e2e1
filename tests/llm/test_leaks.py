"""Leaked passages planted in invented texts."""

import random
from itertools import combinations

from meterline.llm.leaks import find_leaks


def test_planted_passages(spark):
    rng = random.Random(8)
    text = lambda n: [rng.choice("the of and la de".split()) if rng.random() < 0.3 else "".join(rng.choices("aeioutns", k=6)) for _ in range(n)]
    items = [(i, " ".join(text(rng.randint(16, 60)))) for i in range(40)]
    docs, want = [], set()
    for i in range(300):
        words = text(rng.randint(0, 400))
        if i % 3 == 0:
            item, passage = rng.choice(items)
            passage = passage.split()
            for place in rng.sample(range(len(passage)), i % 2 * len(passage) // 20):
                passage[place] = "other"
            at = rng.randint(0, len(words))
            words[at:at] = [w.upper() + "***" if i % 5 == 0 else w for w in passage]
            want.add((i, item))
        docs.append((i, " ".join(words), 1, None))
    docs += [(900, None, 1, None), (901, "", 1, None), (None, items[0][1], 1, None), (902, items[3][1].rsplit(" ", 9)[0], 1, None)]
    want.add((None, 0))
    if len(items[3][1].split()) >= 23:
        want.add((902, 3))
    rows = [*items, (50, None), (51, "too short"), (3, items[3][1])]
    got = find_leaks(spark.createDataFrame(docs, "doc_id long, text string, item_id int, seed string"), spark.createDataFrame(rows, "item_id int, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == want


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([], f"{n} long, text string") for n in ("doc_id", "item_id"))
    assert find_leaks(docs, items).count() == 0


def test_any_two_of_fourteen_words_replaced(spark):
    passage = [f"word{i}" for i in range(14)]
    docs = [(n, " ".join(["before"] * 5 + ["other" if i in pair else w for i, w in enumerate(passage)] + ["after"] * 5)) for n, pair in enumerate(combinations(range(14), 2))]
    got = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(1, " ".join(passage))], "item_id int, text string"))
    assert {r.doc_id for r in got.collect()} == set(range(91))


def test_short_items_match_as_a_whole(spark):
    items = [(1, "What is the capital of Peru?"), (2, "one two three four five six seven eight nine ten eleven"), (3, "?"), (4, None)]
    docs = [(1, "Q: what is the capital of Peru"), (2, "what is the capital of Chile"), (3, "zero " + items[1][1] + " twelve " * 20), (4, items[1][1].replace("six", "6")), (5, "Peru"), (6, "")]
    got = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id int, text string"))
    assert {tuple(r) for r in got.collect()} == {(1, 1, 1, 7), (3, 2, 1, 12)}


def test_one_word_items_match_whole_texts_only(spark):
    docs = spark.createDataFrame([(1, "Yes, we can"), (2, "yes!"), (3, "no")], "doc_id long, text string")
    got = find_leaks(docs, spark.createDataFrame([(1, "Yes")], "item_id int, text string"))
    assert {tuple(r) for r in got.collect()} == {(2, 1, 0, 1)}
