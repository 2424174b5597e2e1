"""Personal data in texts; every address, number and key here is made up for the test."""

import random
import re
import time

from meterline.llm import personal_data as pd


def plain(text):
    found = []
    for kind, pattern in pd.PATTERNS.items():
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            ok = {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")), "phone": 9 <= len(digits) <= 15, "card": 12 <= len(digits) <= 19 and pd.luhn(digits)}[kind]
            found += [(m.start(), m.end(), kind)] if ok else []
    return sorted(found, key=lambda s: (s[0], pd.KINDS.index(s[2])))


def test_patterns_match_everywhere():
    rng = random.Random(9)
    parts = ["a.b@c.de", "@", "x@y", "1.2.3.4", "1.2.3.4.5", "999.1.1.1", "0000000255.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 555-0100", "+", "7", " ", " ", ".", "é", "\n", "a" * 70, "%", "-"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 9)))
        assert pd.base_spans(text) == plain(text), text
    assert pd.luhn("4111111111111111") and not pd.luhn("4111111111111112")


def test_long_runs_of_digits_are_fast_and_change_nothing():
    start = time.perf_counter()
    assert pd.base_spans("7" * 1_000_000 + ".1.2.3 " + "1.1.1.1") == [(1_000_007, 1_000_014, "ip")]
    assert time.perf_counter() - start < 5
    anywhere, rng = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), random.Random(4)
    for _ in range(5000):
        text = "".join(rng.choices("12.. ", k=30))
        assert [m.span() for m in anywhere.finditer(text)] == [m.span() for m in pd.PATTERNS["ip"].finditer(text)]


def test_secrets_are_added_and_patterns_stay(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdeé", k=5))
    key = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    some = [lambda: f'token = "{key()}"', lambda: f"{word()}@mail.example", lambda: f"10.0.{rng.randrange(255)}.7", lambda: f"+1 (555) 555-{rng.randrange(1000, 9999)}", lambda: str(rng.randrange(2000))]
    rows = [(i, " ".join([word(), word(), rng.choice(some)(), word(), word()]), "-") for i in range(300)]
    rows += [(400, None, "-"), (401, "", "-"), (None, "mail me@home.example", "-"), (402, "no data " * 20_000, "-"), (403, "1 " * 3000, "-")]
    got = {r.doc_id: r for r in pd.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()}
    for doc_id, text, _ in rows:
        base = [(s.start, s.end, s.kind) for s in got[doc_id].spans if s.base]
        assert base == plain(text or "")
    keys = [r for r in rows if r[0] is not None and "token" in (r[1] or "")]
    found = sum(any(s.kind == "secret" and s.end - s.start == 40 for s in got[r[0]].spans) and "<SECRET>" in got[r[0]].text for r in keys)
    assert found >= 0.95 * len(keys) > 0
    assert got[None].text == "mail <EMAIL>" and got[402].text == rows[303][1]


def test_no_documents(spark):
    assert pd.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
