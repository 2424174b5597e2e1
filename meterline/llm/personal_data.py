"""Personal data and secrets: fixed patterns plus a semi-Markov conditional random field.

Patterns find addresses, cards and phone numbers exactly. The field looks at the
rest: it scores whole candidate spans of up to ``LONGEST`` words by features of the
span and of the word before it, and dynamic programming picks the borders and
kinds of all spans of a stretch together. It learns from spans that the patterns,
and assignments of a key or token, mark in a sample of texts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.tables import about

KINDS = ("email", "ip", "card", "phone", "secret")
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
SECRET = re.compile(r"""(?:api[_-]?key|key|token|secret|password|passwd|pwd)["']?\s*[=:]\s*["']?([A-Za-z0-9_/+=.~-]{8,})""", re.I)
_WORD = re.compile(r"[A-Za-z0-9@_.%+/=~-]*[A-Za-z0-9]|[=:]")
_DIGIT = re.compile(r"[0-9@]")
_SPACE = re.compile(r"\s")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
LONGEST = 4
FEATURES = 1 << 12

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def _valid(kind: str, found: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return all(int(p) <= 255 if len(p) < 9 else not p.strip("0")[3:] and int(p[-9:]) <= 255 and not p[:-9].strip("0") for p in found.split("."))
    digits = re.sub("[^0-9]", "", found)
    return 12 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def _addresses(text: str) -> Iterator[re.Match]:
    """Matches of the address pattern, looking only around each @."""
    done = 0
    while (at := text.find("@", done)) >= 0:
        low = max(done, at - 64)
        while low > done and _LOCAL.match(text, low, at):
            low = max(done, low - 64)
        start = _LOCAL.search(text, low, at).start()
        found = PATTERNS["email"].match(text, start) if start < at else None
        if found:
            yield found
        done = found.end() if found else at + 1


def base_spans(text: str) -> list[Span]:
    """What the patterns find, by start, then in the order of KINDS."""
    if not _DIGIT.search(text):
        return []
    search = {kind: p.finditer for kind, p in PATTERNS.items()} | {"email": _addresses}
    found = [(m.start(), m.end(), kind) for kind, find in search.items() for m in find(text) if _valid(kind, m[0])]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def stretches(text: str, taken: list[Span]) -> Iterator[list[tuple[int, int]]]:
    """Words around digits and signs of addresses that no span covers, as runs of neighbouring words."""
    run: list[tuple[int, int]] = []
    edges, last = iter([*taken, (len(text) + 1, len(text) + 1, "")]), -1
    low, high, _ = next(edges)
    done = 0
    for hit in _DIGIT.finditer(text):
        if hit.start() < done:
            continue
        first = hit.start()
        for _ in range(3):  # two words before, in the same line
            first = max(text.rfind(" ", done, first), text.rfind("\n", done, first), done - 1)
            if first < done or text[first] == "\n":
                break
        done = _SPACE.search(text, hit.end()).start() if _SPACE.search(text, hit.end()) else len(text)
        for w in _WORD.finditer(text, first + 1, done):
            a, b = w.span()
            while high <= a:
                low, high, _ = next(edges)
            if run and (b > low or a - last > 12 or "\n" in text[last:a]):
                yield run
                run = []
            if b <= low:
                run.append((a, b))
                last = b
    if run:
        yield run


def _features(text: str, words: list[tuple[int, int]], i: int, j: int) -> list[int]:
    """Hashed features of the span of words i to before j."""
    span = text[words[i][0] : words[j - 1][1]]
    digits, letters = sum(map(str.isdigit, span)), sum(map(str.isalpha, span))
    shape = re.sub(r"(.)\1+", r"\1", re.sub("[0-9]", "9", re.sub("[A-Za-z]", "a", span)))
    before = [text[a:b].lower() if not any(map(str.isdigit, text[a:b])) else "9" for a, b in words[max(0, i - 2) : i]]
    hexes = bool(re.fullmatch("[0-9a-fA-F]+", span))
    names = [f"words {j - i}", f"length {min(12, len(span) // 4)}", f"digits {min(10, digits // 2)}", f"shape {shape[:12]}", f"hex {hexes} {min(10, len(span) // 8)}",
             f"mixed {min(digits, letters) > 5} {len(span) >= 16}", f"before {' '.join(before)}", f"last {before[-1] if before else ''}", f"at {'@' in span}"]
    return [sum((k + 1) * 131 * b for k, b in enumerate(n.encode())) % FEATURES for n in names]


class Field:
    """Scores of (feature, kind); spans outside personal data are single words that score 0."""

    def __init__(self, weights: np.ndarray | None = None):
        self.weights = np.zeros((FEATURES, len(KINDS))) if weights is None else weights

    def _candidates(self, text: str, words: list[tuple[int, int]]):
        found = {(i, j): _features(text, words, i, j) for j in range(1, len(words) + 1) for i in range(max(0, j - LONGEST), j)}
        return found, {k: self.weights[f].sum(axis=0) for k, f in found.items()}

    def decode(self, text: str, words: list[tuple[int, int]]) -> list[Span]:
        """The best segmentation: for each end, the best start and kind of the last span."""
        _, scores = self._candidates(text, words)
        best: list[tuple[float, int, int]] = [(0.0, 0, -1)]
        for j in range(1, len(words) + 1):
            options = [(best[j - 1][0], j - 1, -1)]
            for i in range(max(0, j - LONGEST), j):
                kind = int(scores[i, j].argmax())
                options.append((best[i][0] + scores[i, j][kind], i, kind))
            best.append(max(options, key=lambda o: o[0]))
        spans, j = [], len(words)
        while j:
            _, i, kind = best[j]
            if kind >= 0:
                spans.append((words[i][0], words[j - 1][1], KINDS[kind]))
            j = i
        return spans[::-1]

    def learn(self, text: str, words: list[tuple[int, int]], gold: set[tuple[int, int, int]], rate: float) -> None:
        """One gradient step on the likelihood of the marked segmentation (spans as first word, end, kind)."""
        found, scores = self._candidates(text, words)
        ahead = [0.0] + [-math.inf] * len(words)
        for j in range(1, len(words) + 1):
            ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(ahead[i] + s for i in range(max(0, j - LONGEST), j) for s in scores[i, j])])
        back = [-math.inf] * len(words) + [0.0]
        for i in range(len(words) - 1, -1, -1):
            back[i] = np.logaddexp.reduce([back[i + 1], *(back[j] + s for j in range(i + 1, min(len(words), i + LONGEST) + 1) for s in scores[i, j])])
        for (i, j), features in found.items():
            step = -np.exp(ahead[i] + scores[i, j] + back[j] - ahead[-1])
            for kind in range(len(KINDS)):
                step[kind] += (i, j, kind) in gold
            np.add.at(self.weights, features, rate * step)


def train(texts: list[str], rounds: int = 4, rate: float = 0.2) -> Field:
    """Fit the field to what patterns and assignments mark in ``texts``."""
    field, examples = Field(), []
    for text in texts:
        marks = [*base_spans(text), *((m.start(1), m.end(1), "secret") for m in SECRET.finditer(text) if _DIGIT.search(m[1]))]
        for words in stretches(text, []):
            starts, ends = {a: k for k, (a, _) in enumerate(words)}, {b: k + 1 for k, (_, b) in enumerate(words)}
            gold = {(starts[a], ends[b], KINDS.index(kind)) for a, b, kind in marks if a in starts and b in ends and ends[b] - starts[a] <= LONGEST}
            examples.append((text, words, gold))
    for k in range(rounds if any(gold for *_, gold in examples) else 0):
        for text, words, gold in examples:
            field.learn(text, words, gold, rate / (1 + k))
    return field


def find_personal_data(docs: DataFrame, training_texts: int = 1000, longest_text: int = 20_000, carry: tuple[str, ...] = ()) -> DataFrame:
    """All personal data of every document: ``doc_id``, ``text`` with each span replaced by its kind, and ``spans``.

    A span has ``kind``, ``start`` and ``end`` in characters and ``base``, true if a
    pattern found it; the field adds spans outside those, each with a digit or @, and never changes them. It
    is fitted on about ``training_texts`` texts holding a digit or @, of at most
    ``longest_text`` characters, chosen by a hash. NULL texts are empty; repeated rows give equal results. Columns named in
    ``carry`` are passed on.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), *carry)
    usable = docs.select("doc_id", "text").filter((F.length("text") <= longest_text) & F.col("text").rlike("[0-9@]"))
    sample = about(usable, training_texts, usable.count()).select("text").collect()
    field = train(sorted(r["text"] for r in sample))
    weights = field.weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = Field(weights)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))
        for batch in batches:
            texts, spans = [], []
            for text in batch["text"].to_pylist():
                base = base_spans(text)
                more = [s for words in stretches(text, base) for s in field.decode(text, words) if _DIGIT.search(text, s[0], s[1])] if _DIGIT.search(text) else []
                found = sorted([(*s, True) for s in base] + [(*s, False) for s in more], key=lambda s: (s[0], KINDS.index(s[2])))
                parts, at = [], 0
                for a, b, name, _ in found:
                    if a >= at:
                        parts += [text[at:a], f"<{name.upper()}>"]
                    at = max(at, b)
                texts.append("".join([*parts, text[at:]]))
                spans.append([{"kind": k, "start": a, "end": b, "base": own} for a, b, k, own in found])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string()), pa.array(spans, kind), *(batch[c] for c in carry)], ["doc_id", "text", "spans", *carry])

    others = "".join(f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in carry)
    return docs.mapInArrow(run, "doc_id long, text string, spans array<struct<kind:string,start:int,end:int,base:boolean>>" + others)
