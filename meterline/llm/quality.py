"""Quality rules learned as a decision list and applied as Spark expressions.

Each text is measured by a few counts. From labelled documents, sequential
covering learns an ordered list of rules, each a conjunction of thresholds on
those measures: a rule is grown condition by condition on one part of the rows
still uncovered and pruned on the other. The list is one conditional expression.
Everything runs on built-in functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.tables import id_and_text, stored

MEASURES = {
    "mean_word_chars": lambda: F.col("word_chars") / F.greatest("n_words", F.lit(1)),
    "symbols_per_word": lambda: F.col("n_symbols") / F.greatest("n_words", F.lit(1)),
    "marks_per_word": lambda: F.col("n_marks") / F.greatest("n_words", F.lit(1)),
    "capitals_per_word": lambda: F.col("n_capital_pairs") / F.greatest("n_words", F.lit(1)),
    "repeated_share": lambda: F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)),
    "dup_lines_per_word": lambda: F.col("n_dup_lines") / F.greatest("n_words", F.lit(1)),
    "words": lambda: F.col("n_words").cast("double"),
}


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words inside 3-word windows that the array holds twice or more."""
    windows = let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.transform(
        F.slice(h, 1, F.greatest(F.size(h) - 2, F.lit(0))), lambda x, i: F.xxhash64(x, h[i + 1], h[i + 2])))

    def covered(sorted_windows: Column) -> Column:
        same = lambda x, j: (x["hash"] == F.get(sorted_windows, j - 1)["hash"]) | (x["hash"] == F.get(sorted_windows, j + 1)["hash"])
        at = F.sort_array(F.transform(F.filter(sorted_windows, lambda x, j: F.coalesce(same(x, j), F.lit(False))), lambda x: x["at"]))
        # A window adds the words up to the next one, three at most.
        return let(at, lambda a: F.aggregate(F.transform(a, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(a, i + 1) - p, F.lit(3)))), F.lit(0), lambda s, n: s + n))

    return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(
        let(F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at")))), covered)))


def measure(docs: DataFrame) -> DataFrame:
    """One row of counts per document (NULL texts are empty).

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of #*$%&|<>),
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in 3-word windows found twice or more), ``n_marks``
    (exclamation marks) and ``n_capital_pairs`` (two capitals in a row).
    """
    text = F.col("text")
    spaced = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), "\t\n\x0b\x0c\r", text)
    words = F.filter(F.split(spaced, " "), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (
        id_and_text(docs)
        .withColumn("words", words)
        .withColumn("lines", lines)
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
            F.regexp_count(text, F.lit("!")).cast("long").alias("n_marks"),
            F.regexp_count(text, F.lit("[A-ZÀ-ÖØ-Þ]{2}")).cast("long").alias("n_capital_pairs"),
        )
    )


@dataclass(frozen=True)
class Condition:
    """``measure`` above or not above ``threshold``."""

    measure: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = MEASURES[self.measure]()
        return value > self.threshold if self.above else value <= self.threshold


def _holds(rule: list[Condition]) -> Column:
    return reduce(Column.__and__, (c.column() for c in rule), F.lit(True))


def _gain(bad: int, good: int, all_bad: int, all_good: int) -> float:
    """Information a condition adds about the bad rows it keeps."""
    return bad * (math.log2(bad / (bad + good)) - math.log2(all_bad / (all_bad + all_good))) if bad else 0.0


def _grow(rows: DataFrame, cuts: dict[str, list[float]], most: int) -> list[Condition]:
    rule: list[Condition] = []
    while len(rule) < most:
        spread = F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), sum((F.col(m) > c).cast("int") for c in cuts[m]).alias("bin")) for m in cuts)))
        counts = rows.filter(_holds(rule)).select("bad", spread.alias("x")).groupBy("x.measure", "x.bin").agg(F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good")).collect()
        best = (0.0, None)
        for m in cuts:
            own = {r["bin"]: (r["bad"], r["good"]) for r in counts if r["measure"] == m}
            total = tuple(map(sum, zip(*own.values()))) if own else (0, 0)
            if not total[0] or not total[1]:
                continue
            for i, cut in enumerate(cuts[m]):
                low = tuple(sum(v[k] for b, v in own.items() if b <= i) for k in (0, 1))
                high = (total[0] - low[0], total[1] - low[1])
                best = max(best, (_gain(*low, *total), Condition(m, False, cut)), (_gain(*high, *total), Condition(m, True, cut)), key=lambda x: x[0])
        if best[1] is None:
            break
        rule.append(best[1])
    return rule


def learn_rules(labelled: DataFrame, precision: float = 0.95, most_rules: int = 12, most_conditions: int = 3, cuts: int = 24) -> list[list[Condition]]:
    """Learn rules for bad documents from rows of measures and ``quality`` (1 good, 0 bad).

    Thresholds lie midway between neighbouring quantiles of a measure, taken over all rows and over the
    bad ones, there with ever smaller shares at both ends, so that rare kinds of bad documents get
    thresholds too. Two thirds of the rows grow rules, the rest prunes them; a rule below ``precision`` there ends the list. All
    labelled rows count; only counts per threshold reach the driver. Without rows
    of both kinds the list is empty.
    """
    rows = labelled.filter("quality in (0, 1)").select(
        *(f().alias(m) for m, f in MEASURES.items()), *labelled.drop("quality").columns,
        (1 - F.col("quality")).alias("bad"), (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("prunes"))
    rows = stored(rows, "labelled")
    shares = [(i + 0.5) / cuts for i in range(cuts)]
    ends = [0.5**i for i in range(cuts.bit_length() + 1, 14)]
    bad_shares = sorted({0.0, *ends, *shares, *(1 - e for e in ends), 1.0})
    found = rows.agg(*(F.percentile_approx(m, shares, 10_000).alias(m) for m in MEASURES),
                     *(F.percentile_approx(F.when(F.col("bad") == 1, F.col(m)), bad_shares, 10_000).alias(f"bad_{m}") for m in MEASURES)).first()
    if not found[0] or not found["bad_words"]:
        return []
    values = {m: [(a + b) / 2 for a, b in pairwise(sorted({*found[m], *found[f"bad_{m}"]}))] for m in MEASURES}
    values = {m: v for m, v in values.items() if v}
    rules: list[list[Condition]] = []
    while values and len(rules) < most_rules:
        rule = _grow(rows.filter(~F.col("prunes")), values, most_conditions)
        if not rule:
            break
        parts = [rule[: i + 1] for i in range(len(rule))]
        held = rows.filter("prunes").agg(*(F.count_if(_holds(p) & (F.col("bad") == b)) for p in parts for b in (1, 0))).first()
        worth = [((held[2 * i] - held[2 * i + 1]) / max(1, held[2 * i] + held[2 * i + 1]), -i) for i in range(len(parts))]
        best = -max(worth)[1]
        if not held[2 * best] or held[2 * best] < precision * (held[2 * best] + held[2 * best + 1]):
            break
        rules.append(parts[best])
        rows = rows.filter(~_holds(parts[best]))
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """The number of the first rule that rejects a document, 0 if none does, as one conditional expression."""
    chain = F
    for i, rule in enumerate(rules):
        chain = chain.when(_holds(rule), F.lit(i + 1))
    return chain.otherwise(F.lit(0)) if rules else F.lit(0)


def judge(docs: DataFrame, labels: DataFrame, least_words: int = 50, most_repeated: float = 0.5) -> DataFrame:
    """Measure every document and decide which to keep.

    ``base_failed``: fewer than ``least_words`` words, or more than the share
    ``most_repeated`` of them in repeated 3-word windows. Others are judged by rules
    learned from ``labels`` (``doc_id``, ``quality``); ``rule`` is the first that
    rejects the document. NULL texts have no words and fail; labels without a
    document or a value are ignored.
    """
    measured = stored(measure(docs), "measures")
    rules = learn_rules(measured.join(labels.select("doc_id", "quality").filter("quality is not null"), "doc_id"))
    return (
        measured.withColumn("base_failed", (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words")))
        .withColumn("rule", verdict(rules))
        .withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0))
    )
