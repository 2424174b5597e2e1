"""Toxicity by compression distance.

Two zstandard dictionaries are built from labelled texts, one from what marks
toxic texts and one from what is usual in ordinary ones. A window (a word with
the spaces around it) that the toxic dictionary compresses better is a hit.
The number of bytes and the share of hits that make a text toxic are calibrated on
labelled texts that neither dictionary has seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.tables import about, id_and_text, stored

# A lead that always compresses, so that no window is too short to be compressed at all.
_LEAD = b"\0" * 64
GAINS = range(2, 10)
# Characters of the beginnings of words that the toxic dictionary may hold.
STEMS = (4, 5, 6, 7, 8, 12)
BROADCAST_LABELS = 2_000_000


def compressor(words: list[bytes]):
    """Compressed size of a window given a dictionary of ``words``, the most telling first."""
    content = b"".join(words[::-1]) + b" " * 8
    form = zstandard.ZstdCompressionParameters.from_level(3, source_size=256, dict_size=len(content), write_content_size=False, write_checksum=False, write_dict_id=False)
    compress = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT), compression_params=form).compress
    return lambda window: len(compress(_LEAD + window))


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def one_of_each(labelled: DataFrame) -> DataFrame:
    """(doc_id, toxic) of one text of each group of near copies, which would make chance words look telling.

    Copies nearly always share the lowest hash of all their runs of three words.
    """
    runs = F.transform(F.sequence(F.lit(0), F.greatest(F.size("words") - 3, F.lit(0))), lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)))
    marked = labelled.select("doc_id", "toxic", _words(F.col("text")).alias("words")).select("doc_id", "toxic", F.array_min(runs).alias("mark"))
    return marked.groupBy("mark", "toxic").agg(F.min("doc_id").alias("doc_id")).select("doc_id", "toxic")


def dictionaries(labelled: DataFrame, toxic_size: int = 300, ordinary_size: int = 3000) -> tuple[list[bytes], list[bytes]]:
    """What to fill the dictionaries with, the most telling first, from all rows of ``text`` and ``toxic``.

    All words count, by the texts that hold them. The toxic dictionary gets up to ``toxic_size``
    words and beginnings of words that stand out most in toxic texts, the ordinary one the
    ``ordinary_size`` words most ordinary texts have.
    """
    counts = labelled.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    toxic, ordinary = (float(n or 0) for n in counts)
    if not toxic or not ordinary:
        return [], []
    words = labelled.select("toxic", F.explode(F.array_distinct(_words(F.col("text")))).alias("word")).groupBy("word").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    words = stored(words, "labelled-words")
    usual = [r["word"] for r in words.orderBy(F.desc("good"), "word").limit(ordinary_size).collect()]
    stems = F.array_distinct(F.array(*(F.substring("word", 1, n) for n in STEMS)))
    bad, good = F.sum("bad") / toxic, F.sum("good") / ordinary
    found = (
        words.filter(F.length("word") >= STEMS[0]).select("bad", "good", F.explode(stems).alias("stem")).groupBy("stem")
        .agg(F.sum("bad").alias("seen"), F.round((bad - good) / F.sqrt(bad / toxic + good / ordinary), 1).alias("score"), (bad / (bad + good)).alias("share"))
        .filter("seen >= 3 and share > 0.9 and score > 2.5").orderBy(F.desc("score"), F.desc(F.length("stem")), "stem").limit(20 * toxic_size).collect()
    )
    telling: list[str] = []
    for row in found:
        if len(telling) < toxic_size and not any(row["stem"] in other for other in telling):
            telling.append(row["stem"])
    return [f" {w}".encode() for w in telling], [f" {w}".encode() for w in usual]


def count_hits(docs: DataFrame, toxic: list[bytes], ordinary: list[bytes]) -> DataFrame:
    """(doc_id, words, hits): how many words the toxic dictionary compresses better by each number of bytes in GAINS."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        usual, marked, known = compressor(ordinary), compressor(toxic), {}
        for batch in batches:
            sizes, hits = [], []
            for text in batch["text"].to_pylist():
                words = text.lower().encode().split()
                if len(known) > 500_000:
                    known.clear()
                for word in set(words).difference(known):
                    window = b" " + word + b" "
                    known[word] = max(0, min(GAINS[-1], usual(window) - marked(window)))
                gains = np.bincount(np.fromiter(map(known.__getitem__, words), np.uint8, len(words)), minlength=GAINS[-1] + 1)
                sizes.append(len(words))
                hits.append(np.cumsum(gains[::-1])[::-1][GAINS[0] :])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int32()), pa.array(hits, pa.list_(pa.int32()))], ["doc_id", "words", "hits"])

    return docs.mapInArrow(run, "doc_id long, words int, hits array<int>")


def _density(hits: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hits for a text's length; long texts meet a few by chance."""
    return hits / np.log(words + 9.0)


def calibrate(rows: list) -> tuple[int, list[float], list[float]]:
    """The number of bytes that parts toxic texts best, and the share of toxic texts by density of hits as rising steps."""
    label, words = np.array([r["toxic"] for r in rows]), np.array([r["words"] for r in rows])
    best = (-1.0, 0, [], [])
    for i in range(len(GAINS)):
        density = _density(np.array([r["hits"][i] for r in rows]), words)
        order = np.argsort(-density, kind="stable")
        ends = np.flatnonzero(np.append(np.diff(density[order]) != 0, True)) + 1
        found = np.cumsum(label[order])[ends - 1]
        quality = float(np.max(2 * found / (ends + label.sum())))
        if quality > best[0]:
            steps: list[list[float]] = []  # sum of labels, rows, lowest density; the share must rise with the density
            values, where = np.unique(density, return_inverse=True)
            for value, bad, count in zip(values, np.bincount(where, label), np.bincount(where)):
                steps.append([bad, count, value])
                while len(steps) > 1 and steps[-2][0] * steps[-1][1] >= steps[-1][0] * steps[-2][1]:
                    bad, count, _ = steps.pop()
                    steps[-1][0] += bad
                    steps[-1][1] += count
            best = (quality, i, [s[2] for s in steps], [s[0] / s[1] for s in steps])
    return best[1:]


def score_toxicity(docs: DataFrame, labels: DataFrame, calibration_rows: int = 20_000) -> DataFrame:
    """Score every document from 0 to 1 for toxicity (``doc_id``, ``score``).

    ``labels`` (``doc_id``, ``toxic`` 0 or 1) are the rows to learn from: two thirds fill
    the dictionaries, with words of any length by their first 12 characters, about ``calibration_rows`` of the rest, chosen by a hash of the
    id, calibrate. Only the text is scored. NULL texts are empty and score like any
    text without hits; without labels of both kinds every score is 0.
    """
    docs = id_and_text(docs)
    labels = labels.filter("toxic in (0, 1)").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    # Few enough labels go to the texts; otherwise the texts are shuffled.
    labels = stored(labels, "labels")
    count = labels.count()
    with_text = lambda rows: docs.join(F.broadcast(rows) if count <= BROADCAST_LABELS else rows, "doc_id")
    known = with_text(labels)
    fold = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("fold")), F.lit(3))
    toxic, ordinary = dictionaries(with_text(stored(one_of_each(known.filter(fold > 0)), "texts-to-learn-from")).select("text", "toxic"))
    if not toxic:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    held = about(known.filter(fold == 0), calibration_rows, count // 3)
    rows = count_hits(held.select("doc_id", "text"), toxic, ordinary).join(labels, "doc_id").select("words", "hits", "toxic").collect()
    if not rows:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    gain, densities, shares = calibrate(rows)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = np.array([h[gain] for h in batch["hits"].to_pylist()], np.float64)
            step = np.searchsorted(densities, _density(hits, batch["words"].to_numpy()), "right") - 1
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.array(shares)[np.maximum(step, 0)])], ["doc_id", "score"])

    return count_hits(docs, toxic, ordinary).mapInArrow(score, "doc_id long, score double")
