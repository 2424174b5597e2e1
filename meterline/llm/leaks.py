"""Benchmark passages in training texts, found with spaced seeds.

A seed hashes the words at the marked places of a mask and ignores the others, so
a replaced word at an ignored place changes nothing. Seeds of benchmark items and
of documents are joined, and around every hit the aligned words are compared. An
item shorter than a mask is one seed of all its words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.tables import id_and_text, stored

# Words that count (1) and words that are ignored (0). Wherever two of 14 words are replaced, one of the masks fits between them.
MASKS = ("110110010111", "111001101011", "101011110011", "100111101101", "111010111001")
SPAN = len(MASKS[0])
AROUND = 24
# Items with fewer words say too little: they leak only as a document's whole text.
TELLING = 5
FILTER_BITS = 1 << 25
_WORD = re.compile(r"[^\W_]+")
_STEP = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: str) -> np.ndarray:
    """A 32-bit hash of every word (letters and digits only, lower case)."""
    return np.array(list(map(xxhash.xxh32_intdigest, _WORD.findall(text.lower()))), np.uint32)


def seeds(words: np.ndarray, masks: tuple[str, ...] = MASKS) -> Iterator[np.ndarray]:
    """For each mask that the words are enough for, the hash of the seed at every position."""
    wide = words.astype(np.uint64)
    for mask in (m for m in masks if len(m) <= len(words)):
        count = len(words) - len(mask) + 1
        value = np.full(count, int(mask, 2), np.uint64)
        for place in (i for i, c in enumerate(mask) if c == "1"):
            value ^= wide[place : place + count]
            value *= _STEP
            value ^= value >> np.uint64(32)
        yield value


def _surround(words: np.ndarray, at: int) -> np.ndarray:
    """The words from AROUND before ``at`` to AROUND after the seed, 0 where there are none."""
    out = np.zeros(2 * AROUND + SPAN, np.uint32)
    low, high = max(0, at - AROUND), min(len(words), at + SPAN + AROUND)
    out[low - at + AROUND : high - at + AROUND] = words[low:high]
    return out


def _rows(table: DataFrame, known: np.ndarray | None = None, short: tuple[int, ...] = ()) -> DataFrame:
    """(id, at, seed, words around, words in the text) of every seed of benchmark items, or of those of documents that ``known`` may hold.

    ``short`` has the numbers of words of the items that are shorter than a mask.
    """
    masks = MASKS + tuple("1" * n for n in short)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, ats, values, around, sizes = [], [], [], [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                words = word_hashes(text)
                fitting = ("1" * len(words),) if known is None and 0 < len(words) < SPAN else [m for m in masks if len(m) >= TELLING or len(m) == len(words)]
                for value in seeds(words, tuple(fitting)):
                    bit = value & np.uint64(FILTER_BITS - 1)
                    hits = np.arange(len(value)) if known is None else np.flatnonzero(known[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1))
                    for at in hits.tolist():
                        ids.append(doc_id)
                        ats.append(at)
                        values.append(value[at])
                        around.append(_surround(words, at).tobytes())
                        sizes.append(len(words))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(ats, pa.int32()), pa.array(np.array(values, np.uint64).view(np.int64)), pa.array(around, pa.binary()), pa.array(sizes, pa.int32())],
                                             ["id", "at", "seed", "around", "n_words"])

    return table.mapInArrow(run, "id long, at int, seed long, around binary, n_words int")


def _overlaps(least: int, replaced: int):
    """Keep hits with ``least`` aligned words around the seed of which at most ``replaced`` differ, or with all words of a short item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read = lambda name: np.frombuffer(b"".join(batch[name].to_pylist()), np.uint32).reshape(-1, 2 * AROUND + SPAN)
            ours, theirs = read("around"), read("item_around")
            same = np.cumsum(np.pad((ours == theirs) & (theirs != 0), ((0, 0), (1, 0))), axis=1)
            enough = (same[:, least:] - same[:, :-least]) >= least - replaced
            size, at = batch["item_words"].to_numpy(), batch["at"].to_numpy()
            whole = (size < SPAN) & (same[:, -1] == size)
            found = np.flatnonzero(np.where(size < SPAN, whole, enough.any(axis=1)))
            first = np.where(whole, at, at - AROUND + enough.argmax(axis=1))[found]
            last = np.where(whole, at + size, at - AROUND + enough.shape[1] - 1 - enough[:, ::-1].argmax(axis=1) + least)[found]
            pick = pa.array(found)
            yield pa.RecordBatch.from_arrays([batch["id"].take(pick), batch["item_id"].take(pick), pa.array(np.maximum(first, 0), pa.int32()), pa.array(last, pa.int32())],
                                             ["doc_id", "item_id", "first_word", "end_word"])

    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: int = 14, replaced: int = 2) -> DataFrame:
    """Documents holding passages of benchmark items (``item_id``, ``text``).

    A passage leaks where ``least`` words in a row agree but for at most
    ``replaced`` of them; case and punctuation don't count. Returns ``doc_id``,
    ``item_id`` and the words of the document from ``first_word`` to before
    ``end_word`` around which it agrees. Items under ``SPAN`` words leak where all their
    words stand in a row, unchanged, those under ``TELLING`` words only where a document
    has no other words. NULL texts are empty and never match.
    """
    items = stored(_rows(id_and_text(benchmark, doc_id="item_id")), "benchmark-seeds")
    # A filter of fixed size spares most documents' seeds the join; the join decides.
    filled = items.selectExpr(f"seed & {FILTER_BITS - 1} as bit").groupBy(F.expr("cast(bit >> 6 as int)").alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("bits")).toArrow()
    known = np.zeros(FILTER_BITS >> 6, np.int64)
    known[filled["word"].to_numpy()] = filled["bits"].to_numpy()
    known = known.view(np.uint64)
    short = tuple(r[0] for r in items.filter(F.col("n_words") < SPAN).select("n_words").distinct().collect())
    hits = _rows(id_and_text(docs), known, short).drop("n_words")
    pairs = hits.join(items.select("seed", F.col("id").alias("item_id"), F.col("around").alias("item_around"), F.col("n_words").alias("item_words")), "seed")
    found = pairs.select("id", "at", "around", "item_id", "item_around", "item_words").mapInArrow(_overlaps(least, replaced), "doc_id long, item_id long, first_word int, end_word int")
    return found.groupBy("doc_id", "item_id").agg(F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word"))
