"""Stretches of words that repeat themselves with a fixed period, and texts without the repeats.

A lag is active where words equal those ``lag`` places earlier. Going through a
text, each word's earlier occurrence lengthens the match of its lag, and a lag
whose match ends long enough is a run. All earlier occurrences of a frequent word
would be quadratic, so a lag is looked up by blocks of words about as wide as the
lag itself: the latest earlier occurrence of such a block is one period away, never
more. Block widths double, and blocks that stand only once leave, as no run holds them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.tables import id_and_text

# Bytes of text that are looked through together.
CHUNK_BYTES = 2 << 20
_MIX, _SHIFT = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)), np.uint64(32)
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _block_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    value = (first ^ (second * _MIX[0])) * _MIX[1]
    return (value ^ (value >> _SHIFT)) | np.uint64(1)  # 0 marks blocks that stand once


def periodic_runs(words: np.ndarray, longest: int, least: int = 6, times: int = 4) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of each maximal run in an array of word hashes, by start, then period.

    A run has at least ``least`` words and ``times`` (3 or more) periods; ``longest`` bounds the length of a text.
    """
    found, width, at, value = [], 1, np.arange(len(words)), words | np.uint64(1)
    while len(at):
        order = np.argsort(value, kind="stable")
        same = value[order[1:]] == value[order[:-1]]
        lag = np.zeros(len(at), np.int64)
        lag[order[1:][same]] = (at[order[1:]] - at[order[:-1]])[same]
        # Active lags: matches that follow each other at one lag belong together.
        active = np.flatnonzero((lag > width // 2) & (lag <= width))
        where, period = at[active], lag[active]
        starts = np.flatnonzero(np.append(True, (np.diff(where) != 1) | (np.diff(period) != 0))[: len(where)])
        ends = np.append(starts[1:], len(where)) - 1 if len(starts) else starts
        first, period = where[starts], period[starts]
        length = where[ends] - first + width + period
        enough = length >= np.maximum(least, times * period)
        found.append((first[enough] - period[enough], length[enough], period[enough]))
        if times * (width + 1) > longest:
            break
        repeated = np.zeros(len(at), bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        blocks = np.zeros(len(words) + width, np.uint64)
        blocks[at[repeated]] = value[repeated]
        at = np.flatnonzero((blocks[: len(words)] != 0) & (blocks[width:] != 0))
        value = _block_hash(blocks[at], blocks[at + width])
        width *= 2
    start, length, period = (np.concatenate(x) for x in zip(*found)) if found else [np.empty(0, np.int64)] * 3
    by = np.lexsort((period, start))
    return start[by], length[by], period[by]


def _chunks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of about CHUNK_BYTES; a longer text stands alone."""
    ends = np.cumsum([len(t.as_buffer()) for t in texts])
    at = 0
    while at < len(ends):
        upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + CHUNK_BYTES, "right")))
        yield at, upto
        at = upto


def collapse(texts: list[bytes]) -> tuple[list[int], list[list[dict]], list[bytes]]:
    """For each text: its number of words, its runs, and the words left when each run keeps one period."""
    split = [t.split() for t in texts]
    sizes = np.array([len(w) for w in split], np.int64)
    edge = np.append(0, np.cumsum(sizes))
    words = np.fromiter((hash(w) for text in split for w in text), np.int64, edge[-1]).view(np.uint64)
    # Words of different texts never match.
    words = _block_hash(words, np.repeat(np.arange(len(texts), dtype=np.uint64), sizes))
    start, length, period = periodic_runs(words, int(sizes.max(initial=0)))
    row = np.searchsorted(edge, start, "right") - 1
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    dropped = np.cumsum(change)[:-1] > 0
    runs: list[list[dict]] = [[] for _ in texts]
    for r, s, n, p in zip(row.tolist(), (start - edge[row]).tolist(), length.tolist(), period.tolist()):
        runs[r].append({"start": s, "length": n, "period": p})
    kept = [b" ".join([w for w, gone in zip(ws, dropped[edge[i] : edge[i + 1]].tolist()) if not gone] if runs[i] else ws) for i, ws in enumerate(split)]
    return sizes.tolist(), runs, kept


def without_loops(docs: DataFrame) -> DataFrame:
    """Find the runs of every document and cut each to its first period.

    A run is a stretch of words with smallest period ``period`` (words that far apart
    are equal) that no neighbouring word continues; it has 6 words and 4 periods at
    least. Returns ``doc_id``, ``n_words``, ``runs`` (``start`` and ``length`` in words,
    ``period``) by start and period, and ``text``, the words left, joined by single
    spaces. Words are parted by ASCII white space. NULL texts have no words;
    repeated rows give equal results, whatever their ids; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in _chunks(batch["text"]):
                part = batch.slice(a, b - a)
                sizes, runs, kept = collapse(part["text"].to_pylist())
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(sizes, pa.int64()), pa.array(runs, pa.list_(_RUN)), pa.array(kept, pa.binary()).cast(pa.string())],
                                                 ["doc_id", "n_words", "runs", "text"])

    texts = id_and_text(docs).withColumn("text", F.col("text").cast("binary"))
    return texts.mapInArrow(run, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, text string")
