"""Removal of passages that an earlier document already holds (suffix sorting to a fixed depth).

Two documents repeat each other where they share a string of ``window`` bytes.
Sorting every suffix to that depth would move each byte of the corpus many
times, so the sort runs as most-significant-digit passes, and a suffix leaves
as soon as its group has one member:

1. *Sampled suffixes.* Of all suffixes starting in a window, the one whose first
   ``GRAM`` bytes hash lowest stands for the window. Equal windows hold the same
   sampled suffix, so they meet in one group. The first pass groups the sampled
   suffixes by those first bytes only, four bytes of hash each.
2. *Full depth.* Suffixes whose group has more than one member are sorted again
   with all bytes of the windows they stand for. Equal groups are exactly the
   repeated windows; every window but those of the group's smallest document id
   is marked.

Texts are dealt once by document and reread for each pass.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.tables import id_and_text, text_bytes

GRAM = 16
CHUNK = 32_000
LAST_ID = np.iinfo(np.int64).max
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F,
                               0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3, 0x1D8E4E27C47D124F)]
_LOW16, _HALF = np.uint64(0xFFFF), np.uint64(32)


def _words_at_each_byte(data: np.ndarray) -> np.ndarray:
    """The 8-byte little-endian word starting at every byte."""
    count = len(data) - 7
    out = np.empty(count, np.uint64)
    for i in range(min(8, count)):
        lane = out[i::8]
        lane[:] = np.frombuffer(data, "<u8", len(lane), i)
    return out


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def sampled_suffixes(data: np.ndarray, ends: np.ndarray, window: int):
    """Runs of window starts that share a sampled suffix: (first start, number of starts, 48-bit hash).

    ``data`` holds the texts one after another with 16 spare bytes at the end,
    ``ends`` where each text ends. Windows that would cross an end are left out.
    """
    total, span = (int(ends[-1]) if len(ends) else 0), window - GRAM + 1
    firsts, counts, hashes = [], [], []
    for at in range(0, total - window + 1, CHUNK):
        starts = min(CHUNK, total - window + 1 - at)
        word = _words_at_each_byte(data[at : at + starts + window + 7])
        value = word[: starts + span - 1] * _MIX[0]
        value ^= word[8 : 8 + starts + span - 1] * _MIX[1]
        value ^= value >> _HALF
        value *= _MIX[2]
        value &= ~_LOW16
        value |= np.arange(len(value), dtype=np.uint64)
        least = _sliding_min(value, span)
        crossing = ends[np.searchsorted(ends, at, "right") : np.searchsorted(ends, at + starts + window)] - at
        off = (crossing[:, None] - np.arange(1, window)).ravel()
        valid = np.ones(starts, bool)
        valid[off[(off >= 0) & (off < starts)]] = False
        begins = np.empty(starts, bool)
        begins[0] = True
        np.not_equal(least[1:], least[:-1], out=begins[1:])
        begins[1:] |= valid[1:] != valid[:-1]
        first = np.flatnonzero(begins)
        count = np.diff(np.append(first, starts))
        keep = valid[first]
        firsts.append(first[keep] + at)
        counts.append(count[keep])
        hashes.append(least[first[keep]] >> np.uint64(16))
    if not firsts:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    # The lowest hashes were chosen; mixing spreads them over the whole range again.
    mixed = np.concatenate(hashes) * _MIX[3]
    return np.concatenate(firsts), np.concatenate(counts), (mixed ^ (mixed >> _HALF)) * _MIX[4] >> np.uint64(16)


def _texts(group: pa.Table):
    """A part's documents in a fixed order: ids, bytes with spare room, and where each text ends."""
    group = group.combine_chunks()
    ids = group["doc_id"].fill_null(LAST_ID).to_numpy()
    order = np.lexsort((group["key"].to_numpy(), ids))
    texts = group["text"].take(pa.array(order)).combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.chunk(0) if texts.num_chunks else pa.array([], pa.binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset).astype(np.int64)
    raw = texts.buffers()[2]
    data = np.zeros(offsets[-1] - offsets[0] + 16, np.uint8)
    if raw is not None:
        data[:-16] = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]]
    return order, ids[order], data, offsets[1:] - offsets[0]


def _group_and_digit(hashes: np.ndarray, parts: int):
    """Which task sorts a sampled suffix, and the 32 bits it is sorted by there."""
    return ((hashes >> _HALF) * np.uint64(parts)) >> np.uint64(16), hashes.astype(np.uint32)


def _slices(keys: np.ndarray):
    """(key, from, to) for each run of equal values in sorted ``keys``."""
    cuts = np.flatnonzero(np.diff(keys)) + 1
    return [(int(keys[a]), int(a), int(b)) for a, b in zip(np.append(0, cuts), np.append(cuts, len(keys)))] if len(keys) else []


def _first_digits(window: int, parts: int):
    def run(group: pa.Table) -> pa.Table:
        _, _, data, ends = _texts(group)
        hashes = np.unique(sampled_suffixes(data, ends, window)[2])
        target, digit = _group_and_digit(hashes, parts)
        cut = _slices(target)
        part = group["part"][0].as_py()
        return pa.table({"part": pa.array([part] * len(cut), pa.int32()), "target": pa.array([k for k, _, _ in cut], pa.int32()),
                         "digits": pa.array([digit[a:b].view(np.int32) for _, a, b in cut], pa.list_(pa.int32()))})

    return run


def _shared_digits(group: pa.Table) -> pa.Table:
    """The digits that more than one part holds, for each part that holds them."""
    lists = group["digits"].combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    digits = lists.flatten().to_numpy()
    part = np.repeat(group["part"].to_numpy(), lists.value_lengths().to_numpy())
    order = np.argsort(digits, kind="stable")
    same = digits[order[1:]] == digits[order[:-1]]
    shared = order[np.append(same, False) | np.append(False, same)]
    shared = shared[np.argsort(part[shared], kind="stable")]
    cut = _slices(part[shared])
    return pa.table({"part": pa.array([k for k, _, _ in cut], pa.int32()), "target": pa.array([group["target"][0].as_py()] * len(cut), pa.int32()),
                     "digits": pa.array([digits[shared[a:b]] for _, a, b in cut], pa.list_(pa.int32())), "copies": pa.nulls(len(cut), pa.list_(pa.int64()))})


def window_hash(word: np.ndarray, at: np.ndarray, window: int) -> np.ndarray:
    """Hash of the ``window`` bytes starting at each of ``at``; ``word`` holds the 8-byte word at every byte."""
    value = word[at + (window - 8)] * _MIX[7]
    for k in range((window - 1) // 8):
        value += word[at + 8 * k] * _MIX[k % 7] + (value >> np.uint64(29))
        value *= _MIX[(k + 3) % 8]
    return value ^ (value >> _HALF)


def _runs(group: pa.Table, window: int):
    """A part's documents with all runs of windows: where each starts, how many, its sampled suffix, document and text.

    The text of a run is told by its first and last window, which cover it.
    """
    order, ids, data, ends = _texts(group)
    first, count, hashes = sampled_suffixes(data, ends, window)
    text = np.empty(len(first), np.uint64)
    for at in range(0, len(first), CHUNK):
        a, b = first[at : at + CHUNK], (first + count)[at : at + CHUNK] - 1
        word = _words_at_each_byte(data[a[0] : b[-1] + window + 8])
        text[at : at + CHUNK] = (window_hash(word, a - a[0], window) * _MIX[0] + window_hash(word, b - a[0], window)) * _MIX[1] + (b - a).astype(np.uint64)
    return order, ids, data, ends, first, count, hashes, np.searchsorted(ends, first, "right"), text


def _full_depth(window: int, parts: int):
    """For suffixes of shared groups: all bytes of their windows, dealt to the task that sorts them.

    Equal texts of a part travel once, with their smallest document id.
    """
    width = 2 * window - GRAM
    kind = pa.schema([("target", pa.int32()), ("part", pa.int32()), ("ids", pa.list_(pa.int64())), ("texts", pa.list_(pa.int64())),
                      ("counts", pa.list_(pa.int16())), ("windows", pa.binary())])

    def run(docs: pa.Table, shared: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return kind.empty_table()
        order, ids, data, _, first, count, hashes, row, text = _runs(docs, window)
        keep = np.flatnonzero(~np.isin(docs["key"].to_numpy()[order][row], _joined(shared["copies"], np.int64)))
        keep = keep[np.unique(text[keep], return_index=True)[1]]  # documents are in the order of their ids
        target, digit = _group_and_digit(hashes[keep], parts)
        suffix = (target << _HALF) | digit
        known = [(np.uint64(t) << _HALF) | d.view(np.uint32).astype(np.uint64)
                 for t, d in zip(shared["target"].to_pylist(), _arrays(shared["digits"])) if d is not None]
        value, times = np.unique(suffix, return_counts=True)
        wanted = np.flatnonzero(np.isin(suffix, np.concatenate([*known, value[times > 1]])))
        wanted = wanted[np.argsort(target[wanted], kind="stable")]
        cut, keep = _slices(target[wanted]), keep[wanted]
        padded, blobs = np.append(data, np.zeros(width, np.uint8)), []
        for _, a, b in cut:
            blobs.append(np.lib.stride_tricks.sliding_window_view(padded, width)[first[keep[a:b]]].tobytes())
        lists = lambda values, name: pa.array([values[a:b] for _, a, b in cut], kind.field(name).type)
        return pa.table({"target": pa.array([k for k, _, _ in cut], pa.int32()), "part": pa.array([docs["part"][0].as_py()] * len(cut), pa.int32()),
                         "ids": lists(ids[row[keep]], "ids"), "texts": lists(text[keep].view(np.int64), "texts"),
                         "counts": lists(count[keep].astype(np.int16), "counts"), "windows": pa.array(blobs, pa.binary())})

    return run


def _arrays(column: pa.ChunkedArray):
    """The numpy array (or None) of each row of a list column."""
    return [None if not x.is_valid else x.values.to_numpy(zero_copy_only=False) for x in column]


def _joined(column: pa.ChunkedArray, kind) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *(x for x in _arrays(column) if x is not None)])


def _repeated_windows(window: int):
    """For each part's texts, the windows that also start in a document with a smaller id, and that id."""
    width = 2 * window - GRAM

    def run(group: pa.Table) -> pa.Table:
        ids, texts, counts = (_joined(group[n], t) for n, t in (("ids", np.int64), ("texts", np.int64), ("counts", np.int16)))
        part = np.repeat(group["part"].to_numpy(), group["ids"].combine_chunks().value_lengths().to_numpy())
        block = np.frombuffer(b"".join(group["windows"].to_pylist()), np.uint8)
        # One entry for each window: its record and its offset there.
        edge = np.append(0, np.cumsum(counts, dtype=np.int64))
        record = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        offset = (np.arange(edge[-1]) - edge[record]).astype(np.int32)
        hashes = np.empty(len(record), np.uint64)
        for at in range(0, len(counts), 4096):
            upto = min(len(counts), at + 4096)
            some = slice(edge[at], edge[upto])
            word = _words_at_each_byte(np.append(block[at * width : upto * width], np.zeros(8, np.uint8)))
            hashes[some] = window_hash(word, (record[some] - at).astype(np.int64) * width + offset[some], window)
        by_id = np.argsort(ids, kind="stable")
        rank = np.empty(len(ids), np.int64)
        rank[by_id] = np.arange(len(ids))
        order = np.lexsort((rank[record], hashes))
        new = np.append(True, hashes[order[1:]] != hashes[order[:-1]])
        least = np.empty(len(record), np.int64)
        least[order] = ids[record[order[np.flatnonzero(new)[np.cumsum(new) - 1]]]]
        late = np.flatnonzero(ids[record] > least)
        record, offset, least = record[late], offset[late], least[late]
        starts = np.append(True, (record[1:] != record[:-1]) | (offset[1:] != offset[:-1] + 1) | (least[1:] != least[:-1]))[: len(record)]
        first = np.flatnonzero(starts)
        count = np.diff(np.append(first, len(record)))
        by = np.argsort(part[record[first]], kind="stable")
        first, count = first[by], count[by]
        record = record[first]
        cut = _slices(part[record])
        lists = lambda values, kind: pa.array([values[a:b] for _, a, b in cut], pa.list_(kind))
        return pa.table({"part": pa.array([k for k, _, _ in cut], pa.int32()), "texts": lists(texts[record], pa.int64()), "offsets": lists(offset[first], pa.int32()),
                         "counts": lists(count.astype(np.int32), pa.int32()), "ids": lists(least[first], pa.int64()), "copies": pa.nulls(len(cut), pa.list_(pa.int64()))})

    return run


def _spans(docs: pa.Table, marks: pa.Table, window: int):
    """A part's documents, and (document, from, to) of what they repeat, in order."""
    order, ids, data, ends, first, count, _, row, text = _runs(docs, window)
    begins = np.append(0, ends[:-1])
    # Texts that stand in several documents of this part.
    _, source, inverse = np.unique(text, return_index=True, return_inverse=True)
    within = np.flatnonzero(ids[row] > ids[row[source]][inverse]) if len(text) else np.empty(0, np.int64)
    # Windows known from other parts, for each run with that text.
    texts, offsets, counts, least = (_joined(marks[n], t) for n, t in (("texts", np.int64), ("offsets", np.int32), ("counts", np.int32), ("ids", np.int64)))
    by = np.argsort(texts, kind="stable")
    low, high = (np.searchsorted(texts[by], text.view(np.int64), side) for side in ("left", "right"))
    run = np.repeat(np.arange(len(text)), high - low)
    mark = by[np.arange(len(run)) - np.repeat(np.cumsum(high - low) - high, high - low)]
    late = ids[row[run]] > least[mark]
    run, mark = run[late], mark[late]
    doc = np.concatenate([row[within], row[run]])
    start = np.concatenate([first[within], first[run] + offsets[mark]])
    stop = np.concatenate([(first + count)[within], first[run] + offsets[mark] + counts[mark]]) + window - 1
    by = np.lexsort((start, doc))
    doc, start, stop = doc[by], start[by] - begins[doc[by]], stop[by] - begins[doc[by]]
    return order, data, begins, ends, doc, start, stop


def _cut_out(window: int):
    kind = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("kept", pa.binary()),
                      ("removed", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])

    def run(docs: pa.Table, marks: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return kind.empty_table()
        order, data, begins, ends, doc, start, stop = _spans(docs, marks, window)
        raw, copy = data.tobytes(), np.isin(docs["key"].to_numpy()[order], _joined(marks["copies"], np.int64))
        edges = np.searchsorted(doc, np.arange(len(ends) + 1))
        kept, removed = [], []
        for i, (a, b) in enumerate(zip(begins.tolist(), ends.tolist())):
            spans = [(0, b - a)] if copy[i] and b - a >= window else []
            if not spans:
                for s, e in zip(start[edges[i] : edges[i + 1]].tolist(), stop[edges[i] : edges[i + 1]].tolist()):
                    if spans and s <= spans[-1][1]:
                        spans[-1] = (spans[-1][0], max(e, spans[-1][1]))
                    else:
                        spans.append((s, e))
            pieces, at = [], 0
            for s, e in spans:
                pieces.append(raw[a + at : a + s])
                at = e
            kept.append(b"".join([*pieces, raw[a + at : b]]))
            removed.append([{"start": s, "end": e} for s, e in spans])
        return pa.table([docs["doc_id"].take(pa.array(order)), pa.array(ends - begins), pa.array(kept, pa.binary()), pa.array(removed, kind.field("removed").type)], schema=kind)

    return run


def remove_repeats(docs: DataFrame, window: int = 50, part_bytes: int = 8 << 20) -> DataFrame:
    """Cut every passage that already stands in a document with a smaller id.

    A byte goes if a ``window``-byte string covering it also starts in a document
    with a smaller ``doc_id``; strings are compared as they stand in the input and
    never cross documents. Returns ``doc_id``, ``n_bytes``, ``kept`` (the bytes
    left, which may cut a character) and ``removed`` (maximal spans, end exclusive).

    NULL texts are empty; NULL ids come after all others; rows with equal ids
    don't remove each other's bytes; texts shorter than ``window`` stay whole.
    """
    docs = id_and_text(docs)
    parts = min(65_536, 1 + text_bytes(docs) // part_bytes)
    key = F.xxhash64("doc_id", "text")
    dealt = docs.select("doc_id", F.col("text").cast("binary").alias("text"), key.alias("key"), F.pmod(key, F.lit(parts)).cast("int").alias("part"))

    # Whole copies of an earlier text go without sorting.
    texts = docs.select("doc_id", key.alias("key"), F.pmod(key, F.lit(parts)).cast("int").alias("part"), F.md5("text").alias("digest"))
    twice = texts.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1").select("digest", "first")
    copies = (texts.join(twice, "digest").filter("first is not null and (doc_id is null or doc_id > first)")
              .groupBy("part").agg(F.collect_set("key").alias("copies")))

    shared = (dealt.groupBy("part").applyInArrow(_first_digits(window, parts), "part int, target int, digits array<int>")
              .groupBy("target").applyInArrow(_shared_digits, "part int, target int, digits array<int>, copies array<long>"))
    shared = shared.unionByName(copies, allowMissingColumns=True)
    marks = (dealt.groupBy("part").cogroup(shared.groupBy("part"))
             .applyInArrow(_full_depth(window, parts), "target int, part int, ids array<long>, texts array<long>, counts array<short>, windows binary")
             .groupBy("target").applyInArrow(_repeated_windows(window), "part int, texts array<long>, offsets array<int>, counts array<int>, ids array<long>, copies array<long>"))
    marks = marks.unionByName(copies, allowMissingColumns=True)
    return dealt.groupBy("part").cogroup(marks.groupBy("part")).applyInArrow(
        _cut_out(window), "doc_id long, n_bytes long, kept binary, removed array<struct<start:int,end:int>>")
