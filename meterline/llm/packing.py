"""Packing of tokenized documents into fixed-size training sequences."""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from meterline.llm.tables import id_and_text

# How byte-level BPE splits text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Where white space on both sides of a space, or before one at the end, would join the space to another token.
_SPACE_IN_SPACE = re.compile(r"\s \s|\s $")


def difference(lengths: np.ndarray, windows: int) -> list[list[int]]:
    """Share ``lengths`` out over ``windows`` with near-equal sums (multiway differencing).

    Every length starts as a partial partition of its own. The two partitions with
    the largest gap between their fullest and emptiest window are merged again and
    again, the fullest windows of one with the emptiest of the other.
    """
    heap = [(-int(n), i, np.array([n]), [[i]]) for i, n in enumerate(lengths)]
    heapq.heapify(heap)
    order = len(heap)
    while len(heap) > 1:
        _, _, a, of_a = heapq.heappop(heap)
        _, _, b, of_b = heapq.heappop(heap)
        both = len(a) + len(b) - windows
        if both > 0:  # a is sorted from full to empty: its emptiest windows take the fullest of b
            a = np.concatenate([a[: len(a) - both], a[len(a) - both :] + b[both - 1 :: -1], b[both:]])
            of_a = of_a[: len(of_a) - both] + [x + y for x, y in zip(of_a[len(of_a) - both :], of_b[both - 1 :: -1])] + of_b[both:]
        else:
            a, of_a = np.concatenate([a, b]), of_a + of_b
        by = np.argsort(-a, kind="stable")
        a, of_a = a[by], [of_a[i] for i in by]
        gap = a[0] - (a[-1] if len(a) == windows else 0)
        heapq.heappush(heap, (-int(gap), order, a, of_a))
        order += 1
    return heap[0][3] if heap else []


def level(windows: list[list[tuple]], length: int) -> None:
    """Move what stands over ``length`` into windows with room, cutting pieces where needed.

    A piece is (document, start, tokens). The total must fit.
    """
    loads = [sum(p[2] for p in w) for w in windows]
    room = [i for i, n in enumerate(loads) if n < length]
    for i, load in enumerate(loads):
        while load > length:
            doc, start, size = windows[i].pop()
            take = min(size, load - length, length - loads[room[-1]])
            if take < size:
                windows[i].append((doc, start, size - take))
            windows[room[-1]].append((doc, start + size - take, take))
            load -= take
            loads[room[-1]] += take
            if loads[room[-1]] == length:
                room.pop()


def plan(sizes: list[int], length: int) -> list[list[tuple]]:
    """Windows of (document, start, tokens) that hold every token of the documents once.

    Full windows are cut from long documents; what remains of each document is
    shared out by differencing. The number of windows rises until the tokens fit.
    """
    full = [[(i, at, length)] for i, n in enumerate(sizes) for at in range(0, n - length + 1, length)]
    rest = [(i, n - n % length, n % length) for i, n in enumerate(sizes) if n % length]
    needed = -(-sum(p[2] for p in rest) // length)
    shared = [[rest[i] for i in w] for w in difference(np.array([p[2] for p in rest]), needed)]
    shared += [[] for _ in range(needed - len(shared))]
    level(shared, length)
    return full + [w for w in shared if w]


class Encoder:
    """Token ids of texts as little-endian 32-bit bytes, for a byte-level BPE tokenizers file.

    The split into words never joins text across a space that follows a
    non-space, so ids are looked up space by space, and only words not met before
    are encoded. Texts where that doesn't hold (runs of mixed white space, special
    tokens) are encoded whole.
    """

    def __init__(self, path: str, most: int = 700_000):
        import tiktoken
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.whole = Tokenizer.from_file(path)
        self.special = [t.content for t in self.whole.get_added_tokens_decoder().values()]
        # Byte-level vocabularies write each byte as a printable character: itself, or the next free one from U+0100.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        ranks = {bytes(byte_of[c] for c in word): i for word, i in self.whole.get_vocab(with_added_tokens=False).items() if word not in self.special}
        self.words = tiktoken.Encoding("words", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.after_space = np.zeros(1 + max(ranks.values()), bool)
        self.after_space[[i for word, i in ranks.items() if word[:1] == b" "]] = True
        self.known: dict[str, bytes] = {}
        self.most = most

    def _encode(self, text: str) -> bytes:
        return array("I", self.words.encode_ordinary(text)).tobytes()

    def _learn(self, words: list[str]) -> None:
        """Encode new words, each with the space before it, in one call; its tokens start where one starts with a space."""
        alone = [w for w in words if not w or w[0].isspace() or w[-1].isspace()]
        self.known.update((w, self._encode(" " + w)) for w in alone)
        words = list(set(words).difference(alone))
        if words:
            ids = self._encode(" " + " ".join(words))
            cuts = (4 * np.flatnonzero(self.after_space[np.frombuffer(ids, "<u4")])).tolist()
            self.known.update(zip(words, map(ids.__getitem__, map(slice, cuts, [*cuts[1:], len(ids)]))))

    def __call__(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > self.most:
            self.known.clear()
        out, split = [b""] * len(texts), []
        for i, text in enumerate(texts):
            if any(s in text for s in self.special) or _SPACE_IN_SPACE.search(text):
                out[i] = np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
            else:
                split.append((i, text.split(" ")))
        new = {w for _, words in split for w in words[1:]}.difference(self.known)
        if new:
            self._learn(list(new))
        for i, words in split:
            out[i] = self._encode(words[0]) + b"".join(map(self.known.__getitem__, words[1:]))
        return out


def pack(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0, block: int = 512) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens.

    Each document is its token ids (``tokenizer`` is the path of a tokenizers JSON
    file) and ``end_id``. Every ``block`` documents of a partition are packed
    together, so nothing is shuffled. One row per piece: its document, where it
    starts there, its length, ids (little-endian 32-bit), the document's token
    count, its sequence and its offset in that sequence.

    NULL and empty texts are packed as ``end_id`` alone; NULL and repeated ids are
    kept as they are.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, names = Encoder(tokenizer), ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        sequence = TaskContext.get().partitionId() << 33
        for batch in batches:
            for at in range(0, batch.num_rows, block):
                part = batch.slice(at, block)
                doc_ids, ids = part["doc_id"].to_pylist(), [ids + end for ids in encode(part["text"].to_pylist())]
                sizes, rows = [len(x) // 4 for x in ids], []
                for window in plan(sizes, length):
                    offset = 0
                    for doc, start, size in window:
                        rows.append((doc_ids[doc], start, size, sizes[doc], sequence, offset, ids[doc][4 * start : 4 * (start + size)]))
                        offset += size
                    sequence += 1
                kinds = [pa.int64()] * 6 + [pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return id_and_text(docs).mapInArrow(run, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
