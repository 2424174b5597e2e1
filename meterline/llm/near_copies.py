"""Near-duplicate detection with SimHash fingerprints and vantage-point trees.

Two texts are linked if their 64-bit fingerprints differ in few bits. Every
fingerprint descends several vantage-point trees: at each node the Hamming
distance to the node's vantage point decides the side, and by the triangle
inequality two fingerprints within the radius can only be parted at the
boundary, so those near it go down both sides. Each tree looks at one band of
the bits only. The differing bits of a pair spread over the bands, so one tree
sees the pair at a fraction of the distance and needs a narrow boundary. The
leaves are the shards in which exact distances are taken.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.tables import id_and_text, stored

SEED = 42
LEAF = 2048
_LANES = np.uint64(0x0101010101010101)


def fingerprints(texts: list[bytes], shingle: int) -> np.ndarray:
    """SimHash of each text: the bits set in over half of its word shingles' hashes."""
    hashes, blocks, first = [], [], []
    digest = xxhash.xxh64_intdigest
    for text in texts:
        words = text.lower().split()
        first.append(len(blocks))
        if words:
            joined = b" ".join(words)
            edges = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)
            count = max(1, len(words) - shingle + 1)
            ends = edges[shingle:] - 1 if len(words) >= shingle else [len(joined)]
            blocks.extend(range(len(hashes), len(hashes) + count, 255))
            hashes.extend([digest(joined[a:b], SEED) for a, b in zip(edges[:count].tolist(), list(map(int, ends)))])
    if not hashes:
        return np.zeros(len(texts), np.uint64)
    values, blocks = np.array(hashes, np.uint64), np.append(blocks, len(hashes))
    ones = np.empty((len(blocks) - 1, 64), np.int64)
    for bit in range(8):  # up to 255 hashes add up in the bytes of one word
        ones[:, bit::8] = np.add.reduceat((values >> np.uint64(bit)) & _LANES, blocks[:-1])[:, None].view(np.uint8)
    total = np.concatenate([np.zeros((1, 64), np.int64), np.cumsum(ones, axis=0)])
    edge = np.append(first, len(blocks) - 1)
    count = blocks[edge[1:]] - blocks[edge[:-1]]
    bits = 2 * (total[edge[1:]] - total[edge[:-1]]) > count[:, None]
    return np.packbits(bits, axis=1, bitorder="little").view("<u8").ravel()


def fingerprint(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fingerprint as long) of every document; texts without words get 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                prints = fingerprints(part["text"].to_pylist(), shingle)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return id_and_text(docs).withColumn("text", F.col("text").cast("binary")).mapInArrow(run, "doc_id long, fingerprint long")


def descend(prints: np.ndarray, levels: int, bands: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """The shards each fingerprint reaches: (shard, fingerprint), a fingerprint near a boundary in several."""
    shards, reached, width = [], [], 64 // bands
    for tree in range(bands):
        band = np.uint64(((1 << width) - 1) << (tree * width))
        path, here = np.full(len(prints), tree, np.int64), prints
        for level in range(levels):
            # After as many levels as a band has bits it is used up; the whole fingerprint goes on.
            mask, bits, radius = (band, width, distance // bands) if level < width else (~np.uint64(0), 64, distance)
            vantage = (path.astype(np.uint64) + np.uint64(level + 1)) * np.uint64(0x9E3779B97F4A7C15)
            vantage ^= vantage >> np.uint64(31)
            vantage *= np.uint64(0xD6E8FEB86659FD93)
            vantage ^= vantage >> np.uint64(29)
            far = np.bitwise_count((here ^ vantage) & mask)
            middle = (bits - radius) // 2
            near, beyond = far <= middle + radius, far > middle
            path = np.concatenate([2 * path[near], 2 * path[beyond] + 1])
            if level == 0:
                path += 2 * bands  # keeps the trees apart
            here = np.concatenate([here[near], here[beyond]])
        shards.append(path)
        reached.append(here)
    return np.concatenate(shards), np.concatenate(reached)


def _contract(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked rows the smallest label of their component."""
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        apart = low != high
        if not apart.any():
            return
        np.minimum.at(label, high[apart], low[apart])
        while not np.array_equal(label, up := label[label]):
            label[:] = up


def link(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within a shard: each linked fingerprint with the smallest of its component."""
    prints = np.unique(prints)
    label = np.arange(len(prints))
    for at in range(0, len(prints), 256):
        rows = prints[at : at + 256]
        a, b = np.nonzero(np.bitwise_count(rows[:, None] ^ prints[at:]) <= distance)
        a, b = a[a < b], b[a < b]
        if len(a):
            _contract(label, a + at, b + at)
    found = np.flatnonzero(label != np.arange(len(prints)))
    return prints[found], prints[label[found]]


def components(links: DataFrame) -> DataFrame:
    """(node, root) of every linked node, root the smallest node reachable.

    ``links`` has long columns ``a`` and ``b``. Each round hangs the neighbours of
    every node on the smallest of them, first the larger ones, then the smaller
    ones (alternating stars), until nothing moves. Only links move, never a component.
    """
    seen = None
    while True:
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("x"))
        links = stored(small.select("x.a", "x.b").filter("a > b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = now


def near_copies(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints link up at ``distance`` or fewer differing bits.

    Returns one row per document: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest id of its group. Words are parted by
    ASCII white space and A-Z lower-cased; texts with fewer than ``shingle`` words
    are one shingle. NULL texts are empty, texts without words have fingerprint 0.
    A group without any id has a NULL ``component_id``.
    """
    prints = stored(fingerprint(docs, shingle), "fingerprints")
    first = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    count = first.count()
    bands = max(1, min(4, distance)) if count > LEAF else 1
    width = 64 // bands
    radius = distance // bands
    share = sum(math.comb(width, k) for k in range((width - radius) // 2 + radius + 1)) / 2**width
    levels = math.ceil(math.log(count / LEAF) / -math.log(share)) if count > LEAF else 0

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard, value = descend(batch["fingerprint"].to_numpy().view(np.uint64), levels, bands, distance)
            for at in range(0, len(shard), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(shard[at : at + 100_000]), pa.array(value[at : at + 100_000].view(np.int64))], ["shard", "value"])

    def within(group: pa.Table) -> pa.Table:
        a, b = link(group["value"].to_numpy().view(np.uint64), distance)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    links = first.select("fingerprint").mapInArrow(deal, "shard long, value long").groupBy("shard").applyInArrow(within, "a long, b long")
    roots = components(stored(links.distinct(), "links"))
    rooted = first.join(roots, first["fingerprint"] == roots["node"], "left").select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
