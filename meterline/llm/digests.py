"""Short digests of texts that stay alike when a text is edited.

A text's triplets of bytes are hashed into buckets and counted. The digest says in
which quarter of the counts each bucket lies, and about how long the text is. Its
three bits a bucket (above the first, second and third quartile) differ in as many
places as the quarters are apart, so comparing two digests is counting bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 256
# A triplet takes every third byte, so that it says more than a common syllable.
PLACES = (0, 3, 6)
# The difference that two unrelated texts come to; more counts as much.
UNRELATED = 1.25 * BUCKETS
CHUNK = 1 << 20
_DIGITS = 3 * BUCKETS // 4


def bucket_counts(text: np.ndarray) -> np.ndarray:
    """How many of the text's triplets fall into each bucket."""
    total = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(text) - PLACES[-1], CHUNK):
        part = text[at : at + CHUNK + PLACES[-1]].astype(np.uint32)
        count = len(part) - PLACES[-1]
        value = sum(part[p : p + count] << np.uint32(8 * i) for i, p in enumerate(PLACES)) * np.uint32(0x9E3779B1)
        value = (value ^ (value >> np.uint32(15))) * np.uint32(0xC2B2AE35)
        total += np.bincount(value >> np.uint32(24), minlength=BUCKETS)
    return total


def digest(text: bytes) -> str:
    """Two hexadecimal digits for the length, then three bits a bucket."""
    counts = bucket_counts(np.frombuffer(text, np.uint8))
    quartiles = np.sort(counts)[[BUCKETS * k // 4 - 1 for k in (1, 2, 3)]]
    return f"{round(6 * np.log2(len(text) + 1)):02x}" + np.packbits(counts > quartiles[:, None]).tobytes().hex()


def add_digests(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with digests in place of texts: ``columns`` maps the name of a text column to that of its digest.

    Whole texts count, as UTF-8 bytes. NULL texts are empty; equal texts have equal
    digests, and all texts under 7 bytes of about one length do too.
    """
    others = [c for c in docs.columns if c not in columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [pa.array([digest(t.as_buffer()) if t.is_valid else digest(b"") for t in batch[c]], pa.string()) for c in columns]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), *made], [*others, *columns.values()])

    plain = docs.select(*others, *(F.col(c).cast("binary").alias(c) for c in columns))
    kinds = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others] + [f"`{name}` string" for name in columns.values()]
    return plain.mapInArrow(run, ", ".join(kinds))


def likeness(one: Column, other: Column) -> Column:
    """1 for equal digests, 0 for digests as different as those of unrelated texts or more; NULL if one is missing.

    Steps between quarters add up; half as long a text counts like 12 steps.
    """
    number = lambda text, at, size: F.conv(F.substring(text, at, size), 16, 10).cast("long")
    # 32 bits at a time.
    steps = sum((F.bit_count(number(one, at, 8).bitwiseXOR(number(other, at, 8))) for at in range(3, 3 + _DIGITS, 8)), F.lit(0))
    apart = steps + 2 * F.abs(number(one, 1, 2) - number(other, 1, 2))
    return F.when(apart >= UNRELATED, F.lit(0.0)).otherwise(1 - apart / F.lit(UNRELATED))
