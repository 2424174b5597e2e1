"""Packing is an exact round trip of token ids with little padding."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from meterline.llm import packing
from meterline.llm.jobs import default_tokenizer

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_every_id_lies_in_one_piece(spark):
    rng = random.Random(4)
    texts = [None, "", " ", "a  b", "x\n \ty ", "don't  you'll", "<|endoftext|> as text", "wort " * 9000, "z" * 5000, "é漢字 　 ok"]
    texts += ["".join(rng.choices([" ", "\n", "able", "Thion", ",", "12", "ß", "'s"], k=rng.randint(1, 1500))) for _ in range(300)]
    rows = [(i, t, "-", 3) for i, t in enumerate(texts)] + [(None, "no id", "-", 3)]
    got = packing.pack(spark.createDataFrame(rows, "doc_id long, text string, ids string, length int").coalesce(2), default_tokenizer()).collect()
    encoder = Tokenizer.from_file(default_tokenizer())
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in got:
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == r.length > 0
        pieces[r.doc_id][r.start] = ids
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text, *_ in rows:
        want = [*encoder.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.concatenate([pieces[doc_id][s] for s in sorted(pieces[doc_id])]).tolist() == want
    for parts in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 1024
    assert sum(r.length for r in got) > 0.98 * 1024 * len(sequences)


def test_differencing_gives_near_equal_windows():
    lengths = np.array(random.Random(1).choices(range(1, 300), k=400))
    shares = packing.difference(lengths, 40)
    loads = [lengths[s].sum() for s in shares]
    assert sorted(i for s in shares for i in s) == list(range(400)) and max(loads) - min(loads) < 0.02 * max(loads)


def test_no_documents(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), default_tokenizer()).count() == 0
