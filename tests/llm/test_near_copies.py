"""SimHash fingerprints and groups against plain implementations."""

import random
import re

import numpy as np
import xxhash

from meterline.llm import near_copies as nc


def plain_fingerprint(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + size]).encode(), 42) for i in range(max(1, len(words) - size + 1))]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(rows, distance=4):
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if (rows[i][1] ^ rows[j][1]).bit_count() <= distance:
                parent[root(i)] = root(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[root(i)] = min(least.get(root(i), doc_id), doc_id)
    return [(d, f"{f:016x}", least.get(root(i))) for i, (d, f) in enumerate(rows)]


def test_groups_of_documents(spark):
    rng = random.Random(3)
    base = [[rng.choice(["La", "oué", "THION", "be", "x y", "ß"]) + str(rng.randrange(50)) for _ in range(rng.randint(1, 700))] for _ in range(40)]
    rows = []
    for i in range(160):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = "new"
        rows.append((i, rng.choice([" ", "\n", "\t "]).join(words)))
    rows += [(500, None), (501, ""), (502, " \n"), (None, rows[0][1]), (None, "alone here"), (3, rows[3][1]), (503, "one"), (504, "word " * 30_000)]
    got = nc.near_copies(spark.createDataFrame([(*r, 0, "") for r in rows], "doc_id long, text string, fingerprint int, root string")).collect()
    want = plain_groups([(d, plain_fingerprint(t)) for d, t in rows])
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_trees_part_no_pair():
    rng = np.random.default_rng(1)
    prints = rng.integers(0, 1 << 63, 3000, np.uint64)
    twins = prints.copy()
    for _ in range(4):
        twins ^= np.uint64(1) << rng.integers(0, 64, 3000).astype(np.uint64)
    for levels, bands in ((0, 1), (5, 1), (8, 4), (18, 4)):
        shard, value = nc.descend(np.concatenate([prints, twins]), levels, bands, 4)
        held = set(zip(shard.tolist(), value.tolist()))
        shards = {}
        for s, v in held:
            shards.setdefault(v, set()).add(s)
        assert all(shards[a] & shards[b] for a, b in zip(prints.tolist(), twins.tolist()))


def test_chain_of_links_is_one_component(spark):
    order = random.Random(2).sample(range(300), 300)
    links = [(a, b) for a, b in zip(order, order[1:])] + [(1000, 1001)]
    found = {r.node: r.root for r in nc.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 300)} | {1001: 1000}


def test_no_documents(spark):
    assert nc.near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
