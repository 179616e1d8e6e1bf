"""Top-k search, fingerprints, near-duplicates and components against brute force on small rows."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tessera.llm import near_dedup, simhash, topk
from tessera.llm.components import connected_components
from tessera.llm.workspace import Workspace


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    rows = [(i, rng.integers(-9, 9, 6).tolist()) for i in range(300)]
    rows += [rows[5], (7, rows[8][1]), (900, None), (901, [None] * 6), (902, [1] * 3), (903, [0] * 6), (904, []),
             (953, [2 ** 28, -1, 0, 0, 0, 1]), (954, [2 ** 33 + 1, 3, 0, 0, 0, 0]), (955, [-2 ** 59, 0, 0, 0, 0, 5])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = topk.top_products(vectors.where("vec_id % 50 = 3"), vectors, 5, segment_rows=40, block_queries=2)
    distinct = {(i, tuple(v)) for i, v in rows if v and None not in v}
    want = set()
    for q, query in distinct:
        if q % 50 == 3:
            scores = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in distinct if i != q and len(v) == len(query))
            want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)}
    assert {tuple(r) for r in got.collect()} == want
    assert topk.top_products(vectors.limit(0), vectors, 5).count() == 0
    huge = spark.createDataFrame([(1, [2 ** 40]), (2, [2 ** 40])], "vec_id long, vector array<long>")
    with pytest.raises(Exception, match="does not fit a long"):
        topk.top_products(huge, huge, 1).collect()


def test_fingerprints(spark):
    words = [f"w{i}" for i in range(400)]
    rng = random.Random(1)
    base = [rng.choice(words) for _ in range(300)]
    texts = {"base": " ".join(base), "copy": "  ".join(base), "near": " ".join(base[:290]),
             "far": " ".join(rng.choice(words) for _ in range(300)), "empty": "", "null": None, "one": "word"}
    table = spark.createDataFrame(list(texts.items()), "name string, text string")
    marks = {r.name: (r.high, r.low) for r in simhash.fingerprints(table, ["name"]).collect()}
    apart = lambda a, b: sum(((x ^ y) & (2 ** 64 - 1)).bit_count() for x, y in zip(marks[a], marks[b]))
    assert len(marks) == 7 and marks["base"] == marks["copy"] and marks["empty"] == marks["null"] == (0, 0)
    assert apart("base", "near") < 20 < 40 < apart("base", "far") and marks["one"] != (0, 0)


def test_radius_search_finds_every_pair(spark):
    rng = random.Random(2)
    signed = lambda x: x - 2 ** 64 if x >= 2 ** 63 else x
    rows = []
    for _ in range(30):
        value = rng.getrandbits(128)
        for flips in range(7):
            other = value
            for bit in rng.sample(range(128), flips):
                other ^= 1 << bit
            rows.append((signed(other >> 64), signed(other & 2 ** 64 - 1)))
    table = spark.createDataFrame([*rows, rows[0]], "high long, low long")
    got = {tuple(r)[:4] for r in simhash.within_radius(table, table, 3).collect()}
    apart = lambda a, b: sum(((x ^ y) & (2 ** 64 - 1)).bit_count() for x, y in zip(a, b))
    assert got == {p for a, b in combinations(set(rows), 2) if apart(a, b) <= 3 for p in (a + b, b + a)}
    for radius in (0, 3, 6):
        counted = {(r.high, r.low): r.others for r in simhash.count_within_radius(table, radius, part_rows=2).collect()}
        assert counted == Counter(x for a, b in combinations(set(rows), 2) if apart(a, b) <= radius for x in (a, b))


def _components(nodes, links):
    found = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    return found


def test_connected_components(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(100, rng.randrange(100, 160)) for _ in range(50)] + [(200, 200), (5, 4)]
    edges = spark.createDataFrame(links, "a long, b long")
    got = {r.node: r.component for r in connected_components(edges, Workspace(spark, "test"), "c").collect()}
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert got == {n: c for n, c in _components({n for x in links for n in x}, links).items() if n in nodes}


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(12):
        base = [f"v{rng.randrange(3000)}" for _ in range(rng.choice([6, 40, 150]))]
        for _ in range(rng.choice([1, 5, 12])):
            text = [w if rng.random() > 0.02 else "Changed" for w in base]
            rows.append((len(rows), " ".join(text).upper() if rng.random() < 0.3 else "\n ".join(text)))
    rows += [(500, None), (501, ""), (502, " \n"), (503, "two words"), (504, "TWO  words"), rows[0]]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component_id string")
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = _components(sets, links)
    got = near_dedup.near_duplicates(docs, block_classes=8, part_rows=3).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        d: (len(sets[d]), c, d == c) for d, c in want.items()}
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_pairs_that_share_half_are_linked(spark):
    rows = []
    for pair in range(100):
        words = [f"p{pair}w{i}" for i in range(200)]
        rows += [(2 * pair, " ".join(words[:150])), (2 * pair + 1, " ".join(words[50:]))]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=1, percent=50)
    assert {r.doc_id: r.component_id for r in found.collect()} == {doc: doc - doc % 2 for doc, _ in rows}


def test_links_join_what_chains_of_similar_rows_join():
    rng = np.random.default_rng(5)
    group = np.sort(rng.integers(0, 60, 400))
    last = rng.integers(0, 2 ** 63, (400, 2), dtype=np.uint64)
    for row in rng.integers(1, 400, 300):  # a few bits away from the row before
        last[row] = last[row - 1] ^ np.uint64(1 << int(rng.integers(0, 60)))
    a, b = near_dedup.alike_links(group, last, 3)
    near = [(i, j) for i, j in combinations(range(400), 2)
            if group[i] == group[j] and np.bitwise_count(last[i] ^ last[j]).sum() <= 3]
    assert _components(range(400), list(zip(a.tolist(), b.tolist()))) == _components(range(400), near)
    assert len(a) < 400 and all((min(p), max(p)) in set(near) for p in zip(a.tolist(), b.tolist()))


def test_documents_of_the_corpus_are_linked_as_by_brute_force(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    sets, holders = {}, {}
    for doc, text in table.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
        for shingle in sets[doc]:
            holders.setdefault(shingle, []).append(doc)
    common = Counter(pair for docs in holders.values() for pair in combinations(docs, 2))
    links = [(a, b) for (a, b), n in common.items() if 100 * n >= 80 * (len(sets[a]) + len(sets[b]) - n)]
    found = {d: d for d in sets}
    while any(found[a] != found[b] for a, b in links):
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    got = near_dedup.near_duplicates(table, width=4, percent=80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {d: (len(sets[d]), found[d]) for d in sets}
