"""Ordered packing: the cheapest cuts against all ways to cut, and whole documents in order."""

import os
from collections import Counter

import numpy as np
import pytest

from tessera.llm import ordered_packing
from tessera.llm.tokens import TextEncoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _padding(length, capacity, unpadded):
    return 0 if length in unpadded else capacity - length


def _cost(cuts, costs, capacity, unpadded):
    return sum(_padding(b - a, capacity, unpadded) + costs[b] + ordered_packing.SEQUENCE for a, b in zip(cuts, cuts[1:]))


@pytest.mark.parametrize("unpadded", [(), (1, 2, 4, 8, 16)])
def test_cuts_are_the_cheapest(unpadded):
    rng = np.random.default_rng(0)
    for _ in range(60):
        points = np.concatenate([[0], np.cumsum(rng.integers(1, 12, rng.integers(1, 40)))])
        costs = rng.choice([0, 3, 8], len(points))
        best = {0: 0}
        for j, end in enumerate(points[1:].tolist(), 1):
            best[end] = min(best[s] + _padding(end - s, 16, unpadded) + costs[j] + ordered_packing.SEQUENCE
                            for s in points[:j].tolist() if end - s <= 16)
        cuts = ordered_packing.best_cuts(points, costs, 16, unpadded).tolist()
        assert cuts[0] == 0 and cuts[-1] == points[-1] and max(np.diff(cuts)) <= 16
        assert _cost(cuts, dict(zip(points.tolist(), costs.tolist())), 16, unpadded) == best[points[-1]]


@pytest.mark.parametrize("block", [50, 400_000])
def test_pieces_are_whole_gapless_and_in_order(spark, block):
    docs = [(3, "One two. Three four! Five", "x"), (1, None, "x"), (2, "", None), (2, "two two", "y"),
            (None, "word " * 3000, "z"), (9, "A short sentence here. " * 500, "z"), (9, "中文。" * 200, "z")]
    table = spark.createDataFrame(docs, "doc_id long, text string, offset string").coalesce(1)
    got = ordered_packing.pack_in_order(table, PATH, 0, 64, (32, 64), block).collect()
    coder, whole = TextEncoder(PATH), Counter()
    ids = b""
    for row in got:
        assert len(row.ids) == 4 * row.length and row.length > 0
        ids += row.ids
        if row.start + row.length == row.doc_tokens:
            whole[row.doc_id, ids] += 1
            ids = b""
    assert whole == Counter((d, np.array([*coder.raw(t or ""), 0], "<u4").tobytes()) for d, t, _ in docs)
    assert [r.doc_id for r in got if r.start == 0] == [d for d, *_ in docs]  # the table's order
    places = [(r.sequence_id, r.offset) for r in got]
    assert places == sorted(places)
    for sequence in {r.sequence_id for r in got}:
        own = [r for r in got if r.sequence_id == sequence]
        assert sum(r.length for r in own) <= 64 and [r.offset for r in own] == [sum(x.length for x in own[:i]) for i in range(len(own))]
    assert ordered_packing.pack_in_order(table.limit(0), PATH, 0, 64).count() == 0
