"""The manifest against a tree built row by row, and proofs of changed rows."""

from hashlib import sha256

from pyspark.sql import functions as F

from tessera.llm import merkle


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _tree(nodes):
    """(root, siblings of every node level by level as (left, right))."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place - place % 3
            paths[i].append(("".join(nodes[first:place]), "".join(nodes[place + 1:first + 3])))
            at[i] = place // 3
        nodes = [_hash(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def _expected(rows, received):
    """Counter-like list of the manifest's rows, from plain loops."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        own = sorted(((r[0] is not None, r[0] or 0, _leaf(r), _leaf((*r[:4], t))) for r, t in zip(rows, received) if r[1] == source))
        trees[source] = own, *_tree([leaf for *_, leaf, _ in own])
    root, above = _tree([trees[s][1] for s in sources])
    found = []
    for source, outer in zip(sources, above):
        own, subroot, paths = trees[source]
        for (known, doc_id, leaf, copy), path in zip(own, paths):
            node = copy
            for left, right in path + outer:
                node = _hash(left, node, right)
            found.append((doc_id if known else None, leaf, subroot, root, _hash(*(x for pair in path + outer for x in pair)),
                          node, node == root))
    return found


def test_manifest_equals_a_tree_built_in_one_place(spark):
    rows = [(i * 7 % 101 + 2 ** 60, ("web", "books", None, "", "é", "z")[min(5, i % 9)], "en", i, f"text {i}\n") for i in range(100)]
    rows += [(500 + i, f"s{i}", None, None, None) for i in range(12)] + [(None, "web", "de", 1, ""), rows[3], (9, "web", "a", 2, "x")]
    received = [t.replace("\n", "") if t and i % 2 else t for i, (*_, t) in enumerate(rows)]
    received[-2] = received[3]  # a repeated row is received alike
    table = spark.createDataFrame([(*r, t, "x") for r, t in zip(rows, received)],
                                  "doc_id long, source string, lang string, n_chars long, text string, other string, node string")
    want = sorted(_expected(rows, received), key=str)
    for depth in (1, 2, 7):
        assert sorted(map(tuple, merkle.manifest(table, "other", depth).collect()), key=str) == want
    assert merkle.manifest(table).where("not verified").count() == 0
    assert merkle.manifest(table.limit(0)).count() == 0


def test_one_row_is_its_own_root(spark):
    table = spark.createDataFrame([(1, "a", "en", 1, "t")], "doc_id long, source string, lang string, n_chars long, text string")
    row = merkle.manifest(table.withColumn("other", F.lit(None).cast("string")), "other").first()
    assert row.leaf == row.subroot == row.root == _leaf((1, "a", "en", 1, "t")) and row.proof_sha256 == _hash() and not row.verified
