"""Token operators against the tokenizers library, and exact round trips."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import packing, token_files
from tessera.llm.chunked_bpe import ChunkEncoder, encode_and_decode
from tessera.llm.tokens import TextEncoder
from tessera.llm.workspace import Workspace

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
ODD = ["", " ", "  a  b", "it's  \n x\t y z 12 34 don't", "É café é ́x  ", "<|endoftext|> a<|endoftext|>b", "x \n\n y",
       "a   b \x1c c", "\n", "ab ́c", "     q", "a" * 3000, "ab " * 2000, " " * 2000, "naïve  text, 100%!",
       "End.\n\n", "Title\n\n\nBody", "a\n\n b", "one\n\ntwo\n\n\n\n  three\n"]
DOCS = [(3, "one two three", "x"), (1, None, "x"), (2, "", None), (2, "two two", "y"), (9, "word " * 9000, "z")]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", FILES)
def test_remembered_pieces_give_the_same_ids(name):
    coder = TextEncoder(path(name))
    for _ in range(2):
        ids, offsets = coder.encode(ODD)
        assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == [coder.raw(t) for t in ODD]


@pytest.mark.parametrize("name", FILES)
@pytest.mark.parametrize("bits", [2, 8])
def test_chunk_joins_are_repaired(name, bits):
    chunks = ChunkEncoder(TextEncoder(path(name)), bits)
    assert [ids.tolist() for ids in chunks.encode(ODD)] == [chunks.coder.raw(t) for t in ODD]


def test_encode_and_decode(spark):
    coder = TextEncoder(path(FILES[0]))
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, ids string")
    got = Counter((r.doc_id, tuple(r.ids), r.decoded) for r in encode_and_decode(docs, path(FILES[0])).collect())
    ids = [(doc, coder.raw(text or "")) for doc, text, _ in DOCS]
    assert got == Counter((doc, tuple(i), coder.tokenizer.decode(i, skip_special_tokens=False)) for doc, i in ids)
    assert encode_and_decode(docs.limit(0), path(FILES[0])).count() == 0


def test_numbers_of_every_size_survive_packing():
    rng = np.random.default_rng(0)
    for count in (0, 1, 3, 4, 5, 1000):
        values = (2 ** (rng.random(count) * 32)).astype(np.uint32)
        assert (token_files.unpack_numbers(*token_files.pack_numbers(values), count) == values).all()


def test_documents_packed_together_equal_documents_packed_alone():
    rng = np.random.default_rng(1)
    counts = np.array([3, 1, 0, 8, 5])
    values = (2 ** (rng.random(counts.sum()) * 32)).astype(np.uint32)
    control, data, sizes = token_files._pack_runs(values, counts)
    alone = [token_files.pack_numbers(part) for part in np.split(values, np.cumsum(counts)[:-1])]
    assert (control.tobytes(), data.tobytes()) == tuple(b"".join(part) for part in zip(*alone))
    assert sizes.tolist() == [len(data) for _, data in alone]
    assert (token_files._join_runs(control.tobytes(), counts), data.tobytes()) == token_files.pack_numbers(values)


@pytest.mark.parametrize("kind", ["<u2", "<u4"])
def test_ids_of_a_batch_are_sliced_between_documents(kind):
    kind = np.dtype(kind)
    rows = [np.arange(n, dtype=kind).tobytes() for n in (4, 1, 9, 2, 2)]
    batch = pa.record_batch([pa.array([b"four", *rows])], names=["ids"]).slice(1)
    parts = list(token_files._id_slices(batch, kind, max_bytes=6 * kind.itemsize))
    assert len(parts) > 1 and np.concatenate([counts for _, _, counts in parts]).tolist() == [4, 1, 9, 2, 2]
    assert [first for first, _, _ in parts] == np.cumsum([0, *(len(counts) for _, _, counts in parts)])[:-1].tolist()
    assert all(len(ids) == counts.sum() for _, ids, counts in parts)
    assert b"".join(ids.tobytes() for _, ids, _ in parts) == b"".join(rows)


def test_token_files_read_back_in_order(spark):
    coder = TextEncoder(path(FILES[1]))
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, control string")
    folder = Workspace(spark, "test").root
    token_files.write_token_files(docs, folder, path(FILES[1]), 0, block_tokens=5)
    rows = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [1, 2, 2, 3, 9]
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(len(rows))]
    assert Counter((r.doc_id, r.ids) for r in rows) == Counter(
        (doc, np.array([*coder.raw(text or ""), 0], "<u4").tobytes()) for doc, text, _ in DOCS)
    empty = Workspace(spark, "test").root
    token_files.write_token_files(docs.limit(0), empty, path(FILES[1]), 0)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_sweep_is_best_fit():
    """The bulk sweep fills as many sequences as best fit one piece at a time."""
    rng = np.random.default_rng(1)
    for _ in range(20):
        lengths = rng.integers(1, 33, 300).tolist()
        open_gaps = []
        for n in sorted(lengths, reverse=True):
            fitting = [g for g in open_gaps if g >= n]
            if fitting:
                open_gaps.remove(min(fitting))
                open_gaps.append(min(fitting) - n)
            else:
                open_gaps.append(32 - n)
        runs = packing.sweep(dict(Counter(lengths)), 32)
        assert 1 + max(first for *_, first, _ in runs) <= len(open_gaps)


def test_packed_pieces_are_whole_and_gapless(spark):
    docs = spark.createDataFrame(DOCS * 20, "doc_id long, text string, offset string")
    packed = packing.best_fit(packing.token_pieces(docs, path(FILES[0]), 1, 64), 64).toPandas()
    assert (packed.ids.str.len() == 4 * packed.length).all()
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert (sequence.length.cumsum() - sequence.length == sequence.offset).all() and sequence.length.sum() <= 64
    coder = TextEncoder(path(FILES[0]))
    assert packed.length.sum() == 20 * sum(len(coder.raw(text or "")) + 1 for _, text, _ in DOCS)
    assert packing.best_fit(packing.token_pieces(docs.limit(0), path(FILES[0]), 1, 64), 64).count() == 0
    with pytest.raises(ValueError):
        packing.best_fit(spark.createDataFrame([(65,)], "length long"), 64)
