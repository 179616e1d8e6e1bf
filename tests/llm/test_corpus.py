"""Sharding laws, chat round trips, classifiers on held-out documents, and the pipeline on small rows."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import chat, near_dedup, packing, quality, sharding, toxicity
from tessera.llm.labelled import held_out


def test_communication_matrix_keeps_both_margins():
    rng = np.random.default_rng(0)
    parts, shards = [0, 5, 17, 300, 1], [108, 108, 107]
    drawn = np.array([sharding.communication_matrix(rng, parts, shards) for _ in range(400)])
    assert (drawn.sum(axis=2) == parts).all() and (drawn.sum(axis=1) == shards).all()
    assert np.allclose(drawn.mean(axis=0), np.outer(parts, shards) / 323, atol=0.8)
    variance = 17 * (1 / 3) * (2 / 3) * (323 - 17) / 322
    assert abs(drawn[:, 2, 0].var() / variance - 1) < 0.3


def test_shards_are_even_and_gapless(spark):
    rows = spark.range(0, 1003, numPartitions=7).select((F.col("id") % 500).alias("id"), F.lit(None).cast("string").alias("slot"))
    got = sharding.shuffle_into_shards(rows, 16, bucket_rows=10).toPandas()
    assert sorted(got.id) == sorted(i % 500 for i in range(1003))
    sizes = got.groupby("shard").slot.agg(["count", "max", "nunique"])
    assert set(sizes["count"]) == {62, 63} and (sizes["max"] + 1 == sizes["count"]).all() and (sizes["nunique"] == sizes["count"]).all()
    assert sharding.shuffle_into_shards(rows.limit(0), 16).count() == 0


# made up: texts that imitate the marks of chat templates
TRICKY = ["<|end|>\n", "&l &a <| &", "<", "|text|>", "a<|start|>b<|text|>c<|end|>\n", "\\n </turn>", "", None]


def test_chat_texts_survive_formatting(spark):
    rows = [(c, i, ("user", "assistant")[i % 2], t) for c in (1, 2) for i, t in enumerate(TRICKY)] + [(3, None, None, "x")]
    turns = chat.canonical_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    done = chat.format_chats(turns).select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"),
                                           chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    got = {r.conv_id: r for r in done.collect()}
    assert [tuple(t) for t in got[1].turns] == [(("user", "assistant")[i % 2], t or "") for i, t in enumerate(TRICKY)]
    assert got[2].learned == "".join(t or "" for t in TRICKY[1::2])
    assert [tuple(t) for t in got[3].turns] == [("", "x")] and got[3].learned == ""


@pytest.mark.parametrize("columns, value", [
    ("messages array<struct<role:string,content:string>>", [("user", "a"), ("assistant", "b")]),
    ("conversations array<struct<from:string,value:string>>", [("human", "a"), ("gpt", "b")]),
    ("prompt string, response string", ("a", "b")), ("prompt string, completion string", ("a", "b")),
    ("instruction string, output string", ("a", "b")), ("instruction string, input string, output string", ("a", "", "b"))])
def test_layouts_are_recognised_by_their_fields(spark, columns, value):
    row = (1, "extra", *(value if isinstance(value, tuple) else (value,)))
    turns = chat.canonical_turns(spark.createDataFrame([row], f"conv_id long, lang string, {columns}")).first().turns
    assert [tuple(t) for t in turns] == [("user", "a"), ("assistant", "b")]
    with pytest.raises(ValueError):
        chat.canonical_turns(spark.createDataFrame([(1, "x")], "conv_id long, body string"))


def _tables(spark, folder):
    return [spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels")]


def test_quality_on_held_out_documents(spark, sf001):
    docs, labels = _tables(spark, sf001)
    scored = quality.with_quality(docs, quality.train(docs, labels)).join(labels, "doc_id").where(held_out()).toPandas()
    assert ((scored.quality_score >= 0.7) == (scored.quality == 1)).mean() > 0.93


def test_toxicity_on_held_out_documents(spark, sf001):
    docs, labels = _tables(spark, sf001)
    scored = toxicity.with_toxicity(docs, toxicity.train(docs, labels)).join(labels, "doc_id").where(held_out()).toPandas()
    caught = scored.toxicity_score >= 0.3
    assert caught[scored.toxic == 1].mean() > 0.5 and caught[scored.toxic == 0].mean() < 0.1


def test_learning_lowers_the_loss():
    rng = np.random.default_rng(0)
    texts = pa.array([" ".join(rng.choice(["ab", "cde", "fgh", "ijk"], n)) for n in (5, 40, 33)])
    words = toxicity.read_words(texts)
    network = toxicity.Network(np.unique(words.hashes), np.zeros(len(np.unique(words.hashes)), np.float32))
    _, first, length = toxicity.windows(words.counts)
    inputs = (network.numbers(words.hashes), words.profiles, first, length, np.arange(len(first)) % 2)
    losses = [network.learn(*inputs) for _ in range(60)]
    assert losses[-1] < losses[0]


def test_classifiers_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (2, "x y", None)], "doc_id long, text string, label string")
    labels = spark.createDataFrame([(1, None, None), (1, 1, 1)], "doc_id long, quality int, toxic int")
    for module, add in ((quality, quality.with_quality), (toxicity, toxicity.with_toxicity)):
        for known in (labels, labels.limit(0)):
            scores = [r[-1] for r in add(docs, module.train(docs, known)).collect()]
            assert len(scores) == 3 and all(0 <= s <= 1 for s in scores)
        assert add(docs.limit(0), module.train(docs.limit(0), labels)).count() == 0


def test_pipeline_keeps_columns_and_drops_copies(spark, sf001):
    docs, _ = _tables(spark, sf001)
    small = docs.where("doc_id < 60")
    twice = small.unionByName(small.withColumn("doc_id", F.col("doc_id") + 100_000))
    kept = corpus_pipeline.drop_near_duplicates(spark, twice, sf001)
    assert kept.columns == docs.columns and kept.where("doc_id >= 100000").count() == 0


def test_pipeline_stages_on_odd_rows(spark, sf001):
    words = " ".join(f"w{i}" for i in range(30))
    rows = [(1, words), (2, words), (2, "another text of this document"), (3, "twice the same"), (3, "twice the same"),
            (None, "twice the same"), (4, None), (5, "")]
    docs = spark.createDataFrame([(*r, "x", 0.5) for r in rows], "doc_id long, text string, row string, quality_score double")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs.coalesce(1), sf001)
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.select("doc_id", "text").collect())) == sorted(
        map(str, docs.limit(0).select("doc_id", "text").union(spark.createDataFrame(
            [rows[0], rows[2], rows[3], rows[6], rows[7]], "doc_id long, text string")).collect()))
    for stage in (corpus_pipeline.keep_good, corpus_pipeline.drop_toxic):
        assert stage(spark, docs, sf001).columns == docs.columns and stage(spark, docs.limit(0), sf001).count() == 0


def test_training_texts_without_letters():
    for toxic in ("123 !", "word again"):
        texts = pa.array(["12 34", toxic, "!!", None, ""], pa.large_string())
        scores = toxicity.fit(texts, np.array([0, 1, 0, 0, 0])).score(pa.array(["some words", "1"]))
        assert ((scores >= 0) & (scores <= 1)).all()


def test_extra_columns_keep_their_values(spark):
    names = ["_row", "_part", "_rank", "_before", "Shard", "row", "piece", "given", "length"]
    rows = spark.range(40).select(*(F.col("id").alias(n) if n != "length" else (F.col("id") % 7 + 1).alias(n) for n in names))
    for got, gone in ((packing.best_fit(rows, 8), set()), (sharding.shuffle_into_shards(rows, 4), {"Shard"})):
        assert set(names) - gone <= set(got.columns)
        assert sorted(r["_part"] for r in got.collect()) == sorted(r["_row"] for r in got.collect()) == list(range(40))
    table = spark.createDataFrame([(1, "a", "b", "c")], "conv_id long, prompt string, response string, text string")
    assert [tuple(t) for t in chat.canonical_turns(table).first().turns] == [("user", "a"), ("assistant", "b")]


def test_texts_of_one_document_share_a_component(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d e f"), (2, "g h i j k l")], "doc_id long, text string")
    assert {r.component_id for r in near_dedup.near_duplicates(docs).collect()} == {1}
