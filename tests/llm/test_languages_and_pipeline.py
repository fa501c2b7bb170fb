"""The byte network's gradients and held-out accuracy, and the whole pipeline."""

import os
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from emporia.llm import language_id
from emporia.llm.queries import is_held_out
from emporia.llm.tables import read_table


def test_gradients_match_finite_differences():
    net = language_id.ByteNetwork(["a", "b"], hidden=4)
    net.weights = {k: v.astype(np.float64) for k, v in net.weights.items()}
    net.weights["out"] = np.random.default_rng(1).normal(0, 1, (8, 2))
    steps, target = language_id.pad([b"hello", b"yo", b"abc"]), np.array([0, 1, 1])
    grads, _ = net.gradients(steps, target)
    for name, at in (("recf", (1, 2)), ("recb", (2, 9)), ("inf", (ord("l"), 3)), ("inb", (ord("b"), 10)), ("out", (3, 1))):
        weight, kept, losses = net.weights[name], net.weights[name][at], []
        for value in (kept + 1e-3, kept - 1e-3):
            weight[at] = value
            losses.append(net.gradients(steps, target)[1])
        weight[at] = kept
        assert abs(grads[name][at] - (losses[0] - losses[1]) / 2e-3) < 1e-4


def test_training_and_bound_use_every_labelled_text(spark):
    """Words and texts are made up for the test; each text is there twice and counts once."""
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("abcdefgh"), rng.integers(1, 30))) for _ in range(500)]
    texts = sorted({" ".join(rng.choice(words, 6)) for _ in range(4000)})
    rows = spark.createDataFrame([(t, "xy"[i % 2]) for i, t in enumerate(texts)] * 2 + [(None, "x"), ("abc", None)], "text string, lang string")

    want = Counter(("xy"[i % 2], p) for i, t in enumerate(texts) for w in t.split() for p in language_id.cut(w))
    got = language_id.count_pieces(language_id.different_texts(rows, "text", "lang")).collect()
    assert {(r.lang, bytes(r.piece)): r.n for r in got} == want and len(got) == len(want)

    network = language_id.ByteNetwork(["x", "y"])
    network.weights["out"] = rng.normal(0, 1, network.weights["out"].shape).astype(np.float32)
    network.seen[:] = True
    language_id.calibrate(network, rows)
    reached = np.quantile(language_id.Reader(network).certainties(texts), 0.01)
    assert abs(network.least - (0.5 + reached) / 2) < 1e-4


def test_held_out_accuracy_and_odd_texts(spark, sf001):
    docs = read_table(spark, sf001, "documents").select("doc_id", "text", "lang")
    network = language_id.train_network(docs.where(~is_held_out(F.col("doc_id"))))
    held = language_id.identify(docs.where(is_held_out(F.col("doc_id"))), network)
    assert held.agg(F.avg((F.col("language.lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 34 !"), (4, "the with and " * 20000)], "doc_id long, text string")
    got = {r.doc_id: r.language for r in language_id.identify(odd, network).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and got[4].lang_pred == "en" and 0 <= got[4].score <= 1
    untrained = language_id.train_network(docs.limit(0))
    assert language_id.identify(odd, untrained).select("language.lang_pred").distinct().count() == 1


def test_language_stage_drops_unknown_languages_only(spark, sf001):
    """The added texts are made up for the test, in languages that no label names."""
    docs = read_table(spark, sf001, "documents")
    foreign = ["Wszyscy idą rano do pracy, bo sklep otwiera się wcześnie i trzeba zdążyć na pociąg.",
               "Kaikki menevät aamulla töihin, koska kauppa aukeaa aikaisin ja junaan täytyy ehtiä.",
               "Утром все идут на работу, потому что магазин открывается рано.", "朝早く店が開くので、みんな仕事に行きます。"]
    added = docs.limit(1).select(F.posexplode(F.array(*map(F.lit, foreign)))).select((-1 - F.col("pos")).cast("long").alias("doc_id"), F.col("col").alias("text"))
    kept = corpus_pipeline.keep_identified(spark, docs.unionByName(added, allowMissingColumns=True), sf001).select("doc_id").collect()
    assert min(r.doc_id for r in kept) >= 0 and len(kept) >= 0.995 * docs.count()
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_identified(spark, unlabelled, sf001).count() == docs.count()


def test_pipeline_keeps_clean_documents(spark, odd):
    docs = read_table(spark, odd, "documents")
    step = docs
    for name, apply in corpus_pipeline.STAGES[:-1]:
        out = corpus_pipeline.stage(apply(spark, step, odd), "test")
        assert out.columns == docs.columns
        assert 0.8 * step.count() < out.count() <= step.count(), name
        step = out
    assert step.where(F.col("text").rlike("[0-9a-f]{24,}")).count() == 0
    coded = corpus_pipeline.run(spark, odd)
    assert coded.count() == step.count() and coded.where("ids is null or n_tokens < 1").count() == 0
    assert os.environ["TOKENIZER_DIR"]
