"""Models fitted on a corpus: samples, repeated texts, topics and column names. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from martkit.llm import mixing, quality_classifier, textbytes
from martkit.llm.text_sample import distinct_texts
from tests.llm.test_corpus import SCHEMA, prose


def test_a_sample_holds_each_text_once(spark):
    texts = spark.createDataFrame([(f"text {i % 300}",) for i in range(900)] + [("often",)] * 5000 + [(None,), ("",)], "text string").repartition(4)
    whole = [r.text for r in distinct_texts(texts, 1000).collect()]
    assert len(whole) == len(set(whole)) == 301
    some = [r.text for r in distinct_texts(texts, 100).collect()]
    assert len(some) == len(set(some)) == 100 and set(some) < set(whole)


def test_verdicts_do_not_depend_on_how_often_one_text_is_repeated(spark):
    rng = random.Random(3)
    good = [(i, prose(rng, 80)) for i in range(600)]
    junk = [(1000 + i, " ".join(w.upper() + "!!" for w in prose(rng, 80).split())) for i in range(150)]
    settings = quality_classifier.ClassifierSettings()

    def kept(rows):
        frame = spark.createDataFrame([(i, t, "en", "a", 0, "", "") for i, t in rows], SCHEMA)
        return {r.doc_id: r.kept for r in quality_classifier.classify(frame, settings).collect()}
    frame = spark.createDataFrame([(t,) for _, t in good + junk], "text string")
    sampled = {r.text for r in distinct_texts(frame, 400).collect()}
    repeated = next(t for _, t in good if t in sampled)
    before, after = kept(good + junk), kept(good + junk + [(5000 + k, repeated) for k in range(6000)])
    assert np.mean([before[i] == after[i] for i in before]) > 0.99
    assert not any(after[i] for i, _ in junk) and np.mean([after[i] for i, _ in good]) > 0.97


def test_quality_is_learned_from_every_text(spark):
    """Each made-up rare word has a shape of its own and is in one of 8,000 texts."""
    rare = ["".join(c for k, c in enumerate("aB7.@!") if kind >> k & 1) for kind in range(2, 64)]
    texts = [f"no {i} letter" + (f" {rare[i // 100]}" if i % 100 == 0 and i // 100 < len(rare) else "") for i in range(8000)]
    model = quality_classifier.train(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3))
    features = np.concatenate([quality_classifier.shape_features(t, len(model.weights)) for t in textbytes.slices(pa.array(texts))])
    assert np.array_equal(model.weights != 0, features.any(0))


def test_texts_on_two_subjects_have_different_topics(spark):
    rng = random.Random(5)
    subjects = [["harbour", "sailing", "anchor", "captain", "lighthouse"], ["pastry", "butter", "vanilla", "kitchen", "recipes"]]
    common = [prose(rng, 1).strip(".,\n") for _ in range(40)]
    rows = [(i, " ".join(rng.choices(common, k=30) + rng.choices(subjects[i % 2], k=10)), "en", "a", 0, "", "") for i in range(400)]
    plan = mixing.sampling_plan(spark.createDataFrame(rows, SCHEMA), mixing.MixtureSettings(topics=2)).toPandas()
    topic = [plan.topic[plan.doc_id % 2 == k].mode()[0] for k in (0, 1)]
    assert topic[0] != topic[1]
    assert np.mean([t == topic[i % 2] for i, t in zip(plan.doc_id, plan.topic, strict=True)]) > 0.95


def test_topics_are_learned_from_every_text_once(spark):
    texts = [f"no {i} letter " + "harbour " * (i % 3 == 0) for i in range(6000)]
    settings = mixing.MixtureSettings(topics=3, topic_rounds=3)
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    model = mixing.learn_topics(frame.repartition(2), settings)
    _, counts = mixing.word_counts(next(textbytes.slices(pa.array(["harbour"]))), settings.topic_buckets)
    assert np.isclose(model.rarity[counts[0].argmax()], np.log(6001 / 2001))
    again = mixing.learn_topics(frame.union(frame.limit(3000)).union(spark.createDataFrame([("",), (None,)], "text string")).repartition(5), settings)
    assert np.array_equal(model.rarity, again.rarity) and np.array_equal(model.centres, again.centres)


def test_mixing_without_any_longer_word_has_one_topic(spark):
    rows = [(i, t, "en", "a", 0, "", "") for i, t in enumerate(["a b", "", None, "c d e"])]
    assert {r.topic for r in mixing.sampling_plan(spark.createDataFrame(rows, SCHEMA)).collect()} == {0}


def test_mixing_keeps_columns_with_any_name(spark):
    inner = ["source_key", "topic_key", "lang_key", "topic", "tokens", "probability", "__text", "__source", "__lang", "__topic", "__chance",
             "__tokens", "__kept", "__probability", "__carried0", "__source_key", "key", "a b", "a.b"]
    rows = [(i, prose(random.Random(i), 20), "en", "a", *[f"{i}-{k}" for k in range(len(inner))]) for i in range(40)]
    frame = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *inner])
    kept = mixing.sampled(frame)
    assert kept.dtypes == frame.dtypes
    assert {tuple(r) for r in kept.collect()} <= set(rows) and kept.count() > 10
