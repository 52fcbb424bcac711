"""Corpus operators against brute force on small rows, odd ones included.

All texts here are made up for the tests, insults and repeated passages among them.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from martkit.llm import (
    chat_examples,
    components,
    decontamination,
    line_dedup,
    mixing,
    near_duplicates,
    quality_classifier,
    quality_rules,
    repeated_passages,
    sharding,
    toxicity,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, Shard string"
VOCABULARY = [a + b for a in ("ka", "lo", "mi", "nu", "ré") for b in ("ta", "sol", "ven", "dri", "mu", "pé")]


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(VOCABULARY, k=2)) + rng.choice(["", "", ".", ",\n"]) for _ in range(n))


def corpus() -> list[tuple]:
    """Prose with copies, near copies, a shared passage, and NULL, empty, blank and very long texts."""
    rng = random.Random(5)
    texts = [prose(rng, rng.randint(5, 150)) for _ in range(60)]
    passage = prose(rng, 25)
    texts += texts[:6] + [texts[7]] * 4
    for t in texts[10:20]:
        words = t.split(" ")
        words[len(words) // 2] = "changed"
        texts.append(" ".join(words))
    texts += [prose(rng, 20) + "\n" + passage + "\n" + prose(rng, 20) for _ in range(6)]
    texts += [None, "", " \n\t ", "one", "one", "tata " * 300, prose(rng, 6000)]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    rows = [(i, t, rng.choice(["en", None]), rng.choice(["a", "a", "b"]), 0, "x", "y") for i, t in zip(ids, texts, strict=True)]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = {r.id: r.component for r in components.connected_components(
        spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}


def linked(rows, width, percent=80):
    """Components by comparing all pairs of full shingle sets."""
    sets = {}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                both = len(sets[i] & sets[j])
                if both and 100 * both >= percent * len(sets[i] | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
        if all(root[root[i]] == root[i] for i in root):
            break
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize("block", [2000, 3])
def test_near_duplicates_equal_all_pairs(docs, block):
    settings = near_duplicates.NearDuplicateSettings(shingle_words=4, block=block)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs, settings).collect()}
    assert found == linked(corpus(), 4)


def test_near_duplicates_of_nothing_and_without_id(spark, empty):
    assert near_duplicates.near_duplicates(empty).count() == 0
    rows = spark.createDataFrame([(None, "a b c d e f", None, None, 0, "", "")] * 2, SCHEMA)
    assert [(r.component_id, r.kept) for r in near_duplicates.near_duplicates(rows).collect()] == [(None, True)] * 2


def test_sequential_test_keeps_pairs_at_the_threshold():
    rng = np.random.default_rng(1)
    left = rng.integers(0, 256, (20000, 160), dtype=np.uint8)
    for similarity, low, high in ((0.8, 0.999, 1), (0.3, 0, 0.001)):
        right = np.where(rng.random(left.shape) < similarity, left, left + 1)
        share = len(near_duplicates.plausible(left, right, 0.8, 32, 1e-6)) / len(left)
        assert low <= share <= high


def without_passages(rows, width):
    seen, out = {}, {}
    texts = sorted((i, (t or "").encode()) for i, t, *_ in rows)
    for i, data in texts:
        for k in range(len(data) - width + 1):
            seen.setdefault(data[k:k + width], i)
    for i, data in texts:
        gone = bytearray(len(data))
        for k in range(len(data) - width + 1):
            if seen[data[k:k + width]] < i:
                gone[k:k + width] = b"\1" * width
        out[i] = (len(data), bytes(b for b, g in zip(data, gone, strict=True) if not g))
    return out


@pytest.mark.parametrize("group_bytes", [1 << 22, 9000])
def test_repeated_passages_equal_all_windows(docs, empty, group_bytes):
    cut = repeated_passages.drop_repeated_passages(docs, 50, group_bytes).collect()
    assert {r.doc_id: (r.n_bytes, bytes(r.kept)) for r in cut} == without_passages(corpus(), 50)
    assert all(sum(s.stop - s.start for s in r.removed) == r.n_bytes - len(r.kept) for r in cut)
    assert repeated_passages.drop_repeated_passages(empty).count() == 0


def test_repeated_lines_equal_brute_force(docs, empty):
    texts = sorted((i, (t or "").split("\n")) for i, t, *_ in corpus())
    flat = [(n, k) for n, (_, lines) in enumerate(texts) for k in range(len(lines))]
    expected = {}
    for n, (i, lines) in enumerate(texts):
        stretches = []
        for k in range(len(lines)):
            best = 0
            for m, j in flat:
                if (m, j) >= (n, k):
                    break
                other, length = texts[m][1], 0
                while k + length < len(lines) and j + length < len(other) and lines[k + length] == other[j + length]:
                    length += 1
                best = max(best, length)
            if best and stretches and stretches[-1][1] > k:
                stretches[-1][1] = max(stretches[-1][1], k + best)
            elif best:
                stretches.append([k, k + best])
        gone = {k for a, b in stretches if len("".join(lines[a:b])) >= 40 for k in range(a, b)}
        expected[i] = "\n".join(line for k, line in enumerate(lines) if k not in gone)
    assert {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()} == expected
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_chat_examples_round_trip(spark):
    control = r"<|turn|> <\|end|> [INST] \<|text|></s>"
    turns = [(1, 0, "system", control), (1, 1, "user", None), (1, 2, "assistant", control), (1, 3, "assistant", "ré"),
             (1, 4, "user", "bye"), (2, 0, "user", "only"), (None, 0, None, "x"), (None, 0, "assistant", "")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    examples = chat_examples.chat_examples(frame)
    rows = examples.withColumn("back", chat_examples.read_turns(examples.formatted)).orderBy("conv_id", "example").collect()
    first = [r for r in rows if r.conv_id == 1]
    assert [len(r.back) for r in first] == [3, 4, 5]
    assert [(t.role, t.text) for t in first[-1].back] == [(role, text or "") for c, _, role, text in turns if c == 1]
    assert first[1].formatted[first[1].loss_start:first[1].loss_end] == "ré"
    assert first[2].loss_start == first[2].loss_end == 0
    assert len(rows) == 5 and chat_examples.chat_examples(frame.limit(0)).count() == 0


def test_contained_items_equal_exact_containment(spark, docs, empty):
    rng = random.Random(9)
    texts = [t for _, t, *_ in corpus() if t and len(t.split()) > 60]
    items = [(k, " ".join(t.split()[20:20 + 8 * (k + 1)]).upper()) for k, t in enumerate(texts[:5])]
    items += [(50, prose(rng, 30)), (51, "too short"), (52, None), (None, texts[0])]
    frame = spark.createDataFrame(items, "item_id long, text string")

    def shingles(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[k:k + 5]) for k in range(len(words) - 4)}
    expected = {(d, i) for d, t, *_ in corpus() for i, x in items if i is not None and shingles(x)
                and len(shingles(x) & shingles(t)) >= 0.8 * len(shingles(x))}
    found = decontamination.contained_items(docs, frame)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected and len(expected) >= 5
    assert decontamination.contained_items(empty, frame).count() == 0


def test_quality_rules_count_and_judge(docs, empty):
    found = {r.doc_id: r for r in quality_rules.apply_rules(docs).collect()}
    for i, text, *_ in corpus():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        places: dict = {}
        for k in range(len(words) - 7):
            places.setdefault(tuple(words[k:k + 8]), []).append(k)
        repeated = len({k + d for at in places.values() if len(at) > 1 for k in at for d in range(8)})
        assert (found[i].n_words, found[i].word_chars, found[i].n_repeat_words) == (len(words), len("".join(words)), repeated)
        assert found[i].base_failed == (len(words) < 20 or 100 * repeated > 30 * len(words))
        assert found[i].kept is not found[i].base_failed  # this corpus has no symbols or shouting
    assert quality_rules.apply_rules(empty).count() == 0


def test_classifier_learns_without_labels(spark, empty):
    rng = random.Random(3)
    good = [(i, prose(rng, 80), "en", "a", 0, "", "") for i in range(150)]
    bad = [(1000 + i, " ".join(w.upper() + "!!" for w in prose(rng, 80).split()), "en", "a", 0, "", "") for i in range(40)]
    odd = [(5000, None, None, None, None, "", ""), (5001, "", None, None, None, "", "")]
    found = {r.doc_id: r for r in quality_classifier.classify(spark.createDataFrame(good + bad + odd, SCHEMA)).collect()}
    assert np.mean([found[i].kept for i, *_ in good]) > 0.97
    assert not any(found[i].kept for i, *_ in bad)
    assert found[5000].score == found[5001].score == 0.5
    assert quality_classifier.classify(empty).count() == 0


def test_cosine_search_equals_full_comparison():
    rng = np.random.default_rng(2)
    dense = rng.random((300, 40)) * (rng.random((300, 40)) < 0.1)
    dense /= np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-12)
    rows, terms = np.nonzero(dense)
    index = toxicity.CosineIndex(rows, terms, dense[rows, terms], 300, 40, common=16)
    similar, _ = index.nearest(rows, terms, dense[rows, terms], 300, 7)
    assert np.allclose(similar, -np.sort(-(dense @ dense.T), axis=1)[:, :7])


def test_toxicity_on_unseen_texts(spark, empty):
    rng = random.Random(4)
    rows = []
    for i in range(400):
        words = prose(rng, 60).split()
        if i % 4 == 0:
            words[5:5] = rng.choices(["scoundrel", "nitwit", "buffoon"], k=6)
        rows.append((i, " ".join(words), "en", "a", 0, "", ""))
    frame = spark.createDataFrame(rows + [(900, None, None, None, None, "", "")], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(900, None)], "doc_id long, toxic int")
    model = toxicity.train(frame, labels)
    found = {r.doc_id: r for r in toxicity.score_texts(frame, model).collect()}
    assert np.mean([found[i].predicted == int(i % 4 == 0) for i in range(300, 400)]) > 0.95
    assert found[900].predicted == 0 and not found[900].evidence
    assert toxicity.score_texts(empty, toxicity.train(empty, labels)).count() == 0


def test_toxicity_of_rare_insults(spark):
    """Each made-up insult is in about 8 of 400 labelled texts, too few to be significant on its own."""
    rng = random.Random(10)
    insults = ["".join(rng.choices("bcdfgrstz", k=3)) + "wit" + "".join(rng.choices("aeiou", k=3)) for _ in range(100)]
    rows = []
    for i in range(500):
        words = prose(rng, 60).split()
        if i % 2:
            words[5:5] = rng.sample(insults, 4)
        rows.append((i, " ".join(words), "en", "a", 0, "", ""))
    frame = spark.createDataFrame(rows, SCHEMA)
    model = toxicity.train(frame, spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, toxic int"))
    found = {r.doc_id: r.predicted for r in toxicity.score_texts(frame, model).collect()}
    assert np.mean([found[i] == i % 2 for i in range(400, 500)]) > 0.95


def test_mixture_meets_its_targets(spark, docs, empty):
    rng = random.Random(6)
    rows = [(i, prose(rng, 30), rng.choice(["en", "en", "en", None]), rng.choice("aaab"), 0, "", "") for i in range(3000)]
    settings = mixing.MixtureSettings(targets={"source": {"a": 0.5, "b": 0.5}}, evenness=1.0)
    plan = mixing.sampling_plan(spark.createDataFrame(rows, SCHEMA), settings).toPandas()
    kept = plan[plan.kept]
    assert abs(kept[kept.source == "b"].tokens.sum() / kept.tokens.sum() - 0.5) < 0.05
    assert abs(kept.lang.isna().mean() - plan.lang.isna().mean()) < 0.05
    assert set(mixing.sampled(docs).columns) == set(docs.columns)
    assert mixing.sampling_plan(empty).count() == 0


def contradictory_cells() -> pd.DataFrame:
    """German comes almost only from one source; the other one also has many small languages."""
    rows = [("news", "de", 30e6), ("web", "de", 0.3e6), ("web", "en", 60e6)] + [("web", f"l{i}", 0.3e6) for i in range(30)]
    return pd.DataFrame([(s, l, t, n / 8) for s, l, n in rows for t in range(8)], columns=["source", "lang", "topic", "tokens"])


def test_contradictory_targets_wipe_out_no_cell():
    cells = contradictory_cells()
    weights = mixing.rake(cells, mixing.MixtureSettings())
    assert weights.min() > 0.1 and weights.max() < 10
    # A stated target holds where an evened-out one contradicts it, and only a target of 0 empties a cell.
    stated = mixing.MixtureSettings(targets={"source": {"news": 0.5, "web": 0.5}})
    weighted = mixing.rake(cells, stated) * cells.tokens
    assert abs(weighted[cells.source == "news"].sum() / weighted.sum() - 0.5) < 1e-3 and weighted.min() > 0
    none = mixing.rake(cells, mixing.MixtureSettings(targets={"lang": {"en": 0.0}}))
    assert ((none == 0) == (cells.lang == "en")).all()


def test_a_rare_cell_does_not_scale_down_the_others(spark):
    sources = [("s0", 1e9)] + [(f"s{i}", 1e8) for i in range(1, 20)]
    kept = []
    for extra in ([], [("tiny", 300.0)]):
        cells = pd.DataFrame([(s, "en", 0, n) for s, n in sources + extra], columns=["source", "lang", "topic", "tokens"])
        weights, tokens = mixing.rake(cells, mixing.MixtureSettings()), cells.tokens.to_numpy()
        chances = np.minimum(weights / mixing.scale(weights, tokens, 0.01), 1)
        kept.append((chances * tokens).sum() / tokens.sum())
    assert kept[0] > 0.7 and abs(kept[0] - kept[1]) < 1e-3 and chances[-1] == 1
    rows = [(i, "some plain words", "en", "rare" if i == 0 else "ab"[i % 2], 0, "", "") for i in range(2001)]
    plan = {r.source: r for r in mixing.cell_plan(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert plan["rare"].probability == 1 and plan["rare"].shortfall > 0.5
    assert plan["a"].probability > 0.95 and plan["a"].tokens == 3000


@pytest.mark.parametrize("targets", [{}, {"source": {"a": 0.5, None: 0.1}}])
def test_many_cells_are_mixed_like_few(spark, targets):
    rng = random.Random(8)
    rows = [(i, prose(rng, 20), rng.choice(["en", "en", None]), rng.choice(["a", "a", "b", None]), 0, "", "") for i in range(300)]
    frame = spark.createDataFrame(rows, SCHEMA)
    few, many = (mixing.sampling_plan(frame, mixing.MixtureSettings(targets=targets, max_cells=n, tolerance=1e-3)).toPandas()
                 .sort_values("doc_id") for n in (1000, 5))
    assert len(many) == 300 and np.allclose(few.probability, many.probability, atol=2e-3)


def test_shard_table_is_even_and_stable(docs, empty):
    names = [f"s{i}" for i in range(10)]
    table = sharding.fill_table(names, 1009)
    assert set(np.bincount(table)) <= {100, 101}
    fewer = sharding.fill_table(names[:9], 1009)
    assert np.mean(table[table < 9] != fewer[table < 9]) < 0.15
    placed = sharding.with_shard(docs)
    assert placed.count() == docs.count() and placed.columns == [*docs.columns[:-1], "shard"]
    assert sharding.with_shard(empty).count() == 0


def test_near_duplicate_stage_keeps_one_row_per_id(spark):
    rng = random.Random(9)
    one, two, three, four = (prose(rng, 60) for _ in range(4))
    rows = [(1, one)] * 3 + [(2, two), (3, two), (3, two), (4, None), (4, None), (5, four), (5, prose(rng, 60))]
    rows += [(None, three)] * 40 + [(None, None)] * 2 + [(None, "")] * 2
    frame = spark.createDataFrame([(i, t, "en", "a", 0, "x", "y") for i, t in rows], SCHEMA).repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, frame, "")
    assert kept.columns == frame.columns
    found = kept.collect()
    assert sorted(r.doc_id for r in found if r.doc_id is not None) == [1, 2, 4, 5]
    assert sorted(str(r.text) for r in found if r.doc_id is None) == sorted([three, "None", ""])


def test_pipeline_stages_accept_odd_and_empty_tables(spark, docs, empty, tmp_path):
    spark.createDataFrame([(1, "a b c d e f g h")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == [*docs.columns[:-1], "shard"]
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0
