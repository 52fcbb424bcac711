"""Fill-in-the-middle examples against a plain reading of the rules; all texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from martkit.llm import fill_in_middle as fim

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * k:8 * k + 8], 16) for k in range(4))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    texts = ["".join(rng.choices(["a", "é", "語", "😀", " ", "\n", "\t", "\x0b", " ", "<", "P>"], k=rng.randint(0, 700)))
             for _ in range(300)]
    texts += [None, "", " ", " \n", "x", " x", "x ", "a<M>b", "<P", "word " * 30000, "語" * 5000, " " * 400 + "x"] * 4
    return [*enumerate(texts), (None, "no id"), (5, texts[5])]


def test_examples_equal_the_rules_and_can_be_read_back(spark, rows):
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, form string, n int")
    found = fim.fill_in_middle(frame)
    found = found.withColumn("back", fim.restored(found.formatted, found.form)).collect()
    key = lambda r: (str(r[0]), str(r[-2:]))  # noise-free order of repeated and missing ids
    want = sorted(((i, *expected(i, t), t or "") for i, t in rows), key=key)
    assert sorted(map(tuple, found), key=key) == want
    assert {"plain", "psm", "spm"} == {r.form for r in found}
    assert fim.fill_in_middle(frame.limit(0)).count() == 0


@pytest.mark.parametrize("size", [1, 127, 128, 129, 1000, 5000])
def test_block_counts_find_every_mark(size):
    marks = np.random.default_rng(size).random((2, size)) < 0.1
    marks[:, -1] = True
    counts = fim.BlockCounts(marks)
    at = np.arange(size + 1)
    assert (counts.before(at) == np.concatenate((np.zeros((1, 2)), np.cumsum(marks, 1).T))).all()
    for kind in (0, 1):
        places = np.flatnonzero(marks[kind]) + 1
        assert (counts.position(kind, np.arange(1, len(places) + 1)) == places).all()
