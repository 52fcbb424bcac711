"""Source divergence and its vocabulary against plain counting, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from martkit.llm.source_divergence import DivergenceSettings, source_divergence
from martkit.llm.transducer import Transducer

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def counted(rows, min_documents=3, top=200):
    """The two rankings, by whole-number arithmetic over dense counts."""
    documents, groups = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        documents[lang or ""].update(set(terms))
        groups[lang or "", source or ""].update(terms)
    out = []
    for (lang, source), counts in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= min_documents]
        everyone = sum((c for (other, _), c in groups.items() if other == lang), Counter())

        def shares(c, kept=kept):
            size = sum(c[k] for k in kept) + len(kept)
            return {k: 1 + 1_000_000_000 * (c[k] + 1) // size for k in kept}
        p, q = shares(counts), shares(everyone)
        others = {other: shares(c) for (also, other), c in groups.items() if also == lang and other != source}
        pairs = [(-sum((p[t] - o[t]) ** 2 // o[t] for t in kept), other.encode()) for other, o in others.items()]
        terms = [(-((p[t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if counts[t] and p[t] > q[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            out += [(lang, source, part, item.decode(), -value, n + 1) for n, (value, item) in enumerate(found)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    words = ["".join(rng.choices(["a", "B", "é", "ß", "語", "z", "İ"], k=rng.randint(1, 4))) for _ in range(60)] + ["ab" * 300, "samestart", "samestartle"]
    texts = [(rng.choice([" ", ", ", "1", "\n"]).join(rng.choices(words, k=rng.randint(1, 40))), rng.choice(["en", "en", "en", "de", None]),
              rng.choice(["web", "web", "news", "forum", "", None])) for _ in range(150)]
    return texts + [(None, "en", "silent"), ("", "xx", "a"), ("1 2", "xx", "b"), ("once", "yy", "a")] + texts[:3]


@pytest.mark.parametrize("settings", [
    DivergenceSettings(),
    DivergenceSettings(top_terms=5, block_bytes=20, part_bytes=3000, sources=2, terms=7),
])
def test_rankings_equal_plain_counting(spark, rows, settings):
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, source string, item string, p int").repartition(3)
    found = source_divergence(frame, settings)
    assert found.dtypes == [("lang", "string"), ("source", "string"), ("part", "string"), ("item", "string"), ("value", "bigint"), ("rank", "int")]
    assert sorted(map(tuple, found.collect())) == counted(rows, top=settings.top_terms)


def test_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_transducer_orders_terms_and_shares_endings():
    rng = random.Random(2)
    terms = sorted({"".join(rng.choices("abcé", k=rng.randint(1, 7))).encode() for _ in range(3000)})
    some, others = terms[::2], terms[1::2]
    automaton = Transducer.from_bytes(Transducer.build(some).to_bytes())
    for asked, expected in ((some, np.arange(len(some))), (others, -1), ([b"", b"zz", b"abcabcabcabc"], -1)):
        lengths = np.array([len(t) for t in asked])
        data = np.frombuffer(b"".join(asked), np.uint8)
        assert (automaton.ordinals(data, np.cumsum(lengths) - lengths, lengths) == expected).all()
    endings = Transducer.build(sorted(a + b"ation" for a in (b"n", b"r", b"st")))
    assert len(endings.final) == 8  # the start, one state after "s", and the six of the shared ending
