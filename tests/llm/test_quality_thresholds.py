"""Thresholds of the quality rules follow what is usual in a group. All texts are made up."""

from __future__ import annotations

import random

from martkit.llm import quality_rules
from tests.llm.test_corpus import SCHEMA, prose


def test_groups_with_different_habits_get_different_thresholds(spark):
    rng = random.Random(7)

    def text(marks):
        """Fifty words, with ``marks`` symbols on average for every ten."""
        return " ".join(w + "#" * (rng.random() < marks / 10) for w in prose(rng, 50).split())
    rows, junk = [], set()
    for source, usual, odd in (("prose", 0.0, 6.0), ("code", 6.0, None)):
        for i in range(400):
            i += 1000 * (source == "code")
            if odd and i % 20 == 0:
                junk.add(i)
            rows.append((i, text(odd if i in junk else usual), "en", source, 0, "", ""))
    rows += [(5000 + i, " ".join(w + "#####" for w in prose(rng, 50).split()), "en", "code", 0, "", "") for i in range(20)]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: r for r in quality_rules.apply_rules(frame).collect()}
    # The same share of symbols is usual in one source and stands apart in the other.
    assert {i for i, r in found.items() if "symbols_per_word" in r.failed_rules and i < 5000} == junk
    stats = quality_rules.text_stats(frame, ("doc_id", "lang", "source"))
    limits = {r.source: r for r in quality_rules.thresholds(stats).collect()}
    assert limits["code"].max_symbols_per_word > limits["prose"].max_symbols_per_word + 0.5
    assert limits["code"].max_exclaims_per_word is None  # nothing stands apart
