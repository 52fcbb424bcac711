"""The block-max index finds exactly the documents that a full comparison finds, and skips most blocks."""

from __future__ import annotations

import numpy as np
import pytest

from martkit.llm.toxicity import CosineIndex


def unit_rows(rng, n: int, terms: int, share: float) -> np.ndarray:
    dense = rng.random((n, terms)) * (rng.random((n, terms)) < share)
    return dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-12)


def search(dense: np.ndarray, texts: np.ndarray, k: int, common: int, leave_out=None):
    index = CosineIndex(*np.nonzero(dense), dense[np.nonzero(dense)], len(dense), dense.shape[1], common)
    return index.nearest(*np.nonzero(texts), texts[np.nonzero(texts)], len(texts), k, leave_out)


@pytest.mark.parametrize("n", [1, 7, 8, 9, 403])
@pytest.mark.parametrize("common", [0, 5, 60])
def test_equals_full_comparison(n, common):
    rng = np.random.default_rng(n)
    dense, texts = unit_rows(rng, n, 60, 0.1), unit_rows(rng, 300, 60, 0.1)
    similar, found = search(dense, texts, 5, common)
    k = min(n, 5)
    want = -np.sort(-(texts @ dense.T), axis=1)[:, :k]
    assert np.allclose(similar[:, :k], want, atol=1e-6) and not similar[:, k:].any()
    hit = found[:, :k] >= 0
    assert (hit == (want > 0)).all()
    at = np.take_along_axis(texts @ dense.T, np.maximum(found[:, :k], 0), 1)
    assert np.allclose(at[hit], want[hit], atol=1e-6)


def test_ties_and_the_text_itself():
    dense = np.repeat(np.eye(4), 30, axis=0)
    similar, found = search(dense, dense, 3, 4, np.arange(120))
    assert (similar == 1).all()
    # The three smallest numbers among the equal ones, without the text's own.
    assert found[0].tolist() == [1, 2, 3] and found[1].tolist() == [0, 2, 3] and found[119].tolist() == [90, 91, 92]


def test_most_blocks_are_skipped(monkeypatch):
    rng = np.random.default_rng(3)
    # Forty subjects of ten terms each.
    dense = np.zeros((4000, 400))
    for i in range(4000):
        dense[i, i % 40 * 10 + rng.choice(10, 5, replace=False)] = rng.random(5) + 0.1
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    compared = []
    plain = CosineIndex._search

    def counted(self, columns, weights, rare, bounds, k, leave_out):
        result = plain(self, columns, weights, rare, bounds, k, leave_out)
        compared.append((bounds >= result[0][-1]).mean())
        return result

    monkeypatch.setattr(CosineIndex, "_search", counted)
    similar, _ = search(dense, dense[:200], 8, 400)
    assert np.allclose(similar, -np.sort(-(dense[:200] @ dense.T), axis=1)[:, :8], atol=1e-6)
    assert np.mean(compared) < 0.1
