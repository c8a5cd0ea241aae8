"""Hard negatives against all inner products."""

import numpy as np
import pytest

from tradelake.llm import hard_negatives

SCHEMA = "vec_id long, vector array<float>, label int, rank string"
ANCHORS = "vec_id % 100 = 0"


def _expected(rows):
    """Rows of all anchors by comparing each with every row."""
    kept = {}
    for vec, embedding, label, _ in rows:
        if label is not None and embedding is not None and None not in embedding and np.isfinite(embedding).all():
            kept[vec] = (label, np.floor(256 * np.array(embedding, np.float32).astype(float)))
    found = set()
    for anchor in (x for x in kept if x % 100 == 0):
        label, vector = kept[anchor]
        scores = sorted((-int(v @ vector), k) for k, (_, v) in kept.items() if k != anchor)
        positives = [(-s, k) for s, k in scores if kept[k][0] == label][:5]
        for score, positive in positives:
            fits = [(-s, k) for s, k in scores if kept[k][0] != label and 30 * score <= -100 * s <= 90 * score]
            found |= {(anchor, positive, n + 1, k, score, s) for n, (s, k) in enumerate(fits[:10])}
    return found


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors with many ties, copies of one vector, and odd ones."""
    pick = np.random.default_rng(8)
    vectors = np.round(pick.normal(size=(3_000, 6)), 1)
    vectors[500:900] = vectors[500]
    rows = [(k, [float(np.float32(x)) for x in v], int(pick.integers(0, 3)), "") for k, v in enumerate(vectors)]
    nan, inf = float("nan"), float("inf")
    odd = [([1.0] * 6, None), (None, 1), ([nan] + [1.0] * 5, 1), ([1.0, None] + [1.0] * 4, 1), ([-inf] * 6, 1), ([0.0] * 6, 1), ([5.0] * 6, 9)]
    return rows + [(3_000 + 100 * k, v, label, "") for k, (v, label) in enumerate(odd)]


@pytest.mark.parametrize("block", [hard_negatives.BLOCK_ANCHORS, 9])
def test_negatives_equal_brute_force(spark, monkeypatch, rows, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), ANCHORS).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == _expected(rows)


def test_no_vectors(spark):
    for rows in ([], [(100, None, None, "")]):
        assert hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), ANCHORS).count() == 0


def test_boxes_bound_all_scores():
    pick = np.random.default_rng(1)
    vectors = pick.integers(-50, 50, size=(1_000, 5)).astype(np.float32)
    order = hard_negatives.tiled(vectors, np.arange(1_000), np.arange(5))
    assert sorted(order) == list(range(1_000))
    tree = hard_negatives.Tree(order.tobytes(), vectors[order].tobytes())
    anchors = pick.integers(-50, 50, size=(20, 5)).astype(float)
    scores = anchors @ tree.vectors.T
    (low, high), _ = tree.bounds(anchors)
    leaf = np.arange(1_000) // hard_negatives.LEAF_ROWS
    assert (low[:, leaf] <= scores).all() and (scores <= high[:, leaf]).all()
