"""Mined negatives against a comparison of all rows."""

import math

import numpy as np
import pytest

from boardlens.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def mined_by_all_pairs(rows):
    usable = {}
    for i, vector, label, _ in rows:
        if i is not None and label is not None and vector and all(x is not None and math.isfinite(x) for x in vector):
            row = (str(label), np.floor(256 * np.array(vector, np.float32).astype(float)).astype(int).tolist())
            usable[i] = min(usable.get(i, row), row)
    out = set()
    for i, (label, vector) in usable.items():
        if i % 100 == 0:
            scores = sorted((-int(np.dot(v, vector)), j, other) for j, (other, v) in usable.items()
                            if j != i and len(v) == len(vector))
            for s, positive, _ in [x for x in scores if x[2] == label][:5]:
                window = [(t, j) for t, j, other in scores if other != label and 30 * -s <= 100 * -t <= 90 * -s][:10]
                out |= {(i, positive, rank, j, -s, -t) for rank, (t, j) in enumerate(window, start=1)}
    return out


@pytest.mark.parametrize("small", [False, True])
def test_negatives_match_all_pairs(spark, monkeypatch, small):
    if small:  # leaves and anchors of several parts, a sample that misses most rows
        monkeypatch.setattr(hard_negatives, "GROUP_ROWS", 7)
        monkeypatch.setattr(hard_negatives, "SAMPLE_ROWS", 40)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((6, 8))
    rows = [(i, (centres[i % 6] + rng.standard_normal(8) / 2).tolist(), int(i % 6 if i % 7 else rng.integers(6)), "old")
            for i in range(700)]
    rows[10:22] = [(10, None, 1, ""), (11, [math.nan] * 8, 1, ""), (12, [None] * 8, 1, ""), (13, rows[0][1], None, ""),
                   (None, rows[0][1], 2, ""), (15, [], 1, ""), (16, rows[0][1], 3, ""), (17, rows[0][1], 3, ""),
                   (300, rows[3][1], 5, ""), (18, [1.0, 2.0], 1, ""), (1900, [1.0, 1.0], 1, ""), (19, [0.5, 1.0], 2, "")]
    rows += [(1000 + i, rows[100][1], 4, "") for i in range(60)]  # copies of an anchor
    df = spark.createDataFrame(rows, SCHEMA)
    got = hard_negatives.mine_hard_negatives(df, df.where("vec_id % 100 = 0")).collect()
    want = mined_by_all_pairs(rows)
    assert len(got) == len(want) > 200 and {tuple(r) for r in got} == want


def test_nothing_to_mine(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_hard_negatives(none, none).count() == 0


def test_stored_ranges_leave_out_far_leaves():
    rng = np.random.default_rng(1)
    vectors = np.concatenate([rng.standard_normal((50, 4)) + at for at in (np.eye(4) * 200)])
    tree = hard_negatives.SplitTree(vectors, np.zeros(200), np.arange(200))
    leaf, found = tree.place(vectors)
    pd = hard_negatives.pd
    norms = pd.DataFrame({"leaf": leaf, "norm": np.linalg.norm(vectors, axis=1)}).groupby("leaf")["norm"].agg(
        low="min", high="max").reset_index()
    tree.learn(pd.DataFrame(found, columns=["node", "point", "child", "low", "high"]), norms)
    scores = vectors @ vectors[0]
    kept = set(tree.leaves(vectors[0], 39000, 1e300))
    assert set(leaf[scores >= 39000]) <= kept and len(kept) < len(set(leaf)) / 2
