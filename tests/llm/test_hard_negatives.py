"""Hard negatives against all pairs."""

import math
import random

from pyspark.sql import functions as F

from dossier.llm import hard_negatives as mining

SCHEMA = "vec_id long, label long, embedding array<double>, anchor_id string"


def all_pairs(rows, is_anchor, positives=5, negatives=3):
    usable = [
        (i, label, [math.floor(256 * x) for x in vector]) for i, label, vector, _ in rows
        if i is not None and label is not None and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    found = []
    for anchor, label, vector in usable:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, o) for i, o, v in usable if i != anchor)
        for positive, near, _ in [s for s in scored if s[2] == label][:positives]:
            inside = [s for s in scored if s[2] != label and 50 * -positive <= 100 * -s[0] <= 95 * -positive]
            found += [(anchor, near, rank, i, -positive, -s) for rank, (s, i, _) in enumerate(inside[:negatives], 1)]
    return sorted(found)


def made_up_rows(clusters):
    """Vectors near a few centres, with ties, one frequent vector and unusable rows."""
    rng = random.Random(6)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(clusters)]
    rows = []
    for i in range(400):
        centre = rng.choice(centres)
        rows.append((i, rng.randrange(3), [round(x + rng.gauss(0, 0.3), 1) for x in centre], "x"))
    rows += [(1000 + i, i % 3, [1.0] * 6, "x") for i in range(120)]
    rows += [(None, 1, [1.0] * 6, "x"), (2000, None, [1.0] * 6, "x"), (2010, 1, None, "x")]
    return rows + [(2020, 1, [1.0, None] * 3, "x"), (2030, 1, [float("nan")] * 6, "x"), (2040, 1, [0.0] * 6, "x")]


def test_results_are_those_of_all_pairs(spark):
    for clusters in (1, 12):
        rows = made_up_rows(clusters)
        vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
        found = mining.hard_negatives(vectors, F.col("vec_id") % 10 == 0, split_points=4, sample_rows=100, anchors_at_once=17)
        assert sorted(map(tuple, found.collect())) == all_pairs(rows, lambda i: i % 10 == 0)


def test_far_leaves_are_left_out():
    import numpy as np

    rng = np.random.default_rng(7)
    rows = (rng.normal(0, 3, (2000, 8)) + rng.integers(0, 4, (2000, 1)) * 200).round()
    tree = mining.Tree.over(rows[:300], 4)
    leaves = tree.route(rows)
    for leaf in np.unique(leaves):
        part = rows[leaves == leaf]
        away = [mining.distances(part, tree.points[node]) for node, _ in tree.path(leaf)]
        own = np.sqrt((part**2).sum(axis=1))
        tree.widen(leaf, [a.min(axis=0) for a in away], [a.max(axis=0) for a in away], own.min(), own.max())
    anchors = mining.Anchors(np.arange(20), np.zeros(20), rows[:20].astype(np.int64), tree)
    scores = rows[:20] @ rows.T
    high = scores.max(axis=1)[:, None]
    low, kept = high * 0.98, 0
    for leaf in np.unique(leaves):
        possible = tree.may_hold(leaf, anchors, low, high)[:, 0]
        holds = ((scores >= low) & (scores <= high))[:, leaves == leaf].any(axis=1)
        assert not (holds & ~possible).any()
        kept += possible.sum()
    assert kept < 0.5 * 20 * len(np.unique(leaves))


def test_odd_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mining.hard_negatives(none, F.col("vec_id") == 0).count() == 0
    alone = spark.createDataFrame([(0, 1, [1.0, 0.5], "x"), (0, 2, [1.0], "x")], SCHEMA)
    assert mining.hard_negatives(alone, F.col("vec_id") == 0).count() == 0
