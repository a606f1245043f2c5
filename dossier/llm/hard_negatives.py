"""Hard negatives by an exact search in a multiway tree over the vectors.

Every row belongs to the nearest of a few split points, and there to the
nearest of a second set of them.  Each split point keeps the range of its
distances to the rows of every sibling.  A search for scores between two bounds
looks for rows in a ring around the anchor; by the triangle inequality the ring
has a range of distances to each split point too, and siblings whose ranges do
not meet it are left out.  All rows of the remaining leaves are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dossier.llm.common import per_batch, staged
from dossier.llm.topk import matrix
from dossier.session import new_run_dir

SLACK = 1e-6  # relative; distances are rounded, scores are not
ROWS_AT_ONCE = 1024


def distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (rows**2).sum(axis=1)[:, None] + (points**2).sum(axis=1) - 2 * (rows @ points.T)
    return np.sqrt(squares.clip(min=0))


@dataclass
class Tree:
    """``points[0]`` splits all rows; ``points[1 + i]`` splits those nearest to its i-th point.

    ``near`` and ``far`` hold, by node, split point and sibling, the range of
    distances; ``short`` and ``long`` hold, by node and sibling, the range of
    the rows' own lengths.
    """

    points: np.ndarray
    near: np.ndarray
    far: np.ndarray
    short: np.ndarray
    long: np.ndarray

    @classmethod
    def over(cls, sample: np.ndarray, width: int) -> Tree:
        top = far_apart(sample, width)
        nearest = distances(sample, top).argmin(axis=1)
        below = [far_apart(sample[nearest == i], width) if (nearest == i).any() else top for i in range(width)]
        ranges = (1 + width, width, width)
        return cls(
            np.stack([top, *below]), np.full(ranges, np.inf), np.full(ranges, -np.inf),
            np.full(ranges[:2], np.inf), np.full(ranges[:2], -np.inf),
        )

    def route(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row."""
        branch = distances(rows, self.points[0]).argmin(axis=1)
        leaf = np.zeros(len(rows), np.int64)
        for i in np.unique(branch):
            inside = branch == i
            leaf[inside] = i * len(self.points[0]) + distances(rows[inside], self.points[1 + i]).argmin(axis=1)
        return leaf

    def path(self, leaf: int) -> list[tuple[int, int]]:
        """Node and sibling of each step from the root to a leaf."""
        branch, last = divmod(leaf, len(self.points[0]))
        return [(0, branch), (1 + branch, last)]

    def widen(self, leaf: int, near: np.ndarray, far: np.ndarray, short: float, long: float) -> None:
        """Take the distances of some rows of a leaf, by step and split point, into the ranges."""
        for step, (node, sibling) in enumerate(self.path(leaf)):
            self.near[node, :, sibling] = np.minimum(self.near[node, :, sibling], near[step])
            self.far[node, :, sibling] = np.maximum(self.far[node, :, sibling], far[step])
            self.short[node, sibling] = min(self.short[node, sibling], short)
            self.long[node, sibling] = max(self.long[node, sibling], long)

    def may_hold(self, leaf: int, anchors: Anchors, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether the leaf may hold a row that scores from ``low`` to ``high``, for each anchor and window."""
        possible = low <= high
        own = anchors.lengths[:, None] ** 2
        for node, sibling in self.path(leaf):
            outer = np.sqrt((own + self.long[node, sibling] ** 2 - 2 * low).clip(min=0))
            inner = np.sqrt((own + self.short[node, sibling] ** 2 - 2 * high).clip(min=0))
            for point in range(len(self.points[0])):
                away = anchors.to_points[:, node, point, None]
                slack = SLACK * (1 + away + self.far[node, point, sibling])
                possible &= away + outer >= self.near[node, point, sibling] - slack
                possible &= np.maximum(away - outer, inner - away) <= self.far[node, point, sibling] + slack
        return possible


def far_apart(sample: np.ndarray, count: int) -> np.ndarray:
    """``count`` rows, each as far as possible from those before it; rows repeat if there are fewer."""
    chosen = [0]
    away = distances(sample, sample[:1])[:, 0]
    for _ in range(count - 1):
        chosen.append(int(away.argmax()))
        away = np.minimum(away, distances(sample, sample[chosen[-1:]])[:, 0])
    return sample[chosen]


@dataclass
class Anchors:
    """Anchors with their score windows: ``low`` and ``high`` by anchor and window."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    lengths: np.ndarray
    to_points: np.ndarray  # by anchor, node and split point

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, tree: Tree):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.low, self.high = np.full((len(ids), 1), -np.inf), np.full((len(ids), 1), np.inf)
        rows = vectors.astype(float)
        self.lengths = np.sqrt((rows**2).sum(axis=1))
        self.to_points = np.stack([distances(rows, points) for points in tree.points], axis=1)


def scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, in the fastest type that does not round them."""
    most = float(np.abs(anchors).max(initial=0)) * float(np.abs(rows).max(initial=0)) * max(1, rows.shape[1])
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
    return anchors.astype(kind) @ rows.astype(kind).T


def leaf_chunks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Leaf, ids, labels and vectors of rows that follow one another in the same leaf."""
    for batch in batches:
        leaf = batch["leaf"].to_numpy()
        cuts = np.union1d(np.flatnonzero(np.diff(leaf)) + 1, np.arange(0, len(leaf), ROWS_AT_ONCE))
        for start, end in zip(cuts.tolist(), [*cuts[1:].tolist(), len(leaf)]):
            part = batch.slice(start, end - start)
            yield int(leaf[start]), part["id"].to_numpy(), part["label"].to_numpy(), matrix(part["vector"], width)


def best_in_windows(
    batches: Iterator[pa.RecordBatch], tree: Tree, anchors: Anchors, same_label: bool, keep: int
) -> np.ndarray:
    """(anchor, window, row id, score) of the best ``keep`` rows of a task for each window.

    Once a window has ``keep`` rows, its lower bound rises to the last of them.
    """
    low, windows = anchors.low.copy(), anchors.low.shape[1]
    best = np.zeros((0, 4), np.int64)
    for leaf, ids, labels, rows in leaf_chunks(batches, anchors.vectors.shape[1]):
        possible = tree.may_hold(leaf, anchors, low, anchors.high)
        asked = np.flatnonzero(possible.any(axis=1))
        if not len(asked):
            continue
        found = scores(anchors.vectors[asked], rows)
        allowed = ((anchors.labels[asked, None] == labels) == same_label) & (anchors.ids[asked, None] != ids)
        new = [best]
        for window in range(windows):
            inside = allowed & (found >= low[asked, window, None]) & (found <= anchors.high[asked, window, None])
            anchor, row = np.nonzero(inside)
            new.append(np.stack([
                asked[anchor], np.full(len(anchor), window), ids[row], found[anchor, row].astype(np.int64)
            ], axis=1))
        best = np.concatenate(new)
        best = best[np.lexsort((best[:, 2], -best[:, 3], best[:, 1], best[:, 0]))]
        window_of = best[:, 0] * windows + best[:, 1]
        place = np.arange(len(best)) - np.searchsorted(window_of, window_of)
        last = best[place == keep - 1]
        low[last[:, 0], last[:, 1]] = last[:, 3]
        best = best[place < keep]
    return best


def hard_negatives(
    vectors: DataFrame,
    anchor: Column,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    sample_rows: int = 4096,
    split_points: int = 16,
    anchors_at_once: int = 4096,
) -> DataFrame:
    """For each anchor and each of its nearest positives, the nearest rows of other labels that score clearly less.

    A component x counts as floor(``scale`` * x), and a score is the inner
    product of these whole numbers, so results are exact.  Higher scores come
    first, ties by smaller id.  An anchor's positives are its first
    ``positives`` other rows with its label; a negative's score must lie within
    ``percent`` of the positive's.  Rows for which ``anchor`` holds are the anchors.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Split points come from ``sample_rows`` rows; every row is indexed and all
    results are exact whatever these are.  Anchors are sent to the tasks in blocks
    of ``anchors_at_once``.

    Rows with a null id, label, vector or component, or one that is not finite,
    take no part.  Shorter vectors count as filled with zeros.  A row with the
    anchor's own id is never its result; a repeated anchor id is searched once,
    by its smallest vector.  Other repeated rows are rows of their own.  An
    anchor without positives or without negatives in range gives no rows, and
    so does an empty table.  Other columns are not read.
    """
    spark = vectors.sparkSession
    finite = F.forall(vector_col, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.when(finite, F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))).alias("vector"),
        F.coalesce(anchor, F.lit(False)).alias("anchor"),
    ).dropna()

    sample = rows.select("vector").orderBy(F.xxhash64("id"), "vector").limit(sample_rows).collect()
    width = max(1, rows.agg(F.max(F.size("vector"))).first()[0] or 0)
    drawn = matrix(pa.array([row.vector for row in sample] or [[]], pa.list_(pa.int64())), width).astype(float)
    tree = Tree.over(drawn, split_points)
    indexed = _indexed(rows, tree, width)

    path = new_run_dir(spark, "negatives")
    schema = "anchor_id long, positive int, positive_id long, positive_score long, id long, score long"
    spark.createDataFrame([], schema).write.parquet(path)
    asked = indexed.filter("anchor").groupBy("id").agg(F.min(F.struct("vector", "label")).alias("first"))
    block: list = []
    for row in asked.select("id", "first.*").toLocalIterator():
        block.append(row)
        if len(block) == anchors_at_once:
            _mine(indexed, tree, block, width, positives, negatives, percent, schema).write.mode("append").parquet(path)
            block = []
    if block:
        _mine(indexed, tree, block, width, positives, negatives, percent, schema).write.mode("append").parquet(path)

    found = spark.read.schema(schema).parquet(path)
    order = Window.partitionBy("anchor_id", "positive").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )


def _indexed(rows: DataFrame, tree: Tree, width: int) -> DataFrame:
    """``rows`` with their ``leaf``, stored leaf by leaf; fills the ranges of ``tree``.

    A leaf may lie in several partitions, so one with many rows is no burden.
    """
    sent = rows.sparkSession.sparkContext.broadcast(tree)

    def route(batch: pa.RecordBatch) -> pa.RecordBatch:
        leaf = sent.value.route(matrix(batch["vector"], width).astype(float))
        return batch.append_column("leaf", pa.array(leaf))

    routed = per_batch(rows, route, "id long, label long, vector array<long>, anchor boolean, leaf long")
    indexed = staged(routed.repartitionByRange("leaf", "id").sortWithinPartitions("leaf", "id"), "leaves")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges: dict[int, list[np.ndarray]] = {}
        for leaf, _, _, part in leaf_chunks(batches, width):
            part = part.astype(float)
            away = [distances(part, sent.value.points[node]) for node, _ in sent.value.path(leaf)]
            measured = np.concatenate([*away, np.sqrt((part**2).sum(axis=1))[:, None]], axis=1)
            near, far = ranges.get(leaf, (np.inf, -np.inf))
            ranges[leaf] = [np.minimum(near, measured.min(axis=0)), np.maximum(far, measured.max(axis=0))]
        columns = [list(ranges), [list(r[0]) for r in ranges.values()], [list(r[1]) for r in ranges.values()]]
        kinds = [pa.int64(), pa.list_(pa.float64()), pa.list_(pa.float64())]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["leaf", "near", "far"])

    # A task returns one row for each leaf it holds.
    measured = indexed.mapInArrow(measure, "leaf long, near array<double>, far array<double>")
    for row in measured.toLocalIterator():
        near, far = np.array(row.near), np.array(row.far)
        tree.widen(row.leaf, near[:-1].reshape(2, -1), far[:-1].reshape(2, -1), near[-1], far[-1])
    return indexed


def _mine(
    indexed: DataFrame, tree: Tree, block: list, width: int, positives: int, negatives: int, percent: tuple[int, int],
    schema: str,
) -> DataFrame:
    """The best negatives of each task for a block of anchors, after finding the anchors' positives."""
    context = indexed.sparkSession.sparkContext
    block = sorted(block)
    anchors = Anchors(
        np.array([row.id for row in block], np.int64), np.array([row.label for row in block], np.int64),
        matrix(pa.array([row.vector for row in block], pa.list_(pa.int64())), width), tree,
    )

    def search(same_label: bool, keep: int) -> DataFrame:
        sent = context.broadcast((tree, anchors))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = best_in_windows(batches, *sent.value, same_label, keep)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in best.T], ["anchor", "window", "id", "score"])

        return indexed.mapInArrow(run, "anchor long, window long, id long, score long")

    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    nearest = search(True, positives).withColumn("place", F.row_number().over(order) - 1).filter(F.col("place") < positives)
    anchors.low, anchors.high = np.full((2, len(block), positives), np.inf) * np.array([1, -1])[:, None, None]
    found = []
    for row in nearest.collect():
        anchors.low[row.anchor, row.place] = -(-percent[0] * row.score // 100)
        anchors.high[row.anchor, row.place] = percent[1] * row.score // 100
        found.append((row.anchor, row.place, int(anchors.ids[row.anchor]), row.id, row.score))
    pairs = indexed.sparkSession.createDataFrame(
        found, "anchor long, window long, anchor_id long, positive_id long, positive_score long"
    )
    # At most ``positives`` rows for each anchor of the block.
    return search(False, negatives).join(F.broadcast(pairs), ["anchor", "window"]).select(
        "anchor_id", F.col("window").cast("int").alias("positive"), "positive_id", "positive_score", "id", "score"
    )
