"""Exact nearest vectors by inner product, with a three-phase uniform threshold."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dossier.session import new_run_dir, ship_package

ROWS_AT_ONCE = 1024


@dataclass
class Queries:
    ids: np.ndarray  # sorted
    vectors: np.ndarray
    cutoff: np.ndarray  # no result of a query scores less


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Rows of exactly ``width`` components; shorter vectors are filled with zeros, longer ones cut."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return vectors.flatten().to_numpy().reshape(-1, width)
    rows = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(rows, vectors.to_pylist()):
        row[:len(vector)] = vector[:width]
    return rows


def partial_scores(queries: Queries, rows: np.ndarray, lists: int) -> np.ndarray:
    """(list, query, row) inner products over each of ``lists`` ranges of components, without rounding."""
    size = float(np.abs(queries.vectors).max(initial=0)) * float(np.abs(rows).max(initial=0)) * max(1, rows.shape[1])
    kind = np.float32 if size < 2**24 else np.float64 if size < 2**53 else np.int64
    left, right = queries.vectors.astype(kind), rows.astype(kind)
    parts = np.array_split(np.arange(rows.shape[1]), lists)
    return np.stack([left[:, part] @ right[:, part].T for part in parts])


def own_pairs(queries: Queries, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(query, row) positions where a row is the query itself."""
    at = np.searchsorted(queries.ids, ids).clip(max=len(queries.ids) - 1)
    rows = np.flatnonzero(queries.ids[at] == ids)
    return at[rows], rows


def chunks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            yield part.column(0).to_numpy(), matrix(part.column(1), width)


def best_totals(batches: Iterator[pa.RecordBatch], queries: Queries, k: int, lists: int) -> np.ndarray:
    """Phase one in a task: gather the best ``k`` rows of every list; the best ``k`` of their full scores."""
    best = np.full((len(queries.ids), k), -np.inf)
    for ids, rows in chunks(batches, queries.vectors.shape[1]):
        scores = partial_scores(queries, rows, lists)
        totals = scores.sum(axis=0, dtype=np.float64)
        totals[own_pairs(queries, ids)] = -np.inf
        if len(ids) > k:
            gathered = np.zeros(totals.shape, bool)
            for part in scores:
                np.put_along_axis(gathered, np.argpartition(part, -k, axis=1)[:, -k:], True, axis=1)
            totals[~gathered] = -np.inf
        best = np.partition(np.concatenate([best, totals], axis=1), -k, axis=1)[:, -k:]
    return best


def sufficient(batches: Iterator[pa.RecordBatch], queries: Queries, k: int, lists: int) -> np.ndarray:
    """Phases two and three in a task: (query, row id, score) of its best ``k`` rows for each query.

    A row can only reach the cutoff if some list gives it an equal share of
    it.  Rows with such an entry are resolved: their other lists are added.
    """
    found = np.zeros((0, 3), np.int64)
    for ids, rows in chunks(batches, queries.vectors.shape[1]):
        scores = partial_scores(queries, rows, lists)
        enough = scores.max(axis=0) >= (queries.cutoff / lists)[:, None]
        enough[own_pairs(queries, ids)] = False
        query, row = np.nonzero(enough)
        totals = scores[:, query, row].sum(axis=0, dtype=np.int64 if scores.dtype == np.int64 else np.float64)
        kept = totals >= queries.cutoff[query]
        new = np.stack([query[kept], ids[row[kept]], totals[kept].astype(np.int64)], axis=1)
        found = np.concatenate([found, new])
        found = found[np.lexsort((found[:, 1], -found[:, 2], found[:, 0]))]
        starts = np.searchsorted(found[:, 0], found[:, 0])
        found = found[np.arange(len(found)) - starts < k]
    return found


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    lists: int = 4,
    queries_at_once: int = 4096,
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each query, exactly.

    Both inputs hold integer ids and arrays of integers.  Returns
    ``query_id``, ``rank`` (from 1), the row's id and ``score``; ties go to
    the smaller id.  A vector's components are split into ``lists`` ranges, and
    each range scores all rows by itself:

    1. the best rows of every list are gathered; the k-th best of their full
       scores is a cutoff that no result can miss, and is sent to all tasks;
    2. rows with an equal share of the cutoff in at least one list are kept;
    3. their remaining lists are added, and the best ``k`` are returned.

    Queries are sent in blocks of ``queries_at_once``, each against all rows.
    A row with the query's own id is never its result.  Null ids, null vectors
    and vectors with null components take no part; vectors of unequal length
    are compared as if filled with zeros.  Repeated rows are rows of their own,
    but a repeated query id is searched once, by its smallest vector.  A query
    with fewer than ``k`` other rows gets them all.  Other columns are not read.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = _usable(vectors, id_col, vector_col)
    asked = _usable(queries, id_col, vector_col).groupBy("id").agg(F.min("vector").alias("vector"))
    path = new_run_dir(spark, "top-k")
    schema = "query_id long, vec_id long, score long"
    spark.createDataFrame([], schema).write.parquet(path)
    block: list = []
    for row in asked.toLocalIterator():
        block.append(row)
        if len(block) == queries_at_once:
            _search(rows, block, k, lists, schema).write.mode("append").parquet(path)
            block = []
    if block:
        _search(rows, block, k, lists, schema).write.mode("append").parquet(path)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = spark.read.schema(schema).parquet(path).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return found.select("query_id", "rank", F.col("vec_id").alias(id_col), "score")


def _usable(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("vector"))
    return rows.dropna().filter(~F.exists("vector", F.isnull))


def _search(rows: DataFrame, block: list, k: int, lists: int, schema: str) -> DataFrame:
    context = rows.sparkSession.sparkContext
    block = sorted(block)
    width = max(1, max(len(row.vector) for row in block))
    ids = np.array([row.id for row in block], np.int64)
    vectors = matrix(pa.array([row.vector for row in block], pa.list_(pa.int64())), width)
    sent = context.broadcast(Queries(ids, vectors, np.full(len(ids), -np.inf)))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = best_totals(batches, sent.value, k, lists)
        numbers = pa.array(np.arange(len(best)))
        yield pa.RecordBatch.from_arrays([numbers, pa.array(list(best), pa.list_(pa.float64()))], ["query", "best"])

    lists_of_best = rows.mapInArrow(gather, "query long, best array<double>").groupBy("query").agg(
        F.sort_array(F.flatten(F.collect_list("best")), asc=False)[k - 1].alias("cutoff")
    )
    cutoff = np.full(len(ids), -np.inf)
    for row in lists_of_best.collect():
        cutoff[row.query] = row.cutoff
    final = context.broadcast(Queries(ids, vectors, cutoff))

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sufficient(batches, final.value, k, lists)
        columns = [final.value.ids[found[:, 0]], found[:, 1], found[:, 2]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    return rows.mapInArrow(resolve, schema)
