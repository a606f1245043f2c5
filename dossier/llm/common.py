"""Small helpers shared by the text operators."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dossier.session import new_run_dir, ship_package


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Cuts the lineage of a result that is used several times, so that a lost
    executor costs only the tasks it was running.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_kept: dict[tuple, Any] = {}


def kept_in_worker(build: Callable[..., Any], *arguments: Any) -> Any:
    """``build(*arguments)``, which a Python worker keeps from task to task until it gets other work."""
    key = (build, arguments)
    if key not in _kept:
        _kept.clear()
        _kept[key] = build(*arguments)
    return _kept[key]


def drop_kept() -> None:
    """Forget what ``kept_in_worker`` keeps, so that reused workers do not hold it through later stages."""
    _kept.clear()


def give_back_memory() -> None:
    """Return freed memory to the system, which a reused worker would otherwise hold while it waits."""
    pa.default_memory_pool().release_unused()
    # Only the GNU C library has this call.
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def per_batch(
    df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | T.StructType, most_bytes: int = 8 << 20
) -> DataFrame:
    """``work`` applied to the Arrow batches of ``df`` in the tasks that hold them.

    Batches are cut into slices of about ``most_bytes``, which bounds the
    memory that ``work`` needs beside its longest row.
    """
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drop_kept()
        for batch in batches:
            rows = max(1, batch.num_rows * most_bytes // max(batch.nbytes, most_bytes))
            for first in range(0, batch.num_rows, rows):
                yield work(batch.slice(first, rows))
        give_back_memory()

    return df.mapInArrow(run, schema)


def fold(id_col: str, folds: int) -> Column:
    """crc32 of the id as text, modulo ``folds``; -1 for a null id, which no fold holds out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds, F.lit(-1))


def labelled_sample(rows: DataFrame, label_col: str, rows_per_label: int, draw_by: str) -> DataFrame:
    """``rows`` of about ``rows_per_label`` of each label, or all if there are fewer, and their ``weight``.

    Rows are drawn by a hash of ``draw_by``; ``weight`` is the number of rows
    that each one stands for.  Rows without a label or without that value are left out.
    """
    known = rows.dropna(subset=[label_col, draw_by])
    weights = known.groupBy(label_col).count().select(
        label_col, F.greatest(F.lit(1.0), F.col("count") / rows_per_label).alias("weight")
    )
    drawn = F.pmod(F.xxhash64(draw_by), F.lit(1_000_000)) < 1_000_000 / F.col("weight")
    # One row for each label.
    return known.join(F.broadcast(weights), label_col).filter(drawn)
