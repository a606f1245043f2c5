"""A keyed Parquet table with upsert and delete, rewriting only touched partitions.

Parquet tables have no MERGE or DELETE, so both are expressed as Spark
writes.  Rows are partitioned only by functions of the key (for example
country and a hash bucket of the version id), so an update never moves a
row to another partition.  A change is computed with an anti-join and a
union over the touched partitions, staged under the shared work folder
(the target cannot be overwritten while it is being read), and then
written back with dynamic partition overwrite.  A batch of only new
keys (the usual daily load) is appended to the touched partitions instead.
The table has a single writer and a change is not atomic across
partitions.  What is to be written is complete in the work folder first,
and noted beside the table, so the next load finishes an interrupted change
before it reads or writes anything (``recover``).  The only values
brought to the driver are the partition values a change touches, bounded by
the table's partition count.
"""

from __future__ import annotations

import json
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dossier.session import new_run_dir
from dossier.sources.filesystem import exists, read_texts, write_text

BUCKET = "bucket"


class KeyedTable:
    """Parquet table at ``path`` whose rows are identified by ``keys``.

    ``partition_by`` lists the key columns used as partitions; when
    ``bucket_of`` is set a ``bucket`` partition holds either
    ``pmod(xxhash64(bucket_of), buckets)`` (``bucket_mode="hash"``) or
    ``bucket_of div bucket_width`` (``bucket_mode="range"``).  Range
    buckets suit ids that grow over time: a batch of new rows touches only
    the newest partitions, so an upsert rewrites a small part of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType,
        keys: tuple[str, ...],
        partition_by: tuple[str, ...] = (),
        bucket_of: str | None = None,
        buckets: int = 16,
        bucket_mode: str = "hash",
        bucket_width: int = 100_000,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = tuple(keys)
        self.bucket_of = bucket_of
        self.buckets = buckets
        self.bucket_mode = bucket_mode
        self.bucket_width = bucket_width
        self.partition_cols = tuple(partition_by) + ((BUCKET,) if bucket_of else ())

    # -- layout ---------------------------------------------------------------------
    def _with_bucket(self, df: DataFrame) -> DataFrame:
        if not self.bucket_of:
            return df
        if self.bucket_mode == "range":
            return df.withColumn(BUCKET, F.floor(F.col(self.bucket_of) / F.lit(self.bucket_width)).cast("long"))
        return df.withColumn(BUCKET, F.pmod(F.xxhash64(F.col(self.bucket_of)), F.lit(self.buckets)).cast("long"))

    def _stored_schema(self) -> T.StructType:
        fields = list(self.schema.fields)
        if self.bucket_of:
            fields.append(T.StructField(BUCKET, T.LongType(), True))
        return T.StructType(fields)

    def _dealt(self, df: DataFrame) -> DataFrame:
        """Rows of a partition together, but a large partition in several tasks."""
        return df.hint("rebalance", *[F.col(c) for c in self.partition_cols]) if self.partition_cols else df

    def _write(self, df: DataFrame, path: str, mode: str) -> None:
        writer = self._dealt(df).write.mode(mode)
        if self.partition_cols:
            writer = writer.partitionBy(*self.partition_cols)
        if mode == "overwrite":
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(path)

    def _stage(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` under a fresh work folder and read it back (cuts lineage)."""
        staged = new_run_dir(self.spark, label)
        self._write(df, staged, "errorifexists")
        return self._read_staged(staged)

    def _read_staged(self, staged: str) -> DataFrame:
        return self.spark.read.schema(self._stored_schema()).parquet(staged)

    def _overwrite(self, df: DataFrame, label: str, whole_table: bool = False) -> None:
        """Replace the partitions that ``df`` has rows in, or the whole table, by ``df``."""
        staged = new_run_dir(self.spark, label)
        self._write(df, staged, "errorifexists")
        change = f"{self.path}_changes/{staged.rsplit('/', 1)[-1]}"
        write_text(f"{change}.begun", json.dumps([staged, whole_table]))
        self._finish(change, staged, whole_table)

    def _finish(self, change: str, staged: str, whole_table: bool) -> None:
        if whole_table:
            self.create(self._read_staged(staged), replace=True)
        else:
            self._write(self._read_staged(staged), self.path, "overwrite")
        write_text(f"{change}.done", "")

    def recover(self) -> None:
        """Finish a change that was interrupted; call it only where no other writer is at work."""
        notes = read_texts(f"{self.path}_changes")
        for name in sorted(notes):
            change = name.removesuffix(".begun")
            if name.endswith(".begun") and f"{change}.done" not in notes:
                self._finish(f"{self.path}_changes/{change}", *json.loads(notes[name]))

    # -- reads ----------------------------------------------------------------------
    def exists(self) -> bool:
        return exists(self.path)

    def read(self) -> DataFrame:
        """The table's rows with the declared columns (partition pruning applies)."""
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self._stored_schema()).parquet(self.path).select(*self.schema.fieldNames())

    def read_matching(self, keys: DataFrame) -> DataFrame:
        """The table's rows in the partitions that may hold ``keys``, given by some of the key columns.

        For loads that are about to change the table: finishes an interrupted change first.
        """
        self.recover()
        if not self.exists():
            return self.read()
        columns = [c for c in self.partition_cols if c in keys.columns or (c == BUCKET and self.bucket_of in keys.columns)]
        if not columns:
            return self.read()
        wanted = self._with_bucket(keys) if BUCKET in columns else keys
        touched = self._touched_filter(wanted.select(*columns).dropna().distinct().collect(), tuple(columns))
        return self._read_stored().filter(F.lit(False) if touched is None else touched).select(*self.schema.fieldNames())

    def _read_stored(self) -> DataFrame:
        return self.spark.read.schema(self._stored_schema()).parquet(self.path)

    # -- writes ---------------------------------------------------------------------
    def create(self, rows: DataFrame, replace: bool = False) -> "KeyedTable":
        """Write ``rows`` as the table's whole content."""
        data = self._dealt(self._with_bucket(rows.select(*self.schema.fieldNames())))
        writer = data.write.mode("overwrite" if replace else "errorifexists")
        if self.partition_cols:
            writer = writer.partitionBy(*self.partition_cols)
        if replace:
            writer = writer.option("partitionOverwriteMode", "static")
        writer.parquet(self.path)
        return self

    def _key_not_null(self) -> Column:
        return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in self.keys])

    def _touched_filter(self, touched: list, columns: tuple[str, ...] | None = None) -> Column | None:
        """Partition-pruning predicate for the touched partition values.

        The last column's values form one list for each combination of the
        others, so thousands of partitions do not nest thousands of conditions.
        """
        columns = self.partition_cols if columns is None else columns
        if not touched or not columns:
            return None
        *leading, last = columns
        values = defaultdict(list)
        for row in touched:
            values[tuple(row[c] for c in leading)].append(row[last])
        conds = []
        for group, own in values.items():
            cond = F.col(last).isin([v for v in own if v is not None])
            if None in own:
                cond = cond | F.col(last).isNull()
            parts = [F.col(c).isNull() if v is None else (F.col(c) == F.lit(v)) for c, v in zip(leading, group)]
            conds.append(reduce(lambda a, b: a & b, [*parts, cond]))
        while len(conds) > 1:
            conds = [reduce(lambda a, b: a | b, conds[i:i + 2]) for i in range(0, len(conds), 2)]
        return conds[0]

    def reduce_batch(self, batch: DataFrame, order: list[str]) -> DataFrame:
        """One row per key: the greatest by ``order`` then by the remaining columns (nulls lowest).

        A grouped ``max`` of a struct keeps map-side partial aggregation, so
        a key repeated many times never gathers in one task before combining.
        """
        others = [c for c in self.schema.fieldNames() if c not in self.keys and c not in order]
        packed = F.struct(*[F.col(c) for c in order + others])
        return batch.groupBy(*self.keys).agg(F.max(packed).alias("_row")).select(
            *self.keys, *[F.col(f"_row.{c}").alias(c) for c in order + others]
        ).select(*self.schema.fieldNames())

    def upsert(
        self, batch: DataFrame, order: list[str] | None = None, batch_is_stable: bool = False
    ) -> tuple[DataFrame, DataFrame]:
        """Insert or replace rows by key; returns (applied batch, rejected rows).

        Rows with a null key column are rejected with ``reason``.  Keys not in
        the batch keep all their rows, repeated ones included.  The reduced
        batch is staged first unless ``batch_is_stable`` says it was read
        from a written table (re-reading it then gives the same rows).
        """
        self.recover()
        batch = batch.select(*self.schema.fieldNames())
        rejected = batch.filter(~self._key_not_null()).withColumn("reason", F.lit("null_key"))
        valid = batch.filter(self._key_not_null())
        order = list(order or [c for c in self.schema.fieldNames() if c not in self.keys])
        reduced = self._with_bucket(self.reduce_batch(valid, order))
        staged = reduced if batch_is_stable else self._stage(reduced, "upsert-batch")
        if not self.exists():
            self._write(staged, self.path, "errorifexists")
            return staged.select(*self.schema.fieldNames()), rejected
        touched = staged.select(*self.partition_cols).distinct().collect() if self.partition_cols else [None]
        if touched:
            cond = self._touched_filter(touched) if self.partition_cols else None
            existing = self._read_stored() if cond is None else self._read_stored().filter(cond)
            clash = existing.select(*self.keys).join(staged.select(*self.keys), list(self.keys), "left_semi")
            if clash.limit(1).count() == 0:
                # Only new keys: add files to the partitions instead of rewriting them.
                self._write(staged, self.path, "append")
            else:
                merged = existing.join(staged.select(*self.keys), list(self.keys), "left_anti").unionByName(staged)
                self._overwrite(merged, "upsert-merge")
        return staged.select(*self.schema.fieldNames()), rejected

    def delete(self, key_values: DataFrame, column: str) -> DataFrame:
        """Remove every row whose ``column`` is in ``key_values[column]``; returns the removed ids.

        Touched partitions are rewritten.  Partitions left without rows can
        only vanish with the table's old files, so then the whole table is.
        """
        self.recover()
        ids = key_values.select(column).dropna().distinct()
        if not self.exists():
            return ids
        cond = None
        if self.bucket_of and self.bucket_of == column:
            scope = self._with_bucket(ids).select(BUCKET).distinct().collect()
            if not scope:
                return ids
            cond = self._touched_filter([{BUCKET: r[BUCKET]} for r in scope], (BUCKET,))
        current = self._read_stored()
        existing = current.filter(cond) if cond is not None else current
        remaining = self._stage(existing.join(ids, column, "left_anti"), "delete-rest")
        if not self.partition_cols:
            self._overwrite(remaining, "delete")
            return ids
        before = {tuple(r) for r in existing.select(*self.partition_cols).distinct().collect()}
        after = {tuple(r) for r in remaining.select(*self.partition_cols).distinct().collect()}
        if before == after:
            self._overwrite(remaining, "delete")
        else:
            self._overwrite(remaining if cond is None else current.join(ids, column, "left_anti"), "delete", whole_table=True)
        return ids
