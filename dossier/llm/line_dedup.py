"""Delete blocks of lines that a document repeats from an earlier one, found by patience diff."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dossier.llm.common import per_batch, staged

FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(FACTOR), -1, 1 << 64))


def patience(left: list[int], right: list[int]) -> list[tuple[int, int]]:
    """Positions of equal lines of two texts, both rising.

    Lines that occur once on either side are anchors; the longest rising run
    of them is kept, and the stretches between are aligned in the same way,
    after matching what is equal at their ends.
    """
    matched, stretches = [], [(0, len(left), 0, len(right))]
    while stretches:
        a, a_end, b, b_end = stretches.pop()
        while a < a_end and b < b_end and left[a] == right[b]:
            matched.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and left[a_end - 1] == right[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matched.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        once_left, once_right = Counter(left[a:a_end]), Counter(right[b:b_end])
        place = {right[i]: i for i in range(b, b_end) if once_right[right[i]] == 1}
        pairs = [(i, place[left[i]]) for i in range(a, a_end) if once_left[left[i]] == 1 and left[i] in place]
        anchors = rising(pairs)
        if anchors:
            # An anchor starts the stretch behind it, where it is matched as an equal start.
            bounds = [(a, b), *anchors, (a_end, b_end)]
            stretches += [(i, i_end, j, j_end) for (i, j), (i_end, j_end) in zip(bounds, bounds[1:])]
    return sorted(matched)


def rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest run of pairs, given in order of their first number, whose second number rises too."""
    tops: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for number, (_, second) in enumerate(pairs):
        pile = bisect_left(tops, second)
        before.append(ends[pile - 1] if pile else -1)
        tops[pile:pile + 1] = [second]
        ends[pile:pile + 1] = [number]
    run, at = [], ends[-1] if ends else -1
    while at >= 0:
        run.append(pairs[at])
        at = before[at]
    return run[::-1]


def passages(lines: np.ndarray, words: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, hash) of the shortest runs with ``least_words`` words that start or end at each line.

    Every line of a longer run is in one of them that lies within the run, so
    two texts share a run exactly where they share such passages.  Both
    ``start`` and ``end`` (exclusive) never fall.
    """
    size = len(lines)
    total = np.append(0, np.cumsum(words, dtype=np.int64))
    end = np.searchsorted(total, total[:-1] + least_words)
    start = np.searchsorted(total, total[1:] - least_words, "right") - 1
    place = np.arange(size)
    starting, ending = end <= size, start >= 0
    both = np.unique(np.append((place * (size + 1) + end)[starting], (start * (size + 1) + place + 1)[ending]))
    start, end = both // (size + 1), both % (size + 1)
    # A polynomial of the line hashes modulo 2**64, whose differences give the hash of any run.
    powers = np.cumprod(np.full(size, FACTOR))
    summed = np.append(np.uint64(0), np.cumsum(lines.view(np.uint64) * powers))
    back = np.cumprod(np.full(size, INVERSE))
    return start, end, ((summed[end] - summed[start]) * back[start]).view(np.int64)


def common_blocks(
    later: list[int], words: list[int], earlier: list[int], earlier_words: list[int], least_words: int
) -> list[tuple[int, int]]:
    """(first, last) lines of ``later`` that follow each other in ``earlier`` too and have enough words.

    One alignment leaves out passages that either text repeats or that changed
    their order; these are then looked up one by one.
    """
    runs: list[list[int]] = []
    previous = (-2, -2)
    for a, b in patience(later, earlier):
        if (a - 1, b - 1) == previous:
            runs[-1][1] = a
        else:
            runs.append([a, a])
        previous = (a, b)
    blocks = [[first, last] for first, last in runs if sum(words[first:last + 1]) >= least_words]

    aligned = np.zeros(len(later) + 1, np.int64)
    for first, last in blocks:
        aligned[first + 1:last + 2] = 1
    aligned = np.cumsum(aligned)
    start, end, own = passages(np.array(later, np.int64), np.array(words), least_words)
    left = np.flatnonzero(aligned[end] - aligned[start] < end - start)
    if len(left):
        other_start, _, other = passages(np.array(earlier, np.int64), np.array(earlier_words), least_words)
        places = dict(zip(other[::-1].tolist(), other_start[::-1].tolist()))
        done, shift = 0, None
        for a, a_end, passage in zip(start[left].tolist(), end[left].tolist(), own[left].tolist()):
            b = places.get(passage)
            fresh = max(a, done)
            if b is None or aligned[a_end] - aligned[fresh] == a_end - fresh:
                continue
            if shift == a - b and a <= done:
                blocks[-1][1] = a_end - 1
            else:
                blocks.append([a, a_end - 1])
            done, shift = a_end, a - b
    return sorted((first, last) for first, last in blocks)


def remove_repeated_blocks(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    least_words: int = 20,
) -> DataFrame:
    """One row per document: its id, ``text`` without repeated blocks, ``n_lines`` and ``removed``.

    A block is a run of lines that an earlier document has in the same order,
    with ``least_words`` words or more; it is deleted from the later document.
    Documents are ordered by id.  ``removed`` lists the deleted blocks as
    ``first`` and ``last`` line (from 0) and the earlier document, ``source``.

    Lines are compared by a hash of their words.  Each run that just reaches
    ``least_words`` words leads to the earliest document that holds it, so a
    passage in thousands of documents makes one pair for each of them, not one
    for every two, and no block is missed, however short its lines.

    Null texts stay null and empty texts empty.  Rows with the same id are
    ordered by a hash of their text; rows equal in both are one document and
    all keep the same text.  A null id comes before all others.  Other columns
    are not read.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash")).alias("doc")
    keyed = docs.select(key, F.col(text_col).alias("text"))
    doc_type = f"struct<id:{id_type},hash:long>"

    def split(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, words, runs = [], [], []
        for text in batch["text"]:
            lines = [line.split() for line in text.as_py().encode().split(b"\n")]
            own = np.fromiter((xxhash.xxh64_intdigest(b" ".join(line)) for line in lines), np.uint64, len(lines))
            hashes.append(own.view(np.int64))
            words.append(np.fromiter(map(len, lines), np.int32, len(lines)))
            runs.append(np.unique(passages(hashes[-1], words[-1], least_words)[2]))
        longs = pa.list_(pa.int64())
        columns = [batch["doc"], pa.array(hashes, longs), pa.array(words, pa.list_(pa.int32())), pa.array(runs, longs)]
        return pa.RecordBatch.from_arrays(columns, ["doc", "hashes", "words", "passages"])

    texts = keyed.filter(F.col("text").isNotNull())
    schema = f"doc {doc_type}, hashes array<long>, words array<int>, passages array<long>"
    lines = staged(per_batch(texts, split, schema), "lines")
    each = lines.select("doc", F.explode("passages").alias("passage"))
    holders = each.groupBy("passage").agg(F.min("doc").alias("source"), F.max("doc").alias("last"))
    repeated = holders.filter("source < last").drop("last")
    pairs = each.join(repeated, "passage").filter("source < doc").select("doc", "source").distinct()
    once = lines.select("doc", "hashes", "words").dropDuplicates(["doc"])
    earlier = once.select(
        F.col("doc").alias("source"), F.col("hashes").alias("earlier"), F.col("words").alias("earlier_words")
    )
    aligned = pairs.join(earlier, "source").join(once, "doc")

    def align(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [
            [{"first": first, "last": last} for first, last in common_blocks(*texts, least_words)]
            for texts in zip(*(batch[name].to_pylist() for name in ("hashes", "words", "earlier", "earlier_words")))
        ]
        kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
        return pa.RecordBatch.from_arrays([batch["doc"], batch["source"], pa.array(found, kind)], ["doc", "source", "blocks"])

    blocks = per_batch(
        aligned.select("doc", "source", "hashes", "words", "earlier", "earlier_words"), align,
        f"doc {doc_type}, source {doc_type}, blocks array<struct<first:long,last:long>>",
    ).select("doc", F.col("source.id").alias("source"), F.explode("blocks").alias("block"))
    removed = blocks.groupBy("doc").agg(
        F.array_sort(F.collect_list(F.struct("block.first", "block.last", "source"))).alias("removed")
    )
    text_lines = F.split("text", "\n", -1)
    kept = F.filter(text_lines, lambda _, i: ~F.exists("removed", lambda r: i.between(r["first"], r["last"])))
    return keyed.join(removed, "doc", "left").select(
        F.col("doc.id").alias(id_col),
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.coalesce(F.size(text_lines), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce("removed", F.array().cast(removed.schema["removed"].dataType)).alias("removed"),
    )
