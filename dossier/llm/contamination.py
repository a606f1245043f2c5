"""Benchmark contamination: Wu-Manber search of all benchmark windows in all documents."""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dossier.llm.common import per_batch

# ASCII bytes other than digits and letters separate words; A to Z become lower case.
_WORD_BYTES = bytes(b if chr(b).isalnum() or b >= 128 else 32 for b in range(256)).lower()
RANGES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def words(text: str | None) -> list[bytes]:
    """Lower-case words of ASCII letters, digits and all characters beyond ASCII."""
    return (text or "").encode().translate(_WORD_BYTES).split()


class WuManber:
    """Search for many word sequences of one length at once.

    The alphabet is words.  A block is two neighbouring words (for sequences
    of one word, that word twice).  ``shift`` tells how far the search may
    move on from a block that ends no pattern, so most positions are never
    looked at.  ``buckets`` holds the patterns by the hash of the block they
    end in; each of those is compared directly.
    """

    def __init__(self, patterns: dict[tuple[bytes, ...], set[int]]):
        self.length = len(next(iter(patterns)))
        self.width = min(2, self.length) - 1
        self.skip = self.length - self.width
        self.shift: dict[tuple[bytes, bytes], int] = {}
        self.buckets: dict[tuple[bytes, bytes], dict[tuple[bytes, ...], set[int]]] = defaultdict(dict)
        for pattern, owners in patterns.items():
            for last in range(self.width, self.length):
                block = (pattern[last - self.width], pattern[last])
                self.shift[block] = min(self.shift.get(block, self.skip), self.length - 1 - last)
            self.buckets[block][pattern] = owners

    def find(self, text: list[bytes]) -> list[tuple[int, set[int]]]:
        """(first word, owners of the pattern) of every occurrence, in text order."""
        found, shift_of, width, skip = [], self.shift.get, self.width, self.skip
        last, end = self.length - 1, len(text)
        while last < end:
            block = (text[last - width], text[last])
            step = shift_of(block, skip)
            if not step:
                start = last + 1 - self.length
                owners = self.buckets[block].get(tuple(text[start:last + 1]))
                if owners:
                    found.append((start, owners))
                step = 1
            last += step
        return found


def windows(items: list[tuple[int, str | None]], window: int) -> list[WuManber]:
    """Searchers for all windows of the items, one for each length of window.

    Items with fewer words than a window are windows of their own length.
    """
    by_length: dict[int, dict[tuple[bytes, ...], set[int]]] = defaultdict(lambda: defaultdict(set))
    shared: dict[bytes, bytes] = {}
    for number, text in items:
        own = [shared.setdefault(word, word) for word in words(text)]
        size = min(window, len(own))
        for start in range(len(own) - size + 1 if own else 0):
            by_length[size][tuple(own[start:start + size])].add(number)
    return [WuManber(patterns) for patterns in by_length.values()]


def hits(text: list[bytes], searchers: list[WuManber]) -> tuple[list[tuple[int, int]], set[int]]:
    """Word ranges (end exclusive, merged, in order) inside any occurrence, and the items found."""
    ranges, found = [], set()
    for searcher in searchers:
        for start, owners in searcher.find(text):
            ranges.append((start, start + searcher.length))
            found |= owners
    return merge(ranges), found


def merge(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """One row per document: its id, ``n_words``, ``hit_ranges`` and ``items``.

    ``hit_ranges`` are the word ranges (start, end exclusive) that lie inside
    occurrences of any ``window`` consecutive words of a benchmark item;
    ``items`` are the ids, as text and sorted, of the items found.

    The test items are split into blocks of about ``block_bytes`` of text.  A
    task searches its documents for one block after the other and holds the
    search tables of one block only (about 100 times its text); the plain text
    of all items stays in memory.  Null and empty texts have no words.
    Repeated items count once by id; items without an id are searched under
    the id ``null``.  Repeated documents each keep a row.  An empty benchmark
    finds nothing.  Other columns are not read.
    """
    context = docs.sparkSession.sparkContext
    items = benchmark.select(
        F.coalesce(F.col(item_col).cast("string"), F.lit("null")).alias("item"), F.col(item_text_col).alias("text")
    ).distinct()
    blocks, block, size = [], [], 0
    for item, text in items.toLocalIterator():
        block.append((item, text))
        size += len(text or "")
        if size >= block_bytes:
            blocks.append(context.broadcast(block))
            block, size = [], 0
    if block:
        blocks.append(context.broadcast(block))
    ready: dict[int, list[WuManber]] = {}

    def searchers(number: int) -> list[WuManber]:
        if number not in ready:
            ready.clear()
            ready[number] = windows([(i, text) for i, (_, text) in enumerate(blocks[number].value)], window)
        return ready[number]

    def search(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column(1)
        ranges: list[list[tuple[int, int]]] = [[] for _ in texts]
        found: list[set[str]] = [set() for _ in texts]
        # The block whose tables are ready goes first.
        for number in sorted(range(len(blocks)), key=lambda n: n not in ready):
            own = searchers(number)
            for i, text in enumerate(texts):
                spans, numbers = hits(words(text.as_py()), own)
                if spans:
                    ranges[i] = merge(ranges[i] + spans)
                    found[i].update(blocks[number].value[n][0] for n in numbers)
        columns = [
            batch.column(0), pa.array([len(words(text.as_py())) for text in texts], pa.int64()),
            pa.array([[{"start": a, "end": b} for a, b in own] for own in ranges], RANGES),
            pa.array([sorted(own) for own in found], pa.list_(pa.string())),
        ]
        return pa.RecordBatch.from_arrays(columns, [id_col, "n_words", "hit_ranges", "items"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return per_batch(
        docs.select(id_col, text_col), search,
        f"`{id_col}` {id_type}, n_words long, hit_ranges array<struct<start:long,end:long>>, items array<string>",
    )
