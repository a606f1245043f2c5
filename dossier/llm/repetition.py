"""Stretches of a text that repeat with a period, by recompression.

The words of many documents become one string of numbers, with a number of its
own between documents.  Blocks of equal symbols and then pairs of neighbouring
symbols are replaced by new symbols, again and again, until no symbol occurs
twice.  Equal stretches get equal symbols but for a few at their ends, so the
levels answer how far two places agree in a number of steps that grows with
the logarithm of the text's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dossier.llm.common import per_batch

CANDIDATES_AT_ONCE = 1 << 20


@dataclass
class Level:
    symbols: np.ndarray
    parent: np.ndarray  # symbol of the next level that holds each symbol
    first: np.ndarray  # first symbol held by each symbol of the next level, then the end
    blocks: bool  # whether the next level joins blocks of equal symbols, not pairs

    def mirrored(self) -> Level:
        return Level(
            self.symbols[::-1], len(self.first) - 2 - self.parent[::-1],
            len(self.symbols) - self.first[::-1], self.blocks,
        )


def recompress(symbols: np.ndarray) -> list[Level]:
    """The levels over ``symbols``; in the last one every symbol occurs once and is its own parent."""
    levels: list[Level] = []
    unused = int(symbols.max(initial=0)) + 1
    while np.bincount(symbols).max(initial=0) > 1:
        blocks = len(levels) % 2 == 0
        starts = np.ones(len(symbols), bool)
        if blocks:
            starts[1:] = symbols[1:] != symbols[:-1]
        else:
            left = ((symbols.astype(np.uint64) + np.uint64(len(levels))) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(63) == 0
            left_right, right_left = left[:-1] & ~left[1:], ~left[:-1] & left[1:]
            starts[1:] = ~(left_right if left_right.sum() >= right_left.sum() else right_left)
        first = np.append(np.flatnonzero(starts), len(symbols))
        held = np.diff(first)
        joined = np.flatnonzero(held > 1)
        above = symbols[first[:-1]]
        second = held[joined] if blocks else symbols[first[joined] + 1]
        _, names = np.unique(above[joined] * (int(second.max(initial=0)) + 1) + second, return_inverse=True)
        above[joined] = unused + names
        unused += int(names.max(initial=-1)) + 1
        levels.append(Level(symbols, np.cumsum(starts) - 1, first, blocks))
        symbols = above
    levels.append(Level(symbols, np.arange(len(symbols)), np.arange(len(symbols) + 1), True))
    return levels


def common_length(levels: list[Level], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How many symbols from ``x`` and from ``y`` on are equal, for each pair of different places.

    The last symbol of the text must occur only there.
    """
    begin, query = x, np.arange(len(x))
    differ: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for level in levels:
        # Places inside a parent symbol go on to its end; from there, whole parents can be compared.
        next_x, next_y = level.first[level.parent[x] + 1], level.first[level.parent[y] + 1]
        whole = (level.first[level.parent[x]] == x) & (level.first[level.parent[y]] == y)
        if level is levels[-1]:
            whole[:] = False
        equal = level.symbols[x] == level.symbols[y]
        step = np.where(equal & ~whole, np.minimum(next_x - x, next_y - y), 0)
        up = whole | (equal & (next_x - x == next_y - y))
        x, y = x + step, y + step
        differ.append((query[~up], x[~up], y[~up]))
        query, x, y = query[up], level.parent[x[up]], level.parent[y[up]]
    query, x, y = differ.pop()
    for level in reversed(levels[:-1]):
        held_x, held_y = level.first[x + 1] - level.first[x], level.first[y + 1] - level.first[y]
        x, y = level.first[x], level.first[y]
        step = np.where(level.symbols[x] == level.symbols[y], np.minimum(held_x, held_y) if level.blocks else 1, 0)
        found = differ.pop()
        query = np.concatenate([query, found[0]])
        x, y = np.concatenate([x + step, found[1]]), np.concatenate([y + step, found[2]])
    length = np.empty(len(begin), np.int64)
    length[query] = x - begin[query]
    return length


def grid_matches(symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods, in bounded lots, where a multiple of the period and the next one hold the same symbol.

    A run of two periods or more covers two such places.  ``ends`` and
    ``lengths`` belong to the documents, longest first, so each period looks
    only at documents that can hold it twice.
    """
    places, periods, waiting = [], [], 0
    documents = np.searchsorted(-lengths, -2 * np.arange(1, int(lengths.max(initial=0)) // 2 + 1), "right")
    for period, count in enumerate(documents.tolist(), 1):
        part = symbols[period:ends[count - 1]:period]
        found = (np.flatnonzero(part[1:] == part[:-1]) + 1) * period
        if len(found):
            places.append(found)
            periods.append(np.full(len(found), period))
            waiting += len(found)
        if waiting >= CANDIDATES_AT_ONCE:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, waiting = [], [], 0
    if places:
        yield np.concatenate(places), np.concatenate(periods)


def find_runs(symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray, least_length: int) -> np.ndarray:
    """(start, length, smallest period) of every run, by start and length.

    ``symbols`` begins and ends with a symbol that occurs once, and has one
    after each document.
    """
    runs = np.zeros((0, 3), np.int64)
    levels: list[Level] = []
    for place, period in grid_matches(symbols, ends, lengths):
        if not levels:
            levels = recompress(symbols)
            mirrored = [level.mirrored() for level in levels]
        after = common_length(levels, place, place + period)
        before = common_length(mirrored, len(symbols) - place, len(symbols) - place - period)
        found = np.stack([place - before, before + after + period, period], axis=1)
        found = found[found[:, 1] >= np.maximum(least_length, 2 * period)]
        runs = np.concatenate([runs, found])
        runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
        # Multiples of a run's smallest period give the same stretch.
        runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[:len(runs)]]
    return runs


class Numbers(dict):
    """Numbers the words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def runs_of_texts(texts: list[bytes | None], least_length: int) -> tuple[list[list[dict]], list[bytes]]:
    """The runs of each text, and its words without those that a run repeats, joined by one space."""
    words = [(text or b"").split() for text in texts]
    lengths = np.array([len(found) for found in words], np.int64)
    order = np.argsort(-lengths, kind="stable")
    numbers = Numbers()
    numbered = [np.fromiter(map(numbers.__getitem__, words[i]), np.int64, len(words[i])) for i in order]
    ends = np.cumsum(lengths[order] + 1)  # each document's end mark; the first mark is at 0
    symbols = np.empty(int(ends[-1]) + 1, np.int64)
    marks = np.append(0, ends)
    symbols[marks] = len(numbers) + np.arange(len(marks))
    for begin, found in zip(marks.tolist(), numbered):
        symbols[begin + 1:begin + 1 + len(found)] = found
    runs = find_runs(symbols, ends, lengths[order], least_length)

    covered = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(covered, runs[:, 0] + runs[:, 2], 1)
    np.add.at(covered, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(covered) == 0
    found_in = np.searchsorted(marks, runs[:, 0]) - 1
    listed: list[list[dict]] = [[] for _ in texts]
    for document, (start, length, period) in zip(found_in.tolist(), runs.tolist()):
        listed[order[document]].append({"start": start - int(marks[document]) - 1, "length": length, "period": period})
    left = words
    for document in np.unique(found_in).tolist():
        at = order[document]
        begin = int(marks[document]) + 1
        left[at] = [words[at][i] for i in np.flatnonzero(kept[begin:begin + len(words[at])]).tolist()]
    return [sorted(found, key=lambda run: (run["start"], run["period"])) for found in listed], [b" ".join(w) for w in left]


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_length: int = 12) -> DataFrame:
    """The periodic runs of each document's words, and its text without the repeats.

    A run is a stretch of at least ``least_length`` words, and of two periods
    or more, in which words one period apart are the same and which no
    neighbouring word extends.  Its period is the smallest such distance.
    Words are separated by ASCII white space.

    Returns the id, ``runs`` (array of start, length and period in words, by
    start and then period) and ``collapsed``: the words left when every run
    keeps only its first period, joined by one space.

    A null text has no words.  Texts of any length are searched whole.  Repeated
    rows give repeated results, ids may be null, and other columns are not read.
    An empty table gives no rows.
    """
    source = docs.select(docs[id_col].alias("id"), docs[text_col].cast("binary").alias("text"))
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def search(batch: pa.RecordBatch) -> pa.RecordBatch:
        runs, collapsed = runs_of_texts(batch["text"].to_pylist(), least_length)
        columns = [batch["id"], pa.array(runs, run_type), pa.array(collapsed, pa.binary()).cast(pa.string())]
        return pa.RecordBatch.from_arrays(columns, ["id", "runs", "collapsed"])

    id_type = source.schema["id"].dataType.simpleString()
    found = per_batch(
        source, search,
        f"id {id_type}, runs array<struct<start: long, length: long, period: long>>, collapsed string",
        most_bytes=1 << 20,
    )
    return found.withColumnRenamed("id", id_col)
