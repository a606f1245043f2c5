"""Score text by prediction by partial matching, over a byte-context trie learned from a corpus."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dossier.llm.common import per_batch, staged

END = 0xFF  # no byte of UTF-8 text; closes every text and stands before its first byte
EMPTY = np.uint64(2**64 - 1)
SLOTS = 1 << 21
PROBES = 4
BYTES_AT_ONCE = 1 << 20
DISCOUNT = 0.5
SHARDS = 256


def words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A to Z in lower case."""
    return (text or "").encode().lower().split()


def grams(texts: list[bytes], order: int) -> np.ndarray:
    """Each byte of each text and its end, packed with the ``order`` bytes before it (byte itself lowest)."""
    padding = bytes([END]) * order
    joined = np.frombuffer(padding + (bytes([END]) + padding).join([*texts, b""]), np.uint8)
    size = len(joined) - order
    packed = np.zeros(max(0, size), np.uint64)
    for shift in range(order + 1):
        packed |= joined[order - shift:][:size].astype(np.uint64) << np.uint64(8 * shift)
    real = np.ones(size, bool)
    ends = np.cumsum([len(text) + 1 + order for text in texts], dtype=np.int64)
    for gap in range(order):
        real[ends[ends - order + gap < size] - order + gap] = False
    return packed[real]


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct key, in order, and the sum of its counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


def suffix(packed: np.ndarray, length: int) -> np.ndarray:
    """The last ``length`` bytes of packed bytes."""
    return packed & np.uint64((1 << (8 * length)) - 1)


@dataclass
class Level:
    """The contexts of one length, sorted, and the symbols kept for each."""

    grams: np.ndarray  # context and symbol
    log_count: np.ndarray
    contexts: np.ndarray
    log_escape: np.ndarray  # weight of a symbol that is not kept
    log_total: np.ndarray  # of all symbols and the escape
    log_total_below: np.ndarray  # of the next shorter context without the symbols kept here


def find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Positions of ``wanted`` in sorted ``keys``; -1 where absent."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.searchsorted(keys, wanted).clip(max=len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


class ContextTrie:
    """Prediction by partial matching over counts of byte strings.

    A symbol is predicted from the longest known context.  If it was not kept
    there, the model escapes to the next shorter one, where the symbols of the
    longer context are excluded, since they would have been coded already.
    The weight of an escape is ``DISCOUNT`` taken from the count of each
    distinct symbol, and the occurrences of symbols too rare to keep.
    """

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]]):
        """``levels``: for each context length from 0, sorted packed grams and their counts."""
        self.order = len(levels) - 1
        self.levels: list[Level] = []
        seen = np.array([levels[0][1].sum()], float)
        for length, (kept, counts) in enumerate(levels):
            contexts, first, distinct = np.unique(kept >> np.uint64(8), return_index=True, return_counts=True)
            if not len(contexts):
                self.order = length - 1
                break
            sums = np.add.reduceat(counts.astype(float), first)
            if length:
                below_grams, below_counts = levels[length - 1]
                at = find(below_grams, contexts)
                seen = np.where(at >= 0, np.maximum(sums, below_counts[at]), sums)
                shorter = np.add.reduceat(below_counts[find(below_grams, suffix(kept, length))] - DISCOUNT, first)
                below = self.levels[-1]
                total_below = np.exp(below.log_total[find(below.contexts, suffix(contexts, length - 1))]) - shorter
            else:
                total_below = 257.0 - distinct
            escape = DISCOUNT * distinct + seen - sums
            self.levels.append(Level(
                kept, np.log(counts - DISCOUNT), contexts, np.log(escape), np.log(seen), np.log(np.maximum(total_below, 1e-9))
            ))

    def _search(self, packed: np.ndarray) -> np.ndarray:
        """Natural log probability of the last byte of each gram, down all levels."""
        result = np.zeros(len(packed))
        open_ = np.arange(len(packed))
        entered = np.full(len(packed), np.nan)  # log total at the next level; nan until a context is known
        for length in range(self.order, -1, -1):
            level, own = self.levels[length], suffix(packed[open_], length + 1)
            context = find(level.contexts, own >> np.uint64(8))
            known = context >= 0
            total = np.where(np.isnan(entered[open_]), level.log_total[context], entered[open_])
            at = find(level.grams, own)
            hit = at >= 0
            result[open_[hit]] += level.log_count[at[hit]] - total[hit]
            escaped = known & ~hit
            result[open_[escaped]] += level.log_escape[context[escaped]] - total[escaped]
            entered[open_[escaped]] = level.log_total_below[context[escaped]]
            open_ = open_[~hit]
        result[open_] -= np.where(np.isnan(entered[open_]), math.log(257), entered[open_])
        return result

    def log_probabilities(self, packed: np.ndarray) -> np.ndarray:
        distinct, place = np.unique(packed, return_inverse=True)
        return self._search(distinct)[place]


class FrequentGrams:
    """A hash table of the log probabilities of the most frequent grams, which are most of any text."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        """A few ``keys`` may find no free slot; they are then unknown, like all others."""
        self.slots = np.full(SLOTS, EMPTY)
        self.values = np.zeros(SLOTS, np.float32)
        for probe in range(PROBES):
            at = self._slot(keys, probe)
            _, first = np.unique(at, return_index=True)
            first = first[self.slots[at[first]] == EMPTY]
            self.slots[at[first]], self.values[at[first]] = keys[first], values[first]
            left = np.ones(len(keys), bool)
            left[first] = False
            keys, values = keys[left], values[left]

    @staticmethod
    def _slot(keys: np.ndarray, probe: int) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15 + 2 * probe)) >> np.uint64(64 - SLOTS.bit_length() + 1)).astype(np.int64)

    def find(self, packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each gram, 0 for unknown ones, and the positions of those."""
        at = self._slot(packed, 0)
        hit = self.slots[at] == packed
        result = np.where(hit, self.values[at], np.float32(0))
        open_ = np.flatnonzero(~hit)
        for probe in range(1, PROBES):
            at = self._slot(packed[open_], probe)
            hit = self.slots[at] == packed[open_]
            result[open_[hit]] = self.values[at[hit]]
            open_ = open_[~hit]
        return result, open_

    def score(self, texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Log probability of the known grams of each text; then text, gram and number of the unknown ones."""
        scores, owners, unknown, times, part, size, before = [np.zeros(0)], [], [], [], [], 0, 0
        for text in [*texts, None]:
            if part and (text is None or size > BYTES_AT_ONCE):
                packed = grams(part, order)
                found, open_ = self.find(packed)
                starts = np.cumsum([0, *(len(own) + 1 for own in part[:-1])])
                scores.append(np.add.reduceat(found, starts, dtype=np.float64))
                owner, gram = np.searchsorted(starts, open_, "right") - 1 + before, packed[open_]
                by_both = np.lexsort((gram, owner))
                owner, gram = owner[by_both], gram[by_both]
                new = np.ones(len(gram), bool)
                new[1:] = (owner[1:] != owner[:-1]) | (gram[1:] != gram[:-1])
                first = np.flatnonzero(new)
                owners.append(owner[first])
                unknown.append(gram[first])
                times.append(np.diff(np.append(first, len(gram))))
                before, part, size = before + len(part), [], 0
            if text is not None:
                part.append(text)
                size += len(text)
        none = np.zeros(0, np.int64)
        return (
            np.concatenate(scores), np.concatenate([none, *owners]),
            np.concatenate([none.view(np.uint64), *unknown]), np.concatenate([none, *times]),
        )


def score_texts(
    docs: DataFrame,
    learn_from: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    order: int = 5,
    least_share: float = 3e-7,
    most_frequent: int = SLOTS // 2,
) -> DataFrame:
    """One row per document: its id, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Rows where ``learn_from`` is true teach both models; all rows are scored.
    Tokens are words between white space, in lower case, and one end for each
    text.  ``base_score`` is the log10 probability of the tokens by their own
    frequency, with one added to each count; ``n_known`` tokens were seen in
    training.  ``score`` is the log10 probability that the context trie gives
    the same words with single spaces between them, and their end.

    Both models count all training text, and nothing is left out for being
    rare.  Words that make ``least_share`` of the text, and up to
    ``most_frequent`` byte strings, are sent to the tasks that read the
    documents; the others are joined, which changes no result.

    Null and empty texts are an end alone.  Without training rows, every byte
    is equally likely.  Repeated rows each count and keep a row; a null
    ``learn_from`` is false.  Other columns are not read.
    """
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"),
        F.coalesce(learn_from, F.lit(False)).alias("learn"),
    )
    counts = staged(_count(rows.filter("learn").select("text"), order), "language-model")
    word_counts = counts.filter("word is not null").select("word", "n")
    total = word_counts.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).first()
    tokens, distinct = total.n or 0, total.v
    context = docs.sparkSession.sparkContext
    byte_counts = counts.filter("word is null").select("gram", "n")
    table = context.broadcast(_frequent(byte_counts, most_frequent))
    # At most 1 / least_share words are this frequent.
    frequent = word_counts.filter(F.col("n") >= F.lit(least_share * tokens)).toPandas()
    known = context.broadcast({word.encode(): int(n) for word, n in zip(frequent["word"], frequent["n"])})

    schema = "row long, id {}, n_tokens long, n_known long, base double, score double, word string, gram long, times long".format(
        docs.schema[id_col].dataType.simpleString()
    )
    found = staged(
        per_batch(
            rows.select("row", "id", "text"), lambda batch: _score(batch, table.value, known.value, order), schema,
            most_bytes=2 << 20,
        ),
        "likelihood",
    )
    rare = word_counts.filter(F.col("n") < F.lit(least_share * tokens))
    times = F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)
    by_word = found.filter("gram is null").join(rare, "word", "left").select(
        "row", "id", "n_tokens", (F.col("n_known") + times).alias("n_known"),
        (F.col("base") + times * F.log10(F.coalesce("n", F.lit(0)) + 1.0)).alias("base"), "score",
    )
    unknown = found.filter("gram is not null").select("row", "gram", "times")
    by_gram = unknown.join(_log_probabilities(byte_counts, unknown.select("gram").distinct(), order), "gram").select(
        "row", (F.col("times") * F.col("value")).alias("score")
    )
    summed = by_word.unionByName(by_gram, allowMissingColumns=True).groupBy("row").agg(
        F.max("id").alias(id_col), F.max("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), F.sum("base").alias("known_score"),
        (F.sum("score") / math.log(10)).alias("score"),
    )
    each = math.log10(tokens + distinct + 1)
    return summed.select(
        id_col, "n_tokens", "n_known", "train_tokens",
        (F.col("known_score") - F.col("n_tokens") * F.lit(each)).alias("base_score"), "score",
    )


def _count(texts: DataFrame, order: int) -> DataFrame:
    """(word, gram, n): how often each word, and each byte with its context, occurs; the end is the word ``""``."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        found: Counter = Counter()
        parts, texts, size = [], [], 0
        for text in batch.column(0):
            own = words(text.as_py())
            found.update(own)
            texts.append(b" ".join(own))
            size += len(texts[-1])
            if size > BYTES_AT_ONCE:
                parts.append(np.unique(grams(texts, order), return_counts=True))
                texts, size = [], 0
        parts.append(np.unique(grams(texts, order), return_counts=True))
        found[b""] = batch.num_rows
        packed, times = summed(*map(np.concatenate, zip(*parts)))
        names = pa.array(list(found), pa.binary()).cast(pa.string())
        columns = [
            pa.concat_arrays([names, pa.nulls(len(packed), pa.string())]),
            pa.concat_arrays([pa.nulls(len(names), pa.int64()), pa.array(packed.view(np.int64))]),
            pa.concat_arrays([pa.array(list(found.values()), pa.int64()), pa.array(times.astype(np.int64))]),
        ]
        return pa.RecordBatch.from_arrays(columns, ["word", "gram", "n"])

    counted = per_batch(texts, count, "word string, gram long, n long", most_bytes=4 << 20)
    return counted.groupBy("word", "gram").agg(F.sum("n").alias("n"))


def _frequent(counts: DataFrame, most: int) -> FrequentGrams:
    """The log probabilities of the most frequent grams, ``most`` at most, after their whole context."""
    size = F.floor(F.log2("n")).cast("int")
    least, total = 64, 0
    for row in counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        total += row["count"]
        if total > most:
            break
        least = row.size
    context = F.shiftrightunsigned("gram", 8).alias("context")
    sums = counts.groupBy(context).agg(F.sum("n").alias("total"))
    frequent = counts.filter(size >= least).select("gram", "n", context).join(sums, "context").select(
        "gram", F.log((F.col("n") - DISCOUNT) / F.col("total")).alias("value")
    ).toArrow()
    return FrequentGrams(frequent["gram"].to_numpy().view(np.uint64), frequent["value"].to_numpy())


def _log_probabilities(counts: DataFrame, wanted: DataFrame, order: int) -> DataFrame:
    """(gram, value): the natural log probability of each ``wanted`` gram by the whole context trie.

    Contexts that end in the same two bytes form a part of the trie that needs
    no other, except for the contexts of up to one byte, which are few.  Pairs
    that hold more than an equal share are divided by a third byte, and their
    own counts, at most 256 for each, are sent to all parts.
    """
    pairs = counts.groupBy(F.col("gram").bitwiseAND(F.lit(0xFFFF)).alias("gram")).agg(F.sum("n").alias("n")).toPandas()
    pair_grams, pair_counts = pairs["gram"].to_numpy(np.int64).view(np.uint64), pairs["n"].to_numpy(np.int64)
    short = [summed(suffix(pair_grams, length + 1), pair_counts) for length in range(min(order, 1) + 1)]
    pair, triple = (F.shiftrightunsigned("gram", 8).bitwiseAND(F.lit(mask)) for mask in (0xFFFF, 0xFFFFFF))
    rows = {row.pair: row["count"] for row in counts.groupBy(pair.alias("pair")).count().collect()}
    hot = [found for found, n in rows.items() if n > sum(rows.values()) / SHARDS]
    of_hot = counts.filter(pair.isin(hot)).groupBy(F.col("gram").bitwiseAND(F.lit(0xFFFFFF)).alias("gram"))
    hot_counts = of_hot.agg(F.sum("n").alias("n")).toPandas()
    hot_grams, hot_n = hot_counts["gram"].to_numpy(np.int64).view(np.uint64), hot_counts["n"].to_numpy(np.int64)
    shard = F.pmod(F.xxhash64(F.when(pair.isin(hot), triple).otherwise(pair)), F.lit(SHARDS)).alias("shard")

    def search(own: pa.Table, wanted: pa.Table) -> pa.Table:
        packed = wanted["gram"].to_numpy().astype(np.int64).view(np.uint64)
        values = np.zeros(0)
        if len(packed):
            keys, n = own["gram"].to_numpy().astype(np.int64).view(np.uint64), own["n"].to_numpy().astype(np.int64)
            longer = [summed(suffix(keys, length + 1), n) for length in range(2, order + 1)]
            if longer:
                whole = ~np.isin(keys >> np.uint64(8) & np.uint64(0xFFFF), np.array(hot, np.uint64))
                longer[0] = summed(
                    np.concatenate([suffix(keys[whole], 3), hot_grams]), np.concatenate([n[whole], hot_n])
                )
            values = ContextTrie([*short, *longer]).log_probabilities(packed)
        return pa.table({"gram": pa.array(packed.view(np.int64)), "value": pa.array(values, pa.float64())})

    parts = counts.select("gram", "n", shard).groupBy("shard")
    return parts.cogroup(wanted.select("gram", shard).groupBy("shard")).applyInArrow(search, "gram long, value double")


def _score(batch: pa.RecordBatch, table: FrequentGrams, known: dict[bytes, int], order: int) -> pa.RecordBatch:
    """A row for each text, under a word that no text holds, and one for each of its words and grams that is not frequent."""
    own_words = [words(text.as_py()) for text in batch["text"]]
    scores, gram_owner, unknown, gram_times = table.score([b" ".join(own) for own in own_words], order)
    owner, rare, times, n_known, base = [], [], [], [], []
    ends = known.get(b"", 0)
    for number, own in enumerate(own_words):
        seen, value = int(ends > 0), math.log10(ends + 1)
        for word, n in Counter(own).items():
            count = known.get(word)
            if count is None:
                owner.append(number)
                rare.append(word)
                times.append(n)
            else:
                seen += n
                value += n * math.log10(count + 1)
        n_known.append(seen)
        base.append(value)
    rows, size, more = batch["row"].to_numpy(), batch.num_rows, len(rare) + len(unknown)
    zeros = np.zeros(more)
    owners = np.concatenate([np.array(owner, np.int64), gram_owner])
    names = [f" {row}" for row in rows] + [word.decode() for word in rare]
    columns = [
        pa.array(np.concatenate([rows, rows[owners]])),
        pa.concat_arrays([batch["id"], pa.nulls(more, batch["id"].type)]),
        pa.concat_arrays([pa.array([len(own) + 1 for own in own_words], pa.int64()), pa.nulls(more, pa.int64())]),
        pa.array(np.concatenate([n_known, zeros]).astype(np.int64)),
        pa.array(np.concatenate([base, zeros])),
        pa.concat_arrays([pa.array(scores), pa.nulls(more, pa.float64())]),
        pa.concat_arrays([pa.array(names, pa.string()), pa.nulls(len(unknown), pa.string())]),
        pa.concat_arrays([pa.nulls(len(names), pa.int64()), pa.array(unknown.view(np.int64))]),
        pa.array(np.concatenate([np.zeros(size), times, gram_times]).astype(np.int64)),
    ]
    return pa.RecordBatch.from_arrays(
        columns, ["row", "id", "n_tokens", "n_known", "base", "score", "word", "gram", "times"]
    )
