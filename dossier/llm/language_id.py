"""Language identification of mixed-language text: word scores, narrowed by script, joined by Viterbi."""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dossier.llm.common import labelled_sample, per_batch

# First and last code point of the ranges that tell scripts apart.
SCRIPTS = {
    "latin": [(0x0041, 0x024F), (0x1E00, 0x1EFF)],
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F)],
    "armenian": [(0x0530, 0x058F)],
    "hebrew": [(0x0590, 0x05FF)],
    "arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
    "devanagari": [(0x0900, 0x097F)],
    "bengali": [(0x0980, 0x09FF)],
    "tamil": [(0x0B80, 0x0BFF)],
    "thai": [(0x0E00, 0x0E7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x2FA1F)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
}
OTHER_SCRIPT = len(SCRIPTS) + 1
GRAMS = 1 << 17
OUT_OF_SCRIPT = 50.0
CELLS_AT_ONCE = 8_000_000
# The letter arrays of a slice take some 30 times its text.
SLICE_BYTES = 2 << 20


@cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """By code point: its script (0 when it is no letter) and its lower-case form."""
    script = np.zeros(sys.maxunicode + 1, np.uint8)
    lower = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    for code in range(sys.maxunicode + 1):
        if (letter := chr(code)).isalpha():
            script[code] = OTHER_SCRIPT
            if len(small := letter.lower()) == 1:
                lower[code] = ord(small)
    for number, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            part = script[first:last + 1]
            part[part > 0] = number
    return script, lower


@dataclass
class Words:
    """The words (runs of letters) of a batch of texts, as parallel arrays."""

    doc: np.ndarray  # position of the word's text in the batch
    start: np.ndarray  # first character and the one behind the last, in its text
    end: np.ndarray
    script: np.ndarray  # script of its first letter
    first: np.ndarray  # where its letters start in ``grams``
    grams: np.ndarray  # hashed letter triple at each letter of each word


def split_words(texts: list[str | None]) -> Words:
    """Find the words of all texts at once and hash the letter triples that end at each letter."""
    scripts, lower = _characters()
    texts = [text or "" for text in texts]
    lengths = np.array([len(text) + 1 for text in texts], np.int64)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), "<u4")
    script = scripts[codes]
    letter = script > 0
    edges = np.flatnonzero(np.diff(letter, prepend=False, append=False))
    start, end = edges[::2], edges[1::2]
    small = np.where(letter, lower[codes], 0).astype(np.uint32)
    one, two = np.roll(small, 1), np.roll(small, 2)
    two[one == 0] = 0
    mixed = (small * np.uint32(0x9E3779B1)) ^ (one * np.uint32(0x85EBCA77)) ^ (two * np.uint32(0xC2B2AE3D))
    grams = ((mixed ^ (mixed >> np.uint32(15))) & np.uint32(GRAMS - 1))[letter].astype(np.int32)
    doc = np.searchsorted(offsets, start, side="right") - 1
    first = np.concatenate([[0], np.cumsum(end - start)])[:-1] if len(start) else start
    return Words(doc, start - offsets[doc], end - offsets[doc], script[start], first, grams)


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # log probability of a letter triple in each language
    uses: np.ndarray  # whether a language uses a script

    def word_scores(self, words: Words) -> np.ndarray:
        """Score of each word in each language; languages that do not use its script are far behind."""
        if not len(words.first):
            return np.zeros((0, len(self.languages)), np.float32)
        scores = np.empty((len(words.first), len(self.languages)), np.float32)
        for number in range(len(self.languages)):
            scores[:, number] = np.add.reduceat(self.scores[number][words.grams], words.first)
        return scores - np.float32(OUT_OF_SCRIPT) * ~self.uses[words.script]


def viterbi(scores: np.ndarray, doc: np.ndarray, switch_penalty: float) -> np.ndarray:
    """Best language of every word when each change of language costs ``switch_penalty``.

    ``doc`` is sorted.  All texts advance together, one word a step; longer
    texts come first, so those still running are always a prefix.
    """
    _, first, length = np.unique(doc, return_index=True, return_counts=True)
    order = np.argsort(-length, kind="stable")
    first, length = first[order], length[order]
    steps = length[0] if len(length) else 0
    running = np.searchsorted(-length, -np.arange(steps), side="left")
    best = np.zeros((len(first), scores.shape[1]), np.float32)
    came_from = np.empty(scores.shape, np.uint8 if scores.shape[1] <= 256 else np.uint16)
    same = np.arange(scores.shape[1], dtype=came_from.dtype)
    for step in range(steps):
        now, at = best[:running[step]], first[:running[step]] + step
        leader = now.argmax(axis=1)
        switched = now[np.arange(len(now)), leader][:, None] - np.float32(switch_penalty if step else 0)
        came_from[at] = np.where(now >= switched, same, leader[:, None])
        np.maximum(now, switched, out=now)
        now += scores[at]
    label = best.argmax(axis=1)
    labels = np.empty(len(scores), np.int64)
    for step in range(steps - 1, -1, -1):
        n = running[step]
        at = first[:n] + step
        labels[at] = label[:n]
        label[:n] = came_from[at, label[:n]]
    return labels


def train(docs: DataFrame, text_col: str, label_col: str, docs_per_language: int = 2000) -> LanguageModel:
    """Learn letter triples and scripts from labelled rows.

    About ``docs_per_language`` rows of each language are used (all, if there
    are fewer), chosen by a hash of the text, so the model's size and the
    training time do not grow with the corpus.  Null labels and texts teach nothing.
    """
    known = docs.select(F.col(text_col).alias("text"), F.col(label_col).alias("label"))
    sample = labelled_sample(known, "label", docs_per_language, draw_by="text").select("text", "label")

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        labels = batch.column(1).to_pylist()
        words = split_words(batch.column(0).to_pylist())
        rows: list[tuple] = []
        for label in sorted(set(labels)):
            mine = np.array([own == label for own in labels])[words.doc]
            letters = np.repeat(mine, words.end - words.start)
            for kind, values in (("gram", words.grams[letters]), ("script", words.script[mine])):
                rows += [(label, kind, int(v), int(n)) for v, n in zip(*np.unique(values, return_counts=True))]
        names = ["label", "kind", "value", "n"]
        types = [pa.string(), pa.string(), pa.int64(), pa.int64()]
        columns = list(zip(*rows)) or [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    counted = per_batch(sample, count, "label string, kind string, value long, n long", most_bytes=SLICE_BYTES)
    found = counted.groupBy("label", "kind", "value").agg(F.sum("n").alias("n")).collect()
    languages = sorted({row.label for row in found})
    place = {language: i for i, language in enumerate(languages)}
    grams = np.full((len(languages), GRAMS), 0.1)
    scripts = np.zeros((OTHER_SCRIPT + 1, len(languages)))
    for row in found:
        if row.kind == "gram":
            grams[place[row.label], row.value] += row.n
        else:
            scripts[row.value, place[row.label]] += row.n
    scores = np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32)
    uses = scripts >= 0.01 * scripts.sum(axis=0)
    uses[~uses.any(axis=1)] = True
    return LanguageModel(languages, scores, uses)


def label_languages(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text", switch_penalty: float = 12.0
) -> DataFrame:
    """One row per document: its id, ``lang_pred``, ``score`` and ``spans``.

    Each word is scored in the languages whose script it may be written in;
    the best labelling of the whole text, where a change of language costs
    ``switch_penalty`` nats, gives the ``spans`` (lang, start, end in
    characters).  ``lang_pred`` is the language with the most letters (the
    first by name on a tie) and ``score`` its share of them.

    A text that is null or has no letter is ``und`` with score 0 and no spans;
    so is every text when the model has learned no language.  Repeated rows
    each keep a row.  Other columns are not read.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    languages = model.languages

    def predict(batch: pa.RecordBatch) -> pa.RecordBatch:
        predicted, scores, spans = [], [], []
        for part in _parts(batch.column(1).to_pylist(), max(1, len(languages))):
            for lang, score, own in _label(part, sent.value, switch_penalty):
                predicted.append(lang)
                scores.append(score)
                spans.append(own)
        span = pa.struct([("lang", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        columns = [batch.column(0), pa.array(predicted, pa.string()), pa.array(scores, pa.float64()),
                   pa.array(spans, pa.list_(span))]
        return pa.RecordBatch.from_arrays(columns, [id_col, "lang_pred", "score", "spans"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return per_batch(
        docs.select(id_col, text_col), predict,
        f"`{id_col}` {id_type}, lang_pred string, score double, spans array<struct<lang:string,start:long,end:long>>",
        most_bytes=SLICE_BYTES,
    )


def _parts(texts: list[str | None], languages: int):
    """The texts in runs whose word scores fit in memory together."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text or "") // 4 * languages
        if size >= CELLS_AT_ONCE:
            yield part
            part, size = [], 0
    if part:
        yield part


def _label(texts: list[str | None], model: LanguageModel, switch_penalty: float):
    words = split_words(texts)
    if not model.languages or not len(words.doc):
        return [("und", 0.0, [])] * len(texts)
    labels = viterbi(model.word_scores(words), words.doc, switch_penalty)
    letters = np.zeros((len(texts), len(model.languages)))
    np.add.at(letters, (words.doc, labels), words.end - words.start)
    changes = np.flatnonzero((np.diff(words.doc, prepend=-1) != 0) | (np.diff(labels, prepend=-1) != 0))
    last = np.append(changes[1:], len(labels)) - 1
    spans: list[list[dict]] = [[] for _ in texts]
    for doc, label, start, end in zip(words.doc[changes], labels[changes], words.start[changes], words.end[last]):
        spans[doc].append({"lang": model.languages[label], "start": int(start), "end": int(end)})
    return [
        (model.languages[row.argmax()], float(row.max() / row.sum()), own) if own else ("und", 0.0, [])
        for row, own in zip(letters, spans)
    ]
