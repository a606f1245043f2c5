"""Find toxic sentences with labels for whole documents only: multiple-instance learning with noisy-or."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dossier.llm.common import labelled_sample, per_batch, staged

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 5, 6)
CACHED_WORDS = 400_000
# Standard deviations by which a word must be commoner in toxic documents to count.  With few
# toxic documents no word can reach that; then it must occur in this share of them, and in no clean one.
LEAST_DEVIATIONS = 3.5
LEAST_SHARE = 0.25
# Probability that a document is toxic for a reason that no sentence shows.
LEAK = 0.001


def features(word: str) -> list[str]:
    """A lower-case word and its stems: its first letters, marked with ``*``."""
    return [word, *(word[:length] + "*" for length in STEMS if len(word) > length)]


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    bias: float
    known: dict[str, float] = field(default_factory=dict)

    def word_weight(self, word: str) -> float:
        if word not in self.known:
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
            self.known[word] = sum(self.weights.get(name, 0.0) for name in features(word))
        return self.known[word]

    def score(self, text: str | None, threshold: float) -> tuple[float, list[dict]]:
        """Probability that a text is toxic, and the sentences that are likelier so than ``threshold``."""
        text = text or ""
        sentences = len(SENTENCE.findall(text))
        weighted = {word for word in set(WORD.findall(text.lower())) if self.word_weight(word)}
        clean, offending = float(np.log1p(-LEAK)), []
        if weighted:
            for match in SENTENCE.finditer(text):
                found = weighted.intersection(WORD.findall(match[0].lower()))
                if found:
                    sentences -= 1
                    score = self.bias + sum(map(self.word_weight, sorted(found)))
                    clean -= float(np.logaddexp(0, score))
                    if (chance := float(1 / (1 + np.exp(-score)))) >= threshold:
                        offending.append({"start": match.start(), "end": match.end(), "score": chance})
        clean -= sentences * float(np.logaddexp(0, self.bias))
        return float(-np.expm1(clean)), offending


def fit(
    docs: list[tuple[int, float, int, list[list[int]]]], size: int, rounds: int = 400, shrink: float = 1e-4
) -> tuple[np.ndarray, float]:
    """Weights of ``size`` features and a bias, from (label, weight, plain sentences, features of the others).

    A document is clean when all its sentences are; the likelihood of the
    document labels is climbed with Adam steps.
    """
    label = np.array([doc[0] for doc in docs], float)
    weight = np.array([doc[1] for doc in docs]) / max(1.0, sum(doc[1] for doc in docs))
    plain = np.array([doc[2] for doc in docs], float)
    owner = np.array([i for i, doc in enumerate(docs) for _ in doc[3]], np.int64)
    sentences = [own for doc in docs for own in doc[3]]
    sentence = np.repeat(np.arange(len(sentences)), [len(own) for own in sentences])
    feature = np.array([f for own in sentences for f in own], np.int64)
    values = np.append(np.zeros(size), -6.0)
    mean, square = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, rounds + 1):
        bias = values[-1]
        score = bias + np.bincount(sentence, values[feature], minlength=len(sentences))
        chance, plain_chance = 1 / (1 + np.exp(-score)), 1 / (1 + np.exp(-bias))
        clean = np.log1p(-LEAK) - plain * np.logaddexp(0, bias)
        clean -= np.bincount(owner, np.logaddexp(0, score), minlength=len(docs))
        odds = np.exp(clean) / -np.expm1(clean)
        pull = weight * np.where(label > 0, -odds, 1.0)
        by_sentence = pull[owner] * chance
        slope = np.append(np.bincount(feature, by_sentence[sentence], minlength=size), by_sentence.sum())
        slope[-1] += (pull * plain).sum() * plain_chance
        slope[:-1] += shrink * values[:-1] / max(1, size)
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        values = values - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
    return values[:-1], float(values[-1])


def train(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    docs_per_label: int = 10_000,
    vocabulary: int = 4000,
) -> ToxicityModel:
    """Learn from the ``docs`` that ``labels`` marks by id (label 1 is toxic, all others clean).

    About ``docs_per_label`` labels of each kind are drawn, so few that they
    can be sent to the tasks that read the documents.  The ``vocabulary``
    words and stems that mark toxic ones most clearly get a weight, so
    neither grows with the corpus.  Null texts, ids and labels teach nothing;
    without any documents all texts score near 0.
    """
    marks = labels.select(F.col(id_col).alias("id"), (F.col(label_col) == 1).cast("int").alias("label"))
    drawn = F.broadcast(labelled_sample(marks, "label", docs_per_label, draw_by="id"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()
    sample = staged(texts.join(drawn, "id").select("text", "label", "weight"), "toxicity")

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        found: dict[str, list[int]] = {}
        for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
            for name in {f for word in set(WORD.findall(text.as_py().lower())) for f in features(word)}:
                found.setdefault(name, [0, 0])[label] += 1
        columns = [pa.array(list(found), pa.string())]
        columns += [pa.array([n[label] for n in found.values()], pa.int64()) for label in (0, 1)]
        return pa.RecordBatch.from_arrays(columns, ["name", "clean", "toxic"])

    counted = per_batch(sample.select("text", "label"), count, "name string, clean long, toxic long")
    sizes = {row.label: row["count"] for row in sample.groupBy("label").count().collect()}
    n_clean, n_toxic = max(1, sizes.get(0, 0)), max(1, sizes.get(1, 0))
    spread = F.sqrt(F.col("toxic") / n_toxic**2 + F.col("clean") / n_clean**2)
    apart = (F.col("toxic") / n_toxic - F.col("clean") / n_clean) / spread
    names = [
        row.name
        for row in counted.groupBy("name").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .filter(apart >= min(LEAST_DEVIATIONS, (LEAST_SHARE * n_toxic) ** 0.5)).orderBy(F.desc(apart), "name").limit(vocabulary).collect()
    ]
    place = {name: i for i, name in enumerate(names)}

    def mark(batch: pa.RecordBatch) -> pa.RecordBatch:
        plain, marked = [], []
        for text in batch.column(0):
            own = [
                sorted({place[f] for word in WORD.findall(part.lower()) for f in features(word) if f in place})
                for part in SENTENCE.findall(text.as_py())
            ]
            marked.append([ids for ids in own if ids])
            plain.append(len(own) - len(marked[-1]))
        columns = [batch.column(1), batch.column(2), pa.array(plain, pa.int64()), pa.array(marked, pa.list_(pa.list_(pa.int64())))]
        return pa.RecordBatch.from_arrays(columns, ["label", "weight", "plain", "marked"])

    rows = per_batch(sample, mark, "label int, weight double, plain long, marked array<array<long>>").collect()
    if not rows:
        return ToxicityModel({}, -20.0)
    weights, bias = fit([tuple(row) for row in rows], len(names))
    return ToxicityModel({name: float(w) for name, w in zip(names, weights) if abs(w) > 0.01}, bias)


def score_sentences(
    docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5
) -> DataFrame:
    """One row per document: its id, ``score`` and ``offending`` sentences.

    A document is toxic if any sentence is: ``score`` joins the sentences'
    own probabilities by noisy-or.  ``offending`` has ``start``, ``end``
    (characters) and ``score`` of each sentence at or above ``threshold``.
    Null and empty texts have the small score of a text without sentences.
    Repeated rows each keep a row.  Other columns are not read.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [sent.value.score(text.as_py(), threshold) for text in batch.column(1)]
        span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
        columns = [batch.column(0), pa.array([own[0] for own in found]), pa.array([own[1] for own in found], pa.list_(span))]
        return pa.RecordBatch.from_arrays(columns, [id_col, "score", "offending"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return per_batch(
        docs.select(id_col, text_col), score,
        f"`{id_col}` {id_type}, score double, offending array<struct<start:long,end:long,score:double>>",
    )
