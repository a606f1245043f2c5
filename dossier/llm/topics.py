"""Topics learned from the documents themselves: k-means over weighted words."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dossier.llm.common import staged


def _with_words(docs: DataFrame, text_col: str) -> DataFrame:
    text = F.lower(F.coalesce(F.col(text_col), F.lit("")))
    return docs.select(F.struct("*").alias("row"), F.split(text, r"[^\p{L}]+").alias("words"))


def train(
    docs: DataFrame, text_col: str = "text", topics: int = 8, word_slots: int = 1 << 13, seed: int = 0
) -> PipelineModel | None:
    """Learn ``topics`` groups of documents that use the same words, from all documents.

    Words are hashed to ``word_slots`` places and count less the more texts
    hold them.  A repeated text is read once but counts as often as it occurs.
    Null texts teach nothing; without any text there is no model.
    """
    counts = HashingTF(inputCol="words", outputCol="counts", numFeatures=word_slots)
    known = counts.transform(_with_words(docs.select(text_col).dropna(), text_col))
    # Grouped and sorted by a hash of the text, so the rows come in the same order however they were stored.
    texts = staged(
        known.groupBy(F.md5(f"row.{text_col}").alias("key"))
        .agg(F.any_value("counts").alias("counts"), F.count("*").cast("double").alias("copies"))
        .sortWithinPartitions("key"),
        "topics",
    )
    if texts.isEmpty():
        return None
    steps = [
        IDF(inputCol="counts", outputCol="weighted"),
        Normalizer(inputCol="weighted", outputCol="features"),
        # Row by row, which suits sparse rows and also works with fewer distinct texts than topics.
        KMeans(featuresCol="features", predictionCol="topic", weightCol="copies", k=topics, seed=seed, solver="row"),
    ]
    return PipelineModel([counts, *Pipeline(stages=steps).fit(texts).stages])


def assign(docs: DataFrame, model: PipelineModel | None, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` as the struct ``row``, with its ``topic`` (from 0).

    Null and empty texts get the topic nearest to a text without words, and
    without a model every row has topic 0.  Repeated rows share a topic.
    """
    if model is None:
        return docs.select(F.struct("*").alias("row"), F.lit(0).alias("topic"))
    return model.transform(_with_words(docs, text_col)).select("row", "topic")
