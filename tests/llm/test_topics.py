"""Topics learned from texts, and margins that even them out."""

import random

import pytest
from pyspark.sql import functions as F

from dossier.llm import mixing, topics

SUBJECTS = {
    "cooking": "flour butter oven bake dough sugar whisk simmer pepper sauce".split(),
    "sailing": "anchor mast harbour tide rudder sail deck knot breeze buoy".split(),
    "music": "chord melody rhythm violin tempo octave drum choir sonata flute".split(),
}


@pytest.fixture(scope="module")
def described(spark):
    rng = random.Random(5)
    rows = [
        (i, subject, " ".join(rng.choices(SUBJECTS[subject] + ["the", "and", "of"], k=40)))
        for i, subject in enumerate(rng.choices(list(SUBJECTS), [6, 3, 1], k=400))
    ]
    docs = spark.createDataFrame(rows, "doc_id long, subject string, text string").repartition(4)
    return topics.assign(docs, topics.train(docs, topics=3)).select("row.*", "topic")


def test_each_subject_gets_a_topic_of_its_own(described):
    pairs = described.select("subject", "topic").distinct().collect()
    assert len(pairs) == 3 and len({row.topic for row in pairs}) == 3


def test_small_topics_are_raised_and_languages_keep_their_shares(described):
    docs = described.withColumn("lang", F.when(F.col("doc_id") % 4 == 0, "de").otherwise("en"))
    language = mixing.Margin(F.col("lang"), {"en": 0.5, "de": 0.5})
    topic = mixing.evened(docs, F.lit(1), language, F.col("topic"), most=1.5)
    assert sum(topic.shares.values()) == pytest.approx(1)
    found = mixing.mix(docs, F.lit(1), {"language": language, "topic": topic}).toPandas()
    weighted = found.rate / found.rate.sum()
    assert weighted[found.language == "de"].sum() == pytest.approx(0.5)
    for name, share in topic.shares.items():
        assert weighted[found.topic == name].sum() == pytest.approx(share)
    counts = docs.filter("lang = 'en'").groupBy("topic").count().toPandas().set_index("topic")["count"]
    small, large = counts.idxmin(), counts.idxmax()
    raised = topic.shares[f"en {small}"] / topic.shares[f"en {large}"]
    assert raised == pytest.approx(1.5 * counts[small] / counts[large])


def test_topics_are_learned_from_every_document(spark):
    rare = spark.range(3).select(F.lit(" ".join(SUBJECTS["music"])).alias("text"))
    common = spark.range(30_000).select(F.concat(F.lit("flour butter oven bake dough "), F.col("id") % 50).alias("text"))
    model = topics.train(common.unionByName(rare), topics=2)
    # The weight of words knows every different text: fifty common ones, which read alike, and the rare one.
    assert model.stages[1].numDocs == 51
