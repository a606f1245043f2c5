"""Every text operator on nulls, empty and long texts, repeated rows, clashing columns and empty tables."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dossier.llm import (
    contamination, language_id, language_model, line_dedup, queries, secrets, simhash, token_files, toxicity,
)
from dossier.llm.common import staged
from dossier.session import new_run_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
CLASHING = [
    "row", "id", "owner", "repository", "word", "gram", "n", "line", "doc", "weight", "label", "learn", "key", "found",
    "fingerprint", "component", "component_id", "score", "spans", "items", "n_words", "hit_ranges", "part", "start",
    "rate", "selected", "topic", "language", "findings", "removed", "lang_pred", "n_tokens", "_tokens",
]
ROWS = [
    (1, "The quick brown fox jumps over the lazy dog and then it rests.\nA second line.", "en", "a", 1),
    (2, None, None, None, None),
    (3, "", "en", "a", 0),
    (4, " \n\t ", "de", "b", 4),
    (5, "Der schnelle braune Fuchs springt über den faulen Hund.", "de", "b", 1),
    (5, "Der schnelle braune Fuchs springt über den faulen Hund.", "de", "b", 1),
    (5, "another text under the same number", "en", None, 1),
    (None, "no number here", "en", "a", 1),
    (None, None, None, "a", None),
    (6, "long " * 200_000, "en", "a", 1_000_000),
    (7, "!!! ??? 123 \u0000 \U0001f600 é", None, "c", 1),
]


def toxic(docs):
    marks = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    return toxicity.score_sentences(docs, toxicity.train(docs, marks, "toxic"))


def tokens(docs):
    path = new_run_dir(docs.sparkSession, "tokens")
    token_files.write_token_files(docs, path, queries.tokenizer_file())
    return token_files.read_token_files(docs.sparkSession, path)


def found_in_benchmark(docs):
    items = docs.sparkSession.createDataFrame(
        [("x", "fox jumps over"), ("x", "fox jumps over"), (None, "braune fuchs"), ("y", None), ("z", "")],
        "item_id string, text string",
    )
    return contamination.contamination(docs, items, window=3)


OPERATORS = {
    "secrets": secrets.secret_findings,
    "contamination": found_in_benchmark,
    "mixing": queries.training_mix,
    "tokens": tokens,
    "lines": line_dedup.remove_repeated_blocks,
    "toxicity": toxic,
    "likelihood": lambda docs: language_model.score_texts(docs, F.col("doc_id") != 5),
    "languages": lambda docs: language_id.label_languages(docs, language_id.train(docs, "text", "lang")),
    "simhash": simhash.simhash_components,
}


def plain(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("name", OPERATORS)
def test_each_row_has_a_result_whatever_the_other_columns(spark, name):
    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    found = plain(OPERATORS[name](docs))
    assert len(found) == len(ROWS)
    crowded = docs.select("*", *[F.lit("other").alias(column) for column in CLASHING])
    assert plain(OPERATORS[name](crowded)) == found


@pytest.mark.parametrize("name", OPERATORS)
def test_no_documents_give_no_rows(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.fixture
def folder(spark, scratch):
    spark.createDataFrame([("x", "one two three four five six seven eight nine ten")], "item_id string, text string").write.parquet(
        os.path.join(scratch, "benchmark.parquet")
    )
    return scratch


@pytest.mark.parametrize("rows", [ROWS, []])
def test_pipeline_stages_keep_all_columns(spark, folder, rows):
    docs = spark.createDataFrame(rows, SCHEMA).select("*", *[F.lit("other").alias(column) for column in CLASHING])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        docs = staged(kept, "stage")
    last = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert last.count() == docs.count()


def test_pipeline_drops_copies_benchmark_text_and_wordless_text(spark, folder):
    english = "the cat sat on the mat while it was raining and the dog slept by the old door number"
    rows = [(i, f"{english} {'and then some more words came ' * (i % 3)}{i}", "en", "a", 1) for i in range(12)]
    rows += [
        (20, f"{english} copy", "en", "a", 1), (21, f"{english} copy", "en", "a", 1),
        (22, "so one two three four five six seven eight nine ten it is", "en", "a", 1), (23, "12 34", "en", "a", 1),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)

    def ids(df):
        return {row.doc_id for row in df.collect()}

    assert ids(corpus_pipeline.keep_known_languages(spark, docs, folder)) == ids(docs) - {23}
    assert ids(corpus_pipeline.drop_near_duplicates(spark, docs, folder)) & {20, 21} == {20}
    assert ids(corpus_pipeline.drop_contaminated(spark, docs, folder)) == ids(docs) - {22}


def test_only_near_duplicates_are_dropped_whatever_their_ids(spark, folder):
    rng = random.Random(1)
    a, b, c, d, e = (" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=60)) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (1, c), (1, d), (2, a), (3, d), (4, e), (4, e)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder).collect()
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, [(None, a), (None, b), (1, c), (1, d), (4, e)]))
