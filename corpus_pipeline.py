"""Turn the ``documents`` table into token files for training, one stage after the other.

Each stage takes (spark, docs, folder).  Its result is written to the shared
work folder and read back as the next stage's ``docs``, so a run that loses
executors repeats tasks of one stage only.  All stages but the last return the
columns of ``docs``, extra ones included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.llm import contamination, language_id, mixing, queries, simhash, token_files
from dossier.llm.common import staged
from dossier.session import new_run_dir


def with_row(docs: DataFrame) -> DataFrame:
    """``text`` and the whole ``row``, which an operator can carry along in place of an id."""
    return docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"), "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents without letters and those where no language has half of the letters.

    So null and empty texts go.  Repeated rows share one decision.
    """
    model = language_id.train(docs, "text", "lang")
    found = language_id.label_languages(with_row(docs), model, id_col="row")
    return found.filter((F.col("lang_pred") != "und") & (F.col("score") >= 0.5)).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id.

    Documents with the same id, or without one, are told apart by a hash of
    their text, so only copies are dropped.  No id is smaller than any other.
    """
    key = F.struct("doc_id", F.md5("text").alias("text_hash")).alias("key")
    keyed = docs.select(key, F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"))
    found = simhash.simhash_components(
        keyed.select("key", "row.text"), id_col="key", shingle_words=3, max_distance=2
    )
    first = found.filter(F.col("key") == F.col("component_id")).select("key").distinct()
    return keyed.join(first, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a 10-word window of a benchmark item.

    Null and empty texts hold none and stay; repeated rows share one decision.
    """
    found = contamination.contamination(with_row(docs), queries.table(spark, folder, "benchmark"), id_col="row")
    return found.filter(F.size("items") == 0).select("row.*")


def sample_to_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents so that sources, languages and topics meet their token shares.

    The draw depends on id and text, so exact copies of a row are kept or left
    out together, but different texts without an id, or with a repeated one,
    are not.  Null texts follow the rate of their source and language.
    """
    described = queries.with_topics(docs)
    rate = mixing.sampling_rate(described, F.col("n_tokens"), queries.training_margins(described))
    key = F.struct("row.doc_id", F.md5("row.text").alias("text_hash"))
    return described.filter(mixing.drawn(key, rate)).select("row.*")


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token ids to indexed ORC files; returns the documents read back from them.

    Null and empty texts are an end token alone.  Repeated rows are all
    written; rows with the same id are ordered by a hash of their text.
    """
    path = new_run_dir(spark, "tokens")
    token_files.write_token_files(docs, path, queries.tokenizer_file())
    return token_files.read_token_files(spark, path)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mix", sample_to_mix),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
