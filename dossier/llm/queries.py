"""Ready-to-run text operators over the ``documents`` folder: ``query(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.llm import (
    contamination, hard_negatives, language_id, language_model, line_dedup, merkle, mixing, repetition, secrets, simhash,
    token_files, topics, topk, toxicity,
)
from dossier.llm.common import fold, per_batch, staged
from dossier.session import new_run_dir

# Token shares of the training mix. Values that are not named share the rest.
SOURCE_SHARES = {f"src{number}": 0.048 for number in range(20)}
LANGUAGE_SHARES = {"en": 0.60, "de": 0.14, "fr": 0.14, "es": 0.11}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie inside a 10-word window of a benchmark item, and the items found."""
    found = contamination.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    n_hit = F.aggregate("hit_ranges", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("items") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language and language spans of each document, learned from four fifths of the labelled ones."""
    docs = table(spark, folder, "documents")
    held_out = fold("doc_id", 5) == 0
    model = language_id.train(docs.filter(~held_out), "text", "lang")
    return language_id.label_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document (3-word shingles, 2 bits)."""
    found = simhash.simhash_components(table(spark, folder, "documents"), shingle_words=3, max_distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document, as digests of their places, with how many belong to one owner only.

    A document stands for a repository and its source for the owner.
    """
    found = secrets.secret_findings(table(spark, folder, "documents"))
    base = F.filter("findings", lambda f: f["kind"] != "bare")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")

    def places(findings) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    return found.select(
        "doc_id", of_kind("assign").alias("n_assign"), of_kind("access").alias("n_access"),
        of_kind("hex").alias("n_hex"), F.sha2(places(base), 256).alias("base_sha256"),
        places(F.col("findings")).alias("spans"),
        F.size(F.filter("findings", lambda f: f["live"])).cast("long").alias("n_live"),
    )


def word_count(text: str) -> Column:
    """Words between white space; 0 for a null or blank text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def with_topics(docs: DataFrame) -> DataFrame:
    """Each document as ``row``, with its number of words and a topic learned from all of them, written once."""
    described = topics.assign(docs, topics.train(docs))
    return staged(described.withColumn("n_tokens", word_count("row.text")), "topics")


def training_margins(described: DataFrame) -> dict[str, mixing.Margin]:
    """Targets for documents from ``with_topics``; small topics are raised within each language."""
    language = mixing.Margin(F.col("row.lang"), LANGUAGE_SHARES)
    return {
        "source_group": mixing.Margin(F.col("row.source"), SOURCE_SHARES),
        "language": language,
        "topic": mixing.evened(described, F.col("n_tokens"), language, F.col("topic")),
    }


def training_mix(docs: DataFrame) -> DataFrame:
    described = with_topics(docs)
    return mixing.mix(described, F.col("n_tokens"), training_margins(described), id_col="row.doc_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling rate of each document for the training mix, and whether it is drawn."""
    return training_mix(table(spark, folder, "documents"))


def tokenizer_file() -> str:
    """The tokenizer in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def token_output(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to ORC files and read back where each document lies."""
    path = new_run_dir(spark, "tokens")
    token_files.write_token_files(table(spark, folder, "documents"), path, tokenizer_file())
    return token_checksums(token_files.read_token_files(spark, path))


def token_checksums(tokens: DataFrame) -> DataFrame:
    """Place, length and CRC-32 of the ids of each document read from token files."""

    def check(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = batch["token_ids"]
        values = np.ascontiguousarray(ids.flatten().to_numpy(zero_copy_only=False), "<i4")
        ends = np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False))
        sums = [zlib.crc32(values[start:end]) for start, end in zip([0, *ends], ends)]
        columns = [batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(sums, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    id_type = tokens.schema["doc_id"].dataType.simpleString()
    return per_batch(tokens, check, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors, by inner product in 64ths, of every vector whose id is divisible by 20."""
    usable = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    vectors = table(spark, folder, "embeddings").filter(usable).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector")
    )
    return topk.exact_top_k(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


# What nearest_vectors returns, as DuckDB SQL over the ``embeddings`` table.
NEAREST_VECTORS_SQL = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE embedding IS NOT NULL
      AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM usable q JOIN usable c ON q.vec_id % 20 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the blocks of lines it repeats from an earlier one, and which those were."""
    return line_dedup.remove_repeated_blocks(table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document and its offending sentences, learned from four fifths of the labels."""
    docs = table(spark, folder, "documents")
    held_out = fold("doc_id", 5) == 0
    model = toxicity.train(docs, table(spark, folder, "labels").filter(~held_out), "toxic")
    return toxicity.score_sentences(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending"
    )


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document, by word frequency and by a context trie, learned from six sevenths of them."""
    held_out = fold("doc_id", 7) == 2
    scored = language_model.score_texts(table(spark, folder, "documents"), ~held_out)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of each document's words: how many, the longest one, and digests of all and of the text left."""
    found = repetition.periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.col2")).alias("start"),
        F.col("longest.length"), (-F.col("longest.col3")).alias("period"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
    exponent = F.expr("1000 * length div period")
    return found.select(*found.columns[:5], exponent.alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives of every vector whose id is divisible by 50, for each of its five nearest positives."""
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 50 == 0)


def version_fingerprints(texts: DataFrame) -> DataFrame:
    """Fingerprints of each text and of its edited version, and how near it is to that and to the next document's."""
    sized = texts.select(
        "doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
        F.sha2("edited_text", 256).alias("edited_sha256"), "text", "edited_text", "next_text",
    )
    return merkle.compare_versions(sized, "text", {"edited_text": "edited", "next_text": "next"}).drop("next_fingerprint")
