"""Token ids in ORC files: run-length encoded, indexed, and in document order."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from dossier.llm.common import give_back_memory, kept_in_worker
from dossier.session import ship_package

SLICE_BYTES = 8 << 20
# Lower-case words of ASCII and western letters; "<" may begin a special token.
PLAIN = "^[!-;=-@\\[-~\u00df-\u00f6\u00f8-\u00ff]+$"
# How the tokenizers divide such a word before they look for tokens.
PIECE = "'s|'t|'re|'ve|'m|'ll|'d|[a-z\u00df-\u00f6\u00f8-\u00ff]+|[0-9]|[^a-z0-9\u00df-\u00f6\u00f8-\u00ff]+"
END_OF_PIECE = "</w>"


def regrouped(lists: pa.ListArray, offsets: pa.Array) -> pa.ListArray:
    """``lists`` joined into longer ones, which begin and end at the given ``offsets`` of lists."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


class Encoder:
    """Encode texts column by column, each distinct word and piece of a slice once.

    White space never becomes a token or joins one with the tokenizers this
    is made for, which ignore case, divide words as ``PIECE`` does and mark
    the last token of each piece.  The ids of a text are those of its words in
    a row.  Plain words are cut here and sent together to a tokenizer that
    only merges, with the same model; all others take the whole tokenizer.
    No words are kept from slice to slice, so memory does not grow with them.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.merger = Tokenizer(self.tokenizer.model)
        self.merger.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        # The model's signs for the bytes of western letters; those of ASCII stand for themselves.
        signs = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.signs = {number: signs.pre_tokenize_str(chr(number))[0][0] for number in range(0xDF, 0x100)}
        vocabulary = self.merger.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[number for token, number in vocabulary.items() if token.endswith(END_OF_PIECE)]] = True
        self.end_id = end_id

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each text closed by the end id, and how many each has."""
        texts = pc.fill_null(texts, "")
        # Special tokens are told by their case.
        words = pc.ascii_split_whitespace(pc.if_else(pc.match_substring(texts, "<"), texts, pc.ascii_lower(texts)))
        coded = words.flatten().dictionary_encode()
        ids = self._words(coded.dictionary).take(coded.indices)
        bounds = ids.offsets.to_numpy()[words.offsets.to_numpy()]
        return np.insert(ids.flatten().to_numpy(), bounds[1:], self.end_id), np.diff(bounds) + 1

    def _words(self, words: pa.StringArray) -> pa.ListArray:
        """The ids of each word."""
        plain = pc.match_substring_regex(words, PLAIN)
        other = pc.invert(plain)
        encoded = pa.concat_arrays([self._plain(words.filter(plain)), self._other(words.filter(other))])
        places = np.concatenate([np.flatnonzero(plain), np.flatnonzero(other)])
        return encoded.take(pa.array(np.argsort(places)))

    def _plain(self, words: pa.StringArray) -> pa.ListArray:
        spaced = pc.ascii_rtrim(pc.replace_substring_regex(words, PIECE, r"\0 "), " ")
        pieces = pc.split_pattern(spaced, " ")
        coded = pieces.flatten().dictionary_encode()
        # In small parts, because the tokenizer needs some hundred bytes for each piece.
        parts = [coded.dictionary[i:i + 10_000] for i in range(0, len(coded.dictionary), 10_000)]
        ids = np.concatenate([np.zeros(0, np.int32), *map(self._merge, parts)])
        ends = np.flatnonzero(self.closes[ids]) + 1
        if len(ends) != len(coded.dictionary):
            raise ValueError("the tokenizer does not mark the last token of each piece")
        by_piece = pa.ListArray.from_arrays(pa.array(np.insert(ends, 0, 0), pa.int32()), ids)
        return regrouped(by_piece.take(coded.indices), pieces.offsets)

    def _merge(self, pieces: pa.StringArray) -> np.ndarray:
        text = " ".join(pieces.to_pylist())
        text = text if text.isascii() else text.translate(self.signs)
        encoded = self.merger.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded[0].ids, np.int32)

    def _other(self, words: pa.StringArray) -> pa.ListArray:
        encoded = self.tokenizer.encode_batch_fast(words.to_pylist(), add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encoded], pa.list_(pa.int32()))


def write_token_files(
    docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Write the token ids of every document to ORC files under ``path``, which must be new.

    Files follow each other in ascending order of the id, and so do the rows
    in them; ``part`` numbers the files and ``start`` counts the ids before a
    row in its file.  ORC stores integers run-length encoded, keeps the least
    and greatest id of every stripe and row group, and a Bloom filter of the
    ids, so a reader can take stripes in parallel and skip those without the
    documents it wants.

    ``end_id`` closes each document, so null and empty texts hold that id
    alone.  Null ids come first.  Repeated rows are all written; rows with the
    same id follow each other by a hash of their text.  No documents give files
    without rows.  Other columns are not read.
    """
    ship_package(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()
    ordered = (
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Kept for all tasks of a Python worker, because reading a tokenizer takes long.
        encoder = kept_in_worker(Encoder, tokenizer_json, end_id)
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            size = max(1, batch.num_rows * SLICE_BYTES // max(batch.nbytes, SLICE_BYTES))
            for first in range(0, batch.num_rows, size):
                rows = batch.slice(first, size)
                ids, lengths = encoder.encode(rows.column(1))
                ends = np.cumsum([0, *lengths])
                columns = [
                    rows.column(0), pa.array(np.full(len(lengths), part, np.int32)), pa.array(before + ends[:-1]),
                    pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids),
                ]
                before += int(ends[-1])
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "start", "n_tokens", "token_ids"])
        give_back_memory()

    encoded = ordered.mapInArrow(encode, f"doc_id {id_type}, part int, start long, n_tokens long, token_ids array<int>")
    (
        encoded.write.option("orc.compress", "zstd")
        .option("orc.bloom.filter.columns", "doc_id")
        .option("orc.row.index.stride", "1000")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``token_ids`` of each document.

    Filters on ``doc_id`` reach the ORC reader.
    """
    rows = spark.read.orc(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each file.
    files = rows.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")
    )
    return rows.join(F.broadcast(files), "part").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "token_ids"
    )
