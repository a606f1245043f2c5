"""SimHash near-duplicates, found through an inverted index on the bytes of the fingerprints."""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dossier.llm.common import per_batch, staged
from dossier.operators.graph import connected_components

BYTES = 8
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text: each bit is 1 where over half of the shingle hashes have it.

    Words are split at ASCII white space after lower-casing A to Z.  A text
    with fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    hashed = map(partial(xxhash.xxh64_intdigest, seed=42), map(b" ".join, zip(*(words[i:] for i in range(n)))))
    count = len(words) - n + 1
    ones = np.zeros(64, np.int64)
    for done in range(0, count, HASHES_AT_ONCE):
        hashes = np.fromiter(hashed, np.dtype("<u8"), min(HASHES_AT_ONCE, count - done))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, BYTES), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<i8")[0])


def spanning_links(members: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links that join all members within ``max_distance`` bits, directly or through others.

    Per pair, the bytes equal at the same position are tallied; pairs with
    the guaranteed number of matches are verified bit by bit.  A member that
    is reached is not compared again, so the links form a tree, not all pairs.
    """
    links, reached, rest = [], [], np.asarray(members, np.int64)
    while rest.size:
        if not reached:
            reached, rest = [rest[0]], rest[1:]
            continue
        node = reached.pop()
        differing = rest ^ node
        matches = (differing.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
        near = matches >= BYTES - max_distance
        near[near] = np.bitwise_count(differing[near].view(np.uint64)) <= max_distance
        links += [(int(node), int(other)) for other in rest[near]]
        reached += list(rest[near])
        rest = rest[~near]
    return links


def near_links(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """(a, b) links that connect distinct ``fingerprint`` values within ``max_distance`` bits.

    So few bits touch at most ``max_distance`` bytes: such a pair is sure to
    share the others at their positions.  The index therefore has a posting
    list for each choice of that many positions and the bytes there.  Members
    of one list differ in ``max_distance`` bytes only, so a list holds at most
    256 ** max_distance fingerprints (65,536 for two), however many documents
    resemble each other.
    """
    if not 1 <= max_distance <= 2:
        raise ValueError("max_distance must be 1 or 2, which keeps posting lists small")
    everywhere = (1 << 64) - 1
    masks = [
        everywhere ^ sum(255 << (8 * position) for position in left_out)
        for left_out in combinations(range(BYTES), max_distance)
    ]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    postings = fingerprints.select(
        "fingerprint",
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("positions"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bytes"))
            for i, mask in enumerate(signed)
        ])).alias("entry"),
    )
    # The fingerprints are small but their lists take time, so size alone must not merge the partitions.
    parts = int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lists = postings.repartition(parts, "entry").groupBy("entry").agg(F.collect_list("fingerprint").alias("members")).filter(F.size("members") > 1)

    def link(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [pair for members in batch.column(0).to_pylist() for pair in spanning_links(members, max_distance)]
        ends = np.array(found, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    return per_batch(lists.select("members"), link, "a long, b long")


def simhash_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (long) and ``component_id``.

    Documents belong together when a chain of fingerprints links them, each
    within ``max_distance`` bits of the next; ``component_id`` is the smallest
    id in the group.  Only distinct fingerprints are compared, so thousands
    of copies cost one entry.  Null and empty texts have fingerprint 0 and are
    linked like any other.  Repeated rows each keep a row; null ids never name
    a group unless all its ids are null.  Other columns are not read.
    """

    def prints(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], [id_col, "fingerprint"])

    id_type = docs.schema[id_col].dataType.simpleString()
    marked = staged(per_batch(docs.select(id_col, text_col), prints, f"`{id_col}` {id_type}, fingerprint long"), "simhash")
    distinct = marked.groupBy("fingerprint").agg(F.min(id_col).alias("least"))
    groups = connected_components(near_links(distinct.select("fingerprint"), max_distance), "a", "b")
    named = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")
