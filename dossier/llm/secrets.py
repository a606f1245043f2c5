"""Secrets in text, judged by how many repositories and owners share the same credential."""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections import Counter
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dossier.llm.common import per_batch, staged

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
BARE = re.compile(r"[A-Za-z0-9+/_-]{16,}")
KINDS = ["assign", "access", "hex", "bare"]


def entropy(value: str) -> float:
    """Bits per character."""
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())


def candidates(text: str | None) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, credential) of everything in a text that may be a secret.

    ``assign`` is a named value of six characters or more, ``access`` an
    access key id, ``hex`` a long hexadecimal string, and ``bare`` any other
    random-looking string with letters and digits outside of those.
    """
    text = text or ""
    found = []
    if ":" in text or "=" in text:
        found = [("assign", *m.span(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span(), m[0]) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span(), m[0]) for m in HEX.finditer(text)]
    taken = sorted((start, end) for _, start, end, _ in found)
    starts = [start for start, _ in taken]
    furthest = [0, *accumulate((end for _, end in taken), max)]
    for match in BARE.finditer(text):
        value = match[0]
        if value.isalpha() or value.isdigit() or entropy(value) < 3.2:
            continue
        if furthest[bisect_left(starts, match.end())] <= match.start():
            found.append(("bare", *match.span(), value))
    return found


def secret_findings(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    repository_col: str = "doc_id",
    owner_col: str = "source",
    example_owners: int = 3,
) -> DataFrame:
    """One row per document: its id and ``findings``, ordered by start and kind.

    Each finding has ``start`` and ``end`` (characters, end exclusive), its
    ``kind``, the ``digest`` (SHA-256) of the credential, the number of distinct
    ``repositories`` and ``owners`` whose text holds that credential anywhere in
    the corpus, and ``live``: whether fewer than ``example_owners`` owners hold
    it.  Widely copied strings are documentation examples or checksums; a
    credential of one owner is probably in use.  Bare strings, which nothing
    else marks as secret, are reported only where live.

    A repository counts as another one under another owner; null owners count
    as one owner, null repositories as one repository.  Null and empty texts
    have no findings.  Repeated rows each keep a row but do not raise the
    counts.  Other columns are not read.
    """
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        F.coalesce(F.col(repository_col).cast("string"), F.lit("")).alias("repository"),
        F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"), F.col(text_col).alias("text"),
    )
    fields = [("start", pa.int64()), ("rank", pa.int32()), ("end", pa.int64()), ("digest", pa.string())]

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [
            [
                {"start": start, "rank": KINDS.index(kind), "end": end, "digest": hashlib.sha256(value.encode()).hexdigest()}
                for kind, start, end, value in candidates(text.as_py())
            ]
            for text in batch["text"]
        ]
        columns = [batch[name] for name in ("row", "id", "repository", "owner")]
        return pa.RecordBatch.from_arrays(
            [*columns, pa.array(found, pa.list_(pa.struct(fields)))], ["row", "id", "repository", "owner", "found"]
        )

    id_type = docs.schema[id_col].dataType.simpleString()
    scanned = staged(
        per_batch(
            rows, scan,
            f"row long, id {id_type}, repository string, owner string, "
            "found array<struct<start:long,rank:int,end:long,digest:string>>",
        ),
        "secrets",
    )
    each = scanned.select("row", "repository", "owner", F.explode("found").alias("f")).select(
        "row", "repository", "owner", "f.*"
    )
    spread = (
        each.select("digest", "owner", "repository").distinct()
        .groupBy("digest", "owner").agg(F.count(F.lit(1)).alias("repositories"))
        .groupBy("digest").agg(F.sum("repositories").alias("repositories"), F.count(F.lit(1)).alias("owners"))
    )
    kinds = F.array(*[F.lit(kind) for kind in KINDS])
    judged = (
        each.join(spread, "digest")
        .withColumn("live", F.col("owners") < example_owners)
        .filter(F.col("live") | (F.col("rank") < KINDS.index("bare")))
        .withColumn("kind", kinds[F.col("rank")])
    )
    fields_out = ["start", "rank", "end", "kind", "digest", "repositories", "owners", "live"]
    findings = judged.groupBy("row").agg(F.array_sort(F.collect_list(F.struct(*fields_out))).alias("findings"))
    nothing = F.array().cast(findings.schema["findings"].dataType)
    return scanned.select("row", "id").join(findings, "row", "left").select(
        F.col("id").alias(id_col), F.coalesce("findings", nothing).alias("findings")
    )
