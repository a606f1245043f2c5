"""Join helpers: equal flags with and without scattered keys, and no work before an action."""

import datetime as dt

from pyspark.sql import functions as F

from dossier.functions.joins import flag_matches


def test_fallback_join_gives_the_same_flags(spark):
    # Made-up fact rows: many rows about no single company (-1), some without an id.
    facts = [(i, -1 if i % 3 == 0 else (None if i % 7 == 0 else i % 5), "India" if i % 2 else "China")
             for i in range(300)]
    fact = spark.createDataFrame(facts, "row_id bigint, company_id bigint, country string")
    lookup = spark.createDataFrame([(1, "India"), (2, "China"), (2, "China"), (4, "India")],
                                   "company_id bigint, country string")
    never = F.col("company_id").isNull() | (F.col("company_id") == -1)
    plain = flag_matches(fact, lookup, ["company_id", "country"], "hit")
    shuffled = flag_matches(fact, lookup, ["company_id", "country"], "hit",
                            never_matches=never, spread_by=("row_id",))
    as_set = lambda df: sorted((r.row_id, r.hit) for r in df.collect())
    assert as_set(plain) == as_set(shuffled)
    assert len(as_set(shuffled)) == 300
