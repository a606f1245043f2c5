"""Crosswalk checks: faulty entries and connected clusters of keys and ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dossier.functions.text import collapse_ws, is_blank, strip_ws
from dossier.functions.urls import query_param_id
from dossier.session import checkpointed


def crosswalk_audit(company_map: DataFrame, company_info: DataFrame) -> DataFrame:
    """Each distinct (company_key, company_id) with its faults.

    problem is the first of: no_company, shared_id (id reached from several
    keys), repeated (entry held more than once), ok.
    """
    pairs = (
        company_map.filter(F.col("company_key").isNotNull() & F.col("company_id").isNotNull())
        .groupBy("company_key", "company_id")
        .agg(F.count(F.lit(1)).alias("entries"))
    )
    per_id = pairs.groupBy("company_id").agg(F.count(F.lit(1)).alias("keys_for_id"))
    pairs = pairs.join(per_id, "company_id")
    known = company_info.select("company_key").dropna().distinct().withColumn("has_company", F.lit(True))
    problem = (
        F.when(~F.col("has_company"), "no_company")
        .when(F.col("keys_for_id") > 1, "shared_id")
        .when(F.col("entries") > 1, "repeated")
        .otherwise("ok")
    )
    return (
        pairs.join(known, "company_key", "left")
        .withColumn("has_company", F.coalesce("has_company", F.lit(False)))
        .select(
            "company_key", "company_id", "entries", "has_company",
            F.col("keys_for_id").cast("bigint").alias("keys_for_id"), problem.alias("problem"),
        )
    )


def crosswalk_suggestions(listing: DataFrame, company_map: DataFrame, company_info: DataFrame) -> DataFrame:
    """For each listed company id that the crosswalk lacks: its name, its reports and the company it may be.

    Companies without a crosswalk entry are matched by name, ignoring case and
    white space.  Only a single match is proposed; ``matches`` shows when a
    name fits several companies.
    """
    named = listing.filter(~is_blank("company_text")).select(
        query_param_id("company_href", "companyId").alias("company_id"), strip_ws("company_text").alias("name"),
        "country", query_param_id("doc_href", "versionId").alias("version_id"),
    ).filter(F.col("company_id") != -1)
    known = company_map.select("company_id").dropna().distinct()
    # One small row for each id keeps much-listed companies out of the join with the crosswalk.
    unmapped = named.select("company_id").distinct().join(known, "company_id", "left_anti")
    open_rows = named.join(unmapped, "company_id", "left_semi").distinct()
    found = open_rows.groupBy("company_id").agg(
        F.min("name").alias("listed_name"),
        F.count_distinct(F.when(F.col("version_id").isNotNull(), F.struct("country", "version_id"))).alias("reports"),
    )
    free = company_info.join(company_map.select("company_key").dropna().distinct(), "company_key", "left_anti").select(
        "company_key", F.lower(collapse_ws("company_name")).alias("_name")
    )
    names = open_rows.select("company_id", F.lower(collapse_ws("name")).alias("_name")).distinct()
    matched = names.join(free, "_name").groupBy("company_id").agg(
        F.count_distinct("company_key").alias("matches"), F.min("company_key").alias("company_key")
    )
    return found.join(matched, "company_id", "left").select(
        "company_id", "listed_name", "reports", F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
        F.when(F.col("matches") == 1, F.col("company_key")).alias("company_key"),
    )


def connected_components(links: DataFrame, first: str, second: str) -> DataFrame:
    """(node, component) for every node of an undirected graph given by its links.

    ``component`` is the least node that can be reached.  Alternating
    large-star and small-star steps: each node hands its larger neighbours,
    then its smaller ones, to its least neighbour, until every node hangs
    directly below the least node of its component.  The rounds grow with the
    logarithm of the longest chain.  Each round is checkpointed to the shared
    checkpoint folder.  Links with a null end are ignored; a link from a node
    to itself makes that node a component of its own.
    """
    ends = checkpointed(links.select(F.col(first).alias("a"), F.col(second).alias("b")).dropna())
    loops = ends.filter("a = b").select("a").distinct()
    edges = checkpointed(_downward(ends))
    state = _fingerprint(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = _downward(both.join(least, "a").filter("b > a").select("b", "m"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = checkpointed(_downward(small.select("b", "m").union(least)))
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    found = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = edges.select("b").union(loops).distinct().withColumnRenamed("b", "node")
    roots = roots.join(found, "node", "left_anti")
    return found.union(roots.select("node", F.col("node").alias("component")))


def _downward(edges: DataFrame) -> DataFrame:
    """Each link once, as (a, b) with a > b."""
    left, right = edges.columns
    return (
        edges.filter(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
        .distinct()
    )


def _fingerprint(edges: DataFrame) -> tuple:
    """Number of links and a sum of their hashes, which change when the links do."""
    mixed = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(mixed)).first())


def crosswalk_components(company_map: DataFrame) -> DataFrame:
    """Connected clusters of the bipartite key-id graph, labelled by their least key.

    Nodes are (kind, id) pairs, keys before portal ids, clustered with
    ``connected_components``.  A key whose every entry lacks an id is a cluster
    of its own.
    """
    entries = company_map.select("company_key", "company_id").filter(F.col("company_key").isNotNull()).distinct()
    key_node = F.struct(F.lit(0).alias("kind"), F.col("company_key").alias("id"))
    id_node = F.struct(F.lit(1).alias("kind"), F.col("company_id").alias("id"))
    ends = entries.select(key_node.alias("a"), F.when(F.col("company_id").isNull(), key_node).otherwise(id_node).alias("b"))
    nodes = checkpointed(connected_components(ends, "a", "b")).select(
        "node.kind", "node.id", F.col("component.id").alias("component")
    )
    sizes = nodes.groupBy("component").agg(
        F.count_if(F.col("kind") == 0).alias("keys"), F.count_if(F.col("kind") == 1).alias("ids")
    )
    return nodes.filter("kind = 0").join(sizes, "component").select(
        F.col("id").alias("company_key"), "component", "keys", "ids"
    )
