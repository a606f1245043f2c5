"""Who covers which company: coverage spells, a broker shortlist and report counts with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dossier.functions.text import is_blank, strip_ws
from dossier.operators.universe import NO_COMPANY, universe_gate
from dossier.session import checkpointed


def broker_coverage_spells(catalog: DataFrame, gap_days: int = 180) -> DataFrame:
    """Periods in which each broker kept publishing on a company.

    A pause of more than ``gap_days`` starts a new spell; one that ends within
    ``gap_days`` of the newest report of all is ``active``.  Spells are found
    on the distinct publication dates, so their windows are bounded by the
    calendar, not by the number of reports.  A version counts once per spell.
    """
    rows = catalog.filter(
        F.col("date_published").isNotNull() & (F.col("company_id") != NO_COMPANY) & ~is_blank("contributor")
    ).select("contributor", "company_id", "date_published", "version_id").distinct()
    pair = ["contributor", "company_id"]
    by_date = Window.partitionBy(*pair).orderBy("date_published")
    pause = F.datediff("date_published", F.lag("date_published").over(by_date))
    first = F.when(pause.isNull() | (pause > gap_days), F.col("date_published"))
    dates = rows.select(*pair, "date_published").distinct().withColumn("_first", first).select(
        *pair, "date_published", F.max("_first").over(by_date).alias("started")
    )
    newest = rows.agg(F.max("date_published")).first()[0]
    return (
        rows.join(dates, [*pair, "date_published"])
        .groupBy(*pair, "started")
        .agg(F.max("date_published").alias("last_report"), F.count_distinct("version_id").alias("reports"))
        .select(
            *pair, "started", "last_report", "reports",
            (F.datediff(F.lit(newest), "last_report") <= gap_days).alias("active"),
        )
    )


def broker_shortlist(
    catalog: DataFrame, company_map: DataFrame, company_info: DataFrame, cover_pct: int = 90
) -> DataFrame:
    """The brokers that together cover ``cover_pct`` percent of all covered companies, greedily.

    Each step takes the broker that adds most companies nobody before it
    covers (the first by name on a tie): one aggregation over the pairs that
    are left, of which only the winner reaches the driver.
    """
    spark = catalog.sparkSession
    rows = catalog.filter(~is_blank("contributor") & (F.col("company_id") != NO_COMPANY))
    covered_rows = universe_gate(rows, company_map, company_info)
    left = checkpointed(covered_rows.select(strip_ws("contributor").alias("contributor"), "company_id").distinct())
    total = left.select("company_id").distinct().count()
    taken, covered = [], 0
    while 100 * covered < cover_pct * total:
        best = left.groupBy("contributor").agg(F.count(F.lit(1)).alias("added")).orderBy(
            F.desc("added"), "contributor"
        ).first()
        covered += best.added
        taken.append((len(taken) + 1, best.contributor, best.added, covered, covered / total))
        own = left.filter(F.col("contributor") == best.contributor).select("company_id")
        left = checkpointed(left.join(own, "company_id", "left_anti").select("contributor", "company_id"))
    return spark.createDataFrame(
        taken, "rank int, contributor string, added bigint, covered bigint, covered_share double"
    )


def report_cube(reports: DataFrame) -> DataFrame:
    """Loaded reports by country, broker and publication month, with every subtotal.

    The ``all_`` flags tell a subtotal from a group whose own value is null.
    A key that is held twice counts once in each group.
    """
    keyed = reports.select(
        "country", "contributor", F.trunc("date_published", "month").alias("month"),
        F.struct("country", "version_id").alias("_key"),
        F.when(F.col("company_id") != NO_COMPANY, F.col("company_id")).alias("_company"),
    )
    flags = {"country": "all_countries", "contributor": "all_contributors", "month": "all_months"}
    cube = checkpointed(
        keyed.cube(*flags).agg(
            *[(F.grouping(name) == 1).alias(flag) for name, flag in flags.items()],
            F.count_distinct("_key").alias("reports"), F.count_distinct("_company").alias("companies"),
        )
    )
    grand = cube.filter("all_countries AND all_contributors AND all_months").first()
    return cube.withColumn("share", F.col("reports") / F.lit(grand.reports if grand else None).cast("double"))
