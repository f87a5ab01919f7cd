"""The daily leakage summary.

Transactions and findings count on the UTC date of their own created_at.
Each aggregate groups by date (with map-side partial aggregation, so a
dominant seller costs no more than others), then the pieces are left-joined
to a spine of every date in range, so that one pass backfills any range and
a day without rows still gets a zero row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leakwatch.functions.money import dec, ratio_percent
from leakwatch.functions.timeutil import utc_date
from leakwatch.session import work_path

DAILY = T.DecimalType(18, 2)
TYPE_ENTRY = T.StructType([T.StructField("count", T.LongType()),
                           T.StructField("amount", DAILY)])
SELLER_ENTRY = T.StructType([T.StructField("seller_id", T.StringType()),
                             T.StructField("count", T.LongType()),
                             T.StructField("amount", DAILY)])


def _amount(col: str = "leakage_amount") -> Column:
    return F.coalesce(F.col(col), dec("0.00"))


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back."""
    path = work_path(df.sparkSession, "rollups", f"{name}-{uuid.uuid4().hex[:12]}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _spine_of(*per_day: DataFrame) -> DataFrame:
    days = per_day[0].select("report_date")
    for more in per_day[1:]:
        days = days.unionByName(more.select("report_date"))
    bounds = days.agg(F.min("report_date").alias("lo"), F.max("report_date").alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("report_date"))


# grouping_id() of each grouping set, columns (report_date, seller_id, category)
# and (report_date, kind); a bit is set for each column aggregated away.
_PER_DAY, _PER_SELLER, _PER_CATEGORY = 3, 1, 2
_FINDINGS_PER_DAY, _FINDINGS_PER_KIND = 1, 0


def ledger_rollup(transactions: DataFrame) -> DataFrame:
    """Per day, per (day, seller) and per (day, category) in one scan.

    Grouping sets expand each row three ways before a single partial
    aggregation and shuffle; all ledger aggregates of the summary read it.
    """
    leaking = F.col("has_leakage") == F.lit(True)
    t = (transactions.withColumn("report_date", utc_date(F.col("created_at")))
         .where(F.col("report_date").isNotNull()))
    return (t.groupingSets([["report_date"], ["report_date", "seller_id"],
                            ["report_date", "category"]],
                           "report_date", "seller_id", "category")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(leaking).alias("k"),
                 F.sum(_amount()).cast(DAILY).alias("amt"),
                 F.sum(F.when(leaking, _amount())).cast(DAILY).alias("leak_amt"),
                 F.grouping_id().alias("gid")))


def findings_rollup(findings: DataFrame) -> DataFrame:
    """Per day and per (day, finding type) in one scan, with severity counts."""
    kind = F.when(F.coalesce(F.col("leakage_type"), F.lit("")) == "", F.lit("unknown")) \
        .otherwise(F.col("leakage_type"))
    f = (findings.withColumn("report_date", utc_date(F.col("created_at")))
         .where(F.col("report_date").isNotNull()).withColumn("kind", kind))
    return (f.groupingSets([["report_date"], ["report_date", "kind"]], "report_date", "kind")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum(_amount()).cast(DAILY).alias("amt"),
                 *[F.count_if(F.col("severity") == sev).alias(f"{sev}_findings")
                   for sev in ["critical", "high", "medium", "low"]],
                 F.grouping_id().alias("gid")))


def daily_summary(transactions: DataFrame, findings: DataFrame,
                  spine: DataFrame | None = None, top_k: int = 5) -> DataFrame:
    """One summary row per date of ``spine`` (default: the whole data range).

    The ledger and the findings are each scanned once: their rollups (one
    row per day, per day and seller, per day and category or type; small
    next to the tables) are written once to the shared checkpoint folder, and
    every piece below, the date spine included, reads those. Without the
    checkpoint, column pruning gives each piece its own copy of the rollup
    and the tables are scanned once per piece.
    """
    return summary_of_rollups(materialize(ledger_rollup(transactions), "ledger"),
                              materialize(findings_rollup(findings), "findings"), spine, top_k)


def merged_rollup(parts: DataFrame) -> DataFrame:
    """The rollup of several loads from the rollups of each: all figures are sums."""
    keys = [c for c in ("report_date", "seller_id", "category", "kind", "gid") if c in parts.columns]
    return parts.groupBy(*keys).agg(*(F.sum(c).cast(parts.schema[c].dataType).alias(c) for c in parts.columns
                                      if c not in (*keys, "day", "load")))


def summary_of_rollups(ledger: DataFrame, found: DataFrame, spine: DataFrame | None = None,
                       top_k: int = 5) -> DataFrame:
    """``daily_summary`` from the ``ledger_rollup`` and the ``findings_rollup`` of its rows."""
    if spine is None:
        spine = _spine_of(ledger.where(F.col("gid") == _PER_DAY),
                          found.where(F.col("gid") == _FINDINGS_PER_DAY))
    totals = ledger.where(F.col("gid") == _PER_DAY).select(
        "report_date", F.col("n").alias("total_transactions"),
        F.col("k").alias("transactions_with_leakage"),
        F.col("amt").alias("total_leakage_amount"))
    sellers = ledger.where((F.col("gid") == _PER_SELLER) & (F.col("k") > 0))
    categories = ledger.where((F.col("gid") == _PER_CATEGORY) & (F.col("k") > 0))
    top_category = categories.groupBy("report_date").agg(
        F.min_by(F.col("category"), F.struct(-F.col("leak_amt"), F.col("category")))
        .alias("top_leakage_category"))
    top_seller = sellers.groupBy("report_date").agg(
        F.min_by(F.col("seller_id"), F.struct(-F.col("leak_amt"), F.col("seller_id")))
        .alias("top_leakage_seller"))
    rank = Window.partitionBy("report_date").orderBy(F.col("leak_amt").desc(),
                                                     F.col("seller_id").asc())
    top_sellers = (sellers.withColumn("_r", F.row_number().over(rank))
                   .where(F.col("_r") <= top_k)
                   .groupBy("report_date")
                   .agg(F.sort_array(F.collect_list(F.struct(
                       "_r", "seller_id", F.col("k").alias("count"),
                       F.col("leak_amt").alias("amount")))).alias("_top"))
                   .select("report_date", F.transform("_top", lambda e: F.struct(
                       e["seller_id"].alias("seller_id"), e["count"].alias("count"),
                       e["amount"].alias("amount"))).cast(T.ArrayType(SELLER_ENTRY))
                       .alias("top_sellers")))
    severity = found.where(F.col("gid") == _FINDINGS_PER_DAY).select(
        "report_date", F.col("n").alias("total_findings"),
        *[f"{sev}_findings" for sev in ["critical", "high", "medium", "low"]])
    by_type = (found.where(F.col("gid") == _FINDINGS_PER_KIND).groupBy("report_date")
               .agg(F.map_from_entries(F.collect_list(F.struct(
                   F.col("kind"), F.struct(F.col("n").alias("count"),
                                           F.col("amt").alias("amount")))))
                    .alias("leakage_by_type")))
    out = spine
    for part in [totals, severity, top_category, top_seller, by_type, top_sellers]:
        out = out.join(part, "report_date", "left")
    zero = F.lit(0).cast("bigint")
    total = F.coalesce(F.col("total_transactions"), zero)
    leaking_n = F.coalesce(F.col("transactions_with_leakage"), zero)
    return out.select(
        "report_date",
        total.alias("total_transactions"),
        leaking_n.alias("transactions_with_leakage"),
        F.coalesce(ratio_percent(leaking_n, total, 2, 5), dec("0.00").cast(T.DecimalType(5, 2)))
        .alias("leakage_percentage"),
        F.coalesce(F.col("total_leakage_amount"), dec("0.00").cast(DAILY))
        .alias("total_leakage_amount"),
        *[F.coalesce(F.col(c), zero).alias(c) for c in
          ["total_findings", "critical_findings", "high_findings", "medium_findings",
           "low_findings"]],
        "top_leakage_category", "top_leakage_seller",
        F.coalesce(F.col("leakage_by_type"),
                   F.create_map().cast(T.MapType(T.StringType(), TYPE_ENTRY)))
        .alias("leakage_by_type"),
        F.coalesce(F.col("top_sellers"), F.array().cast(T.ArrayType(SELLER_ENTRY)))
        .alias("top_sellers"))


def day_slice(df: DataFrame, day_start: Column, ts_col: str = "created_at") -> DataFrame:
    """Rows of one UTC day, half-open ``[start, start + 1 day)``, with the
    day as ``report_date`` and its long form (``Sunday, March 31, 2024``) as
    ``display_date``. The range filter reaches the Parquet scan."""
    return (df.where((F.col(ts_col) >= day_start)
                     & (F.col(ts_col) < day_start + F.expr("INTERVAL 1 DAY")))
            .withColumn("report_date", utc_date(day_start))
            .withColumn("display_date", F.date_format(utc_date(day_start),
                                                      "EEEE, MMMM d, yyyy")))
