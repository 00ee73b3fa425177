"""One-row-per-shop and one-row-per-company summaries for reviews.

Both start from one aggregation of the priced lines, which sums valid lines and
counts anomalous ones together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.money import from_cents, margin_pct, sum_cents
from shoplens.operators.rankings import rank_within
from shoplens.operators.sales import ANOMALOUS, VALID


def shop_totals(priced: DataFrame) -> DataFrame:
    """Per company (not null) and shop: turnover in cents over valid dated lines,
    the days they cover, the last of them, and the number of anomalous lines.
    Lines are summed per day first, so that days are counted as rows."""
    counted = (F.col("status") == VALID) & F.col("sale_date").isNotNull()
    measures = {"net_total": "_n", "gross_total": "_g", "cost_total": "_c"}
    days = (priced.where(F.col("company").isNotNull()).groupBy("company", "shop_id", "sale_date")
            .agg(F.count_if(counted).alias("_lines"), F.count_if(F.col("status") == ANOMALOUS).alias("_anomalies"),
                 *[sum_cents(F.when(counted, F.col(c))).alias(short) for c, short in measures.items()]))
    reported = F.col("_lines") > 0
    return (days.groupBy("company", "shop_id")
            .agg(F.count_if(reported).alias("days_reported"), F.sum("_anomalies").alias("n_anomalies"),
                 F.max(F.when(reported, F.col("sale_date"))).alias("last_day"),
                 *[F.sum(short).alias(short) for short in measures.values()]))


def shop_scorecard(priced: DataFrame) -> DataFrame:
    """Per (company, shop) with daily turnover: net turnover, competition rank
    in the company, days reported, anomalous lines and margin."""
    per_shop = (shop_totals(priced).where(F.col("days_reported") > 0)
                .select("company", "shop_id", from_cents("_n").alias("net_total"), "days_reported", "n_anomalies",
                        margin_pct(F.col("_g").cast("double"), F.col("_c").cast("double")).alias("margin_pct")))
    return (rank_within(per_shop, ["company"], "net_total", descending=True, out_col="rank_in_company")
            .select("company", "shop_id", "net_total", "rank_in_company", "days_reported", "n_anomalies",
                    "margin_pct"))


def company_kpi_summary(companies: DataFrame, active_counts: DataFrame, priced: DataFrame,
                        daily: DataFrame) -> DataFrame:
    """One headline row per company of the company list.

    Completeness is the share of reported cells in the grid of the company's shops
    by all days on which any shop reported; a shop counts for the company of its
    latest reported day, the greatest name on a tie.
    """
    shops = shop_totals(priced)
    reporting = F.col("days_reported") > 0
    totals = shops.groupBy("company").agg(
        F.count_if(reporting).alias("n_reporting_shops"), F.sum("n_anomalies").alias("n_anomalies"),
        *[F.sum(c).alias(c) for c in ("_n", "_g", "_c")])
    n_days = daily.select(F.count_distinct("sale_date")).scalar()
    cells = (shops.where(reporting).groupBy("shop_id")
             .agg(F.max(F.struct("last_day", "company")).alias("_last"), F.max("days_reported").alias("_days"))
             .groupBy(F.col("_last.company").alias("company"))
             .agg((100.0 * F.sum("_days") / (F.count(F.lit(1)) * n_days)).alias("completeness_pct")))
    zero = F.lit(0).cast("long")
    return (companies
            .join(active_counts.withColumnRenamed("n_shops", "n_active"), "company", "left")
            .join(totals, "company", "left")
            .join(cells, "company", "left")
            .select("company",
                    F.coalesce("n_active", zero).alias("n_active"),
                    F.coalesce("n_reporting_shops", zero).alias("n_reporting_shops"),
                    from_cents(F.coalesce("_n", zero)).alias("net_total"),
                    from_cents(F.coalesce("_g", zero)).alias("gross_total"),
                    from_cents(F.coalesce("_c", zero)).alias("cost_total"),
                    margin_pct(F.coalesce("_g", zero).cast("double"), F.coalesce("_c", zero).cast("double"))
                    .alias("margin_pct"),
                    F.coalesce("n_anomalies", zero).alias("n_anomalies"),
                    "completeness_pct"))
