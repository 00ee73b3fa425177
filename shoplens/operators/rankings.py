"""Turnover roll-ups and shop rankings, built on daily turnover.

Top and bottom lists use a ``row_number`` filter, which Spark plans as a
``WindowGroupLimit``: every task keeps only its n best rows per company before
the shuffle, so a company holding a third of all shops still sends only n rows
per task to the final ranking.  Full ranks (every shop's place in its company)
use ``rank_within``, which never puts a whole company into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.money import cents, from_cents, margin_pct, money_sum, sum_cents
from shoplens.operators.sales import valid_lines

TOP = "top"
BOTTOM = "bottom"


def shop_turnover(daily: DataFrame) -> DataFrame:
    """Net turnover per company and shop over everything loaded."""
    return daily.groupBy("company", "shop_id").agg(money_sum("net_total").alias("net_total"))


def shop_turnover_from_lines(priced: DataFrame) -> DataFrame:
    """The same totals as ``shop_turnover(daily_turnover(priced))`` in one
    aggregation: cent sums are additive, so summing lines straight to shops
    gives exactly the sum of their daily sums, without the shop-day shuffle."""
    return (valid_lines(priced).where(F.col("company").isNotNull() & F.col("sale_date").isNotNull())
            .groupBy("company", "shop_id").agg(money_sum("net_total").alias("net_total")))


def ranked_list(turnover: DataFrame, side: str = TOP, n: int = 10) -> DataFrame:
    """The n shops with the highest (top) or lowest (bottom) net turnover per
    company, ties to the smaller shop id; ``is_extreme`` flags every shop whose
    value equals the company's maximum (top) or minimum (bottom)."""
    value = F.col("net_total").desc() if side == TOP else F.col("net_total").asc()
    w = Window.partitionBy("company").orderBy(value, F.col("shop_id").asc())
    ranked = turnover.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    extreme = (F.max if side == TOP else F.min)("net_total").over(Window.partitionBy("company"))
    return (ranked.withColumn("is_extreme", F.col("net_total") == extreme)
            .select("company", "shop_id", "net_total", F.col("rank").cast("int"), "is_extreme"))


def rank_within(df: DataFrame, group_cols: list[str], value_col: str, descending: bool = False,
                out_col: str = "rank", buckets: int = 64, group_size_col: str | None = None) -> DataFrame:
    """Exact competition rank: 1 + rows of the same group with a strictly
    smaller value (strictly greater when ``descending``); ties share a rank.

    Built so that no task ever holds a whole group:
      1. collapse rows to distinct (group, value) with a count -- a value
         repeated by many rows becomes one row (partial aggregation);
      2. cut each group's distinct values into ``buckets`` ranges at approximate
         quantiles (a bounded sketch per group);
      3. prefix-sum the bucket counts (one row per bucket) and, inside each
         bucket, the counts of smaller values;
      4. join the rank back on (group, value).
    The result is exact whatever the bucket cut-offs are; the sketch only
    balances the work.  Rows with a null value get a null rank.  With
    ``group_size_col`` the number of non-null values of the group is added too.
    """
    key = -F.col(value_col) if descending else F.col(value_col)
    values = (df.where(F.col(value_col).isNotNull())
              .groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_key", key))
    cuts = [i / buckets for i in range(1, buckets)]
    bounds = values.groupBy(*group_cols).agg(F.percentile_approx("_key", cuts, 1000).alias("_bounds"),
                                             F.sum("_n").alias("_group_size"))
    bucketed = (values.join(bounds, group_cols)
                .withColumn("_bucket", F.size(F.filter("_bounds", lambda b: b < F.col("_key"))))
                .drop("_bounds"))
    size_cols = [F.col("_group_size").alias(group_size_col)] if group_size_col else []
    before = Window.unboundedPreceding
    per_bucket = (bucketed.groupBy(*group_cols, "_bucket").agg(F.sum("_n").alias("_bn"))
                  .withColumn("_before_bucket", F.coalesce(F.sum("_bn").over(
                      Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(before, -1)), F.lit(0)))
                  .drop("_bn"))
    in_bucket = Window.partitionBy(*group_cols, "_bucket").orderBy("_key").rowsBetween(before, -1)
    ranks = (bucketed.withColumn("_before_value", F.coalesce(F.sum("_n").over(in_bucket), F.lit(0)))
             .join(per_bucket, [*group_cols, "_bucket"])
             .select(*group_cols, value_col,
                     (1 + F.col("_before_bucket") + F.col("_before_value")).cast("int").alias(out_col),
                     *size_cols))
    return df.join(ranks, [*group_cols, value_col], "left")


def shop_turnover_percentile(turnover: DataFrame) -> DataFrame:
    """Each shop's percent rank within its company's turnover distribution."""
    ranked = rank_within(turnover, ["company"], "net_total", out_col="rank_asc", group_size_col="_shops")
    pct = F.when(F.col("_shops") > 1, (F.col("rank_asc") - 1) / (F.col("_shops") - 1)).otherwise(F.lit(0.0))
    return ranked.select("company", "shop_id", "net_total", "rank_asc", pct.alias("pct_rank"))


def period_shop_ranking(daily: DataFrame, from_date: dt.date, to_date: dt.date, n: int = 10) -> DataFrame:
    """Top and bottom lists over the daily rows of a date range (both sides)."""
    turnover = shop_turnover(daily.where(F.col("sale_date").between(F.lit(from_date), F.lit(to_date))))
    return (ranked_list(turnover, TOP, n).withColumn("side", F.lit(TOP))
            .unionByName(ranked_list(turnover, BOTTOM, n).withColumn("side", F.lit(BOTTOM)))
            .select("side", "company", "shop_id", "net_total", "rank", "is_extreme"))


def company_turnover_share(turnover: DataFrame) -> DataFrame:
    """Each company's net turnover and its share of the network total."""
    per_company = turnover.groupBy("company").agg(sum_cents("net_total").alias("_c"))
    network = per_company.select(F.sum("_c")).scalar()
    return per_company.select(
        "company", from_cents("_c").alias("net_total"),
        F.when(network != 0, 100.0 * F.col("_c") / network).alias("share_pct"))


def network_daily_turnover(daily: DataFrame) -> DataFrame:
    """Whole-network turnover per day with the number of shops reporting
    (per day and shop first, so the shop count is a row count)."""
    per_shop = daily.groupBy("sale_date", "shop_id").agg(
        sum_cents("cost_total").alias("_c"), sum_cents("gross_total").alias("_g"),
        sum_cents("net_total").alias("_n"))
    return per_shop.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("n_shops"),
        from_cents(F.sum("_c")).alias("cost_total"),
        from_cents(F.sum("_g")).alias("gross_total"),
        from_cents(F.sum("_n")).alias("net_total"))


def monthly_shop_turnover(daily: DataFrame) -> DataFrame:
    """Turnover per company, shop and calendar month."""
    return (daily.withColumn("month", F.trunc("sale_date", "month"))
            .groupBy("company", "shop_id", "month")
            .agg(F.count(F.lit(1)).alias("n_days"),
                 money_sum("cost_total").alias("cost_total"),
                 money_sum("gross_total").alias("gross_total"),
                 money_sum("net_total").alias("net_total")))


def shop_month_to_date_turnover(daily: DataFrame) -> DataFrame:
    """Running month-to-date net turnover per shop; a window holds one shop's
    days of one month (at most 31 rows)."""
    w = (Window.partitionBy("company", "shop_id", F.trunc("sale_date", "month"))
         .orderBy("sale_date").rowsBetween(Window.unboundedPreceding, 0))
    return daily.select("company", "shop_id", "sale_date", "net_total",
                        from_cents(F.sum(cents("net_total")).over(w))
                        .alias("mtd_net_total"))


def weekday_turnover_profile(daily: DataFrame) -> DataFrame:
    """Average net turnover per shop-day by weekday (1 = Monday) per company."""
    return (daily.withColumn("weekday", (F.weekday("sale_date") + 1).cast("int"))
            .groupBy("company", "weekday")
            .agg(F.count(F.lit(1)).alias("n_shop_days"), sum_cents("net_total").alias("_c"))
            .select("company", "weekday", "n_shop_days", from_cents("_c").alias("net_total"),
                    (F.col("_c") / 100.0 / F.col("n_shop_days")).alias("avg_net")))


def shop_sales_per_area(turnover: DataFrame, clean: DataFrame) -> DataFrame:
    """Net turnover per square metre of sales floor and per till."""
    sizes = clean.select("shop_id", "company", "sales_area", "tills").distinct()
    return (turnover.join(sizes, ["shop_id", "company"])
            .select("company", "shop_id", "sales_area", "tills", "net_total",
                    F.when(F.col("sales_area") > 0, F.col("net_total") / F.col("sales_area")).alias("net_per_sqm"),
                    F.when(F.col("tills") > 0, F.col("net_total") / F.col("tills")).alias("net_per_till")))


def turnover_by_format(daily: DataFrame, clean: DataFrame) -> DataFrame:
    """Turnover and margin per company and shop format.  Daily rows are first
    reduced to one row per shop, then paired with the shop's formats."""
    per_shop = daily.groupBy("company", "shop_id").agg(
        sum_cents("net_total").alias("_net"), sum_cents("gross_total").alias("_gross"),
        sum_cents("cost_total").alias("_cost"))
    formats = clean.select("shop_id", "company", "shop_format").distinct()
    sums = (per_shop.join(formats, ["shop_id", "company"])
            .groupBy("company", "shop_format")
            .agg(F.count(F.lit(1)).alias("n_shops"),
                 F.sum("_net").alias("_net"), F.sum("_gross").alias("_gross"), F.sum("_cost").alias("_cost")))
    return sums.select("company", "shop_format", "n_shops",
                       from_cents("_net").alias("net_total"), from_cents("_gross").alias("gross_total"),
                       from_cents("_cost").alias("cost_total"),
                       margin_pct(F.col("_gross").cast("double"), F.col("_cost").cast("double")).alias("margin_pct"))


def shop_format_turnover_per_sqm(turnover: DataFrame, clean: DataFrame) -> DataFrame:
    """Net turnover per square metre of each company and shop format, and how it
    compares with the whole network's figure for the format (100 = equal)."""
    areas = (clean.where(F.col("sales_area") > 0)
             .select("shop_id", "company", "shop_format", "sales_area").distinct())
    groups = (areas.join(turnover, ["shop_id", "company"]).groupBy("company", "shop_format")
              .agg(F.count_distinct("shop_id").alias("n_shops"), sum_cents("net_total").alias("_c"),
                   F.sum("sales_area").alias("area_total")))
    network = (groups.groupBy("shop_format")
               .agg((from_cents(F.sum("_c")) / F.sum("area_total")).alias("format_net_per_sqm")))
    own, usual = F.col("net_total") / F.col("area_total"), F.col("format_net_per_sqm")
    return (groups.withColumn("net_total", from_cents("_c")).join(network, "shop_format")
            .select("company", "shop_format", "n_shops", "net_total", "area_total", own.alias("net_per_sqm"),
                    "format_net_per_sqm", F.when(usual != 0, 100 * own / usual).alias("index_pct")))


def delivery_punctuality_by_shop(sales: DataFrame) -> DataFrame:
    """Per shop: its deliveries, how many came by the day after their sale day, the
    mean delay in days, and the shop's place in the network.

    A delivery's sale day is the one most of its lines carry, the later on a tie;
    missing dates and dates after the arrival do not count.
    """
    arrived = F.to_date("received_at")
    per_day = sales.groupBy("shop_id", "file_name", "received_at", "sale_date").agg(F.count(F.lit(1)).alias("_lines"))
    day = F.max(F.when(F.col("sale_date") <= arrived, F.struct("_lines", "sale_date")))
    delay = F.datediff(arrived, F.col("_day.sale_date"))
    shops = (per_day.groupBy("shop_id", "file_name", "received_at").agg(day.alias("_day"))
             .withColumn("_delay", delay).groupBy("shop_id")
             .agg(F.count(F.lit(1)).alias("n_deliveries"), F.count("_delay").alias("n_dated"),
                  F.count_if(F.col("_delay") <= 1).alias("n_next_day"), F.avg("_delay").alias("mean_delay_days"))
             .withColumn("next_day_pct", F.when(F.col("n_dated") > 0, 100.0 * F.col("n_next_day") / F.col("n_dated")))
             .withColumn("_network", F.lit(1)))
    by_share = rank_within(shops, ["_network"], "next_day_pct", descending=True, out_col="_by_share")
    ranked = rank_within(by_share, ["next_day_pct"], "mean_delay_days", out_col="_by_delay")
    return ranked.select("shop_id", "n_deliveries", "n_dated", "n_next_day", "next_day_pct", "mean_delay_days",
                         (F.col("_by_share") + F.col("_by_delay") - 1).cast("long").alias("rank"))
