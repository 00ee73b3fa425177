"""Reporting completeness: which shop sent valid sales on which day.

The grid of shops by days is produced by attaching a bounded day list (the
distinct days of the data or the days of one month) to each shop and exploding
it, then left-joining the observed shop-days.  The day list is a one-row
aggregate evaluated as a scalar subquery; no cross join of two tables is made.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators import registry as reg
from shoplens.operators.sales import valid_lines
from shoplens.session import checkpoint_root

REPORTED = "reported"
MISSING = "missing"
OTHER = "other"


def _status(n: F.Column) -> F.Column:
    return F.when(n == 1, F.lit(REPORTED)).when(n == 0, F.lit(MISSING)).otherwise(F.lit(OTHER))


def completeness_long(daily: DataFrame) -> DataFrame:
    """One row per reporting shop and per day on which any shop reported.

    ``reported`` counts the shop's daily turnover rows that day (more than 1
    when it has rows under several companies); a shop's company is the one of
    its latest reported day, the greatest name on a tie.

    One aggregation per shop gathers its company and a map from reported day to
    row count (at most one entry per calendar day); the shop's cells are then
    the global day list exploded and looked up in that map -- no join of an
    exploded grid.
    """
    days = daily.select(F.array_sort(F.collect_set("sale_date"))).scalar()
    per_day = daily.groupBy("shop_id", "sale_date").agg(
        F.count(F.lit(1)).alias("n"), F.max("company").alias("_day_company"))
    shops = per_day.groupBy("shop_id").agg(
        F.max_by("_day_company", "sale_date").alias("company"),
        F.map_from_entries(F.collect_list(F.struct("sale_date", "n"))).alias("_seen"))
    cells = shops.select("company", "shop_id", "_seen", F.explode(days).alias("sale_date"))
    reported = F.coalesce(F.element_at("_seen", F.col("sale_date")), F.lit(0).cast("long"))
    return cells.select("company", "shop_id", "sale_date", reported.alias("reported"),
                        _status(reported).alias("status"))


def completeness_matrix(daily: DataFrame) -> DataFrame:
    """The wide headquarters view: one row per shop, one column per observed day
    (``yyyy-MM-dd``) holding the reporting count.  Its width follows the data,
    so the long form stays the primary result.  The reported shop-days are stored
    first; the column names and the cells both come from them."""
    checkpoint_root(daily.sparkSession)
    daily = daily.select("company", "shop_id", "sale_date").checkpoint()
    days = [str(r.sale_date) for r in daily.select("sale_date").distinct().orderBy("sale_date").collect()]
    return (completeness_long(daily).withColumn("day", F.date_format("sale_date", "yyyy-MM-dd"))
            .groupBy("company", "shop_id").pivot("day", days).agg(F.sum("reported"))
            .fillna(0))


def month_bounds(month: dt.date) -> tuple[dt.date, dt.date]:
    first = month.replace(day=1)
    last = first.replace(day=calendar.monthrange(first.year, first.month)[1])
    return first, last


def calendar_completeness(priced: DataFrame, clean: DataFrame, month: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Every shop active at the month's end against every day of the month;
    ``reported`` is true when the shop id has a valid line that day, whatever
    company the line carries.  Each shop's reported days (at most the days of
    the month) are gathered into one array before meeting the shop list."""
    first, last = month_bounds(month)
    shops = reg.active_shops_as_of(clean, last).select("company", "shop_id").distinct()
    seen = (valid_lines(priced).where(F.col("sale_date").between(F.lit(first), F.lit(last)))
            .groupBy("shop_id").agg(F.collect_set("sale_date").alias("_seen")))
    cells = (shops.join(seen, "shop_id", "left")
             .select("company", "shop_id", "_seen",
                     F.explode(F.sequence(F.lit(first), F.lit(last))).alias("sale_date")))
    reported = F.coalesce(F.array_contains("_seen", F.col("sale_date")), F.lit(False))
    return cells.select("company", "shop_id", "sale_date", reported.alias("reported"))


def missing_days_per_shop(long: DataFrame) -> DataFrame:
    """Reported and missing days per shop and its first missing day."""
    return long.groupBy("shop_id", "company").agg(
        F.count_if(F.col("reported") >= 1).alias("n_reported"),
        F.count_if(F.col("reported") == 0).alias("n_missing"),
        F.min(F.when(F.col("reported") == 0, F.col("sale_date"))).alias("first_missing"),
    ).select("company", "shop_id", "n_reported", "n_missing", "first_missing")


def shop_reporting_gaps(calendar_grid: DataFrame) -> DataFrame:
    """Maximal runs of consecutive unreported days per shop (gaps and islands:
    within a run, day minus its position among the shop's missing days is
    constant).  A shop's window holds at most one month of days."""
    w = Window.partitionBy("company", "shop_id").orderBy("sale_date")
    missing = (calendar_grid.where(~F.col("reported"))
               .withColumn("_run", F.date_sub("sale_date", F.row_number().over(w).cast("int"))))
    return (missing.groupBy("company", "shop_id", "_run")
            .agg(F.min("sale_date").alias("gap_start"), F.max("sale_date").alias("gap_end"))
            .select("company", "shop_id", "gap_start", "gap_end",
                    (F.datediff("gap_end", "gap_start") + 1).cast("int").alias("n_days")))


def silent_active_shops(sales: DataFrame, clean: DataFrame, as_of: dt.date = dt.date(2024, 1, 31)) -> DataFrame:
    """Shops active at ``as_of`` that sent no sales line at all."""
    senders = sales.select("shop_id").distinct()
    return (reg.active_shops_as_of(clean, as_of)
            .join(senders, "shop_id", "left_anti")
            .select("shop_id", "company", "shop_format").distinct())
