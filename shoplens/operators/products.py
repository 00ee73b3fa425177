"""Products: turnover per product, top products, price deviation, bar code
quality and sketch-based estimates for very large networks.

One carrier bag bar code is on about a tenth of all lines, so every product
aggregation relies on partial (map-side) aggregation, and distinct counts use
mergeable sketches rather than collecting sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.ean import ean_kind, ean_number, ean_padded
from shoplens.functions.money import from_cents, sum_cents
from shoplens.operators.sales import valid_lines


def with_ean_number(priced: DataFrame) -> DataFrame:
    return priced.withColumn("ean_number", ean_number("ean"))


def product_turnover_by_company(priced: DataFrame) -> DataFrame:
    """Valid sales per company and product (bar code as a number; unreadable
    codes form one null group per company).

    Two aggregation levels -- per (company, product, shop), then per (company,
    product) -- give the distinct shop count as a plain row count, so no input
    row is duplicated for the distinct count.  A shop's lines of a product are few, so
    they meet before they are summed: the tasks that read the lines would hold a sum
    for nearly every line."""
    per_shop = (with_ean_number(valid_lines(priced)).where(F.col("company").isNotNull())
                .select("company", "ean_number", "shop_id", "quantity", "net_total", "gross_total")
                .repartition("company", "ean_number", "shop_id")
                .groupBy("company", "ean_number", "shop_id")
                .agg(F.count(F.lit(1)).alias("_lines"), sum_cents("quantity").alias("_q"),
                     sum_cents("net_total").alias("_n"), sum_cents("gross_total").alias("_g")))
    return (per_shop.groupBy("company", "ean_number")
            .agg(F.sum("_lines").alias("n_lines"),
                 from_cents(F.sum("_q")).alias("quantity"),
                 from_cents(F.sum("_n")).alias("net_total"),
                 from_cents(F.sum("_g")).alias("gross_total"),
                 F.count(F.lit(1)).alias("n_shops")))


def top_products_per_company(product_turnover: DataFrame, n: int = 10) -> DataFrame:
    """The n products with the greatest net value per company, ties to the
    smaller bar code (planned as a per-task group limit before the shuffle)."""
    w = Window.partitionBy("company").orderBy(F.col("net_total").desc(), F.col("ean_number").asc())
    return (product_turnover.where(F.col("ean_number").isNotNull())
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("company", "ean_number", "net_total", F.col("rank").cast("int")))


def _distinct_estimate(col: str, lg_k: int) -> F.Column:
    """Distinct-count estimate from a mergeable HLL sketch.  The sketch keeps an
    exact list of hashes while a group is small, so small counts come out
    exact; large groups cost 2**lg_k small registers (relative error about
    1.04 / sqrt(2**lg_k), 1.6% for lg_k = 12)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_distinct_products_per_shop(sales: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimate of the distinct bar code texts each shop sold (all lines)."""
    return (sales.groupBy("shop_id")
            .agg(_distinct_estimate("ean", lg_k).alias("approx_products")))


def approx_distinct_shops_per_product(priced: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimate of the shops selling each product on valid lines."""
    pairs = (with_ean_number(valid_lines(priced)).where(F.col("ean_number").isNotNull())
             .select("ean_number", "shop_id").distinct())
    return pairs.groupBy("ean_number").agg(_distinct_estimate("shop_id", lg_k).alias("approx_shops"))


def approx_margin_quantiles_by_company(priced: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of line margin per company
    (a bounded quantile sketch per company, merged across tasks)."""
    q = F.percentile_approx("margin_pct", [0.1, 0.5, 0.9], accuracy)
    return (valid_lines(priced).where(F.col("company").isNotNull() & F.col("margin_pct").isNotNull())
            .groupBy("company").agg(q.alias("_q"))
            .select("company", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90")))


def approx_top_products(priced: DataFrame, k: int = 10, max_tracked: int = 10000) -> DataFrame:
    """Heavy hitters: the k most frequent products by line count per company,
    from a mergeable frequent-items sketch per company."""
    sketch = F.expr(f"approx_top_k(ean_number, {int(k)}, {int(max_tracked)})")
    return (with_ean_number(valid_lines(priced))
            .where(F.col("company").isNotNull() & F.col("ean_number").isNotNull())
            .groupBy("company").agg(sketch.alias("_top"))
            .select("company", F.explode("_top").alias("_t"))
            .select("company", F.col("_t.item").cast("long").alias("ean_number"),
                    F.col("_t.count").cast("double").alias("est_lines")))


def shop_price_deviation(priced: DataFrame, max_dev_pct: float = 10.0) -> DataFrame:
    """Shops whose average selling price of a product strays more than
    ``max_dev_pct`` from the company's median price for it.

    Lines are first reduced to counts per (company, product, shop, price);
    prices repeat heavily, so the company median -- an exact percentile
    weighted by those counts -- and the shop averages work on few rows even
    for a product on a tenth of all lines.
    """
    counts = (with_ean_number(valid_lines(priced))
              .where(F.col("company").isNotNull() & F.col("ean_number").isNotNull() & (F.col("unit_gross") > 0))
              .groupBy("company", "ean_number", "shop_id", "unit_gross").agg(F.count(F.lit(1)).alias("_n")))
    ref = (counts.groupBy("company", "ean_number")
           .agg(F.percentile("unit_gross", 0.5, F.col("_n")).alias("ref_price")))
    shops = (counts.groupBy("company", "ean_number", "shop_id")
             .agg(sum_cents(F.col("unit_gross") * F.col("_n")).alias("_c"),
                  F.sum("_n").alias("_n"))
             .withColumn("shop_avg_price", from_cents("_c") / F.col("_n")))
    dev = (F.col("shop_avg_price") - F.col("ref_price")) * 100 / F.col("ref_price")
    return (shops.join(ref, ["company", "ean_number"])
            .withColumn("deviation_pct", dev)
            .where(F.abs("deviation_pct") > max_dev_pct)
            .select("company", "ean_number", "shop_id", "shop_avg_price", "ref_price", "deviation_pct"))


def ean_quality(sales: DataFrame) -> DataFrame:
    """Every distinct bar code text with its line count and validity class.
    Classification runs once per distinct text, after the counting."""
    return (sales.groupBy("ean").agg(F.count(F.lit(1)).alias("n_lines"))
            .select("ean", "n_lines", ean_kind("ean").alias("kind"), ean_padded("ean").alias("padded")))


def assortment_gaps(priced: DataFrame, clean: DataFrame, min_share_pct: float = 50.0) -> DataFrame:
    """Products that at least ``min_share_pct`` percent of the shops of a company
    and format sell, for each shop of the group that does not sell them.

    The shops of a group meet only its widely sold products: at most
    ``100 / min_share_pct`` candidates for each product a shop does sell.
    """
    sold = (with_ean_number(valid_lines(priced)).where(F.col("company").isNotNull() & F.col("ean_number").isNotNull())
            .groupBy("company", "shop_id", "ean_number").agg(sum_cents("net_total").alias("_c")))
    formats = clean.select("company", "shop_id", "shop_format").distinct()
    members = sold.select("company", "shop_id").distinct().join(formats, ["company", "shop_id"])
    group = ["company", "shop_format"]
    sizes = members.groupBy(*group).agg(F.count(F.lit(1)).alias("n_shops"))
    share = 100.0 * F.col("n_selling") / F.col("n_shops")
    common = (sold.join(formats, ["company", "shop_id"]).groupBy(*group, "ean_number")
              .agg(F.count(F.lit(1)).alias("n_selling"), F.sum("_c").alias("_c"))
              .join(sizes, group).withColumn("share_pct", share).where(F.col("share_pct") >= min_share_pct))
    return (members.join(common, group).join(sold, ["company", "shop_id", "ean_number"], "left_anti")
            .select("company", "shop_format", "shop_id", "ean_number", "n_shops", "n_selling", "share_pct",
                    (from_cents("_c") / F.col("n_selling")).alias("avg_net_total")))
