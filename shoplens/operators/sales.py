"""Sales lines: pricing, company attachment, the anomaly split and daily turnover.

``price_lines`` produces the franchisee sales report row for every delivered
line.  Everything downstream -- turnover, rankings, completeness, the promotion
audit -- starts from its valid lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.money import from_cents, margin_pct, money_sum, round2, sum_cents
from shoplens.schemas import DAILY_TURNOVER_COLUMNS, PRICED_LINE_COLUMNS

ANOMALY_THRESHOLD = 10000.0
VALID = "valid"
ANOMALOUS = "anomalous"

_ROUNDED_INPUTS = ["quantity", "vat_rate", "unit_cost", "unit_gross", "unit_net"]


def line_totals(sales: DataFrame) -> DataFrame:
    """Add the rounded line totals and margin; inputs are rounded too.

    Totals are quantity times unit cost, net and gross price; the margin sets
    gross revenue against net cost, on the unrounded totals, and is null when
    the gross total is 0 or null.
    """
    q = F.col("quantity")
    cost, net, gross = q * F.col("unit_cost"), q * F.col("unit_net"), q * F.col("unit_gross")
    return sales.withColumns({
        "cost_total": round2(cost),
        "net_total": round2(net),
        "gross_total": round2(gross),
        "margin_pct": round2(margin_pct(gross, cost)),
        **{c: round2(c) for c in _ROUNDED_INPUTS},
    })


def line_status(threshold: float = ANOMALY_THRESHOLD) -> F.Column:
    """'anomalous' when the rounded gross total reaches the threshold, else
    'valid' -- also when the total is null; large negative totals are valid."""
    return F.when(F.col("gross_total") >= F.lit(threshold), F.lit(ANOMALOUS)).otherwise(F.lit(VALID))


def attach_company(sales: DataFrame, registry: DataFrame) -> DataFrame:
    """Left join every registry row with the line's shop id onto the line.

    The uncleaned registry is used, so shops that fail cleaning or have left
    still get their company; an id listed twice doubles the line, an unknown id
    gives a null company.  The registry side is a projection of two columns;
    Spark broadcasts it when its measured size is under the broadcast threshold
    and otherwise shuffles both sides (splitting skewed shops adaptively).
    """
    return sales.join(registry.select("shop_id", "company"), "shop_id", "left")


def price_lines(sales: DataFrame, registry: DataFrame,
                threshold: float = ANOMALY_THRESHOLD, keep: tuple[str, ...] = ()) -> DataFrame:
    """The franchisee sales report: one row per line with company, rounded
    measures, totals, margin and status (plus any ``keep`` columns of the
    input, such as the delivery a line came in)."""
    return (line_totals(attach_company(sales, registry))
            .withColumn("status", line_status(threshold))
            .select(*PRICED_LINE_COLUMNS, *keep))


def valid_lines(priced: DataFrame) -> DataFrame:
    return priced.where(F.col("status") == VALID)


def anomalous_lines(priced: DataFrame) -> DataFrame:
    return priced.where(F.col("status") == ANOMALOUS)


def daily_turnover(priced: DataFrame) -> DataFrame:
    """Sum valid lines per company, shop and day, exact to the cent.

    Lines without a company or date drop out; a shop-day whose totals are all
    null sums to zeros; lines of one shop-day in several files add up.
    """
    return (valid_lines(priced)
            .where(F.col("company").isNotNull() & F.col("sale_date").isNotNull())
            .groupBy("company", "shop_id", "sale_date")
            .agg(money_sum("cost_total").alias("cost_total"),
                 money_sum("gross_total").alias("gross_total"),
                 money_sum("net_total").alias("net_total"))
            .select(*DAILY_TURNOVER_COLUMNS))


def anomaly_summary(priced: DataFrame) -> DataFrame:
    """Anomalous lines per company (null included) and shop."""
    return (anomalous_lines(priced).groupBy("company", "shop_id")
            .agg(F.count(F.lit(1)).alias("n_anomalies"),
                 money_sum("gross_total").alias("gross_total"),
                 F.max("gross_total").alias("max_gross_total"),
                 F.min("sale_date").alias("first_date")))


def return_lines_summary(priced: DataFrame) -> DataFrame:
    """Returns (negative rounded quantity) of either status per company and shop."""
    return (priced.where(F.col("quantity") < 0).groupBy("company", "shop_id")
            .agg(F.count(F.lit(1)).alias("n_returns"),
                 (-money_sum("quantity")).alias("qty_returned"),
                 (-money_sum("gross_total")).alias("gross_returned")))


def negative_margin_lines(priced: DataFrame) -> DataFrame:
    """Valid lines sold below purchase cost."""
    return (valid_lines(priced).where(F.col("margin_pct") < 0)
            .select("company", "shop_id", "ean", "sale_date", "quantity", "unit_cost",
                    "unit_gross", "margin_pct"))


def turnover_by_vat_rate(priced: DataFrame) -> DataFrame:
    """Valid sales per company and rounded VAT rate, with the VAT amount."""
    return (valid_lines(priced).groupBy("company", "vat_rate")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 sum_cents("gross_total").alias("_g"),
                 sum_cents("net_total").alias("_n"))
            .select("company", "vat_rate", "n_lines",
                    from_cents("_g").alias("gross_total"),
                    from_cents("_n").alias("net_total"),
                    from_cents(F.col("_g") - F.col("_n")).alias("vat_amount")))


def vat_consistency_check(sales: DataFrame) -> DataFrame:
    """Lines whose net price disagrees with gross price and VAT rate by more
    than a cent (a rate written as a fraction, such as 0.23, is a mismatch)."""
    expected = round2(F.col("unit_gross") * 100 / (100 + F.col("vat_rate")))
    return (sales.where(F.col("unit_gross").isNotNull() & F.col("unit_net").isNotNull()
                        & (F.col("vat_rate") > -100))
            .withColumn("expected_net", expected)
            .where(F.abs(F.col("unit_net") - F.col("expected_net")) > 0.01 + 1e-9)
            .select("shop_id", "ean", "sale_date", "vat_rate", "unit_gross", "unit_net", "expected_net"))


RECONCILIATION_STEPS = ["delivered", "added_by_registry", "anomalous", "no_company", "no_date", "reported"]


def turnover_reconciliation(sales: DataFrame, priced: DataFrame) -> DataFrame:
    """Where every delivered line goes: lines and gross value per step, from what
    was delivered to what the turnover reports show.  Shop ids listed twice in the
    registry add lines; the last four steps share out the sum of the first two."""
    fate = (F.when(F.col("status") == ANOMALOUS, F.lit("anomalous"))
            .when(F.col("company").isNull(), F.lit("no_company"))
            .when(F.col("sale_date").isNull(), F.lit("no_date")).otherwise(F.lit("reported")))
    delivered = line_totals(sales).select(F.lit("delivered").alias("step"), "gross_total")
    counts = (priced.select(fate.alias("step"), "gross_total").unionAll(delivered)
              .groupBy("step").agg(F.count(F.lit(1)).alias("n"), sum_cents("gross_total").alias("c")))

    def total(measure: str, step: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("step") == step, F.col(measure))), F.lit(0))

    def added(measure: str) -> F.Column:
        return sum((total(measure, step) for step in RECONCILIATION_STEPS[2:]), -total(measure, "delivered"))

    rows = [F.struct(F.lit(step).alias("step"),
                     (added("n") if step == "added_by_registry" else total("n", step)).cast("long").alias("n_lines"),
                     from_cents(added("c") if step == "added_by_registry" else total("c", step)).alias("gross_total"))
            for step in RECONCILIATION_STEPS]
    return counts.agg(F.array(*rows).alias("_rows")).select(F.inline("_rows"))


def turnover_by_company_at_sale(sales: DataFrame, history: DataFrame,
                                threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Turnover per shop and the company it belonged to on the day of sale.

    ``history`` holds the shops' dated periods.  Sales before a shop's first period
    go to its first company.  Lines are summed per shop and day before they meet the
    shop's periods, which are at most as many as there were registry snapshots.
    """
    measures = ("cost_total", "gross_total", "net_total")
    days = (valid_lines(line_totals(sales).withColumn("status", line_status(threshold)))
            .where(F.col("sale_date").isNotNull()).groupBy("shop_id", "sale_date")
            .agg(*[sum_cents(c).alias(c) for c in measures]))
    periods = history.groupBy("shop_id").agg(
        F.array_sort(F.collect_list(F.struct("valid_from", "company"))).alias("_periods"))
    begun = F.filter("_periods", lambda p: p["valid_from"] <= F.col("sale_date"))
    current = F.get("_periods", F.greatest(F.size(begun) - 1, F.lit(0)))
    return (days.join(periods, "shop_id").withColumn("company", current["company"])
            .where(F.col("company").isNotNull()).groupBy("company", "shop_id")
            .agg(F.count(F.lit(1)).alias("n_days"), *[from_cents(F.sum(c)).alias(c) for c in measures]))
