"""Every report as a function of (spark, data_dir) returning a DataFrame.

``data_dir`` is a folder holding the inputs as Parquet tables
(``shop_registry``, ``shop_sales``, ``promotions``, ``sales_file_lines``).
Parameters carry the defaults of the monthly run (January 2024, threshold
10000, lists of 10).  The returned DataFrames are lazy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import (completeness, products, rankings, registry,
                                sales, scorecards)
from shoplens.plans import ingest, registry_history
from shoplens.plans.context import ReportInputs
from shoplens.schemas import REGISTRY_COLUMNS
from shoplens.session import scratch_path
from shoplens.sources import sales_files

REPORT_MONTH = dt.date(2024, 1, 1)
MONTH_END = dt.date(2024, 1, 31)


def _inputs(spark: SparkSession, data_dir: str) -> ReportInputs:
    return ReportInputs.from_dir(spark, data_dir)


# --- registry and network -------------------------------------------------

def load_shop_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir).clean


def company_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.company_list(_inputs(spark, data_dir).clean)


def company_roster(spark: SparkSession, data_dir: str, company: str | None = None) -> DataFrame:
    """The roster of ``company``; without one, of the first company by name."""
    clean = _inputs(spark, data_dir).clean
    if company is not None:
        return registry.company_roster(clean, company)
    first = registry.company_list(clean).select(F.min("company")).scalar()
    return clean.where(F.col("company") == first).select(*REGISTRY_COLUMNS)


def active_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.active_shops(_inputs(spark, data_dir).clean)


def active_shops_as_of(spark: SparkSession, data_dir: str, as_of: dt.date = MONTH_END) -> DataFrame:
    return registry.active_shops_as_of(_inputs(spark, data_dir).clean, as_of)


def active_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.active_per_company(_inputs(spark, data_dir).clean)


def format_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.format_mix(_inputs(spark, data_dir).clean)


def network_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.network_history(_inputs(spark, data_dir).clean)


def network_size_by_year(spark: SparkSession, data_dir: str, last_year: int = 2024) -> DataFrame:
    return registry.network_size_by_year(_inputs(spark, data_dir).clean, last_year)


def registry_quality_issues(spark: SparkSession, data_dir: str, report_end: dt.date = MONTH_END) -> DataFrame:
    return registry.registry_quality_issues(_inputs(spark, data_dir).tables.registry, report_end)


def registry_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.registry_duplicate_ids(_inputs(spark, data_dir).tables.registry)


# --- sales lines ----------------------------------------------------------

def franchisee_sales_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir).priced


def management_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir).daily


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.anomaly_summary(_inputs(spark, data_dir).priced)


def return_lines_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.return_lines_summary(_inputs(spark, data_dir).priced)


def negative_margin_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.negative_margin_lines(_inputs(spark, data_dir).priced)


def turnover_by_vat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.turnover_by_vat_rate(_inputs(spark, data_dir).priced)


def vat_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.vat_consistency_check(_inputs(spark, data_dir).tables.sales)


# --- turnover and rankings ------------------------------------------------

def shop_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir).turnover


def top_shops(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return rankings.ranked_list(_inputs(spark, data_dir).turnover, rankings.TOP, n)


def bottom_shops(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return rankings.ranked_list(_inputs(spark, data_dir).turnover, rankings.BOTTOM, n)


def shop_turnover_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.shop_turnover_percentile(_inputs(spark, data_dir).turnover)


def period_shop_ranking(spark: SparkSession, data_dir: str, from_date: dt.date = REPORT_MONTH,
                        to_date: dt.date = MONTH_END, n: int = 10) -> DataFrame:
    return rankings.period_shop_ranking(_inputs(spark, data_dir).daily, from_date, to_date, n)


def company_turnover_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.company_turnover_share(_inputs(spark, data_dir).turnover)


def network_daily_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.network_daily_turnover(_inputs(spark, data_dir).daily)


def monthly_shop_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.monthly_shop_turnover(_inputs(spark, data_dir).daily)


def shop_month_to_date_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.shop_month_to_date_turnover(_inputs(spark, data_dir).daily)


def weekday_turnover_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.weekday_turnover_profile(_inputs(spark, data_dir).daily)


def shop_sales_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    ri = _inputs(spark, data_dir)
    return rankings.shop_sales_per_area(ri.turnover, ri.clean)


def turnover_by_format(spark: SparkSession, data_dir: str) -> DataFrame:
    ri = _inputs(spark, data_dir)
    return rankings.turnover_by_format(ri.daily, ri.clean)


def shop_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    ri = _inputs(spark, data_dir)
    return scorecards.shop_scorecard(ri.priced)


def company_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    ri = _inputs(spark, data_dir)
    return scorecards.company_kpi_summary(registry.company_list(ri.clean), registry.active_per_company(ri.clean),
                                          ri.priced, ri.daily)


# --- completeness ---------------------------------------------------------

def completeness_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir).long


def completeness_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return completeness.completeness_matrix(_inputs(spark, data_dir).daily)


def calendar_completeness(spark: SparkSession, data_dir: str, month: dt.date = REPORT_MONTH) -> DataFrame:
    ri = _inputs(spark, data_dir)
    return completeness.calendar_completeness(ri.priced, ri.clean, month)


def missing_days_per_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    return completeness.missing_days_per_shop(_inputs(spark, data_dir).long)


def shop_reporting_gaps(spark: SparkSession, data_dir: str, month: dt.date = REPORT_MONTH) -> DataFrame:
    ri = _inputs(spark, data_dir)
    return completeness.shop_reporting_gaps(completeness.calendar_completeness(ri.priced, ri.clean, month))


def silent_active_shops(spark: SparkSession, data_dir: str, as_of: dt.date = MONTH_END) -> DataFrame:
    ri = _inputs(spark, data_dir)
    return completeness.silent_active_shops(ri.tables.sales, ri.clean, as_of)


# --- promotions -----------------------------------------------------------


# --- deliveries and data quality -------------------------------------------


def ean_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.ean_quality(_inputs(spark, data_dir).tables.sales)


# --- products ---------------------------------------------------------------

def product_turnover_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_turnover_by_company(_inputs(spark, data_dir).priced)


def top_products_per_company(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return products.top_products_per_company(product_turnover_by_company(spark, data_dir), n)


def shop_price_deviation(spark: SparkSession, data_dir: str, max_dev_pct: float = 10.0) -> DataFrame:
    return products.shop_price_deviation(_inputs(spark, data_dir).priced, max_dev_pct)


def approx_distinct_products_per_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.approx_distinct_products_per_shop(_inputs(spark, data_dir).tables.sales)


def approx_distinct_shops_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.approx_distinct_shops_per_product(_inputs(spark, data_dir).priced)


def approx_margin_quantiles_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.approx_margin_quantiles_by_company(_inputs(spark, data_dir).priced)


def approx_top_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return products.approx_top_products(_inputs(spark, data_dir).priced, k)


# --- delivered files ----------------------------------------------------------

def ingest_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_files.parse_sales_files(_inputs(spark, data_dir).tables.file_lines).lines


# --- the whole monthly run ----------------------------------------------------


# --- models of normal sales -----------------------------------------------------


# --- the network over time --------------------------------------------------------

def joining_cohort_retention(spark: SparkSession, data_dir: str, last_year: int = 2023) -> DataFrame:
    return registry.joining_cohort_retention(_inputs(spark, data_dir).clean, last_year)


def registry_change_history(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Store the history of all snapshots but the last under ``output_root``, then add that one."""
    snapshots, root = _inputs(spark, data_dir).tables.registry_snapshots, output_root or scratch_path(spark, "registry-history")
    newest = F.col("snapshot_on") == snapshots.select(F.max("snapshot_on")).scalar()
    registry_history.start_registry_history(snapshots.where(~newest), root)
    return registry_history.add_registry_snapshot(snapshots.where(newest), root)


def turnover_by_company_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _inputs(spark, data_dir).tables
    return sales.turnover_by_company_at_sale(t.sales, registry.registry_change_history(t.registry_snapshots))


# --- comparisons between shops ------------------------------------------------------

def shop_format_turnover_per_sqm(spark: SparkSession, data_dir: str) -> DataFrame:
    ri = _inputs(spark, data_dir)
    return rankings.shop_format_turnover_per_sqm(ri.turnover, ri.clean)


def delivery_punctuality_by_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.delivery_punctuality_by_shop(_inputs(spark, data_dir).tables.sales)


def assortment_gaps(spark: SparkSession, data_dir: str, min_share_pct: float = 50.0) -> DataFrame:
    ri = _inputs(spark, data_dir)
    return products.assortment_gaps(ri.priced, ri.clean, min_share_pct)


# --- closing a month ----------------------------------------------------------------

def turnover_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    ri = _inputs(spark, data_dir)
    return sales.turnover_reconciliation(ri.tables.sales, ri.priced)


# --- from and to CSV files ------------------------------------------------------------

def ingest_registry_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _inputs(spark, data_dir).tables.registry_file_lines
    return ingest.ingest_registry_export(lines, scratch_path(spark, "registry")).lines


def ingest_promotion_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _inputs(spark, data_dir).tables.promotion_file_lines
    return ingest.ingest_promotion_export(lines, scratch_path(spark, "promotions")).lines


def daily_delivery_run(spark: SparkSession, data_dir: str, output_root: str | None = None,
                       run_id: str = "first") -> DataFrame:
    t = _inputs(spark, data_dir).tables
    return ingest.load_deliveries(t.file_lines, t.registry, output_root or scratch_path(spark, "deliveries"), run_id)
