"""The shop registry: cleaning, active shops, network history and registry checks.

The registry is a dimension that grows with the network.  Nothing here assumes
it fits on one machine: company and format lists that fan out into report grids
are distinct values, aggregated on the executors, and only tiny one-row
aggregates are attached back as scalar subqueries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.ean import strip_ws
from shoplens.schemas import REGISTRY_COLUMNS

CLEANING_REQUIRED = ["joined_on", "company", "shop_format"]


def clean_registry(registry: DataFrame) -> DataFrame:
    """Drop rows without a join date, company or format; add the year and month
    of joining and leaving.  Text stays exactly as stored and repeated rows stay."""
    return (registry.dropna(subset=CLEANING_REQUIRED)
            .withColumns({
                "joined_year": F.year("joined_on"),
                "joined_month": F.month("joined_on"),
                "left_year": F.year("left_on"),
                "left_month": F.month("left_on"),
            }))


def company_list(clean: DataFrame) -> DataFrame:
    """Distinct companies of the cleaned registry, compared exactly as stored."""
    return clean.select("company").distinct()


def company_roster(clean: DataFrame, company: str) -> DataFrame:
    """All cleaned shops of one company, departed and future shops included."""
    return clean.where(F.col("company") == F.lit(company)).select(*REGISTRY_COLUMNS)


def is_active() -> F.Column:
    """Active means a join date and no leave date; there is no as-of date, so a
    future leave date already counts as inactive."""
    return F.col("left_on").isNull() & F.col("joined_on").isNotNull()


def active_shops(clean: DataFrame) -> DataFrame:
    return clean.where(is_active()).select(*REGISTRY_COLUMNS)


def belongs_on(as_of: dt.date) -> F.Column:
    """The shop had joined by ``as_of`` and had not left by then."""
    day = F.lit(as_of)
    return (F.col("joined_on") <= day) & (F.col("left_on").isNull() | (F.col("left_on") > day))


def active_shops_as_of(clean: DataFrame, as_of: dt.date) -> DataFrame:
    return clean.where(belongs_on(as_of)).select(*REGISTRY_COLUMNS)


def active_per_company(clean: DataFrame) -> DataFrame:
    """Active shops per company; companies with none show 0 (one aggregation)."""
    return clean.groupBy("company").agg(F.count_if(is_active()).alias("n_shops"))


def format_mix(clean: DataFrame) -> DataFrame:
    """Active shops per company and format, every format of the cleaned registry
    listed for every company, with the share and a label such as '66.7%\\n2'."""
    formats = clean.select(F.array_sort(F.collect_set("shop_format"))).scalar()
    grid = company_list(clean).select("company", F.explode(formats).alias("shop_format"))
    counts = (clean.where(is_active()).groupBy("company", "shop_format")
              .agg(F.count(F.lit(1)).alias("n_shops")))
    w = Window.partitionBy("company")
    share = F.try_divide(100 * F.col("n_shops").cast("double"), F.sum("n_shops").over(w).cast("double"))
    return (grid.join(counts, ["company", "shop_format"], "left")
            .withColumn("n_shops", F.coalesce("n_shops", F.lit(0).cast("long")))
            .withColumn("share_pct", F.when(F.sum("n_shops").over(w) > 0, share))
            .withColumn("share_label",
                        F.when(F.col("share_pct").isNotNull(),
                               F.format_string("%.1f%%\n%d", F.bround("share_pct", 1), F.col("n_shops"))))
            .select("company", "shop_format", "n_shops", "share_pct", "share_label"))


def network_history(clean: DataFrame) -> DataFrame:
    """Shops joining and leaving per company and year (observed pairs only),
    in one pass: each row emits its join event and, if any, its leave event."""
    events = F.array(
        F.struct(F.lit("joined").alias("event"), F.col("joined_year").alias("year")),
        F.struct(F.lit("left").alias("event"), F.col("left_year").alias("year")),
    )
    return (clean.select("company", F.explode(events).alias("e"))
            .where(F.col("e.year").isNotNull())
            .groupBy("company", F.col("e.event").alias("event"), F.col("e.year").alias("year"))
            .agg(F.count(F.lit(1)).alias("n_shops")))


def network_size_by_year(clean: DataFrame, last_year: int = 2024) -> DataFrame:
    """Shops belonging to each company at the end of each year, from the first
    join year to ``last_year``, zeros included.

    A row counts in the years [joined_year, left_year - 1] (to ``last_year`` when
    it has not left), so each row contributes +1 at its join year and -1 at its
    leave year; a running sum per company gives the size.  A company's window
    holds one row per year only.
    """
    ranged = F.when(F.col("left_year").isNull() | (F.col("left_year") > F.col("joined_year")), True)
    deltas = F.array(
        F.struct(F.col("joined_year").alias("year"), F.lit(1).alias("d")),
        F.struct(F.col("left_year").alias("year"), F.lit(-1).alias("d")),
    )
    changes = (clean.where(ranged)
               .select("company", F.explode(deltas).alias("c"))
               .where(F.col("c.year").isNotNull())
               .groupBy("company", F.col("c.year").alias("year"))
               .agg(F.sum("c.d").alias("delta")))
    first_year = clean.select(F.min("joined_year")).scalar()
    # a sequence would count down if every shop joined after last_year
    years = F.when(first_year <= last_year, F.sequence(first_year, F.lit(last_year)))
    grid = company_list(clean).select("company", F.explode(years).alias("year"))
    w = Window.partitionBy("company").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return (grid.join(changes, ["company", "year"], "left")
            .withColumn("n_shops", F.sum(F.coalesce("delta", F.lit(0))).over(w).cast("long"))
            .select("company", F.col("year").cast("int").alias("year"), "n_shops"))


def repeated_ids(registry: DataFrame) -> DataFrame:
    """Shop ids on more than one registry row, with their row count."""
    return (registry.groupBy("shop_id").agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1))


def registry_quality_issues(registry: DataFrame, report_end: dt.date = dt.date(2024, 1, 31)) -> DataFrame:
    """One row per registry row and each basic rule it breaks."""
    dup = repeated_ids(registry).select("shop_id", F.lit(True).alias("_repeated"))
    rules = F.array(
        F.when(F.col("company").isNull(), F.lit("company_null")),
        F.when(F.col("shop_format").isNull(), F.lit("format_null")),
        F.when(F.col("joined_on").isNull(), F.lit("joined_null")),
        F.when(F.col("left_on") < F.col("joined_on"), F.lit("left_before_joined")),
        F.when(F.col("joined_on") > F.lit(report_end), F.lit("joined_in_future")),
        F.when(F.col("_repeated"), F.lit("repeated_id")),
        F.when((F.col("company") != strip_ws("company")) | (F.col("shop_format") != strip_ws("shop_format")),
               F.lit("untrimmed_text")),
    )
    return (registry.join(dup, "shop_id", "left")
            .select("shop_id", "company", "shop_format", "joined_on", "left_on",
                    F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"))
            .select("shop_id", "rule", "company", "shop_format", "joined_on", "left_on"))


def registry_duplicate_ids(registry: DataFrame) -> DataFrame:
    """Shop ids listed more than once: how many rows, how many companies, and
    whether the rows are plain repeats (equal in all columns, nulls equal)."""
    row = F.struct(*REGISTRY_COLUMNS)
    return (registry.groupBy("shop_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("company").alias("n_companies"),
                 F.count_distinct(row).alias("_variants"))
            .where(F.col("n_rows") > 1)
            .select("shop_id", "n_rows", "n_companies", (F.col("_variants") == 1).alias("identical")))


def joining_cohort_retention(clean: DataFrame, last_year: int = 2023) -> DataFrame:
    """How many shops that joined a company in one year still belonged to the
    network at the end of that year and of every further year to ``last_year``.

    Rows are first counted per leave year, so a cohort is a short list of counts
    whatever its size.
    """
    per_leave_year = (clean.where(F.col("joined_year") <= last_year)
                      .groupBy("company", "joined_year", "left_year").agg(F.count(F.lit(1)).alias("n")))
    cohorts = (per_leave_year.groupBy("company", "joined_year")
               .agg(F.sum("n").alias("n_joined"), F.collect_list(F.struct("left_year", "n")).alias("_left"))
               .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(last_year) - F.col("joined_year")))))
    gone = F.aggregate("_left", F.lit(0).cast("long"), lambda total, x: total + F.when(
        x["left_year"] <= F.col("joined_year") + F.col("age"), x["n"]).otherwise(0))
    return (cohorts.withColumn("n_remaining", F.col("n_joined") - gone)
            .select("company", "joined_year", F.col("age").cast("int").alias("age"), "n_joined", "n_remaining",
                    (100.0 * F.col("n_remaining") / F.col("n_joined")).alias("retention_pct")))


def _listed_states(snapshots: DataFrame) -> DataFrame:
    """The company and format (``_state``) of every shop on each snapshot date: of several
    rows the smallest company, then format, nulls last."""
    state = F.struct(F.col("company").isNull(), "company", F.col("shop_format").isNull(), "shop_format")
    return (snapshots.where(F.col("snapshot_on").isNotNull())
            .groupBy("shop_id", "snapshot_on").agg(F.min(state).alias("_state")))


def registry_change_history(snapshots: DataFrame) -> DataFrame:
    """Successive registry snapshots merged into dated periods of each shop's
    company and format.

    A period is a run of consecutive snapshots that list the shop with the same
    state; it ends at the first snapshot without it and is open at the last one.
    Of several rows of a shop in one snapshot the smallest company, then format,
    counts, nulls last.  Only the list of snapshot dates is shared between shops.
    """
    dates = snapshots.select(F.array_sort(F.collect_set("snapshot_on"))).scalar()
    shop = Window.partitionBy("shop_id").orderBy("snapshot_on")
    states = (_listed_states(snapshots)
              .withColumn("_position", F.array_position(dates, F.col("snapshot_on")))
              .withColumn("_continues", (F.lag("_position").over(shop) == F.col("_position") - 1)
                          & F.lag("_state").over(shop).eqNullSafe(F.col("_state")))
              .withColumn("_run", F.count_if(~F.coalesce("_continues", F.lit(False))).over(shop)))
    return (states.groupBy("shop_id", "_run")
            .agg(F.first("_state").alias("_state"), F.min("snapshot_on").alias("valid_from"),
                 F.max("_position").alias("_last"))
            .select("shop_id", F.col("_state.company").alias("company"),
                    F.col("_state.shop_format").alias("shop_format"), "valid_from",
                    # array positions count from 1, get() from 0: this is the next snapshot
                    F.get(dates, F.col("_last")).alias("valid_to")))


def extend_change_history(history: DataFrame, snapshot: DataFrame, snapshot_on: dt.date) -> DataFrame:
    """A change history with the registry of one later date added.

    A shop listed as before keeps its open period; otherwise that ends on the date, and a
    listed shop starts a new one.  Adding the last date again changes nothing.
    """
    listed = _listed_states(snapshot.where(F.col("snapshot_on") == F.lit(snapshot_on))).select(
        F.col("shop_id").alias("_shop"), F.col("_state.company").alias("_company"),
        F.col("_state.shop_format").alias("_format"), F.lit(True).alias("_listed"))
    still_open = history.where(F.col("valid_to").isNull()).withColumn("_open", F.lit(True))
    both = still_open.join(listed, F.col("shop_id").eqNullSafe(F.col("_shop")), "full")
    same = F.coalesce(F.col("_open") & F.col("_listed") & F.col("company").eqNullSafe(F.col("_company"))
                      & F.col("shop_format").eqNullSafe(F.col("_format")), F.lit(False))
    day, columns = F.lit(snapshot_on), ["shop_id", "company", "shop_format", "valid_from", "valid_to"]
    kept = both.where("_open").withColumn("valid_to", F.when(~same, day)).select(*columns)
    begun = both.where(F.col("_listed") & ~same).select(
        F.col("_shop").alias("shop_id"), F.col("_company").alias("company"), F.col("_format").alias("shop_format"),
        day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    return history.where(F.col("valid_to").isNotNull()).select(*columns).unionByName(kept).unionByName(begun)
