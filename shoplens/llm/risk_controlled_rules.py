"""Quality rules whose cutoffs are proven on labelled documents.

A rule rejects documents in which a measure exceeds a cutoff.  For every stratum and
rule, labelled good documents are counted above each cutoff of a fixed ladder, and the
exact binomial probability of so few among them is computed for a true rejection rate
at the rule's limit.  Going from the most lenient cutoff to stricter ones, a cutoff is proven
while that probability stays under the error level; the first failure ends the
sequence, so the ladder needs no correction of its own.  The error level is divided by
the number of strata and rules tested, and the limit by the number of rules.  So with
probability ``confidence`` all rules together reject at most ``limit`` of the good
documents of any stratum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# shares of a document that count against it, and the cutoffs tried for each
MEASURES = {
    "symbol_share": "n_symbols / word_chars",
    "shout_share": "n_shouts / n_words",
    "repeat_share": "n_repeat_words / n_words",
    "dup_line_share": "n_dup_lines / n_words",
}
LADDER = (0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.12, 0.1, 0.08, 0.06, 0.05, 0.04, 0.03, 0.02, 0.01)


def binomial_tail(hits: Column, trials: Column, rate: float) -> Column:
    """P(X <= hits) for X binomial(trials, rate), summed downwards from the largest term.

    Exact to double precision while ``hits`` lies below the mean; 1 above it, where no
    cutoff can be proven.
    """
    one = F.lit(1.0)
    choose = F.aggregate(F.when(hits > 0, F.sequence(F.lit(1).cast("long"), hits)).otherwise(F.expr("cast(array() as array<bigint>)")),
                         F.lit(0.0), lambda a, j: a + F.log((trials - hits + j) / j))
    top = F.exp(choose + hits * F.log(F.lit(rate)) + (trials - hits) * F.log(F.lit(1 - rate)))
    odds = F.lit((1 - rate) / rate)
    # the terms under the largest one, relative to it
    below = F.when(hits > 0, F.sequence(hits, F.lit(1).cast("long"), F.lit(-1).cast("long"))).otherwise(
        F.expr("cast(array() as array<bigint>)"))
    total = F.aggregate(below, F.struct(one.alias("term"), one.alias("sum")), lambda a, i: F.struct(
        (a["term"] * i / (trials - i + 1) * odds).alias("term"),
        (a["sum"] + a["term"] * i / (trials - i + 1) * odds).alias("sum")))["sum"]
    return F.when(hits >= trials * rate, one).otherwise(top * total)


def _shares() -> Column:
    """An array of (rule, value) of a measured document; a text without words has value 0."""
    return F.array(*[F.struct(F.lit(rule).alias("rule"), F.coalesce(F.expr(f"try_divide({e.replace(' / ', ', ')})"), F.lit(0.0))
                              .alias("value")) for rule, e in MEASURES.items()])


def choose_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str = "lang", limit: float = 0.01,
                   confidence: float = 0.95) -> DataFrame:
    """The cutoff of every stratum and rule: stratum, rule, cutoff, hits, trials, p_value.

    ``measured`` has doc_id, ``stratum`` and the counts of ``measure_texts``; ``labels``
    has doc_id and quality (1 good, 0 bad; null is no label).  Among the proven cutoffs
    the one with the most bad less good documents above it is taken, the most lenient
    of equals.  A stratum with too few labels to prove anything, or a rule that catches
    nothing, has no row: it rejects nothing there.  Only counts per cutoff are sorted.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select(F.col("doc_id").alias("_id"), "quality").distinct()
    steps = F.array(*[F.lit(c) for c in LADDER])
    placed = (measured.join(known, F.col("doc_id") == F.col("_id"))
              .select(F.col(stratum).alias("stratum"), "quality", F.explode(_shares()).alias("share"))
              # number of the most lenient cutoff that the value exceeds
              .select("stratum", "quality", F.col("share.rule").alias("rule"),
                      F.size(F.filter(steps, lambda c: c >= F.col("share.value"))).alias("step"))
              .groupBy("stratum", "rule", "step")
              .agg(F.sum(F.col("quality")).alias("good"), F.sum(1 - F.col("quality")).alias("bad")))
    # from here on there is one row for each stratum and rule
    cells = F.collect_list(F.struct("step", "good", "bad"))
    groups = (placed.groupBy("stratum", "rule").agg(F.sum("good").alias("trials"), cells.alias("cells"))
              .withColumn("tests", F.count(F.lit(1)).over(Window.partitionBy())))

    def above(step: Column, kind: str) -> Column:
        return F.aggregate(F.filter("cells", lambda c: c["step"] <= step), F.lit(0).cast("long"),
                           lambda n, c: n + c[kind])

    ladder = F.transform(steps, lambda cutoff, i: F.struct(
        i.alias("step"), cutoff.alias("cutoff"), above(i, "good").alias("hits"), above(i, "bad").alias("caught")))
    upto = Window.partitionBy("stratum", "rule").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    counted = (groups.select("stratum", "rule", "trials", "tests", F.inline(ladder))
               .withColumn("p_value", binomial_tail(F.col("hits"), F.col("trials"), limit / len(MEASURES)))
               .withColumn("worst", F.max("p_value").over(upto)))
    gain = F.col("caught") - F.col("hits")
    return (counted.where((F.col("worst") <= F.lit(1 - confidence) / F.col("tests")) & (gain > 0))
            .groupBy("stratum", "rule").agg(F.max_by(F.struct("cutoff", "hits", "trials", "p_value"),
                                                     F.struct(gain, -F.col("step"))).alias("best"))
            .select("stratum", "rule", "best.*"))


def judge_documents(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add ``base_failed``, ``failed_rules`` and ``kept`` to measured documents.

    The base rule fails texts under 20 words and those with over 30 % repeated words;
    the others are kept unless a proven cutoff of their stratum is exceeded.
    """
    limits = cutoffs.groupBy(F.col("stratum").alias("_stratum")).agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("_cutoffs"))
    failed = F.transform(F.filter(_shares(), lambda s: s["value"] > F.element_at("_cutoffs", s["rule"])),
                         lambda s: s["rule"])
    return (measured.join(limits, F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
            .withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
            .withColumn("failed_rules", F.coalesce(failed, F.array().cast("array<string>")))
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)).drop("_stratum", "_cutoffs"))
