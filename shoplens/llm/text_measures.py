"""Counts that describe the form of a text, as Spark expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 8


def measure_texts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace the text by counts; other columns stay unless a count has their name.

    Words are runs of anything but ASCII white space; a null text has none.

    - ``n_words``; ``word_chars``: code points in words;
    - ``n_symbols``: characters of ``#*$%&|<>``; ``n_shouts``: exclamation marks;
    - ``n_dup_lines``: lines with a word that equal an earlier line;
    - ``n_repeat_words``: words inside 8-word windows that occur twice or more.

    Lines and windows are compared by 64-bit hashes.
    """
    counts = ("n_words", "word_chars", "n_symbols", "n_shouts", "n_dup_lines", "n_repeat_words")
    kept = [f"`{c}`" for c in docs.columns if c.lower() not in (*counts, text_column.lower())]
    text = F.coalesce(F.col(text_column), F.lit(""))

    def count(pattern: str):
        return (F.size(F.split(text, pattern, -1)) - 1).cast("long")

    lines = F.transform(F.filter(F.split(text, "\n", -1), lambda x: F.btrim(x, F.lit(" \t\n\x0b\f\r")) != ""),
                        lambda x: F.xxhash64(x))
    rows = docs.select(*kept, F.array_remove(F.split(text, SPACES, -1), "").alias("_words"),
                       count(SYMBOLS).alias("n_symbols"), count("!").alias("n_shouts"), lines.alias("_lines"))
    last = F.size("_words") - (WINDOW - 1)
    windows = F.when(last > 1, F.transform(F.sequence(F.lit(1), last),
                                           lambda i: F.xxhash64(F.slice("_words", i, WINDOW))))
    rows = rows.select(*kept, F.size("_words").cast("long").alias("n_words"),
                       F.length(F.array_join("_words", "")).cast("long").alias("word_chars"), "n_symbols", "n_shouts",
                       (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                       windows.alias("_windows"))
    # most texts repeat no window; only the others are sorted
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    rows = rows.withColumn("_sorted", F.when(repeats, F.sort_array(
        F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("_windows")
    twin = F.filter("_sorted", lambda x, i: (x["h"] == F.get("_sorted", i + 1)["h"])
                    | ((i > 0) & (x["h"] == F.get("_sorted", F.greatest(i - 1, F.lit(0)))["h"])))
    rows = rows.withColumn("_starts", F.sort_array(F.transform(twin, lambda x: x["i"]))).drop("_sorted")
    # a window adds its words up to the start of the next one
    added = F.transform("_starts", lambda s, i: F.least(
        F.lit(WINDOW), F.coalesce(F.get("_starts", i + 1) - s, F.lit(WINDOW))).cast("long"))
    covered = F.aggregate(added, F.lit(0).cast("long"), lambda a, b: a + b)
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("_starts")
