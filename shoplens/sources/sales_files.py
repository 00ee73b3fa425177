"""Parsing delivered sales CSV files into typed sales lines.

Shops deliver comma-separated files whose header is
``Shop_ID,Kod,Ilosc,StawkaVAT,shop_zn,shop_sb,shop_sn,data`` (shop, bar code,
quantity, VAT rate, unit cost, unit gross, unit net, date), in most files
preceded by an unnamed row-number column.  Input is one row per file line
(file_name, line_no, line); the parser runs entirely in Spark expressions:

* a file is accepted when line 1 is exactly that header, optionally preceded
  by one more column; otherwise the whole file is set aside with a reason;
* one trailing carriage return per line is ignored and blank lines skipped;
* fields split on commas outside double quotes, a doubled quote inside quotes
  being one quote;
* missing markers become nulls; a line with the wrong field count, a missing
  or non-integer shop id, a malformed number or date is set aside with its
  line number and reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.schemas import SALES_FILE_HEADER, SALES_LINE_COLUMNS

HEADER = ",".join(SALES_FILE_HEADER)
# Texts that mean "no value" in delivered files.
MISSING_MARKERS = ["", "NA", "N/A", "NaN", "nan", "NULL", "null", "None"]

# Patterns end in \\z: $ would also match before a carriage return or another line end.
INTEGER_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^-?(?:[0-9]+\.?[0-9]*|\.[0-9]+)\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

NUMBER_COLUMNS = ["quantity", "vat_rate", "unit_cost", "unit_gross", "unit_net"]
ACCEPTED_COLUMNS = ["file_name", "line_no", *SALES_LINE_COLUMNS]


@dataclass
class ParsedFiles:
    lines: DataFrame           # accepted, typed lines
    rejected_lines: DataFrame  # file_name, line_no, line, reason
    rejected_files: DataFrame  # file_name, reason


def _strip_cr(col: F.Column) -> F.Column:
    return F.regexp_replace(col, r"\r\z", "")


def _unquote(field: F.Column) -> F.Column:
    inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    return F.when(quoted, inner).otherwise(field)


def split_fields(text: F.Column) -> F.Column:
    """The unquoted fields of one line.

    The line is cut at its quotes.  Every other piece lies outside them; there commas
    become line breaks, which no line holds, and the joined line is cut at these.  The
    work grows with the line's length, whatever is in it.
    """
    pieces = F.transform(F.split(text, '"', -1), lambda piece, i: F.when(
        i % 2 == 0, F.replace(piece, F.lit(","), F.lit("\n"))).otherwise(piece))
    return F.transform(F.split(F.array_join(pieces, '"'), "\n", -1), _unquote)


def quotes_closed(text: F.Column) -> F.Column:
    """False for an odd number of quotes: a field stays open and its end is unknown."""
    return F.size(F.split(text, '"', -1)) % 2 == 1


def missing_to_null(field: F.Column) -> F.Column:
    return F.when(~field.isin(*MISSING_MARKERS), field)


def data_lines(file_lines: DataFrame) -> DataFrame:
    """The lines below the header that are not blank, without a trailing carriage
    return in ``text``."""
    return (file_lines.where(F.col("line_no") > 1).withColumn("text", _strip_cr(F.col("line")))
            .where(~F.col("text").rlike(r"^\s*\z")))


def file_verdicts(file_lines: DataFrame) -> DataFrame:
    """One row per file: whether it is accepted and how many fields its lines
    must have (8, or 9 with a leading row-number column)."""
    headers = (file_lines.where(F.col("line_no") == 1)
               .select("file_name", _strip_cr(F.col("line")).alias("header")))
    files = file_lines.select("file_name").distinct().join(headers, "file_name", "left")
    header = F.col("header")
    one_more = header.endswith("," + HEADER) & quotes_closed(header) & (F.size(split_fields(header)) == 9)
    n_fields = F.when(header == HEADER, F.lit(8)).when(one_more, F.lit(9))
    reason = (F.when(F.col("header").isNull(), F.lit("no_header"))
              .when(n_fields.isNull(), F.lit("bad_header")))
    return files.select("file_name", n_fields.alias("n_fields"), reason.alias("reason"))


def parse_sales_files(file_lines: DataFrame) -> ParsedFiles:
    verdicts = file_verdicts(file_lines)
    accepted_files = verdicts.where(F.col("reason").isNull()).select("file_name", "n_fields")
    values = F.transform(F.slice(F.col("_fields"), F.col("n_fields") - 7, 8), missing_to_null)
    parsed = (data_lines(file_lines).join(accepted_files, "file_name")
              .withColumn("_fields", split_fields(F.col("text")))
              .withColumn("_count_ok", (F.size("_fields") == F.col("n_fields")) & quotes_closed(F.col("text")))
              .withColumn("_v", values))
    raw = {c: F.col("_v")[i] for i, c in enumerate(SALES_LINE_COLUMNS)}
    bad_number = F.lit(False)
    for c in NUMBER_COLUMNS:
        bad_number = bad_number | (raw[c].isNotNull() & ~raw[c].rlike(DECIMAL_PATTERN))
    shop_id = F.when(raw["shop_id"].rlike(INTEGER_PATTERN), raw["shop_id"].try_cast("long"))
    sale_date = F.when(raw["sale_date"].rlike(_ISO_DATE), F.try_to_date(raw["sale_date"], "yyyy-MM-dd"))
    reason = (F.when(~F.col("_count_ok"), F.lit("field_count"))
              .when(raw["shop_id"].isNull(), F.lit("shop_id_null"))
              .when(shop_id.isNull(), F.lit("bad_shop_id"))
              .when(bad_number, F.lit("bad_number"))
              .when(raw["sale_date"].isNotNull() & sale_date.isNull(), F.lit("bad_date")))
    checked = parsed.withColumn("reason", reason)
    lines = (checked.where(F.col("reason").isNull())
             .select("file_name", "line_no", shop_id.alias("shop_id"), raw["ean"].alias("ean"),
                     *[raw[c].try_cast("double").alias(c) for c in NUMBER_COLUMNS],
                     sale_date.alias("sale_date")))
    rejected_lines = (checked.where(F.col("reason").isNotNull())
                      .select("file_name", "line_no", "line", "reason"))
    rejected_files = verdicts.where(F.col("reason").isNotNull()).select("file_name", "reason")
    return ParsedFiles(lines, rejected_lines, rejected_files)
