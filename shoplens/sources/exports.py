"""Parsing the CSV exports of the shop registry and the promotion definitions.

Input is one row per file line (file_name, line_no, line).  Line 1 is the header;
fields are taken by position in the table's column order and follow the rules of
delivered sales files for quotes, blank lines and missing markers.  A value that
cannot be read becomes null and its column is named in ``unreadable``, so a
mistyped date never makes a shop disappear without a trace.  Dates are
year-month-day with or without leading zeros.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens import schemas
from shoplens.sources.sales_files import (DECIMAL_PATTERN, INTEGER_PATTERN, data_lines, missing_to_null,
                                          quotes_closed, split_fields)

DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


@dataclass
class ParsedExport:
    lines: DataFrame              # file_name, line_no, the table's columns, unreadable
    rejected_lines: DataFrame     # file_name, line_no, line, reason
    unreadable_values: DataFrame  # file_name, line_no, column


def _typed(value: F.Column, kind: T.DataType) -> F.Column:
    if isinstance(kind, T.StringType):
        return value
    if isinstance(kind, T.DateType):
        return F.when(value.rlike(DATE_PATTERN), F.try_to_date(value, "yyyy-M-d"))
    pattern = DECIMAL_PATTERN if isinstance(kind, T.DoubleType) else INTEGER_PATTERN
    return F.when(value.rlike(pattern), value.try_cast(kind))


def parse_export(file_lines: DataFrame, schema: T.StructType, required: tuple[str, ...] = ()) -> ParsedExport:
    """Typed rows of one export.  Lines with another number of fields, an unclosed
    quote, or no readable value in a ``required`` column are set aside."""
    names = [f.name for f in schema.fields]
    raw = data_lines(file_lines).withColumn("_fields", F.transform(split_fields(F.col("text")), missing_to_null))
    complete = (F.size("_fields") == len(names)) & quotes_closed(F.col("text"))
    values = {f.name: F.get("_fields", F.lit(i)) for i, f in enumerate(schema.fields)}
    typed = raw.withColumns({f.name: _typed(values[f.name], f.dataType) for f in schema.fields})
    bad = F.filter(F.array(*[F.when(values[c].isNotNull() & F.col(c).isNull(), F.lit(c)) for c in names]),
                   lambda c: c.isNotNull())
    reason = F.when(~complete, F.lit("field_count"))
    for c in required:
        reason = reason.when(values[c].isNull(), F.lit(f"{c}_null")).when(F.col(c).isNull(), F.lit(f"bad_{c}"))
    checked = typed.withColumns({"_bad": bad, "reason": reason})
    accepted = checked.where(F.col("reason").isNull())
    unreadable = F.when(F.size("_bad") > 0, F.array_join("_bad", ","))
    return ParsedExport(
        accepted.select("file_name", "line_no", *names, unreadable.alias("unreadable")),
        checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason"),
        accepted.select("file_name", "line_no", F.explode("_bad").alias("column")))


def parse_registry_export(file_lines: DataFrame) -> ParsedExport:
    return parse_export(file_lines, schemas.REGISTRY_SCHEMA, required=("shop_id",))


def parse_promotion_export(file_lines: DataFrame) -> ParsedExport:
    return parse_export(file_lines, schemas.PROMOTIONS_SCHEMA)
