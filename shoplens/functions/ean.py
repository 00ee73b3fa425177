"""Bar code (EAN/GTIN) handling.

Shops send bar codes as text: with or without a leading zero, sometimes with
stray white space, sometimes as junk.  Promotions name products by number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lengths of a valid bar code: EAN-8, EAN-13 and GTIN-14.
VALID_LENGTHS = (8, 13, 14)


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# ASCII white space: space, tab, line feed, carriage return, form feed, vertical tab.
WHITE_SPACE = " \t\n\r\f\x0b"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space (a character-set trim, no regex)."""
    return F.btrim(_col(col), F.lit(WHITE_SPACE))


def ean_number(col: Column | str) -> Column:
    """The bar code as a 64-bit number, ignoring leading zeros and outer white
    space; null when the text is not all digits (or does not fit)."""
    t = strip_ws(col)
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("long"))


def check_digit_ok(digits: Column) -> Column:
    """True when the last digit equals (10 - s mod 10) mod 10, with s the sum of
    the other digits weighted 3, 1, 3, ... from the right.  ``digits`` must be a
    non-empty string of digits."""
    body = F.reverse(F.substring(digits, 1, F.length(digits) - 1))
    chars = F.split(body, "")
    weighted = F.aggregate(
        F.transform(chars, lambda ch, i: ch.cast("int") * F.when(i % 2 == 0, 3).otherwise(1)),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    last = F.substring(digits, -1, 1).cast("int")
    return last == (10 - weighted % 10) % 10


def ean_kind(col: Column | str) -> Column:
    """Validity class of a bar code text: null, not_digits, bad_length, bad_check or ok."""
    c = _col(col)
    t = strip_ws(c)
    return (F.when(c.isNull(), F.lit("null"))
            .when(~t.rlike(r"^[0-9]+$"), F.lit("not_digits"))
            .when(~F.length(t).isin(*VALID_LENGTHS), F.lit("bad_length"))
            .when(~check_digit_ok(t), F.lit("bad_check"))
            .otherwise(F.lit("ok")))


def ean_padded(col: Column | str) -> Column:
    """True when the text carries outer white space or is a 14-digit code
    starting with 0 (a padded EAN-13); null for null."""
    c = _col(col)
    t = strip_ws(c)
    return F.when(c.isNotNull(),
                  (c != t) | ((F.length(t) == 14) & t.startswith("0") & t.rlike(r"^[0-9]+$")))
