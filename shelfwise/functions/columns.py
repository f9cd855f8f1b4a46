"""Scalar column helpers.

Each helper is a composition of built-in Spark functions so that the expression
stays inside whole-stage codegen; none calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(c: str | Column) -> Column:
    """Text ``yyyy-MM-dd`` to a date; null when null or unparsable."""
    return F.try_to_date(col(c), "yyyy-MM-dd")


def concat_key(*cols: str | Column) -> Column:
    """Business keys are parts written one after the other; a null part is skipped."""
    return F.concat_ws("", *[col(c) for c in cols])


def padded_id(prefix: str, number: str | Column, width: int) -> Column:
    """``prefix`` then the number zero-padded to at least ``width`` digits."""
    return F.format_string(f"{prefix}%0{width}d", col(number))


def title_case(c: str | Column) -> Column:
    """Upper-case every letter that starts the text or follows a non-letter.

    The text is cut after each non-letter, so every piece is letters with at most
    one trailing non-letter; ``initcap`` then capitalises the first letter of each
    piece and lower-cases the rest.
    """
    pieces = F.split(col(c), r"(?<=\P{L})")
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def md5_u32(text: Column) -> Column:
    """The first 8 hex digits of the MD5 of ``text`` (UTF-8), as an unsigned integer."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def zero_digit_flag(c: str | Column) -> Column:
    """False when the value written as decimal text contains the digit 0, else true.

    Null gives true.  This is the weather feed's flag rule: 10 and 100 read as false.
    """
    return F.coalesce(~col(c).cast("string").contains("0"), F.lit(True))


def exact_sum(c: str | Column) -> Column:
    """Sum of money values as decimals, returned as a double.

    Summing decimals makes the total independent of row order and partitioning.
    """
    return F.sum(col(c).cast("decimal(38,10)")).cast("double")


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def month_start(c: str | Column) -> Column:
    return F.trunc(col(c), "month")
