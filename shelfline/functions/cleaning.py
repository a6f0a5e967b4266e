"""Column expressions that parse and check raw export text.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never fail on dirty text: anything that does not parse
becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A ten-character ISBN: nine digits, then a digit or an upper-case X.
# \z is the very end; $ would allow a line break after it.
ISBN10_PATTERN = r"^[0-9]{9}[0-9X]\z"
WHOLE_NUMBER_PATTERN = r"^[0-9]+\z"
# White space at either end, line breaks and Unicode spaces included.
OUTER_SPACE = r"^[\s\x{85}\p{Z}]+|[\s\x{85}\p{Z}]+\z"
GOOD_RATING = 6
MAX_RATING = 10


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Text without any white space at its ends."""
    return F.regexp_replace(_col(c), OUTER_SPACE, "")


def whole_number(c, max_value: int | None = None) -> Column:
    """Trimmed text read as an INT when it is digits only (and <= max_value).

    ``" 34"`` gives 34, ``"34.0"``, ``""``, ``"NULL"`` and null give null.
    Digit strings too long for an INT give null as well.
    """
    text = strip(c)
    value = F.when(text.rlike(WHOLE_NUMBER_PATTERN), text.try_cast("int"))
    if max_value is not None:
        value = F.when(value <= F.lit(max_value), value)
    return value


def rating_value(c) -> Column:
    """A valid rating: a whole number from 0 to 10 written in digits.

    Nearly all ratings are written plainly; only the others are trimmed and checked.
    """
    plain = _col(c).isin([str(n) for n in range(MAX_RATING + 1)])
    return F.when(plain, _col(c).try_cast("int")).otherwise(whole_number(c, MAX_RATING))


def has_text(c) -> Column:
    """Whether any character is other than white space."""
    return _col(c).rlike(r"[^\s\x{85}\p{Z}]")


def isbn_clean(c) -> Column:
    """ISBN text with surrounding white space removed and letters upper-cased."""
    return F.upper(strip(c))


def is_isbn10(c) -> Column:
    return _col(c).rlike(ISBN10_PATTERN)


def binary_label(rating, threshold: int = GOOD_RATING) -> Column:
    """1.0 for a good rating (>= threshold), 0.0 otherwise; null stays null."""
    return F.when(_col(rating).isNull(), F.lit(None)).otherwise(
        (_col(rating) >= F.lit(threshold)).cast("double")
    )


def hashed_draw(seed, *parts) -> Column:
    """Repeatable non-negative 60-bit integer from ``md5("seed:part1:part2")``.

    The first 15 hexadecimal digits of the lower-case MD5 of the joined text,
    read as an integer. It depends only on the values, never on partitioning.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[_col(p).cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")
