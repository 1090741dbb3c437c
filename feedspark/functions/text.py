"""String Column expressions for fixed-width feeds.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters for which Python's str.isspace() is true, in code point order:
# tab, LF, VT, FF, CR, the separators 0x1c-0x1f, space, NEL, no-break space,
# ogham space mark, the en quad to hair space range 0x2000-0x200a, line and
# paragraph separators, narrow no-break space, medium math space, ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_cr(c: Column | str) -> Column:
    """Remove one trailing carriage return, as a line reader does for CRLF files."""
    c = col_(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.char_length(c) - 1)).otherwise(c)


def strip(c: Column | str) -> Column:
    """Trim every Unicode whitespace character from both ends (Python ``str.strip``)."""
    return F.btrim(col_(c), F.lit(UNICODE_WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True when the string holds only Unicode whitespace (or nothing)."""
    return strip(c) == F.lit("")


def cut(c: Column | str, start: int, end: int) -> Column:
    """0-based half-open character slice ``[start:end)``; short input gives a short or
    empty string, never an error."""
    return F.substring(col_(c), start + 1, end - start)


def flag(c: Column | str) -> Column:
    """1 when the stripped value is exactly 'X', else 0 ('x', 'A' and blank give 0)."""
    return F.when(strip(c) == F.lit("X"), F.lit(1)).otherwise(F.lit(0))


def all_digits(c: Column | str) -> Column:
    """True for a non-empty string of ASCII digits only."""
    return col_(c).rlike("^[0-9]+$")


def implied_decimal(c: Column | str, decimals: int = 5) -> Column:
    """A zero-padded digit string with implied decimal places, as a double.

    The stripped value must be non-empty ASCII digits; anything else is null.
    The integer is divided (not multiplied by 1e-5) so the result is the
    correctly rounded quotient: '0000001234567' -> 12.34567.
    """
    s = strip(c)
    return F.when(all_digits(s), s.try_cast("bigint").cast("double") / F.lit(float(10**decimals)))


def bad_price(c: Column | str) -> Column:
    """True when a price slice is empty or not all ASCII digits after stripping."""
    return ~all_digits(strip(c))


def yyyymmdd_valid(c: Column | str) -> Column:
    """True for eight digits forming a real calendar date yyyyMMdd."""
    c = col_(c)
    parsed = F.try_to_date(c, "yyyyMMdd")
    return c.rlike("^[0-9]{8}$") & parsed.isNotNull() & (F.date_format(parsed, "yyyyMMdd") == c)
