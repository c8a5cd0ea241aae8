"""Plain decimal numerals: the price and quantity text that analytics use.

Prices and quantities travel as exact text.  Analytics keep only rows whose
text is one or more ASCII digits, optionally a dot and more digits, and
nothing else; other text ('abc', '', 'NaN', '1e5', '-1') is left out.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?$"
# Digits of one part in a long multiplication; products of two parts and their
# sums stay far below the largest long.
PART_DIGITS = 6


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_decimal(text) -> Column:
    return F.coalesce(_col(text).rlike(PLAIN_DECIMAL), F.lit(False))


def value_of(text) -> Column:
    """Numeric value of a plain decimal numeral as a double."""
    return _col(text).cast("double")


def _digits(text) -> Column:
    """Digits without the dot and leading zeros, and the fraction length."""
    text = _col(text)
    frac = F.coalesce(F.length(F.regexp_extract(text, r"\.([0-9]+)$", 1)), F.lit(0))
    digits = F.regexp_replace(F.regexp_replace(text, r"\.", ""), r"^0+", "")
    return digits, frac


def _parts(digits: Column) -> Column:
    """A digit string as numbers of ``PART_DIGITS`` digits, the last ones first."""
    n = F.greatest(F.ceil(F.length(digits) / PART_DIGITS), F.lit(1)).cast("int")
    padded = F.lpad(digits, n * PART_DIGITS, "0")
    return F.transform(
        F.sequence(n - 1, F.lit(0), F.lit(-1)),
        lambda k: F.substring(padded, k * PART_DIGITS + 1, F.lit(PART_DIGITS)).cast("long"),
    )


def product_decade(a, b) -> Column:
    """floor(log10(a * b)) of two positive plain decimal numerals, exactly.

    With a = A / 10^i and b = B / 10^j for integers A and B, the product has
    ``len(A * B) - 1 - i - j`` as its decade.  A * B is multiplied part by part
    from the right, so numerals of any length are exact; only the leading part
    is kept.
    """
    da, fa = _digits(a)
    db, fb = _digits(b)
    x, y = _parts(da), _parts(db)
    last = F.size(x) + F.size(y) - 2

    def column_sum(k: Column) -> Column:
        places = F.sequence(F.greatest(F.lit(0), k - F.size(y) + 1), F.least(k, F.size(x) - 1))
        return F.aggregate(places, F.lit(0).cast("long"), lambda total, i: total + F.get(x, i) * F.get(y, k - i))

    leading = F.aggregate(
        F.sequence(F.lit(0), last),
        F.lit(0).cast("long"),
        lambda carried, k: ((carried - F.pmod(carried, F.lit(10**PART_DIGITS))) / 10**PART_DIGITS).cast("long")
        + column_sum(k),
    )
    return (last * PART_DIGITS + F.length(leading.cast("string")) - 1 - fa - fb).cast("int")
