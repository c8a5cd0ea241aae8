"""Partition values encoded in lake file paths (``symbol=/date=/hour=``).

Path segments escape special characters as ``%XX`` (``/`` is ``%2F``).
Decoding turns each escape back into its byte and reads the result as UTF-8;
``+`` stays a plus sign, and digits stay text (``007`` is not the number 7).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


# The folder in which Spark puts rows without a partition value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def raw_segment(path, name: str) -> Column:
    """Text after ``name=`` up to the next ``/``, as written in the path."""
    return F.regexp_extract(_col(path), f"{name}=([^/]*)", 1)


def unescape(text) -> Column:
    """Decode ``%XX`` escapes as bytes read as UTF-8; empty text gives null.
    A percent sign without two hexadecimal digits stays as it is."""
    text = _col(text)
    plain = F.regexp_replace(F.replace(text, F.lit("+"), F.lit("%2B")), "%(?![0-9A-Fa-f]{2})", "%25")
    decoded = F.try_url_decode(plain)
    return F.when(text != "", decoded)


def path_symbol(path) -> Column:
    segment = raw_segment(path, "symbol")
    return F.when(segment != NO_VALUE, unescape(segment))


def path_date(path) -> Column:
    return unescape(raw_segment(path, "date")).try_cast("date")


def path_hour(path) -> Column:
    return unescape(raw_segment(path, "hour")).try_cast("int")
