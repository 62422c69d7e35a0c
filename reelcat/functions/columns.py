"""Column expressions for the raw feed text.

All of these are built-in Spark expressions, so they stay inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelcat.schemas import NULL_TOKEN

# A whole number: optional sign and digits, with surrounding blanks allowed.
WHOLE_NUMBER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
# A decimal number: digits with an optional fraction and exponent, with surrounding blanks allowed.
DECIMAL_NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_token(c: Column | str, token: str = NULL_TOKEN) -> Column:
    """NULL where the whole cell equals the NULL token; every other value unchanged."""
    c = _col(c)
    return F.when(c == F.lit(token), F.lit(None).cast("string")).otherwise(c)


def has_prefix(c: Column | str, prefix: str = "tt") -> Column:
    """True when the text starts with ``prefix``, case-sensitively; NULL fails."""
    return F.coalesce(_col(c).startswith(prefix), F.lit(False))


def to_int(c: Column | str) -> Column:
    """The text as an int when it is a whole number that fits, else NULL."""
    c = _col(c)
    return F.when(c.rlike(WHOLE_NUMBER_PATTERN), F.trim(c).try_cast("int"))


def to_double(c: Column | str) -> Column:
    """The text as a double when it is a plain decimal number, else NULL (no NaN or Infinity)."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_NUMBER_PATTERN), F.trim(c).try_cast("double"))


def is_whole_number(c: Column | str) -> Column:
    return to_int(c).isNotNull()


def is_number(c: Column | str) -> Column:
    return to_double(c).isNotNull()


def flag_to_boolean(c: Column | str) -> Column:
    """True exactly when the text is a number equal to 1; NULL and anything else give false."""
    return F.coalesce(to_double(c) == F.lit(1.0), F.lit(False))


def split_list(c: Column | str) -> Column:
    """Split at every comma with no trimming; empty items are kept and NULL stays NULL."""
    return F.split(_col(c), ",", -1)


def strip_split(c: Column | str) -> Column:
    """Remove every ``[``, ``]`` and double quote, then split at commas (the mart job's parser)."""
    return F.split(F.regexp_replace(_col(c), r'[\[\]"]', ""), ",", -1)


def slice_split(c: Column | str) -> Column:
    """Drop two characters from each end, then split at each ``","`` (the loader's parser).

    ``["Doe, Jane","Self"]`` gives two items and ``[]`` gives one empty item.
    """
    c = _col(c)
    # Dropping two characters from each end of text shorter than five leaves nothing.
    n = F.length(c)
    body = F.when(n > 4, c.substr(F.lit(3), n - F.lit(4))).when(n.isNotNull(), F.lit(""))
    return F.split(body, F.lit('","'), -1)


def list_contains(value: Column | str, c: Column | str) -> Column:
    """True when ``value`` equals an item of the comma list ``c``; NULL list gives false."""
    return F.coalesce(F.array_contains(split_list(c), _col(value)), F.lit(False))


def none_key(c: Column | str, default: str = "None") -> Column:
    """Key form of a nullable column in which NULL and the text ``None`` are equal."""
    return F.coalesce(_col(c), F.lit(default))
