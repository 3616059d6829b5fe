"""Column expressions that clean raw log values.

Logs keep every dimension and price as text.  These helpers turn that text
into typed values with the same rules everywhere, as native Spark
expressions so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Padding token for missing text, and the float written for missing numbers.
PAD = "_"
MISSING_FLOAT = -1.0

# A decimal literal as Python's float() reads it: optional sign, digits that
# may be grouped by single underscores, optional fraction, optional exponent.
_DIGITS = r"[0-9](?:_?[0-9])*"
DECIMAL_PATTERN = (
    rf"^[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?$"
)


# White space Python's float() strips from both ends of a number.
_SPACE = " \t\n\r\x0b\x0c"
# Characters of plain decimal literals; within this set Java's and Python's
# number grammars agree, so a cast decides.
_NUMBER_CHARS = "0123456789+-.eE"
_SPECIAL = {"nan": float("nan"), "+nan": float("nan"), "-nan": float("nan"),
            "inf": float("inf"), "+inf": float("inf"), "-inf": float("-inf"),
            "infinity": float("inf"), "+infinity": float("inf"),
            "-infinity": float("-inf")}


def strip_outer(c: Column) -> Column:
    """Remove leading and trailing white space (tabs and newlines too)."""
    return F.btrim(c, F.lit(_SPACE))


def _parse(c: Column, dtype: str, finite_only: bool) -> Column:
    t = strip_outer(c)
    plain = (F.translate(t, _NUMBER_CHARS, "") == "") & (F.length(t) > 0)
    underscored = F.instr(t, "_") > 0
    value = (F.when(plain, t.try_cast(dtype))
             .when(underscored & t.rlike(DECIMAL_PATTERN),
                   F.regexp_replace(t, "_", "").try_cast(dtype)))
    if finite_only:
        # A decimal literal can still overflow to infinity (1e999).
        return F.when(F.abs(value) != float("inf"), value)
    low = F.lower(t)
    special = None
    for word, number in _SPECIAL.items():
        lit = F.lit(number).cast(dtype)
        special = F.when(low == word, lit) if special is None else special.when(low == word, lit)
    return F.coalesce(value, F.when(low.isin(*_SPECIAL), special))


def parse_number(c: Column, finite_only: bool = False) -> Column:
    """Parse text as a double the way Python's ``float()`` does, else NULL.

    A plain cast would also accept Java spellings such as ``1.5f``, ``1d``
    or hex floats, and reject ``1_000``: text made only of digits, signs,
    points and exponents is cast directly (both grammars agree there),
    underscores go through the full pattern, and nan/inf words are mapped.
    """
    return _parse(c, "double", finite_only)


def parse_float32(c: Column) -> Column:
    """Parse text as float32 (decimal literal, nan or inf), else NULL."""
    return _parse(c, "float", False)


def coerce_float(c: Column, default: float = MISSING_FLOAT) -> Column:
    """Text to float32 with ``default`` for NULL, '' or unreadable text."""
    return F.coalesce(parse_float32(c), F.lit(default).cast("float"))


def label_from_text(c: Column) -> Column:
    """A click flag text read as a number ('1' -> 1.0); unreadable -> NULL."""
    return parse_float32(c)


def fill_text(c: Column, fill: str = PAD) -> Column:
    """NULL or '' becomes ``fill``; blanks and case are left alone."""
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(fill))


def fill_strings(df: DataFrame, fill: str = PAD) -> DataFrame:
    """Replace NULL and '' by ``fill`` in every string column, in one select."""
    cols = [
        fill_text(F.col(f.name), fill).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def partition_day(year: str = "year", month: str = "month",
                  day: str = "day") -> Column:
    """The partition day of a log row from its year, month and day strings."""
    return F.try_to_date(F.concat_ws("-", F.col(year), F.col(month), F.col(day)),
                         "yyyy-MM-dd")


def day_from_yyyymmdd(c: Column) -> Column:
    """A ``yyyyMMdd`` string as a date; anything else gives NULL."""
    return F.try_to_date(c, "yyyyMMdd")
