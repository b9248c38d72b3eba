"""Scraped rent text to an integer number of yuan.

The rule is the classic non-ANSI string-to-int cast that listing analyses
have long relied on: surrounding ASCII white space is ignored, the rest must be
an optional sign and decimal digits with at most one '.', the fraction is
truncated toward zero, and anything else (or a value outside the 32-bit range)
becomes NULL.  Spark 4 runs ANSI by default, where a plain ``cast`` throws and
``try_cast`` refuses fractions, so the rule is spelled out with a regex test
and a ``try_cast`` of the integer part.  Nothing here changes session settings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The listing sites show this word instead of a price ("negotiable").
NEGOTIABLE = "面议"
# Valid monthly rents, both ends included: lower prices are placeholders such
# as 1 yuan, higher ones are office lets.
PRICE_LO = 50
PRICE_HI = 40000

# ASCII white space removed from both ends: space, tab, LF, VT, FF, CR.
_ASCII_SPACE = " \t\n\x0b\x0c\r"
# A sign, digits, at most one '.', and at least one digit somewhere.
_NUMBER = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_price(price: Column | str) -> Column:
    """Integer value of a scraped price, or NULL when it is not a plain number.

    '1500.7' -> 1500, '1500.' -> 1500, '.5' -> 0, ' +01500 ' -> 1500,
    '1,500' / '1e3' / '面议' / full-width digits / 99999999999 -> NULL.

    One regex test decides whether the text is a number; the integer part is
    then the text before the '.', which ``try_cast`` turns into an int (NULL
    when it overflows).  A bare sign before the '.' means 0.
    """
    text = F.btrim(_col(price), F.lit(_ASCII_SPACE))
    int_part = F.substring_index(text, ".", 1)
    value = F.when(int_part.isin("", "+", "-"), F.lit(0)).otherwise(int_part.try_cast("int"))
    return F.when(text.rlike(_NUMBER), value).cast("int")


def is_valid_price(price_int: Column | str, lo: int = PRICE_LO, hi: int = PRICE_HI) -> Column:
    """True when an already parsed price lies in [lo, hi]; NULL prices are not valid."""
    p = _col(price_int)
    return F.coalesce(p.between(lo, hi), F.lit(False))


def valid_price_or_null(price: Column | str, lo: int = PRICE_LO, hi: int = PRICE_HI) -> Column:
    """The parsed price when it lies in [lo, hi], else NULL.  Aggregates skip
    NULLs, so summaries can aggregate this column without a separate filter;
    the parse is one common subexpression and runs once per row."""
    p = parse_price(price)
    return F.when(p.between(lo, hi), p)


def price_class(
    price: Column | str,
    lo: int = PRICE_LO,
    hi: int = PRICE_HI,
    sentinel: str = NEGOTIABLE,
) -> Column:
    """Why a raw price is kept or dropped: one of 'null_price', 'negotiable',
    'unparseable', 'below', 'above' or 'valid'."""
    raw = _col(price)
    p = parse_price(raw)
    return (
        F.when(raw.isNull(), "null_price")
        .when(raw == sentinel, "negotiable")
        .when(p.isNull(), "unparseable")
        .when(p < lo, "below")
        .when(p > hi, "above")
        .otherwise("valid")
    )


# The same rule in DuckDB SQL, for oracle queries written next to each job.
# ``{c}`` is replaced by the price column.
PRICE_SQL = (
    "CASE WHEN regexp_matches(trim({c}, ' \t\n' || chr(11) || chr(12) || chr(13)), "
    "'^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$') THEN "
    "TRY_CAST(CASE WHEN regexp_replace(regexp_extract(trim({c}, ' \t\n' || chr(11) || chr(12) || chr(13)), "
    "'^([+-]?[0-9]*)', 1), '^[+-]', '') = '' THEN '0' ELSE "
    "regexp_extract(trim({c}, ' \t\n' || chr(11) || chr(12) || chr(13)), '^([+-]?[0-9]*)', 1) END AS INTEGER) END"
)


def price_sql(column: str) -> str:
    """DuckDB expression computing :func:`parse_price` of ``column``."""
    return PRICE_SQL.replace("{c}", column)
