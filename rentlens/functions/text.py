"""Response bytes to page text.

The list site is read as strict UTF-8 whatever its header says; the card site
follows the declared charset (case-insensitive, UTF-8 when absent).  Invalid
bytes give NULL, never replacement characters, so a broken page can be
quarantined instead of being parsed into garbage.

UTF-8 validation runs in the JVM.  Only bodies declared in another charset
(GBK on the card site) cross to Python, in Arrow batches; the others are sent
as NULL so they cost nothing there.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rentlens._shipping import ship_by_value

ship_by_value(__name__)

_UTF8_NAMES = ("utf-8", "utf8")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_bytes(raw, charset):
    """Text of ``raw`` in ``charset``; None for invalid bytes, for names of no
    charset and for codecs that do not give text, such as ``hex``."""
    if raw is None or charset is None:
        return None
    try:
        return bytes(raw).decode(charset, errors="strict")
    except (LookupError, ValueError):
        return None


@F.pandas_udf(StringType())
def _decode_other(body: pd.Series, charset: pd.Series) -> pd.Series:
    return pd.Series([decode_bytes(b, c) for b, c in zip(body, charset)], dtype=object)


def is_utf8_charset(charset: Column) -> Column:
    cs = F.lower(charset)
    return charset.isNull() | cs.isin(*_UTF8_NAMES)


def decode_utf8(body: Column | str) -> Column:
    """Strict UTF-8 decode in the JVM; NULL when any byte sequence is invalid.
    A leading BOM is kept as U+FEFF."""
    return F.try_validate_utf8(_col(body).cast("string"))


def decode_body(body: Column | str, charset: Column | str, profile: Column | str) -> Column:
    """Page text under the profile's rule (see module docstring)."""
    b, cs, prof = _col(body), _col(charset), _col(profile)
    utf8_rule = (prof == "list") | is_utf8_charset(cs)
    other = _decode_other(F.when(~utf8_rule, b), F.when(~utf8_rule, F.lower(cs)))
    return F.when(utf8_rule, decode_utf8(b)).otherwise(other)
