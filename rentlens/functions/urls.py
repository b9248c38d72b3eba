"""Result-page URLs of the two sites, built from a district and a page number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Card site: <base><slug>/pg<n>/
CARD_BASE = "https://zufang.rent-card.example/zufang/"
# List site: <head><district code><tail><n>; the code is appended to 'ca=5920'.
LIST_HEAD = "https://hire.rent-list.example/web/search_hire.html?h=&ca=5920"
LIST_TAIL = "&r=&s=&page="


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def card_page_url(slug: Column | str, page_no: Column | str, base: str = CARD_BASE) -> Column:
    return F.concat(F.lit(base), _col(slug), F.lit("/pg"), _col(page_no).cast("string"), F.lit("/"))


def list_page_url(
    code: Column | str, page_no: Column | str, head: str = LIST_HEAD, tail: str = LIST_TAIL
) -> Column:
    return F.concat(F.lit(head), _col(code), F.lit(tail), _col(page_no).cast("string"))
