"""Column-level building blocks: price parsing, address cleaning, URL
formatting and body decoding.  All but charset decoding compile to native
Spark expressions, so they stay inside whole-stage code generation."""
from rentlens.functions.price import (
    NEGOTIABLE,
    PRICE_HI,
    PRICE_LO,
    is_valid_price,
    parse_price,
    price_class,
)
from rentlens.functions.text import decode_body
from rentlens.functions.urls import CARD_BASE, LIST_HEAD, LIST_TAIL, card_page_url, list_page_url

__all__ = [
    "CARD_BASE",
    "LIST_HEAD",
    "LIST_TAIL",
    "NEGOTIABLE",
    "PRICE_HI",
    "PRICE_LO",
    "card_page_url",
    "decode_body",
    "is_valid_price",
    "list_page_url",
    "parse_price",
    "price_class",
]
