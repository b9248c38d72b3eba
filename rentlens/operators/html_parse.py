"""The one Python stage: result pages to the facts the extractors need.

Spark's ``xpath`` needs well-formed XML and real pages are not, so pages are
parsed on the executors with the standard library's ``html.parser`` inside
``mapInArrow``: each page is parsed exactly once, and the facts of a few pages at a
time go back to Spark, so memory does not follow the size of a batch.  The stage only reports facts (text nodes, class matches,
the sole text of nodes); every rule that turns facts into listings or
rejections (which text node is the address, when a page is rejected, how
addresses are composed and cleaned) is a Spark expression downstream.

Tree building follows the usual lenient HTML rules: void elements never take
children, an end tag closes every element opened after its match, and an end
tag without an open match is ignored.  Text nodes are direct text children;
an element or comment between two runs of text splits them, a character
reference does not.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rentlens._shipping import ship_by_value
from rentlens.functions.text import decode_bytes

ship_by_value(__name__)

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr "
    "basefont bgsound frame keygen menuitem".split()
)


class _Comment(str):
    """A comment node: splits text, but is not a text node itself."""


class _Element:
    __slots__ = ("tag", "cls", "children")

    def __init__(self, tag, cls):
        self.tag = tag
        self.cls = cls
        self.children = []


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Element("#root", None)
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        cls = None
        for name, value in attrs:
            if name == "class":
                cls = "" if value is None else value
                break
        el = _Element(tag, cls)
        self.stack[-1].children.append(el)
        if tag not in VOID_TAGS:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.stack.pop()

    def handle_endtag(self, tag):
        if tag in VOID_TAGS:
            return
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        kids = self.stack[-1].children
        if kids and type(kids[-1]) is str:
            kids[-1] = kids[-1] + data
        else:
            kids.append(data)

    def handle_comment(self, data):
        self.stack[-1].children.append(_Comment(data))


def build_tree(html: str) -> _Element:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def iter_elements(node: _Element):
    """Every element under ``node`` in document order (pre-order), iteratively."""
    stack = [iter(node.children)]
    while stack:
        for child in stack[-1]:
            if isinstance(child, _Element):
                yield child
                stack.append(iter(child.children))
                break
        else:
            stack.pop()


def text_nodes(el: _Element) -> list:
    """Direct text children of ``el``, whitespace-only ones included."""
    return [c for c in el.children if type(c) is str]


def all_text(el: _Element) -> str:
    parts = []
    stack = [iter(el.children)]
    while stack:
        for child in stack[-1]:
            if type(child) is str:
                parts.append(child)
            elif isinstance(child, _Element):
                stack.append(iter(child.children))
                break
        else:
            stack.pop()
    return "".join(parts)


def child_elements(el: _Element, tag: str) -> list:
    return [c for c in el.children if isinstance(c, _Element) and c.tag == tag]


def sole_text(node):
    """Text of a text node; for an element with exactly one child node, that
    child's sole text; otherwise None."""
    while isinstance(node, _Element):
        if len(node.children) != 1:
            return None
        node = node.children[0]
    return str(node)


def has_class_token(el: _Element, cls: str) -> bool:
    return el.cls is not None and cls in el.cls.split()


# --- facts per page --------------------------------------------------------

def card_facts(root: _Element, card_cls: str):
    """For each div whose class attribute equals ``card_cls``: all direct text
    nodes of the div children of its first div child, and the first direct
    text node of the spans under its second div child's first p."""
    cards = []
    for el in iter_elements(root):
        if el.tag != "div" or el.cls != card_cls:
            continue
        divs = child_elements(el, "div")
        nodes = []
        if divs:
            for inner in child_elements(divs[0], "div"):
                nodes.extend(text_nodes(inner))
        price = None
        if len(divs) > 1:
            ps = child_elements(divs[1], "p")
            if ps:
                for span in child_elements(ps[0], "span"):
                    texts = text_nodes(span)
                    if texts:
                        price = texts[0]
                        break
        cards.append({"nodes": nodes, "price": price})
    return cards


def list_facts(root: _Element, addr_cls: str, price_cls: str):
    """Location and price blocks of a list page.

    Each child element of a location block is walked node by node, counting
    from 1: node 1 (unless its sole text is '[') adds an address, node 2 a
    district, node 4 gives the latest address its sub-area.  A text node
    directly inside a location block is reported, as are a sub-area without an
    address text to belong to and a price block without a ``b``.
    """
    addrs, areas = [], []
    text_child = stray_sub = False
    prices = []
    for el in iter_elements(root):
        if has_class_token(el, addr_cls):
            for child in el.children:
                if not isinstance(child, _Element):
                    text_child = True
                    continue
                for count, node in enumerate(child.children, start=1):
                    if count == 1:
                        s = sole_text(node)
                        if s != "[":
                            addrs.append({"addr": s, "sub": None, "has_sub": False})
                    elif count == 2:
                        areas.append(sole_text(node))
                    elif count == 4:
                        stray_sub = stray_sub or not addrs or addrs[-1]["addr"] is None
                        if addrs:
                            addrs[-1]["sub"] = sole_text(node)
                            addrs[-1]["has_sub"] = True
        if has_class_token(el, price_cls):
            b = next((d for d in iter_elements(el) if d.tag == "b"), None)
            prices.append({"price": None if b is None else sole_text(b), "has_b": b is not None})
    n = max(len(addrs), len(areas))
    locs = []
    for i in range(n):
        a = addrs[i] if i < len(addrs) else {"addr": None, "sub": None, "has_sub": False}
        locs.append(
            {
                "addr": a["addr"],
                "area": areas[i] if i < len(areas) else None,
                "sub": a["sub"],
                "has_sub": a["has_sub"],
            }
        )
    return {
        "locs": locs,
        "n_addr": len(addrs),
        "n_area": len(areas),
        "text_in_addr": text_child,
        "stray_sub": stray_sub,
        "prices": prices,
    }


def class_matches(root: _Element, tag, cls: str, exact: bool):
    out = []
    for el in iter_elements(root):
        if tag is not None and el.tag != tag:
            continue
        ok = (el.cls == cls) if exact else has_class_token(el, cls)
        if ok:
            out.append(all_text(el))
    return out


# --- the Spark stage -------------------------------------------------------

CARD_T = pa.struct([("nodes", pa.list_(pa.string())), ("price", pa.string())])
LOC_T = pa.struct(
    [("addr", pa.string()), ("area", pa.string()), ("sub", pa.string()), ("has_sub", pa.bool_())]
)
PRICE_T = pa.struct([("price", pa.string()), ("has_b", pa.bool_())])

FACTS_DDL = (
    "html_ok boolean, cards array<struct<nodes:array<string>,price:string>>, "
    "locs array<struct<addr:string,area:string,sub:string,has_sub:boolean>>, "
    "n_addr int, n_area int, text_in_addr boolean, stray_sub boolean, "
    "prices array<struct<price:string,has_b:boolean>>, matches array<string>"
)


def _decode(body, charset, profile):
    return decode_bytes(body, "utf-8" if profile == "list" or charset is None else charset.lower())


def page_groups(batches, most_bytes: int = 1_000_000):
    """The rows of ``batches`` in groups whose bodies together have at most
    ``most_bytes`` bytes, or one row each."""
    for batch in batches:
        sizes = pc.binary_length(batch.column("body")).to_pylist()
        first = held = 0
        for i, size in enumerate(sizes):
            held += size or 0
            if held > most_bytes and i > first:
                yield batch.slice(first, i - first)
                first, held = i, size or 0
        yield batch.slice(first)


def parse_pages(
    pages: DataFrame,
    *,
    card_cls: str = "lp_wrap",
    addr_cls: str = "list-addr",
    price_cls: str = "list-price",
    select: tuple | None = None,
) -> DataFrame:
    """Add page facts to a table of first responses.

    ``pages`` needs ``profile``, ``charset`` and ``body`` (raw bytes); every
    other column passes through.  ``select=(tag, cls, exact)`` also lists the
    text of each element of ``tag`` (any tag when None) whose class attribute
    equals ``cls`` (exact) or holds it as a token, in document order.

    Output adds: ``html_ok`` (the body decoded under the profile's rule),
    ``cards`` (card pages), ``locs``/``n_addr``/``n_area``/``text_in_addr``/
    ``stray_sub``/``prices`` (list pages) and ``matches``; the body is dropped.
    """
    in_fields = [f for f in pages.schema.fields if f.name != "body"]
    keep = [f.name for f in in_fields]
    out_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in in_fields)
    out_schema = (out_schema + ", " if out_schema else "") + FACTS_DDL
    sel = tuple(select) if select is not None else None

    def run(batches):
        for batch in page_groups(batches):
            bodies, charsets, profiles = (batch.column(name).to_pylist() for name in ("body", "charset", "profile"))
            html_ok, cards, locs, n_addr, n_area, tia, stray, prices, matches = ([] for _ in range(9))
            for body, cs, prof in zip(bodies, charsets, profiles):
                html = _decode(body, cs, prof)
                html_ok.append(html is not None)
                if html is None:
                    cards.append(None)
                    locs.append(None)
                    n_addr.append(None)
                    n_area.append(None)
                    tia.append(None)
                    stray.append(None)
                    prices.append(None)
                    matches.append(None)
                    continue
                root = build_tree(html)
                if prof == "list":
                    cards.append(None)
                    lf = list_facts(root, addr_cls, price_cls)
                    locs.append(lf["locs"])
                    n_addr.append(lf["n_addr"])
                    n_area.append(lf["n_area"])
                    tia.append(lf["text_in_addr"])
                    stray.append(lf["stray_sub"])
                    prices.append(lf["prices"])
                else:
                    cards.append(card_facts(root, card_cls))
                    locs.append(None)
                    n_addr.append(None)
                    n_area.append(None)
                    tia.append(None)
                    stray.append(None)
                    prices.append(None)
                matches.append(class_matches(root, sel[0], sel[1], sel[2]) if sel else None)
            arrays = [batch.column(batch.schema.get_field_index(k)) for k in keep]
            arrays += [
                pa.array(html_ok, pa.bool_()),
                pa.array(cards, pa.list_(CARD_T)),
                pa.array(locs, pa.list_(LOC_T)),
                pa.array(n_addr, pa.int32()),
                pa.array(n_area, pa.int32()),
                pa.array(tia, pa.bool_()),
                pa.array(stray, pa.bool_()),
                pa.array(prices, pa.list_(PRICE_T)),
                pa.array(matches, pa.list_(pa.string())),
            ]
            names = keep + [
                "html_ok", "cards", "locs", "n_addr", "n_area", "text_in_addr", "stray_sub", "prices", "matches",
            ]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return pages.mapInArrow(run, out_schema)
