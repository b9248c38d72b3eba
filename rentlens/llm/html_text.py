"""Main text of web pages: the article, whole, without what surrounds it.

The pages of a host are made from a template. Its tokens, tags and words, occur equally
often on every page, so tokens with the same occurrence vector form a class. Classes
whose tokens keep their order, and that nest in one another, are the template; what
lies between their tokens are its slots. The article is the innermost element of the
template whose slots hold most of the text that differs from page to page. Where a
page has nothing to be compared with, its element names say where the article is.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from rentlens._shipping import ship_by_value
from rentlens.llm.common import stored, text_slices

# Comments; drawings closed at once; elements whose text is never shown, up to their end tag
# or, where browsers read on so too, to the end of the page; other tags.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/>])(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?<=/)>"
    r"|<(script|style|textarea|title|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(noscript|template|svg|select|button|object)(?=[\s/>]).*?</\2\s*>"
    r"|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
CASE_CHANGE = re.compile(r"(?<=[a-z])(?=[A-Z])")

# elements that hold other blocks, and those that only begin a new block
CONTAINERS = {
    *("html body div section article main nav header footer aside form ul ol dl table blockquote figure details dialog menu fieldset".split())
}
BLOCKS = CONTAINERS | {*"p h1 h2 h3 h4 h5 h6 li dt dd tr pre hr address figcaption summary caption legend".split()}
SPACES = {"br", "td", "th"}
# elements, and words in class, id or role, that mark what is not the article
ASIDES = {"nav", "aside", "form", "footer", "menu", "dialog", "head"}
ASIDE_WORDS = {
    *"ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner".split(),
    *"nav navbar navigation menu breadcrumb breadcrumbs sidebar side aside widget widgets footer masthead".split(),
    *"cookie cookies consent notice notification alert popup modal overlay newsletter subscribe subscription signup login".split(),
    *"comment comments commentlist respond disqus reply replies share sharing social related recommended pagination pager".split(),
    *"search toolbar complementary contentinfo skip".split(),
}
# parts that leave the sense of such a word: "sidebar-right" is a sidebar, "has-sidebar" is not
NEUTRAL_WORDS = {
    *"area bar block box body button buttons container form header inner item items left links list".split(),
    *"bottom main page post posts primary right secondary section site text title top wrapper".split(),
    *"article google info law slot unit user".split(),
}
# an article inside these is a reader's comment or a teaser
REPLY_WORDS = {*"comment comments commentlist respond disqus reply replies related recommended widget widgets".split()}


# The two lowest bits of a token tell its kind; the tags of one element share the others.
# A word's 24 highest bits are those of the element around it.
WORD, OPENS, CLOSES, OPENS_ARTICLE = range(4)
NUMBERS = re.compile(r"\d+")


class Block(NamedTuple):
    elements: tuple[int, ...]  # opening tokens of the elements around the text, outermost first
    text: str
    article: bool
    links: bool
    headline: bool


class Open(NamedTuple):
    """An element that is open, with how many of each kind it has held so far."""

    tag: str
    elements: tuple[int, ...]
    aside: bool
    article: bool
    named: bool  # only the name of an element around it speaks against it
    held: Counter


def number(text: str, seed: int = 0) -> int:
    """Signed 64-bit number of a text, with the two lowest bits free."""
    digest = xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass"), seed) & ~3
    return digest - (1 << 64) if digest >> 63 else digest


def aside_words(names: str) -> set[str]:
    """Words that mark an aside, from names that consist of such words and neutral ones."""
    found = set()
    for name in names.split():
        parts = {part for part in re.split(r"[_-]+", name) if part and not part.isdigit()}
        if parts <= ASIDE_WORDS | NEUTRAL_WORDS:
            found |= parts & ASIDE_WORDS
    return found


def blocks(page: str | None, trail: list[int | Block] | None = None) -> list[Block]:
    """Text blocks of a page outside menus, forms, adverts and the like, in page order.

    Names never mark the page, the article or, when most of the text is in an
    article there, an element around it. ``trail`` receives the tokens of all tags
    of elements that hold others, and the blocks between them.
    """
    found: list[Block] = []
    around: list[bool] = []
    trail = [] if trail is None else trail
    stack = [Open("", (), False, False, False, Counter())]
    parts: list[str] = []
    inside_link, linked, headline, position, page = 0, True, False, 0, page or ""

    def end() -> None:
        nonlocal parts, linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            last = stack[-1]
            if text and not last.aside and (last.article or not last.named):
                found.append(Block(last.elements, text, last.article, linked, headline))
                around.append(last.named)
                trail.append(found[-1])
            parts, linked = [], True

    def close(depth: int) -> None:
        trail.extend(element.elements[-1] & ~3 | CLOSES for element in reversed(stack[depth:]))
        del stack[depth:]

    for match in TOKEN.finditer(page):
        if match.start() > position:
            piece = page[position : match.start()]
            parts.append(piece)
            linked = linked and (inside_link > 0 or piece.isspace())
        position = match.end()
        closing, tag = match[3], (match[4] or "").lower()
        if tag == "a":
            inside_link = 0 if closing else 1
        if tag in SPACES:
            parts.append(" ")
        if tag not in BLOCKS and tag != "head":
            continue
        end()
        headline = tag in ("h1", "h2") and not closing
        if tag not in CONTAINERS and tag != "head":
            continue
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                close(depth)
            continue
        names = " ".join(n.strip("\"'") for n in NAMES.findall(match[5])) if match[5] else ""
        names = CASE_CHANGE.sub("-", names).lower()
        _, elements, aside, article, named, held = stack[-1]
        begins = tag in ("article", "main") or "main" in names.split() and tag != "body"
        aside = aside or tag in ASIDES or (tag == "header" and not article)
        if names and not begins and tag not in ("html", "body") and (words := aside_words(names)):
            aside = aside or article or bool(words & REPLY_WORDS)
            named = True
        # told apart by the first name without its numbers and, but for articles, by the place among its like
        label = f"{tag}.{NUMBERS.sub('', names.split()[0])}" if names and not begins else tag
        held[label] += 1
        token = number(label if begins else f"{label} {held[label]}", elements[-1] & (1 << 64) - 1 if elements else 0)
        trail.append(token | (OPENS_ARTICLE if begins else OPENS))
        stack.append(Open(tag, (*elements, trail[-1]), aside, article or begins, named, Counter()))
    parts.append(page[position:])
    linked = linked and (inside_link > 0 or not parts[-1].strip())
    end()
    close(1)
    if any(around):
        plain = [b for b, named in zip(found, around) if not named]
        size = sum(len(b.text) for b in plain)
        if any(b.article for b in plain) or 2 * size >= sum(len(b.text) for b in found):
            hidden = {id(b) for b, named in zip(found, around) if named}
            trail[:] = [t for t in trail if id(t) not in hidden]
            return plain
    return found


def word_tokens(block: Block) -> list[int]:
    """Tokens of a block's words: a word counts as another one in another element."""
    around = block.elements[-1] if block.elements else 0
    return [around >> 40 << 40 | number(word) & (1 << 40) - 1 for word in block.text.split()]


def page_tokens(page: str | None) -> list[tuple[int, int, int]]:
    """(token, letters of text, letters of headlines) of each tag and word of a page, in order.
    Links and tags count no letters."""
    trail: list[int | Block] = []
    blocks(page, trail)
    found = []
    for step in trail:
        if isinstance(step, Block):
            counted = not step.links
            for token, word in zip(word_tokens(step), step.text.split()):
                found.append((token, counted * len(word), counted * step.headline * len(word)))
        else:
            found.append((step, 0, 0))
    return found


def _frequent(least_share: float):
    """Counts of the tokens that at least ``least_share`` of a host's pages in a slice of
    rows hold; token 0 counts the pages. A token's sum over all slices falls short of its
    true count by less than that share of the pages."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1, 8_000_000):
                counts: dict[str, Counter] = defaultdict(Counter)
                for host, page in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    counts[host].update({0, *(token for token, _, _ in page_tokens(page))})
                rows = [(h, t, n) for h, found in counts.items() for t, n in found.items() if n >= least_share * found[0]]
                columns = zip(*rows) if rows else ([], [], [])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(columns, (pa.string(), pa.int64(), pa.int64()))], ["host", "token", "n"]
                )

    return count


def _skeletons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page reduced to its host's frequent tokens and the letters before each of them."""
    for batch in batches:
        rows = []
        for page, frequent in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            known, tokens, texts, headlines, text, headline = set(frequent), [], [], [], 0, 0
            for token, letters, of_headline in page_tokens(page):
                if token in known:
                    tokens.append(token)
                    texts.append(text)
                    headlines.append(headline)
                    text = headline = 0
                else:
                    text += letters
                    headline += of_headline
            times = Counter(tokens)
            rows.append((tokens, texts, headlines, list(times), list(times.values())))
        columns = [pa.array([r[i] for r in rows], pa.list_(pa.int64())) for i in range(5)]
        names = ["host", "page", "tokens", "texts", "headlines", "token", "times"]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names)


def class_orders(tokens: list[int], classes: dict[int, int]) -> dict[int, int | None]:
    """For each class on a page the order of its tokens, as a number, or None where
    its tokens change their order or another class lies across its slots."""
    sizes = Counter(classes.values())
    orders: dict[int, int | None] = {}
    running: dict[int, list[int]] = {}  # classes begun and not ended, outermost first
    for token in tokens:
        kind = classes.get(token)
        if kind is None:
            continue
        if kind in running:
            while next(reversed(running)) != kind:
                orders[running.popitem()[0]] = None
        seen = running.setdefault(kind, [])
        seen.append(token)
        if len(seen) == sizes[kind]:
            order = number(" ".join(map(str, seen))) if len(set(seen)) == len(seen) else None
            orders[kind] = order if orders.get(kind, order) == order else None
            del running[kind]
    return orders | dict.fromkeys(running)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Orders of the classes on each page, and the letters inside each element; element 0 is the page."""
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            classes = {c["token"]: c["class"] for c in row["classes"]}
            for kind, order in class_orders(row["tokens"], classes).items():
                rows.append((row["host"], kind, None, order, order is None, 0, 0, 0))
            text = headline = 0
            inside: dict[int, list[int]] = {}
            begun: list[tuple[int, int, int]] = []
            for token, letters, of_headline in zip(row["tokens"], row["texts"], row["headlines"]):
                text += letters
                headline += of_headline
                if token & 3 in (OPENS, OPENS_ARTICLE):
                    begun.append((token, text, headline))
                elif token & 3 == CLOSES and any(b[0] >> 2 == token >> 2 for b in begun):
                    while begun:
                        element, text_before, headline_before = begun.pop()
                        if element >> 2 == token >> 2:
                            sums = inside.setdefault(element, [0, 0, len(begun)])
                            sums[0] += text - text_before
                            sums[1] += headline - headline_before
                            break
            inside[0] = [text, headline, 0]
            rows += [(row["host"], classes.get(e), e, None, False, *sums) for e, sums in inside.items()]
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64())
        columns = list(zip(*rows)) if rows else [[]] * len(kinds)
        names = ["host", "class", "element", "order", "broken", "text", "headline", "depth"]
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)


def host_templates(pages: DataFrame, least_share: float = 0.8) -> DataFrame:
    """(host, element, words): where each host's template keeps the article.

    ``pages`` has host and html. Tokens on at least ``least_share`` of a host's
    pages, and on two or more, are grouped by their occurrence vector, words also by the
    element around them. Classes that are in one order on every page and nest in
    each other are the template. ``element`` is the opening token of its innermost element that holds at least
    half of the text and of the headlines that are not template, one marked as article before
    others; NULL where there is none. ``words`` are the template's words. A host's list of tokens
    is at most a few times as long as its mean page, however many pages it has.
    """
    counts = stored(pages.select("host", "html").mapInArrow(_frequent(least_share / 2), "host string, token long, n long"), "html-text")
    counts = counts.groupBy("host", "token").agg(F.sum("n").alias("n"))
    sizes = stored(counts.where("token = 0 AND n > 1").select("host", F.col("n").alias("pages")), "html-text")
    frequent = (
        counts.where("token != 0")
        .join(sizes, "host")
        .where(F.col("n") >= least_share / 2 * F.col("pages"))
        .groupBy("host")
        .agg(F.collect_list("token").alias("frequent"))
    )
    skeleton = "host string, page long, " + ", ".join(f"{c} array<long>" for c in ("tokens", "texts", "headlines", "token", "times"))
    rows = pages.join(frequent, "host").select("host", F.xxhash64("html").alias("page"), "html", "frequent")
    skeletons = stored(rows.mapInArrow(_skeletons, skeleton), "html-text")

    # how often a token is on each page, as two sums over the pages' hashes that follow no order
    vectors = (
        skeletons.select("host", "page", F.explode(F.arrays_zip("token", "times")).alias("t"))
        .select("host", "t.token", *(F.shiftright(F.xxhash64("page", "t.times", F.lit(i)), 32).alias(f"v{i}") for i in (0, 1)))
        .groupBy("host", "token")
        .agg(F.count("*").alias("n"), F.sum("v0").alias("v0"), F.sum("v1").alias("v1"))
        .join(sizes, "host")
        .where(F.col("n") >= F.greatest(F.lit(2), least_share * F.col("pages")))
    )
    place = F.when(F.col("token").bitwiseAND(3) == WORD, F.shiftright("token", 40))
    classes = stored(vectors.select("host", "token", F.xxhash64("n", "v0", "v1", place).alias("class")), "html-text")
    by_host = classes.groupBy("host").agg(F.collect_list(F.struct("token", "class")).alias("classes"))
    measures = "host string, class long, element long, order long, broken boolean, text long, headline long, depth long"
    measured = stored(
        skeletons.join(by_host, "host")
        .select("host", "tokens", "texts", "headlines", "classes")
        .mapInArrow(_measure, measures)
        .groupBy("host", "class", "element")
        .agg(
            *(F.sum(c).alias(c) for c in ("text", "headline")),
            F.max("depth").alias("depth"),
            (~F.max("broken") & F.min("order").eqNullSafe(F.max("order"))).alias("valid"),
        ),
        "html-text",
    )
    valid = measured.where("element IS NULL AND valid").select("host", "class")
    total = measured.where("element = 0").select("host", F.col("text").alias("all_text"), F.col("headline").alias("all_headlines"))
    marked = F.col("element").bitwiseAND(3) == OPENS_ARTICLE
    elements = (
        measured.where("element != 0")
        .join(valid, ["host", "class"])
        .join(total, "host")
        .where("text > 0 AND 2 * text >= all_text AND 2 * headline >= all_headlines")
        .groupBy("host")
        .agg(F.max_by("element", F.struct(marked, "depth", "text", "element")).alias("element"))
    )
    words = (
        classes.where(F.col("token").bitwiseAND(3) == WORD)
        .join(valid, ["host", "class"])
        .groupBy("host")
        .agg(F.collect_list("token").alias("words"))
    )
    return elements.join(words, "host", "full")


def main_text(page: str | None, words: set[int], element: int | None = None) -> str:
    """Text of the article, one line per block.

    The article is what ``element`` holds or, on a page without it, what the page marks as
    article. Template text inside it stays. Where nothing is marked, blocks that consist mostly
    of the template's ``words`` are cut before the first and after the last other one.
    """
    found = blocks(page)
    found = [b for b in found if element in b.elements] or found
    if any(b.article for b in found):
        found = [b for b in found if b.article]
    else:
        found = [b for b in found if not b.links]
        own = [i for i, b in enumerate(found) if 2 * sum(t in words for t in word_tokens(b)) <= len(b.text.split())] if words else []
        found = found[own[0] : own[-1] + 1] if own else found
    return "\n".join(b.text for b in found)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages, elements, words = (batch.column(i).to_pylist() for i in (2, 3, 4))
        texts = [main_text(page, set(w or ()), element) for page, element, w in zip(pages, elements, words)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["id", "url", "text"])


def extract_main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """One row per page: (id, url, text), the text of the article block by block.

    Character references are decoded and white space inside a block becomes one
    space. NULL, empty and text-free pages give an empty text. Pages with a NULL
    or relative URL are treated as one host. Repeated rows are extracted each. An empty
    table gives no rows, very long pages are read whole, and other columns are ignored.
    """
    url = F.col(url_col).cast("string")
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"), url.alias("url"), F.col(html_col).cast("string").alias("html"), host.alias("host")
    )
    templates = stored(host_templates(rows), "html-text")
    return (
        rows.join(templates, "host", "left")
        .select("id", "url", "html", "element", "words")
        .mapInArrow(_extract, "id long, url string, text string")
    )


ship_by_value(__name__)
