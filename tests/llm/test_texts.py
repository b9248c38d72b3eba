import datetime as dt
import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from rentlens.llm import bpe, html_text, packing, quality, toxicity, warc

ODD = [
    "", " ", "  a", "a ", "a  b", "a\nb", "a\n b", "Σας ΟΔΟΣ", "İstanbul", "é ́a", "it's I'M 's", "12345 67",
    "a <|endoftext|> b<|startoftext|>", "日本語 テスト　x", "a\x1cb \x85c\xa0d", "\x00 z", "ﬁ ß ẞ", "x" * 3000,
]


def test_word_bpe_matches_the_library(tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    own, library = bpe.WordBpe(path), Tokenizer.from_file(path)
    for text in ODD:
        ids, decoded = own.encode_and_decode(text)
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected == own.encode_text(text)
        assert decoded.decode() == library.decode(expected, skip_special_tokens=False) == own.decode(expected)


def test_spaced_encoder_matches_the_library(tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    own, library = packing.SpacedEncoder(path), Tokenizer.from_file(path)
    for text in ODD:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_encoding_odd_rows(docs, tokenizers):
    rows = {r.id: r for r in bpe.encode_and_decode(docs, os.path.join(tokenizers, "word_bpe_49k.json")).collect()}
    assert rows[3].decoded == rows[4].decoded == rows[5].decoded == "" and len(rows[7].ids) == 4 * 6000


@pytest.mark.parametrize("mixture", [None, {"a": 1.0, "c": 3.0}, {}])
def test_packing_keeps_every_token_once(docs, tokenizers, mixture):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    pieces = packing.pack(docs, path, 1, window=64, mixture=mixture, shard_tokens=2000, cut=32).toPandas()
    library = Tokenizer.from_file(path)
    texts = {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}
    for i in range(2, 9):
        own = pieces[pieces.id == i].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == [*library.encode(texts[i], add_special_tokens=False).ids, 1]
        assert (own.doc_tokens == len(ids)).all() and own.start.tolist() == (own.length.cumsum() - own.length).tolist()
    placed = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert (placed.length.cumsum() - pieces.length == pieces.offset).all()
    assert placed.length.sum().max() == 64
    assert packing.pack(docs.limit(0), path, 1).count() == 0


def test_round_robin_follows_the_shares():
    from collections import deque

    queues = {"a": deque((i, 0, 10) for i in range(300)), "b": deque((i, 0, 30) for i in range(300, 400))}
    served = {"a": 0, "b": 0}
    for document, _, length in packing.serve(queues, {"a": 0.25, "b": 0.75}, {"a": 0.0, "b": 0.0}, 100, 25):
        served["a" if document < 300 else "b"] += length
        if 400 < sum(served.values()) < 3000:
            assert abs(served["b"] / sum(served.values()) - 0.75) < 0.2
    assert served == {"a": 3000, "b": 3000}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_accepts_words_one_edit_away():
    terms = ["badword", "worse"]
    lexicon = toxicity.Lexicon([t + "$" for t in terms] + ["stem"])
    letters = "abdeorsw"
    words = {t[:i] + x + t[j:] for t in terms for i in range(len(t) + 1) for j in (i - 1, i, i + 1, i + 2) if j >= 0 for x in ["", *letters]}
    for word in words - {""}:
        assert lexicon.near(word) == (min(distance(word, t) for t in terms) <= 1), word
    kinds = [lexicon.kind(w) for w in ("badword,", "\"Worse".lower(), "stemming", "badwrd", "good")]
    assert kinds == [toxicity.EXACT, toxicity.EXACT, toxicity.STEM, toxicity.FUZZY, 0]


def test_toxicity_is_learned_from_labels(spark, docs):
    # made-up texts: "grumble" and "snarly" stand for insults
    rows = [(i, f"plain text number {i} about {'gardens' if i % 2 else 'rivers'}", 0) for i in range(200)]
    rows += [(i, f"you {'grumble' if i % 2 else 'snarly'} thing number {i} of snarly kind", 1) for i in range(200, 260)]
    rows += [(300, "such a snarlly person, what a snarlyy one", None), (301, "quiet rivers", None), (302, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = {r.id: r.score for r in toxicity.toxicity_scores(table, table.select("doc_id", "toxic")).collect()}
    assert min(scores[i] for i in range(200, 260)) > 0.5 > 0.3 > max(scores[i] for i in range(200))
    assert scores[302] == scores[301] < 0.3
    none = toxicity.toxicity_scores(docs, table.select("doc_id", "toxic").limit(0)).collect()
    assert len(none) == 10 and len({r.score for r in none}) == 1


def test_quality_rejects_noise_and_keeps_clean_text(spark, docs):
    # made-up sentences and made-up noise
    clean = [(i, f"the {'cat' if i % 3 else 'dog'} sat on the {'mat' if i % 2 else 'rug'} and slept {i}", "en", 1) for i in range(300)]
    noise = [(i, "#$% QZX ~~ ||| 0xF %%% @@@", "en", 0) for i in range(300, 320)]
    table = spark.createDataFrame([*clean, *noise, (400, None, "en", None), (401, "?!?!", "xx", None)], "doc_id long, text string, lang string, quality int")
    kept = {r.id: r.kept for r in quality.quality_scores(table, table).collect()}
    assert sum(kept[i] for i in range(300)) >= 299 and not any(kept[i] for i in range(300, 320)) and kept[400] and kept[401]
    assert all(r.kept for r in quality.quality_scores(docs, table.limit(0)).collect())
    assert quality.quality_scores(docs.limit(0), table).count() == 0


def test_quality_model_is_a_distribution(spark):
    def run(text):
        return sum(ord(c) << 16 * i for i, c in enumerate(reversed(text)))

    counts = spark.createDataFrame([(run(r), n) for r, n in (("abca", 5), ("abcb", 1), ("bbca", 2), ("cabc", 1), ("aaaa", 9))], "run long, n long")
    # every character after known and unknown contexts; "?" stands for all characters not seen
    contexts = ["abc", "bbc", "zbc", "zzc", "zzz", "aaa"]
    asked = spark.createDataFrame([(run(c + last),) for c in contexts for last in "abc?"], "run long")
    loss = {r.run: r.loss for r in quality.kneser_ney(asked, counts).collect()}
    for context in contexts:
        assert np.isclose(sum(np.exp(-loss[run(context + last)]) for last in "abc?"), 1, atol=1e-5)


def test_quality_model_equals_a_plain_computation(spark):
    """Interpolated modified Kneser-Ney, worked out run by run over a made-up text."""
    rng = random.Random(5)
    text = "".join(rng.choices("abcdefghijklmnopqrst", weights=[1 / (i + 1) ** 1.5 for i in range(20)], k=4000))
    levels = [Counter(text[i : i + 4] for i in range(len(text) - 3))]
    for _ in range(3):
        levels.append(Counter(run[1:] for run in levels[-1]))

    def discount(level, n):
        kinds = Counter(level.values())
        if not (kinds[1] and kinds[2]):
            y = 0.5
        else:
            y = kinds[1] / (kinds[1] + 2 * kinds[2])
        k = min(n, 3)
        value = k - (k + 1) * y * kinds[k + 1] / kinds[k] if kinds[k] and kinds[k + 1] else k / 2
        return min(max(value, 0.1), k - 0.05)

    def probability(run):
        if not run:
            return 1 / (len(levels[3]) + 1)
        level = levels[4 - len(run)]
        after = {r: n for r, n in level.items() if r[:-1] == run[:-1]}
        if not after:
            return probability(run[1:])
        own = after[run] - discount(level, after[run]) if run in after else 0
        held = sum(discount(level, n) for n in after.values())
        return (own + held * probability(run[1:])) / sum(after.values())

    def number(run):
        return sum(ord(c) << 16 * i for i, c in enumerate(reversed(run)))

    asked = sorted(set(rng.sample(sorted(levels[0]), 30)) | {"".join(rng.choices("abcdeqrstz", k=4)) for _ in range(30)})
    counts = spark.createDataFrame([(number(r), n) for r, n in levels[0].items()], "run long, n long")
    loss = {r.run: r.loss for r in quality.kneser_ney(spark.createDataFrame([(number(r),) for r in asked], "run long"), counts).collect()}
    for run in asked:
        assert np.isclose(loss[number(run)], -np.log(probability(run)), atol=1e-4), run


def test_quality_losses_do_not_depend_on_blocks(spark):
    # repeated rows, a NULL, characters of one to four bytes, a NUL and a text beyond one block
    texts = ["", None, "a", "na\u00efve \u6f22\u5b57 \U0001f600 end", "a\0b", "some words " * 900, "a"]
    table = spark.createDataFrame([(i % 6, "en", t) for i, t in enumerate(texts * 4)], "id long, lang string, text string").coalesce(2)
    trusted = spark.createDataFrame([(0,), (3,), (5,)], "id long")
    one, many = (
        sorted((r.id, round(r.loss, 5)) for r in quality.document_losses(table, trusted, size).collect()) for size in (10**7, 50)
    )
    assert one == many and len(one) == 28


def test_archives_round_trip(spark):
    pages = [(3, "http://a/1", "<p>same</p>"), (1, "http://a/2", "<p>same</p>"), (5, None, None), (4, "http://b\r\nX: y", "")]
    pages += [(i, "http://a/x", f"<p>{i}</p>" * 20000) for i in range(10, 16)] + [(None, "http://c", "<p>same</p>")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    index = warc.write_archives(table)
    found = {r.id: r for r in warc.read_archives(index).collect()}
    assert len(found) == len(pages) and index.agg({"frame": "max"}).first()[0] > 0
    assert (found[3].record_type, found[3].refers_to, found[3].payload) == ("revisit", 1, None)
    assert found[5].refers_to == 4 and found[3].payload_digest == found[1].payload_digest
    for i, _, html in pages:
        assert found[i].payload_bytes == len(html or "")
        assert found[i].record_type == "revisit" or bytes(found[i].payload).decode() == (html or "")
    unique = warc.read_archives(warc.write_archives(table, least_revisit_bytes=100))
    assert unique.where("record_type = 'revisit'").count() == 0
    assert warc.read_archives(warc.write_archives(table.limit(0))).count() == 0


PAGE = """<html><head><title>t</title><style>p{{}}</style></head><body><header>Site</header><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We use cookies</div>{open}<h1>Title&nbsp; {n}</h1><p>First  <b>bold</b>&amp; text<br>more {n}<p>Second &lt;b&gt;</p>
<div class="ad">Buy</div><form>Mail <input></form><section class="comments"><p>Great post</p></section><p>Read our terms</p>{close}
<aside>Side</aside><footer>&copy; x</footer><script>var t="</p>";</script></body></html>"""


def test_main_text_without_boilerplate(spark):
    rows = [(i, f"https://one.example/{i}", PAGE.format(n=i, open="<article>", close="</article>")) for i in range(12)]
    rows += [(50, "https://two.example/", PAGE.format(n=50, open="<div id=content>", close="</div>"))]
    rows += [(60, None, None), (61, "x", ""), (62, "x", "plain < text"), (63, "x", "<p>open <nav>gone")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.id: r.text for r in html_text.extract_main_text(table).collect()}
    body = "Title {0}\nFirst bold& text more {0}"
    assert found[3] == body.format(3) + "\nSecond <b>\nRead our terms"  # all that the article holds, shared or not
    assert found[50] == body.format(50) + "\nSecond <b>\nRead our terms"
    assert (found[60], found[61], found[62], found[63]) == ("", "", "plain < text", "open")
    assert html_text.extract_main_text(table.limit(0)).count() == 0


def test_layout_names_do_not_hide_the_article():
    def text(page):
        return html_text.main_text(page, set())

    story = "<p>A story of some length</p>"
    for page in (
        f'<body class="right-sidebar"><article>{story}</article></body>',
        f'<body class="sidebar"><div class="content with-sidebar">{story}</div></body>',
        f'<article class="post has-comments">{story}<div class="comment-list"><article>Nice</article></div></article>',
        f'<div class="right-sidebar"><p>Tag</p><main class="search">{story}</main><div class="sidebar">Side</div></div>',
        f'{story}<div id="comments"><article class="comment-body">A comment that is longer than the story</article></div>',
        f'<div class="sidebar"><article>Teaser</article></div><article>{story}</article><div class="cookie-notice">We</div>',
    ):
        assert text(page) == "A story of some length", page


def test_no_article_text_is_lost_after_drawings_and_custom_elements():
    for inside in (
        '<svg class="i"/>', "<svg-icon></svg-icon>", "<button-group>", "<svg><path d='M0'/></svg>", "<button>Buy</button>",
        '<svg viewBox="0 > 1" />', "<object>", "<select>", "<script>var a = '<p>';</script>",
    ):
        assert html_text.main_text(f"<article><p>One</p>{inside}<p>Two</p></article>", set()) == "One\nTwo", inside
    assert html_text.main_text("<article><p>If <math><mi>x</mi><mo>=</mo><mn>1</mn></math> then</article>", set()) == "If x=1 then"


def test_parts_of_the_article_that_are_none_of_it():
    for name in (
        "article-comments", "user-comments", "commentlist", "ad-slot", "ad-unit", "google-ad", "sidebar-2", "cookie-law-info", "relatedPosts",
    ):
        page = f'<article class="article-body"><p>Story</p><div class="{name}"><p>Other</p></div></article>'
        assert html_text.main_text(page, set()) == "Story", name


def test_archive_dates_are_utc_and_shared_folders_known(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        index = warc.write_archives(spark.createDataFrame([(1, "http://a", "x")], "page_id long, url string, html string"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    row = index.first()
    fields, _, _ = warc.parse_record(warc.BundleReader(row.bundle).record(row.frame, row.offset, row.length))
    written = dt.datetime.fromisoformat(fields["WARC-Date"])
    assert abs(dt.datetime.now(dt.timezone.utc) - written) < dt.timedelta(minutes=10)
    assert warc.store_uri("s3a://bucket/a") == "s3://bucket/a" and warc.store_uri("/tmp/s3a://x") == "/tmp/s3a://x"


def test_shared_headings_inside_the_article_stay(spark):
    recipe = "<p>Welcome to our kitchen</p>{}<h1>Soup {}</h1><h2>Ingredients</h2><p>{} onions</p>{}<p>All rights reserved</p>"
    rows = [(i, f"https://one.example/{i}", recipe.format("<article>", i, i, "</article>")) for i in range(12)]
    rows += [(i, f"https://two.example/{i}", recipe.format("<div>", i, i, "</div>")) for i in range(20, 32)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    for row in html_text.extract_main_text(table).collect():
        assert row.text == f"Soup {row.id}\nIngredients\n{row.id} onions"


def test_article_found_by_template_alone(spark):
    """Made-up sites whose elements have no telling name, and whose menus and footers differ from page to page."""
    rng = random.Random(3)

    def words(n):
        return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))

    rows, expected = [], {}
    for i in range(40):
        title, paragraphs = words(5), [words(rng.randint(1, 60)) for _ in range(rng.randint(1, 6))]
        expected[i] = "\n".join([title, "Our view", *paragraphs])
        notice = f"<p>{words(2)}" if i % 3 else ""
        story = f"<div><h1>{title}</h1><h2>Our view</h2><div>{''.join(f'<p>{p}</p>' for p in paragraphs)}</div></div>"
        page = f"<body><div>{words(4)}{notice}</div>{story}<div><p>Printed by {words(1)} in our house, all rights reserved</p></div></body>"
        rows.append((i, f"https://h{i % 2}.example/{i}", page))
    table = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5)
    assert {r.id: r.text for r in html_text.extract_main_text(table).collect()} == expected


def test_template_text_with_a_changing_word_is_cut_at_the_ends(spark):
    """A made-up site without any element around its articles."""
    page = "<p>Hello guest{0}, read our daily news</p><h1>Title {0}</h1><p>Body{0} text{0} of{0} it</p><p>Seen by reader{0} and many other people</p>"
    rows = [(i, f"https://one.example/{i}", page.format(i)) for i in range(10)]
    found = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.text for r in found.collect()} == {f"Title {i}\nBody{i} text{i} of{i} it" for i in range(10)}


def test_classes_keep_their_order_and_nest():
    outer, inner, across = {1: 10, 2: 10, 3: 10}, {4: 20, 5: 20}, {6: 30, 7: 30}
    orders = html_text.class_orders([1, 4, 5, 4, 5, 2, 3], outer | inner)
    assert None not in orders.values() and set(orders) == {10, 20}
    assert orders[10] != html_text.class_orders([2, 1, 3], outer)[10]
    assert html_text.class_orders([4, 5, 5, 4], inner)[20] is None  # changes its order on the page
    assert html_text.class_orders([1, 6, 2, 7, 3], outer | across)[30] is None  # lies across two slots
    assert html_text.class_orders([1, 2], outer)[10] is None  # incomplete


def test_toxic_words_of_any_length_are_learned(spark):
    """Made-up words stand for insults: 2,500 different ones, a very short and a very long one."""
    insults = ["zq", "zyx" * 15, *(f"k{i:04d}v" for i in range(2500))]
    rows = [(" ".join(["plain", "words", *insults]), 1)] * 20 + [("plain words of a calm text", 0)] * 60
    terms = toxicity.learn_terms(spark.createDataFrame(rows, "text string, label long"))
    lexicon = toxicity.Lexicon(terms)
    assert all(lexicon.kind(word) for word in insults)
    assert not any(lexicon.kind(word) for word in "plain words of a calm text".split())
    assert toxicity.toxicity_scores(
        spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    ).count() == 0
