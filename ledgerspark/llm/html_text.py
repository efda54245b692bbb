"""Main text of web pages from flat text blocks.

A page is cut into blocks of text at its block-level tags.  Each block is
described by its own and its neighbours' word count and link density and by
the kind of container it stands in; a decision tree, trained on the blocks of
a few labelled pages, tells the article's blocks from the rest.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import lru_cache

import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerspark.llm.tables import read

TREE_DEPTH = 6

# Elements whose content is never text of the page.  Names that only begin like
# one are other elements, and a self-closed svg has no content to skip.
_HIDDEN = "script|style|noscript|template|title|svg|iframe|object|canvas|textarea|select"
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<svg(?![^\s/>])(?:="[^"<]*"|='[^'<]*'|[^>])*+(?<=/)>"""
    rf"|<({_HIDDEN})(?![^\s/>])[^>]*(?:>.*?(?:</\1\s*>|\Z)|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:"[^"]*"|'[^']*'|[^'">])*+)(?:>|\Z)|<(/?)([a-z][a-z0-9:-]*)([^>]*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)""",
    re.S | re.I,
)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup td th time tt u var wbr".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_FORM = frozenset("form fieldset".split())
_FURNITURE = frozenset("nav header footer aside menu dialog button".split())
_CONTAINER = frozenset("div section ul ol dl table article main".split()) | _FURNITURE | _FORM
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# A whole class name, id or role of furniture words, with words for place or shape beside them at most:
# "has-sidebar" or "comments-open" describe a page, not the element.
_FURNITURE_WORD = (
    r"(?:ads?|advert[a-z]*|banner|breadcrumbs?|comments?|consent|cookies?|copyright|footer|header|login|menu|modal|"
    r"nav|navbar|navigation|newsletter|notice|pager|pagination|popup|promo[a-z]*|related|replies|respond|search|share|sharing|"
    r"sidebar|signup|social|sponsor[a-z]*|subscribe|toolbar|widget)"
)
_PLACE = r"(?:area|bar|bottom|box|buttons|form|icons|left|links|list|main|media|posts|primary|right|secondary|section|site|top)"
_FURNITURE_NAME = re.compile(
    rf"(?<!\S)(?:{_PLACE}[_-]+)*{_FURNITURE_WORD}(?:[_-]+(?:{_FURNITURE_WORD}|{_PLACE}|\d+))*(?!\S)", re.I
)

_COMMENT_NAME = re.compile(r"(?<!\S)(?:comment|reply)(?:[_-](?:body|content|\d+))?(?!\S)", re.I)

# What a container makes of the text in it.  A form may wrap a whole page, so an
# article in it is one; an article's own header holds its title.
PLAIN, FURNITURE, CONTENT, FORM, TITLE = range(5)

FEATURES = (
    "words", "link_density", "words_before", "link_density_before", "words_after", "link_density_after",
    "in_furniture", "in_content", "is_heading",
)

# Labelled pages, made up for training: "+" marks a block of the article, "-" any other.
LABELLED_PAGES = (
    ("-----++++-", """<body><header>Daily Harbour</header><nav><ul><li><a>Home</a><li><a>News</a><li><a>Sport</a></ul></nav>
     <div class="ad">Buy two lamps and get the third one free this week only.</div><article><h1>Ferry returns to service</h1>
     <p>The ferry that links both sides of the harbour returns on Monday after four months in the dock.</p><p>At last.</p>
     <p>Repairs took longer than planned because a spare part had to be made by hand in a small workshop.</p></article>
     <footer>Contact us, imprint and terms of use for all of our readers</footer>"""),
    ("--++++--", """<div id="menu"><a>Start</a></div><div class="cookie-notice"><p>We use cookies to make this site work well
     for you. You can change that at any time in the settings.</p></div><main><h2>Bread</h2><p>Mix flour, water and salt, then let
     the dough rest for a whole night in a cool place.</p><p>Bake.</p><ul><li>Serve with <a>butter</a></li></ul></main>
     <section class="comments"><p>I tried this on Sunday and my family liked it a lot, thank you for the recipe!</p>
     <p>Mine burnt.</p></section>"""),
    ("-++-+---", """<article><header>Travel desk</header><h1>Over the pass</h1><p>The road climbs through larch woods to a bare
     saddle from which three lakes can be seen.</p><div class="advert">Cheap tyres for every mountain road, now in a shop near you</div>
     <p>Down we go.</p><aside><p>The pass was first paved in the year of the great flood, as a plaque tells.</p></aside>
     <form><p>Your name</p><p>Write what you think about this article and press the button below.</p></form></article>"""),
    ("--+++-", """<div><a>One</a> <a>Two</a> <a>Three</a> <a>Four</a></div><p><a>Log in</a></p><div><h1>Minutes of the meeting</h1>
     <p>The board met in the old hall and spoke about the roof, the heating and the new piano for most of the evening.</p>
     <p>It was agreed that the roof comes first and that the piano can wait until next spring at the least.</p></div>
     <p><a>Next page</a></p>"""),
    ("+++++-", """<article><h1>Yes</h1><p>No.</p><p>Perhaps.</p><p>See <a>the old list</a></p><p>It ends here.</p></article>
     <footer>All rights reserved</footer>"""),
    ("-+-", """<nav>Sections of this site and everything else that you may be looking for</nav><main><p>Closed today.</p></main>
     <footer><p>The editors thank all readers who have sent letters, pictures and corrections over the past year.</p></footer>"""),
    ("-+++-", """<nav><a>Blog</a></nav><main class="has-sidebar"><article class="post category-social-media"><h1>Fewer posts</h1>
     <p>The town hall will write less often and answer more of the questions that people send to it.</p><div class="comments-open">
     <p>The new rule holds from the first day of spring for all of its offices.</p></div></article></main>
     <div class="main-sidebar"><p>Read our weekly letter with news from every part of the town and its villages.</p></div>"""),
    ("-+-++++--", """<form><nav><a>Home</a> <a>Archive</a></nav><article><header><h1>Where the river went</h1><p>By our reporter on the
     coast, with pictures by the same hand</p></header><p>Three villages woke up to an empty bed of stones this week.</p>
     <p><a>Read the first part of this story here</a></p><p><a>Map</a></p><p>The water is expected back in May.</p>
     <section id="comments"><article class="comment-body"><p>My grandfather told me that the same thing happened when he was a
     young boy in the valley.</p></article></section></article></form><aside><article class="teaser"><p>Also read how the old bridge
     was taken down stone by stone and built again.</p></article></aside>"""),
    ("++++-", """<main><p><a>A list of all letters of the year</a></p><p><a>Spring</a></p><p><a>Summer and the first weeks of autumn</a></p>
     <p><a>Winter</a></p></main><aside><a>Imprint</a></aside>"""),
    ("---", "<ul><li><a>Politics</a><li><a>Weather</a><li><a>Letters to the editor</a></ul>"),
    ("+", "<p>A page may hold a single paragraph of plain text and nothing besides, which then is the article.</p>"),
    ("++", "<p>The first of two plain paragraphs is long enough to be told from a menu entry.</p><p>So is the second one, if only just by its number of words.</p>"),
)


def _kind(name: str, named: str, around: int) -> int:
    """The kind of a container from its element, its class, id and role, and the kind around it."""
    if name == "main":
        return CONTENT
    if name == "article":
        return FURNITURE if around == FURNITURE or _COMMENT_NAME.search(named) else CONTENT
    if name == "header" and around == CONTENT:
        return TITLE
    if name in _FURNITURE or _FURNITURE_NAME.search(named):
        return FURNITURE
    return FORM if name in _FORM and around != FURNITURE else around


def blocks(page: str) -> list[tuple[str, list[float]]]:
    """Texts of the page's blocks, in order, with their features."""
    found: list[tuple[str, int, float, float, float]] = []  # text, words in links, container, heading
    text: list[str] = []
    linked: list[str] = []
    open_: list[tuple[str, int]] = [("", PLAIN)]  # containers and their kinds
    depth: Counter[str] = Counter()  # open containers by name
    link = heading = False

    def close() -> None:
        nonlocal text, linked
        words = html.unescape("".join(text)).split()
        if words:
            kind = open_[-1][1]
            if kind == TITLE:
                kind = CONTENT if heading else FURNITURE
            links = len(html.unescape("".join(linked)).split())
            found.append((" ".join(words), links, kind in (FURNITURE, FORM), kind == CONTENT, heading))
        text, linked = [], []

    def said(part: str) -> None:
        text.append(part)
        if link:
            linked.append(part)

    at = 0
    for m in _MARKUP.finditer(page):
        if m.start() > at:
            said(page[at : m.start()])
        at = m.end()
        name = (m[3] or m[6] or "").lower()
        if not name:
            continue
        ends, attributes = bool(m[2] or m[5]), m[4] or m[7] or ""
        if name == "a":
            said(" " * (not ends and not text))
            link = not ends
        if name in _INLINE:
            if name in ("br", "td", "th"):
                said(" ")
            continue
        close()
        link = False
        if name in _CONTAINER:
            if ends:
                while depth[name]:  # up to the innermost one of that name
                    last = open_.pop()[0]
                    depth[last] -= 1
                    if last == name:
                        break
            else:
                named = " ".join(x for g in _NAMED.findall(attributes) for x in g)
                open_.append((name, _kind(name, named, open_[-1][1])))
                depth[name] += 1
        elif name in ("h1", "h2", "h3", "h4", "h5", "h6"):
            heading = not ends
        elif name not in _EMPTY:
            heading = False
    said(page[at:])
    close()

    size = [len(t.split()) for t, *_ in found]
    density = [n / w for (_, n, *_), w in zip(found, size)]
    size, density = [0, *size, 0], [0.0, *density, 0.0]
    return [
        (t, [float(x) for x in (size[i], density[i], size[i - 1], density[i - 1], size[i + 1], density[i + 1], *kind)])
        for i, (t, _, *kind) in enumerate(found, 1)
    ]


@lru_cache(maxsize=1)
def trained_tree(spark: SparkSession) -> tuple:
    """The tree as nested ``(feature, threshold, low, high)`` with 0 or 1 at the leaves."""
    rows = []
    for marks, page in LABELLED_PAGES:
        own = blocks(page)
        if len(own) != len(marks):
            raise ValueError(f"{len(own)} blocks for {len(marks)} labels: {page[:60]}")
        rows += [(float(mark == "+"), features) for mark, (_, features) in zip(marks, own)]
    table = spark.createDataFrame(rows, "label double, x array<double>").coalesce(1)
    model = DecisionTreeClassifier(maxDepth=TREE_DEPTH, seed=1).fit(table.select("label", array_to_vector("x").alias("features")))
    return _nested(iter(model.toDebugString.splitlines()[1:]))


def _nested(lines) -> tuple | int:
    """One subtree of a tree's printed rules."""
    line = next(lines)
    if m := re.search(r"If \(feature (\d+) <= (\S+)\)", line):
        low = _nested(lines)
        next(lines)  # "Else" with the same condition reversed
        return int(m[1]), float(m[2]), low, _nested(lines)
    return int(float(re.search(r"Predict: (\S+)", line)[1]))


def is_main(features: list[float], tree: tuple | int) -> bool:
    while isinstance(tree, tuple):
        tree = tree[2] if features[tree[0]] <= tree[1] else tree[3]
    return bool(tree)


def main_text_column(spark: SparkSession, page: Column | str) -> Column:
    """The article's blocks, one per line; empty for null, empty and textless pages."""
    tree = trained_tree(spark)

    def run(pages: pd.Series) -> pd.Series:
        return pages.map(lambda p: "\n".join(t for t, x in blocks(p or "") if is_main(x, tree)))

    return F.pandas_udf(run, StringType())(page)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    rows = read(spark, sf_dir, "pages").select("page_id", "url", main_text_column(spark, "html").alias("text"))
    return rows.withColumn("n_chars", F.length("text").cast("bigint"))
