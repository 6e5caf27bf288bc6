"""The main text of web pages: flat text blocks, classified by a decision tree over a block and its neighbours.

A page is cut into blocks at every block-level tag. A block is described by its number of words and its link density
(share of words inside links), and by those of the blocks before and after it and of all blocks beside it in the same element.
Tags and names of the elements around it are further evidence: whether it stands in the page's main element, in an element
for menus, forms and the like, or in one whose name sounds like adverts or reader comments. The tree is grown from a table of
made-up pages, in which none of these measures tells content from furniture by itself.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from ledgerlens.llm.udfs import struct_of_text

# Comments, declarations, elements whose content is never page text, then any tag. Unclosed ones reach to the end.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<hidden>script|style|noscript|template|title|textarea|select|svg|iframe|object)\b[^>]*+>.*?"
    r"(?:</(?P=hidden)\s*+>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[/!?a-z][^>]*+(?:>|\Z)", re.I | re.S)
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                    "small span strike strong sub sup time tt u var wbr".split())
_CONTAINERS = frozenset("article aside body button dialog div fieldset footer form header main menu nav ol section "
                        "table ul".split())
_FURNITURE_TAGS = frozenset("aside button dialog fieldset footer form menu nav".split())
_FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog discussion disqus feedback footer gdpr masthead menu modal nav "
    "navbar navigation newsletter notice notices popup promo promoted reactions related replies responses reviews search "
    "share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
_STATES = frozenset("has is no with without".split())  # has-sidebar tells of a sidebar elsewhere
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_CONCEALED = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none", re.I)


@dataclass(slots=True)
class Element:
    """A container, from `start` to `end` in the page; `named` tells how much its name sounds like furniture (0 to 1)."""

    tag: str
    parent: Element | None
    in_main: bool
    furniture: bool
    named: float
    start: int
    end: int
    headed: bool = False  # holds the first headline of the page


@dataclass
class Block:
    """A run of text between block-level tags."""

    within: Element
    furniture: bool = False
    named: float = 0.0
    parts: list[tuple[str, bool]] = field(default_factory=list)

    def finish(self) -> tuple[str, float, float]:
        """The text with single spaces, its number of words and its link density."""
        text = " ".join("".join(part for part, _ in self.parts).split())
        words = text.count(" ") + 1 if text else 0
        linked = sum(len(part.split()) for part, in_link in self.parts if in_link)
        return text, float(words), min(1.0, linked / words) if words else 0.0


def _is_furniture(tag: str, attributes: str, in_main: bool) -> bool:
    """A headline's header inside the main element is content; the page's own header is not."""
    return bool(tag in _FURNITURE_TAGS or tag == "header" and not in_main or attributes and _CONCEALED.search(attributes))


def _named(tag: str, attributes: str) -> float:
    """The largest share of furniture words in a name of the element.

    Ids of headings and sections are mostly made from the words of a heading, so they count a quarter, and those of headings
    only as a whole. Names of the body describe the page.
    """
    most = 0.0
    for match in _NAMED.finditer(attributes) if attributes and tag != "body" else ():
        from_heading = match[1].lower() == "id" and (tag == "section" or tag in _HEADINGS)
        for name in "".join(filter(None, match.groups()[1:])).lower().split():
            words = [name] if from_heading and tag in _HEADINGS else [word for word in re.split(r"[^a-z]+", name) if word]
            if words and words[0] not in _STATES:
                share = sum(word in _FURNITURE_NAMES for word in words) / len(words)
                most = max(most, share / 4 if from_heading else share)
    return most


def _holders(elements: list[Element], words: list[tuple[Element, float]]) -> list[Element]:
    """The elements that hold the content: the longest main element, and the article that is most of it or of the page.

    Where a page has neither, they are those around most of its words and its first headline, if it has one: a form or a
    widget may wrap a whole page, while reader comments follow a headline.
    """
    def longest(found: list[Element]) -> Element | None:
        return max(found, key=lambda one: one.end - one.start, default=None)

    main = longest([one for one in elements if one.tag == "main"])
    article = longest([one for one in elements if one.tag == "article" and (not main or main.start < one.start < main.end)])
    if main and article and 2 * (article.end - article.start) < main.end - main.start:
        article = None
    if main or article:
        return [one for one in (main, article) if one]
    inside = defaultdict(float)
    for within, count in words:
        while within:
            inside[id(within)] += count
            within = within.parent
    headline = elements[0].headed
    return [one for one in elements if 2 * inside[id(one)] > inside[id(elements[0])] and one.headed == headline]


def _settle(elements: list[Element], words: list[tuple[Element, float]]) -> None:
    """Passes tags and names on to the elements inside, except those of elements that are or contain the content's."""
    for holder in _holders(elements, words):
        while holder:
            holder.furniture, holder.named, holder = False, 0.0, holder.parent
    for one in elements:
        if one.parent:
            one.named, one.furniture = max(one.named, one.parent.named), one.furniture or one.parent.furniture


def blocks(html: str | None) -> list[tuple[str, tuple[float, ...]]]:
    """The page's non-empty blocks in order: text and measures."""
    html, at, in_link = html or "", 0, False
    page = Element("", None, False, False, 0.0, 0, len(html))
    elements, opened, n_open = [page], [page], Counter()
    found = [Block(page)]
    for match in _MARKUP.finditer(html):
        if match.start() > at:
            found[-1].parts.append((unescape(html[at:match.start()]), in_link))
        at = match.end()
        tag, ending, attributes = (match["tag"] or "").lower(), match["end"], match["attributes"] or ""
        if not tag:
            continue
        if tag in _INLINE:
            in_link = not ending if tag == "a" else in_link
            if tag == "br":
                found[-1].parts.append((" ", in_link))
            continue
        if tag in _CONTAINERS:
            around = opened[-1]
            if not ending:
                opened.append(Element(tag, around, around.in_main or tag in ("article", "main"),
                                      _is_furniture(tag, attributes, around.in_main), _named(tag, attributes), at, len(html)))
                elements.append(opened[-1])
                n_open[tag] += 1
            elif n_open[tag]:
                closed = None
                while closed != tag:
                    opened[-1].end = at
                    closed = opened.pop().tag
                    n_open[closed] -= 1
            in_link = False
        elif tag == "h1" and not ending and not page.headed:
            for one in opened:
                one.headed = True
        starts = tag not in _CONTAINERS and not ending
        found.append(Block(opened[-1], starts and _is_furniture(tag, attributes, True), _named(tag, attributes) if starts else 0.0))
    found[-1].parts.append((unescape(html[at:]), in_link))
    texts = [(block, *block.finish()) for block in found if block.parts]
    texts = [row for row in texts if row[1]]
    _settle(elements, [(block.within, words) for block, _, words, _ in texts])
    beside, linked = defaultdict(float), defaultdict(float)
    for block, _, words, links in texts:
        beside[id(block.within)] += words
        linked[id(block.within)] += words * links
    sizes = [(0.0, 0.0), *((words, links) for _, _, words, links in texts), (0.0, 0.0)]
    return [(text, (*sizes[number + 1], *sizes[number], *sizes[number + 2], beside[id(block.within)],
                    linked[id(block.within)] / beside[id(block.within)], float(block.within.in_main),
                    float(block.furniture or block.within.furniture), max(block.named, block.within.named)))
            for number, (block, text, _, _) in enumerate(texts)]


# Made-up pages for training; blocks that belong to the main text begin with a plus sign.
LABELLED_PAGES = [
    """<body><nav><a href=/>Home</a><ul><li><a href=/a>News</a><li><a href=/b>Sport</a></ul></nav><div class="ad">Buy our
    new shoes today and save ten percent on all orders.</div><article><h1>+Rain returns</h1><p>+It rained.<p>+The river
    rose by two metres over night, and the old bridge had to be closed to all traffic until noon.<p>+No one was
    hurt.</article><footer>Copyright 2020 Example Press. All rights reserved.</footer>""",
    """<body><header><h2>The Daily Example</h2><p>Your paper for the valley since 1890</p></header><main><h1>+Bread</h1>
    <p>+Mix flour, water and salt.</p><ul><li>+500 g flour</li><li>+Salt</li></ul><p>+See <a href=/x>the long guide</a>
    </p><p>+<a href=/s>Sourdough</a></p></main><aside><h3>Most read</h3><p>How to bake a cake without an oven in less than
    one hour, explained in ten easy steps.</p></aside>""",
    """<body><div id=menu><a href=/>Start</a> <a href=/map>Map</a></div><div><h1>+A walk in the hills</h1><p>+We left early
    and walked along the ridge until the sun came out and the fog was gone.</p><p>+Then we ate.</p></div><div
    class="comments"><p>What a lovely walk, I did the same one with my dog last year and liked it a lot!</p><p>Nice.</p>
    </div><div><a href=/1>One</a> <a href=/2>Two</a> <a href=/3>Three</a></div>""",
    """<body><div class="cookie notice"><p>We use cookies to improve this site. Read our policy.</p><button>OK</button></div>
    <p>+Short.</p><p>+The committee met on Monday to talk about the budget, which has grown every year.</p><p>+It will
    meet again.</p><form><p>Your name</p><p>Write to us and we will answer within two working days.</p></form>
    <ul><li><a href=/p>Privacy</a><li><a href=/i>Imprint</a></ul>""",
    """<body><article><header><h1>+Market day</h1></header><p>+Stalls open at eight.</p><p>+<a href=/m>A map of all the
    stalls</a></p><div class=share><a href=/f>Share this</a></div><p>+Bring a bag.</p><section class="related"><h3>More on
    this</h3><p>Why small markets are growing again in many towns of the north.</p></section></article>
    <p><a href=/n>Next page</a></p><p><a href=/v>Previous page of the archive</a></p>""",
    """<body class="has-sidebar"><div class="sidebar layout"><article class="social post"><h1>+Old letters</h1><p>+We looked
    for letters in nine archives and found most of them in boxes that no one had opened for years.</p><h2
    id="search-methods">+Search methods</h2><p>+By hand.</p><h2 id=notice>+Notice</h2><p>+Handle with care.</p><section
    id="related-work"><h2>+Related work</h2><p>+Others have read the letters of two towns, but never compared them with the
    diaries of the same families.</p><p>+None did.</p></section><section id=search><p>+Start with the oldest box and write
    down each name that you can read.</p><p>+Go on.</p></section><div class="social-history"><p>+Most writers were farm hands,
    who paid a teacher or a priest to write for them, and who had the answers read out to the whole family in the
    evening.</p><p>+Few could sign.</p><p>+Most paid.</p><p>+Some paid with eggs.</p></div><div class="share-bar"><a href=/f>Post</a> <a
    href=/m>Mail</a></div></article></div><div class="comment-list"><p>Well done!</p>
    <p>My aunt has a box of such letters too, and I would love to read them one day!</p></div>""",
    """<body class="has-sidebar"><p>+Boats left at dawn.</p><p>+All came back.</p><p>+The catch was small, since the water is
    still too cold for most fish at this time of the year.</p><p>+Prices rose.</p><p>+A crate of herring now costs twice as
    much as it did in spring, and buyers from the city have begun to drive to other harbours.</p><p>+Some wait for the
    evening boats instead, which sell what is left for less.</p><p>+No one knows how long it will last.</p>""",
    """<p>+One line.""",
    """<p>+A page may hold a single paragraph, and then there is nothing before or after it to compare it with.""",
]


# Parts of further made-up pages. In these, a menu may lack any name, a widget may hold the article and links may be content.
_WRAPPERS = ['<article>{}</article>', '<main>{}</main>', '<div>{}</div>', '<form id="pageForm">{}</form>', '{}',
             '<div class="widget content">{}</div>', '<section class="post sidebar-layout">{}</section>',
             '<main><article>{}</article></main>', '<div id="wrap"><div class="story">{}</div></div>']
_MENUS = ['<nav>{}</nav>', '<div>{}</div>', '<ul>{}</ul>', '<div class="menu"><ul>{}</ul></div>', '<table>{}</table>']
_REMARKS = ['<div class="ad">{}</div>', '<div class="cookie-notice">{}</div>', '<aside>{}</aside>', '<footer>{}</footer>',
            '<div id="gdpr">{}</div>', '<div class="newsletter">{}</div>', '<form class="contact">{}</form>', '<header>{}</header>']
_READERS = ['<div class="comments">{}</div>', '<section id="discussion">{}</section>', '<div class="responses">{}</div>',
            '<div class="user-reviews">{}</div>', '<ol class="comment-list">{}</ol>', '<aside>{}</aside>']


def _made_up_page(draw: random.Random) -> str:
    """An article of a few blocks with menus, remarks and readers' comments around it."""
    def words(least: int, most: int) -> str:
        return " ".join(draw.choices(("so", "river", "old", "market", "the", "and", "we", "found"), k=draw.randint(least, most)))

    def link(mark: str, most: int) -> str:
        return f"{mark}<a href=/x>{words(1, most)}</a>"

    def menu() -> str:
        kind = draw.choice(_MENUS)
        item = {"<ul>": "<li>{}</li>", "<tab": "<tr><td>{}</td></tr>"}.get(kind[:4], draw.choice(("{} ", "<p>{}</p>", "<li>{}</li>")))
        return kind.format("".join(item.format(link("", 3)) for _ in range(draw.randint(2, 7))))

    story = [f"<h1>+{words(2, 8)}</h1>"] * (draw.random() < 0.8)
    for _ in range(draw.randint(2, 9)):
        story.append(draw.choices((f"<p>+{words(12, 90)}</p>", f"<p>+{words(1, 9)}</p>", f"<h2>+{words(1, 5)}</h2>",
                                   f"<p>{link('+', 6)}</p>", f"<ul><li>+{words(1, 9)}</li><li>+{words(2, 9)}</li></ul>"),
                                  (6, 2, 1, 1, 1))[0])
    if draw.random() < 0.3:
        story += [f"<p>+{words(20, 60)}</p>", f"<p>{link('+', 7)}</p>"]
    before = [menu()] * (draw.random() < 0.7) + [draw.choice(_REMARKS).format(f"<p>{words(2, 25)}</p>")] * (draw.random() < 0.6)
    after = [draw.choice(_READERS).format("".join(f"<p>{words(1, 40)}</p>" for _ in range(draw.randint(1, 5))))] * (draw.random() < 0.5)
    after += [menu()] * (draw.random() < 0.5) + [draw.choice(_REMARKS).format(f"<p>{words(2, 25)}</p>")] * (draw.random() < 0.6)
    wrapper = draw.choice(_WRAPPERS)
    if "widget" in wrapper or "Form" in wrapper:  # these wrap the page's content, which is most of it
        story.append(f"<p>+{words(150, 200)}</p>")
    return f"<body>{''.join(before)}{wrapper.format(''.join(story))}{''.join(after)}"


def grow(rows: np.ndarray, labels: np.ndarray, depth: int = 8) -> tuple | bool:
    """A decision tree by Gini impurity: a label, or (measure, threshold, tree up to it, tree above it)."""
    best = None
    for measure in range(rows.shape[1]) if depth and 0 < labels.mean() < 1 else ():
        order = np.argsort(rows[:, measure], kind="stable")
        values, good = rows[order, measure], np.cumsum(labels[order])
        cuts = np.flatnonzero(values[1:] > values[:-1])
        if len(cuts):
            low, high = cuts + 1, len(rows) - cuts - 1
            good_low, good_high = good[cuts], good[-1] - good[cuts]
            impurity = good_low * (1 - good_low / low) + good_high * (1 - good_high / high)
            at = int(impurity.argmin())
            if best is None or impurity[at] < best[0] - 1e-9:
                best = float(impurity[at]), measure, float(values[cuts[at]] + values[cuts[at] + 1]) / 2
    if best is None:
        return bool(labels.mean() >= 0.5)
    _, measure, threshold = best
    low = rows[:, measure] <= threshold
    return measure, threshold, grow(rows[low], labels[low], depth - 1), grow(rows[~low], labels[~low], depth - 1)


@lru_cache(1)
def trained_tree(more_pages: int = 600) -> tuple | bool:
    """The tree for the labelled pages and as many more as asked for."""
    draw = random.Random(1)
    pages = LABELLED_PAGES + [_made_up_page(draw) for _ in range(more_pages)]
    table = [(measures, text.startswith("+")) for page in pages for text, measures in blocks(page)]
    return grow(np.array([measures for measures, _ in table]), np.array([label for _, label in table]))


def is_content(tree: tuple | bool, measures: tuple[float, ...]) -> bool:
    """Follows the tree for one block."""
    while not isinstance(tree, bool):
        measure, threshold, low, high = tree
        tree = low if measures[measure] <= threshold else high
    return tree


def _extractor(tree: tuple | bool) -> Callable[[str | None], tuple[str, int, int]]:
    def extract(html: str | None) -> tuple[str, int, int]:
        found = blocks(html)
        kept = [text for text, measures in found if is_content(tree, measures)]
        return "\n".join(kept), len(kept), len(found)

    return extract


def main_text() -> Callable[..., Column]:
    """A column function: html to a struct of `text` (blocks joined by line feeds), `n_kept` and `n_blocks`.

    Null and empty pages have an empty text.
    """
    tree = trained_tree()  # grown once, not by every task
    return struct_of_text(lambda: _extractor(tree), text=pa.string(), n_kept=pa.int64(), n_blocks=pa.int64())

