"""The main text of web pages: boosted trees judge DOM nodes, a consistent choice is decoded."""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grimoire.llm.boosting import BoostedTrees
from grimoire.llm.names import packed

#: Pages whose texts fill the training layouts, and how many of those are made.
SAMPLE_PAGES, LAYOUTS = 200, 1_500

_ATTRIBUTES = r"""((?:[^'">]++|"[^"]*+"|'[^']*+')*+)"""
_TAG = re.compile(rf"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*){_ATTRIBUTES}>|<[/!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)([^>]*)>", re.S)
_NAMES = re.compile(r"""(?:class|id|role|itemprop|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_TOKEN = re.compile(r"[a-z]+")
#: Elements whose content is never text of the page.
SILENT = {"script", "style", "noscript", "template", "title", "textarea", "svg", "iframe", "object", "math", "head", "select", "button", "canvas"}
#: Of these, the ones in which a tag is not a tag.
RAW = {"script", "style", "title", "textarea", "iframe", "noscript"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
#: What a head can hold; anything else ends a head that was left open.
HEAD_ITEMS = {"base", "basefont", "bgsound", "link", "meta", "noframes", "template"}
#: Drawings and formulas, the elements that end them when they were left open, and the parts of them that can hold such elements.
DRAWINGS = {"svg", "math"}
ENDS_DRAWINGS = set("b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 hr i img li listing menu meta nobr ol p pre ruby s "
                    "small span strong strike sub sup table tt u ul var".split())
DRAWING_TEXTS = {"foreignobject", "desc", "annotation-xml", "mi", "mo", "mn", "ms", "mtext"}
LIST_ITEMS = {"li", "dt", "dd", "tr", "td", "th", "option"}

#: What attribute tokens say about a node.
TOKENS = {
    "navigation": "nav navigation navbar menu breadcrumb breadcrumbs crumbs pagination pager toc toolbar tabs skip links".split(),
    "frame": "header masthead footer foot bottom top topbar copyright legal colophon credits branding logo site".split(),
    "side": "aside sidebar side rail widget related recommended popular trending more complementary teaser".split(),
    "notice": "ad ads adv advert adverts advertisement sponsor sponsored promo promotion banner cookie cookies consent gdpr notice alert popup modal "
              "overlay warning message newsletter subscribe subscription signup paywall share sharing social".split(),
    "form": "form search login signin register contact poll survey input".split(),
    "comments": "comment comments commentlist reply replies respond discussion disqus responses feedback reviews thread".split(),
    "content": "article content post entry story main body text page prose blog news document".split(),
}
TAGS = {"nav": 1, "header": 2, "footer": 2, "aside": 3, "form": 4, "fieldset": 4, "dialog": 4, "article": 5, "main": 6, "section": 7, "div": 8,
        "ul": 9, "ol": 9, "dl": 9, "menu": 1, "table": 10, "p": 11, "blockquote": 11, "pre": 11, "body": 12, "html": 12, "td": 13, "th": 13, "tr": 14, "tbody": 14}
#: Tags that say what everything inside them is.
FRAMES = {1, 2, 3, 4, 5, 6}
_GROUP = {token: at for at, tokens in enumerate(TOKENS.values()) for token in tokens}


class Page:
    """A page's tree of nodes and its pieces of text in order.

    ``nodes`` hold parent, tag, counts of attribute tokens, characters, characters
    in links, ends of sentences and links; inline elements without attributes
    belong to the node around them. ``pieces`` are (node, text); node -1 marks the
    border of a block.

    ``open`` are the elements not closed yet, and ``blocks`` the places of those
    that are not inline, each with the inline ones open inside it. With a count of
    all open names, every tag finds what it closes without a look at the others, so
    reading takes time in proportion to the page, however deep it is nested.
    """

    def __init__(self, source: str):
        self.nodes: list[list] = [[-1, "html", (0,) * len(TOKENS), 0, 0, 0, 0]]
        self.pieces: list[tuple[int, str]] = []
        self.open: list[tuple[str, int]] = [("html", 0)]
        self.blocks: list[tuple[int, dict[str, int]]] = [(0, {})]
        self.names = {"html": 1}
        self.drawings: list[str] = []
        self.links = self.silent = 0
        at, last = 0, source.rfind(">") + 1
        while found := _TAG.search(source, at, last):
            self._text(source[at : found.start()])
            at = found.end()
            close, name, attributes = found[1] or found[4], found[2] or found[5], found[3] or found[6] or ""
            if not name:
                if found[0].startswith("<!--") and not found[0].endswith("-->"):
                    at = len(source)
                continue
            name = name.lower()
            if close or name == "select" and self.names.get(name):  # a second select only ends the first
                self._close(name)
            elif name in RAW:
                end = re.compile(rf"</{name}\b[^>]*>", re.I).search(source, at)
                at = end.end() if end else len(source)
            else:
                self._open(name, attributes)
        self._text(source[at:].partition("<!--")[0])

    def _text(self, text: str) -> None:
        if self.open[-1][0] == "head" and text.strip(" \t\n\f\r"):
            self._close("head")
        if not text or self.silent:
            return
        text = html.unescape(text)
        node = self.nodes[self.open[-1][1]]
        size = len(text) - text.count(" ")
        node[3] += size
        node[4] += size if self.links else 0
        node[5] += text.count(".") + text.count("?") + text.count("!")
        self.pieces.append((self.open[-1][1], text))

    def _end_silent(self, name: str) -> None:
        """Close silent elements that were left open and cannot hold the element ``name``."""
        if self.open[-1][0] == "head" and name not in HEAD_ITEMS:
            self._close("head")
        if name == "button":
            self._close(name)
        if name in ENDS_DRAWINGS:
            while self.drawings and self.drawings[-1] in DRAWINGS:
                self._close(self.drawings[-1])

    def _open(self, name: str, attributes: str) -> None:
        if self.silent:
            self._end_silent(name)
        inline = name in INLINE
        if not inline:
            self.pieces.append((-1, " "))
            around = self.open[self.blocks[-1][0]][0]
            if around == (name if name in LIST_ITEMS else "p") and name != "br":
                self._close(around)
        if name in VOID or name in DRAWINGS and attributes.endswith("/"):
            return
        self.links += name == "a"
        self.silent += name in SILENT
        self.names[name] = self.names.get(name, 0) + 1
        if inline:
            inside = self.blocks[-1][1]
            inside[name] = inside.get(name, 0) + 1
        else:
            self.blocks.append((len(self.open), {}))
        if name in DRAWINGS or name in DRAWING_TEXTS:
            self.drawings.append(name)
        if not inline or attributes.strip() and name != "a":
            counts = [0] * len(TOKENS)
            for value in _NAMES.findall(attributes):
                for token in _TOKEN.findall(value.lower()):
                    if token in _GROUP:
                        counts[_GROUP[token]] += 1
            self.nodes.append([self.open[-1][1], name, tuple(counts), 0, 0, 0, 0])
            self.open.append((name, len(self.nodes) - 1))
        else:
            self.nodes[self.open[-1][1]][6] += name == "a"
            self.open.append((name, self.open[-1][1]))

    def _close(self, name: str) -> None:
        """Close the innermost such element and all inside it; an inline one only within the block around it."""
        inline = name in INLINE
        if not inline:
            self.pieces.append((-1, " "))
        if not (self.blocks[-1][1] if inline else self.names).get(name) or name == "html":
            return
        ended = ""
        while ended != name:
            ended, _ = self.open.pop()
            self.names[ended] -= 1
            self.links -= ended == "a"
            self.silent -= ended in SILENT
            if ended in INLINE:
                self.blocks[-1][1][ended] -= 1
            else:
                self.blocks.pop()
            if self.drawings and ended == self.drawings[-1]:
                self.drawings.pop()

    def features(self) -> np.ndarray:
        """Per node: tag, attribute tokens, the same of what is around it, depth, subtree densities, and its place among its siblings."""
        n = len(self.nodes)
        parent = np.array([node[0] for node in self.nodes])
        sums = np.array([node[3:7] + [1] for node in self.nodes], dtype=float)
        for at in range(n - 1, 0, -1):
            sums[parent[at]] += sums[at]
        depth, order, siblings = np.zeros(n), np.zeros(n), np.zeros(n)
        for at in range(1, n):
            depth[at] = depth[parent[at]] + 1
            order[at] = siblings[parent[at]]
            siblings[parent[at]] += 1
        up = np.maximum(parent, 0)
        chars, linked, stops, links, nodes = sums.T
        tags, tokens = np.array([TAGS.get(node[1], 0) for node in self.nodes]), np.array([node[2] for node in self.nodes])
        around = np.zeros((n, 3))
        for at in range(1, n):
            above = parent[at]
            around[at] = around[above]
            if tags[above] in FRAMES or tokens[above].any():
                around[at] = tags[above], tokens[above, :-1].sum(), tokens[above, -1]
        named_other, named_article = (tags > 0) & (tags <= 4) | tokens[:, :-1].any(axis=1), np.isin(tags, (5, 6)) | (tokens[:, -1] > 0)
        return np.column_stack([
            tags, tokens, named_other, named_article, tags[up], around,
            np.minimum(depth, 12), np.log1p(chars), linked / np.maximum(chars, 1), stops / np.maximum(chars, 1) * 100,
            links / nodes, np.log1p(chars / nodes), chars / max(chars[0], 1), chars / np.maximum(chars[up], 1),
            order / np.maximum(siblings[up], 1), np.minimum(siblings[up], 30), linked[up] / np.maximum(chars[up], 1),
        ])

    def decode(self, odds: np.ndarray) -> np.ndarray:
        """The likeliest choice in which nothing inside a dropped node is kept.

        A node's subtree is worth its own evidence and the best of its children's; a
        subtree that is worth less than nothing goes as a whole.
        """
        worth = odds.copy()
        for at in range(len(worth) - 1, 0, -1):
            worth[self.nodes[at][0]] += max(worth[at], 0)
        kept = np.ones(len(worth), dtype=bool)
        for at in range(1, len(worth)):
            kept[at] = kept[self.nodes[at][0]] and worth[at] > 0
        return kept

    def text(self, kept: np.ndarray) -> str:
        """What the kept nodes say, every run of white space and every border of a block as one blank."""
        return " ".join("".join(text for node, text in self.pieces if node < 0 or kept[node]).split())


#: Invented parts of training pages: tag and attributes of what is not the article, and what fills it.
EXTRAS = [
    ("nav", "", "links"), ("nav", "main-menu", "links"), ("div", "menu", "links"), ("ul", "breadcrumbs", "links"), ("div", "pagination", "links"),
    ("header", "", "words"), ("header", "site-header", "links"), ("div", "header", "words"), ("footer", "", "words"), ("footer", "", "links"),
    ("div", "footer", "words"), ("aside", "", "text"), ("aside", "sidebar", "links"), ("div", "sidebar", "text"), ("div", "widget related", "links"),
    ("section", "related", "links"), ("div", "ad", "text"), ("div", "advertisement", "words"), ("div", "sponsored promo", "text"),
    ("div", "cookie-notice", "text"), ("div", "notice", "text"), ("div", "banner alert", "words"), ("section", "newsletter", "words"),
    ("div", "share social", "links"), ("form", "", "words"), ("form", "search", "words"), ("div", "login-form", "words"),
    ("section", "comments", "comments"), ("div", "comments", "comments"), ("div", "comment-list", "comments"), ("ol", "commentlist", "comments"),
    ("div", "", "links"), ("ul", "", "links"),
]
ARTICLES = [("article", ""), ("article", "post"), ("main", ""), ("div", "content"), ("div", "post-body"), ("div", "article"), ("section", "entry-content"),
            ("div", "story"), ("div", "")]


def _layout(texts: list[str], dice: random.Random) -> str:
    """A made-up page around real sentences; a data-main attribute marks the article's elements."""

    def say(least: int, most: int) -> str:
        words = dice.choice(texts).split()
        at = dice.randrange(max(1, len(words) - least))
        return html.escape(" ".join(words[at : at + dice.randint(least, most)]))

    def extra(tag: str, name: str, kind: str) -> str:
        inner = {
            "links": lambda: "<ul>" + "".join(f"<li><a href='/'>{say(1, 4)}</a></li>" for _ in range(dice.randint(2, 9))) + "</ul>",
            "words": lambda: say(2, 12),
            "text": lambda: "".join(f"<p>{say(5, 40)}</p>" for _ in range(dice.randint(1, 3))),
            "comments": lambda: "".join(f"<div class='comment'><b>{say(1, 2)}</b><p>{say(5, 60)}</p></div>" for _ in range(dice.randint(1, 6))),
        }[kind]()
        attribute = f" {dice.choice(['class', 'id'])}='{name}'" if name else ""
        return f"<{tag}{attribute}>{inner}</{tag}>"

    def article() -> str:
        parts = [f"<h1 data-main>{say(2, 9)}</h1>"] if dice.random() < 0.8 else []
        paragraphs = dice.choice([0, 1, 1, 2, 3, 5, 8, 14]) if parts else dice.choice([1, 1, 2, 3, 5, 8])
        for _ in range(paragraphs):
            text = say(1, 5) if dice.random() < (0.15 if paragraphs > 1 else 0.4) else say(8, 90)
            parts.append(f"<p data-main><b>{text}<br>" if dice.random() < 0.2 else f"<p data-main>{text}</p>")
            if dice.random() < 0.08:
                parts.append(f"<h2 data-main>{say(1, 6)}</h2>")
            if dice.random() < 0.06:
                parts.append("<ul data-main>" + "".join(f"<li data-main>{say(2, 15)}</li>" for _ in range(dice.randint(2, 6))) + "</ul>")
            if dice.random() < 0.06:
                cells = "".join(f"<td data-main>{say(1, 4)}</td>" for _ in range(dice.randint(2, 4)))
                parts.append(f"<table data-main>{f'<tr data-main>{cells}</tr>' * dice.randint(1, 5)}</table>")
            if dice.random() < 0.06:
                parts.append(extra(*dice.choice(EXTRAS)))
        tag, name = dice.choice(ARTICLES)
        if dice.random() < 0.2:
            return "".join(parts)
        return f"<{tag}{f' class={chr(39)}{name}{chr(39)}' if name else ''} data-main>{''.join(parts)}</{tag}>"

    def cell(inner: str, mark: str = "") -> str:
        return f"<td{dice.choice(['', ' width=20%', ' valign=top'])}{mark}>{inner}</td>"

    def in_table(before: list[str], main: str, after: list[str]) -> str:
        """The page as rows of a table: what surrounds the article above, below and beside it."""
        beside = [cell(before.pop()) if before and dice.random() < 0.5 else "", cell(after.pop(0)) if after and dice.random() < 0.5 else ""]
        rows = [f"<tr>{cell(part)}</tr>" for part in before] + [f"<tr data-main>{beside[0]}{cell(main, ' data-main')}{beside[1]}</tr>"]
        return f"<table data-main>{''.join(rows + [f'<tr>{cell(part)}</tr>' for part in after])}</table>"

    extras = [(*dice.choice(EXTRAS), bool(at % 2)) for at in range(dice.choice([0, 1, 2, 3, 5, 8]))]
    before, after = ([extra(*kind) for *kind, late in extras if late == side] for side in (False, True))
    form = dice.random()
    if form < 0.3:
        body = in_table(before, article(), after)
        if dice.random() < 0.3:
            body = in_table([], body, [])
    else:
        body = "".join([*before, article(), *after])
    return f"<body data-main>{f'<div class=page data-main>{body}</div>' if form > 0.8 else body}</body>"


def _sample_texts(pages: DataFrame) -> list[str]:
    """All text of SAMPLE_PAGES different pages, drawn by hash; pages without text are left out."""
    source = F.col("html").cast("string")
    hashed = pages.select(F.xxhash64(source).alias("draw"), source.alias("html")).where("html != ''")
    drawn = [row.draw for row in hashed.select("draw").distinct().orderBy("draw").limit(SAMPLE_PAGES).collect()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for at, draw in enumerate(batch.column("draw").to_pylist()):
                if draw not in seen:
                    seen.add(draw)
                    page = Page(batch.column("html")[at].as_py())
                    text = page.text(np.ones(len(page.nodes), dtype=bool))
                    yield pa.RecordBatch.from_pydict({"draw": pa.array([draw], pa.int64()), "text": pa.array([text], pa.string())})

    texts = hashed.where(F.col("draw").isin(drawn)).mapInArrow(read, "draw long, text string").where("text != ''")
    return [row.text for row in texts.dropDuplicates(["draw"]).orderBy("draw").collect()]


def train_extractor(pages: DataFrame, seed: int = 0) -> BoostedTrees:
    """Learn which nodes hold an article, from made-up layouts around the texts of SAMPLE_PAGES pages.

    Web pages come without labels. The layouts have them by construction and vary
    what real pages vary: element names, attributes, order, nesting and length.
    """
    texts = _sample_texts(pages) or ["Some words, then more."]
    dice = random.Random(seed)
    features, labels = [], []
    for _ in range(LAYOUTS):
        layout = _layout(texts, dice)
        page = Page(layout.replace(" data-main", ""))
        marks = [found[3] or "" for found in _TAG.finditer(layout) if found[2] and not found[1] and found[2] not in INLINE | VOID]
        features.append(page.features())
        labels.append([True, *("data-main" in mark for mark in marks)])
    return BoostedTrees().fit(np.concatenate(features), np.concatenate(labels).astype(float))


def extract_main_text(pages: DataFrame, trees: BoostedTrees) -> DataFrame:
    """Replace ``html`` in ``pages``, and ``text`` if there is one, by ``text``: the article without what surrounds or interrupts it.

    Character references are decoded, white space inside a block is one blank, and
    blocks are joined by one blank in page order. Scripts, styles, forms' controls
    and markup are never text. A null or empty page has an empty text. Whole pages
    are read; broken and unclosed tags are repaired as browsers do.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 64):
                rows = batch.slice(first, 64)
                parsed = [Page(source or "") for source in rows.column("html").to_pylist()]
                odds = trees.log_odds(np.concatenate([page.features() for page in parsed]))
                parts = np.split(odds, np.cumsum([len(page.nodes) for page in parsed])[:-1])
                texts = [page.text(page.decode(part)) for page, part in zip(parsed, parts, strict=True)]
                yield pa.RecordBatch.from_arrays([rows.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    rows = pages.select(packed(pages, ["html", "text"]), F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(extract, rows.select("row", F.lit("").alias("text")).schema).select("row.*", "text")
