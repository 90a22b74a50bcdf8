"""Main-text extraction from web pages with boosted trees over DOM nodes.

A page is parsed into its block elements. Each is described by the size and
density of its text, links, tags, name and attribute words, depth and
siblings. Boosted trees give the odds that an element is main text. The page
is then decoded from the leaves up: an element is kept whole, dropped whole,
or left to its children, so no choice contradicts one above or below it.

The trees are fitted on pages composed from blocks of the given pages, with the
furniture of web pages around and between them, so what is main text is known.
The number of pages composed is bounded (TRAINING_PAGES); every page is read.
"""

from __future__ import annotations

import html
import math
import pickle
import random
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.boosting import Trees, fit_trees

TRAINING_PAGES = 1500
PAGES_TOGETHER = 200
#: Log probability of an element that holds both main text and other text.
MIXED = math.log(0.2)

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>|</?[a-zA-Z!?][^>]*>", re.S)
ATTRIBUTE = re.compile(r"(?:class|id|role|data-part)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements whose content is never text of the page.
HIDDEN = {"script", "style", "template", "noscript", "title", "head", "svg", "iframe", "object", "select", "button",
          "textarea", "canvas", "audio", "video", "math"}
RAW = {"script", "style", "textarea", "title", "iframe", "noscript"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "img", "input", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span",
          "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "link", "meta", "base", "source", "picture"}
VOID_BLOCKS = {"hr", "col", "area", "param", "track", "embed"}
#: An opening tag ends an open element of these names that lies directly around it.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}
TEXT_TAGS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "figcaption", "dd", "dt", "td", "th"}
MAIN_TAGS = {"article", "main"}
SIDE_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "fieldset"}
LIST_TAGS = {"ul", "ol", "li", "dl"}
MAIN_WORDS = {"article", "main", "content", "post", "entry", "story", "text", "body", "prose"}
SIDE_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "disqus", "footer", "form", "gdpr", "header", "login", "masthead", "menu", "meta", "nav",
    "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "promotion", "reader", "related",
    "replies", "reply", "respond", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor",
    "sponsored", "subscribe", "tags", "toolbar", "widget", "alert", "complementary", "contentinfo", "modal", "toc"}


class Element:
    """A block element with its own pieces of text, in page order with its children."""

    __slots__ = ("tag", "parent", "children", "words", "parts", "part", "chars", "linked", "tags", "marks")

    def __init__(self, tag: str, parent: Element | None, attributes: str = "") -> None:
        self.tag, self.parent, self.children = tag, parent, []
        self.words: set[str] = set()
        self.part = parent.part if parent else ""
        for match in ATTRIBUTE.finditer(attributes):
            value = match[1] or match[2] or match[3] or ""
            if match[0][:9].lower() == "data-part":
                self.part = value
            else:
                self.words.update(w.lower() for w in WORDS.findall(value))
        # Runs of own text between child elements; None stands for a child.
        self.parts: list[str | None] = []
        self.chars = self.linked = self.marks = 0
        self.tags = 1


def parse(page: str) -> Element:
    """The tree of a page's block elements. Unclosed and stray tags are read as browsers read them, roughly."""
    root = here = Element("html", None)
    hidden, links, at, run = "", 0, 0, []
    hidden_depth = 0

    def close_run() -> None:
        text = " ".join(html.unescape("".join(run)).split())
        run.clear()
        if text:
            here.parts.append(text)
            here.chars += len(text)
            here.marks += sum(map(text.count, ".,;:!?"))

    for match in MARKUP.finditer(page):
        if match.start() < at:
            continue
        if not hidden and match.start() > at:
            text = page[at:match.start()]
            run.append(text)
            if links:
                here.linked += len(text)
        at = match.end()
        if match[2] is None:
            continue
        tag, closing = match[2].lower(), match[1] == "/"
        if hidden:
            if tag == hidden:
                hidden_depth += -1 if closing else 1
                if not hidden_depth:
                    hidden = ""
            elif tag == "body":
                hidden = ""
            continue
        if tag in HIDDEN:
            if closing or match[3].endswith("/"):
                continue
            if tag in RAW:
                end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            else:
                hidden, hidden_depth = tag, 1
            continue
        if tag in INLINE:
            here.tags += not closing
            if tag == "a":
                links = 0 if closing else 1
            elif tag == "br":
                run.append(" ")
            continue
        close_run()
        links = 0
        if tag in ("html", "body") or tag in VOID_BLOCKS:
            continue
        if closing:
            node = here
            while node.parent and node.tag != tag:
                node = node.parent
            here = node.parent or here
            continue
        while here.parent and (here.tag == "p" or here.tag in CLOSED_BY.get(tag, ())):
            here = here.parent
        child = Element(tag, here, match[3])
        here.children.append(child)
        here.parts.append(None)
        here = child
    if not hidden and at < len(page):
        run.append(page[at:])
    close_run()
    return root


def described(root: Element) -> tuple[list[Element], np.ndarray]:
    """All elements, parents first, and their features."""
    nodes = [root]
    for node in nodes:
        nodes.extend(node.children)
    place = {id(node): i for i, node in enumerate(nodes)}
    chars, linked, tags, marks, blocks = np.array(
        [(n.chars, min(n.linked, n.chars), n.tags, n.marks, len(n.parts) - len(n.children)) for n in nodes], float).T
    up = np.array([place[id(n.parent)] if n.parent else 0 for n in nodes])
    for i in range(len(nodes) - 1, 0, -1):
        for total in (chars, linked, tags, marks, blocks):
            total[up[i]] += total[i]
    depth, main, side = np.zeros(len(nodes)), np.zeros(len(nodes)), np.zeros(len(nodes))
    own = np.zeros((len(nodes), 9))
    alike = [Counter(c.tag for c in node.children) for node in nodes]
    for i, node in enumerate(nodes):
        is_main = node.tag in MAIN_TAGS or bool(node.words & MAIN_WORDS)
        is_side = node.tag in SIDE_TAGS or bool(node.words & SIDE_WORDS)
        if i:
            depth[i] = depth[up[i]] + 1
            main[i], side[i] = max(main[up[i]], is_main), max(side[up[i]], is_side)
        siblings = node.parent.children if node.parent else [node]
        own[i] = (is_main, is_side, node.tag in TEXT_TAGS, node.tag in LIST_TAGS, node.tag[0] == "h" and len(node.tag) == 2,
                  len(siblings), len(node.children), sum(c.tag in TEXT_TAGS for c in node.children),
                  alike[up[i]][node.tag] / len(siblings) if i else 1)
    whole = max(chars[0], 1)
    position = np.zeros(len(nodes))
    for node in nodes:
        for j, child in enumerate(node.children):
            position[place[id(child)]] = j / len(node.children)
    return nodes, np.column_stack((
        own, np.log1p(chars), chars / tags, linked / np.maximum(chars, 1), marks / np.maximum(chars, 1),
        chars / np.maximum(blocks, 1), chars / whole, chars[up] / whole, depth, position, main, side, own[up][:, :4]))


def main_texts(pages: list[str], trees: Trees) -> Iterator[str]:
    """The main text of each page: its blocks in page order, parted by an empty line."""
    for at in range(0, len(pages), PAGES_TOGETHER):
        found = [described(parse(page)) for page in pages[at:at + PAGES_TOGETHER]]
        odds = trees.log_odds(np.concatenate([features for _, features in found]))
        for nodes, features in found:
            yield decoded(nodes, odds[:len(features)])
            odds = odds[len(features):]


def decoded(nodes: list[Element], odds: np.ndarray) -> str:
    """The text of the elements kept by the likeliest choice without contradictions."""
    keep, drop = -np.logaddexp(0, -odds), -np.logaddexp(0, odds)
    place = {id(node): i for i, node in enumerate(nodes)}
    all_kept, all_dropped, best = keep.tolist(), drop.tolist(), [0.0] * len(nodes)
    for i in range(len(nodes) - 1, -1, -1):
        # By now best holds the sum over the children.
        best[i] = max(all_kept[i], all_dropped[i], MIXED + best[i] if nodes[i].children else -math.inf)
        if i:
            up = place[id(nodes[i].parent)]
            all_kept[up] += all_kept[i]
            all_dropped[up] += all_dropped[i]
            best[up] += best[i]
    blocks: list[str] = []
    waiting: list[tuple[Element | str, bool | None]] = [(nodes[0], None)]
    while waiting:
        item, kept = waiting.pop()
        if isinstance(item, str):
            blocks.append(item)
            continue
        i = place[id(item)]
        if kept is None and best[i] in (all_kept[i], all_dropped[i]):
            kept = bool(best[i] == all_kept[i])
        if kept is False:
            continue
        own = kept or (item.parent is not None and odds[i] > 0)
        children = iter(item.children)
        inner = [(next(children), kept) if part is None else (part, True) for part in item.parts]
        waiting += [pair for pair in reversed(inner) if own or not isinstance(pair[0], str)]
    return "\n\n".join(blocks)


def composed(blocks: list[str], rng: random.Random) -> str:
    """A page made of given text blocks, whose elements say in data-part whether they are main or side text."""
    text = lambda: html.escape(rng.choice(blocks))
    short = lambda: " ".join(text().split()[:rng.randint(1, 6)])
    name = lambda *names: rng.choice(names)
    coded = lambda: "c" + "".join(rng.choices("bcdfghjk0123456789", k=5))

    def links(tag: str = "ul") -> str:
        items = "".join(f'<li><a href="/{i}">{short()}</a></li>' for i in range(rng.randint(2, 12)))
        return f"<{tag}>{items}</{tag}>"

    def side(tags: tuple[str, ...], names: tuple[str, ...], inner: str) -> str:
        tag = name(*tags, "div", "div", "section")
        named = coded() if rng.random() < 0.1 else name(*names)
        label = f'{name("class", "id")}="{named}"' if tag in ("div", "section") or rng.random() < 0.5 else ""
        return f'<{tag} {label} data-part="side">{inner}</{tag}>'

    paragraphs = lambda most: "".join(f"<p>{text()}</p>" for _ in range(rng.randint(1, most)))
    menu = lambda: side(("nav",), ("nav", "main-menu", "navigation", "navbar", "breadcrumbs"), links())
    header = lambda: side(("header",), ("header", "site-header", "masthead"), f"<h2>{short()}</h2><p>{short()}</p>")
    footer = lambda: side(("footer",), ("footer", "site-footer"), f"&copy; {short()} &middot; {text()}")
    sidebar = lambda: side(("aside",), ("sidebar", "widget", "related-posts"), f"<h3>{short()}</h3>" + rng.choice((links, lambda: paragraphs(2)))())
    notice = lambda: side(("dialog",), ("cookie-notice", "consent-banner", "notice", "alert"), f"<p>{text()}</p>")
    advert = lambda: side(("aside",), ("ad", "ads", "advert", "sponsored", "promo"), rng.choice((text, lambda: paragraphs(1)))())
    form = lambda: side(("form",), ("newsletter", "signup-form", "search", "login"), f"<p>{text()}</p><label>{short()}</label><input>")
    comments = lambda: side(("aside",), ("comments", "comment-list", "replies", "reader-comments", "respond"),
                            f"<h3>{short()}</h3>" + "".join(
                                f'<{(t := name("div", "li", "article"))} class="{name("comment", "reply", "")}"><p>{text()}</p></{t}>'
                                for _ in range(rng.randint(1, 8))))
    body = [f"<{(h := name('h1', 'h2'))}>{short()}</{h}>"] if rng.random() < 0.9 else []
    for _ in range(rng.choice((1, 2, 3, 5, 8, 13))):
        body.append(rng.choice((
            lambda: f"<p>{text()}</p>", lambda: f"<p>{text()}</p>", lambda: f"<p>{text()}</p>", lambda: f"<p>{text()}</p>",
            lambda: f"<p><b>{text()}<br></b><p>{text()}", lambda: f"<h{rng.randint(2, 4)}>{short()}</h3>",
            lambda: f"<blockquote><p>{text()}</p></blockquote>", lambda: f"<div>{text()}</div>",
            lambda: "<ul>" + "".join(f"<li>{text()}</li>" for _ in range(rng.randint(2, 5))) + "</ul>",
            lambda: f'<p>{text()} <a href="/x">{short()}</a></p>'))())
    pieces = [f'<div data-part="main">{piece}</div>' if rng.random() < 0.1 else piece for piece in body]
    for extra in (advert, form, comments, sidebar, notice):
        if rng.random() < 0.12:
            pieces.insert(rng.randint(0, len(pieces)), extra())
    tag = name("article", "article", "main", "div", "div", "section")
    label = f'class="{name("article", "content", "post-body", "entry", "story", coded(), coded())}"' if tag != "article" else ""
    main = f'<{tag} {label} data-part="main">{"".join(pieces)}</{tag}>'
    before = [f() for f in (header, menu, notice, advert, sidebar, form) if rng.random() < 0.45]
    after = [f() for f in (comments, sidebar, advert, form, menu, notice, footer) if rng.random() < 0.45]
    inner = "".join(before) + main + "".join(after)
    for _ in range(rng.randint(0, 2)):
        inner = f'<div class="{name("page", "wrapper", "container", coded())}">{inner}</div>'
    return f"<html><body>{inner}</body></html>"


def labelled_nodes(pages: list[str], seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the elements of pages composed from blocks of `pages`, one for each."""
    rng = random.Random(seed)
    blocks = []
    for page in pages:
        waiting = [parse(page)]
        while waiting:
            node = waiting.pop()
            waiting += node.children
            blocks += [part for part in node.parts if part]
    if not blocks:
        return np.zeros((0, 24)), np.zeros(0, int)
    features, labels = [], []
    for _ in pages:
        nodes, rows = described(parse(composed(blocks, rng)))
        # An element with text of both kinds has no label of its own.
        kinds = [{node.part} if any(node.parts) else set() for node in nodes]
        place = {id(node): i for i, node in enumerate(nodes)}
        for i in range(len(nodes) - 1, 0, -1):
            kinds[place[id(nodes[i].parent)]] |= kinds[i]
        clear = [i for i, kind in enumerate(kinds) if kind in ({"main"}, {"side"})]
        features.append(rows[clear])
        labels += [int(kinds[i] == {"main"}) for i in clear]
    return np.concatenate(features), np.array(labels)


def train_extractor(pages: DataFrame, most: int = TRAINING_PAGES, seed: int = 3) -> Trees:
    """Fit the trees on pages composed from about `most` of `pages`, chosen by a hash of page_id."""
    share = min(1.0, most / max(pages.count(), 1))
    chosen = pages.where("html IS NOT NULL").where(
        F.expr("pmod(xxhash64(page_id), 1000000)") < share * 1_000_000).select("page_id", "html")

    def fitted(group: pd.DataFrame) -> pd.DataFrame:
        texts = group.sort_values(["page_id", "html"])["html"].tolist()
        return pd.DataFrame({"model": [pickle.dumps(fit_trees(*labelled_nodes(texts, seed)))]})

    found = chosen.withColumn("sample", F.lit(0)).groupBy("sample").applyInPandas(fitted, "model binary").first()
    return pickle.loads(found["model"]) if found else fit_trees(np.zeros((0, 24)), np.zeros(0, int))


def extract_text(pages: DataFrame, trees: Trees) -> DataFrame:
    """Extract the main text of every page (page_id, url, html).

    Returns page_id, url and text. White space inside a block becomes one
    space and character references are decoded. A page without main text, or
    without html, gives an empty text. Repeated rows get a row each.
    """
    text = F.pandas_udf(lambda rows: pd.Series(list(main_texts(rows.tolist(), trees)), dtype=object), "string")
    return pages.select("page_id", "url", text(F.coalesce("html", F.lit(""))).alias("text"))
