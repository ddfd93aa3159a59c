"""Main text of web pages: boosted trees judge every block element, and a consistent choice is made over the tree.

The trees see how an element is built and placed (text and link density of its subtree, words in its class and id
attributes, depth, siblings), not what it says. They learn from pages composed here of labelled parts in many layouts.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comunalytics.llm.common import table

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as prose.
HIDDEN = frozenset("head script style noscript template iframe svg canvas select option button textarea form input object title".split())
#: Elements that flow inside a block's text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Opening one of these closes an open paragraph.
CLOSES_P = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
#: Elements that end the element of the same kind before them.
CLOSES_SELF = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("html body table ul ol dl div article section main aside nav header footer td th blockquote".split())
#: Words in attributes and tags that tell content from what surrounds it, by group; each group is a feature.
TOKENS = {
    "content": "article content entry post story main text body prose column",
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs pagination pager tabs toc",
    "frame": "header masthead banner footer foot copyright colophon legal topbar bottom",
    "side": "aside sidebar side widget related recommended popular trending more teaser rail",
    "notice": "cookie cookies consent notice alert popup modal overlay newsletter subscribe signup gdpr privacy",
    "advert": "ad ads advert advertisement sponsor sponsored promo promotion banner dfp outbrain taboola",
    "comment": "comment comments reply replies respond disqus discussion reader reactions",
    "tool": "share social search login form tools toolbar buttons rating author byline tags meta",
}
GROUP_OF = {word: sum(1 << k for k, words in enumerate(TOKENS.values()) if word in words.split()) for words in TOKENS.values() for word in words.split()}
TAGS = ("p", "h1", "h2", "li", "ul", "div", "section", "article", "main", "aside", "nav", "header", "footer", "table", "blockquote", "pre")
TAG_NO = {tag: k for k, tag in enumerate(TAGS)}


@dataclass(eq=False)
class Element:
    tag: str
    groups: int = 0  # bit k: an attribute has a word of the k-th group of TOKENS
    parent: Element | None = None
    depth: int = 0
    children: list[Element | str] = field(default_factory=list)


class _Tree(HTMLParser):
    """Element tree of a page that may leave elements open or close them out of order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in CLOSES_P:
            self._close({"p"})
        if tag in CLOSES_SELF:
            self._close(CLOSES_SELF[tag])
        if tag in ("html", "body"):
            return
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "itemprop")) if attrs else ""
        groups = 0
        if names:
            for word in re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", names).lower()):
                groups |= GROUP_OF.get(word, 0)
        new = Element(tag, groups, self.at, self.at.depth + 1)
        self.at.children.append(new)
        if tag not in VOID:
            self.at = new

    def handle_endtag(self, tag: str) -> None:
        if tag == "p" or tag not in ("html", "body"):
            self._close({tag}, scoped=tag in INLINE or tag == "p")

    def handle_data(self, data: str) -> None:
        self.at.children.append(data)

    def _close(self, tags: set[str], scoped: bool = True) -> None:
        node = self.at
        while node.parent is not None:
            if node.tag in tags:
                self.at = node.parent
                return
            if scoped and node.tag in SCOPES:
                return
            node = node.parent


def parse(html: str) -> Element:
    tree = _Tree()
    tree.feed(html)
    tree.close()
    return tree.root


def _blocks(root: Element) -> tuple[list[Element], list[tuple], list[int]]:
    """All shown block elements in page order, what is measured of each, and the position of its nearest block ancestor."""
    blocks, above, stats = [], [], []
    stack: list[tuple[Element, int, bool]] = [(root, -1, False)]
    while stack:
        node, parent, linked = stack.pop()
        if node.tag in HIDDEN:
            continue
        at = parent
        if node.tag not in INLINE or parent < 0:
            at = len(blocks)
            blocks.append(node)
            above.append(parent)
            stats.append([0, 0, 0, 0, 0])  # characters, linked characters, blocks, sentence marks, paragraphs
        linked = linked or node.tag == "a"
        for child in node.children:
            if isinstance(child, str):
                n = len(child.strip())
                stats[at][0] += n
                stats[at][1] += n * linked
                stats[at][3] += child.count(". ") + child.count(", ")
        stack.extend((c, at, linked) for c in reversed(node.children) if not isinstance(c, str))
    own = [s[0] for s in stats]
    for k in range(len(blocks) - 1, -1, -1):
        stats[k][2] += 1
        stats[k][4] += blocks[k].tag == "p"
        if above[k] >= 0:
            stats[above[k]] = [x + y for x, y in zip(stats[above[k]], stats[k])]
    total = max(1, stats[0][0])
    place, siblings = [0] * len(blocks), [0] * len(blocks)
    for k, p in enumerate(above):
        if p >= 0:
            place[k] = siblings[p]
            siblings[p] += 1
    rows, inherited, seen = [], [], 0
    for k, node in enumerate(blocks):
        chars, linked, n, marks, paragraphs = stats[k]
        p = above[k]
        inherited.append(node.groups | (inherited[p] if p >= 0 else 0))
        rows.append((chars, linked / max(1, chars), chars / total, chars / n, 100 * marks / max(1, chars), paragraphs, own[k], node.depth,
                     place[k], siblings[p] if p >= 0 else 1, siblings[k], seen / total,
                     node.groups, inherited[k], TAG_NO.get(node.tag, -1), TAG_NO.get(blocks[p].tag, -1) if p >= 0 else -1))
        seen += own[k]
    return blocks, rows, above


def _features(rows: list[tuple]) -> np.ndarray:
    """Measures of blocks as numbers: word groups and tags become one column each."""
    raw = np.array(rows, np.float32).reshape(-1, 16)
    bits, tags = np.arange(len(TOKENS)), np.arange(len(TAGS))
    codes = raw[:, 12:].astype(int)
    return np.concatenate([raw[:, :12], codes[:, :1] >> bits & 1, codes[:, 1:2] >> bits & 1, codes[:, 2:3] == tags, codes[:, 3:4] == tags], 1, dtype=np.float32)


def _example(rng: random.Random) -> str:
    """A made-up page in a random layout. Elements that hold main text carry ``data-main``."""
    def prose(least: int, most: int) -> str:
        words = ["".join(rng.choice("aeiou") + rng.choice("bcdlmnrst") for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(least, most))]
        return " ".join(w + (rng.choice([". ", ", "]).strip() if rng.random() < 0.12 else "") for w in words)

    def named(group: str) -> str:
        word = rng.choice(TOKENS[group].split())
        return rng.choice([f' class="{word}"', f' id="{word}"', f' class="{word}-{rng.choice(["box", "wrap", "inner", "area"])}"'])

    def links(n: int) -> str:
        return "<ul>" + "".join(f'<li><a href="#">{prose(1, 3)}</a></li>' for _ in range(n)) + "</ul>"

    def main(tag: str, least: int, most: int) -> str:
        body = prose(least, most)
        if tag == "p" and rng.random() < 0.4:
            inline = rng.choice(['a href="#"', "b", "em"])
            body = f"{prose(0, 20)} <{inline}>{prose(1, 8)}</{inline.split()[0]}> {body}"
        return f"<{tag} data-main>{body}</{tag}>"

    inside = [main("h1", 2, 9)] if rng.random() < 0.9 else []
    for _ in range(rng.randint(1, 9)):
        kind = rng.random()
        inside.append(main("p", 1, 90) if kind < 0.8 else main(rng.choice(["h2", "h3", "blockquote", "pre"]), 2, 12) if kind < 0.92
                      else "<ul data-main>" + "".join(main("li", 2, 14) for _ in range(rng.randint(2, 5))) + "</ul>")
        if rng.random() < 0.08:
            inside.append(f"<div{named(rng.choice(['advert', 'tool', 'side']))}>{prose(2, 20)}</div>")
    body = "".join(inside)
    shell = rng.choice(["<article data-main>", "<main data-main>", f"<div data-main{named('content')}>", f"<section data-main{named('content')}>", "<div data-main>"])
    close = "</" + re.match("<([a-z]+)", shell)[1] + ">"
    comments = "".join(f"<div{named('comment')}><p>{prose(3, 40)}</p></div>" for _ in range(rng.randint(1, 4)))
    before = [f"<nav>{links(rng.randint(3, 9))}</nav>", f"<header><p>{prose(1, 8)}</p></header>", f"<div{named('menu')}>{links(rng.randint(3, 9))}</div>",
              f"<div{named('frame')}><p>{prose(2, 12)}</p></div>", f"<div{named('notice')}><p>{prose(5, 40)}</p></div>", f"<div{named('advert')}>{prose(2, 25)}</div>"]
    after = [f"<footer>{prose(2, 20)}</footer>", f"<aside><p>{prose(4, 40)}</p></aside>", f"<div{named('side')}>{prose(4, 30)}{links(4)}</div>", f"<section{named('comment')}>{comments}</section>",
             f"<div{named('notice')}>{prose(5, 40)}</div>", f"<div{named('advert')}><p>{prose(2, 25)}</p></div>", f"<div{named('frame')}>{prose(2, 20)}</div>"]
    pick = lambda parts: "".join(rng.sample(parts, rng.randint(1, 4)))
    page = pick(before) + shell + body + (f"<section{named('comment')}>{comments}</section>" if rng.random() < 0.15 else "") + close + pick(after)
    return f"<div{rng.choice(['', ' class=page', ' id=wrapper'])}>{page}</div>" if rng.random() < 0.4 else page


def _labelled(n: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    rng, features, labels = random.Random(seed), [], []
    for _ in range(n):
        marked = _example(rng)
        wanted = [" data-main" in m for m in re.findall(r"<[a-z][^>]*>", marked) if re.match("<([a-z0-9]+)", m)[1] not in INLINE]
        _, rows, _ = _blocks(parse(marked.replace(" data-main", "")))
        features += rows[1:]
        labels += wanted
    return _features(features), np.array(labels, float)


def fit_trees(x: np.ndarray, y: np.ndarray, n_trees: int = 40, depth: int = 4, rate: float = 0.4, bins: int = 16) -> list[tuple]:
    """Gradient-boosted trees for the log-odds of ``y``: for each tree its split features, thresholds and leaf values.

    Trees are complete; each level splits where the gain in the second-order expansion of the loss is largest.
    """
    cuts = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(x.shape[1])]
    n, shape = len(cuts), (-1, len(cuts), bins)
    place = np.stack([np.searchsorted(c, x[:, j], side="left") for j, c in enumerate(cuts)], 1) + bins * np.arange(n)
    splits = np.arange(bins) < np.array([[len(c)] for c in cuts])
    score, trees = np.zeros(len(y)), []
    for _ in range(n_trees):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), int)
        features, thresholds = np.zeros(2**depth - 1, int), np.full(2**depth - 1, np.inf, np.float32)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            cell = (place + (node - first)[:, None] * (n * bins)).ravel()
            g = np.bincount(cell, np.repeat(gradient, n), width * n * bins).reshape(shape).cumsum(2)
            h = np.bincount(cell, np.repeat(weight, n), width * n * bins).reshape(shape).cumsum(2)
            gain = g**2 / (h + 1) + (g[..., -1:] - g) ** 2 / (h[..., -1:] - h + 1) - g[..., -1:] ** 2 / (h[..., -1:] + 1)
            gain = np.where(splits, gain, 0).reshape(width, -1)
            for i, k in enumerate(gain.argmax(1)):
                if gain[i, k] > 1e-6:
                    features[first + i], thresholds[first + i] = k // bins, cuts[k // bins][k % bins]
            node = 2 * node + 1 + (x[np.arange(len(x)), features[node]] > thresholds[node])
        leaf = node - (2**depth - 1)
        values = rate * np.bincount(leaf, gradient, 2**depth) / (np.bincount(leaf, weight, 2**depth) + 1)
        score += values[leaf]
        trees.append((features, thresholds, values))
    return trees


def log_odds(trees: list[tuple], x: np.ndarray) -> np.ndarray:
    total, rows = np.zeros(len(x)), np.arange(len(x))
    for features, thresholds, values in trees:
        node = np.zeros(len(x), int)
        while node[0] < len(features):
            node = 2 * node + 1 + (x[rows, features[node]] > thresholds[node])
        total += values[node - len(features)]
    return total


@cache
def content_model(pages: int = 500, seed: int = 1) -> tuple:
    """The trees, fitted to ``pages`` composed pages."""
    return tuple(fit_trees(*_labelled(pages, seed)))


def choose(scores: np.ndarray, above: list[int]) -> np.ndarray:
    """The likeliest choice of blocks in which every chosen one lies in chosen ancestors.

    Going up, a subtree is worth its own log-odds and those of its worthwhile children; going
    down, a block is chosen if its parent is and its subtree is worth it. The page itself is always open.
    """
    worth = scores.astype(float).copy()
    for k in range(len(worth) - 1, 0, -1):
        if worth[k] > 0:
            worth[above[k]] += worth[k]
    chosen = np.zeros(len(worth), bool)
    chosen[0] = True
    for k in range(1, len(worth)):
        chosen[k] = worth[k] > 0 and (chosen[above[k]])
    return chosen


def _text(root: Element, chosen: set[int]) -> str:
    """Text of the chosen blocks in page order: one line per run of text between block borders."""
    lines, line = [], []

    def end() -> None:
        text = " ".join("".join(line).split())
        if text:
            lines.append(text)
        line.clear()

    stack: list[tuple[Element | str | None, bool]] = [(root, False)]
    while stack:
        node, shown = stack.pop()
        if node is None:
            end()
        elif isinstance(node, str):
            if shown:
                line.append(node)
        elif node.tag == "br":
            line.append(" ")
        elif node.tag not in HIDDEN:
            block = node.tag not in INLINE or node is root
            if block:
                end()
                shown = id(node) in chosen
                stack.append((None, shown))
            stack.extend((c, shown) for c in reversed(node.children))
    end()
    return "\n".join(lines)


def main_texts(pages: list[str | None], trees: list[tuple]) -> list[str]:
    """Main text of each page; the elements of all of them are judged at once."""
    parsed = [(root, *_blocks(root)) for root in (parse(html or "") for html in pages)]
    scores = log_odds(trees, _features([row for p in parsed for row in p[2]]))
    out, at = [], 0
    for root, blocks, rows, above in parsed:
        keep = choose(scores[at:at + len(rows)], above)
        at += len(rows)
        out.append(_text(root, {id(b) for b, k in zip(blocks[1:], keep[1:]) if k} or ({id(root)} if len(blocks) == 1 else set())))
    return out


def extract_main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """The main text of every page: ``page_id, url, text, n_chars``.

    Scripts, forms and everything outside the article are left out. White space inside a block becomes one
    space, and blocks are joined in page order by a line feed. Pages without main text, empty and null ones have the empty text.
    """
    trees = content_model()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for at in range(0, len(pdf), 200):
                part = pdf.iloc[at:at + 200]
                texts = main_texts(part["html"].tolist(), trees)
                yield pd.DataFrame({"page_id": part["page_id"], "url": part["url"], "text": texts, "n_chars": [*map(len, texts)]})

    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"))
    return rows.mapInPandas(run, "page_id long, url string, text string, n_chars long")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(table(spark, data_dir, "pages"))
