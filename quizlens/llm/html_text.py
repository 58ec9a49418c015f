"""Main text of web pages.

Every element that can hold a block of text gets a score from gradient-boosted trees over
features of the DOM.  The choice of elements with the greatest total likelihood is then
taken, under the rule that nothing inside a rejected element is kept.
"""

from __future__ import annotations

import random
import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

#: Elements inside a line of text.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that may stand in the head; any other one, or text, ends it.
IN_HEAD = set("base link meta noscript script style template title".split())
#: Name given to a run of text that stands in the body itself.
BARE = "text"
#: Elements whose text is never shown as text.
HIDDEN = set("head iframe noscript object script style svg template title".split())
#: An element that opens ends an open one of its kind, unless a container stands between.
SELF_ENDING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ENDS_PARAGRAPH = set("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
CONTAINERS = set("article aside body div dl fieldset footer form header html main nav ol section table ul".split())

#: Pages whose elements are scored at once.
TOGETHER = 64

#: Groups of element names, and of words in class, id and role attributes, that are features.
TAGS = [{"nav", "menu"}, {"header"}, {"footer"}, {"aside"}, set("button fieldset form label option select textarea".split()), {"article", "main"},
        {"p", "blockquote", "pre"}, {"h1", "h2", "h3", "h4", "h5", "h6"}, {"div", "section"}, {"ul", "ol", "li"}, {"table", "tr", "td", "th"}]
WORDS = [set("breadcrumb breadcrumbs menu nav navbar navigation pagination toc".split()),
         set("banner header masthead topbar".split()), set("bottom copyright footer legal".split()),
         set("aside popular recommended related sidebar widget widgets".split()),
         set("ad ads advert advertisement promo promotion sponsor sponsored".split()),
         set("alert consent cookie cookies gdpr modal notice overlay popup".split()),
         set("comment comments discussion disqus replies reply respond".split()),
         set("form login newsletter search share sharing signup social subscribe".split()),
         set("article body content entry main post story text".split())]


class Page(HTMLParser):
    """The page's block elements and its runs of text in order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.words, self.parents = ["html"], [set()], [-1]
        self.open: list[tuple[str, int]] = [("html", 0)]
        self.hidden = self.links = 0
        self.linked: dict[int, int] = {}
        self.runs: list[tuple[int, list[str], int]] = []
        self.ended = False  # by an element without content that ends a block
        self.feed(html)
        self.close()

    def _end(self, k: int) -> None:
        for tag, _ in self.open[k:]:
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
        del self.open[k:]

    def _end_head(self, whatever_is_open: bool) -> None:
        """End a head that has no end tag; an element still open in it keeps it open, unless the body begins."""
        for k, (tag, _) in enumerate(self.open):
            if tag == "head" and (whatever_is_open or k == len(self.open) - 1):
                self._end(k)
                return

    def _add(self, tag: str, words: set[str]) -> int:
        """A new block element in the one that is open; returns its number."""
        self.parents.append(self.open[-1][1])
        self.tags.append(tag)
        self.words.append(words)
        return len(self.tags) - 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD and tag not in ("html", "head"):
            self._end_head(tag == "body")
        if tag in ("html", "body"):  # the root stands for both, as either may be left out
            return
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
            self.ended |= tag == "hr"
            return
        ended = SELF_ENDING.get(tag, set()) | ({"p"} if tag in ENDS_PARAGRAPH else set())
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] in ended:
                self._end(k)
                break
            if self.open[k][0] in CONTAINERS:
                break
        node = self.open[-1][1]
        if tag not in INLINE:
            node = self._add(tag, set(re.findall("[a-z]+", " ".join(
                re.sub("([a-z])([A-Z])", r"\1 \2", v) for k, v in attrs if v and k in ("class", "id", "role")).lower())))
        self.hidden += tag in HIDDEN
        self.links += tag == "a"
        self.open.append((tag, node))

    def handle_endtag(self, tag: str) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                self._end(k)
                return
            if self.open[k][0] in CONTAINERS and tag not in CONTAINERS:
                return

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head(False)
        if not self.hidden:
            node = self.open[-1][1]
            last, _, known = self.runs[-1] if self.runs else (-1, [], 0)
            goes_on = known == len(self.tags) and not self.ended
            if node == 0:  # text in the body itself is judged like an element
                node = last if goes_on and self.tags[last] == BARE else self._add(BARE, set()) if data.strip() else 0
            if not goes_on or last != node:
                self.runs.append((node, [], len(self.tags)))
                self.ended = False
            self.runs[-1][1].append(data)
            if self.links:
                self.linked[node] = self.linked.get(node, 0) + len(data.strip())

    def blocks(self) -> list[tuple[int, str]]:
        """Element and text of each block, white space made single."""
        return [(node, text) for node, parts, _ in self.runs if (text := " ".join("".join(parts).split()))]


def features(page: Page) -> np.ndarray:
    """One row per block element: names, attribute words, place in the tree, and text below it."""
    n = len(page.tags)
    parents = page.parents
    own, linked, marks, below = [0.0] * n, [0.0] * n, [0.0] * n, [1.0] * n
    for node, text in page.blocks():
        own[node] += len(text)
        marks[node] += sum(map(text.count, ".,;:!?"))
    for node, size in page.linked.items():
        linked[node] = size
    total, depth, turn, children = own.copy(), [0] * n, [0] * n, [0] * n
    for k in range(1, n):
        depth[k] = depth[parents[k]] + 1
        turn[k] = children[parents[k]]
        children[parents[k]] += 1
    for k in range(n - 1, 0, -1):
        for values in (total, linked, marks, below):
            values[parents[k]] += values[k]
    own, total, linked, marks, below, children = map(np.array, (own, total, linked, marks, below, children))
    up = np.maximum(parents, 0)
    named = np.array([[t in g for g in TAGS] + [bool(w & g) for g in WORDS] for t, w in zip(page.tags, page.words)], float)
    above = named[up]
    return np.column_stack([named, above, depth, turn, children[up], np.log1p(total), np.log1p(own), total / below,
                            linked / (total + 1), marks / (total + 1), total / (total[up] + 1)])


def example_page(rng: random.Random) -> tuple[str, set[int]]:
    """An invented page for training, and the numbers of its blocks that belong to the article.

    Articles and page furniture come with semantic elements or with plain ones that only
    their attributes tell apart.
    """
    def prose(low: int, high: int) -> str:
        return " ".join("".join(rng.choice("abcdefghilmnoprstuv") for _ in range(rng.randint(2, 9))) + rng.choice(["", "", "", "", ",", "."])
                        for _ in range(rng.randint(low, high)))

    blocks: list[bool] = []

    def block(tag: str, text: str, main: bool) -> str:
        blocks.append(main)
        return f"<{tag}>{text}</{tag}>"

    def links() -> str:
        return "<ul>" + "".join(block("li", f'<a href="#">{prose(1, 4)}</a>', False) for _ in range(rng.randint(2, 9))) + "</ul>"

    def furniture(kind: int) -> str:
        word = rng.choice(sorted(WORDS[kind]))
        tag = rng.choice(["div", "section", ["nav", "header", "footer", "aside", "aside", "div", "section", "form"][kind]])
        name = "" if tag in ("nav", "header", "footer", "aside", "form") and rng.random() < 0.6 else f' {rng.choice(["class", "id"])}="{word}"'
        if kind == 0 or rng.random() < 0.2:
            return f"<{tag}{name}>{links()}</{tag}>"
        if rng.random() < 0.4:
            blocks.append(False)
            return f"<{tag}{name}>{prose(2, 60)}</{tag}>"
        inner = "".join(block("p", prose(2, 60), False) for _ in range(rng.randint(1, 6 if kind == 6 else 3)))
        return f"<{tag}{name}>{inner}</{tag}>"

    def bare(low: int, high: int, main: bool) -> str:
        blocks.append(main)
        return prose(low, high)

    def article() -> str:
        if rng.random() < 0.1:  # in the body itself, as text or as paragraphs
            return ("<hr>".join(bare(40, 150, True) for _ in range(rng.randint(1, 4))) if rng.random() < 0.4 else
                    "".join(block("p", prose(20, 150), True) for _ in range(rng.randint(2, 8))))
        kind = rng.choice(["article", "article", "main", "div", "section"])
        name = f' class="{rng.choice(sorted(WORDS[8]))}"' if kind in ("div", "section") or rng.random() < 0.3 else ""
        parts = [block("h1", prose(1, 12), True)] if rng.random() < 0.8 else []
        for _ in range(rng.choice([0, 1, 2, 3, 6, 12])):
            pick = rng.random()
            if pick < 0.08:
                parts.append(furniture(rng.choice([3, 4, 5, 7])))
            elif pick < 0.16:
                parts.append("<ul>" + "".join(block("li", prose(1, 20), True) for _ in range(rng.randint(1, 5))) + "</ul>")
            else:
                parts.append(block(rng.choice(["p", "p", "p", "p", "p", "h2", "blockquote", "pre"]), prose(1, 150), True))
        if not parts:
            parts.append(block("p", prose(1, 100), True))
        return f"<{kind}{name}>{''.join(parts)}</{kind}>"

    before = "".join(furniture(rng.choice([0, 0, 1, 4, 5, 7])) for _ in range(rng.randint(0, 3)))
    wrapped = rng.random() < 0.3
    if rng.random() < 0.15:
        before += bare(2, 25, False)
    body = before + ("<div>" if wrapped else "<hr>") + article() + "".join(furniture(rng.choice([3, 4, 6])) for _ in range(rng.randint(0, 2)))
    body += ("</div>" if wrapped else "") + "".join(furniture(rng.choice([2, 2, 3, 5])) for _ in range(rng.randint(0, 2)))
    return f"<html><body>{body}</body></html>", {k for k, main in enumerate(blocks) if main}


def examples(pages: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Features of the elements of invented pages, and whether each holds any of the article."""
    rng, rows, labels = random.Random(seed), [], []
    for _ in range(pages):
        html, main = example_page(rng)
        page = Page(html)
        label = np.zeros(len(page.tags))
        for k, (node, _) in enumerate(page.blocks()):
            while k in main and node >= 0:
                label[node] = 1
                node = page.parents[node]
        rows.append(features(page))
        labels.append(label)
    return np.concatenate(rows), np.concatenate(labels)


def fit(spark: SparkSession, pages: int = 400, seed: int = 7) -> list[tuple]:
    """Train the trees on ``pages`` invented pages; returns each as nested (feature, limit, left, right)."""
    rows, labels = examples(pages, seed)
    frame = spark.createDataFrame([(float(y), Vectors.dense(x)) for x, y in zip(rows, labels)], ["label", "features"])
    model = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.3, seed=seed).fit(frame.coalesce(2))

    def read(node, weight: float):
        if node.subtreeDepth() == 0:
            return weight * node.prediction()
        split = node.split()
        return split.featureIndex(), split.threshold(), read(node.leftChild(), weight), read(node.rightChild(), weight)

    return [read(tree._call_java("rootNode"), weight) for tree, weight in zip(model.trees, model.treeWeights)]


def _scores(tree, columns: np.ndarray) -> np.ndarray | float:
    """What a tree adds to the score of each element, given one row per feature."""
    if not isinstance(tree, tuple):
        return tree
    feature, limit, left, right = tree
    return np.where(columns[feature] <= limit, _scores(left, columns), _scores(right, columns))


def _choice(page: Page, gain: list[float]) -> str:
    """The blocks in the elements whose log odds add up to the most, none inside a rejected element."""
    for k in range(len(gain) - 1, 0, -1):
        gain[page.parents[k]] += max(gain[k], 0.0)
    kept = [True]
    for k in range(1, len(gain)):
        kept.append(gain[k] > 0 and kept[page.parents[k]])
    return "\n".join(text for node, text in page.blocks() if kept[node])


def main_texts(htmls: list[str], trees: list[tuple]) -> list[str]:
    """The article's blocks of each page, one per line; empty if the page has none.

    The trees score the elements of all the pages at once.
    """
    pages = [Page(html) for html in htmls]
    rows = [features(page) for page in pages]
    if not rows:
        return []
    # Twice the summed score is the log odds of an element holding part of the article.
    columns = np.ascontiguousarray(np.concatenate(rows).T)
    gains = np.broadcast_to(2 * sum(_scores(tree, columns) for tree in trees), columns.shape[1])
    ends = np.cumsum([len(r) for r in rows])[:-1]
    return [_choice(page, gain.tolist()) for page, gain in zip(pages, np.split(gains, ends))]


def extractor(spark: SparkSession, pages: int = 400):
    """A function that takes a column of HTML to its main text; null gives an empty text."""
    trees = fit(spark, pages)

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([text for start in range(0, len(pages), TOGETHER) for text in main_texts(
            [html.as_py() or "" for html in pages[start:start + TOGETHER]], trees)], pa.string())

    return extract
