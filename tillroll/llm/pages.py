"""Main text of web pages by composite text density."""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that hold no text of the article.
ASIDE = {"head", "script", "style", "noscript", "template", "nav", "footer", "aside", "form", "button", "select",
         "textarea", "iframe", "object", "svg", "dialog", "menu"}
#: Elements within a line of text; all others begin and end a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "td", "th", "time",
          "tt", "u", "var", "wbr"}
#: Elements that an opening tag ends if they are still open, up to the nearest element listed behind.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
        "option": ({"option"}, {"select"}), "body": ({"head"}, {"html"})}
#: Words of a class, id or role that mark menus, notices, adverts, side matter and readers' comments.
MARKS = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|popup|modal|newsletter"
                   r"|subscribe|nav\w*|menu\w*|breadcrumbs?|sidebar|aside|widget|related|share|sharing|social|footer"
                   r"|comments?|disqus|respond|complementary|contentinfo|search)(?:$|[\s_-])", re.I)


class Node:
    __slots__ = ("tag", "parent", "parts", "aside", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: Node | None, aside: bool = False):
        self.tag, self.parent, self.parts, self.aside = tag, parent, [], aside
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


class Tree(HTMLParser):
    """The elements of a page in page order, with open elements closed where browsers close them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.open = Node("html", None)
        self.nodes = [self.root]
        self.counts = {"html": 1}
        self.feed(html)
        self.close()

    def _leave(self, node: Node) -> None:
        while self.open is not node.parent:
            self.counts[self.open.tag] -= 1
            self.open = self.open.parent

    def _close(self, tags: set[str], within: set[str]) -> None:
        if any(self.counts.get(t) for t in tags):
            node = self.open
            while node.parent and node.tag not in within:
                if node.tag in tags:
                    return self._leave(node)
                node = node.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag not in INLINE:
            self._close({"p"}, {"table", "button", "object"})
        if tag in ENDS:
            self._close(*ENDS[tag])
        marks = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        hidden = tag in ASIDE or tag not in ("body", "main", "article") and bool(marks and MARKS.search(marks))
        hidden |= tag == "article" and bool(re.search(r"\bcomment", marks, re.I))
        hidden |= tag == "header" and not self.counts.get("article") and not self.counts.get("main")
        hidden |= any(k == "hidden" for k, _ in attrs)
        node = Node(tag, self.open, hidden)
        self.open.parts.append(node)
        self.nodes.append(node)
        if tag not in VOID:
            self.open = node
            self.counts[tag] = self.counts.get(tag, 0) + 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "body") and self.counts.get(tag):
            self._close({tag}, set() if tag not in INLINE | {"p"} else {"article", "table"})

    def handle_data(self, data: str) -> None:
        self.open.parts.append(data)


def weigh(tree: Tree) -> None:
    """Give each node its composite text density and the sum of its children's.

    Density is characters per tag, times a logarithm that falls with the share
    of linked text and linked tags.
    """
    for node in reversed(tree.nodes):
        if node.aside:
            continue
        node.chars += sum(len(p) - p.count(" ") for p in node.parts if isinstance(p, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if node.parent:
            up = node.parent
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
    whole = tree.root.link_chars / max(1, tree.root.chars)
    for node in tree.nodes:
        if node.aside or not node.chars:
            continue
        c, t, lc, lt = node.chars, max(1, node.tags), max(1, node.link_chars), max(1, node.link_tags)
        base = math.log(c * lc / max(1, c - lc) + whole * c + math.e)
        node.density = c / t * max(0.0, math.log(max(1.0, c / lc * t / lt)) / math.log(max(base, 1.1)) if base > 1 else 0)
        if node.parent:
            node.parent.total += node.density


def main_nodes(tree: Tree) -> set[int]:
    """The nodes whose subtrees hold the main text.

    The node with the largest density sum is the centre, or the article
    around it. The least density on the path from there to the body is the
    threshold; what stands beside the path at that density or above belongs to
    the text as well, if no article bounds it.
    """
    shown = [n for n in tree.nodes if not n.aside and n.chars and n.tag != "html"]
    best = max(shown, key=lambda n: n.total, default=tree.root)
    best = best if best.total else tree.root
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    if articles := [n for n in path if n.tag == "article"]:
        return {id(articles[-1])}
    least = min(n.density for n in path)
    beside = {id(p) for n in path[1:] for p in n.parts if isinstance(p, Node) and p not in path and p.density >= least > 0}
    return {id(best)} | beside


def main_text(html: str | None) -> str:
    """The article of a page: one line for each block, white space inside it reduced to one space."""
    tree = Tree(html or "")
    for node in tree.nodes:
        node.aside = node.aside or bool(node.parent and node.parent.aside)
    weigh(tree)
    chosen, blocks, line = main_nodes(tree), [], []

    def end_block() -> None:
        if text := " ".join("".join(line).split()):
            blocks.append(text)
        line.clear()

    left = [(tree.root, False)]
    while left:
        part, inside = left.pop()
        if part is None:
            end_block()
        elif isinstance(part, str):
            if inside:
                line.append(part)
        elif not part.aside:
            inside = inside or id(part) in chosen
            if part.tag in ("br", "td", "th"):
                line.append(" ")
            if part.tag not in INLINE:
                end_block()
                left.append((None, inside))
            left.extend((p, inside) for p in reversed(part.parts))
    end_block()
    return "\n".join(blocks)


def extracted(html: Column) -> Column:
    """:func:`main_text` of a column; empty for NULL, empty and textless pages."""
    @F.pandas_udf("string")
    def of(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)

    return of.asNondeterministic()(html)
