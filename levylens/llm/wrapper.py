"""Main text of web pages by wrapper induction over pages of the same host.

Pages of a host are parsed into trees, in which runs of like siblings (menu entries,
paragraphs) count as one node. Each tree is aligned by simple tree matching (the pairing of equal-named
nodes, in order, that pairs the most) with a merged tree that takes in what it lacks. Nodes whose text
stays the same over the pages, and siblings of a run that do, are the host's template and are removed; what varies is
content. Menus, adverts and footers can vary too, so elements that are boilerplate by name, role or class go as well.

A host with many pages is dealt into groups of about ``GROUP`` pages, each enough to show the
template, so no task holds a whole host.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.common import bounded_broadcast
from .urls import host_and_path

GROUP = 50
LEAST_PAGES = 5  # pages with different texts that must be compared before a node counts as constant
SAME = 0.8  # share of them on which its text must be the same
DEPTH = 150  # deeper elements are read as children of the one at this depth

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
             "sub sup time tt u var wbr".split())
# An element of these names ends an open one of the listed names.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}}
NEVER = set("head title script style noscript template iframe object svg canvas math nav footer aside form button select textarea "
            "input dialog menu".split())
ROLES = set("navigation banner contentinfo complementary search dialog alertdialog alert form menu menubar".split())
WORDS = set("ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent gdpr notice notices popup modal "
            "overlay newsletter subscribe signup sidebar widget menu nav navbar navigation breadcrumb breadcrumbs pagination pager "
            "footer comment comments reply replies disqus related recommended share sharing social login toolbar".split())
# Words that may stand beside those in a class name, as in "site-footer"; with any other, as in "comments-open", the name says something else.
PLACES = set("site page main global top bottom left right header bar box block area section container wrapper wrap inner list slot unit links "
             "buttons form panel primary secondary".split())


# These may hold articles that are not the page's own.
OTHERS = set("ad ads advert adverts advertisement sponsor sponsored promo comment comments reply replies disqus related recommended".split())


class Node:
    """An element, or a text with the tag ``#text``; ``noise`` is 1 if only a name says so and may be wrong, 2 if it is sure."""

    __slots__ = ("tag", "noise", "kids", "said")

    def __init__(self, tag: str, noise: int = 0, said: str = ""):
        self.tag, self.noise, self.kids, self.said = tag, noise, [], said


class TreeParser(HTMLParser):
    """Builds a tree from any markup; ``root`` holds it after ``close``."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#page")
        self.open = [self.root]

    def _end(self, tags: set[str], stop: set[str] = frozenset()) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                del self.open[i:]
                return
            if self.open[i].tag in stop:
                return

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self._end({"p"}, {"table", "button", "object"})
        if tag in ENDS:
            self._end(ENDS[tag], {"ul", "ol", "dl", "table", "select"})
        node = Node(tag, self._is_noise(tag, dict(attrs)))
        self.open[-1].kids.append(node)
        if tag not in VOID and len(self.open) < DEPTH:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def _is_noise(self, tag: str, attrs: dict) -> int:
        inside = any(n.tag in ("article", "main") for n in self.open)
        if tag in NEVER or tag == "header" and not inside or "hidden" in attrs or (attrs.get("role") or "").lower() in ROLES:
            return 2
        if tag in ("html", "body", "main"):
            return 0
        names = f"{attrs.get('class') or ''} {attrs.get('id') or ''}".lower().split()
        parts = [{p for p in re.split("[^a-z]+", n) if p} for n in names]
        return max((2 if p & OTHERS else 1 for p in parts if p & WORDS and p <= WORDS | PLACES), default=0)

    def handle_endtag(self, tag):
        self._end({tag})

    def handle_data(self, data):
        self.open[-1].kids.append(Node("#text", said=data))


def parse(html: str | None) -> Node:
    parser = TreeParser()
    # Conditional sections of old office documents are comments to every browser.
    parser.feed(re.sub(r"<!\[(?!CDATA\[)", "<!-[", html or ""))
    parser.close()
    return parser.root


def walk(node: Node, skip: set[int]) -> Iterator[Node]:
    """The nodes below ``node`` in page order, without noise and without those in ``skip``; a block comes again at its end."""
    todo = [node]
    while todo:
        node = todo.pop()
        yield node
        if node.kids:
            if node.tag not in INLINE:
                todo.append(Node(node.tag))
            todo += [k for k in reversed(node.kids) if not k.noise and id(k) not in skip]


def blocks(roots: list[Node], skip: set[int] = frozenset()) -> list[str]:
    """Texts of the blocks, with white space turned into single spaces."""
    found, line = [], []
    for root in roots:
        for node in walk(root, skip):
            if node.tag == "#text":
                line.append(node.said)
            elif node.tag == "br":
                line.append(" ")
            elif node.tag not in INLINE:
                found.append("".join(line))
                line = []
        found.append("".join(line))
        line = []
    return [b for b in (" ".join(f.split()) for f in found) if b]


def outermost(root: Node, tag: str, hidden: bool = False) -> list[Node]:
    """The outermost elements of a tag, in page order; with ``hidden`` also inside noise that may be none."""
    found, todo = [], [root]
    while todo:
        node = todo.pop()
        if node.tag == tag:
            found.append(node)
        else:
            todo += [k for k in reversed(node.kids) if not k.noise or hidden and k.noise == 1]
    return found


def main_part(root: Node) -> list[Node]:
    """The outermost ``main`` elements, else the outermost articles, else the page.

    If all of them lie inside elements named like a sidebar or banner, the names are wrong and don't count.
    """
    return next((found for hidden in (False, True) for tag in ("main", "article") if (found := outermost(root, tag, hidden))), [root])


class Run:
    """Like siblings in a row as one node of the tree that is matched."""

    __slots__ = ("tag", "nodes", "kids", "text")

    def __init__(self, nodes: list[Node]):
        self.tag, self.nodes = nodes[0].tag, nodes
        self.text = " ".join(" ".join(n.said.split()) if n.tag == "#text" else "\n".join(blocks([n])) for n in nodes)
        kids = [k for n in nodes for k in n.kids if not k.noise and (k.kids or k.said.strip())] if len(nodes) == 1 else []
        self.kids = []
        for k in kids:
            if self.kids and self.kids[-1][0].tag == k.tag:
                self.kids[-1].append(k)
            else:
                self.kids.append([k])
        self.kids = [Run(k) for k in self.kids]


class Slot:
    """A node of the tree into which the pages of a host are merged, with the texts found there.

    ``texts`` counts the pages by the whole text of the slot, ``members`` by the text of each sibling in it.
    """

    __slots__ = ("tag", "kids", "texts", "members")

    def __init__(self, tag: str):
        self.tag, self.kids, self.texts, self.members = tag, [], Counter(), Counter()


def match(a: Slot, b: Run) -> tuple[int, list[tuple[Slot, Run]]]:
    """Simple tree matching: the number of paired nodes and the pairs, for two nodes of the same tag."""
    m, n = len(a.kids), len(b.kids)
    best = [[(0, None)] * (n + 1) for _ in range(m + 1)]
    for i, x in enumerate(a.kids, 1):
        for j, y in enumerate(b.kids, 1):
            best[i][j] = max(best[i - 1][j], best[i][j - 1], key=lambda c: c[0])
            if x.tag == y.tag:
                score, pairs = match(x, y)
                if best[i - 1][j - 1][0] + score > best[i][j][0]:
                    best[i][j] = best[i - 1][j - 1][0] + score, (pairs, best[i - 1][j - 1])
    score, last = best[m][n]
    found = [(a, b)]
    while last:
        found += last[0]
        last = last[1][1]
    return score + 1, found


def merge(slot: Slot, run: Run) -> list[tuple[Slot, Run]]:
    """Match a page with the merged tree and add what the tree lacks; return the slot of each of the page's nodes."""
    pairs = match(slot, run)[1]
    partner = {id(b): a for a, b in pairs}
    for a, b in pairs:  # grows while new slots take in their own kids
        at = 0
        for kid in b.kids:
            if id(kid) in partner:
                at = a.kids.index(partner[id(kid)]) + 1
            else:
                partner[id(kid)] = new = Slot(kid.tag)
                a.kids.insert(at, new)
                pairs.append((new, kid))
                at += 1
    return pairs


def siblings(run: Run) -> list[tuple[str, Node]]:
    """The siblings in a run of several, each with its text."""
    return [(" ".join(n.said.split()) if n.tag == "#text" else "\n".join(blocks([n])), n) for n in run.nodes] if len(run.nodes) > 1 else []


def main_texts(pages: list[str | None], learn: bool = True) -> list[str]:
    """Main texts of pages of one host, without the nodes whose text stays the same; ``learn=False`` keeps those."""
    trees = [main_part(parse(p)) for p in pages]
    runs = [Run([_joined(t)]) for t in trees]
    whole, seen, placed = Slot("#main"), set(), []
    for run in runs if learn else ():
        pairs = merge(whole, run) if run.text else []
        placed.append([(a, b, siblings(b)) for a, b in pairs])
        if run.text and run.text not in seen:  # copies of a page say nothing about the template
            seen.add(run.text)
            for a, b, members in placed[-1]:
                a.texts[b.text] += 1
                a.members.update({text for text, _ in members})
    if len(seen) <= LEAST_PAGES:
        return ["\n".join(blocks(tree)) for tree in trees]
    least, texts = SAME * len(seen), []
    for tree, found in zip(trees, placed):
        template = {id(n) for a, b, _ in found if a.texts[b.text] >= least for n in b.nodes}
        template |= {id(n) for a, _, members in found for text, n in members if a.members[text] >= least}
        texts.append("\n".join(blocks(tree, template)))
    return texts


def _joined(parts: list[Node]) -> Node:
    whole = Node("#main")
    whole.kids = parts
    return whole


def extract_pages(pages: DataFrame, group: int = GROUP) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page; blocks are joined by line feeds.

    Null or blank html gives an empty text, and pages without a host form a group of their own. Copies
    of a page count once when the template is learnt, and a host with few pages has none.
    """
    rows = pages.select("page_id", "url", "html", host_and_path("url")[0].alias("host"))
    large = rows.groupBy("host").agg(F.ceil(F.count("*") / group).alias("groups")).where("groups > 1")
    dealt = rows.join(bounded_broadcast(large), "host", "left").withColumn(
        "part", F.pmod(F.xxhash64("page_id", "url"), F.coalesce("groups", F.lit(1))))

    def extract(table: pa.Table) -> pa.Table:
        table = table.sort_by([("page_id", "ascending"), ("url", "ascending")])
        return table.select(["page_id", "url"]).append_column("text", pa.array(main_texts(table["html"].to_pylist()), "string"))

    return dealt.select("page_id", "url", "html", "host", "part").groupBy("host", "part").applyInArrow(
        extract, "page_id long, url string, text string")
