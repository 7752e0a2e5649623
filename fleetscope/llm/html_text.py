"""Main text of web pages by wrapper induction.

A few reference pages of each host are aligned by simple tree matching.  Nodes that hold
the same text in all of them are proposed as the host's template, and those that keep it
on all pages of the host make it up; what varies is content.  Each
page is then aligned with its host's template, constant nodes are taken out, and of the
rest what lies in the page's main part and in no menu, advert or the like is its text.
Inside an article constant text goes only if it reads like a notice, as pages of a host can
share most of one article.
"""

from __future__ import annotations

import itertools
import json
import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.urls import host_and_path
from fleetscope.session import materialize, read_table

REFERENCES = 8  # pages of a host that its template is made from
LEAST_REFERENCES = 4  # with fewer, nothing is taken for constant
CONSTANT = 0.99  # share of a host's pages with a node that must have the template's text there
SAME_TEXT = 100  # what a pair of nodes with the same text counts for, against 1 for others
ROWS_KEPT = 256  # rows of a matching table held at once; of longer tables some are made again
DEEPEST = 60  # elements inside each other; the text of deeper ones lies side by side there

BLOCKS = set("""address article aside blockquote body center dd details dialog dir div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre
section summary table tbody td tfoot th thead tr ul""".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# A start tag of the first kind ends an open element of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CLOSED_BY = BLOCKS - {"head", "body", "html"}
HEADINGS = set("h1 h2 h3 h4 h5 h6 p article main".split())  # what a form around a whole page has
APART = set("""head nav header footer aside form script style noscript template button select textarea
menu dialog iframe svg object""".split())
APART_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert"}
# A class name or id made up of such words only: "cookie-notice", but not "has-sidebar".
APART_WORD = (
    r"(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|cookies?|consent|notice|notification|"
    r"newsletter|subscribe|popup|modal|comments?|replies|respond|disqus|sidebar|menu|navbar|nav|navigation|"
    r"breadcrumbs?|pagination|pager|header|footer|share|sharing|social|related|recommended|widget|login|search)"
)
APART_NAME = re.compile(rf"(?<!\S){APART_WORD}(?:[_-]+{APART_WORD})*(?!\S)")
# Constant text that is a notice wherever it stands.
NOTICE = re.compile(r"(?i)\b(?:subscribe|newsletter|sign up|log in|cookies?|terms of (?:use|service)|privacy policy|all rights reserved|advertisement|sponsored|share this|follow us)\b")
UNSEEN = set("head script style noscript template iframe svg object".split())
ASIDE = UNSEEN | set("nav header footer aside menu dialog button select textarea".split())  # no place for a page's article

HIDDEN, MAIN = 1, 2


class Node:
    """A block element; ``key`` is its tag and class, ``fixed`` its text's hash, in a template only if constant."""

    __slots__ = ("tag", "key", "role", "parts", "nodes", "linked", "fixed")

    def __init__(self, tag: str, key: str, role: int = 0, fixed: int | None = None):
        self.tag, self.key, self.role, self.fixed = tag, key, role, fixed
        self.parts: list[Node | str] = []  # child nodes and texts, in page order
        self.nodes: list[Node] = []  # the child nodes alone
        self.linked = 0  # characters of own text that lie in links

    def add(self, child: Node) -> None:
        self.parts.append(child)
        self.nodes.append(child)

    def texts(self) -> list[str]:
        return [" ".join(p.split()) for p in self.parts if isinstance(p, str)]

    def text_hash(self) -> int | None:
        if len(self.nodes) == len(self.parts):
            return None
        return xxhash.xxh64_intdigest("\n".join(self.texts()))


class TreeBuilder(HTMLParser):
    """Block elements of a page as a tree; inline markup leaves only its text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("", "")
        self._open, self._text, self._in_link = [self.root], [], False
        self._tags: Counter[str] = Counter()  # of open elements
        self._forms: list[Node] = []
        self._mains: list[list[Node]] = []  # main elements and articles, each after the elements around it

    def _flush(self) -> None:
        if self._text:
            text = "".join(self._text)
            self._text.clear()
            if text.strip():
                self._place().parts.append(text)

    def _place(self) -> Node:
        """The innermost open element, or for one too deep a new node in its place on the page."""
        own = self._open[-1]
        if len(self._open) > DEEPEST:
            node = Node(own.tag, own.key, own.role)
            node.linked, own.linked = own.linked, 0
            self._open[DEEPEST - 1].add(node)
            own = node
        return own

    def _close(self, at: int) -> None:
        self._tags.subtract(n.tag for n in self._open[at:])
        del self._open[at:]

    def handle_data(self, data: str) -> None:
        self._text.append(data)
        if self._in_link:
            self._open[-1].linked += len(data)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._text.append(" ")
        self._in_link |= tag == "a"
        if tag not in BLOCKS and tag not in APART or tag in VOID:
            if tag == "hr":
                self._flush()
            return
        self._flush()
        if tag in CLOSED_BY and self._open[-1].tag == "p":
            self._close(-1)
        if self._open[-1].tag in ENDS.get(tag, ()):
            self._close(-1)
        named = dict(attrs)
        names = f"{named.get('class') or ''} {named.get('id') or ''}".strip().lower()
        role = (named.get("role") or "").lower()
        if tag == "header" and self._tags["article"]:
            kind = 0  # an article's own title
        elif tag in APART or role in APART_ROLES or "hidden" in named or names and tag not in ("html", "body") and APART_NAME.search(names):
            kind = HIDDEN
        else:
            kind = MAIN if tag in ("article", "main") or role == "main" else 0
        node = Node(tag, f"{tag}.{named.get('class') or ''}", kind)
        shallow = len(self._open) < DEEPEST
        if len(self._open) > DEEPEST and self._open[-1].role:  # the parent is no node of the tree
            node.role = HIDDEN if HIDDEN in (node.role, self._open[-1].role) else MAIN
        if shallow:
            self._open[-1].add(node)
        self._open.append(node)
        self._tags[tag] += 1
        if tag == "form" and shallow:
            self._forms.append(node)
        if (tag in ("article", "main") or role == "main") and shallow:
            self._mains.append(self._open[1:])

    def handle_endtag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if tag not in BLOCKS and tag not in APART:
            return
        self._flush()
        if self._tags[tag]:
            self._close(next(i for i in range(len(self._open) - 1, 0, -1) if self._open[i].tag == tag))

    def close(self) -> None:
        super().close()
        self._flush()
        for form in self._forms:  # one with most of the page's text and a paragraph or title is its frame
            form.role = 0
            if not any(n.tag in HEADINGS and n.role != HIDDEN for n in _in_order(form)) or 2 * _shown(form) < _shown(self.root):
                form.role = HIDDEN
        self._show(lambda node: node.tag != "article", UNSEEN)
        self._show(lambda node: node.tag == "article", ASIDE)

    def _show(self, wanted: Callable[[Node], bool], never: set[str]) -> None:
        """If all wanted main parts are hidden, show the least hidden or longest; an article only if the page shows less without it."""
        paths = [path for path in self._mains if wanted(path[-1])]
        if any(all(node.role != HIDDEN for node in path) for path in paths):
            return
        paths = [path for path in paths if not any(node.tag in never for node in path)]
        if paths:
            best = max(paths, key=lambda path: (-sum(node.role == HIDDEN for node in path), _shown(path[-1])))
            if best[-1].tag != "article" or _shown(best[-1]) >= sum(_shown(node) for node in self.root.nodes if node.role != HIDDEN):
                for node in best:
                    node.role = 0 if node.role == HIDDEN else node.role
                best[-1].role = MAIN


def _shown(node: Node) -> int:
    """Characters of text in an element, without the hidden ones inside."""
    return sum(map(len, node.texts())) + sum(_shown(c) for c in node.nodes if c.role != HIDDEN)


def tree(html: str) -> Node:
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    _hash_texts(builder.root)
    return builder.root


def _hash_texts(node: Node) -> None:
    node.fixed = node.text_hash()
    for child in node.nodes:
        _hash_texts(child)


class Matching:
    """Simple tree matching: the set of node pairs that keeps ancestors and order and counts most.

    Equal texts count more than equal tags, so that a notice after an article meets itself
    however many paragraphs come before it.  Children that are equal in all they hold and
    the only ones of their kind are matched first, and only what lies between them is
    compared.  Texts that only one of the trees has are all alike here, so the many rows of
    a long list or table have few forms, and each two forms are compared once.
    """

    def __init__(self, ours: Node, theirs: Node):
        self._forms: dict[int, int] = {}
        self._chosen: dict[tuple[int, int], list[tuple[Node, Node]]] = {}
        self._sizes: dict[tuple[int, int], int] = {}
        shared = _fixed_texts(ours) & _fixed_texts(theirs) | {None}
        self._take_form(ours, shared, "ours")
        self._take_form(theirs, shared, "theirs")

    def _take_form(self, node: Node, shared: set[int | None], side: str) -> int:
        text = node.fixed if node.fixed in shared else side
        form = hash((node.key, text, *[self._take_form(c, shared, side) for c in node.nodes]))
        self._forms[id(node)] = form
        return form

    def size(self, ours: Node, theirs: Node) -> int:
        if ours.key != theirs.key:
            return 0
        own = SAME_TEXT if ours.fixed is not None and ours.fixed == theirs.fixed else 1
        if not ours.nodes or not theirs.nodes:
            return own
        pair = self._forms[id(ours)], self._forms[id(theirs)]
        if pair not in self._sizes:
            self._sizes[pair] = own + sum(self.size(x, y) for x, y in self._children(ours, theirs))
        return self._sizes[pair]

    def _children(self, ours: Node, theirs: Node) -> list[tuple[Node, Node]]:
        """The matched children of two nodes, in order."""
        a, b = ours.nodes, theirs.nodes
        if not a or not b:
            return []
        pair = id(ours), id(theirs)
        if pair not in self._chosen:
            chosen: list[tuple[Node, Node]] = []
            i = j = 0
            for x, y in [*_equal_children([self._forms[id(n)] for n in a], [self._forms[id(n)] for n in b]), (len(a), len(b))]:
                chosen += self._between(a[i:x], b[j:y])
                if x < len(a):
                    chosen.append((a[x], b[y]))
                i, j = x + 1, y + 1
            self._chosen[pair] = chosen
        return self._chosen[pair]

    def _between(self, a: list[Node], b: list[Node]) -> list[tuple[Node, Node]]:
        """The best pairs of two rows of children, in order."""
        if not a or not b:
            return []
        if len({self._forms[id(n)] for n in a}) == len({self._forms[id(n)] for n in b}) == 1:
            return [*zip(a, b)] if a[0].key == b[0].key else []  # what the table below gives for these
        places: dict[int, list[int]] = {}  # in b, by form
        for j, y in enumerate(b):
            places.setdefault(self._forms[id(y)], []).append(j)
        alike: dict[str, list[np.ndarray]] = {}
        for own in places.values():
            alike.setdefault(b[own[0]].key, []).append(np.array(own))
        step = max(ROWS_KEPT, math.isqrt(len(a)))
        firsts, rows = [np.zeros(len(b) + 1, np.int32)], []
        for start in range(0, len(a), step):
            rows = self._rows(a[start:start + step], b, alike, firsts[-1])
            firsts.append(rows[-1])
        chosen, i, j = [], len(a), len(b)
        for start in reversed(range(0, len(a), step)):
            if start + step < len(a):
                rows = self._rows(a[start:start + step], b, alike, firsts[start // step])
            while i > start and j:
                most = rows[i - start]
                if most[j] == most[j - 1]:
                    j -= 1
                elif most[j] == rows[i - start - 1][j]:
                    i -= 1
                else:
                    i, j = i - 1, j - 1
                    chosen.append((a[i], b[j]))
        return chosen[::-1]

    def _rows(self, a: list[Node], b: list[Node], alike: dict[str, list[np.ndarray]], first: np.ndarray) -> list[np.ndarray]:
        """``first`` and, after each node of ``a``, the most that the first nodes of ``b`` count with those so far."""
        rows, form = [first], None
        for x in a:
            if form != self._forms[id(x)]:
                form, own = self._forms[id(x)], np.zeros(len(b), np.int32)
                for places in alike.get(x.key, ()):
                    own[places] = self.size(x, b[places[0]])
            after = first.copy()
            np.maximum.accumulate(np.maximum(first[1:], first[:-1] + own), out=after[1:])
            rows.append(after)
            first = after
        return rows

    def pairs(self, ours: Node, theirs: Node) -> Iterator[tuple[Node, Node]]:
        """The matched pairs below two nodes, themselves included."""
        yield ours, theirs
        for x, y in self._children(ours, theirs):
            yield from self.pairs(x, y)


def _fixed_texts(node: Node) -> set[int | None]:
    texts, todo = set(), [node]
    while todo:
        node = todo.pop()
        texts.add(node.fixed)
        todo += node.nodes
    return texts


def _equal_children(ours: list[int], theirs: list[int]) -> list[tuple[int, int]]:
    """Places of forms that both rows have once, as many as keep their order."""
    both = set(ours).intersection(theirs)
    if not both:
        return []
    times, others = Counter(ours), Counter(theirs)
    place = {w: j for j, w in enumerate(theirs) if w in both and others[w] == 1}
    met = [(i, place[w]) for i, w in enumerate(ours) if w in place and times[w] == 1]
    ends: list[int] = []  # the longest rising sequence of places, by its length
    last: list[int] = []
    before: list[int] = []
    for k, (_, j) in enumerate(met):
        at = bisect_left(ends, j)
        before.append(last[at - 1] if at else -1)
        ends[at:at + 1], last[at:at + 1] = [j], [k]
    chosen, k = [], last[-1] if last else -1
    while k >= 0:
        chosen.append(met[k])
        k = before[k]
    return chosen[::-1]


def aligned(ours: Node, theirs: Node) -> list[tuple[Node, Node]]:
    return [*Matching(ours, theirs).pairs(ours, theirs)]


def induce(pages: list[str]) -> list | None:
    """The template of a host's reference pages, as nested [key, fixed text, children].

    It has the nodes of the page with the fewest; a text is fixed if every reference has
    it at the aligned node.  None if there is no such text.
    """
    trees = sorted(map(tree, sorted(set(pages))), key=_nodes)
    if len(trees) < LEAST_REFERENCES:
        return None
    seed, same = trees[0], {}
    for other in trees[1:]:
        for ours, theirs in aligned(seed, other):
            if ours.fixed is not None and ours.fixed == theirs.fixed:
                same[id(ours)] = same.get(id(ours), 0) + 1

    def write(node: Node) -> list:
        fixed = node.fixed if same.get(id(node)) == len(trees) - 1 else None
        return [node.key, fixed, [write(c) for c in node.nodes]]

    return write(seed) if len(trees) - 1 in same.values() else None


def _nodes(node: Node) -> int:
    return 1 + sum(map(_nodes, node.nodes))


def _template(written: list) -> Node:
    key, fixed, children = written
    node = Node("", key, fixed=fixed)
    for child in children:
        node.add(_template(child))
    return node


def _in_order(node: Node) -> Iterator[Node]:
    yield node
    for child in node.nodes:
        yield from _in_order(child)


def confirmed(written: list, places: set[int]) -> list:
    """A template whose texts are fixed only at ``places``, counted in page order."""
    count = itertools.count()

    def write(key: str, fixed: int | None, children: list) -> list:
        return [key, fixed if next(count) in places else None, [write(*c) for c in children]]

    return write(*written)


def main_text(html: str, template: Node | None) -> str:
    """The blocks of a page's main text, joined by line ends."""
    page, fixed = tree(html), set()
    if template is not None:
        fixed = {id(ours) for ours, theirs in aligned(page, template) if theirs.fixed is not None and ours.fixed == theirs.fixed}
    inside: list[str] = []
    outside: list[str] = []

    def gather(node: Node, main: bool) -> None:
        if node.role == HIDDEN:
            return
        main |= node.role == MAIN
        own = node.texts()
        if id(node) in fixed and (not main or NOTICE.search(" ".join(own))):
            own = []
        if not main and 2 * node.linked > sum(map(len, own)):
            own = []  # mostly links: a menu without a name
        keep = iter(own)
        for part in node.parts:
            if isinstance(part, Node):
                gather(part, main)
            elif text := next(keep, ""):
                (inside if main else outside).append(text)

    gather(page, False)
    return "\n".join(inside or outside)


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, template) from up to REFERENCES pages of each host, drawn by hashes of page_id."""
    draws = [F.min_by("page_id", F.xxhash64("page_id", F.lit(k))).alias(f"draw{k}") for k in range(REFERENCES)]
    drawn = pages.where("host != ''").groupBy("host").agg(*draws)
    chosen = drawn.select(F.explode(F.array_distinct(F.array(*(f"draw{k}" for k in range(REFERENCES))))).alias("page_id"))
    references = pages.join(chosen.distinct(), "page_id").where("html is not null")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [induce(x) for x in batch.column("pages").to_pylist()]
            yield pa.record_batch([batch.column("host"), pa.array([m and json.dumps(m) for m in made], pa.string())], names=["host", "template"])

    grouped = references.groupBy("host").agg(F.collect_set("html").alias("pages"))  # a few pages each
    return grouped.mapInArrow(run, "host string, template string").where("template is not null")


def constant_templates(pages: DataFrame, proposed: DataFrame) -> DataFrame:
    """``proposed`` (host, template) with only the texts that are constant over all ``pages`` of the host."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict[str, tuple[Node, dict[int, int]]] = {}
            met: Counter[tuple[str, int]] = Counter()
            same: Counter[tuple[str, int]] = Counter()
            for host, html, written in zip(*(batch.column(c).to_pylist() for c in ("host", "html", "template"))):
                if host not in known:
                    template = _template(json.loads(written))
                    known[host] = template, {id(n): i for i, n in enumerate(_in_order(template)) if n.fixed is not None}
                template, places = known[host]
                for ours, theirs in aligned(tree(html), template):
                    if (place := places.get(id(theirs))) is not None:
                        met[host, place] += 1
                        same[host, place] += ours.fixed == theirs.fixed
            columns = [[h for h, _ in met], [p for _, p in met], [*met.values()], [same[k] for k in met]]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.int64(), pa.int64()))], names=["host", "place", "met", "same"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch.column("template").to_pylist(), batch.column("places").to_pylist())
            made = [json.dumps(confirmed(json.loads(written), set(places))) for written, places in both]
            yield pa.record_batch([batch.column("host"), pa.array(made, pa.string())], names=["host", "template"])

    read = pages.where("html is not null").join(proposed, "host").select("host", "html", "template")
    counts = read.mapInArrow(count, "host string, place int, met long, same long").groupBy("host", "place").agg(F.sum("met").alias("met"), F.sum("same").alias("same"))
    kept = counts.where(F.col("same") >= CONSTANT * F.col("met")).groupBy("host").agg(F.collect_list("place").alias("places"))
    return proposed.join(kept, "host").select("host", "template", "places").mapInArrow(run, "host string, template string")


def extract(pages: DataFrame) -> DataFrame:
    """Main text of ``pages`` (page_id, url, html), one row per row.

    Null or empty html gives an empty text.  Pages of unknown or rare hosts are read
    without a template.  Other columns are ignored; an empty table gives no rows.
    """
    host, _ = host_and_path(F.col("url"))
    rows = pages.select(F.col("page_id").cast("long"), "url", "html", host.alias("host"))
    templates = materialize(constant_templates(rows, materialize(host_templates(rows))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str | None, Node | None] = {None: None}
        for batch in batches:
            texts = []
            for html, written in zip(batch.column("html").to_pylist(), batch.column("template").to_pylist()):
                if written not in known:
                    if len(known) > 1000:
                        known = {None: None}
                    known[written] = _template(json.loads(written))
                texts.append(main_text(html or "", known[written]))
            sizes = pa.array(map(len, texts), pa.int64())
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), sizes], names=["page_id", "url", "text", "n_chars"])

    return rows.join(templates, "host", "left").mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return extract(read_table(spark, root, "pages"))
