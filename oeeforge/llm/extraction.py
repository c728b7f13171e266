"""Extract the main text of web pages by composite text density.

Every node of the page's tree gets a density: its characters per tag, raised
for text and lowered for links.  The node whose children's densities have
the largest sum holds the article, or its largest part; parts beside it that
are as dense as the way from the page's body to it belong to it too.  Elements that never belong to one
(navigation, forms, scripts, adverts, comments of readers and the like) are
left out before, however long they are.  Only where class names mark all that
a page says are those on most of its text ignored: page builders and layouts
use the same words for what holds the article.  Pages that mark their articles
as such keep all of them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Elements that are no part of an article.
OUTSIDE = frozenset(
    "head script style noscript template nav footer aside button select textarea label legend output datalist iframe "
    "object svg canvas dialog menu".split()
)
#: Words in a class, id or role that mark such parts.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner sidebar menu nav navbar navigation "
    "breadcrumb breadcrumbs footer header masthead toolbar cookie cookies consent gdpr notice popup modal newsletter "
    "subscribe subscription share sharing social related recommended comment comments disqus respond replies widget "
    "complementary contentinfo search alert".split()
)
#: Characters of unmarked text, and their share of the page's, that may be left where class names mark the article.
STRAY, STRAY_SHARE = 40, 0.02
#: Open elements that the tree is deep, at most; deeper ones become siblings, as in browsers.
DEEPEST = 512
#: Words beside ``header`` that make it the article's own.
OWN_HEADER = frozenset("article post entry story content page".split())
#: Class names that only tell whether a page has such a part.
_ABOUT = re.compile(r"\b(?:has|no|with|without)[-_][\w-]+")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hr html li main nav ol p pre section summary table tbody tfoot thead tr ul caption".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Open elements that a new element of the same row ends.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_HOLDERS = {"ul", "ol", "dl", "table", "html", "body"}


class _Page(HTMLParser):
    """The tree as parallel lists in page order, and the text with breaks."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.outside = ["html"], [-1], [False]
        self.marks: list[frozenset[str]] = [frozenset()]
        self.open = [0]
        self.has_body = False
        self.pieces: list[tuple[int, str | None]] = []

    def _close_to(self, names: set[str], holders: set[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in names:
                del self.open[depth:]
                return
            if tag in holders:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "html" or (tag == "body" and self.has_body):
            return
        if tag in BLOCKS:
            self._close_to({"p"}, _HOLDERS | {"article", "section", "div", "td", "th", "li", "blockquote"})
        if tag in ENDS:
            self._close_to(ENDS[tag], _HOLDERS)
        if tag == "body":
            self.has_body = True
            del self.open[1:]
        above = self.open[-1]
        self.tags.append(tag)
        self.parents.append(above)
        named = dict(attrs)
        self.outside.append(self.outside[above] or self._is_outside(tag, named))
        marks = self._marks(tag, named)
        self.marks.append(self.marks[above] | marks if marks else self.marks[above])
        if tag in BLOCKS:
            self.pieces.append((len(self.tags) - 1, None))
        elif tag in VOID or tag in ("td", "th"):
            self.pieces.append((len(self.tags) - 1, " "))
        if tag not in VOID and (len(self.open) < DEEPEST or tag in ("script", "style")):
            self.open.append(len(self.tags) - 1)

    def _is_outside(self, tag: str, attrs: dict) -> bool:
        if tag in OUTSIDE:
            return True
        if tag in ("body", "main", "h1"):
            return False
        if tag == "header":
            return not self._in_article()
        return "hidden" in attrs or bool(re.search(r"display\s*:\s*none", attrs.get("style") or ""))

    def _in_article(self) -> bool:
        return any(self.tags[i] in ("article", "main") for i in self.open)

    def _marks(self, tag: str, attrs: dict) -> set[str]:
        """Words in the element's names that mark parts outside the article."""
        if tag in ("body", "main", "h1", "header"):
            return set()
        named = _ABOUT.sub(" ", " ".join(attrs.get(k) or "" for k in ("class", "id", "role")))
        words = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", named).lower()))
        if tag == "article":
            return words & {"comment", "comments", "reply", "related", "recommended", "ad", "sponsored", "promo"}
        if "header" in words and (words & OWN_HEADER or self._in_article()):
            words.discard("header")
        return words & MARKS | ({"<form>"} if tag == "form" else set())

    def leave_out_marked(self) -> None:
        """Put marked elements outside.  A form that holds most of the page's
        text wraps it and is no part of it, and where next to nothing else is
        left, marks on most of the text say nothing."""
        total, unmarked, marked = 0, 0, Counter()
        for i, piece in self.pieces:
            if piece and not self.outside[i] and not any(self.tags[k] == "a" for k in (i, self.parents[i])):
                size = len("".join(piece.split()))
                total += size
                unmarked += size * (self.marks[i] <= {"<form>"})
                for mark in self.marks[i]:
                    marked[mark] += size
        wide = {mark for mark, size in marked.items() if 2 * size >= total}
        if unmarked > min(STRAY, STRAY_SHARE * total):
            wide &= {"<form>"}
        self.outside = [out or bool(marks - wide) for out, marks in zip(self.outside, self.marks)]

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections like ``<![if ..]>`` and ``<![CDATA[`` are comments in HTML."""
        end = self.rawdata.find(">", i)
        return len(self.rawdata) if end < 0 else end + 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[depth]] == tag:
                if tag in BLOCKS:
                    self.pieces.append((self.open[depth], None))
                del self.open[depth:]
                return

    def handle_data(self, data: str) -> None:
        self.pieces.append((self.open[-1], data))


def _main_nodes(page: _Page) -> set[int]:
    """The nodes that hold the article."""
    n = len(page.tags)
    chars, link_chars, tags, links = [0] * n, [0] * n, [0] * n, [0] * n
    in_link = [False] * n
    for i in range(1, n):
        in_link[i] = in_link[page.parents[i]] or page.tags[i] == "a"
    for i, piece in page.pieces:
        if piece and not page.outside[i]:
            size = len("".join(piece.split()))
            chars[i] += size
            link_chars[i] += size * in_link[i]
    for i in range(n - 1, 0, -1):  # children come after their parents
        if not page.outside[i]:
            above = page.parents[i]
            chars[above] += chars[i]
            link_chars[above] += link_chars[i]
            tags[above] += 1 + tags[i]
            links[above] += links[i] + (page.tags[i] == "a")
    body = page.tags.index("body") if "body" in page.tags else 0
    linked = link_chars[body] / max(1, chars[body])

    def density(i: int) -> float:
        if not chars[i] or page.outside[i]:
            return 0.0
        text = max(1, chars[i] - link_chars[i])
        base = math.log(chars[i] / text * link_chars[i] + linked * chars[i] + math.e)
        odds = chars[i] / max(1, link_chars[i]) * max(1, tags[i]) / max(1, links[i])
        return chars[i] / max(1, tags[i]) * math.log(max(odds, 1.0)) / max(math.log(base + 1), 1e-9)

    densities = [density(i) for i in range(n)]
    sums = [0.0] * n
    for i in range(1, n):
        sums[page.parents[i]] += densities[i]
    best = max(range(body, n), key=lambda i: (sums[i] if not page.outside[i] else -1.0, -i))
    path = [best]
    while path[-1] != body and page.parents[path[-1]] >= 0:
        path.append(page.parents[path[-1]])
    for name in ("article", "main"):
        if named := [i for i in range(n) if page.tags[i] == name and not page.outside[i] and chars[i]]:
            # Previews of other articles are mostly links.
            return {i for i in named if 3 * link_chars[i] <= chars[i]} or set(named)
    threshold = min(densities[i] for i in path)
    # From the body down, each part that is dense enough adds its own best node, and headings beside it stay.
    top = list(range(n))  # the node of the largest sum in each subtree, the outermost of equals
    for i in range(n - 1, 0, -1):
        above = page.parents[i]
        if not page.outside[i] and (sums[top[i]], -top[i]) > (sums[top[above]], -top[above]):
            top[above] = top[i]
    dense, found = [False] * n, {best}
    for i in range(body, n):
        dense[i] = i == body or (dense[page.parents[i]] and chars[i] > 0 and densities[i] >= threshold)
        if dense[i] and not page.outside[i] and 3 * link_chars[top[i]] <= chars[top[i]]:
            found.add(top[i])
        elif i > body and dense[page.parents[i]] and page.tags[i] in HEADINGS and 3 * link_chars[i] <= chars[i]:
            found.add(i)
    return found


def main_text(html: str | None) -> str:
    """The article's blocks, each with single spaces, joined by empty lines."""
    if not html:
        return ""
    page = _Page()
    page.feed(html)
    page.close()
    page.leave_out_marked()
    main = _main_nodes(page)
    inside = [False] * len(page.tags)
    for i in range(len(inside)):
        inside[i] = not page.outside[i] and (i in main or (i > 0 and inside[page.parents[i]]))
    blocks, block = [], []
    for i, piece in [*page.pieces, (0, None)]:
        if piece is None:
            blocks.append(" ".join("".join(block).split()))
            block = []
        elif inside[i]:
            block.append(piece)
    return "\n\n".join(b for b in blocks if b)


@F.pandas_udf(StringType())
def _main_texts(html: pd.Series) -> pd.Series:
    return html.map(main_text, na_action=None).astype(object)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``, in place of it,
    and ``n_chars``, its length in code points.

    A null, empty or textless page has an empty text.  Unclosed and
    misplaced tags and pages cut off anywhere are read as browsers do, in
    the main.  Input columns of the added names are replaced.
    """
    return (
        pages.withColumn("text", _main_texts("html")).drop("html").withColumn("n_chars", F.length("text").cast("long"))
    )
