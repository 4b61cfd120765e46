"""The main text of HTML pages by composite text density.

1. A page becomes a tree of its elements. Parts that can't belong to the article
   by their meaning, such as menus, forms and reader comments, are taken out.
2. Every element gets a density: its characters outside links, for each tag in it.
3. The densities of an element's children are added up. The greatest sum marks
   the element that holds the most dense parts side by side: the article's body.
4. The least density on the way from there up to the page's body is the
   threshold. What hangs off this way and is at least as dense belongs to the text.

Where a page has ``article`` or ``main`` elements, only these are searched, and an
``article`` is never cut into parts.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A comment or declaration, or a tag with its name and attributes. What the page's end cuts off counts to there.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:[!?]|/[^A-Za-z])[^>]*+(?:>|\Z)"
    r"|<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)",
    re.S,
)
_NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*|'[^']*|[^\s"'>]+)""", re.I)

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that begin and end a block of text.
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose content is not markup.
_RAW = {name: re.compile(f"</{name}(?=[\\s/>])", re.I) for name in "script style textarea title iframe noframes xmp".split()}
#: Tags that only format words don't make a text less dense.
_FORMATS = frozenset("abbr b bdi bdo big br cite code data dfn em font i kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that an unclosed element of the same kind ends at, and what keeps them apart.
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_APART = frozenset("table ul ol dl body article section div main".split())

#: Elements that are no article text, whatever they hold.
_NEVER = frozenset(
    "aside button canvas datalist dialog footer form head iframe input math menu nav noframes noscript object script search select"
    " style svg template textarea title".split()
)
#: Words in a class, id or role that name a part beside the article, at the start or the end of the name.
_BESIDE = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager"
    " pagination popup promo promotion recommended related share sharing sidebar signup social sponsor sponsored subscribe"
    " toolbar widget".split()
)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_ROOT, _GONE = 0, -1


def is_beside(attributes: str) -> bool:
    """Whether a class, id or role names a menu, an advert, a comment or another part that isn't the article."""
    for found in _NAMED.findall(attributes):
        for name in found.strip("\"'").split():
            parts = [x.lower() for x in _NAME_PARTS.findall(name)]
            if parts and parts[0] not in ("has", "no", "with") and (parts[0] in _BESIDE or parts[-1] in _BESIDE):
                return True
    return False


class _Page:
    """The elements of a page in document order, each with its parent, and the text pieces between tags."""

    def __init__(self, source: str):
        self.names, self.parents, self.beside, self.pieces = ["html"], [_ROOT], [False], []
        self.stack, self.open = [_ROOT], {"html": 1}
        at = 0
        while found := _MARKUP.search(source, at):
            self._text(source[at : found.start()])
            at = found.end()
            closing, name, attributes = found.groups()
            if name is None:
                continue
            name = name.lower()
            if closing:
                self._end(name)
                continue
            self._start(name, attributes)
            if name in _RAW:
                end = _RAW[name].search(source, at)
                at = end.start() if end else len(source)
        self._text(source[at:])

    def _text(self, raw: str) -> None:
        if raw:
            self.pieces.append((self.stack[-1], html.unescape(raw) if "&" in raw else raw))

    def _break(self) -> None:
        self.pieces.append((self.stack[-1], None))

    def _start(self, name: str, attributes: str) -> None:
        if name in ("html", "body") and self.open.get(name):
            return
        if name in _BLOCKS:
            self._close({"p"}, _APART)
            self._break()
        if name in _CLOSED_BY:
            self._close(_CLOSED_BY[name], _APART - {"div", "section"})
        if name == "br":
            self.pieces.append((self.stack[-1], " "))
        inside_article = self.open.get("article") or self.open.get("main")
        self.names.append(name)
        self.parents.append(self.stack[-1])
        self.beside.append(
            name in _NEVER
            or (name == "header" and not inside_article)
            or (name not in ("html", "body", "main") and is_beside(attributes))
        )
        if name not in _VOID:
            self.stack.append(len(self.names) - 1)
            self.open[name] = self.open.get(name, 0) + 1

    def _pop(self) -> str:
        name = self.names[self.stack.pop()]
        self.open[name] -= 1
        return name

    def _close(self, names: set[str], apart: frozenset[str]) -> None:
        """End an open element of ``names``, unless one of ``apart`` stands between."""
        if any(self.open.get(x) for x in names):
            for depth in range(len(self.stack) - 1, 0, -1):
                if self.names[self.stack[depth]] in names:
                    while len(self.stack) > depth:
                        self._pop()
                    return
                if self.names[self.stack[depth]] in apart:
                    return

    def _end(self, name: str) -> None:
        if name in _BLOCKS:
            self._break()
        if name not in ("html", "body") and self.open.get(name):
            while self._pop() != name:
                pass


def _kept(page: _Page) -> np.ndarray:
    """Whether each element's own text belongs to the main text."""
    n, names, parents = len(page.names), page.names, page.parents
    # A wrapper that holds the main part or the title is no side part, whatever its name says.
    holds = [name in ("main", "h1") for name in names]
    for i in range(n - 1, 0, -1):
        holds[parents[i]] |= holds[i] and not (page.beside[i] and names[i] in _NEVER)
    gone, in_article, linked = [False] * n, [_GONE] * n, [False] * n
    searched = False
    for i in range(1, n):
        up = parents[i]
        gone[i] = gone[up] or (page.beside[i] and not (holds[i] and names[i] not in _NEVER and names[i] != "header"))
        linked[i] = linked[up] or names[i] == "a"
        in_article[i] = in_article[up] if in_article[up] != _GONE or names[i] != "article" else i
        searched |= not gone[i] and names[i] in ("article", "main")

    own = [0] * n
    for i, text in page.pieces:
        if text and not gone[i] and not linked[i]:
            own[i] += len(text) - text.count(" ")
    chars, tags = own[:], [0 if name in _FORMATS else 1 for name in names]
    for i in range(n - 1, 0, -1):
        if not gone[i]:
            chars[parents[i]] += chars[i]
            tags[parents[i]] += tags[i]
    density = [c / max(t, 1) for c, t in zip(chars, tags)]
    sums = [o / max(t, 1) for o, t in zip(own, tags)]
    for i in range(n - 1, 0, -1):
        if not gone[i]:
            sums[parents[i]] += density[i]

    within = [not searched] * n
    best = _GONE
    for i in range(n):
        within[i] |= i > 0 and (within[parents[i]] or names[i] in ("article", "main"))
        if within[i] and not gone[i] and chars[i] and (best == _GONE or sums[i] > sums[best]):
            best = i
    keep = np.zeros(n, bool)
    if best == _GONE:
        return keep
    if in_article[best] != _GONE:
        best = in_article[best]
    way = {best}
    threshold, i = density[best], best
    while i != _ROOT and within[parents[i]]:
        i = parents[i]
        way.add(i)
        threshold = min(threshold, density[i])
    for i in range(n):
        if gone[i]:
            continue
        if i in way:
            keep[i] = i == best or own[i] >= threshold > 0
            continue
        up = parents[i]
        off_way = up in way and up != best
        keep[i] = (density[i] >= threshold or names[i] in ("h1", "article")) if off_way else i != _ROOT and keep[up]
    return keep


def main_text(source: str) -> str:
    """The article on a page, one line for each block of text; empty if there is none."""
    page = _Page(source)
    keep = _kept(page)
    blocks, words = [], []
    for i, text in [*page.pieces, (_ROOT, None)]:
        if text is None:
            if line := " ".join("".join(words).split()):
                blocks.append(line)
            words = []
        elif keep[i]:
            words.append(text)
    return "\n".join(blocks)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages(page_id, url, html, ...)``, from the whole page.

    Character references are decoded. Within a block, white space of any kind and
    length, line-break tags included, is one space; blocks follow each other in
    page order, with a line end between them.

    Returns one row for each input row: ``page_id``, ``url``, ``text`` and
    ``n_chars``, its length in characters. A null or empty page, and one without
    text outside menus and the like, has an empty text. Repeated rows are
    extracted each, and other columns are ignored.
    """

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        return pa.array([main_text(x.as_py() or "") for x in column], pa.string())

    found = pages.select("page_id", "url", extract("html").alias("text"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
