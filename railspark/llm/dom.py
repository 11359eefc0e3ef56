"""Web pages as trees of block elements and runs of text, with a row of features for every node."""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

# Elements that begin a block of their own; all others run on within the text around them.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose content is never text of the page.
HIDDEN = frozenset("audio button canvas datalist iframe math noscript object script select style svg template textarea title video".split())
# Elements that end when one of the second set begins, and the elements beyond which that does not reach.
ENDED_BY = {
    "li": (frozenset({"li"}), frozenset({"ul", "ol", "menu"})),
    "dt": (frozenset({"dt", "dd"}), frozenset({"dl"})),
    "dd": (frozenset({"dt", "dd"}), frozenset({"dl"})),
    "td": (frozenset({"td", "th"}), frozenset({"tr", "table"})),
    "th": (frozenset({"td", "th"}), frozenset({"tr", "table"})),
    "tr": (frozenset({"tr"}), frozenset({"table"})),
}
NAMING = ("class", "id", "role")

FEATURES = (
    "depth log_chars link_share chars_per_tag chars_per_run ended_share token_least token_most above_least above_most below_least "
    "position page_share place siblings alike before after is_text heading_share parent_link_share"
).split()

_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_ENDS = (".", "!", "?", "…", "。", ":", ";", '"', "”", "»")


def attribute_tokens(tag: str, attrs: list[tuple[str, str | None]]) -> list[str]:
    """The element's name in angle brackets, and the words of its class, id and role."""
    named = " ".join(value for name, value in attrs if name in NAMING and value)
    return [f"<{tag}>", *{t.lower() for t in _TOKEN.findall(named)}]


class Page(HTMLParser):
    """The nodes of one page in page order, each with its parent's number; runs of text are nodes without children.

    Broken markup is read as browsers do in the common cases: paragraphs, items and cells end where the next begins,
    end tags without an element are ignored, and what is never closed ends with its parent.
    """

    def __init__(self, html: str, marker: str | None = None) -> None:
        super().__init__(convert_charrefs=True)
        self.parent, self.tags, self.tokens, self.texts, self.links, self.marked = [-1], ["html"], [["<html>"]], [None], [0], [False]
        self.marker = marker
        self._open, self._names, self._hidden = [0], Counter(html=1), []
        self._run: list[str] = []
        self._linked, self._in_link = 0, False
        self.feed(html)
        self.close()
        self._end_run()

    def _add(self, tag: str, tokens: list[str], text: str | None, links: int, marked: bool) -> None:
        self.parent.append(self._open[-1])
        self.tags.append(tag)
        self.tokens.append(tokens)
        self.texts.append(text)
        self.links.append(links)
        self.marked.append(marked or self.marked[self._open[-1]])

    def _end_run(self) -> None:
        if text := " ".join("".join(self._run).split()):
            self._add("", [], text, min(self._linked, len(text)), False)
        self._run, self._linked = [], 0

    def _pop(self) -> None:
        self._end_run()
        self._names[self.tags[self._open.pop()]] -= 1
        self._in_link = False

    def _end_implied(self, tag: str) -> None:
        if self.tags[self._open[-1]] == "p":
            self._pop()
        ended, limits = ENDED_BY.get(tag, ((), ()))
        if any(self._names[name] for name in ended):
            for depth in range(len(self._open) - 1, 0, -1):
                name = self.tags[self._open[depth]]
                if name in limits:
                    return
                if name in ended:
                    while len(self._open) > depth:
                        self._pop()
                    return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in HIDDEN or self._hidden:
            if tag in HIDDEN or tag in BLOCKS:
                self._hidden.append(tag)
        elif tag in BLOCKS:
            self._end_run()
            if tag in ("html", "body") and self._names[tag]:
                return
            self._end_implied(tag)
            self._add(tag, attribute_tokens(tag, attrs), None, 0, any(name == self.marker for name, _ in attrs))
            self._open.append(len(self.parent) - 1)
            self._names[tag] += 1
        elif tag == "a":
            self._in_link = True
        elif tag == "hr":
            self._end_run()
        elif tag == "br":
            self._run.append(" ")

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HIDDEN:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in self._hidden:
            while self._hidden.pop() != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif tag in BLOCKS:
            if self._hidden and self._names[tag]:
                self._hidden.clear()
            self._end_run()
            if tag not in ("html", "body") and self._names[tag]:
                while self.tags[self._open[-1]] != tag:
                    self._pop()
                self._pop()

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._run.append(data)
            if self._in_link:
                self._linked += len(data.strip())

    def unknown_decl(self, data: str) -> None:
        """Sections such as CDATA are markup."""


def features(page: Page, odds: dict[str, float]) -> list[list[float]]:
    """The values of ``FEATURES`` for every node; ``odds`` says how much each attribute token speaks for main text."""
    n, parent = len(page.parent), page.parent
    chars, links, runs, ended, headings = [0] * n, page.links[:], [0] * n, [0] * n, [0] * n
    tags, least, most, below = [1] * n, [0.0] * n, [0.0] * n, [0.0] * n
    children: list[list[int]] = [[] for _ in range(n)]
    for i, text in enumerate(page.texts):
        if i:
            children[parent[i]].append(i)
        if text is not None:
            chars[i], runs[i], tags[i] = len(text), 1, 0
            ended[i] = text.endswith(_ENDS)
            headings[i] = page.tags[parent[i]] in ("h1", "h2", "h3", "h4", "h5", "h6")
        known = [odds[t] for t in page.tokens[i] if t in odds]
        if known:
            least[i], most[i] = min(0.0, *known), max(0.0, *known)
    for i in range(n - 1, 0, -1):
        up = parent[i]
        for sums in (chars, links, runs, ended, headings, tags):
            sums[up] += sums[i]
        below[up] = min(below[up], below[i], least[i])
    depth, above_least, above_most, place, before = [0] * n, [0.0] * n, [0.0] * n, [0] * n, [0] * n
    passed, rows = 0, []
    total = max(1, chars[0])
    for i in range(n):
        up = max(parent[i], 0)
        if i:
            depth[i] = depth[up] + 1
            above_least[i], above_most[i] = min(above_least[up], least[up]), max(above_most[up], most[up])
        for k, child in enumerate(children[i]):
            place[child] = k
        family = children[up] if i else [0]
        k = place[i]
        alike = 0 if not i else sum(page.tags[s] == page.tags[i] for s in family[max(0, k - 3) : k + 4]) - 1
        rows.append([
            depth[i], math.log1p(chars[i]), links[i] / max(1, chars[i]), chars[i] / max(1, tags[i]), chars[i] / max(1, runs[i]),
            ended[i] / max(1, runs[i]), least[i], most[i], above_least[i], above_most[i], below[i],
            passed / total, chars[i] / total, k / len(family), min(len(family), 50), alike,
            math.log1p(chars[family[k - 1]]) if k else 0.0, math.log1p(chars[family[k + 1]]) if k + 1 < len(family) else 0.0,
            float(page.texts[i] is not None), headings[i] / max(1, runs[i]), links[up] / max(1, chars[up]),
        ])
        if page.texts[i] is not None:
            passed += chars[i]
    return rows


def consistent(parent: list[int], chances: list[float]) -> list[bool]:
    """Which nodes have main text: those whose chance is over one half and whose parent has main text too.

    A chance is that of having main text given that the parent has some, so nothing below a node that is left out can
    come back.
    """
    chosen = [True]
    for up, chance in zip(parent[1:], chances[1:], strict=True):
        chosen.append(chosen[up] and chance > 0.5)
    return chosen
